"""Strict numeric parsing and glob matching for string columns.

A plain cast also accepts ``4f``, ``NaN``, ``inf`` and hexadecimal, which are invalid in a data
file, so text is validated with a regex first. The patterns avoid backtracking because a single
line may contain an entire image.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[ \t\r]"
NOT_BLANK = r"[^ \t\r]"
INTEGER = r"[+-]?+[0-9]++"
NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def pad_pattern(pattern: str) -> str:
    """Extend ``pattern`` to allow surrounding spaces, tabs and carriage returns."""
    return f"{BLANK}*+{pattern}{BLANK}*+"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return F.when(matches(text, pad_pattern(INTEGER)), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse to the nearest 32-bit float, returning null if invalid and infinity on overflow."""
    return F.when(matches(text, pad_pattern(NUMBER)), text.try_cast("float"))


def parse_numbers(fields: Column) -> Column:
    """Parse a non-empty array of comma-free fields using the rules of :func:`parse_number`.

    Return null if any field is not a valid number.
    """
    all_numeric = matches(
        F.array_join(fields, ","), f"{pad_pattern(NUMBER)}(?:,{pad_pattern(NUMBER)})*+"
    )
    return F.when(all_numeric, fields.try_cast("array<float>"))


def parse_label(text: Column, label_type: str) -> Column:
    """Parse a label as ``int64`` or ``float``, returning null for invalid input."""
    return parse_integer(text) if label_type == "int64" else parse_number(text)


def fill_empty_fields(line: Column, default: str) -> Column:
    """Replace empty or whitespace-only fields in a comma-separated line with ``default``."""
    return F.regexp_replace(line, f"(?<![^,]){BLANK}*+(?![^,])", default)


def matches_glob(path: Column, pattern: str) -> Column:
    """Check whether the entire path matches a glob pattern.

    ``*`` matches any sequence of characters except ``/``; ``**`` also matches ``/``.
    """
    wildcards = {"*": "[^/]*", "**": "(?s:.*)"}
    parts = re.split(r"(\*\*?)", pattern)
    regex = "".join(wildcards.get(part, re.escape(part)) for part in parts)
    # The prefix check is redundant, but it can be pushed down to skip Parquet row groups.
    return path.startswith(parts[0]) & matches(path, regex)
