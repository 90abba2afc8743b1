"""Parse and write sparse examples in LIBSVM format: ``label id:value id:value ...``.

Feature ids are preserved as written. Spark's built-in ``libsvm`` source would shift them by one,
require ascending order, and limit them to 32 bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.functions.arrays import all_finite, all_present, is_finite, or_empty
from emberfit.functions.text import (
    BLANK,
    INTEGER,
    NOT_BLANK,
    NUMBER,
    matches,
    parse_label,
)
from emberfit.sources.quarantine import first_failed_check, mask_columns_by_status
from emberfit.sources.writers import write_lines
from emberfit.specs import LABEL_TYPES, require_one_of

SUFFIX = ".libsvm"

_LABEL_TOKEN_PATTERN = rf"\A{BLANK}*+{NOT_BLANK}*+"
_BARE_TOKEN_PATTERN = rf"{BLANK}[^ \t\r:]++(?!:)"
_ENTRIES_PATTERN = f"(?:{BLANK}++{INTEGER}:{NUMBER})*+{BLANK}*+"


@dataclass(frozen=True)
class LibsvmLayout:
    """Parser options: the label type and the handling of tokens without a colon.

    Such a token invalidates its line unless ``skip_bare_tokens`` is set.
    """

    label_type: str = "int64"
    skip_bare_tokens: bool = False

    def __post_init__(self) -> None:
        require_one_of("label type", self.label_type, LABEL_TYPES)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into ``status``, ``label``, ``feature_ids`` and ``feature_values``.

        Only invalid lines keep their ``line_text``.
        """
        label = F.regexp_extract("line_text", _LABEL_TOKEN_PATTERN, 0)
        entries = F.substr("line_text", F.length(label) + 1)
        if self.skip_bare_tokens:
            entries = F.regexp_replace(entries, _BARE_TOKEN_PATTERN, "")
        ids = F.regexp_extract_all("_entries", F.lit(f"{BLANK}({INTEGER}):"))
        values = F.regexp_extract_all("_entries", F.lit(f":({NOT_BLANK}++)"))
        parsed_columns = {
            "label": parse_label(F.col("_label"), self.label_type),
            "feature_ids": ids.try_cast("array<bigint>"),
            "feature_values": values.try_cast("array<float>"),
        }
        status = first_failed_check(
            bad_label=is_finite(F.col("label")),
            bad_token=matches(F.col("_entries"), _ENTRIES_PATTERN),
            bad_id=all_present("feature_ids"),
            bad_value=all_finite("feature_values"),
        )
        split_lines = lines.withColumns({"_label": label, "_entries": entries})
        checked = (
            split_lines.withColumns(parsed_columns)
            .withColumn("status", status)
            .drop("_label", "_entries")
        )
        return mask_columns_by_status(checked, list(parsed_columns), raw="line_text")


def is_writable() -> Column:
    """Return whether a sparse example can round-trip through the LIBSVM format."""
    ids = or_empty("feature_ids")
    values = or_empty("feature_values")
    lengths_match = F.size(ids) == F.size(values)
    return (
        is_finite(F.col("label"))
        & lengths_match
        & all_present(ids)
        & all_finite(values)
    )


def format_libsvm_line(label: Column, ids: Column, values: Column) -> Column:
    """Format an example as a LIBSVM line, preserving the order of its entries."""
    entries = F.zip_with(
        ids, values, lambda feature_id, value: F.concat_ws(":", feature_id, value)
    )
    return F.concat_ws(" ", label, entries)


def write_libsvm(
    examples: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write examples passing :func:`is_writable` to a new folder, partitioned by ``partition_by``.

    Returns the written lines as ``line_text``, with the partition columns as strings. Spark writes
    null and empty values to the same partition, so both are returned as empty strings.
    """
    spark = examples.sparkSession
    folder = storage.resolve_uri(spark, folder)
    line = format_libsvm_line(
        F.col("label"), F.col("feature_ids"), F.col("feature_values")
    )
    lines = examples.filter(is_writable()).select(*partition_by, line.alias("value"))
    write_lines(lines, folder, SUFFIX, partition_by)

    as_strings = lines.select([F.col(name).cast("string") for name in lines.columns])
    has_files = any(
        not name.startswith(("_", ".")) for name in storage.list_folder(folder)
    )
    stored = (
        spark.read.schema(as_strings.schema).text(folder)
        if has_files
        else as_strings.limit(0)
    )
    return stored.fillna("").withColumnRenamed("value", "line_text")
