"""DuckDB SQL fragments shared by the other ``_sql`` modules."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHITESPACE = "' ' || chr(9) || chr(13)"

FIELDS = f"list_transform(string_split(line_text, ','), lambda field: trim(field, {WHITESPACE}))"
TOKENS = r"regexp_extract_all(line_text, '[^ \t\r]+')"


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite 32-bit float, or null if invalid."""
    cast_expr = f"try_cast({text} AS FLOAT)"
    return f"if(regexp_full_match({text}, '{NUMBER_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def integer(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer, or null if invalid."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"


def parse_numbers(list_expr: str) -> str:
    """Return SQL that applies :func:`number` to each list element."""
    return f"list_transform({list_expr}, lambda item: {number('item')})"


def all_finite(list_expr: str) -> str:
    """Return a SQL predicate that checks that no list element is null, NaN or infinite."""
    return (
        f"len({list_expr}) = len(list_filter({list_expr}, lambda item: isfinite(item)))"
    )


def libsvm_examples(path_pattern: str, lenient: bool) -> str:
    """Return SQL for valid LIBSVM lines; ``lenient`` allows float labels and skips bare tokens."""
    label = (number if lenient else integer)("tokens[1]")
    entries = (
        "list_filter(tokens[2:], lambda t: contains(t, ':'))"
        if lenient
        else "tokens[2:]"
    )
    return f"""(
    SELECT *, {label} AS label,
           list_transform(pairs, lambda p: if(len(p) = 2, {integer("p[1]")}, NULL)) AS feature_ids,
           list_transform(pairs, lambda p: {number("p[2]")}) AS feature_values
    FROM (
        SELECT *, list_transform({entries}, lambda entry: string_split(entry, ':')) AS pairs
        FROM (SELECT *, {TOKENS} AS tokens FROM text_lines WHERE file_path LIKE '{path_pattern}')
    )
) WHERE label IS NOT NULL AND list_count(feature_ids) = len(pairs)
    AND {all_finite("feature_values")}"""


def dense_rows(dataset: str, width: int) -> str:
    """Return SQL that selects a dense dataset's examples with valid features."""
    return f"""
    SELECT * FROM dense_examples
    WHERE dataset = '{dataset}' AND len(features) = {width} AND {all_finite("features")}"""


def sparse_rows(dataset: str, width: int) -> str:
    """Return SQL that selects a sparse dataset's examples with valid features."""
    return f"""
    SELECT * FROM ({SPARSE_EXAMPLES})
    WHERE dataset = '{dataset}' AND len(feature_ids) = len(feature_values)
      AND len(feature_ids) = len(list_filter(feature_ids, lambda id: id >= 0 AND id < {width}))
      AND {all_finite("feature_values")}"""


SPARSE_EXAMPLES = """
    SELECT * REPLACE (
        coalesce(feature_ids, []) AS feature_ids, coalesce(feature_values, []) AS feature_values
    ) FROM sparse_examples"""
