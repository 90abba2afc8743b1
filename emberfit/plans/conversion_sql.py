"""DuckDB reference queries for the text converters in :mod:`emberfit.plans.conversion`."""

from emberfit.plans.tables_sql import (
    FIELDS,
    all_finite,
    integer,
    libsvm_examples,
    number,
    parse_numbers,
)

_RECORD_KEY_COLUMNS = """file_path || '.tfrecords' AS file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS record_no"""


def _csv_examples(dataset: str, label: str, features: str) -> str:
    return f"""(
    SELECT *, {label} AS label, {parse_numbers(features)} AS features
    FROM (SELECT *, {FIELDS} AS fields FROM text_lines WHERE file_path LIKE 'data/{dataset}/%.csv')
) WHERE label IS NOT NULL AND len(features) > 0 AND {all_finite("features")}"""


LABEL_LAST_RECORDS = f"""
SELECT {_RECORD_KEY_COLUMNS}, label, features
FROM {_csv_examples("biopsy", integer("fields[-1]"), "fields[:-2]")}
"""

REGRESSION_RECORDS = f"""
SELECT {_RECORD_KEY_COLUMNS}, label, features
FROM {_csv_examples("housing", number("fields[15]"), "fields[2:14]")} AND line_no > 1
"""

LABEL_FIRST_SHARD_RECORDS = f"""
SELECT label, features FROM {_csv_examples("flower", number("fields[1]"), "fields[2:]")}
"""

STRICT_LIBSVM_RECORDS = f"""
SELECT {_RECORD_KEY_COLUMNS}, label, feature_ids, feature_values
FROM {libsvm_examples("data/census/%.libsvm", lenient=False)}
"""

LENIENT_LIBSVM_SHARD_RECORDS = f"""
SELECT label, feature_ids, feature_values
FROM {libsvm_examples("%.libsvm", lenient=True)}
"""
