"""DuckDB reference SQL for the text readers in :mod:`emberfit.plans.reading`."""

from emberfit.plans.tables_sql import (
    FIELDS,
    all_finite,
    integer,
    libsvm_examples,
    parse_numbers,
)

CSV_WITH_DEFAULTS = f"""
WITH filled AS (
    SELECT *, file_path LIKE 'data/biopsy/%' AS label_last,
           list_transform({FIELDS}, lambda text: if(text = '', '0', text)) AS fields
    FROM text_lines WHERE file_path LIKE 'data/biopsy/%.csv' OR file_path LIKE 'data/flower/%.csv'
), parsed AS (
    SELECT *, {integer("if(label_last, fields[10], fields[1])")} AS label,
           {parse_numbers("if(label_last, fields[:9], fields[2:])")} AS features
    FROM filled
), checked AS (
    SELECT *, CASE WHEN len(fields) <> if(label_last, 10, 5) THEN 'wrong_width'
                   WHEN NOT {all_finite("features")} THEN 'bad_feature'
                   WHEN label IS NULL THEN 'bad_label' ELSE 'ok' END AS status
    FROM parsed
)
SELECT file_path, line_no, status, if(status = 'ok', label, NULL) AS label,
       if(status = 'ok', features, NULL) AS features
FROM checked
"""

LIBSVM_EXAMPLES = f"""
SELECT file_path, line_no, label, feature_ids, feature_values
FROM {libsvm_examples("%.libsvm", lenient=True)}
"""

CONCATENATED_LINES = r"""
WITH entries(entry_no, pattern) AS (VALUES
    (0, 'data/biopsy/validation/[^/]*\.csv'), (1, 'data/[^/]*/train/[^/]*\.csv'),
    (2, 'data/missing/[^/]*\.csv'), (3, 'data/biopsy/train/archive\.csv')
)
SELECT row_number() OVER (ORDER BY entry_no, file_path, line_no) - 1 AS scan_pos,
       entry_no, file_path, line_no, regexp_replace(line_text, '\r$', '') AS line_text
FROM text_lines JOIN entries ON regexp_full_match(file_path, pattern)
"""
