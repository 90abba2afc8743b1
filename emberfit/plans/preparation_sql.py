"""DuckDB reference SQL for the seed-independent queries in :mod:`emberfit.plans.preparation`."""

from emberfit.plans.tables_sql import SPARSE_EXAMPLES, all_finite, dense_rows

FEATURE_VECTORS = """
SELECT l_orderkey, l_linenumber,
       [coalesce(l_quantity, 0), coalesce(l_discount, 0), coalesce(l_tax, 0)]::FLOAT[] AS features,
       l_extendedprice AS label
FROM lineitem
"""

CONFORMED_DENSE_EXAMPLES = f"""
WITH declared(dataset, width, classes) AS (
    VALUES ('biopsy', 9, 2), ('flower', 4, 3), ('housing', 13, NULL)
), checked AS (
    SELECT example_id, dataset, if(classes IS NULL, label, trunc(coalesce(label, 0)) + 0) AS tidy,
           CASE WHEN width IS NULL THEN 'unknown_dataset'
                WHEN features IS NULL THEN 'no_features'
                WHEN len(features) <> width THEN 'wrong_width'
                WHEN NOT {all_finite("features")} THEN 'bad_value'
                WHEN isfinite(tidy) AND (classes IS NULL OR tidy BETWEEN 0 AND classes - 1)
                    THEN 'ok'
                ELSE 'bad_label' END AS status
    FROM dense_examples LEFT JOIN declared USING (dataset)
)
SELECT example_id, dataset, status, if(status = 'ok', tidy, NULL) AS label FROM checked
"""

CONFORMED_SPARSE_EXAMPLES = f"""
WITH declared(dataset, width) AS (VALUES ('census', 124), ('advert', {1 << 40})), checked AS (
    SELECT *, CASE WHEN width IS NULL THEN 'unknown_dataset'
                   WHEN len(feature_ids) <> len(feature_values) THEN 'unequal_lengths'
                   WHEN len(list_filter(feature_ids, lambda id: id >= 0 AND id < width))
                        < len(feature_ids) THEN 'bad_id'
                   WHEN NOT {all_finite("feature_values")} THEN 'bad_value'
                   WHEN label NOT IN (0, 1) THEN 'bad_label' ELSE 'ok' END AS status
    FROM ({SPARSE_EXAMPLES}) LEFT JOIN declared USING (dataset)
)
SELECT example_id, dataset, status, if(status = 'ok', coalesce(label, 0), NULL) AS label,
       if(status = 'ok', len(feature_ids), NULL)::INT AS entry_count
FROM checked
"""

COORDINATES = """
SELECT example_id, unnest(range(len(feature_ids)))::INT AS pos,
       unnest(feature_ids) AS feature_id, unnest(feature_values) AS feature_value
FROM sparse_examples WHERE len(feature_ids) = len(feature_values)
"""

ONE_HOT_LABELS = """
SELECT example_id,
       if(list_contains(classes::DOUBLE[], label),
          list_transform(classes, lambda class_no: (class_no = label)::FLOAT), NULL) AS one_hot
FROM dense_examples
JOIN (VALUES ('biopsy', [0, 1]), ('flower', [0, 1, 2])) declared(dataset, classes) USING (dataset)
"""

SEQUENCE_STEPS = f"""
SELECT example_id, unnest([0, 1, 2]) AS step_no,
       unnest([features[1:3], features[4:6], features[7:9]]) AS inputs
FROM ({dense_rows("biopsy", 9)})
"""

RESIZED_PHOTO_SUMS = """
WITH sound AS (
    SELECT * FROM photos
    WHERE height > 0 AND width > 0 AND channels >= 3
      AND len(pixels) = height::HUGEINT * width * channels AND list_count(pixels) = len(pixels)
), source AS (
    SELECT photo_id, place // channels AS cell, (place % channels)::INT AS channel, pixel
    FROM (
        SELECT photo_id, channels, unnest(range(len(pixels))) AS place, unnest(pixels) AS pixel
        FROM sound
    )
), target AS (
    SELECT photo_id, place,
           (place // 224) * height // 224 * width + (place % 224) * width // 224 AS cell
    FROM (SELECT photo_id, height, width, unnest(range(224 * 224)) AS place FROM sound)
)
SELECT photo_id, channel, sum(pixel - 117)::DOUBLE AS value_sum,
       sum((pixel - 117) * (place + 1))::DOUBLE AS weighted_sum
FROM target JOIN source USING (photo_id, cell) WHERE channel < 3 GROUP BY ALL
"""

BATCH_NORMALIZED_FEATURES = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY example_id) - 1) // 64 AS batch_no
    FROM ({dense_rows("housing", 13)})
)
SELECT example_id, pos, split, batch_no,
       1.5 * (x - avg(x) OVER peers) / sqrt(var_pop(x) OVER peers + 0.001) + 0.25 AS normalized
FROM (SELECT *, unnest(range(13))::INT AS pos, unnest(features)::DOUBLE AS x FROM batched)
WINDOW peers AS (PARTITION BY split, batch_no, pos)
"""
