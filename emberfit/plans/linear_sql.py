"""DuckDB reference queries for :mod:`emberfit.plans.linear`, with training steps unrolled as CTEs."""

from emberfit.plans.tables_sql import dense_rows, sparse_rows


def _gradient_descent_step(step: int) -> str:
    return f""", lines{step + 1} AS MATERIALIZED (
    SELECT pos, count(*) AS row_count, p.x_scale,
           w + 0.1 * avg(2 * x * (y - w * x - b)) AS w, b + 0.1 * avg(2 * (y - w * x - b)) AS b
    FROM points p JOIN lines{step} l USING (pos) GROUP BY pos, p.x_scale, l.w, l.b
)"""


def _fit_univariate_models(source_query: str) -> str:
    return f"""
WITH raw AS (
    SELECT unnest(range(13))::INT AS pos, unnest(features)::DOUBLE AS value, label AS y
    FROM ({source_query})
), points AS MATERIALIZED (
    SELECT *, value / x_scale AS x
    FROM (
        SELECT *, coalesce(nullif(max(abs(value)) OVER (PARTITION BY pos), 0), 1) AS x_scale
        FROM raw
    )
), lines0 AS (SELECT DISTINCT pos, 1::DOUBLE AS w, 1::DOUBLE AS b FROM points)
{"".join(map(_gradient_descent_step, range(10)))}
SELECT * FROM lines10
"""


_LABELLED_HOUSING_ROWS = f"{dense_rows('housing', 13)} AND isfinite(label)"

FITTED_LINES = _fit_univariate_models(_LABELLED_HOUSING_ROWS)

LINE_PREDICTIONS = f"""
SELECT example_id, pos, label, w * (value / x_scale) + b AS prediction
FROM (
    SELECT example_id, label, unnest(range(13))::INT AS pos, unnest(features)::DOUBLE AS value
    FROM ({_LABELLED_HOUSING_ROWS} AND split = 'validation')
)
JOIN ({_fit_univariate_models(_LABELLED_HOUSING_ROWS + " AND split = 'train'")}) USING (pos)
"""


def _adagrad_step(step: int) -> str:
    # With zero initialisation, the two classes' weights stay opposite, so only class 1 is tracked.
    return f""", errors{step} AS MATERIALIZED (
    SELECT example_id, 1 / (1 + exp(-2 * sum(x * w))) - label AS error
    FROM entries JOIN weights{step} USING (feature_id) GROUP BY example_id, label
), weights{step + 1} AS MATERIALIZED (
    SELECT feature_id, w - 0.01 * g / sqrt(a + g * g) AS w, a + g * g AS a
    FROM weights{step} JOIN (
        SELECT feature_id, sum(x * error) / (SELECT count(*) FROM examples) AS g
        FROM entries JOIN errors{step} USING (example_id) GROUP BY feature_id
    ) USING (feature_id)
)"""


SPARSE_LOGISTIC_WEIGHTS = f"""
WITH examples AS MATERIALIZED (
    {sparse_rows("advert", 1 << 40)} AND split = 'train' AND label IN (0, 1)
), entries AS MATERIALIZED (
    SELECT example_id, label, unnest(feature_ids || [-1]) AS feature_id,
           unnest(feature_values::DOUBLE[] || [1]) AS x
    FROM examples
), weights0 AS (SELECT DISTINCT feature_id, 0::DOUBLE AS w, 0.1::DOUBLE AS a FROM entries)
{"".join(map(_adagrad_step, range(10)))}
SELECT feature_id, 0 - w AS weight_0, w AS weight_1 FROM weights10
"""
