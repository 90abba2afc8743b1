"""DuckDB reference queries for :mod:`emberfit.plans.baselines`."""

from emberfit.plans.tables_sql import dense_rows

_BIOPSY_CTE = f"""
WITH examples AS (
    SELECT example_id, split, features::DOUBLE[] AS features, label::BIGINT AS label
    FROM ({dense_rows("biopsy", 9)}) WHERE label IN (0, 1)
)"""

NAIVE_BAYES_POSTERIORS = f"""{_BIOPSY_CTE}, cells AS (
    SELECT *, unnest(range(9)) AS pos, unnest(features) AS x FROM examples
), smoothing AS (
    SELECT 1e-9 * var_pop(x) AS amount FROM cells WHERE split = 'train' GROUP BY pos
), normals AS (
    SELECT label AS class_no, pos, count(*) AS members, avg(x) AS mean,
           var_pop(x) + (SELECT max(amount) FROM smoothing) AS variance
    FROM cells WHERE split = 'train' GROUP BY label, pos
), logs AS (
    SELECT example_id, label, class_no,
           ln(members) - sum(ln(variance) + pow(x - mean, 2) / variance) / 2 AS log_density
    FROM cells JOIN normals USING (pos) WHERE split = 'validation'
    GROUP BY example_id, label, class_no, members
), margins AS (
    SELECT example_id, label, sum(log_density * (2 * class_no - 1)) AS margin FROM logs GROUP BY ALL
)
SELECT example_id, label, exp(least(margin, 0)) / (1 + exp(-abs(margin))) AS p1,
       (margin > 0)::BIGINT AS prediction
FROM margins
"""
