"""DuckDB reference SQL for the relational queries in :mod:`emberfit.plans.scoring`."""

from emberfit.plans.tables_sql import sparse_rows

_ADVERT_CTE = f"""
WITH examples AS ({sparse_rows("advert", 1 << 40)}
), tensors AS (
    SELECT unnest(arg_max(tensors, model_version), max_depth := 2) FROM saved_models
    WHERE model_name = 'advert_wide_deep' AND stage = 'export' AND complete
), entries AS (
    SELECT example_id, unnest(feature_ids) AS feature_no, unnest(feature_values)::DOUBLE AS x
    FROM examples
)"""


def _tensor(name: str) -> str:
    return f"(SELECT weights::DOUBLE[] FROM tensors WHERE tensor_name = '{name}')"


def _first_layer(name: str, units: int) -> str:
    return f"""
    SELECT example_id, unit_no,
           {_tensor(f"{name}/b")}[unit_no + 1]
               + coalesce(sum(x * {name}_row[unit_no + 1]), 0) AS activation
    FROM (SELECT example_id, unnest(range({units}))::INT AS unit_no FROM examples)
    LEFT JOIN entries USING (example_id) LEFT JOIN feature_weights USING (feature_no)
    GROUP BY example_id, unit_no"""


SPARSE_EMBEDDINGS = _ADVERT_CTE + _first_layer("layer0", 8)

LARGE_SPARSE_MODEL_SCORES = f"""{_ADVERT_CTE}, terms AS (
    SELECT example_id, activation * (2 * unit_no - 1) AS term FROM ({_first_layer("wide", 2)})
    UNION ALL
    SELECT example_id, greatest(activation, 0) * (w[2 * unit_no + 2] - w[2 * unit_no + 1])
    FROM (SELECT *, {_tensor("out/w")} AS w FROM ({_first_layer("layer0", 8)}))
), margins AS (
    SELECT example_id, sum(term) + {_tensor("out/b")}[2] - {_tensor("out/b")}[1] AS margin
    FROM terms GROUP BY example_id
)
SELECT example_id, exp(least(margin, 0)) / (1 + exp(-abs(margin))) AS p1,
       (margin > 0)::BIGINT AS prediction
FROM margins
"""

PUBLISHED_CHECKPOINTS = """
WITH latest AS (
    SELECT model_name, max(model_version) FILTER (complete) AS checkpoint_step,
           arg_max(tensors, model_version) FILTER (complete) AS fresh
    FROM saved_models WHERE stage = 'checkpoint' GROUP BY model_name
), taken AS (
    SELECT model_name, tensors AS old FROM saved_models WHERE stage = 'export' AND model_version = 1
), chosen AS (
    SELECT *, if(fresh IS NULL, NULL, coalesce(old, fresh)) AS tensors
    FROM latest LEFT JOIN taken USING (model_name)
)
SELECT model_name,
       if(fresh IS NULL, 'no_checkpoint', if(old IS NULL, 'exported', 'exists')) AS status,
       checkpoint_step, len(tensors) AS tensor_count, len(weights) AS weight_count,
       list_sum(list_transform(weights, lambda w: abs(w::DOUBLE))) AS abs_weight_sum
FROM (SELECT *, flatten(list_transform(tensors, lambda t: t.weights)) AS weights FROM chosen)
"""
