"""DuckDB reference queries for :mod:`emberfit.plans.evaluation`, using direct metric definitions."""

_OUTPUTS_CTE = """
WITH finite AS (
    SELECT * REPLACE (logits::DOUBLE[] AS logits), list_max(logits)::DOUBLE AS top
    FROM eval_outputs
    WHERE len(logits) = len(list_filter(logits, lambda z: isfinite(z)))
), outputs AS (
    SELECT *, list_sum(list_transform(logits, lambda z: exp(z - top))) AS total,
           list_position(logits, top) - 1 AS prediction
    FROM finite WHERE len(logits) >= 2
), labelled AS (
    SELECT * FROM outputs WHERE label >= 0 AND label < len(logits) AND label = trunc(label)
), margins AS (
    SELECT *, logits[2] - logits[1] AS margin FROM labelled WHERE len(logits) = 2
), classes AS (
    SELECT *, exp(logit - top) / total AS probability
    FROM (
        SELECT *, unnest(logits) AS logit, unnest(range(len(logits)))::INT AS class_no FROM outputs
    )
), buckets AS (
    SELECT run_id, step, split, greatest(ceil(199 * probability) - 1, 0) AS bucket,
           count(*) FILTER (class_no = label) AS positives,
           count(*) FILTER (class_no <> label) AS negatives
    FROM classes SEMI JOIN labelled USING (output_id) GROUP BY ALL
)"""

CLASS_PROBABILITIES = f"""{_OUTPUTS_CTE}
SELECT output_id, class_no, probability, class_no = prediction AS predicted FROM classes
"""

TOP_NAMED_CLASSES = f"""{_OUTPUTS_CTE}, latest AS (
    SELECT model_name, class_names FROM saved_models WHERE complete AND stage = 'export'
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)
)
SELECT output_id, (row_number() OVER best_first)::INT AS rank_no, class_no, probability,
       coalesce(class_names[class_no + 1], 'Prediction: ' || class_no) AS class_name
FROM classes LEFT JOIN latest USING (model_name)
WHERE probability >= 0.1
WINDOW best_first AS (PARTITION BY output_id ORDER BY logit DESC, class_no DESC)
QUALIFY rank_no <= 5
"""

ACCURACY_AND_LOSS = f"""{_OUTPUTS_CTE}
SELECT run_id, step, split, count(*) AS row_count, count(*) FILTER (prediction = label) AS correct,
       correct / row_count AS accuracy, avg(top - logits[label::INT + 1] + ln(total)) AS loss
FROM labelled GROUP BY run_id, step, split
"""

SOFT_CROSS_ENTROPY = f"""{_OUTPUTS_CTE}
SELECT run_id, step, split, count(DISTINCT output_id) AS row_count,
       sum(soft_label[class_no + 1]::DOUBLE * (top - logit + ln(total))) / row_count AS loss
FROM classes
WHERE len(soft_label) = len(logits)
  AND len(soft_label) = len(list_filter(soft_label, lambda share: isfinite(share)))
GROUP BY run_id, step, split
"""

MEAN_SQUARED_ERROR = f"""{_OUTPUTS_CTE}
SELECT run_id, step, split, count(*) AS row_count, avg(pow(logits[1] - label, 2)) AS mse
FROM finite WHERE len(logits) = 1 AND isfinite(label) GROUP BY ALL
"""

ROC_CURVE = f"""{_OUTPUTS_CTE}, points AS (
    SELECT run_id, step, split, margin, sum(label) AS positives, sum(1 - label) AS negatives
    FROM margins GROUP BY ALL
)
SELECT run_id, step, split, row_number() OVER falling AS point_no, margin,
       sum(negatives) OVER falling / nullif(sum(negatives) OVER whole, 0) AS fpr,
       sum(positives) OVER falling / nullif(sum(positives) OVER whole, 0) AS tpr
FROM points
WINDOW whole AS (PARTITION BY run_id, step, split),
       falling AS (PARTITION BY run_id, step, split ORDER BY margin DESC)
"""

EXACT_AUC = f"""{_OUTPUTS_CTE}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, step, split ORDER BY margin)
              + (count(*) OVER (PARTITION BY run_id, step, split, margin) - 1) / 2 AS mid_rank
    FROM margins
)
SELECT run_id, step, split, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY run_id, step, split
"""


def _pooled_auc(counts_table: str, row_count_alias: str) -> str:
    return f"""
SELECT run_id, step, split, sum(positives)::BIGINT AS {row_count_alias},
       sum(positives * (up_to - negatives / 2)) / (sum(positives) * sum(negatives)) AS auc
FROM (
    SELECT *, sum(negatives) OVER (PARTITION BY run_id, step, split ORDER BY bucket) AS up_to
    FROM {counts_table}
) GROUP BY ALL
"""


BUCKETED_AUC = _OUTPUTS_CTE + _pooled_auc("buckets", "row_count")

RUNNING_AUC = f"""{_OUTPUTS_CTE}, so_far AS (
    SELECT e.run_id, e.step, e.split, bucket,
           sum(positives) AS positives, sum(negatives) AS negatives
    FROM (SELECT DISTINCT run_id, step, split FROM buckets) e
    JOIN buckets b ON b.run_id = e.run_id AND b.split = e.split AND b.step <= e.step
    GROUP BY ALL
){_pooled_auc("so_far", "rows_so_far")}"""

HARD_LABEL_AUC = f"""{_OUTPUTS_CTE}
SELECT run_id, step, split,
       count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives,
       count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
       (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS auc
FROM margins GROUP BY run_id, step, split
"""

LOGGED_EVALUATIONS = f"""
WITH measured AS (
    SELECT run_id::VARCHAR AS run_name, step, split, wall_time, loss, accuracy, auc
    FROM (
        SELECT run_id, step, split, epoch_us(max(evaluated_at)) / 1e6 AS wall_time
        FROM eval_outputs GROUP BY ALL
    )
    JOIN ({ACCURACY_AND_LOSS}) USING (run_id, step, split)
    JOIN ({BUCKETED_AUC}) USING (run_id, step, split)
), tags(split, tag) AS (
    VALUES ('train', 'loss'), ('train', 'train_accuracy'), ('train', 'train_auc'),
           ('validation', 'validate_accuracy'), ('validation', 'validate_auc')
)
SELECT run_name, step, tag, wall_time,
       (CASE WHEN tag = 'loss' THEN loss WHEN tag LIKE '%auc' THEN auc ELSE accuracy END)::FLOAT
           AS metric_value
FROM measured JOIN tags USING (split)
"""
