"""Test the operators on small hand-written datasets, including edge cases."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberfit.functions import arrays, logits
from emberfit.operators import features, images, metrics, roc, sampling
from emberfit.operators.conform import BadExample, conform, require_all_ok
from emberfit.operators.embedding import embed_sum
from emberfit.operators.joins import look_up, look_up_salted
from emberfit.operators.labels import top_classes
from emberfit.operators.ordering import DEFAULT_BUCKET, quantile_bucket, with_rank
from emberfit.operators.totals import tree_aggregate
from emberfit.specs import DenseSpec
from tests.support import formulas
from tests.support.compare import assert_same_rows, collect_rows

SPARSE_SCHEMA = "id int, feature_ids array<bigint>, feature_values array<float>"


def outputs(spark, rows):
    rows = [(float(label), list(map(float, values))) for label, values in rows]
    return spark.createDataFrame(rows, "label double, logits array<double>")


def test_metrics_match_hand_computed_values(spark):
    label_probs = zip([0, 0, 0, 1, 1], [0.125, 0.25, 0.625, 0.375, 0.9375])
    invalid_rows = [
        (2, [0, 1]),
        (0.5, [0, 1]),
        (math.nan, [0, 1]),
        (1, [0, math.inf]),
        (0, []),
    ]
    df = outputs(
        spark, [(label, np.log([1 - p, p])) for label, p in label_probs] + invalid_rows
    )
    margins_df = metrics.with_margin(df)
    predictions_df = margins_df.withColumn(
        "prediction", (F.col("margin") > 0).cast("int")
    )
    assert_same_rows(metrics.accuracy_and_loss(df), [(5, 3, 0.6, 0.489482)], 1e-6)
    assert_same_rows(roc.exact_auc(margins_df, "margin"), [(2, 3, 5 / 6)])
    assert_same_rows(roc.bucketed_auc(df), [(5, 0.84)])
    assert metrics.confusion(predictions_df).first()["auc"] == pytest.approx(7 / 12)


def test_extreme_and_tied_logits(spark):
    z = F.col("logits")
    result_df = outputs(spark, [(1, [1000, -1000]), (0, [3, 3])]).select(
        logits.softmax(z),
        logits.predicted_class(z),
        logits.cross_entropy(z, F.col("label")),
    )
    assert_same_rows(
        result_df.toDF("p", "c", "l"), [([1, 0], 0, 2000), ([0.5, 0.5], 0, math.log(2))]
    )


def test_top_classes_breaks_ties_by_highest_class_index(spark):
    df = outputs(spark, [(0, [1, 1, 1, -99])]).withColumn(
        "class_names", F.lit(["a", "b"])
    )
    expected = [(1, 2, 1 / 3, "Prediction: 2"), (2, 1, 1 / 3, "b")]
    assert_same_rows(top_classes(df, keep=[], count=2), expected)


def test_exact_auc_matches_pairwise_auc_for_skewed_group_with_ties(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2000)
    scores = np.where(
        rng.random(2000) < 0.3, 0.0, (rng.normal(size=2000) + labels).round(2)
    )
    rows = [(None, *row) for row in zip(labels.tolist(), scores.tolist())] + [
        ("one class", 1, 0.5)
    ]
    scored_df = spark.createDataFrame(rows, "run string, label int, score double")
    auc = formulas.pairwise_auc(scores, labels == 1)
    expected = [
        (None, labels.sum(), (1 - labels).sum(), auc),
        ("one class", 1, 0, None),
    ]
    assert_same_rows(roc.exact_auc(scored_df, "score", ["run"]), expected)
    curve_df = (
        roc.roc_curve(scored_df, "score", ["run"])
        .where("run IS NULL")
        .orderBy("point_no")
    )
    points = curve_df.toPandas()
    assert np.trapezoid([0, *points["tpr"]], [0, *points["fpr"]]) == pytest.approx(auc)


def test_with_rank_matches_row_number_for_extreme_keys(spark):
    keys = [-(2**63), 2**63 - 1, *range(2**62, 2**62 + 50), *range(300)]
    df = spark.createDataFrame(
        [(key, key % 3 or None) for key in keys], "key bigint, part int"
    )
    expected_rank = F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    assert_same_rows(
        with_rank(df, "rank", "key", by=["part"]),
        collect_rows(df.select("*", expected_rank)),
    )
    assert with_rank(df.limit(0), "rank", "key").isEmpty()


def test_quantile_buckets_balance_skewed_values(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 10 = 0, exp(id / 100), 1 + id * 1e-12) AS value"
    )
    counts_df = df.groupBy(quantile_bucket(df, F.col("value")).alias("bucket")).count()
    assert counts_df.agg(F.max("count")).first()[0] < 20_000 / 10


def test_only_large_groups_are_bucketed(spark):
    run_expr = "if(id % 3 = 0, NULL, id DIV 30) AS run"
    df = spark.range(30_000).selectExpr(run_expr, "sin(id) AS value")
    counts_df = df.groupBy(
        "run", quantile_bucket(df, F.col("value"), ["run"]).alias("bucket")
    ).count()
    assert counts_df.agg(F.max("count")).first()[0] < 30_000 / 10
    assert collect_rows(
        counts_df.where("run IS NOT NULL").select("bucket").distinct()
    ) == [(DEFAULT_BUCKET,)]


@pytest.mark.parametrize("by", [["run"], []])
def test_running_auc_accumulates_counts_across_ranges_and_batches(
    spark, small_arrow_batches, by
):
    rng = np.random.default_rng(0)
    runs = [None] * 900 + rng.integers(0, 40, 300).tolist() if by else [None] * 1200
    # Skew one step so that several range boundaries coincide, leaving empty ranges between them.
    steps = np.where(rng.random(1200) < 0.3, 1000, rng.integers(-5, 60, 1200) ** 3)
    labels = rng.integers(0, 3, 1200)
    z = rng.normal(size=(1200, 3)) + np.eye(3)[labels]
    rows = [*zip(runs, steps.tolist(), labels.tolist(), z.tolist())]
    invalid_rows = [
        (None, None, 0, [0.0, 1.0]),
        (None, 2, 7, [0.0, 1.0]),
        (77, 1, 0, None),
    ]
    schema = "run int, step int, label int, logits array<double>"
    df = spark.createDataFrame(rows + invalid_rows, schema)

    expected = []
    for run, step in {row[:2] for row in rows}:
        mask = np.array([other == run for other in runs]) & (steps <= step)
        buckets = np.maximum(np.ceil(199 * formulas.softmax(z[mask])) - 1, 0)
        auc = formulas.pairwise_auc(
            buckets.ravel(), np.eye(3, dtype=bool)[labels[mask]].ravel()
        )
        expected.append((*[run] * len(by), step, mask.sum(), auc))
    assert_same_rows(roc.running_auc(df, "step", by), expected)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.split_by_hash(df, ["id"], 0.5, seed),
        lambda df, seed: sampling.split_exactly(df, ["id"], 0.5, seed),
        lambda df, seed: sampling.ordered_batches(df, "id", 7, 2, seed),
        lambda df, seed: sampling.shuffled_batches(df, ["id"], 7, 2, seed),
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, draw):
    baseline = sorted(collect_rows(draw(spark.range(100, numPartitions=1), 1)))
    assert sorted(collect_rows(draw(spark.range(100).repartition(7), 1))) == baseline
    assert sorted(collect_rows(draw(spark.range(100), 2))) != baseline


def test_exact_split_avoids_floating_point_rounding_error(spark):
    split_df = sampling.split_exactly(spark.range(100), ["id"], 0.29)
    assert split_df.where("side = 'train'").count() == 29


def test_partial_batch_is_kept_when_drop_remainder_is_false(spark):
    batches_df = sampling.shuffled_batches(
        spark.range(5), ["id"], 4, 2, drop_remainder=False
    )
    assert_same_rows(batches_df.groupBy("batch_no").count(), [(0, 4), (1, 4), (2, 2)])


def test_reshape_and_flatten_are_inverse(spark):
    df = spark.createDataFrame([(list(range(12)),), ([1],), (None,)], "flat array<int>")
    nested = arrays.reshape("flat", (2, 3, 2))
    result_df = df.select(
        nested.alias("nested"), arrays.flatten(nested, 3).alias("flat")
    )
    assert_same_rows(
        result_df,
        [(np.arange(12).reshape(2, 3, 2), np.arange(12)), *[(None, None)] * 2],
    )


def test_sparse_features_round_trip_through_coordinate_format(spark):
    rows = [
        (1, [7, None, 7], [0.0, 1.0, math.nan]),
        (2, [], []),
        (3, [1], []),
        (4, None, None),
    ]
    df = spark.createDataFrame(rows, SPARSE_SCHEMA)
    coordinates_df = features.to_coordinates(df, ["id"])
    assert_same_rows(features.from_coordinates(coordinates_df, ["id"]), rows[:1])


def test_batch_norm_supports_per_feature_scale(spark):
    rows = [(1, [0.0, 5.0]), (5, [2.0, 1.0]), (9, [4.0, 4.0])]
    df = spark.createDataFrame(rows, ["id", "features"])
    result_df = features.normalize_in_batches(
        df, "id", 2, scale=[2.0, 3.0], shift=1.0, epsilon=1e-12
    )
    full_batch = [(1, 0, 0, -1), (1, 1, 0, 4), (5, 0, 0, 3), (5, 1, 0, -2)]
    assert_same_rows(result_df, [*full_batch, (9, 0, 1, 1), (9, 1, 1, 1)])


def test_conform_leaves_invalid_rows_unchanged(spark):
    cases = [
        ("a", [1.0], None, 0, "ok"),
        ("a", [1.0], -0.9, 0, "ok"),
        ("a", [1.0], 1e300, 1e300, "bad_label"),
        ("a", [1.0], math.nan, math.nan, "bad_label"),
        ("a", [None], 1.5, 1.5, "bad_value"),
        ("A", [1.0], 1.0, 1, "unknown_dataset"),
    ]
    schema = "dataset string, features array<float>, label double"
    examples_df = spark.createDataFrame([case[:3] for case in cases], schema)
    conformed_df = conform(examples_df, {"a": DenseSpec(1)})
    assert_same_rows(conformed_df, [case[:2] + case[3:] for case in cases])
    require_all_ok(conformed_df.where("status = 'ok'"))
    with pytest.raises(BadExample):
        require_all_ok(conformed_df)


def test_resize_uses_nearest_neighbour_and_drops_extra_channels(spark):
    rows = [
        (1, 2, 3, [1, 2, 3, 5, 6, 7]),
        (0, 2, 3, []),
        (1, 1, 1, [9]),
        (1, 1, 2, [1, None]),
    ]
    df = spark.createDataFrame(
        rows, "height int, width int, channels int, pixels array<smallint>"
    )
    result_df = images.resize(
        images.validate_images(df, 2), 2, 3, 2, mean=1, deviation=2
    )
    expected = [("ok", [0, 0.5, 0, 0.5, 2, 2.5] * 2)]
    expected += [
        (status, None) for status in ("bad_size", "too_few_channels", "bad_pixels")
    ]
    assert_same_rows(result_df.select("status", "features"), expected)


@pytest.mark.parametrize("join", [look_up, partial(look_up_salted, spread_by=["id"])])
def test_large_table_lookup_matches_left_join(spark, join):
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id WHEN 2 THEN nullif(id % 2, 0) END AS key"
    df = spark.range(3000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 2000, 2).toDF("key")
    lookup_df = lookup_df.withColumn("value", -F.col("key"))
    result_df = join(df, lookup_df, "key", max_broadcast_rows=10)
    assert_same_rows(result_df, collect_rows(df.join(lookup_df, "key", "left")))


@pytest.mark.parametrize(("width", "broadcast_bytes"), [(3, 0), (3, 1 << 20), (70, 0)])
def test_embedding_sums_duplicate_ids_and_skips_unknown_ids(
    spark, width, broadcast_bytes
):
    embedding_a, embedding_b, bias = np.random.default_rng(0).normal(size=(3, width))
    weight_rows = [(0, embedding_a.tolist()), (2**39, embedding_b.tolist())]
    weights_df = spark.createDataFrame(weight_rows, ["feature_no", "row"])
    rows = [(1, [0, 2**39, 0, 5], [1.0, -1.0, 0.5, 9.0]), (2, [], []), (3, None, None)]
    df = spark.createDataFrame(rows, SPARSE_SCHEMA)
    expected = [(1, bias + 1.5 * embedding_a - embedding_b), (2, bias), (3, bias)]
    assert_same_rows(embed_sum(df, ["id"], weights_df, bias, broadcast_bytes), expected)


def test_tree_aggregate_sums_across_partitions(spark):
    def aggregate_batch(batch):
        return {"sum": np.array([batch.num_rows, sum(batch["id"].to_pylist())])}

    total = tree_aggregate(spark.range(10, numPartitions=13), aggregate_batch, fan_in=3)
    assert total["sum"].tolist() == [10, 45]
