"""Test the trainer on small synthetic datasets."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from emberfit.jobs.train import Workspace, export_checkpoint, train_and_export
from emberfit.models.network import Network
from emberfit.models.store import ModelStore
from emberfit.operators.scoring import score
from emberfit.plans.tables import CENSUS, read_labelled_splits
from emberfit.runtime import parallelism
from emberfit.specs import DenseSpec, SparseSpec
from emberfit.training import linear, lines, partitioned, shards
from emberfit.training.blocks import BlockLayout
from emberfit.training.optimizers import Optimizer
from emberfit.training.progress import TrainingProgress
from emberfit.training.recipe import Recipe, Schedule
from emberfit.training.shards import Shards
from emberfit.training.trainer import fit
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.memory import measure_peak_memory

KEY = ["id"]
DENSE_RECIPE = Recipe(
    "dense",
    DenseSpec(9),
    Network(hidden=(6,), keep_probability=0.8, batch_norm_epsilon=1e-3),
    Schedule(Optimizer("adam", 0.01, decay=0.5, period=10), steps=4, validate_every=2),
)
LARGE_SPARSE_RECIPE = replace(
    DENSE_RECIPE,
    name="huge",
    spec=SparseSpec(2**40),
    network=Network("wide_and_deep", (3, 2)),
)
SPARSE_SGD_RECIPE = replace(
    LARGE_SPARSE_RECIPE,
    schedule=replace(LARGE_SPARSE_RECIPE.schedule, optimizer=Optimizer("sgd")),
)
RESUME_CASES = [
    (DENSE_RECIPE, "dense"),
    (LARGE_SPARSE_RECIPE, "sparse"),
    (SPARSE_SGD_RECIPE, "sparse"),
]


@pytest.fixture(scope="module")
def dense(spark):
    x = np.random.default_rng(0).normal(5, 2, (3000, 9)).astype(np.float32)
    columns = {
        "id": np.arange(3000),
        "features": list(x),
        "label": (x[:, 0] > x[:, 1]).astype(int),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def sparse(spark):
    rng = np.random.default_rng(0)
    ids = [rng.zipf(1.3, rng.integers(0, 30)) % 200 for _ in range(3000)]
    values = [rng.random(len(row), np.float32) for row in ids]
    labels = [int(3 in row) for row in ids]
    columns = {"feature_ids": ids, "feature_values": values, "label": labels}
    return spark.createDataFrame(pa.table({"id": np.arange(3000)} | columns))


def scores(examples_df, model):
    return score(examples_df, model).select("id", "logits")


@pytest.mark.parametrize(("recipe", "dataset"), RESUME_CASES)
def test_resumed_run_matches_uninterrupted_run(
    spark, tmp_path, request, recipe, dataset
):
    examples_df = request.getfixturevalue(dataset)
    workspace = Workspace(spark, tmp_path)
    with workspace.trainer(
        recipe, examples_df, None, KEY, resume=True
    ) as interrupted_trainer:
        assert interrupted_trainer.resumed_from is None
        for _ in range(3):
            interrupted_trainer.advance()
    partial_checkpoint_dir = tmp_path / "models/checkpoints" / recipe.name / "4"
    partial_checkpoint_dir.mkdir()
    # Simulate an interrupted checkpoint write with a truncated Parquet file.
    (partial_checkpoint_dir / "model.parquet").write_bytes(b"PAR1")

    with workspace.trainer(
        recipe, examples_df.repartition(5), None, KEY, resume=True
    ) as resumed_trainer:
        assert resumed_trainer.resumed_from == 2
        resumed_trainer.run()
    export_checkpoint(workspace.store, recipe.name, version=7)
    exported_model = workspace.store.load(recipe.name)
    assert not any(name.startswith("training/") for name in exported_model.tensors)
    baseline_model = fit(recipe, examples_df, key=KEY)
    assert_same_rows(
        scores(examples_df, exported_model),
        collect_rows(scores(examples_df, baseline_model)),
        1e-12,
    )


@pytest.mark.parametrize(
    ("optimizer", "batch_size", "start", "tolerance"),
    [
        ("sgd", None, "truncated_normal", 1e-12),
        ("ftrl", None, "zeros", 1e-12),
        ("adagrad", 4, "fan_in", 1e-4),
    ],
)
def test_partitioned_weights_match_replicated_weights(
    sparse, monkeypatch, optimizer, batch_size, start, tolerance
):
    monkeypatch.setattr(partitioned, "FAN_IN", 2)
    monkeypatch.setattr(shards, "parallelism", lambda spark: 4)
    optimizer_config = Optimizer(optimizer, 0.1)
    schedule = Schedule(
        optimizer_config,
        steps=2,
        batch_size=batch_size,
        shard_rows=10,
        validate_every=None,
    )
    small_recipe = Recipe(
        "a", SparseSpec(200), Network("wide_and_deep", (4, 3), start=start), schedule
    )
    # With so few rows, some feature ids occur in only one shard and others never occur.
    replicated_model = fit(small_recipe, sparse.filter("id < 60"), key=KEY)
    partitioned_model = fit(
        replace(small_recipe, spec=LARGE_SPARSE_RECIPE.spec),
        sparse.filter("id < 60"),
        key=KEY,
    )
    assert (
        replicated_model.feature_weights is None
        and 50 < partitioned_model.feature_weights.count() < 200
    )
    assert_same_rows(
        scores(sparse, partitioned_model),
        collect_rows(scores(sparse, replicated_model)),
        tolerance,
    )


@pytest.mark.parametrize(
    ("recipe", "dataset"), [(DENSE_RECIPE, "dense"), (SPARSE_SGD_RECIPE, "sparse")]
)
def test_model_is_independent_of_core_count(request, monkeypatch, recipe, dataset):
    examples_df = request.getfixturevalue(dataset)
    logits_dfs = []
    schedule = Schedule(
        Optimizer("momentum", 0.05), steps=2, shard_rows=256, validate_every=None
    )
    for cores in (1, 32):
        monkeypatch.setattr(shards, "parallelism", lambda spark: cores)
        logits_dfs.append(
            scores(
                examples_df,
                fit(replace(recipe, schedule=schedule), examples_df, key=KEY),
            )
        )
    assert_same_rows(logits_dfs[0], collect_rows(logits_dfs[1]), 1e-4)


def test_common_ids_are_not_routed_and_shards_are_not_reshuffled(
    spark, sparse, monkeypatch
):
    monkeypatch.setattr(shards, "parallelism", lambda spark: 4)
    recipe = replace(LARGE_SPARSE_RECIPE, schedule=Schedule(shard_rows=10))
    with partitioned.ShardGroups(
        sparse.filter("id < 80"), recipe, KEY, row_bytes=8
    ) as shard_groups:
        common_ids = shard_groups.common_ids(limit=1000)
        routing_df = shard_groups.routing(
            spark.createDataFrame(pa.table({"feature_no": common_ids}))
        )
        routed_ids = [row.feature_no for row in routing_df.collect()]
        assert (
            1 in common_ids
            and len(set(routed_ids) - set(common_ids)) == len(routed_ids) > 0
        )
        plan = get_physical_plan(shard_groups.frame.groupBy("group_no").count())
        assert "Exchange" not in plan.partition("InMemoryTableScan")[0]


def test_shard_group_size_is_bounded_when_many_examples_share_few_ids(
    sparse, monkeypatch
):
    monkeypatch.setattr(shards, "parallelism", lambda spark: 2)
    monkeypatch.setattr(partitioned, "BUNDLE_BYTES", 100_000)
    recipe = replace(LARGE_SPARSE_RECIPE, schedule=Schedule(shard_rows=100))
    with partitioned.ShardGroups(sparse, recipe, KEY, row_bytes=8) as shard_groups:
        sizes_df = shard_groups.frame.selectExpr(
            "group_no", "row_count", "octet_length(content) AS size"
        )
        _, row_counts, sizes = zip(
            *collect_rows(sizes_df.groupBy("group_no").sum("row_count", "size"))
        )
    assert sum(row_counts) == 3000 and max(sizes) < 150_000


def test_building_a_block_has_low_memory_overhead():
    recipe = replace(SPARSE_SGD_RECIPE, network=Network("wide_and_deep"))
    layout = BlockLayout.of(TrainingProgress.at_start(recipe).state, recipe)
    feature_ids = np.arange(40_000)
    initial_weights = [
        recipe.network.id_rows(name, feature_ids, width, 0)
        for name, width in layout.matrices.items()
    ]
    expected = np.hstack(initial_weights).astype(np.float32)
    trained_ids = np.random.default_rng(0).permutation(feature_ids)[:10_000]
    expected[trained_ids] = trained_ids[:, None]
    rows = pa.Table.from_batches(
        layout.pack(trained_ids, expected[trained_ids]).to_batches(777)
    )
    block, peak_bytes = measure_peak_memory(lambda: layout.block(feature_ids, rows))
    assert np.array_equal(block[0], expected) and peak_bytes < 1.5 * block.nbytes


def test_default_schedule_learns_from_sparse_examples(spark, data_root):
    train_df, validation_df = read_labelled_splits(
        spark, str(data_root / "sf0.01"), "census"
    )
    model = fit(
        Recipe("a", CENSUS, schedule=Schedule(steps=10)), train_df, key=["example_id"]
    )
    scored_df = score(validation_df, model).select("label", "prediction")
    labels, predictions = np.array(collect_rows(scored_df)).T
    assert (labels != predictions).sum() <= 0.65 * min(np.bincount(labels))


def test_predicted_probabilities_match_soft_labels(dense):
    soft_label_expr = "if(label = 1, array(0.2D, 0.8D), array(0.7D, 0.3D))"
    examples_df = dense.selectExpr(
        "id", "array(float(label)) AS features", f"{soft_label_expr} AS label"
    )
    schedule = Schedule(Optimizer("sgd", 0.5), steps=3, validate_every=3)
    recipe = Recipe("soft", DenseSpec(1), Network("lr"), schedule, loss="cross_entropy")
    scored_df = score(examples_df, fit(recipe, examples_df, examples_df, key=KEY))
    expected = collect_rows(examples_df.select("id", "label"))
    assert_same_rows(scored_df.select("id", "probabilities"), expected, 1e-3)


def test_sharding_bounds_shard_size_and_preserves_row_count(dense):
    with Shards(dense, DENSE_RECIPE.spec, KEY, shard_rows=20) as train_shards:
        sizes = train_shards.total(lambda shard: {shard.number: len(shard.y)})
    assert (
        len(sizes) == 150 and sum(sizes.values()) == 3000 and max(sizes.values()) < 45
    )


def test_sharding_without_a_key_avoids_shuffle(spark, small_arrow_batches):
    num_partitions = parallelism(spark)
    ids_df = spark.range(100 * num_partitions, numPartitions=num_partitions)
    examples_df = ids_df.selectExpr("array(float(id)) AS features", "id AS label")
    with Shards(examples_df, DenseSpec(1), shard_values=40) as train_shards:
        assert "Exchange" not in get_physical_plan(train_shards.frame)
        shard_labels = train_shards.total(lambda shard: {"labels": [shard.y]})["labels"]
    assert (
        sorted(np.concatenate(shard_labels)) == list(range(train_shards.rows))
        and max(map(len, shard_labels)) == 21
    )
    assert train_shards.rows == 100 * num_partitions


def test_existing_exports_and_checkpoints_are_not_overwritten(spark, tmp_path, dense):
    workspace = Workspace(spark, tmp_path)
    recipe = replace(DENSE_RECIPE, schedule=Schedule(steps=1))
    train_and_export(recipe, dense, dense, KEY, workspace)
    with pytest.raises(FileExistsError, match="version 1"):
        train_and_export(recipe, dense, None, KEY, workspace, resume=True)
    with pytest.raises(FileExistsError, match="resume"):
        train_and_export(recipe, dense, None, KEY, workspace, version=2)
    with pytest.raises(ValueError, match="another network or optimizer"):
        train_and_export(
            DENSE_RECIPE, dense, None, KEY, workspace, version=2, resume=True
        )


def test_validation_does_not_change_the_weights(dense):
    no_validation_recipe = replace(
        DENSE_RECIPE, schedule=replace(DENSE_RECIPE.schedule, validate_every=None)
    )
    validated_model = fit(DENSE_RECIPE, dense, dense, key=KEY)
    baseline_model = fit(no_validation_recipe, dense, dense, key=KEY)
    assert all(
        np.array_equal(validated_model.tensors[name], baseline_model.tensors[name])
        for name in validated_model.tensors
    )


def test_empty_validation_split_logs_only_training_metrics(spark, tmp_path, dense):
    workspace = Workspace(spark, tmp_path)
    train_and_export(DENSE_RECIPE, dense, dense.limit(0), KEY, workspace)
    history_df = workspace.metric_log.history().selectExpr(
        "step", "train_auc > 0.5", "validate_auc"
    )
    assert_same_rows(history_df, [(2, True, None), (4, True, None)])


def test_time_based_checkpointing(spark, tmp_path, dense):
    store = ModelStore(spark, tmp_path)
    for name, seconds in {"often": 1e-9, "seldom": 3600}.items():
        schedule = Schedule(steps=3, validate_every=2, checkpoint_seconds=seconds)
        fit(
            replace(DENSE_RECIPE, name=name, schedule=schedule),
            dense,
            key=KEY,
            store=store,
        )
    assert store.versions("often", "checkpoint") == [1, 2, 3]
    assert store.versions("seldom", "checkpoint") == [3]


def test_fit_raises_on_empty_input_or_divergence(dense):
    with pytest.raises(ValueError, match="no usable"):
        fit(DENSE_RECIPE, dense.limit(0), key=KEY)
    high_lr_schedule = Schedule(Optimizer("sgd", 1e9), steps=1)
    divergent_recipe = Recipe(
        "wild", DenseSpec(9, None), Network("lr"), high_lr_schedule
    )
    with pytest.raises(FloatingPointError):
        fit(divergent_recipe, dense, key=KEY)


def test_univariate_regression_fits_constant_data_across_restart(spark, tmp_path):
    constant_df = spark.createDataFrame(
        [([1.0, 0.0], 1.0)] * 10, "features array<float>, label double"
    )
    moments = lines.LineMoments.of(constant_df)
    store = ModelStore(spark, tmp_path)
    lines.fit_univariate_regressions("line", moments, store, steps=4)
    tensors = lines.fit_univariate_regressions("line", moments, store).tensors
    assert [tensors["w"][0], tensors["b"][0]] == pytest.approx([0.5030233088] * 2)
    assert tensors["x_scale"].tolist() == [1, 1]


def test_least_squares_handles_constant_collinear_and_small_scale_features(spark):
    features_expr = "array(double(id), 0.1, double(2 * id), id % 7 * 1e-9) AS features"
    examples_df = spark.range(50).selectExpr(
        "id", features_expr, "double(3 * id - id % 7 + 1) AS label"
    )
    model = linear.fit_least_squares("a", examples_df)
    assert_same_rows(
        scores(examples_df, model),
        collect_rows(examples_df.selectExpr("id", "array(label)")),
    )
