"""Test streaming jobs across restarts and micro-batch replays, using synthetic requests."""

import numpy as np
import pytest

from emberfit.models.model import Model
from emberfit.models.network import Network
from emberfit.operators.roc import bucketed_auc
from emberfit.operators.scoring import score
from emberfit.plans.streams import ONLINE_RECIPE
from emberfit.plans.tables import read_labelled_splits
from emberfit.specs import DenseSpec
from emberfit.streaming.keyed_table import SNAPSHOT_INTERVAL, KeyedTable
from emberfit.streaming.learning import OnlineLearner
from emberfit.streaming.monitoring import (
    OUTPUT_SCHEMA,
    AucMonitor,
    LatestMetrics,
    LearningCurves,
)
from emberfit.streaming.scoring import RequestScorer
from emberfit.training.progress import examples_seen
from emberfit.training.recipe import Recipe
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import Tables
from tests.support.wire import encode_event, frame_records

REQUEST_SCHEMA = "request_id bigint, route string, body string"


@pytest.fixture
def follow(spark, tmp_path):
    """Return a runner that streams batches, restarting after each, then replays the last batch."""

    def run(start_query, schema, *batches):
        source_path = str(tmp_path / "source")
        for batch in batches:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode(
                "append"
            ).parquet(source_path)
            start_query(
                spark.readStream.schema(schema).parquet(source_path)
            ).awaitTermination()
        # Delete the last batch's commit log entry to simulate a crash just before it was committed.
        for commit_file in (tmp_path / "progress/commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        replay_query = start_query(spark.readStream.schema(schema).parquet(source_path))
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0]["batchId"] == len(batches) - 1

    return run


def test_each_request_is_processed_exactly_once(spark, tmp_path, follow):
    job = RequestScorer(spark, tmp_path)
    model = Model("a", "lr", {"wide/w": np.eye(2), "wide/b": np.zeros(2)})
    retried = (1, "predict_text", "1,0;0,1")
    invalid = (2, "predict_text", "1,2,3")
    second_batch = [
        retried,
        invalid,
        (3, "predict_json", '{"key": [8], "features": [[1, 2]]}'),
    ]
    follow(
        lambda stream_df: job.start(stream_df, model, 2),
        REQUEST_SCHEMA,
        [retried, retried, invalid],
        second_batch,
    )
    accepted_df = job.responses().accepted.select(
        "request_id", "pos", "example_key", "prediction"
    )
    assert_same_rows(accepted_df, [(1, 0, None, 0), (1, 1, None, 1), (3, 0, 8, 1)])
    rejected_df = job.responses().rejected.select("request_id", "status", "body")
    assert_same_rows(rejected_df, [(2, "wrong_width", "1,2,3")])


def test_streaming_auc_matches_batch_auc(spark, tmp_path, follow):
    rng = np.random.default_rng(0)
    job = AucMonitor(spark, tmp_path)
    run_ids = [2**62 + 1] * 20 + [7] * 40
    rows = [
        (run_id, "train", float(rng.integers(3)), rng.normal(size=3).tolist())
        for run_id in run_ids
    ]
    follow(job.start, OUTPUT_SCHEMA, rows[:30], [(7, "train", None, None)], rows[30:])
    batch_auc_df = bucketed_auc(
        spark.createDataFrame(rows, OUTPUT_SCHEMA), ["run_id", "split"]
    )
    assert_same_rows(job.table.read(), collect_rows(batch_auc_df))


def test_late_file_is_counted_without_overwriting_newer_value(spark, tmp_path, follow):
    job = LatestMetrics(spark, tmp_path)
    newer_batch = [("r/b", "r", frame_records(encode_event(5.0, 20, loss=0.25)))]
    late_batch = [
        (
            "r/a",
            "r",
            frame_records(encode_event(9.0, 10, loss_1=0.5, train_auc=0.75, other=1)),
        )
    ]
    follow(
        job.start,
        "file_path string, run_name string, file_bytes binary",
        newer_batch,
        late_batch,
    )
    expected = [("r", "loss", 20, 5, 0.25, 2), ("r", "train_auc", 10, 9, 0.75, 1)]
    assert_same_rows(job.table.read(), expected)


def test_online_learning_counts_each_row_once(spark, tmp_path, follow):
    job = OnlineLearner(
        spark, tmp_path, Recipe("a", DenseSpec(2), Network(hidden=(3,)))
    )
    retried = (1, "online_train", "1,2,0;2,1,1")
    invalid = (2, "online_train", "1,2,7")
    follow(
        job.start,
        REQUEST_SCHEMA,
        [retried],
        [invalid, retried],
        [retried, (3, "online_train", "0,0,1")],
    )
    assert job.store.versions("a", "checkpoint") == [1, 3]
    assert examples_seen(job.model()) == 3
    assert_same_rows(job.rejected.read(), [(2, "bad_label", "1,2,7")])


@pytest.mark.parametrize("sizes", [[600], [30] * 20, [594] + [1] * 6])
def test_online_learning_is_accurate_across_micro_batch_sizes(
    spark, tmp_path, data_root, sizes
):
    tables = Tables(data_root / "sf0.01")
    job = OnlineLearner(spark, tmp_path, ONLINE_RECIPE)
    rows = iter(tables.labelled("biopsy", "train"))
    schema = "request_id long, features array<float>, label int"
    for batch_id, size in enumerate(sizes):
        batch_rows = [next(rows) for _ in range(size)]
        parsed = [
            (row["example_id"], row["features"], int(row["label"]))
            for row in batch_rows
        ]
        batch_df = spark.createDataFrame(parsed, schema).coalesce(1)
        job.learn(
            batch_df.selectExpr("*", "0 AS pos", "'ok' AS status", "'' AS body"),
            batch_id,
        )

    _, validation_df = read_labelled_splits(spark, tables.folder, "biopsy")
    for version in np.flatnonzero(np.cumsum(sizes) >= 500) + 1:
        scored_df = score(
            validation_df, job.store.load(ONLINE_RECIPE.name, "checkpoint", version)
        )
        labels, predictions = np.array(
            collect_rows(scored_df.select("label", "prediction"))
        ).T
        assert (labels != predictions).sum() <= 0.25 * min(np.bincount(labels))


def test_stream_without_valid_requests_leaves_model_untrained(spark, tmp_path, follow):
    job = OnlineLearner(spark, tmp_path, ONLINE_RECIPE)
    follow(job.start, REQUEST_SCHEMA, [(1, "online_train", "1,2")])
    example_df = spark.createDataFrame([([1.0] * 9,)], "features array<float>")
    assert examples_seen(job.model()) == 0
    assert score(example_df, job.model()).first().prediction in (0, 1)


def test_duplicate_step_keeps_latest_value_by_event_time(spark, tmp_path, follow):
    job = LearningCurves(spark, tmp_path)
    newer_batch = [("r/b", "r", frame_records(encode_event(5.0, 20, loss=0.25)))]
    older_batch = [
        (
            "r/a",
            "r",
            frame_records(
                encode_event(1.0, 10, loss=1.0), encode_event(2.0, 20, loss=0.5)
            ),
        )
    ]
    follow(
        job.start,
        "file_path string, run_name string, file_bytes binary",
        newer_batch,
        older_batch,
    )
    assert_same_rows(
        job.table.read(), [("r", 10, "loss", 1, 1), ("r", 20, "loss", 5, 0.25)]
    )


def test_keyed_table_ignores_replays_and_incomplete_writes(spark, tmp_path):
    schema = "key int, value string"
    table = KeyedTable(spark, tmp_path, schema, ["key"])
    assert table.read().isEmpty()
    (tmp_path / "batch=1/attempt=broken").mkdir(parents=True)
    changes = [
        (0, 1, "old"),
        (1, 2, "kept"),
        (1, 2, "replayed"),
        (SNAPSHOT_INTERVAL, 3, "folded"),
    ]
    for batch_id, *row in [*changes, (SNAPSHOT_INTERVAL + 1, 1, None)]:
        table.upsert(spark.createDataFrame([row], schema), batch_id)
    assert_same_rows(table.read(), [(1, None), (2, "kept"), (3, "folded")])
    assert not any("batch=1/" in path for path in table.read().inputFiles())
