"""Test recovery from task failures. The retry test uses a subprocess for a retry-enabled session."""

import subprocess
import sys
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext

from emberfit import storage
from emberfit.runtime import build_session, shared_folder
from emberfit.sources import writers
from emberfit.specs import DenseSpec
from emberfit.training.recipe import Recipe, Schedule
from emberfit.training.trainer import Trainer, fit


def write_with_failing_tasks(output_dir):
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
        "spark.checkpoint.dir": output_dir,
    }
    spark = build_session("local[2,3]", conf)
    spark.sparkContext.setLogLevel("OFF")

    def render(batch):
        is_second_half = batch["id"][0].as_py() % 100 >= 50
        if is_second_half and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up failure after part of a file has been written")
        return pc.cast(batch["line"], pa.binary())

    df = spark.range(200, numPartitions=2).selectExpr(
        "id",
        "string(id DIV 30) AS file_path",
        "concat(id, ' ') AS line",
        "if(id % 20 = 0, struct(id), NULL) AS rejection",
    )
    for result in (
        writers.write_ordered_files(df, f"{output_dir}/files", "id", render),
        writers.write_shards(df, f"{output_dir}/shards", ".txt", render),
    ):
        assert sorted(row["id"] for row in result.rejected.collect()) == list(
            range(0, 200, 20)
        )


def test_retried_tasks_leave_no_partial_or_duplicate_output(tmp_path):
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    for output_dir in ("files", "shards"):
        content = "".join(
            path.read_text() for path in sorted((tmp_path / output_dir).iterdir())
        )
        assert content.split() == list(map(str, range(200)))


def test_concatenate_succeeds_if_previous_attempt_moved_part_file(tmp_path):
    (tmp_path / "piece").write_bytes(b"abc")
    part_uri = f"file:{tmp_path}/piece"
    target_uri = f"file:{tmp_path}/whole"
    for _ in range(2):
        writers._concatenate_files([part_uri], target_uri, size=3)
    with pytest.raises(FileNotFoundError):
        writers._concatenate_files([part_uri], target_uri, size=4)


def test_failed_write_preserves_existing_file(tmp_path):
    (tmp_path / "kept").write_text("old")
    with suppress(OSError), storage.replace_file(f"file:{tmp_path}/kept") as stream:
        stream.write(b"new")
        raise OSError
    assert [path.read_text() for path in tmp_path.iterdir()] == ["old"]


def test_training_produces_same_weights_after_cache_eviction(spark):
    columns = (
        "id",
        "array(float(sin(id)), float(cos(id))) AS features",
        "id % 2 AS label",
    )
    examples_df = spark.range(20_000).selectExpr(*columns)
    recipe = Recipe("a", DenseSpec(2), schedule=Schedule(steps=2))
    with Trainer(recipe, examples_df, key=["id"]) as trainer:
        trainer.advance()
        spark.catalog.clearCache()
        actual = trainer.run().tensors
    expected = fit(recipe, examples_df, key=["id"]).tensors
    assert all(np.array_equal(actual[name], expected[name]) for name in expected)


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert shared_folder(spark) == storage.resolve_uri(
        spark, spark.conf.get("spark.checkpoint.dir")
    )


if __name__ == "__main__":
    write_with_failing_tasks(sys.argv[1])
