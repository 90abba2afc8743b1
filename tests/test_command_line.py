"""Test CLI commands on real files. All data, including malformed records, is synthetic."""

import numpy as np
import pytest

from emberfit.cli.main import main
from emberfit.jobs.train import Workspace
from emberfit.operators.history import METRIC_TAGS
from emberfit.sources.requests import REQUEST_SCHEMA
from emberfit.streaming.monitoring import LatestMetrics, LearningCurves
from tests.support import scans, wire
from tests.support.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def write(tmp_path):
    def write_file(name, content):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )

    return write_file


@pytest.fixture
def grades(write):
    x = np.random.default_rng(0).integers(1, 11, (300, 2))
    write("text/all.csv", "".join(f"{a},{b},{int(a > b)}\n" for a, b in x) + "1,?,0\n")


def read_examples(*paths):
    payloads, status = wire.unframed(b"".join(path.read_bytes() for path in paths))
    assert status == "ok"
    return list(map(wire.parse_example, payloads))


def rejected(spark, output_dir):
    return spark.read.parquet(str(max((output_dir / "_rejected").iterdir())))


def test_rerun_overwrites_each_converted_file(spark, tmp_path, run, write):
    write("in/deep/a b.csv", "1,2,0\n\n3,4,1\n")
    write("in/only dirt.csv", "x,y,z\n")
    write("in/skipped.CSV", "1,2,0\n")
    write("out/unrelated", "stays")
    for _ in range(2):
        run("csv-to-tfrecords @in @out")
    expected = [{"features": ("float", [1, 2]), "label": ("int64", [0])}]
    expected += [{"features": ("float", [3, 4]), "label": ("int64", [1])}]
    output_dir = tmp_path / "out"
    assert read_examples(output_dir / "deep/a b.csv.tfrecords") == expected
    assert read_examples(output_dir / "only dirt.csv.tfrecords") == []
    names = {path.name for path in output_dir.iterdir()}
    assert names == {"deep", "only dirt.csv.tfrecords", "unrelated", "_rejected"}
    expected_rejected = [
        ("deep/a b.csv", 2, "wrong_width"),
        ("only dirt.csv", 1, "bad_feature"),
    ]
    assert_same_rows(
        rejected(spark, output_dir).select("file_path", "line_no", "status"),
        expected_rejected,
    )


def test_inputs_without_examples_produce_empty_output_files(tmp_path, run, write):
    for name, text in {"empty": "", "header": "x,y\n", "full": "x,y\n1,0\n"}.items():
        write(f"in/{name}.csv", text)
        write(
            f"out/{name}.csv.tfrecords",
            wire.frame_records(wire.example(), wire.example()),
        )
    run("csv-to-tfrecords @in @out --header")
    counts = [
        len(read_examples(path)) for path in sorted(tmp_path.glob("out/*.tfrecords"))
    ]
    assert counts == [0, 1, 0]


def test_split_convert_and_train_end_to_end(spark, tmp_path, run, grades):
    run("split-csv @text @split --label-position last")
    for split in ("train", "test"):
        run(f"csv-to-shards @split/{split} @{split}")
    assert len(read_examples(*tmp_path.glob("train/*.tfrecords"))) == 270
    schedule_args = "--steps 3 --rate 0.1"
    run(
        f"dense @work --width 2 --label-type float --train @train --validation @test {schedule_args}"
    )
    assert (
        Workspace(spark, tmp_path / "work")
        .metric_log.history()
        .first()
        .validate_accuracy
        > 0.8
    )
    for command, job in {
        "stream-metrics": LatestMetrics,
        "stream-curves": LearningCurves,
    }.items():
        run(f"{command} @work/events @{command}")
        metrics_df = (
            job(spark, tmp_path / command)
            .table.read()
            .select("run_name", "tag", "step")
        )
        assert_same_rows(metrics_df, [("model", tag, 3) for tag in METRIC_TAGS])
    run("release-next @work/models @work/models model")
    assert Workspace(spark, tmp_path / "work").store.versions("model") == [1, 2]


def test_exported_libsvm_is_converted(spark, tmp_path, run):
    schema = "label bigint, feature_ids array<bigint>, feature_values array<float>"
    spark.createDataFrame([(1, [7], [0.5]), (0, [], [])], schema).write.parquet(
        f"{tmp_path}/table"
    )
    run("export-libsvm @table @text")
    run("libsvm-to-shards @text @records")
    records = read_examples(*tmp_path.glob("records/*.tfrecords"))
    assert sorted(record["ids"][1] for record in records) == [[], [7]]


def test_large_file_conversion_preserves_order_across_partitions(
    spark, tmp_path, run, write
):
    write("in/a.libsvm", "".join(f"{i} {i}:1\n" for i in range(2000)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run("libsvm-to-tfrecords @in @out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    records = read_examples(tmp_path / "out/a.libsvm.tfrecords")
    assert [record["ids"] for record in records] == [
        ("int64", [i]) for i in range(2000)
    ]


def test_shards_are_published_once(spark, tmp_path, run, write):
    write("in/a.libsvm", "1.5 3:1 note\n0\n1 x:1\n")
    run("libsvm-to-shards @in @out")
    with pytest.raises(SystemExit, match="already holds a result"):
        run("libsvm-to-shards @in @out")
    records = read_examples(*(tmp_path / "out").glob("*.tfrecords"))
    assert sorted(record["label"] for record in records) == [
        ("float", [0]),
        ("float", [1.5]),
    ]
    assert (tmp_path / "out/_SUCCESS").exists()
    rejected_df = rejected(spark, tmp_path / "out").select(
        "line_no", "status", "line_text"
    )
    assert_same_rows(rejected_df, [(3, "bad_token", "1 x:1")])


def test_verify_and_preview(run, write, capfd):
    record = wire.frame_records(wire.example(features=wire.encode_float_feature(2.5)))
    write("sound/a.tfrecords", record)
    write("cut/b.tfrecords", record[:-1])
    assert (run("verify @sound"), run("verify @sound,@cut"), run("preview @sound")) == (
        0,
        1,
        0,
    )
    stdout = capfd.readouterr().out
    assert "truncated" in stdout and "[2.5]" in stdout


def test_split_writes_each_row_to_either_train_or_test(tmp_path, run, write):
    lines = [f"{i % 3},{i}.5" for i in range(25)]
    write("in.csv", "\n".join(lines))
    run("split-csv @in.csv @out --fraction 0.8")
    train, test = (
        "".join(
            path.read_text() for path in sorted(tmp_path.glob(f"out/{split}/part-*"))
        ).split()
        for split in ("train", "test")
    )
    assert (
        len(train) == 20
        and sorted(train + test) == sorted(lines)
        and train + test != lines
    )


def test_dicom_conversion_and_training(spark, tmp_path, run, write):
    write("scans/a.dcm", scans.encode_scan(np.array([[-1, 2], [3, 4]], "<i2"), b"p1"))
    write("scans/b.dcm", scans.encode_scan(np.ones((2, 2), "<i2"), b"p2"))
    write("scans/empty.dcm", b"")
    write("labels.csv", "id,cancer\r\np1,0\r\np1,1\r\np1,\r\nP2,1\r\n")
    run("dicom-to-csv @scans @labels.csv @lines --records @records")
    assert (tmp_path / "lines/a.dcm.csv").read_text() == "1,-1,2,3,4\n"
    assert read_examples(tmp_path / "records/a.dcm.csv.tfrecords")[0]["features"][
        1
    ] == [-1, 2, 3, 4]
    rejected_df = rejected(spark, tmp_path / "lines").select("file_path", "status")
    assert_same_rows(rejected_df, [("b.dcm", "unlabelled"), ("empty.dcm", "not_dicom")])
    run("read-dicom @scans @table")
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3
    run("train-scans @work @scans @scans @labels.csv --steps 1")
    model = Workspace(spark, tmp_path / "work").store.load("model")
    assert model.tensors["out/w"].shape == (512, 2)


def test_dense_model_training_and_inference_end_to_end(
    spark, tmp_path, run, grades, capfd
):
    with pytest.raises(SystemExit, match="no complete checkpoint"):
        run("dense @work --mode export")
    run("csv-to-tfrecords @text @records")
    run(
        "dense @work --width 2 --train @records --validation @records/* --steps 3 --rate 0.1"
    )
    run("event-logs @work @logs")
    [log_path] = (tmp_path / "logs/model").iterdir()
    steps_and_tags = [
        wire.parse_scalars(payload)[0][2:4]
        for payload in wire.unframed(log_path.read_bytes())[0]
    ]
    assert sorted(steps_and_tags) == [(3, tag) for tag in METRIC_TAGS]

    run("dense @work --mode export --version 2")
    run(
        "dense @work --mode inference --width 2 --format csv --data @text --result @result"
    )
    assert "|   300|       1|" in capfd.readouterr().out
    probabilities_df = spark.read.csv(str(tmp_path / "result/predictions"), header=True)
    assert probabilities_df.columns == ["file_path", "line_no", "p0", "p1"]
    assert probabilities_df.count() == 300

    run("score-csv @work/models model 2 @text @scores --width 2")
    assert spark.read.parquet(str(tmp_path / "scores/outcome=accepted")).count() == 300
    body = '{"key": [1, 2], "features": [[9, 1], [1, 9]]}'
    request = (1, None, "predict_json", "model", None, None, None, body)
    spark.createDataFrame([request], REQUEST_SCHEMA).write.parquet(
        str(tmp_path / "requests")
    )
    run("answer-requests @work/models @requests @answers")
    run("stream-scores @requests @stream @work/models --width 2")
    for output_dir in ("answers/dense", "stream/responses"):
        responses_df = spark.read.parquet(str(tmp_path / output_dir))
        assert_same_rows(
            responses_df.select("example_key", "prediction"), [(1, 1), (2, 0)]
        )


def test_sparse_walkthrough_resumes_without_rewriting_outputs(
    tmp_path, run, write, capfd
):
    write(
        "text/a.libsvm", "".join(f"{i % 2} {i % 2}:1 {i + 2}:1\n" for i in range(100))
    )
    command = "sparse @work --mode walkthrough --train @text --validation @text --model lr --rate 0.5"
    run(f"{command} --steps 1")
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*") if path.is_file()
    }
    run(f"{command} --steps 1")
    run(f"{command} --steps 2 --version 2")
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert {path.name for path in (tmp_path / "work/predictions").iterdir()} == {
        "1",
        "2",
    }
    run(
        "sparse @work --mode inference --data @work/records/validation --result @result"
    )
    assert "|   100|       0|     1.0|" in capfd.readouterr().out


def test_lines_are_fitted_and_exported(spark, tmp_path, run, write):
    write("text/ones.csv", "1,1\n" * 10 + "1,?\n")
    run("train-lines @work @text")
    tensors = Workspace(spark, tmp_path / "work").store.load("lines").tensors
    assert [*tensors["w"], *tensors["b"]] == pytest.approx([0.5030233088] * 2)


def test_index_option_selects_single_baseline(run, grades, capfd):
    run("baselines @text @text --width 2 --index 10")
    stdout = capfd.readouterr().out
    assert "linear_discriminant" in stdout and "decision_tree" not in stdout


def test_conform_strict_mode_writes_nothing_if_any_row_is_invalid(spark, tmp_path, run):
    rows = [("a", [1.0], 1.0), ("a", [], 1.0)]
    spark.createDataFrame(rows, ["dataset", "features", "label"]).write.parquet(
        f"{tmp_path}/in"
    )
    with pytest.raises(SystemExit, match="wrong_width"):
        run("conform-examples @in @out a:1:2 --strict")
    assert not (tmp_path / "out").exists()
    run("conform-examples @in @out a:1:2")
    outcomes_df = spark.read.parquet(f"{tmp_path}/out").select("outcome", "status")
    assert_same_rows(outcomes_df, [("accepted", "ok"), ("rejected", "wrong_width")])


def test_event_logs_are_read_in_batch_and_streaming_modes(spark, tmp_path, run, write):
    events = wire.encode_event(1.0, 10, loss=2), wire.encode_event(2.0, 20, loss=1)
    write("logs/first/events", wire.frame_records(*events))
    run("metric-history @logs @out")
    history_df = spark.read.parquet(f"{tmp_path}/out/history").select(
        "run_name", "step", "loss"
    )
    assert_same_rows(history_df, [("first", 10, 2), ("first", 20, 1)])
    run("stream-metrics @logs @stream")
    latest_df = LatestMetrics(spark, tmp_path / "stream").table.read()
    assert_same_rows(latest_df, [("first", "loss", 20, 2, 1, 2)])


def test_queries_are_described_and_run_by_name(spark, tmp_path, run, built, capfd):
    with pytest.raises(SystemExit, match="0"):
        run("query --help")
    assert "Trace the ROC curve" in capfd.readouterr().out
    run(f"query split_by_key {built.folder} @out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        built.rows("sparse_examples")
    )


@pytest.mark.parametrize(
    "option", ["--model", "--loss", "--optimizer", "--format", "--mode"]
)
def test_unknown_option_values_are_rejected(run, option):
    with pytest.raises(SystemExit):
        run(f"dense @work --train @text {option} unheard-of")
