"""Test line reading and CSV, LIBSVM and request body parsing. Malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from emberfit.sources import requests
from emberfit.sources.csv import CsvLayout, to_csv_line
from emberfit.sources.libsvm import LibsvmLayout
from emberfit.sources.lines import union_matching_lines, read_lines
from emberfit.sources.quarantine import is_ok
from emberfit.specs import DenseSpec
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.texts import to_finite_float32


def assert_lines_parsed(spark, layout, cases):
    """Assert that each line in `cases` parses to its expected columns, or error status if invalid."""
    lines_df = spark.createDataFrame(
        list(enumerate(cases, 2)), "line_no bigint, line_text string"
    )
    parsed_df = layout.parse(lines_df)
    columns = [
        name for name in parsed_df.columns if name.startswith(("label", "feature"))
    ]
    nulls = [None] * len(columns)
    expected = [
        (
            (line_no, line, case, *nulls)
            if isinstance(case, str)
            else (line_no, None, "ok", *case)
        )
        for line_no, (line, case) in enumerate(cases.items(), 2)
    ]
    assert_same_rows(
        parsed_df.select("line_no", "line_text", "status", *columns), expected, 0
    )


def assert_requests_parsed(spark, route, parse, cases, *columns):
    """Assert that each body in `cases` parses to its expected examples, or error status if invalid."""
    request_rows = [(request_id, route, body) for request_id, body in enumerate(cases)]
    parsed_df = parse(
        spark.createDataFrame(
            request_rows, "request_id bigint, route string, body string"
        )
    )
    expected = []
    for request_id, (body, case) in enumerate(cases.items()):
        if isinstance(case, str):
            expected.append((request_id, case, body, None, *[None] * len(columns)))
        else:
            expected += [
                (request_id, "ok", None, pos, *example)
                for pos, example in enumerate(case)
            ]
    examples_df = requests.explode_examples(parsed_df)
    assert_same_rows(
        examples_df.select("request_id", "status", "body", "pos", *columns), expected, 0
    )


def test_csv_accepts_only_finite_decimal_numbers(spark):
    invalid_values = (
        "",
        "4f",
        "NaN",
        "inf",
        "1e39",
        "0x1p3",
        "1_0",
        "٣",
        "2 5",
        "1\n",
        "\x0b1",
        ".",
        "--1",
    )
    cases = {f"1,{text},0": "bad_feature" for text in invalid_values} | {
        " +.5\t, 2.e1 ,-7\r": (-7, [0.5, 20]),
        "0.1,+1": (1, [to_finite_float32(0.1)]),
        "1,1.0": "bad_label",
        "1,9223372036854775808": "bad_label",
        "7": "wrong_width",
        "": "wrong_width",
    }
    assert_lines_parsed(spark, CsvLayout(), cases)


def test_csv_defaults_fill_empty_fields(spark):
    cases = {
        ",,": (0, [1, 1]),
        "2, \t,3": (2, [1, 3]),
        "2,3,\r": (2, [3, 1]),
        ",": "wrong_width",
    }
    assert_lines_parsed(spark, CsvLayout(2, "first", default=1.0), cases)


def test_csv_skips_leading_and_trailing_fields(spark):
    layout = CsvLayout(1, label_type="float", leading_fields=1, trailing_fields=None)
    cases = {"id,1,2.5": (2.5, [1]), ",1,2,?,?": (2, [1])}
    cases |= {"1,2": "wrong_width", "1,2,": "bad_label"}
    assert_lines_parsed(spark, layout, cases)


def test_csv_round_trips_image_sized_line(spark):
    features = F.transform(
        F.sequence(F.lit(1), F.lit(512 * 512)), lambda n: (1 / n).cast("float")
    )
    lines_df = spark.range(1).select(features.alias("written"))
    lines_df = lines_df.withColumn(
        "line_text", to_csv_line(F.lit(1), F.col("written"), "last")
    )
    assert (
        CsvLayout().parse(lines_df).filter("features = written AND label = 1").count()
        == 1
    )


def test_filtering_by_status_does_not_reparse(spark):
    lines_df = spark.createDataFrame([("1,2",)], "line_text string")
    assert (
        get_physical_plan(CsvLayout().parse(lines_df).filter(is_ok())).count("split(")
        == 1
    )


def test_strict_libsvm(spark):
    cases = {
        "+1  9:1\t0:2.5e-1 9:0 -3:4 \r": (1, [9, 0, 9, -3], [1, 0.25, 0, 4]),
        " -1\r": (-1, [], []),
        "1" + f" {2**40}:1" * 20_000: (1, [2**40] * 20_000, [1] * 20_000),
        "": "bad_label",
        "1.0 1:1": "bad_label",
        "1 1:1 17": "bad_token",
        "1 1:1:1": "bad_token",
        "1 :1": "bad_token",
        f"1 {2**63}:1": "bad_id",
        "1 1:1e39": "bad_value",
    }
    assert_lines_parsed(spark, LibsvmLayout(), cases)


def test_lenient_libsvm_skips_only_tokens_without_a_colon(spark):
    cases = {
        "1.5 ü 3:1 17 # note": (1.5, [3], [1]),
        "1 a:1": "bad_token",
        "2:1 3:1": "bad_label",
    }
    assert_lines_parsed(spark, LibsvmLayout("float", skip_bare_tokens=True), cases)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_across_splits(spark, tmp_path, small_splits):
    lines = ["" if i % 7 == 0 else f"line\r{i}\r" for i in range(300)]
    (tmp_path / "a+b c.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "other.CSV").write_text("skipped")
    lines_df = read_lines(
        spark, f"{tmp_path},{tmp_path}/missing/*,{tmp_path}/a*", ".csv"
    )
    path = f"file:{tmp_path}/a+b c.csv"
    expected = [
        (path, line_no, text, pattern_index)
        for line_no, text in enumerate(lines, 1)
        for pattern_index in (0, 2)
    ]
    assert lines_df.rdd.getNumPartitions() > 20
    assert_same_rows(lines_df, expected)
    for paths, suffix in ((f"{tmp_path}/missing", ""), (tmp_path, ".libsvm")):
        with pytest.raises(FileNotFoundError):
            read_lines(spark, paths, suffix)


def test_reads_hidden_files_but_skips_hidden_directories(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    hidden_files = {
        "_d.csv": "1\n\n",
        ".e.csv": "2",
        "_empty.csv": "",
        "_temporary/g.csv": "4",
    }
    files = hidden_files | {"f.csv": "3"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    lines_df = read_lines(spark, tmp_path, ".csv").select("line_no", "line_text")
    assert_same_rows(lines_df, [(1, "1"), (2, ""), (1, "2"), (1, "3")])


def test_glob_wildcard_does_not_match_across_directories(spark):
    rows = [("a/x.csv", 2**40, "far"), ("a/x.csv", 1, "near\r")]
    rows += [("a/b/y.csv", 1, ""), ("a/xcsv", 1, "")]
    lines_df = spark.createDataFrame(
        rows, "file_path string, line_no bigint, line_text string"
    )
    matched_df = union_matching_lines(lines_df, "a/*.csv,b/*,a/x.csv").select(
        "scan_pos", "line_text"
    )
    assert_same_rows(matched_df, enumerate(["near", "far", "near", "far"]))


def test_json_requests(spark):
    valid_body = '{"key": [1], "features": [[2]]}'
    cases = {
        ' {"features": [[2e0], [3]], "x": {}, "key": [7, 7.5]}\n': [
            (7, [2]),
            (7.5, [3]),
        ],
        '{"key": [], "features": []}': [],
        '{"key": [1, 2], "features": [[1]]}': "unequal_lengths",
        '{"key": [1, 2], "features": [[1], [1, 2]]}': "uneven_rows",
        '{"key": [1], "features": [[]]}': "uneven_rows",
        '{"key": [null], "features": [[1]]}': "bad_key",
        '{"key": [1], "features": [null]}': "bad_feature",
        '{"key": [1], "features": [[1e39]]}': "bad_feature",
    }
    malformed = [
        None,
        "",
        "null",
        valid_body[:-1],
        f"{valid_body} x",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
    ]
    malformed += [
        f"{valid_body}]}}",
        f"{valid_body}] junk }}",
        f'{valid_body},{{"_seal": ""}}]',
    ]
    replacements = [("key", "KEY"), ('"', "'"), ("2", '"2"'), ("2", "NaN")]
    malformed += [valid_body.replace(*replacement) for replacement in replacements]
    cases |= dict.fromkeys(malformed, "unreadable_body")
    assert_requests_parsed(
        spark, "predict_json", requests.parse_dense, cases, "example_key", "features"
    )


def test_request_body_must_be_a_single_json_object(spark):
    rng = random.Random(0)
    valid_body = '{"key":[1],"features":[[2]],"x":{"y":[]}}'
    bodies = set()
    while len(bodies) < 5000:
        body = list(valid_body)
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice(
                [0, len(body), rng.randint(valid_body.index('"x"'), len(body))]
            )
            body[pos : pos + rng.randint(0, 1)] = rng.choice(
                [*'{}[],:" \n1x', "", "]}", "null"]
            )
        bodies.add("".join(body))

    def is_valid_body(body):
        try:
            return "key" in json.loads(body).keys()
        except (ValueError, AttributeError):
            return False

    requests_df = spark.createDataFrame(
        [("predict_json", body) for body in bodies], ["route", "body"]
    )
    result_df = requests.parse_dense(requests_df).select("body", is_ok())
    assert_same_rows(result_df, [(body, is_valid_body(body)) for body in bodies])


def test_text_requests(spark):
    cases = {"1, 2;3,4 ": [(None, [1, 2]), (None, [3, 4])], "1;2,3": "uneven_rows"}
    cases |= {"1;": "bad_feature", "": "bad_feature", None: "unreadable_body"}
    assert_requests_parsed(
        spark, "predict_text", requests.parse_dense, cases, "example_key", "features"
    )


def test_labelled_requests(spark):
    def parse(requests_df):
        return requests.parse_labelled(requests_df, DenseSpec(2))

    cases = {"1,2,1;3,4, 0": [([1, 2], 1), ([3, 4], 0)], "1,2,1;1,1": "wrong_width"}
    cases |= {"1,2,2": "bad_label", "1,2,1.0": "bad_label", "": "bad_feature"}
    assert_requests_parsed(spark, "online_train", parse, cases, "features", "label")


def test_sparse_requests(spark):
    def make_body(**overrides):
        entries = {
            "indexs": [[2, 9], [0, 0], [2, 1]],
            "ids": [4, 0, 3],
            "values": [1, 2, 0.5],
        }
        return json.dumps({"keys": [5, 5, 6], "shape": [3, 5]} | entries | overrides)

    def parse(requests_df):
        return requests.parse_sparse(requests_df, width=5)

    cases = {
        make_body(): [(5, [0], [2]), (5, [], []), (6, [3, 4], [0.5, 1])],
        make_body(keys=[], shape=[0, 5], indexs=[], ids=[], values=[]): [],
        make_body(shape=[3, 6]): "wrong_shape",
        make_body(keys=[5, 5, 6.5]): "bad_key",
        make_body(ids=[4, 0]): "unequal_lengths",
        make_body(indexs=[[3, 0], [0, 0], [2, 1]]): "bad_coordinate",
        make_body(indexs=[[0], [0, 0], None]): "bad_coordinate",
        make_body(indexs=[[2, 1], [0, 0], [2, 1]]): "repeated_coordinate",
        make_body(ids=[5, 0, 3]): "bad_id",
        make_body(values=[1, None, 2]): "bad_value",
    }
    columns = "example_key", "feature_ids", "feature_values"
    assert_requests_parsed(spark, "predict_sparse", parse, cases, *columns)
