"""Read text files into rows of ``file_path``, ``line_no`` (1-based) and ``line_text``."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.functions.text import matches_glob
from emberfit.operators.ordering import running_totals
from emberfit.runtime import truncate_lineage, parallelism, union_all
from emberfit.sources.files import split_paths, is_hidden, list_files, load_files

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_MAX_BROADCAST_SPLITS = 1_000_000
_LINES_PER_CHUNK = 1 << 16


def read_lines(
    spark: SparkSession, paths: str, suffix: str = "", files: DataFrame | None = None
) -> DataFrame:
    """Read numbered lines, with ``entry_no``, from the files listed by :func:`list_files`.

    Pass ``files`` to reuse an existing listing. LF is the only line separator. Spark splits large
    files as usual; a first pass counts the lines per split, so they can be numbered without a
    shuffle. Hidden files are read whole.
    """
    # Pin this setting: its default tracks the live executor count, so the two passes could
    # otherwise use different splits.
    if spark.conf.get(_MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(_MIN_SPLITS_SETTING, parallelism(spark))
    files, entries = (
        list_files(spark, paths, suffix) if files is None else files
    ), split_paths(paths)

    def read_entry(entry_no: int, hidden: bool) -> DataFrame:
        hidden_files = files.filter(is_hidden() & (F.col("entry_no") == entry_no))
        lines = (
            _explode_loaded_files(hidden_files)
            if hidden
            else _read_numbered_lines(spark, entries[entry_no], suffix)
        )
        return lines.withColumn("entry_no", F.lit(entry_no))

    file_groups = files.select("entry_no", is_hidden()).distinct().collect()
    return union_all(read_entry(*group) for group in sorted(file_groups))


def _explode_loaded_files(files: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("file_bytes").cast("string"), r"\n\z", "")
    loaded = load_files(files.filter(F.col("file_size") > 0))
    lines = loaded.select("file_path", F.posexplode(F.split(text, "\n")))
    return lines.selectExpr("file_path", "pos + 1L AS line_no", "col AS line_text")


def _read_numbered_lines(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    is_file = storage.file_size(storage.resolve_uri(spark, path)) is not None
    glob_filter = "*" if is_file else f"*{suffix}"
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=glob_filter)
    lines = reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    file_window = Window.partitionBy("uri").orderBy("split_start")
    lines_before = F.sum("line_count").over(file_window) - F.col("line_count")
    file_path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    splits = truncate_lineage(
        lines.groupBy("uri", "split_start")
        .agg(F.count("*").alias("line_count"), F.min("serial").alias("first_serial"))
        .withColumns({"file_path": file_path, "lines_before": lines_before})
    )
    if splits.count() <= _MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    split_pos = F.col("serial") - F.col("first_serial") + 1
    line_no = F.when(
        split_pos.between(1, F.col("line_count")), F.col("lines_before") + split_pos
    )
    line_no = line_no.otherwise(
        F.raise_error("the files were split differently when counted")
    )
    numbered = lines.join(splits, ["uri", "split_start"], "left")
    return numbered.select("file_path", line_no.alias("line_no"), "line_text")


def union_matching_lines(lines: DataFrame, patterns: str) -> DataFrame:
    """Return the union of the lines whose file path matches each comma-separated glob pattern.

    Adds ``entry_no`` and ``scan_pos``, and strips a trailing carriage return. A file that matches
    two patterns is included twice.
    """
    conditions = [
        matches_glob(F.col("file_path"), pattern.strip())
        for pattern in patterns.split(",")
    ]
    entry_nos = F.array(
        *(F.when(condition, entry_no) for entry_no, condition in enumerate(conditions))
    )
    matched = lines.filter(reduce(or_, conditions)).select(
        F.explode(entry_nos).alias("entry_no"),
        "file_path",
        "line_no",
        F.regexp_replace("line_text", r"\r\z", "").alias("line_text"),
    )
    return with_scan_position(matched.filter(F.col("entry_no").isNotNull()))


def with_scan_position(lines: DataFrame) -> DataFrame:
    """Add ``scan_pos``, a 0-based global index ordered by entry, file path and line number.

    Lines are ranked within chunks of each file, and chunk offsets are computed over range
    partitions, so neither a very large file nor a very long file list ends up in a single task.
    """
    chunk_keys = ["entry_no", "file_path", "_part"]
    lines = lines.withColumn("_part", F.expr(f"line_no DIV {_LINES_PER_CHUNK}"))
    chunk_sizes = lines.groupBy(chunk_keys).count().repartitionByRange(*chunk_keys)
    partitioned = truncate_lineage(
        chunk_sizes.withColumn("range", F.spark_partition_id())
    )
    ends = running_totals(
        partitioned, {"end": F.col("count")}, order=chunk_keys, bucket=F.col("range")
    )
    starts = ends.select(*chunk_keys, (F.col("end") - F.col("count")).alias("scan_pos"))
    rank = F.row_number().over(Window.partitionBy(chunk_keys).orderBy("line_no")) - 1
    indexed = lines.join(starts, chunk_keys).withColumn(
        "scan_pos", F.col("scan_pos") + rank
    )
    return indexed.drop("_part")
