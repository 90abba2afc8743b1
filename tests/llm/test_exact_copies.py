"""Test exact deduplication and its grouping helpers."""

import pytest
from pyspark.sql import functions as F

from emberfit.llm import queries, queries_sql
from emberfit.llm.corpus import join_decisions
from emberfit.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from emberfit.llm.grouping import prefilter_by_ids, with_group_aggregates
from tests.llm.support import TEXT_SCHEMA, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows


def test_query_matches_sql(spark, corpus):
    expected = corpus.sql(queries_sql.EXACT_DUPLICATES).to_pylist()
    result = queries.exact_duplicates(spark, corpus.folder)
    assert_same_rows(result, [tuple(row.values()) for row in expected])


def test_each_dedup_stage_resolves_collisions_from_previous_stage(spark):
    rows = [
        (9, "a b c"),
        (4, "a\t\n b\vc"),
        (1, "a b d"),
        (2, "x b c"),
        (3, "a b c "),
        (5, None),
    ]
    rows += [(6, ""), (7, " "), (8, "twice"), (8, "twice"), (None, "a b c")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (1, 2, 3, 7)]
    duplicates = [(9, 4, 2, False), (4, 4, 2, True), (5, 5, 2, True), (6, 5, 2, False)]
    assert_same_rows(
        find_exact_duplicates(docs, prefix_bytes=3),
        singletons + duplicates + [(8, 8, 2, True)] * 2,
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(deduplicated_df)) == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
    ]


def test_deduplication_does_not_shuffle_texts(spark, without_broadcasts_or_coalescing):
    docs = spark.range(0, 90, numPartitions=3).selectExpr(
        "id AS doc_id", "string(id DIV 2) text"
    )
    partition_ids_df = drop_exact_duplicates(docs).select(
        "doc_id", F.spark_partition_id()
    )
    assert_same_rows(
        partition_ids_df, [(doc_id, doc_id // 30) for doc_id in range(0, 90, 2)]
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(2, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_decisions_are_broadcast_only_within_threshold(spark, bound, join):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, None), (2, None), (None, "b")], TEXT_SCHEMA
    )
    decisions_df = spark.createDataFrame([(1, 3), (9, 1)], "doc_id bigint, copies int")
    for how, expected in {"inner": [(1, "a", 3)], "left_anti": [(2, None)]}.items():
        joined_df = join_decisions(docs, decisions_df, how, max_broadcast_ids=bound)
        assert join in joined_df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(joined_df, expected)


def test_skewed_key_is_spread_across_partitions(
    spark, without_broadcasts_or_coalescing
):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 > 0, id, 0) AS key")
    joined_df = with_group_aggregates(df, ["key"], F.max("id").alias("last"))
    result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    hot_key_pdf = result_pdf[result_pdf["key"] == 0]
    assert len(result_pdf) == 30_000
    assert set(hot_key_pdf["group_size"]) == {10_000} and set(hot_key_pdf["last"]) == {
        29_997
    }
    assert hot_key_pdf["task"].value_counts().max() <= 5000


def test_saturated_bitmap_has_false_positives_but_no_false_negatives(spark):
    docs = spark.range(-500, 500).toDF("doc_id")
    ids_df = docs.where("doc_id % 10 = 0")
    sparse_matches, saturated_matches = (
        set(collect_rows(prefilter_by_ids(docs, ids_df, n_words)))
        for n_words in (1 << 20, 1)
    )
    assert (
        sparse_matches == set(collect_rows(ids_df))
        and sparse_matches < saturated_matches
    )
