"""Tests for each pipeline stage and for queries on empty tables."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from emberfit.llm import queries
from emberfit.llm.tables import ARROW_BATCH_BYTES, repartition_documents
from tests.llm.support import split_words
from tests.llm.test_jaccard import brute_force_similar_pairs, components, shingles
from tests.llm.test_mixing import capped_targets
from tests.support.compare import collect_rows

QUERIES = [
    queries.nearest_embeddings,
    queries.personal_data_spans,
    queries.license_labels,
    queries.language_model_scores,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    return word_counts


def test_each_stage_processes_previous_stage_output(spark, built_corpus, tmp_path):
    token_rows = collect_rows(
        corpus_pipeline.run(spark, built_corpus.folder, str(tmp_path))
    )
    documents = {row["doc_id"]: row for row in built_corpus.rows("documents")}
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduped, near_deduped, mixed = (
        table.sort_by("doc_id").to_pylist() for table in stage_outputs[:-1]
    )
    assert all(
        row == documents[row["doc_id"]]
        for row in filtered + deduped + near_deduped + mixed
    )

    retained_ids = {row["doc_id"] for row in filtered}
    labels = [row for row in built_corpus.rows("labels") if row["quality"] is not None]
    assert all((row["doc_id"] in retained_ids) == row["quality"] for row in labels)

    first_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or ""): row
        for row in reversed(filtered)
    }
    assert (
        deduped
        == sorted(first_by_text.values(), key=lambda row: row["doc_id"])
        != filtered
    )

    similar_pairs = brute_force_similar_pairs(
        [shingles(row["text"], 5) for row in deduped], 0.8
    )
    representatives = sorted(set(components(len(deduped), similar_pairs)))
    assert near_deduped == [deduped[i] for i in representatives] != deduped

    available_words = count_words_by_source(near_deduped)
    sampled_words = count_words_by_source(mixed)
    sorted_sources = sorted(
        available_words, key=lambda source: (source is None, source)
    )
    max_doc_words = max(len(split_words(row["text"])) for row in near_deduped)
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    for source, target in capped_targets(available_words, weights).items():
        assert abs(sampled_words[source] - target) <= max_doc_words + 64

    copy_counts = Counter(row["doc_id"] for row in mixed)
    expected_keys = [
        (doc_id, i + 1) for doc_id, count in copy_counts.items() for i in range(count)
    ]
    assert (
        sorted(row[:2] for row in token_rows) == expected_keys
        and 1 < max(copy_counts.values()) <= 3
    )
    assert all(row[-1] for row in token_rows) and len(
        {tuple(row[2]) for row in token_rows}
    ) == len(token_rows)


def test_failed_run_resumes_after_last_completed_stage(
    spark, built_corpus, tmp_path, monkeypatch
):
    def keep_even_ids(spark, docs_df, data_dir):
        return docs_df.filter("doc_id % 2 = 0")

    def fail(spark, docs_df, data_dir):
        return docs_df.filter("raise_error('stopped') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_even_ids), ("second", fail)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, built_corpus.folder, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["first"]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", keep_even_ids)]
    )
    resumed_df = corpus_pipeline.run(spark, built_corpus.folder, str(tmp_path))
    assert resumed_df.count() == sum(
        row["doc_id"] % 2 == 0 for row in built_corpus.rows("documents")
    )


def test_arrow_batches_respect_byte_limit_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs_df = repartition_documents(
        spark.range(200).selectExpr("repeat('word ', 20000) AS text")
    ).coalesce(1)
    (max_batch_bytes,) = max(
        collect_rows(docs_df.mapInArrow(get_batch_sizes, "size bigint"))
    )
    assert max_batch_bytes < 1.1 * ARROW_BATCH_BYTES


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, built_corpus, tmp_path, query):
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{built_corpus.folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert collect_rows(query(spark, str(tmp_path))) == []
