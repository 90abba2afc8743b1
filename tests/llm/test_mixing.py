"""Test source mixing against a reference apportionment that allocates one block at a time."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil

import pytest

from emberfit.llm import queries
from emberfit.llm.mixing import compute_document_sizes, mix_sources
from tests.llm.support import with_conflicting_columns, split_words
from tests.support.compare import assert_same_rows, collect_rows

SOURCE_DOC_SCHEMA = "doc_id bigint, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def capped_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_query_samples_each_source_to_target_size(spark, corpus):
    documents = corpus.rows("documents")
    sizes = Counter()
    sampled_words = Counter()
    for row in documents:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = capped_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    rows_by_id = {
        row[0]: row[1:]
        for row in collect_rows(queries.source_mix(spark, corpus.folder))
    }
    for row in documents:
        source, (size, source_size, target, n_words) = row["source"], rows_by_id.pop(
            row["doc_id"]
        )
        assert (size, source_size) == (len(split_words(row["text"])), sizes[source])
        assert (
            target == pytest.approx(float(targets[source])) and 0 <= n_words <= 3 * size
        )
        sampled_words[source] += n_words
    assert not rows_by_id and all(
        abs(sampled_words[source] - targets[source]) <= 64 for source in sizes
    )


def test_shard_quotas_match_highest_averages_apportionment(spark):
    sources = ["big"] * 200 + ["small"] * 5 + [None] * 40 + ["unwanted"] * 9
    rows = [(i, source, "word " * (i % 23)) for i, source in enumerate(sources)]
    weights = {"big": 101, "small": 53, None: 67}
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    targets = capped_targets(sizes, weights)
    allocated_blocks = Counter()
    quotas = Counter()
    target_blocks = {source: target / 7 for source, target in targets.items()}
    target_blocks |= {
        name: ceil(target_blocks[name])
        for name in target_blocks
        if targets[name] == 3 * sizes[name]
    }
    for block_id in range(round(sum(target_blocks.values()))):
        eligible = [
            source
            for source in targets
            if 7 * allocated_blocks[source] < 3 * sizes[source]
        ]
        selected = max(
            eligible,
            key=lambda source: Fraction(target_blocks[source])
            / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected] += 1
        quotas[block_id // 50, selected] += 1

    def build_mix(docs, seed):
        weights_df = spark.createDataFrame(
            [(name, float(w)) for name, w in weights.items()], WEIGHT_SCHEMA
        )
        layout = {"block_words": 7, "min_seats": 1, "shard_blocks": 50}
        return mix_sources(
            compute_document_sizes(docs), weights_df, seed=seed, **layout
        )

    docs = spark.createDataFrame(rows, SOURCE_DOC_SCHEMA)
    mix = build_mix(docs, seed=0)
    assert_same_rows(
        mix.quotas(), [(*key, n_blocks) for key, n_blocks in quotas.items()]
    )

    pieces = collect_rows(mix.pieces)
    positions_by_block = defaultdict(list)
    usage_counts = Counter()
    for _, block_id, offset, _, doc_id, first_word, n_words in pieces:
        positions_by_block[block_id] += range(offset, offset + n_words)
        usage_counts.update(
            (doc_id, pos) for pos in range(first_word, first_word + n_words)
        )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_block.values()
    )
    assert sum(len(positions) != 7 for positions in positions_by_block.values()) == 1
    for source in targets:
        counts = [
            usage_counts[i, pos]
            for i, name, _ in rows
            if name == source
            for pos in range(i % 23)
        ]
        assert max(counts) - min(counts) <= 1 and sum(counts) == min(
            7 * allocated_blocks[source], 3 * sizes[source]
        )
    assert_same_rows(build_mix(docs.repartition(3), seed=0).pieces, pieces)
    assert set(collect_rows(build_mix(docs, seed=1).pieces)) != set(pieces)


def test_tiny_source_is_not_rounded_to_zero(spark):
    rows = [(doc_id, "big", "word " * 1000) for doc_id in range(100)] + [
        (100, "tiny", "two words")
    ]
    mix = queries.mix_with_cyclic_weights(
        spark.createDataFrame(rows, SOURCE_DOC_SCHEMA)
    )
    assert_same_rows(mix.by_document().filter("doc_id = 100"), [(100, 2, 2, 6, 6)])


def test_whole_documents_preserves_input_columns(spark):
    rows = [
        (1, "a", "x " * 64),
        (1, "a", "x " * 64),
        (2, "b", "y " * 64),
        (3, "a", None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, "a", "z")], SOURCE_DOC_SCHEMA)
    )
    mix = mix_sources(
        compute_document_sizes(docs),
        spark.createDataFrame([("a", 1.0), ("b", None)], WEIGHT_SCHEMA),
    )
    result = mix.whole_documents(docs)
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "source", "text"), rows[:2])
