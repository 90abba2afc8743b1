"""Test subword encoding against SentencePiece and a single-priority-queue reference BPE."""

import heapq
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from emberfit.hashing import GOLDEN_GAMMA, mix64
from emberfit.llm import queries, subwords
from emberfit.llm.merges import segment
from emberfit.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

FRAGMENTS = [
    "the",
    " ",
    "   ",
    "tion",
    "ing",
    "Über",
    "\n",
    "42",
    "。",
    "日本語",
    "🧪",
    "<s>",
    "a" * 70,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def reference_bpe_encode(model, text, key, dropout):
    """Return the BPE pieces of a text without U+2581, leaving unknown characters unchanged."""
    pieces = dict(enumerate(text and f" {text}".replace(" ", "▁")))
    merge_queue = []

    def enqueue_merge(left):
        right = left + len(pieces[left])
        if (
            right in pieces
            and (merged_id := model.piece_to_id(pieces[left] + pieces[right])) > 258
        ):
            heapq.heappush(
                merge_queue, (-model.get_score(merged_id), left, right, merged_id)
            )

    for left in pieces:
        enqueue_merge(left)
    while merge_queue:
        _, left, right, merged_id = heapq.heappop(merge_queue)
        pair = pieces.get(left), pieces.get(right)
        is_current = all(pair) and "".join(pair) == model.id_to_piece(merged_id)
        merge_hash = mix64(
            np.array([(key + left * int(GOLDEN_GAMMA) + merged_id) % 2**64], np.uint64)
        )[0]
        if is_current and int(merge_hash) >> 32 >= round(dropout * 2**32):
            pieces[left] += pieces.pop(right)
            enqueue_merge(left)
            if left:
                enqueue_merge(max(offset for offset in pieces if offset < left))
    return list(pieces.values())


@settings(deadline=None)
@given(
    st.lists(TEXT_STRATEGY.filter(lambda text: "▁" not in text), min_size=1, max_size=5)
)
def test_token_ids_match_sentencepiece_without_dropout(vocabulary, model, texts):
    keys = np.zeros(len(texts), np.uint64)
    assert segment(vocabulary, texts, keys, 0).to_pylist() == model.encode(texts)


@settings(deadline=None)
@given(TEXT_STRATEGY, st.integers(0, 2**64 - 1), st.sampled_from([0.1, 0.5, 1]))
def test_dropout_matches_reference_and_is_lossless(
    vocabulary, model, text, key, dropout
):
    ids = segment(vocabulary, ["before", text], np.array([1, key], np.uint64), dropout)[
        1
    ].values
    assert vocabulary.spell(ids) == model.decode(ids.to_pylist()) == text
    if "▁" not in text:
        expected = []
        for piece in reference_bpe_encode(model, text, key, dropout):
            byte_pieces = [f"<0x{byte:02X}>" for byte in piece.encode()]
            expected += [piece] if model.piece_to_id(piece) else byte_pieces
        assert list(map(model.id_to_piece, ids.to_pylist())) == expected


def test_tokenization_varies_by_seed_and_epoch_but_not_partitioning(
    spark, vocabulary, small_arrow_batches
):
    texts = ["internationalisation of tokenisers " * 20] * 30
    docs_df = create_docs_df(spark, texts).selectExpr("*", "2 AS epoch")

    def cuts(df, **options):
        encoded_df = subwords.encode(df, vocabulary, **options).select(
            "doc_id", "token_ids"
        )
        return [tuple(ids) for _, ids in sorted(collect_rows(encoded_df))]

    baseline = cuts(docs_df)
    assert cuts(docs_df.repartition(1)) == baseline
    assert (
        len({*baseline, *cuts(docs_df, seed=1), *cuts(docs_df, vary_by=["epoch"])})
        == 90
    )


def test_edge_case_texts_round_trip(spark, vocabulary):
    encoded_df = subwords.encode(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_TEXTS)), vocabulary
    )
    decoded_df = subwords.decode(encoded_df, vocabulary).select("doc_id", "text")
    assert_same_rows(
        decoded_df,
        [(doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    )


def test_decode_handles_invalid_and_special_token_ids(spark, vocabulary, model):
    id_lists = [None, [None], [32_000], [-1], []]
    id_lists += [[1, *model.encode("hi"), 2], [model.piece_to_id("<0xFF>")]]
    encoded_df = create_docs_df(
        spark, id_lists, "no int, token_ids array<bigint>"
    ).selectExpr("*", "1 AS text")
    expected = [None, None, None, None, "", "hi", "�"]
    assert_same_rows(
        subwords.decode(encoded_df, vocabulary).select("no", "text"),
        enumerate(expected),
    )


def test_query_can_be_decoded_by_sentencepiece(spark, corpus, model):
    texts = {row["doc_id"]: row["text"] or "" for row in corpus.rows("documents")}
    rows = collect_rows(queries.subword_tokens(spark, corpus.folder))
    assert {doc_id: model.decode(ids) for doc_id, ids, *_ in rows} == texts
    assert all(n_tokens == len(ids) and lossless for _, ids, n_tokens, lossless in rows)
    assert sum(row[2] for row in rows) > sum(
        map(len, model.encode(list(texts.values())))
    )
