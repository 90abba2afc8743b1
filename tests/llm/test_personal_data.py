"""Tests for format-based and context-based PII detection. All identifiers are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from emberfit.llm import queries
from emberfit.llm.identifiers import find_candidate_spans, find_known_identifiers
from emberfit.llm.personal_data import find_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@.-_ +(é😀1", "b.c", "255.", "0256", "1.2.3"]
FRAGMENTS += ["4111 1111-1111 1111", "+1 555", "5550100"]


def is_valid_match(kind, match):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)][::-1]
    luhn_sum = sum(
        2 * digit - 9 * (digit > 4) if i % 2 else digit
        for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def by_form(text):
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def collect_detected_values(findings, texts):
    spans_df = findings.spans.filter("NOT by_form").select(
        "doc_id", "start", "end", "kind"
    )
    return {
        texts[doc_id][start:end]: kind
        for doc_id, start, end, kind in collect_rows(spans_df)
    }


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_known_identifiers_match_reference_regexes(text):
    assert list(find_known_identifiers(text)) == by_form(text)


def test_long_repetitive_input_avoids_quadratic_runtime():
    for text in (
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1." * 100_000,
        "0" * 9000 + ".1.1.1",
    ):
        list(find_candidate_spans(text, list(find_known_identifiers(text))))


def test_query_counts_and_spans_match_reference_regexes(spark, corpus):
    results = {
        row[0]: row[1:]
        for row in collect_rows(queries.personal_data_spans(spark, corpus.folder))
    }
    for row in corpus.rows("documents"):
        spans = by_form(row["text"]) if re.search("[0-9@]", row["text"] or "") else []
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        *counts, digest, all_spans = results.pop(row["doc_id"])
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert all_spans.startswith(serialized_spans)
    assert not results


def test_patterns_bootstrapped_from_seeds_detect_unseen_identifiers(spark):
    local_numbers = [f"555-01{number:02}" for number in range(8)]
    texts = [f"Please ring me on +44 20 7946 0{number:03}" for number in range(60)]
    texts += [f"Ring me on {number}" for number in (*local_numbers, "2024-05-17")]
    texts += [f"Téléphone : {number}" for number in (*local_numbers, "01.99-7788")]
    texts += [f"order number 77{number:06}" for number in range(20)] + [
        "a bare 555-0103"
    ]
    docs_df = create_docs_df(spark, texts)
    first_pass = collect_detected_values(
        find_personal_data(docs_df, iterations=1, min_confidence=0.6), texts
    )
    assert first_pass == dict.fromkeys(local_numbers, "phone")
    findings = find_personal_data(docs_df, min_confidence=0.6)
    assert collect_detected_values(findings, texts) == first_pass | {
        "01.99-7788": "phone"
    }
    assert {row[0] for row in collect_rows(findings.patterns)} == {
        "me on _",
        "on _",
        "téléphone _",
    }
    assert (
        dict(collect_rows(findings.redact(docs_df)))[len(texts) - 1] == "a bare [phone]"
    )


def test_redact_handles_custom_seeds_edge_cases_and_overlapping_spans(spark):
    rows = [(-i, f"😀 member AB-10{i:02}") for i in range(1, 11)] + [
        *enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, "at 1.2.3.4@b.example now")] * 2 + [(None, "lost@example.com")]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    seed_rows = [("member", f"ab-10{i:02}") for i in range(1, 10)]
    seeds_df = spark.createDataFrame(seed_rows, ["kind", "value"])
    expected = [(-i, "😀 member [member]") for i in range(1, 11)] + [
        (50, "at [ip] now")
    ] * 2
    expected += [(i, text or "") for i, text in enumerate(EDGE_CASE_TEXTS)]
    assert_same_rows(
        find_personal_data(docs_df, seeds_df, iterations=1).redact(docs_df), expected
    )
