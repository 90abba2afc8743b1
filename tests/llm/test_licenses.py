"""Test license scanning against a reference that runs every rule on every text."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emberfit.llm import queries
from emberfit.llm.license_rules import RULES, Rule
from emberfit.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    lower,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "// SPDX-License-Identifier: MIT": ["mit"],
    "# under the GNU Lesser General\n# Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License": ["gpl-2.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "https://apache.org/licenses/LICENSE-2.0; all rights reserved": [
        "apache-2.0",
        "proprietary",
    ],
    "This text is NOT in the public domain.": [],
    "It is not licensed under the MIT License.": [],
    "Komm mit, submit license forms to the émit license desk": [],
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_detections(text, rules):
    normalized = "".join(f" {word}" for word in tokenize(text))
    matches = []
    for rule_no, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalized):
            start = normalized.count(" ", 0, match.start())
            matches.append((start, start + match[0].count(" "), rule_no))

    def suppresses(left, right):
        priority_diff = rules[left[2]].priority - rules[right[2]].priority
        if priority_diff:
            return priority_diff > 0 and left[0] < right[1] and right[0] < left[1]
        return (
            left < right
            if left[:2] == right[:2]
            else left[0] <= right[0] and right[1] <= left[1]
        )

    reported = [match for match in matches if rules[match[2]].label]
    return sorted(
        (*match, any(suppresses(other, match) for other in matches))
        for match in reported
    )


def collect_detections(docs, rules):
    fields = "start", "end", "rule_no", "suppressed"
    rows = collect_rows(scan_licenses(docs, rules).select("doc_id", "detections"))
    return sorted(
        (doc_id, [tuple(map(match.get, fields)) for match in matches])
        for doc_id, matches in rows
    )


def test_notices_get_most_specific_label(spark):
    result = scan_licenses(create_docs_df(spark, NOTICES))
    assert_same_rows(result.select("doc_id", "labels"), enumerate(NOTICES.values()))
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert (
        not re.search("Python|Arrow|Pandas", final_plan)
        and final_plan.count("Exchange") == 1
    )


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(0)
    patterns = [
        "a b",
        "b c",
        "a b c",
        "c",
        "b( b)+",
        "a (b|c)",
        "c a b c",
        "a b",
        "d [a-c] d?",
    ]
    rules = [
        Rule(
            None if i == 3 else f"rule {i}",
            rng.randint(1, 3),
            0.5,
            ("a", "b", "c"),
            pattern,
        )
        for i, pattern in enumerate(patterns)
    ]
    texts = [" ".join(rng.choices("abcd", k=30)) for _ in range(150)] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0]), (None, "a b")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    assert collect_detections(docs, rules) == [
        (doc_id, reference_detections(text, rules)) for doc_id, text in enumerate(texts)
    ]


def test_every_rule_passes_its_keyword_prefilter(spark):
    assert len(RULES) > 250
    texts = []
    for rule in RULES:

        @settings(
            max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(match.split()) & set(rule.keywords)
            texts.append(match)

        assert_contains_keyword()
    expected = [
        (doc_id, reference_detections(text, RULES)) for doc_id, text in enumerate(texts)
    ]
    assert collect_detections(create_docs_df(spark, texts), RULES) == expected


def test_repeated_notices_are_scanned_without_truncation(spark):
    result = scan_licenses(create_docs_df(spark, ["MIT License. " * 20_000]))
    summary_df = result.selectExpr("n_words", "size(detections)", "labels")
    assert_same_rows(summary_df, [(40_000, 39_999, ["mit"])])


def test_query_counts_all_license_family_mentions(spark, corpus):
    rows_by_id = {
        row[0]: row[1:]
        for row in collect_rows(queries.license_labels(spark, corpus.folder))
    }
    for row in corpus.rows("documents"):
        words = tokenize(row["text"])
        mentions = {
            pos: label
            for name, label in FAMILIES.items()
            for pos, word in enumerate(words)
            if name.startswith(word)
            and words[pos : pos + len(name.split())] == name.split()
        }
        *baseline, labels, score = rows_by_id.pop(row["doc_id"])
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        assert baseline == [
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(sorted(set(mentions.values()))),
        ]
        assert set(mentions.values()) <= set(labels.split(","))
        assert score == pytest.approx(0.7, abs=0.3) if labels else score == 0
    assert not rows_by_id
