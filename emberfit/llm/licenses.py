"""License detection with ordered signature rules, using only built-in Spark functions.

Text is normalised to words, so matching ignores case, punctuation, comment markers and line
breaks. A keyword prefilter selects the rules to evaluate on each document. Overlapping detections
are resolved by priority, then by containment (the enclosing match wins), then by rule order.
Only the detections are shuffled, never the text.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberfit.llm.corpus import select_texts
from emberfit.llm.license_rules import RULES, Rule

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_RULE_SCHEMA = "label string, priority int, confidence double, keywords array<string>, pattern string"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_words``, ``detections``, ``labels`` and ``score``.

    Each detection has zero-based word offsets ``start`` and ``end`` (exclusive), its rule's
    ``rule_no``, ``label`` and ``confidence``, and a ``suppressed`` flag set by overlap resolution.
    ``labels`` holds the sorted, distinct labels of the unsuppressed detections, and ``score`` is
    their maximum confidence. Documents without detections, including empty ones, get empty arrays
    and a score of 0.
    """
    fields = "start", "end", "rule_no", "label", "confidence", "suppressed"
    detection = F.when(F.col("label").isNotNull(), F.struct(*fields))
    flagged_matches = _with_suppression(
        _match_rules(docs, rules), sorted({rule.priority for rule in rules})
    )
    detections_by_doc = flagged_matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list(detection)).alias("detections"),
    )
    unsuppressed = F.filter("detections", lambda x: ~x.suppressed)
    return detections_by_doc.select(
        "*",
        F.array_sort(F.array_distinct(unsuppressed.label)).alias("labels"),
        F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0)).alias("score"),
    )


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match, or one row with null match fields for an unmatched document."""
    rules_json = json.dumps(
        [{"rule_no": rule_no, **rule._asdict()} for rule_no, rule in enumerate(rules)]
    )
    rules_array = F.from_json(
        F.lit(rules_json), f"array<struct<rule_no int, {_RULE_SCHEMA}>>"
    )
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def compute_run_lengths(rule: Column) -> Column:
        """Return the rule's metadata and the word counts of alternating unmatched and matched runs."""
        bounded_pattern = F.concat(F.lit(" (?:"), rule.pattern, F.lit(")(?![^ ])"))
        parts = F.split(F.regexp_replace("plain", bounded_pattern, F.lit(",$0,")), ",")
        lengths = F.transform(parts, lambda part: F.regexp_count(part, F.lit(" ")))
        rule_fields = (
            rule[name].alias(name)
            for name in ("rule_no", "label", "priority", "confidence")
        )
        return F.struct(*rule_fields, lengths.alias("runs"))

    # Unicode lowercasing is faster than translate() and accurate enough for the keyword prefilter.
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"[^{_SEPARATORS}]+"), 0)
    present_keywords = F.array_distinct(
        F.filter("words", lambda word: word.isin(keywords))
    )
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    normalised_text = F.regexp_replace(
        F.concat(F.lit(" "), lowercase_text), f"[{_SEPARATORS}]+", " "
    )
    candidate_rules = F.filter(
        rules_array, lambda rule: F.arrays_overlap(rule.keywords, "present")
    )
    matched = F.filter(
        F.transform(candidate_rules, compute_run_lengths), lambda x: F.size(x.runs) > 1
    )
    has_keywords = F.size("present") > 0
    scanned = (
        select_texts(docs)
        .withColumn("words", words)
        .withColumns(
            {"n_words": F.size("words").cast("bigint"), "present": present_keywords}
        )
        .withColumn("plain", F.when(has_keywords, normalised_text))
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("plain").isNotNull(), matched).alias("matched"),
        )
        .repartition("doc_id")
        .dropDuplicates(["doc_id"])
    )

    run_window = Window.partitionBy("doc_id", "rule_no").orderBy("run_no")
    return (
        scanned.select("doc_id", "n_words", F.inline_outer("matched"))
        .select("*", F.posexplode_outer("runs").alias("run_no", "length"))
        .drop("runs")
        .withColumn("end", F.sum("length").over(run_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter(F.col("run_no").isNull() | (F.col("run_no") % 2 == 1))
    )


def _with_suppression(detections: DataFrame, priorities: list[int]) -> DataFrame:
    """Add a ``suppressed`` flag for detections outranked by an overlapping detection.

    A forward and a backward window per document track each priority's maximum end and minimum start.
    """
    priority = F.col("priority")
    start = F.col("start")
    end = F.col("end")
    doc_window = Window.partitionBy("doc_id")
    forward_window = doc_window.orderBy(start, end.desc(), "rule_no")
    backward_window = doc_window.orderBy(start.desc(), end, F.desc("rule_no"))
    preceding_rows = forward_window.rowsBetween(Window.unboundedPreceding, -1)
    following_rows = backward_window.rowsBetween(Window.unboundedPreceding, -1)

    suppressed = F.lit(False)
    for level in priorities:
        max_prev_end = F.max(F.when(priority == level, end)).over(preceding_rows)
        next_start = F.min(F.when(priority == level, start)).over(following_rows)
        overlaps_higher_priority = (priority < level) & (
            (max_prev_end > start) | (next_start < end)
        )
        suppressed |= overlaps_higher_priority | (
            (priority == level) & (max_prev_end >= end)
        )
    return detections.withColumn("suppressed", suppressed.eqNullSafe(True))
