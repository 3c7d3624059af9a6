from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from graftwork.llm import quality_rules, queries
from graftwork.llm.inputs import read_corpus_table
from graftwork.llm.measures import TextMetrics
from graftwork.llm.quality_rules import RULES, Rule
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, rows


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), n_symbols, n_dup_lines, len(repeated)


def test_verdicts_match_brute_force(spark, corpus):
    def expected_row(doc_id, text):
        counts = reference_counts(text)
        base_failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        rejections = [rule.rejects(TextMetrics(text)) for rule in RULES]
        return doc_id, *counts, base_failed, not base_failed and not any(rejections)

    verdicts = queries.quality_verdicts(spark, corpus.folder).collect()
    assert to_multiset(verdicts) == to_multiset(
        expected_row(*doc) for doc in corpus.docs
    )


def test_drop_rejected_keeps_only_passing_rows_regardless_of_rule_order(spark, corpus):
    docs = read_corpus_table(spark, corpus.folder)
    filtered = quality_rules.drop_rejected(docs, RULES[::-1])
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id") == rows(
        quality_rules.apply_quality_rules(docs, RULES).filter("kept"), "doc_id"
    )


@given(st.text("ab é#\n\n\r\t\x1c ", max_size=60))
def test_text_metrics_match_reference(text):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert tuple(
        getattr(TextMetrics(text), name) for name in names
    ) == reference_counts(text)


# The low-quality texts are synthetic test data.
@pytest.mark.parametrize(
    ("objections", "text"),
    [
        ([], generate_text(1)),
        (["too_few_words"], generate_text(1, 5)),
        (["repeated_words"], f"{generate_text(1)} {generate_text(1)}"),
        (["repeated_lines"], generate_text(1) + "\nMore" * 4),
        (["many_symbols"], generate_text(1).replace("a ", "a### ")),
        (["odd_word_length"], generate_text(1).replace(" ", "ification ")),
        (["few_words_with_letters"], generate_text(1).replace(" ", " --- ")),
        (["mostly_capitals"], generate_text(1).upper()),
        (["many_digits"], generate_text(1).replace(" ", "1234 ")),
    ],
    ids=lambda value: str(value)[:30],
)
def test_each_rule_detects_only_its_target_defect(objections, text):
    assert [
        rule.name for rule in RULES if rule.rejects(TextMetrics(text))
    ] == objections


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    rejection_counts = {frozenset({0, 1}): 50, frozenset({2}): 10, frozenset(): 40}
    assert quality_rules.order_rules_by_efficiency(
        [2, 1, 5, 0.5], rejection_counts
    ) == [1, 2, 3, 0]


def test_plan_cascade_orders_cheap_selective_rule_first(spark):
    slow = Rule(
        "slow", lambda metrics: sum(range(500_000)) > 0 and metrics.n_words < 20
    )
    noop = Rule("idle", lambda metrics: False)
    cheap = Rule("cheap", lambda metrics: metrics.n_words < 20)
    docs = documents(spark, [(n, generate_text(n, n % 4)) for n in range(40)])
    cascade = quality_rules.plan_cascade(docs, [slow, noop, cheap])
    assert [rule.name for rule in cascade] == ["cheap", "idle", "slow"]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        Rule("empty", lambda metrics: not metrics.n_words),
        Rule("x", lambda metrics: 1 / metrics.n_words > 1),
    ]
    result = quality_rules.apply_quality_rules(
        documents(spark, [(1, None), (2, "word")]), cascade
    )
    assert rows(result, "doc_id", "rejected_by") == [(1, "empty"), (2, None)]


def test_verdicts_match_human_labels_for_documents_meeting_min_length(spark, data_root):
    folder = str(data_root / "sf0.01")
    verdicts = queries.quality_verdicts(spark, folder).filter("n_words >= 50")
    labelled = verdicts.join(read_corpus_table(spark, folder, "labels"), "doc_id")
    assert set(rows(labelled, "kept", "quality")) == {(True, 1), (False, 0)}
