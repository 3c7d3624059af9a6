"""Filter low-quality documents with a rule cascade that short-circuits on the first rejection.

Each rule is profiled on a sample to measure its run time and record which documents it rejects.
Rules are then ordered by rejections per second. The order affects only the cost: every document is
evaluated, and is kept if and only if no rule rejects it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.llm.documents import sanitized_text, with_struct_fields
from graftwork.llm.measures import TextMetrics
from graftwork.llm.workers import make_row_udf

SAMPLE_ROWS = 1000


class Rule(NamedTuple):
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


# These rules apply to prose in any language with space-delimited words.
RULES = (
    Rule("too_few_words", lambda text: text.n_words < 50),
    Rule("repeated_words", lambda text: 2 * text.n_repeat_words > text.n_words),
    Rule("repeated_lines", lambda text: text.dup_line_share > 0.5),
    Rule("many_symbols", lambda text: text.symbols_per_word > 0.1),
    Rule("odd_word_length", lambda text: not 3 <= text.mean_word_length <= 10),
    Rule("few_words_with_letters", lambda text: text.lettered_word_share < 0.8),
    Rule("mostly_capitals", lambda text: text.capital_share > 0.5),
    Rule("many_digits", lambda text: text.digit_share > 0.3),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Profile the rules on about ``sample_rows`` random documents and order them by efficiency.

    If ``docs`` is empty, the original order is preserved.
    """
    return_type = "rejected_by array<int>, seconds array<double>"
    profile_udf = make_row_udf(
        docs.sparkSession, partial(_profile_rules, rules), return_type
    )
    sample = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    total_seconds = F.array(
        *(F.sum(F.col("trial.seconds")[i]) for i in range(len(rules)))
    )
    outcomes = (
        sample.select(profile_udf(sanitized_text()).alias("trial"))
        .groupBy("trial.rejected_by")
        .agg(F.count("*").alias("docs"), total_seconds.alias("seconds"))
        .collect()
    )
    costs = [sum(outcome.seconds[i] for outcome in outcomes) for i in range(len(rules))]
    rejections = {frozenset(outcome.rejected_by): outcome.docs for outcome in outcomes}
    return [rules[i] for i in order_rules_by_efficiency(costs, rejections)]


def order_rules_by_efficiency(
    costs: Sequence[float], rejections: Mapping[frozenset[int], int]
) -> list[int]:
    """Greedily order rules by rejections per unit cost, ignoring documents already rejected.

    ``rejections`` maps each set of rule indices to the number of documents rejected by exactly
    those rules. Rules that reject no additional documents come last, cheapest first.
    """
    order: list[int] = []

    def score_rule(rule: int) -> tuple[float, float]:
        n_rejected = sum(
            n
            for failed, n in rejections.items()
            if rule in failed and failed.isdisjoint(order)
        )
        return n_rejected / max(costs[rule], 1e-12), -costs[rule]

    for _ in costs:
        order.append(
            max(
                (rule for rule in range(len(costs)) if rule not in order),
                key=score_rule,
            )
        )
    return order


def apply_quality_rules(
    docs: DataFrame, cascade: Sequence[Rule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule) and the requested metrics to each row.

    ``metric_names`` lists integer attributes of ``TextMetrics``. Null text is treated as empty.
    Rows are evaluated independently, regardless of their ids.
    """

    def evaluate(text: str) -> tuple:
        metrics = TextMetrics(text)
        failed_rule = _first_failed_rule(cascade, metrics)
        return (
            *(getattr(metrics, name) for name in metric_names),
            failed_rule is None,
            failed_rule,
        )

    fields = [
        *(f"{name} bigint" for name in metric_names),
        "kept boolean",
        "rejected_by string",
    ]
    return with_struct_fields(
        docs,
        make_row_udf(docs.sparkSession, evaluate, ", ".join(fields))(sanitized_text()),
    )


def drop_rejected(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` would mark as ``kept``, unchanged."""

    def passes_rules(text: str) -> bool:
        return _first_failed_rule(cascade, TextMetrics(text)) is None

    return docs.filter(
        make_row_udf(docs.sparkSession, passes_rules, "boolean")(sanitized_text())
    )


def _first_failed_rule(cascade: Sequence[Rule], metrics: TextMetrics) -> str | None:
    return next((rule.name for rule in cascade if rule.rejects(metrics)), None)


def _profile_rules(rules: Sequence[Rule], text: str) -> tuple[list[int], list[float]]:
    rejected_by, seconds = [], []
    for i, rule in enumerate(rules):
        # Use a new TextMetrics per rule so that cached metrics do not distort its timing.
        metrics = TextMetrics(text)
        start_time = perf_counter()
        if rule.rejects(metrics):
            rejected_by.append(i)
        seconds.append(perf_counter() - start_time)
    return rejected_by, seconds
