"""Heuristic quality rules combined by weighted vote, so that one failed rule doesn't reject a good document."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import unique_column_name, with_struct_fields
from ledgerloom.llm.label_model import LabelModel, fit_label_model
from ledgerloom.llm.text_statistics import text_statistics
from ledgerloom.storage.scratch import materialize

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


@dataclass(frozen=True)
class VotingRule:
    """A rule that votes on the ratio of two text statistics: -1 (bad) outside ``tolerated``, 1 (good) within ``typical``.

    It abstains with 0 otherwise, or if the denominator is 0. Both ranges are inclusive.
    """

    name: str
    count: str
    per: str
    tolerated: tuple[float, float] = (0, inf)
    typical: tuple[float, float] | None = None

    def vote(self, statistics: Column) -> Column:
        ratio = F.try_divide(statistics[self.count], statistics[self.per])
        is_typical = ratio.between(*self.typical) if self.typical else F.lit(False)
        return (
            F.when(~ratio.between(*self.tolerated), -1).when(is_typical, 1).otherwise(0)
        )


RULES = (
    VotingRule("word_length", "word_chars", "n_words", tolerated=(3, 10)),
    VotingRule("symbols", "n_symbols", "n_words", tolerated=(0, 0.1)),
    VotingRule("symbol_characters", "n_symbols", "word_chars", tolerated=(0, 0.05)),
    VotingRule("letterless_words", "n_letterless_words", "n_words", tolerated=(0, 0.2)),
    VotingRule("capitals", "n_capital_words", "n_words", tolerated=(0, 0.3)),
    VotingRule("exclamations", "n_exclamations", "n_words", tolerated=(0, 0.2)),
    VotingRule("repeated_lines", "n_dup_lines", "n_lines", tolerated=(0, 0.3)),
    VotingRule("repeated_phrases", "n_repeat_words", "n_words", tolerated=(0, 0.35)),
    VotingRule("doubled_words", "n_doubled_words", "n_words", tolerated=(0, 0.15)),
    VotingRule(
        "plain_words", "n_plain_words", "n_words", tolerated=(0.6, 1), typical=(0.85, 1)
    ),
    VotingRule("function_words", "n_function_words", "n_words", typical=(0.12, 0.7)),
    VotingRule(
        "sentences",
        "n_sentences",
        "n_words",
        tolerated=(0.005, 0.5),
        typical=(0.025, 0.25),
    ),
)


def evaluate_quality_rules(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[VotingRule] = RULES,
    threshold: float = 0.5,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the ``carry`` columns plus the text statistics, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the probability that a document is good, given its votes and the rule accuracies estimated
    from all of ``docs``. A document is kept if ``quality`` is at least ``threshold`` and it passes the base
    check: at least 50 words, with at most half of them in repeated phrases. Null and empty texts therefore
    fail. Texts are scanned once without truncation; the ``carry`` columns are materialized between passes.

    Duplicate rows each count toward the estimates and get identical results. Existing output columns are
    overwritten, and empty input returns an empty DataFrame.
    """
    stats_col = unique_column_name(docs, "statistics")
    stats_df = materialize(
        docs.select(*carry, text_statistics(text).alias(stats_col)), "text-statistics"
    )
    statistics = F.col(stats_col)
    verdict = _build_verdict(
        statistics, rules, fit_rules(stats_df, statistics, rules), threshold
    )
    return with_struct_fields(with_struct_fields(stats_df, statistics), verdict).drop(
        stats_col
    )


def filter_by_rules(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[VotingRule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``evaluate_quality_rules`` keeps, without adding columns.

    Statistics are computed twice to avoid materializing the texts.
    """
    stats_col = unique_column_name(docs, "statistics")
    stats_df = docs.withColumn(stats_col, text_statistics(text))
    statistics = F.col(stats_col)
    verdict = _build_verdict(
        statistics, rules, fit_rules(stats_df, statistics, rules), threshold
    )
    return stats_df.where(verdict["kept"]).drop(stats_col)


def fit_rules(
    stats_df: DataFrame, statistics: Column, rules: Sequence[VotingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from all rows. Collects only one count per vote pattern, at most ``3 ** len(rules)``."""
    pattern_counts = sorted(
        stats_df.groupBy(*(rule.vote(statistics).alias(rule.name) for rule in rules))
        .count()
        .collect()
    )
    table = np.array(pattern_counts, float).reshape(-1, len(rules) + 1)
    return fit_label_model(table[:, :-1], table[:, -1])


def _build_verdict(
    statistics: Column, rules: Sequence[VotingRule], model: LabelModel, threshold: float
) -> Column:
    word_count = statistics["n_words"]
    repeated_word_count = statistics["n_repeat_words"]
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeated_word_count > MAX_REPEATED_PERCENT * word_count
    )
    votes = [rule.vote(statistics) for rule in rules]
    quality = model.probability(votes)
    return F.struct(
        F.struct(*(vote.alias(rule.name) for rule, vote in zip(rules, votes))).alias(
            "votes"
        ),
        quality.alias("quality"),
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= threshold)).alias("kept"),
    )
