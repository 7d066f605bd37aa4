"""Interpretable quality rules learned from labelled documents.

Sequential covering (Fürnkranz and Widmer 1994; Cohen 1995) grows a conjunction of thresholds on two
thirds of the examples, prunes it on the remaining third, removes the covered examples and repeats. The
result is an ordered list of rejection rules, evaluated as a single ``CASE`` expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, struct

from liftscope.functions.sql import derive, double, text
from liftscope.llm.documents import training_sample
from liftscope.llm.text_statistics import COUNTS, RATIOS, text_counts

STATISTICS = ("n_words", *RATIOS)

# Reject documents that are too short or too repetitive, regardless of the labels.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Minimum z-score: the bad documents a rule covers must outnumber the good ones by this many standard errors.
MIN_SIGNIFICANCE = 1.64

# Pruning cost of rejecting a good document, relative to missing a bad one (which a later rule may still catch).
FALSE_REJECTION_COST = 10


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: np.ndarray) -> np.ndarray:
        return (
            statistics[:, STATISTICS.index(self.statistic)] > self.threshold
        ) == self.above

    @property
    def sql(self) -> str:
        return (
            f"{self.statistic} {'>' if self.above else '<='} {double(self.threshold)}"
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Document rejection rules, evaluated in order after :data:`BASE_FAILURE`."""

    rules: tuple[Rule, ...] = ()

    @property
    def sql(self) -> str:
        """A SQL expression that returns the text of the first matching rule, or null if none matches."""
        predicates = [
            BASE_FAILURE,
            *(" AND ".join(condition.sql for condition in rule) for rule in self.rules),
        ]
        return (
            "CASE "
            + " ".join(
                f"WHEN {predicate} THEN {text(predicate)}" for predicate in predicates
            )
            + " END"
        )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 20_000,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from a random sample of up to ``max_training_rows`` labelled rows.

    Returns an empty decision list if there are no labels or no significant rules.
    """
    features = array(*_statistic_columns(text_counts("text")))
    statistics, targets = training_sample(
        docs, labels, label, features, max_training_rows
    )
    return fit_decision_list(statistics, targets == 0, max_conditions)


def evaluate_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, text counts and ratios, ``base_failed``, ``kept`` and rejection ``reason``.

    Texts are processed without truncation, in one pass with no shuffle. A null or empty text has no
    words and fails the base rule. Duplicate rows and null ids are evaluated like any other row, and
    empty input produces an empty result.
    """
    return _apply_rules(docs, rules, col("doc_id"))


def filter_by_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_rules`, unchanged."""
    return (
        _apply_rules(docs, rules, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )


def fit_decision_list(
    statistics: np.ndarray, is_bad: np.ndarray, max_conditions: int
) -> DecisionList:
    """Fit a decision list by sequential covering of the bad examples. The input must be in random order."""
    rules = []
    while is_bad.any():
        is_holdout = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        unpruned_rule = _grow_rule(
            statistics[~is_holdout], is_bad[~is_holdout], max_conditions
        )
        rule = _prune_rule(unpruned_rule, statistics, is_bad, is_holdout)
        covered = _coverage_mask(rule, statistics)
        if not rule or _margin(covered, is_bad) < MIN_SIGNIFICANCE * math.sqrt(
            covered.sum()
        ):
            break
        rules.append(rule)
        statistics = statistics[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(statistics: np.ndarray, is_bad: np.ndarray, max_conditions: int) -> Rule:
    """Greedily add up to ``max_conditions`` conditions by information gain, until only bad examples are covered."""
    rule = []
    while len(rule) < max_conditions and not is_bad.all():
        candidates = (
            _best_threshold(statistics, is_bad, name, above)
            for name in STATISTICS
            for above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(statistics)
        statistics, is_bad = statistics[covered], is_bad[covered]
    return tuple(rule)


def _best_threshold(
    statistics: np.ndarray, is_bad: np.ndarray, name: str, above: bool
) -> tuple[float, Condition | None]:
    values, rank = np.unique(statistics[:, STATISTICS.index(name)], return_inverse=True)
    if len(values) < 2:
        return 0.0, None
    n_covered = np.cumsum(np.bincount(rank))[:-1]
    true_positives = np.cumsum(np.bincount(rank, is_bad))[:-1]
    if above:
        n_covered = len(is_bad) - n_covered
        true_positives = is_bad.sum() - true_positives
    gains = true_positives * np.log(
        np.maximum(true_positives, 1) / n_covered / is_bad.mean()
    )
    best_idx = gains.argmax()
    return gains[best_idx], Condition(
        name, above, _rounded_midpoint(values[best_idx], values[best_idx + 1])
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: Rule, statistics: np.ndarray, is_bad: np.ndarray, is_holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix with the best cost-weighted holdout margin, breaking ties on the full sample.

    Returns an empty rule unless that prefix covers more bad than good holdout examples.
    """

    def score_prefix(prefix: Rule) -> tuple[int, int]:
        covered = _coverage_mask(prefix, statistics)
        return _margin(covered & is_holdout, is_bad, FALSE_REJECTION_COST), _margin(
            covered, is_bad, FALSE_REJECTION_COST
        )

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
    return (
        best_prefix
        if _margin(_coverage_mask(best_prefix, statistics) & is_holdout, is_bad) > 0
        else ()
    )


def _coverage_mask(rule: Rule, statistics: np.ndarray) -> np.ndarray:
    return np.all([condition.holds(statistics) for condition in rule], axis=0)


def _margin(covered: np.ndarray, is_bad: np.ndarray, cost: int = 1) -> int:
    return int((covered & is_bad).sum() - cost * (covered & ~is_bad).sum())


def _statistic_columns(counts: Column) -> Sequence[Column]:
    ratios = (
        counts[numerator] / greatest(counts[denominator], lit(1))
        for numerator, denominator in RATIOS.values()
    )
    return [
        counts["n_words"].cast("double"),
        *(ratio.alias(name) for name, ratio in zip(RATIOS, ratios)),
    ]


def _apply_rules(
    docs: DataFrame, rules: DecisionList, passthrough_col: Column
) -> DataFrame:
    counts_df = docs.select(passthrough_col, text_counts("text").alias("counts"))
    ratios = _statistic_columns(col("counts"))[1:]
    stats_df = counts_df.select(
        counts_df.columns[0], *(f"counts.{name}" for name in COUNTS), *ratios
    )
    return derive(
        stats_df, base_failed=BASE_FAILURE, reason=rules.sql, kept="reason IS NULL"
    )
