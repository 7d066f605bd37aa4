"""Feature selection. Importances and correlations are computed on the cluster; selection runs on the driver."""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from liftscope.learning.importance import ImportanceMethod, Importances, OutcomeGain
from liftscope.learning.training import TrainingSet
from liftscope.operators.correlation import numeric_columns, pearson, spearman
from liftscope.runtime import run_concurrently, local_table
from liftscope.settings import Settings, require

CORRELATION_THRESHOLD = 0.9
CORRELATIONS = {"pearson": pearson, "spearman": spearman}


class Removal(NamedTuple):
    """A redundant feature, the correlation method that flagged it, and the feature retained in its place."""

    feature: str
    method: str
    absorbed_by: str | None


@dataclass(frozen=True)
class SelectionSettings(Settings):
    """Keep each method's ``top_percent`` after pruning at ``correlation_threshold`` (0 disables pruning)."""

    methods: tuple[ImportanceMethod, ...] = (OutcomeGain(),)
    top_percent: float = 15.0
    max_features: int | None = None
    correlation_threshold: float = CORRELATION_THRESHOLD
    correlation_methods: tuple[str, ...] = tuple(CORRELATIONS)

    def __post_init__(self) -> None:
        require(0 < self.top_percent <= 100, "top_percent must lie in (0, 100]")
        require(
            0 <= self.correlation_threshold <= 1,
            "correlation_threshold must lie in [0, 1]",
        )
        require(
            set(self.correlation_methods) <= set(CORRELATIONS),
            f"Correlations are among {list(CORRELATIONS)}",
        )
        require(
            self.max_features is None or self.max_features >= 1,
            "max_features must be positive",
        )
        require(
            len({method.kind for method in self.methods}) == len(self.methods),
            "Name each method only once.",
        )


@dataclass(frozen=True)
class SelectionResult:
    """Result of feature selection. ``totals`` holds the importances after merging in those of dropped features."""

    features: Sequence[str]
    importances: Mapping[str, Importances]
    totals: Mapping[str, Importances]
    removals: Sequence[Removal]
    kept: Sequence[str]

    @property
    def verdicts(self) -> dict[str, tuple[str, str | None]]:
        """Each feature's status (``kept``, ``correlated`` or ``low_importance``) and its replacement, if any."""
        statuses = dict.fromkeys(self.features, ("low_importance", None))
        statuses |= {
            dropped.feature: ("correlated", dropped.absorbed_by)
            for dropped in self.removals
        }
        return statuses | dict.fromkeys(self.kept, ("kept", None))

    def status_table(self, spark: SparkSession) -> DataFrame:
        records = ((feature, *status) for feature, status in self.verdicts.items())
        return local_table(
            spark, records, "feature STRING, status STRING, absorbed_by STRING"
        )

    def importance_table(self, spark: SparkSession) -> DataFrame:
        records = (
            (method, feature, score, self.totals[method][feature])
            for method, scores in self.importances.items()
            for feature, score in scores.items()
        )
        return local_table(
            spark,
            records,
            "method STRING, feature STRING, importance DOUBLE, total DOUBLE",
        )


def select_features(
    training: TrainingSet, settings: SelectionSettings
) -> SelectionResult:
    """Compute importances, drop the less important of each correlated pair, and select the top features."""
    features = training.space.names
    importances = compute_importances(training, settings.methods)
    dropped_features = []
    if settings.correlation_threshold:
        mean_scores = {
            name: statistics.fmean(scores[name] for scores in importances.values())
            for name in features
            if importances
        }
        threshold = settings.correlation_threshold
        methods = settings.correlation_methods
        dropped_features = prune_correlated(
            training.rows, training.space.numeric, threshold, mean_scores, methods
        )
    totals = {
        method: merge_dropped_importances(scores, dropped_features)
        for method, scores in importances.items()
    }
    dropped_names = {dropped.feature for dropped in dropped_features}
    remaining = [feature for feature in features if feature not in dropped_names]
    selected = select_top_percent(
        remaining, list(totals.values()), settings.top_percent, settings.max_features
    )
    return SelectionResult(features, importances, totals, dropped_features, selected)


def compute_importances(
    training: TrainingSet, methods: Sequence[ImportanceMethod]
) -> dict[str, Importances]:
    """Compute feature importances for all methods concurrently."""
    results = run_concurrently(
        training.rows.sparkSession,
        [partial(method.measure, training) for method in methods],
    )
    return {method.kind: scores for method, scores in zip(methods, results)}


def prune_correlated(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = CORRELATION_THRESHOLD,
    importance: Importances | None = None,
    methods: Sequence[str] = tuple(CORRELATIONS),
) -> list[Removal]:
    """Return the redundant numeric features in drop order. Each method only checks features not already dropped.

    With importances, drop the less important feature of each correlated pair, or the earlier one on ties.
    Otherwise, drop every feature that is correlated with an earlier one.
    """
    remaining, dropped_features = numeric_columns(df, features), []
    for method in methods:
        if len(remaining) >= 2:
            pairs = CORRELATIONS[method](df, remaining).pairs_above(threshold)
            replacements = (
                _drop_less_important(pairs, importance)
                if importance
                else _drop_later(pairs)
            )
            dropped_features += [
                Removal(feature, method, retained)
                for feature, retained in replacements.items()
            ]
            remaining = [
                feature for feature in remaining if feature not in replacements
            ]
    return dropped_features


def merge_dropped_importances(
    importance: Importances, dropped_features: Sequence[Removal]
) -> Importances:
    """Add each dropped feature's accumulated importance to the feature retained in its place."""
    totals = dict(importance)
    for feature, _, retained in dropped_features:
        if retained is not None:
            totals[retained] += totals[feature]
    return totals


def select_top_percent(
    features: Sequence[str],
    importances: Sequence[Importances],
    percent: float,
    max_features: int | None = None,
) -> list[str]:
    """Return the union of each method's top features in input order, capped at ``max_features`` by rank sum."""
    if not importances:
        return list(features)
    n_top = max(1, math.ceil(Fraction(str(percent)) * len(features) / 100))
    candidates = {
        feature
        for scores in importances
        for feature in _top_features(features, scores, n_top)
    }
    ranks = rank_sums(features, importances)
    return _top_features(
        [f for f in features if f in candidates],
        {f: -total for f, total in ranks.items()},
        max_features,
    )


def select_by_threshold(
    importance: Importances,
    percent_of_max: float = 2.0,
    max_features: int | None = None,
) -> list[str]:
    """Return the top features whose importance is at least ``percent_of_max`` percent of the maximum."""
    cutoff = percent_of_max / 100 * max(importance.values())
    return _top_features(
        [feature for feature, score in importance.items() if score >= cutoff],
        importance,
        max_features,
    )


def rank_sums(
    features: Sequence[str], importances: Sequence[Importances]
) -> dict[str, float]:
    """Sum each feature's rank (1 = most important) across methods. Ties get their average rank."""

    def rank(feature: str, scores: Importances) -> float:
        n_higher = sum(scores[other] > scores[feature] for other in features)
        n_tied = sum(scores[other] == scores[feature] for other in features)
        return n_higher + (n_tied + 1) / 2

    return {
        feature: sum(rank(feature, scores) for scores in importances)
        for feature in features
    }


def _top_features(
    features: Sequence[str], scores: Importances, limit: int | None
) -> list[str]:
    """Return the highest-scoring features in input order, preferring earlier ones on ties."""
    selected = set(sorted(features, key=lambda feature: -scores[feature])[:limit])
    return [feature for feature in features if feature in selected]


def _drop_less_important(
    pairs: Sequence[tuple[str, str]], importance: Importances
) -> dict[str, str | None]:
    replacements: dict[str, str | None] = {}
    for pair in pairs:
        if replacements.keys().isdisjoint(pair):
            dropped, retained = sorted(pair, key=importance.__getitem__)
            replacements[dropped] = retained
    return replacements


def _drop_later(pairs: Sequence[tuple[str, str]]) -> dict[str, str | None]:
    replacements: dict[str, str | None] = {}
    for earlier, later in pairs:
        replacements[later] = replacements.get(later) or (
            None if earlier in replacements else earlier
        )
    return replacements
