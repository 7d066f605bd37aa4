"""Target encoding for high-cardinality categorical features, such as postcodes or agent IDs.

Each level is encoded as a score: the difference between its label mean and the global mean, shrunk towards
zero for levels with few rows (Micci-Barreca 2001). Every level gets its own score, however rare it is.

A model's encodings are computed from its own training rows only. These are assigned to inner folds, and each
training row gets an out-of-fold score. The model therefore learns how well the scores generalize, and learns
to ignore categories that are pure noise. New rows get the score computed over all inner folds, from a lookup
table that stays on the cluster, is saved with the model and is joined on the level's exact string value.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from liftscope.functions.sql import derive, double, aliased_columns, quoted
from liftscope.functions.statistics import seeded_hash
from liftscope.learning.features import (
    DEFAULT_BINS,
    PredictorBinding,
    External,
    Feature,
    FeatureSpace,
    SparkDependentModel,
)
from liftscope.learning.predictors import FeatureSubsetPredictor, Predictor
from liftscope.runtime import run_concurrently, hold, join_materialized, materialize

INNER_FOLDS = 10

# Smoothing strength: a level with this many rows is shrunk halfway to the global mean.
PRIOR_ROWS = 20


class EncodingTarget(NamedTuple):
    """The statistic to encode per level of ``category``: the weighted least-squares slope of ``label`` on ``factor``.

    A factor of 1 gives the mean. Only rows matching ``condition`` are used. All fields except ``category`` are SQL.
    """

    category: str
    label: str
    weight: str
    factor: str
    condition: str


@dataclass(frozen=True, eq=False)
class EncodingTable:
    """A lookup table with one row per category ``level`` and one column per encoding, as returned by :func:`hold`."""

    category: str
    rows: DataFrame
    name: str = field(default_factory=lambda: f"levels-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class TargetEncoding:
    """A ``column`` of an encoding table and its bin ``edges``. Unseen levels are encoded as 0."""

    table: EncodingTable
    column: str
    edges: tuple[float, ...]

    def to_dict(self) -> dict[str, Any]:
        return {
            "category": self.table.category,
            "table": self.table.name,
            "column": self.column,
            "edges": self.edges,
        }


@dataclass(frozen=True)
class FeatureView:
    """A model's inputs: the features at ``positions`` in a feature space, followed by the encodings in ``scores``."""

    positions: tuple[int, ...]
    scores: tuple[TargetEncoding, ...]

    def score_features(self) -> list[Feature]:
        """Return the encodings as numeric features named ``<category>_score_<n>``, numbered from 0 per category."""
        categories = [encoding.table.category for encoding in self.scores]
        names = (
            f"{category}_score_{categories[:i].count(category)}"
            for i, category in enumerate(categories)
        )
        return [
            Feature(name, "double", encoding.edges)
            for name, encoding in zip(names, self.scores)
        ]

    def of(self, space: FeatureSpace) -> FeatureSpace:
        return FeatureSpace(
            (
                *(space.features[position] for position in self.positions),
                *self.score_features(),
            )
        )


@dataclass(frozen=True, eq=False)
class Viewed(SparkDependentModel):
    """Adapts a single model fitted on a feature ``view`` to the full feature space."""

    inner: Predictor
    view: FeatureView

    @property
    def is_external(self) -> bool:
        return isinstance(self.inner, External)

    @classmethod
    def prepare(cls, members: Sequence[Viewed], binding: PredictorBinding) -> None:
        """Join each encoding table once, selecting every column that any of the members uses."""
        columns_by_table: dict[EncodingTable, dict[str, str]] = {}
        for view in dict.fromkeys(member.view for member in members):
            for encoding, feature in zip(view.scores, view.score_features()):
                position = binding.add(
                    encoding,
                    feature,
                    owner=binding.base.names.index(encoding.table.category),
                )
                columns_by_table.setdefault(encoding.table, {})[
                    binding.space.names[position]
                ] = encoding.column
        for table, columns in columns_by_table.items():
            keyed_df = derive(
                binding.rows, _level=binding.base.level_of(binding.rows, table.category)
            )
            joined_df = join_materialized(
                keyed_df,
                table.rows,
                ["_level"],
                "left",
                aliased_columns(_level="level", **columns),
            )
            binding.rows = joined_df.drop("_level").fillna(0.0, list(columns))

    def bound(self, binding: PredictorBinding) -> Predictor:
        positions = [
            *self.view.positions,
            *(binding.positions[encoding] for encoding in self.view.scores),
        ]
        if self.is_external:
            return self.inner.bound_to(binding, self.view.of(binding.base), positions)
        return FeatureSubsetPredictor(self.inner, np.array(positions))

    def split_gains(self, names: Sequence[str]) -> Counter[str]:
        """Return the split gain per feature, attributing each encoding's gain to its source category."""
        view_names = [
            *(names[position] for position in self.view.positions),
            *(s.table.category for s in self.view.scores),
        ]
        return self.inner.split_gains(view_names)

    def to_dict(self) -> dict[str, Any]:
        encodings = [encoding.to_dict() for encoding in self.view.scores]
        return {
            "form": "Viewed",
            "inner": self.inner.to_dict(),
            "positions": self.view.positions,
            "scores": encodings,
        }


def has_large_tables(predictor: Predictor) -> bool:
    """Return whether a model joins an encoding table that is too large to broadcast."""
    views = (
        member.view for member in predictor.members() if isinstance(member, Viewed)
    )
    return any(
        not encoding.table.rows.isLocal() for view in views for encoding in view.scores
    )


@dataclass(frozen=True)
class TargetEncodedRows:
    """Training ``rows`` with each target's out-of-fold encoding in the column named by its entry in ``scores``."""

    rows: DataFrame
    scores: Mapping[EncodingTarget, TargetEncoding]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        space: FeatureSpace,
        subjects: Iterable[EncodingTarget],
        seed: int,
    ) -> TargetEncodedRows:
        """Fit all encodings with one aggregation per category; map-side partial aggregation handles skewed levels."""
        by_category: dict[str, dict[str, EncodingTarget]] = {}
        for i, target in enumerate(dict.fromkeys(subjects)):
            by_category.setdefault(target.category, {})[f"_score_{i}"] = target
        if not by_category:
            return cls(rows, {})
        rows = materialize(
            derive(rows, _inner=f"pmod({seeded_hash('levels', seed)}, {INNER_FOLDS})")
        )
        levels = {category: space.level_of(rows, category) for category in by_category}
        jobs = [
            partial(_target_encode_category, derive(rows, _level=levels[name]), targets)
            for name, targets in by_category.items()
        ]
        encodings = {}
        for category, (out_of_fold_df, category_encodings) in zip(
            by_category, run_concurrently(rows.sparkSession, jobs)
        ):
            rows = join_materialized(
                derive(rows, _level=levels[category]),
                out_of_fold_df,
                ["_level", "_inner"],
            )
            encodings |= category_encodings
        return cls(materialize(rows.drop("_level", "_inner")), encodings)

    def view(
        self, positions: Sequence[int], subjects: Sequence[EncodingTarget]
    ) -> tuple[FeatureView, DataFrame]:
        """Return a view of the given features and encoding targets, and the training rows with the view's columns."""
        view = FeatureView(
            tuple(positions), tuple(self.scores[target] for target in subjects)
        )
        columns = {
            feature.name: quoted(encoding.column)
            for feature, encoding in zip(view.score_features(), view.scores)
        }
        return view, derive(self.rows, **columns)


def _target_encode_category(
    rows: DataFrame, subjects: Mapping[str, EncodingTarget]
) -> tuple[DataFrame, dict[EncodingTarget, TargetEncoding]]:
    """Return materialized out-of-fold scores per ``_level`` and ``_inner`` fold, and the encodings over all folds."""
    sum_exprs = {}
    for name, (_, label, weight, factor, condition) in subjects.items():
        weighted_factor = f"DOUBLE({weight}) * ({factor})"
        for stat, suffix in {
            "rows": "!= 0",
            "mass": f"* ({factor})",
            "sum": f"* ({label})",
        }.items():
            sum_exprs[f"{name}_{stat}"] = (
                f"sum(IF({condition}, DOUBLE({weighted_factor} {suffix}), 0D))"
            )
    stats_df = materialize(
        rows.groupBy("_level", "_inner").agg(*aliased_columns(**sum_exprs))
    )
    totals = stats_df.agg(
        *aliased_columns(
            **{column: f"coalesce(sum({column}), 0D)" for column in sum_exprs}
        )
    ).first()

    def build_score_expr(name: str, agg_template: str) -> str:
        """Build the SQL for a target's smoothed score, aggregating the per-fold statistics with ``agg_template``."""
        n_rows, mass, total = (
            totals[f"{name}_{stat}"] for stat in ("rows", "mass", "sum")
        )
        if not mass:
            return "0D"
        level_mass, level_total = (
            f"({agg_template.format(f'{name}_{stat}')})" for stat in ("mass", "sum")
        )
        global_mean = double(total / mass)
        prior_weight = double(PRIOR_ROWS * mass / n_rows)
        # Round to single precision to mask differences caused by nondeterministic summation order.
        return f"DOUBLE(FLOAT(({level_total} - {global_mean} * {level_mass}) / ({level_mass} + {prior_weight})))"

    out_of_fold_exprs = {
        name: build_score_expr(name, "sum({0}) OVER (PARTITION BY _level) - {0}")
        for name in subjects
    }
    all_folds_df = stats_df.groupBy("_level").agg(
        *aliased_columns(
            **{name: build_score_expr(name, "sum({0})") for name in subjects}
        )
    )
    score_dfs = [
        stats_df.select("_level", "_inner", *aliased_columns(**out_of_fold_exprs)),
        all_folds_df.withColumnRenamed("_level", "level"),
    ]
    out_of_fold_df, lookup_df = run_concurrently(
        rows.sparkSession, [partial(hold, table) for table in score_dfs]
    )
    ranges = out_of_fold_df.agg(
        *aliased_columns(
            **{name: f"array(min({name}), max({name}))" for name in subjects}
        )
    ).first()
    table = EncodingTable(next(iter(subjects.values())).category, lookup_df)
    return out_of_fold_df, {
        target: TargetEncoding(table, name, _equal_width_edges(*ranges[name]))
        for name, target in subjects.items()
    }


def _equal_width_edges(low: float | None, high: float | None) -> tuple[float, ...]:
    """Return equal-width bin edges, which, unlike quantiles, isolate rare levels with extreme scores."""
    return (
        ()
        if low == high
        else tuple(np.linspace(low, high, DEFAULT_BINS)[1:-1].tolist())
    )
