"""Training data preparation and batched fitting of the regressions used by effect learners.

Cross-validating a cross-fitted learner requires dozens of models that differ only in their label and
in the folds and groups they train on. Callers therefore specify all models up front, and each base
learner family fits its models as a batch to minimize passes over the data.
"""

from __future__ import annotations

import dataclasses
import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from typing import Any, ClassVar, Self

import numpy as np
from pyspark.sql import Column, DataFrame

from liftscope.functions.labels import has_labels
from liftscope.functions.sql import array, aliased_columns
from liftscope.functions.statistics import DEFAULT_SEED, seeded_hash
from liftscope.learning.features import DEFAULT_BINS, DEFAULT_NAMED_LEVELS, FeatureSpace
from liftscope.learning.level_scores import TargetEncodedRows, EncodingTarget, Viewed
from liftscope.learning.predictors import Predictor
from liftscope.learning.search_space import Range
from liftscope.operators.sampling import (
    LABEL_STRATA,
    assign_balanced_folds,
    group_sizes,
)
from liftscope.runtime import cached_for, run_concurrently, materialize, get_task_slots
from liftscope.settings import Settings, require

logger = logging.getLogger(__name__)

RESERVED_COLUMNS = ("row_id", "t", "y", "fold")
MAX_GROUPS = 32

# The minimum size justifies the overhead of a task; the maximum keeps a binned partition within task memory.
MIN_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 500_000

# A scope is the set of folds held out from a model's training data.
Scope = frozenset[int]
ALL_ROWS: Scope = frozenset()


class BaseLearner(Settings):
    """A family of regression models with its settings. Subclass it to add a family."""

    # Default hyperparameter search spaces for nuisance models and final effect models, respectively.
    search_space: ClassVar[Mapping[str, Range]] = {}
    final_search_space: ClassVar[Mapping[str, Range]] = {}

    # Whether the family can fit a regression that has factors.
    supports_factors: ClassVar[bool] = False

    # Whether the family uses target encoding for high-cardinality categorical features.
    uses_level_scores: ClassVar[bool] = True

    @classmethod
    def fit_all(
        cls, training: TrainingSet, regressions: Sequence[RegressionSpec]
    ) -> list[Predictor]:
        """Fit regressions whose learners all belong to this family."""
        raise NotImplementedError

    def tuned(self, parameters: Mapping[str, Any]) -> Self:
        """Return a copy of these settings with the tuned parameters overriding the fixed ones."""
        return type(self).from_dict(self.to_dict() | dict(parameters))


@dataclass(frozen=True)
class RegressionSpec(Predictor):
    """Specification of an unfitted model, which :meth:`TrainingSet.fit` replaces with the fitted model.

    ``label`` and ``weight`` are SQL expressions. The model trains on the rows of ``groups`` (default all),
    excluding the folds in ``without``. If ``with_treatment`` is set, ``t`` is also a feature and the model
    has one output per group. ``probability`` indicates a 0/1 label. If ``factors`` are given, the model has
    one output per factor, and the label is modelled as the sum of each factor times its output.
    ``features`` restricts the model to a subset of the training set's features.
    """

    learner: BaseLearner
    label: str
    weight: str = "1D"
    without: Scope = ALL_ROWS
    groups: tuple[int, ...] | None = None
    with_treatment: bool = False
    probability: bool = False
    factors: tuple[str, ...] = ()
    features: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        require(
            not self.factors or self.learner.supports_factors,
            f"{self.learner.kind} cannot fit arms jointly.",
        )

    @property
    def targets(self) -> tuple[str, ...]:
        return (self.label, self.weight, *self.factors)

    def coverage(self, training: TrainingSet) -> np.ndarray:
        """Return a boolean mask of the ``(fold, group)`` pairs that the model trains on."""
        fold_mask = [fold not in self.without for fold in range(training.folds)]
        return np.outer(
            fold_mask,
            [
                self.groups is None or group in self.groups
                for group in range(training.groups)
            ],
        )

    def condition(self, training: TrainingSet) -> str:
        """Return a SQL predicate that selects the training rows in :meth:`coverage`."""
        cell_ids = ", ".join(map(str, np.flatnonzero(self.coverage(training))))
        return f"fold * {training.groups} + t IN ({cell_ids or -1})"

    def subjects(self, training: TrainingSet) -> tuple[EncodingTarget, ...]:
        """Return the required target encodings, one per high-cardinality feature and model output."""
        features = [
            training.space.features[idx]
            for idx in training.space.positions(self.features)
        ]
        group_indicators = [
            f"IF(t = {group}, 1D, 0D)"
            for group in range(training.groups)
            if self.with_treatment
        ]
        return tuple(
            EncodingTarget(
                feature.name, self.label, self.weight, factor, self.condition(training)
            )
            for feature in features
            if feature.has_many_levels and self.learner.uses_level_scores
            for factor in self.factors or group_indicators or ["1D"]
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with a ``fold`` column, checkpointed in balanced, deterministic partitions."""

    rows: DataFrame
    space: FeatureSpace
    group_rows: tuple[int, ...]
    folds: int
    partitions: int
    seed: int
    _fitted: dict[RegressionSpec, Predictor] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        categorical: Sequence[str] = (),
        *,
        groups: int = 2,
        folds: int = 5,
        strata: Sequence[str] = LABEL_STRATA,
        seed: int = DEFAULT_SEED,
        max_bins: int = DEFAULT_BINS,
        named_levels: int = DEFAULT_NAMED_LEVELS,
    ) -> TrainingSet:
        """Build a training set from rows with a unique ``row_id``, dropping those with an invalid ``t`` or ``y``."""
        require(
            2 <= groups <= MAX_GROUPS,
            f"An experiment has 2 to {MAX_GROUPS} groups, not {groups}",
        )
        conflicts = [name for name in features if name.lower() in RESERVED_COLUMNS]
        require(
            not conflicts,
            f"These names are reserved and cannot be features: {conflicts}",
        )
        partitioned_df, group_counts, n_partitions = _assign_folds_and_partition(
            rows.filter(has_labels(groups)), groups, folds, strata, seed
        )
        if not all(group_counts):
            logger.warning(
                "Some groups have no training rows (sizes %s); their effects mean nothing.",
                group_counts,
            )
        space = FeatureSpace.fit(
            partitioned_df,
            features,
            categorical,
            sum(group_counts),
            max_bins,
            named_levels,
        )
        return cls(partitioned_df, space, group_counts, folds, n_partitions, seed)

    @property
    def groups(self) -> int:
        return len(self.group_rows)

    @property
    def arms(self) -> range:
        return range(1, self.groups)

    @property
    def n_rows(self) -> int:
        return sum(self.group_rows)

    @property
    def fold_scopes(self) -> list[Scope]:
        """One scope per fold, each holding out that fold."""
        return [frozenset({fold}) for fold in range(self.folds)]

    def with_columns(self, **columns: Column) -> TrainingSet:
        """Return a copy with derived columns added, such as second-stage labels."""
        return dataclasses.replace(self, rows=self.rows.withColumns(columns))

    def narrowed(self, features: Sequence[str]) -> TrainingSet:
        """Return a copy restricted to the given features."""
        return dataclasses.replace(self, space=self.space.narrowed(features))

    def refolded(
        self,
        folds: int,
        strata: Sequence[str] = LABEL_STRATA,
        rows: DataFrame | None = None,
    ) -> TrainingSet:
        """Reassign all rows, or the subset ``rows``, to new folds that are independent of the current ones."""
        source_df = (self.rows if rows is None else rows).drop("fold")
        partitioned_df, group_counts, n_partitions = _assign_folds_and_partition(
            source_df, self.groups, folds, strata, self.seed + 1
        )
        return TrainingSet(
            partitioned_df, self.space, group_counts, folds, n_partitions, self.seed + 1
        )

    def fit(
        self, model_specs: Sequence[Predictor], *, remember: bool = True
    ) -> list[Predictor]:
        """Fit each distinct :class:`RegressionSpec` in ``model_specs`` once, reusing cached models.

        Newly fitted models are added to the cache only if ``remember`` is set.
        """
        grouped_specs: dict[tuple, list[RegressionSpec]] = {}
        for spec in dict.fromkeys(
            member for model_spec in model_specs for member in model_spec.members()
        ):
            if isinstance(spec, RegressionSpec) and spec not in self._fitted:
                key = (
                    type(spec.learner),
                    self.space.positions(spec.features),
                    spec.subjects(self),
                )
                grouped_specs.setdefault(key, []).append(spec)
        encoded = TargetEncodedRows.fit(
            self.rows,
            self.space,
            chain(*(targets for *_, targets in grouped_specs)),
            self.seed,
        )
        fit_jobs = [
            partial(self._fit_alike, encoded, *key, specs)
            for key, specs in grouped_specs.items()
        ]
        fitted = self._fitted if remember else dict(self._fitted)
        # Target encodings differ between models, so each model that uses them scans the encoded rows separately.
        with cached_for(len(fit_jobs) if encoded.scores else 0, encoded.rows):
            fitted.update(
                zip(
                    chain(*grouped_specs.values()),
                    chain(*run_concurrently(self.rows.sparkSession, fit_jobs)),
                )
            )
        return [
            model_spec.replaced(lambda member: fitted.get(member, member))
            for model_spec in model_specs
        ]

    def encoded(self, targets: Iterable[str]) -> DataFrame:
        """Return the base learner input: the arrays ``x`` and ``targets``, ``fold``, ``t`` and a random ``draw``."""
        extra_columns = aliased_columns(
            targets=array(f"CAST({target} AS DOUBLE)" for target in targets),
            draw=seeded_hash("learner", self.seed),
        )
        return self.rows.select(
            self.space.vector(self.rows).alias("x"), *extra_columns, "fold", "t"
        )

    def in_sample(self, predictor: Predictor) -> Column:
        """Return a predictor's outputs for the training rows."""
        return self.space.predict(self.rows, predictor)

    def out_of_fold(self, predictors: Mapping[Scope, Predictor]) -> Column:
        """Return out-of-fold predictions, scoring each training row with the predictor that held out its fold."""
        return self.space.predict_by_fold(self.rows, self._by_fold(predictors))

    def with_outputs(
        self, name: str, predictor: Predictor | Mapping[Scope, Predictor]
    ) -> TrainingSet:
        """Return a copy with predictions in column ``name``, computed out of fold if given one predictor per scope."""
        resolved = (
            self._by_fold(predictor) if isinstance(predictor, Mapping) else predictor
        )
        return dataclasses.replace(
            self, rows=self.space.with_outputs(self.rows, name, resolved)
        )

    def _fit_alike(
        self,
        encoded: TargetEncodedRows,
        learner_cls: type[BaseLearner],
        feature_indices: Sequence[int],
        encoding_targets: Sequence[EncodingTarget],
        regressions: Sequence[RegressionSpec],
    ) -> list[Predictor]:
        """Fit regressions that share a learner family and inputs, passing target encodings as numeric features."""
        if len(feature_indices) == len(self.space.features) and not encoding_targets:
            return learner_cls.fit_all(self, regressions)
        view, rows = encoded.view(feature_indices, encoding_targets)
        models = learner_cls.fit_all(
            dataclasses.replace(self, rows=rows, space=view.of(self.space)), regressions
        )
        return [model.replaced(lambda member: Viewed(member, view)) for model in models]

    def _by_fold(self, predictors: Mapping[Scope, Predictor]) -> dict[int, Predictor]:
        return {fold: predictors[scope] for fold, scope in enumerate(self.fold_scopes)}


def target_columns(regressions: Sequence[RegressionSpec]) -> dict[str, int]:
    """Map each distinct label, weight and factor expression in ``regressions`` to a column index."""
    expressions = dict.fromkeys(
        target for regression in regressions for target in regression.targets
    )
    return {expression: idx for idx, expression in enumerate(expressions)}


def _assign_folds_and_partition(
    rows: DataFrame, groups: int, folds: int, strata: Sequence[str], seed: int
) -> tuple[DataFrame, tuple[int, ...], int]:
    """Assign folds and repartition, returning the rows, the row count per group and the number of partitions.

    The input is materialized first so that computing counts and fold thresholds does not rerun upstream joins.
    """
    rows = materialize(rows)
    sizes = group_sizes(rows, ["t"])
    n_rows = sum(sizes.values())
    parallelism = min(get_task_slots(rows.sparkSession), n_rows // MIN_PARTITION_ROWS)
    n_partitions = max(2, parallelism, math.ceil(n_rows / MAX_PARTITION_ROWS))
    with_folds_df = (
        assign_balanced_folds(rows, folds, strata, seed, n_rows)
        if folds > 1
        else rows.selectExpr("*", "0 AS fold")
    )
    partitioned_df = materialize(
        with_folds_df.repartition(n_partitions, "row_id").sortWithinPartitions("row_id")
    )
    return (
        partitioned_df,
        tuple(sizes.get((group,), 0) for group in range(groups)),
        n_partitions,
    )
