"""Feature importance measures for the outcome and for the treatment effect."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.sql import derive
from liftscope.functions.statistics import DEFAULT_SEED
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.effect_learners import DRLearner, EffectLearner, fit_learners
from liftscope.learning.estimator import EffectModel
from liftscope.learning.forests import HonestForest
from liftscope.learning.nuisance import outcome_with_treatment
from liftscope.learning.permutation import permutation_changes
from liftscope.learning.predictors import Predictor
from liftscope.learning.training import (
    ALL_ROWS,
    BaseLearner,
    RegressionSpec,
    TrainingSet,
)
from liftscope.runtime import local_table
from liftscope.settings import Settings, require

Importances = Mapping[str, float]

OUTCOME_TREES = BoostedTrees(
    200,
    max_depth=6,
    learning_rate=0.1,
    min_leaf_rows=20,
    max_leaves=64,
    min_evidence=0.0,
)


class ImportanceMethod(Settings):
    """Base class for methods that compute feature importances on a training set."""

    def measure(self, training: TrainingSet) -> Importances:
        raise NotImplementedError


@dataclass(frozen=True)
class OutcomeGain(ImportanceMethod):
    """Each feature's share of the split gain in boosted trees that predict the outcome."""

    kind = "outcome_gain"
    model: BoostedTrees = OUTCOME_TREES

    def measure(self, training: TrainingSet) -> Importances:
        return gain_shares(training, training.fit([RegressionSpec(self.model, "y")])[0])


@dataclass(frozen=True)
class OutcomePermutation(ImportanceMethod):
    """The decrease in an outcome model's training R-squared when a feature is permuted."""

    kind = "outcome_permutation"
    model: BaseLearner = OUTCOME_TREES
    repeats: int = 5

    def __post_init__(self) -> None:
        require(self.repeats >= 1, "repeats must be positive")

    def measure(self, training: TrainingSet) -> Importances:
        return self.fit_and_losses(training)[1]

    def fit_and_losses(self, training: TrainingSet) -> tuple[float, Importances]:
        """Return the model's R-squared and its mean decrease per feature; all 0 if the outcome is constant."""
        (predictor,) = training.fit([RegressionSpec(self.model, "y")])
        scored_df = training.with_outputs("_estimate", predictor).rows.selectExpr(
            "y", "_estimate[0] AS estimate"
        )
        mse, variance = scored_df.selectExpr(
            "avg(pow(y - estimate, 2))", "var_pop(y)"
        ).first()
        if not variance:
            return 0.0, dict.fromkeys(training.space.names, 0.0)
        _, mse_increase = permutation_changes(
            training.rows,
            training.n_rows,
            training.space,
            predictor,
            self.repeats,
            training.seed,
            label="y",
        )
        return 1 - mse / variance, dict(
            zip(training.space.names, (mse_increase.mean(axis=1) / variance).tolist())
        )


@dataclass(frozen=True)
class EffectGain(ImportanceMethod):
    """Each feature's share of the split gain in a causal forest that compares pooled treatments with control."""

    kind = "effect_gain"
    model: HonestForest = HonestForest(trees=100, max_depth=4, min_leaf_rows=20)

    def measure(self, training: TrainingSet) -> Importances:
        control_count, *treated_counts = training.group_rows
        pooled = dataclasses.replace(
            training,
            rows=derive(training.rows, t="least(t, 1)"),
            group_rows=(control_count, sum(treated_counts)),
        )
        return gain_shares(
            training, pooled.fit([outcome_with_treatment(self.model, ALL_ROWS)])[0]
        )


@dataclass(frozen=True)
class EffectModelGain(ImportanceMethod):
    """Each feature's share of the split gain in a fitted effect model; all 0 if it has no trees."""

    kind = "effect_model_gain"
    learner: EffectLearner = DRLearner(final=HonestForest(max_depth=4))

    def measure(self, training: TrainingSet) -> Importances:
        return gain_shares(training, fit_learners(training, [self.learner])[0].final)


def effect_permutation_importance(
    model: EffectModel, df: DataFrame, repeats: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank features by how much permuting each one changes the predicted effects. Labels are not required."""
    return pooled_permutation_importance([(model, df)], repeats, seed)


def pooled_permutation_importance(
    parts: Sequence[tuple[EffectModel, DataFrame]],
    repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pool :func:`effect_permutation_importance` across models with the same features, each on its own DataFrame."""
    n_rows, changes = 0, 0.0
    for model, df in parts:
        row_count = df.count()
        model_changes, _ = permutation_changes(
            df, row_count, model.space, model.predictor, repeats, seed
        )
        n_rows, changes = n_rows + row_count, changes + row_count * model_changes
    changes /= max(n_rows, 1)
    records = [
        (name, n_rows, deltas.tolist(), deltas.mean(), deltas.std())
        for name, deltas in zip(model.space.names, changes)
    ]
    schema = "feature STRING, n_rows BIGINT, repeat_changes ARRAY<DOUBLE>, importance DOUBLE, importance_std DOUBLE"
    return rank_features(df.sparkSession, records, schema, changes.mean(axis=1))


def importance_table(training: TrainingSet, importances: Importances) -> DataFrame:
    """Return a DataFrame of ``(feature, n_rows, importance, importance_rank)``."""
    records = [
        (feature, training.n_rows, value) for feature, value in importances.items()
    ]
    schema = "feature STRING, n_rows BIGINT, importance DOUBLE"
    return rank_features(
        training.rows.sparkSession, records, schema, list(importances.values())
    )


def rank_features(
    spark: SparkSession, records: Sequence[tuple], schema: str, values: Sequence[float]
) -> DataFrame:
    """Add ``importance_rank`` to the records by descending value, breaking ties by feature name (the first field)."""
    ordered = sorted(zip(values, records), key=lambda pair: (-pair[0], pair[1][0]))
    ranked = ((*record, rank) for rank, (_, record) in enumerate(ordered, 1))
    return local_table(spark, ranked, f"{schema}, importance_rank INT")


def gain_shares(training: TrainingSet, predictor: Predictor) -> Importances:
    """Return each feature's share of a model's total split gain; all 0 if the model has no splits."""
    gains = predictor.split_gains(training.space.names)
    return {name: gains[name] / (gains.total() or 1.0) for name in training.space.names}
