"""Build the training and evaluation sets for each validation mode."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftscope.functions.labels import has_labels
from liftscope.functions.sql import (
    explode_records,
    derive,
    aliased_columns,
    quoted,
    text,
)
from liftscope.learning.effect_learners import PredictorsByScope
from liftscope.learning.predictors import Stack
from liftscope.learning.training import ALL_ROWS, Scope, TrainingSet
from liftscope.operators.sampling import by_fraction, split_holdout, take_sample
from liftscope.operators.schema import conform
from liftscope.plans.config import AnalysisConfig
from liftscope.plans.prepare import METADATA_COLUMNS
from liftscope.runtime import materialize
from liftscope.settings import require


@dataclass(frozen=True)
class Study:
    """A training set and, unless cross-validation is used, a separate evaluation set."""

    training: TrainingSet
    unseen: DataFrame | None

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        config: AnalysisConfig,
        evaluation: DataFrame | None = None,
    ) -> Study:
        require(
            config.validation != "external" or evaluation is not None,
            "External validation needs evaluation data.",
        )
        usable_df = select_usable_rows(rows, config)
        test_df = None
        if config.validation == "holdout":
            split_df = materialize(
                split_holdout(usable_df, config.test_share, seed=config.seed)
            )
            usable_df, test_df = (
                split_df.filter(condition).drop("is_test")
                for condition in ("NOT is_test", "is_test")
            )
        elif config.validation == "external":
            test_df = conform(
                derive(evaluation, is_eval="true"), usable_df.schema
            ).filter(has_labels(config.groups))
        return cls(build_training_set(usable_df, config, config.folds), test_df)

    @property
    def scopes(self) -> list[Scope]:
        """The scopes for which every model must be fitted."""
        return [ALL_ROWS, *(self.training.fold_scopes if self.unseen is None else ())]

    @property
    def evaluated(self) -> DataFrame:
        """The rows used to compute evaluation metrics."""
        return (
            self.training.rows.filter("is_eval") if self.unseen is None else self.unseen
        )

    def narrowed(self, features: Sequence[str]) -> Study:
        return dataclasses.replace(self, training=self.training.narrowed(features))

    def predictions(self, models: Mapping[str, PredictorsByScope]) -> DataFrame:
        """Return one row per model and input row, with out-of-sample ``effects`` and in-sample ``train_effects``.

        Without cross-validation, only one of the two is populated per row. ``is_eval`` flags the evaluation rows.
        """
        training = self.training
        n_arms = len(self.training.arms)
        stacks = {
            scope: Stack([predictors[scope] for predictors in models.values()])
            for scope in self.scopes
        }
        in_sample = training.with_outputs("_in", stacks[ALL_ROWS])
        base_columns = ("row_id", "t", "y", "is_eval")
        if self.unseen is None:
            wide_df = in_sample.with_outputs("_out", stacks).rows
        else:
            train_df = derive(in_sample.rows, is_eval="false").select(
                *base_columns, "fold", "_in"
            )
            test_df = training.space.with_outputs(
                self.unseen, "_out", stacks[ALL_ROWS]
            ).select(*base_columns, "_out")
            wide_df = train_df.unionByName(test_df, allowMissingColumns=True)
        exploded_predictions = explode_records(
            {
                "model": text(name),
                "effects": f"slice(_out, {model_index * n_arms + 1}, {n_arms})",
                "train_effects": f"slice(_in, {model_index * n_arms + 1}, {n_arms})",
            }
            for model_index, name in enumerate(models)
        )
        return wide_df.select(
            "row_id", "t", "y", "fold", "is_eval", exploded_predictions
        )


def select_usable_rows(rows: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Filter to rows with valid labels, select the analysis columns and optionally sample the result."""
    features = config.features or [
        name for name in rows.columns if name.lower() not in METADATA_COLUMNS
    ]
    required_columns = [
        "row_id",
        "t",
        "y",
        *features,
        *(["is_eval"] if config.masked else []),
    ]
    missing_columns = [
        name
        for name in required_columns
        if name.lower() not in map(str.lower, rows.columns)
    ]
    require(
        not missing_columns, f"The rows to analyse lack the columns {missing_columns}"
    )
    requested_features = {
        name.lower() for model in config.models for name in model.features or ()
    }
    unknown_features = sorted(requested_features.difference(map(str.lower, features)))
    require(
        not unknown_features,
        f"Models ask for {unknown_features}, which are not among the features.",
    )
    usable_df = rows.filter(has_labels(config.groups)).select(
        "row_id",
        *aliased_columns(
            t="CAST(t AS INT)",
            y="CAST(y AS INT)",
            is_eval="is_eval <=> true" if config.masked else "true",
        ),
        *(["hist_score"] if "hist_score" in rows.columns else []),
        *map(quoted, features),
    )
    return (
        take_sample(usable_df, by_fraction(config.sample_fraction), config.seed)
        if config.sample_fraction
        else usable_df
    )


def build_training_set(
    usable_df: DataFrame,
    config: AnalysisConfig,
    folds: int,
    features: Sequence[str] = (),
) -> TrainingSet:
    """Build a training set from the output of :func:`select_usable_rows`, using all features by default."""
    features = features or [
        name for name in usable_df.columns if name not in METADATA_COLUMNS
    ]
    categorical = [
        name for name in features if name.lower() in map(str.lower, config.categorical)
    ]
    binning_options = {"max_bins": config.max_bins, "named_levels": config.named_levels}
    return TrainingSet.build(
        usable_df,
        features,
        categorical,
        groups=config.groups,
        folds=folds,
        seed=config.seed,
        **binning_options,
    )
