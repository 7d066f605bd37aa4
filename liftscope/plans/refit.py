"""Refit selected models on the full dataset and save them as a bundle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftscope.learning.effect_learners import (
    CrossFittedLearner,
    EffectLearner,
    fit_learners,
)
from liftscope.learning.estimator import EffectModel
from liftscope.learning.surrogate import Surrogate
from liftscope.operators.comparison import SURROGATE
from liftscope.operators.preprocessing import Preprocessor
from liftscope.plans.bundle import BundledModel, require_unused_path, save_bundle
from liftscope.plans.config import AnalysisConfig
from liftscope.plans.study import build_training_set, select_usable_rows
from liftscope.sources.outputs import Folder


@dataclass(frozen=True)
class FinalModels:
    """Fitted models keyed by name, with their training row count."""

    models: Mapping[str, EffectModel]
    n_rows: int

    @classmethod
    def fit(
        cls,
        usable_df: DataFrame,
        learners: Sequence[EffectLearner],
        champion: str | None,
        config: AnalysisConfig,
        features: Sequence[str] = (),
    ) -> FinalModels:
        """Fit each learner on all usable rows, plus a surrogate if one is configured and has a teacher model."""
        needs_cross_fitting = any(
            isinstance(learner, CrossFittedLearner) for learner in learners
        )
        training = build_training_set(
            usable_df, config, config.folds if needs_cross_fitting else 1, features
        )
        models = {
            fit.learner.name: EffectModel.of(fit)
            for fit in fit_learners(training, learners)
        }
        if config.surrogate and (teacher := config.surrogate_teacher or champion):
            models[SURROGATE] = Surrogate.of(
                training, models[teacher].predictor, config.surrogate, folds=None
            ).model
        return cls(models, training.n_rows)

    def save(
        self,
        folder: Folder,
        champion: str | None,
        config: AnalysisConfig,
        preprocessor: Preprocessor | None,
        summary: DataFrame | None = None,
    ) -> None:
        """Save the models with their metrics from ``summary``, including challengers unless the config excludes them."""
        metric_rows = [] if summary is None else summary.collect()
        include_challengers = (
            champion is None or config.bundle is None or config.bundle.challengers
        )
        bundled_models = {
            name: BundledModel(
                model,
                self.n_rows,
                {
                    row.metric: row.metric_value
                    for row in metric_rows
                    if row.model == name
                },
            )
            for name, model in self.models.items()
            if include_challengers or name in (champion, SURROGATE)
        }
        selection_rule = config.champion.to_dict()
        config_snapshot = config.to_dict()
        save_bundle(
            folder,
            bundled_models,
            champion,
            selection=selection_rule,
            config=config_snapshot,
            preprocessor=preprocessor,
        )


def fit_bundle(
    df: DataFrame,
    config: AnalysisConfig,
    path: str,
    preprocessor: Preprocessor | None = None,
) -> None:
    """Fit the configured models on all rows and save them to ``path`` without revalidating them.

    Use this for routine retraining of models selected and tuned in an earlier analysis. The
    champion is taken from ``config.champion.manual``, if set.
    """
    require_unused_path(df.sparkSession, path)
    config = config.with_categorical(preprocessor.categorical if preprocessor else ())
    final_models = FinalModels.fit(
        select_usable_rows(df, config), config.models, config.champion.manual, config
    )
    final_models.save(
        Folder(df.sparkSession, path), config.champion.manual, config, preprocessor
    )
