"""Experiment analysis pipeline: select features, tune, fit, evaluate, select a champion, distil, bundle and explain."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from liftscope.functions.sql import text
from liftscope.learning.base_tuning import trial_table, tune_base_models
from liftscope.learning.effect_learners import (
    CausalForest,
    EffectFit,
    EffectLearner,
    fit_learners,
)
from liftscope.learning.estimator import EffectModel
from liftscope.learning.final_tuning import (
    FINAL_MEASURES,
    tune_causal_forest,
    tune_final_models,
)
from liftscope.learning.selection import select_features
from liftscope.learning.surrogate import Surrogate
from liftscope.learning.training import TrainingSet
from liftscope.operators.comparison import SURROGATE, select_champions
from liftscope.operators.diagnostics import effect_status
from liftscope.operators.preprocessing import Preprocessor
from liftscope.plans.bundle import require_unused_path
from liftscope.plans.config import AnalysisConfig
from liftscope.plans.explain import explain_models
from liftscope.plans.refit import FinalModels
from liftscope.plans.reports import StudyEvaluator, warn_of_flat_effects
from liftscope.plans.study import Study
from liftscope.runtime import run_concurrently
from liftscope.sources.outputs import Folder, publishing

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Analysis:
    """The results of an analysis; all of its tables are also written to ``folder``.

    ``metrics`` has the six uplift metrics per model (and arm), and ``summary`` has every metric in long format.
    ``models`` are the final fits on the training rows, and ``fits`` also includes the per-fold fits.
    """

    folder: Folder
    training: TrainingSet
    predictions: DataFrame
    metrics: DataFrame
    summary: DataFrame
    champion: str
    models: Mapping[str, EffectModel]
    fits: Mapping[str, EffectFit]
    bundle_path: str | None


def analyze(
    rows: DataFrame,
    config: AnalysisConfig,
    output_path: str,
    *,
    evaluation: DataFrame | None = None,
    preprocessor: Preprocessor | None = None,
) -> Analysis:
    """Analyse rows with a unique ``row_id``, ``t``, ``y`` and features, and publish the results.

    If the rows come from a preparation job, pass its ``preprocessor`` so that its encoded columns are treated
    as categorical and the bundle can score raw rows. Feature selection and hyperparameter tuning run
    outside the folds, so cross-validated metrics are slightly optimistic when those steps are enabled.
    """
    spark = rows.sparkSession
    config = config.with_categorical(preprocessor.categorical if preprocessor else ())
    with publishing(spark, output_path) as folder:
        bundle_path = _resolve_new_bundle_path(config, folder)
        study = _with_selected_features(
            Study.build(rows, config, evaluation), config, folder / "selection"
        )
        config = dataclasses.replace(
            config, models=_tune_learners(study.training, config, folder / "tuning")
        )
        fit_study = partial(fit_learners, study.training, config.models, study.scopes)
        fitted, refitted = run_concurrently(
            spark, [fit_study, partial(_try_early_refit, study, config)]
        )
        fits = dict(zip(config.model_names, fitted))

        evaluator = StudyEvaluator(study, config)
        estimates = study.predictions({name: fit.effects for name, fit in fits.items()})
        predictions = folder.write_table("predictions", estimates, ["model"])
        metrics, summary = evaluator.measure(predictions)
        champion = _select_champion(summary, config)
        models = {name: EffectModel.of(fit) for name, fit in fits.items()}

        if config.surrogate:
            teacher = fits[config.surrogate_teacher or champion]
            models[SURROGATE], surrogate_predictions = _fit_surrogate(
                study, teacher, config, folder / SURROGATE
            )
            surrogate_metrics, surrogate_summary = evaluator.measure(
                surrogate_predictions, benchmark=False
            )
            predictions = predictions.unionByName(surrogate_predictions)
            metrics, summary = metrics.union(surrogate_metrics), summary.union(
                surrogate_summary
            )

        analysis = Analysis(
            folder,
            study.training,
            predictions,
            metrics,
            summary,
            champion,
            models,
            fits,
            bundle_path,
        )
        _write_results(analysis, evaluator, rows)
        if bundle_path:
            final_models = refitted or _get_final_models(analysis, study, config)
            final_models.save(
                Folder(spark, bundle_path), champion, config, preprocessor, summary
            )
    return analysis


def _resolve_new_bundle_path(config: AnalysisConfig, folder: Folder) -> str | None:
    """Resolve the bundle's output path, failing fast before any fitting if it is already in use."""
    if not config.bundle:
        return None
    path = Folder(folder.spark, config.bundle.folder or folder.path).path_of(
        config.bundle.name
    )
    require_unused_path(folder.spark, path)
    return path


def _with_selected_features(
    study: Study, config: AnalysisConfig, folder: Folder
) -> Study:
    if not config.selection:
        return study
    selection = select_features(study.training, config.selection)
    folder.write_tables(
        importances=selection.importance_table(folder.spark),
        features=selection.status_table(folder.spark),
    )
    logger.info(
        "Kept %d of %d features: %s",
        len(selection.kept),
        len(selection.features),
        selection.kept,
    )
    return study.narrowed(selection.kept)


def _tune_learners(
    training: TrainingSet, config: AnalysisConfig, folder: Folder
) -> tuple[EffectLearner, ...]:
    learners = config.models
    if config.tuning:
        tuning = tune_base_models(
            training, learners, config.tuning, folder / "searches"
        )
        folder.write_table("base_trials", trial_table(folder.spark, tuning.trials))
        folder.write_json("best", tuning.best)
        learners = tuning.learners
    if config.final_tuning:
        tuning = tune_final_models(
            training, learners, config.final_tuning, folder / "searches"
        )
        folder.write_table(
            "final_trials", trial_table(folder.spark, tuning.trials, FINAL_MEASURES)
        )
        learners = tuning.learners
    if config.forest_tuning:

        def tune_forest(learner: CausalForest) -> CausalForest:
            best_trial, *_ = tune_causal_forest(training, learner, config.forest_tuning)
            return learner.tuned(final=best_trial.parameters)

        learners = [
            tune_forest(learner) if isinstance(learner, CausalForest) else learner
            for learner in learners
        ]
    if learners is not config.models:
        folder.write_json(
            "learners", {learner.name: learner.to_dict() for learner in learners}
        )
    return tuple(learners)


def _select_champion(summary: DataFrame, config: AnalysisConfig) -> str:
    """Select the champion by the configured rule, falling back to the first model if no row could be evaluated."""
    rule = config.champion
    if rule.manual:
        return rule.manual
    metric_values = summary.filter(f"metric = {text(rule.metric)}")
    champion_row = select_champions(
        metric_values, [rule.higher_is_better], excluded=[config.benchmark.name]
    ).first()
    return champion_row.champion if champion_row else config.model_names[0]


def _fit_surrogate(
    study: Study, teacher: EffectFit, config: AnalysisConfig, folder: Folder
) -> tuple[EffectModel, DataFrame]:
    """Fit a surrogate and return it with its saved predictions, which are validated like any other model's."""
    if study.unseen is None:
        surrogate = Surrogate.of(
            study.training, teacher.effects, config.surrogate, config.folds
        )
    else:
        surrogate = Surrogate.of(study.training, teacher.final, config.surrogate, None)
    predictions = Study(surrogate.training, study.unseen).predictions(
        {SURROGATE: surrogate.trees}
    )
    folder.write_json("shape", surrogate.shapes())
    saved_tables = folder.write_tables(
        predictions=predictions,
        leaves=surrogate.leaves(),
        levels=surrogate.level_scores(),
    )
    return surrogate.model, saved_tables["predictions"]


def _write_results(
    analysis: Analysis, evaluator: StudyEvaluator, rows: DataFrame
) -> None:
    """Write the metrics and all configured reports concurrently."""
    folder = analysis.folder
    config = evaluator.config
    predictions = analysis.predictions
    tasks = [
        partial(
            folder.write_tables, metrics=analysis.metrics, summary=analysis.summary
        ),
        partial(folder.write_json, "config", config.to_dict()),
        partial(
            folder.write_json,
            "champion",
            {"champion": analysis.champion, "bundle": analysis.bundle_path},
        ),
        partial(evaluator.write_input_checks, rows, folder),
    ]
    if config.doubly_robust:
        tasks.append(
            partial(
                evaluator.write_doubly_robust_tests,
                predictions,
                folder / "doubly_robust",
            )
        )
    if config.explanation:
        tasks.append(partial(_explain, analysis, evaluator.study, config))
    if config.reports:
        tasks.append(
            partial(
                evaluator.write_reports,
                predictions,
                analysis.summary,
                analysis.champion,
                folder / "reports",
            )
        )
    else:
        effects = evaluator.scores(predictions, benchmark=False)
        tasks.append(
            lambda: warn_of_flat_effects(
                effect_status(effects, evaluator.group, config.folds), evaluator.group
            )
        )
    if config.export:
        tasks.append(partial(evaluator.write_export, predictions, folder / "export"))
    run_concurrently(folder.spark, tasks)


def _explain(analysis: Analysis, study: Study, config: AnalysisConfig) -> None:
    """Explain the champion and ``also_explain`` models out of sample: each row uses fits not trained on it."""
    fits = {
        name: analysis.fits[name] for name in (analysis.champion, *config.also_explain)
    }
    if study.unseen is None:
        scopes = list(enumerate(study.training.fold_scopes))
        rows = study.training.rows
        models = {
            name: {fold: EffectModel.of(fit, scope) for fold, scope in scopes}
            for name, fit in fits.items()
        }
    else:
        models = {name: EffectModel.of(fit) for name, fit in fits.items()}
        rows = study.unseen
    explain_models(models, rows, analysis.folder / "explanation", config.explanation)


def _get_final_models(
    analysis: Analysis, study: Study, config: AnalysisConfig
) -> FinalModels:
    """Return the models to bundle, refitting them if needed."""
    if not _needs_refit(config):
        return FinalModels(analysis.models, study.training.n_rows)
    return _refit(study, config, analysis.champion)


def _needs_refit(config: AnalysisConfig) -> bool:
    """Return whether to refit before bundling. Only holdout validation excludes rows that a refit could add."""
    return (
        config.validation == "holdout" and bool(config.bundle) and config.bundle.refit
    )


def _try_early_refit(study: Study, config: AnalysisConfig) -> FinalModels | None:
    """Run the refit early if it is needed and does not depend on the champion; otherwise return ``None``.

    This lets the refit's Spark jobs use the idle time between the study's jobs.
    """
    if (
        _needs_refit(config)
        and config.bundle.challengers
        and (config.surrogate_teacher or not config.surrogate)
    ):
        return _refit(study, config, champion=None)
    return None


def _refit(study: Study, config: AnalysisConfig, champion: str | None) -> FinalModels:
    required_names = champion, config.surrogate_teacher
    learners = [
        learner
        for learner in config.models
        if config.bundle.challengers or learner.name in required_names
    ]
    all_rows = study.training.rows.drop("fold").unionByName(study.unseen)
    return FinalModels.fit(
        all_rows, learners, champion, config, study.training.space.names
    )
