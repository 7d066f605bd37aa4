"""Hyperparameter tuning for the base models of effect learners, with one search per shared prediction task."""

from __future__ import annotations

import dataclasses
import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.sql import array, derive
from liftscope.functions.statistics import log_likelihood
from liftscope.learning.effect_learners import (
    EffectLearner,
    TLearner,
    XLearner,
    imputed_effect,
)
from liftscope.learning.nuisance import (
    group_chances,
    model_per_group,
    outcome_probability,
    outcome_with_treatment,
)
from liftscope.learning.predictors import Predictor, Shares, Stack
from liftscope.learning.search import (
    Measures,
    Parameters,
    SearchSettings,
    Trial,
    TrialStore,
    best_trial,
    run_search,
)
from liftscope.learning.training import BaseLearner, Scope, TrainingSet
from liftscope.operators.model_scores import classifier_scores, fold_scores
from liftscope.operators.sampling import (
    by_cap,
    draw_samples,
    learner_sample,
    take_sample,
)
from liftscope.runtime import run_concurrently, local_table, materialize
from liftscope.settings import require
from liftscope.sources.outputs import Folder

_IMPUTED = imputed_effect("_outcomes[0]", "_outcomes[1]")


class Task(NamedTuple):
    """A prediction task for ``label``. Classifiers have one output per class, regressors one per treatment group."""

    blueprint: Callable[[BaseLearner, Scope, int], Predictor]
    label: str
    is_classifier: bool = False
    averaged_over_groups: bool = False


TASKS = {
    "outcome": Task(
        lambda learner, scope, _: Shares([outcome_probability(learner, scope)]),
        "y",
        is_classifier=True,
    ),
    "propensity": Task(group_chances, "t", is_classifier=True),
    "outcome_with_t": Task(
        lambda learner, scope, _: outcome_with_treatment(learner, scope), "y"
    ),
    "outcome_per_group": Task(model_per_group, "y", averaged_over_groups=True),
    "imputed_effect": Task(
        partial(model_per_group, label=_IMPUTED), _IMPUTED, averaged_over_groups=True
    ),
}
CLASSIFIER_METRICS = ("neg_log_loss", "accuracy", "auc")


@dataclass(frozen=True)
class TuningSettings(SearchSettings):
    """Settings for one search per task, optionally split by role or learner. ``metric`` applies to classifiers.

    ``sample_fractions`` maps learner names to the fraction of rows used for tuning. A shared task uses
    the union of its learners' samples, capped at ``max_rows``. ``store`` is a directory that persists
    searches across analyses; with ``reuse``, the next analysis resumes them.
    """

    metric: str = "neg_log_loss"
    per_role: bool = False
    per_learner: bool = False
    sample_fractions: Mapping[str, float] = field(default_factory=dict)
    max_rows: int | None = None
    store: str | None = None
    reuse: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        require(
            self.metric in CLASSIFIER_METRICS,
            f"metric must be one of {CLASSIFIER_METRICS}",
        )
        require(
            all(0 < fraction <= 1 for fraction in self.sample_fractions.values()),
            "Fractions must lie in (0, 1].",
        )


@dataclass(frozen=True)
class Tuning:
    """Tuning results: the tuned learners, the ``best`` parameters by learner and role, and all trials by search."""

    learners: Sequence[EffectLearner]
    best: Mapping[str, Mapping[str, Parameters]]
    trials: Mapping[str, Sequence[Trial]]

    @classmethod
    def applied(
        cls,
        learners: Sequence[EffectLearner],
        roles_by_search: Mapping[str, Sequence[tuple[EffectLearner, str]]],
        trials_by_search: Mapping[str, Sequence[Trial]],
    ) -> Tuning:
        """Apply each search's best parameters to its roles, leaving them unchanged if no trial completed."""
        best_params: dict[str, dict[str, Parameters]] = {
            learner.name: {} for learner in learners
        }
        for search_name, learner_roles in roles_by_search.items():
            if best := best_trial(trials_by_search[search_name]):
                for learner, role in learner_roles:
                    best_params[learner.name][role] = best.parameters
        return cls(
            [learner.tuned(**best_params[learner.name]) for learner in learners],
            best_params,
            trials_by_search,
        )


def tune_base_models(
    training: TrainingSet,
    learners: Sequence[EffectLearner],
    settings: TuningSettings,
    store_dir: Folder | None = None,
) -> Tuning:
    """Run all searches concurrently, saving trials to ``settings.store`` if set, otherwise to ``store_dir``."""
    spark = training.rows.sparkSession
    store_dir = Folder(spark, settings.store) if settings.store else store_dir
    full_set = (
        training
        if training.folds == settings.folds
        else training.refolded(settings.folds)
    )
    roles_by_search = _group_roles_by_search(learners, settings)

    def tune_model(search_name: str) -> list[Trial]:
        learner, role = roles_by_search[search_name][0]
        task_name = learner.tuning_tasks[role]
        base = getattr(learner, role)
        tuning_set = _build_tuning_set(
            full_set, [member for member, _ in roles_by_search[search_name]], settings
        )
        if task_name == "imputed_effect":
            tuning_set = _with_outcome_estimates(tuning_set, learner.outcome)
        store = (
            TrialStore.open(store_dir, search_name, settings.reuse)
            if store_dir
            else None
        )
        objective = partial(
            held_out_scores, tuning_set, task_name, base, metric=settings.metric
        )
        return run_search(objective, base.search_space, settings, store)

    results = run_concurrently(
        spark, [partial(tune_model, search_name) for search_name in roles_by_search]
    )
    return Tuning.applied(
        learners, roles_by_search, dict(zip(roles_by_search, results))
    )


def held_out_scores(
    training: TrainingSet,
    task_name: str,
    base: BaseLearner,
    wanted: Sequence[tuple[Parameters, int]],
    metric: str = "neg_log_loss",
) -> list[Measures]:
    """Evaluate each (parameters, fold) pair on its held-out fold, using one fit and one scoring job per batch.

    Classifiers are scored by ``metric`` and regressors by negative mean squared error.
    """
    task = TASKS[task_name]
    predictions_df = derive(
        _predict_held_out(training, task, base, wanted), label=task.label
    )
    if task.is_classifier and metric != "neg_log_loss":
        probabilities_df = predictions_df.withColumnRenamed(
            "estimates", "probabilities"
        )
        scores_df = classifier_scores(
            probabilities_df, ["position"], training.n_rows
        ).select("position", metric)
    else:
        row_score = (
            log_likelihood("estimates[label]")
            if task.is_classifier
            else "-pow(label - estimates[t], 2)"
        )
        group_size = f"get({array(f'{size}L' for size in training.group_rows)}, part)"
        row_scores_df = derive(predictions_df, row_score=row_score)
        scores_df = fold_scores(
            row_scores_df, ["position"], str(task.averaged_over_groups), group_size
        ).drop("fold")
    scores_by_position = dict(scores_df.collect())
    return [
        {"score": scores_by_position.get(position, math.nan)}
        for position in range(len(wanted))
    ]


def trial_table(
    spark: SparkSession,
    trials: Mapping[str, Sequence[Trial]],
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Return one row per search and trial. The score and any extra ``metrics`` are null for incomplete trials."""
    metric_cols, records = [*metrics, "score"], []
    for search, search_trials in trials.items():
        best = best_trial(search_trials)
        for trial in search_trials:
            fields = (
                trial.number,
                trial.run,
                json.dumps(trial.parameters, sort_keys=True),
                trial.fold_scores,
            )
            records.append(
                (
                    search,
                    *fields,
                    trial.state,
                    trial.error,
                    trial is best,
                    *map(trial.mean, metric_cols),
                )
            )
    schema = """search STRING, trial_no INT, made_in_run INT, params STRING, fold_scores ARRAY<DOUBLE>,
                trial_state STRING, error STRING, is_best BOOLEAN"""
    return local_table(
        spark, records, ", ".join([schema, *(f"{name} DOUBLE" for name in metric_cols)])
    )


def _predict_held_out(
    training: TrainingSet,
    task: Task,
    base: BaseLearner,
    wanted: Sequence[tuple[Parameters, int]],
) -> DataFrame:
    """Return the held-out rows and their model's ``estimates`` for each ``position`` in ``wanted``."""
    model_specs = [
        task.blueprint(base.tuned(params), frozenset({fold}), training.groups)
        for params, fold in wanted
    ]
    models = training.fit(model_specs, remember=False)
    positions_by_fold: dict[int, list[int]] = {}
    for position, (_, fold) in enumerate(wanted):
        positions_by_fold.setdefault(fold, []).append(position)

    held_out_df = training.rows.filter(
        f"fold IN ({', '.join(map(str, positions_by_fold))})"
    )
    stacks = {
        fold: Stack([models[i] for i in positions])
        for fold, positions in positions_by_fold.items()
    }
    label_cols = [
        name for name in ("fold", "t", "y", "_outcomes") if name in held_out_df.columns
    ]
    predictions_df = training.space.with_outputs(held_out_df, "_all", stacks).select(
        *label_cols, "_all"
    )
    cases = " ".join(
        f"WHEN {fold} THEN {array(map(str, positions))}"
        for fold, positions in positions_by_fold.items()
    )
    exploded_df = predictions_df.selectExpr(
        "*", f"posexplode(CASE fold {cases} END) AS (slot, position)"
    )
    n_outputs = 2 if task.is_classifier and task.label == "y" else training.groups
    return derive(
        exploded_df, estimates=f"slice(_all, slot * {n_outputs} + 1, {n_outputs})"
    )


def _group_roles_by_search(
    learners: Sequence[EffectLearner], settings: TuningSettings
) -> dict[str, list[tuple[EffectLearner, str]]]:
    """Group (learner, role) pairs by search name. Roles share a search only if they use the same model family."""
    role_tasks = [
        (learner, role, task)
        for learner in learners
        for role, task in learner.tuning_tasks.items()
    ]
    has_mixed_families = (
        len({getattr(learner, role).kind for learner, role, _ in role_tasks}) > 1
    )
    roles_by_search: dict[str, list[tuple[EffectLearner, str]]] = {}
    for learner, role, task in role_tasks:
        name_parts = [
            task,
            has_mixed_families and getattr(learner, role).kind,
            settings.per_role and role,
            settings.per_learner and learner.name,
        ]
        roles_by_search.setdefault("-".join(filter(None, name_parts)), []).append(
            (learner, role)
        )
    return roles_by_search


def _build_tuning_set(
    training: TrainingSet, learners: Sequence[EffectLearner], settings: TuningSettings
) -> TrainingSet:
    df = training.rows
    if all(learner.name in settings.sample_fractions for learner in learners):
        sample_specs = {
            f"_in_{learner.name}": learner_sample(
                settings.sample_fractions[learner.name],
                (
                    min(training.group_rows)
                    if isinstance(learner, (TLearner, XLearner))
                    else None
                ),
            )
            for learner in learners
        }
        flagged_df = draw_samples(df, sample_specs, settings.seed, training.n_rows)
        df = flagged_df.filter(" OR ".join(sample_specs)).drop(
            *set(flagged_df.columns) - set(df.columns)
        )
    if settings.max_rows and settings.max_rows < training.n_rows:
        df = take_sample(df, by_cap(settings.max_rows), settings.seed, training.n_rows)
    return (
        training if df is training.rows else training.refolded(settings.folds, rows=df)
    )


def _with_outcome_estimates(training: TrainingSet, learner: BaseLearner) -> TrainingSet:
    """Add out-of-fold outcome predictions for both groups, used to impute treatment effects."""
    scopes = training.fold_scopes
    models = training.fit(
        [model_per_group(learner, scope, training.groups) for scope in scopes]
    )
    df = training.with_outputs("_outcomes", dict(zip(scopes, models))).rows
    return dataclasses.replace(training, rows=materialize(df))
