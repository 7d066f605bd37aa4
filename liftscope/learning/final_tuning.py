"""Hyperparameter tuning for the final model of a cross-fitted learner, whose true target is never observed.

Tuning uses only the training split of the first fold. The nuisance models are cross-fitted once on that
split. Each candidate then refits only the final stage and is evaluated on held-out rows.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from liftscope.functions.sql import explode_records, aliased_columns
from liftscope.learning.base_tuning import Tuning
from liftscope.learning.effect_learners import (
    CausalForest,
    CrossFittedLearner,
    DRLearner,
    EffectLearner,
    JointDML,
    NonparametricDML,
    fit_nuisances,
)
from liftscope.learning.predictors import Stack
from liftscope.learning.search import (
    Measures,
    Parameters,
    SearchSettings,
    Trial,
    TrialStore,
    run_search,
)
from liftscope.learning.training import ALL_ROWS, TrainingSet
from liftscope.operators.model_scores import (
    DEFAULT_STABILITY_WEIGHT,
    dr_losses,
    r_scores,
    stability_penalties,
)
from liftscope.operators.sampling import by_cap, take_sample
from liftscope.runtime import run_concurrently, materialize
from liftscope.settings import Settings, require
from liftscope.sources.outputs import Folder

FINAL_MEASURES = ("raw_score", "penalty")
DEFAULT_FOREST_GRID = {
    "max_depth": (3, 5),
    "min_leaf_rows": (20, 100),
    "subsample": (0.3, 0.5),
}


@dataclass(frozen=True)
class FinalTuningSettings(SearchSettings):
    """Settings for the learner kinds to tune (``models``) and the penalty on high-variance effect estimates."""

    models: tuple[str, ...] = (NonparametricDML.kind, DRLearner.kind)
    stability_weight: float = DEFAULT_STABILITY_WEIGHT
    max_rows: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        require(0 <= self.stability_weight <= 2, "stability_weight must lie in [0, 2]")
        tunable = {NonparametricDML.kind, DRLearner.kind, CausalForest.kind}
        require(
            tunable >= set(self.models),
            f"Only the final models of {sorted(tunable)} can be tuned.",
        )


@dataclass(frozen=True)
class ForestTuningSettings(Settings):
    """Forest grid search settings. All grid points are evaluated on the same held-out fold out of ``folds``."""

    grid: Mapping[str, tuple[Any, ...]] = field(
        default_factory=DEFAULT_FOREST_GRID.copy
    )
    folds: int = 3
    max_rows: int | None = None

    def __post_init__(self) -> None:
        require(
            self.grid and all(self.grid.values()),
            "Every setting of the grid needs at least one value.",
        )
        require(self.folds >= 2, "Tuning needs at least two folds.")


class GridPoint(NamedTuple):
    parameters: Parameters
    r_loss: float | None
    constant_loss: float | None
    r_score: float | None


class FinalStage:
    """A learner's training rows with nuisance estimates materialized for reuse across candidate final models."""

    def __init__(self, training: TrainingSet, learner: CrossFittedLearner):
        if isinstance(learner, JointDML):
            # Candidates are scored per arm, using that arm's residuals relative to control.
            learner = NonparametricDML(
                learner.outcome,
                learner.treatment,
                learner.final,
                features=learner.features,
            )
        (nuisances,) = fit_nuisances(training, [learner], [ALL_ROWS])
        staged, terms = learner.staged(training, [ALL_ROWS], nuisances)
        self.learner = learner
        self.training = dataclasses.replace(staged, rows=materialize(staged.rows))
        self.terms = {arm: terms[ALL_ROWS, arm] for arm in training.arms}

    def held_out(self, candidates: Sequence[Parameters], folds: int) -> DataFrame:
        """Return out-of-fold predictions for the first ``folds`` folds.

        Rows are repeated per ``candidate`` and ``arm``, with the arm's terms and the predicted effect as ``score``.
        """
        training, arms = self.training, self.training.arms
        learners = [self.learner.tuned(final=params) for params in candidates]
        specs = [
            Stack(
                [
                    learner.final_regression(self.terms[arm], arm, scope)
                    for arm in arms
                    for learner in learners
                ]
            )
            for scope in training.fold_scopes[:folds]
        ]
        held_out_df = training.rows.filter(f"fold < {folds}")
        fold_models = training.fit(
            list(map(self.learner.restricted, specs)), remember=False
        )
        held_out_df = training.space.with_outputs(
            held_out_df, "_effects", dict(enumerate(fold_models))
        )
        scored_df = materialize(
            held_out_df.select("row_id", "fold", "t", "y", "_nuisance", "_effects")
        )
        arm_terms = explode_records(
            {"arm": str(arm), **self.terms[arm]} for arm in arms
        )
        arm_effects_expr = (
            f"slice(_effects, (arm - 1) * {len(candidates)} + 1, {len(candidates)})"
        )
        per_arm_df = scored_df.select("*", arm_terms).filter("t IN (0, arm)")
        return per_arm_df.selectExpr(
            "*", f"posexplode({arm_effects_expr}) AS (candidate, score)"
        )

    def objective(
        self, settings: FinalTuningSettings, requests: Sequence[tuple[Parameters, int]]
    ) -> list[Measures]:
        """Score each candidate by its R-score minus the stability penalty.

        The doubly robust learner uses its negative loss instead of the R-score, with the penalty computed per fold.
        """
        held_out_df = self.held_out(
            [params for params, _ in requests],
            1 if settings.single_fold else settings.folds,
        )
        if isinstance(self.learner, DRLearner):
            scores_df = dr_losses(held_out_df, ["candidate"]).selectExpr(
                "candidate", "-dr_loss"
            )
            group_cols = ["arm", "fold"]
        else:
            scores_df = r_scores(held_out_df, ["candidate"]).select(
                "candidate", "r_score"
            )
            group_cols = ["arm"]
        penalties_df = stability_penalties(
            held_out_df,
            ["candidate", *group_cols],
            settings.stability_weight,
            self.training.n_rows,
        )
        metrics_df = scores_df.join(
            penalties_df.groupBy("candidate").agg(
                *aliased_columns(penalty="avg(penalty)")
            ),
            "candidate",
        ).dropna()
        metrics = {
            candidate: {
                "score": raw_score - penalty,
                "raw_score": raw_score,
                "penalty": penalty,
            }
            for candidate, raw_score, penalty in metrics_df.collect()
        }
        return [
            metrics.get(candidate, {"score": math.nan})
            for candidate in range(len(requests))
        ]


def tune_final_models(
    training: TrainingSet,
    learners: Sequence[EffectLearner],
    settings: FinalTuningSettings,
    trials_folder: Folder | None = None,
) -> Tuning:
    """Tune the final model of each learner selected by ``settings.models``. All folds then use the best parameters."""
    selected = [learner for learner in learners if learner.kind in settings.models]
    if not selected:
        return Tuning.applied(learners, {}, {})
    tuning_set = _build_tuning_set(training, settings.folds, settings.max_rows)
    fit_nuisances(tuning_set, selected, [ALL_ROWS])
    # The objective evaluates all of its folds in one call, so the search needs only one step per trial.
    search_settings = dataclasses.replace(settings, single_fold=True)

    def tune_learner(learner: CrossFittedLearner) -> list[Trial]:
        store = (
            TrialStore.open(trials_folder, f"final-{learner.name}")
            if trials_folder
            else None
        )
        objective = partial(FinalStage(tuning_set, learner).objective, settings)
        return run_search(
            objective, learner.final.final_search_space, search_settings, store
        )

    trials = run_concurrently(
        training.rows.sparkSession,
        [partial(tune_learner, learner) for learner in selected],
    )
    roles = {learner.name: [(learner, "final")] for learner in selected}
    return Tuning.applied(learners, roles, dict(zip(roles, trials)))


def tune_causal_forest(
    training: TrainingSet,
    learner: CausalForest,
    settings: ForestTuningSettings = ForestTuningSettings(),
) -> list[GridPoint]:
    """Return all grid points sorted by held-out R-score, best first. All forests share the same training passes."""
    grid = [
        dict(zip(settings.grid, values))
        for values in itertools.product(*settings.grid.values())
    ]
    stage = FinalStage(
        _build_tuning_set(training, settings.folds, settings.max_rows), learner
    )
    scores = r_scores(stage.held_out(grid, folds=1), ["candidate"]).collect()
    metrics = {
        row.candidate: (row.r_loss, row.constant_loss, row.r_score) for row in scores
    }
    points = [
        GridPoint(params, *metrics.get(candidate, (None, None, None)))
        for candidate, params in enumerate(grid)
    ]
    return sorted(
        points, key=lambda point: math.inf if point.r_score is None else -point.r_score
    )


def _build_tuning_set(
    training: TrainingSet, folds: int, max_rows: int | None
) -> TrainingSet:
    train_df = training.rows.filter("fold > 0")
    if max_rows:
        train_df = take_sample(
            train_df, by_cap(max_rows), training.seed, training.n_rows
        )
    return training.refolded(folds, rows=train_df)
