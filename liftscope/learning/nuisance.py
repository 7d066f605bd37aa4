"""Nuisance models (outcome and propensity) used by the effect learners."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftscope.functions.effects import clip_propensity, dr_outcome
from liftscope.functions.sql import array, derive
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.predictors import Predictor, Probability, Shares, Stack
from liftscope.learning.training import BaseLearner, RegressionSpec, Scope, TrainingSet
from liftscope.operators.policy import one_vs_control


def outcome_probability(
    learner: BaseLearner, without: Scope, groups: tuple[int, ...] | None = None
) -> Predictor:
    """Define a model of the probability that ``y`` = 1 given only the features."""
    return Probability(
        [RegressionSpec(learner, "y", without=without, groups=groups, probability=True)]
    )


def group_chances(learner: BaseLearner, without: Scope, groups: int) -> Predictor:
    """Define a propensity model that outputs one probability per group, summing to 1."""
    fitted_groups = [1] if groups == 2 else range(groups)
    return Shares(
        [
            RegressionSpec(
                learner, f"IF(t = {k}, 1, 0)", without=without, probability=True
            )
            for k in fitted_groups
        ]
    )


def outcome_with_treatment(learner: BaseLearner, without: Scope) -> Predictor:
    """Define a single model on features and treatment that predicts the expected ``y`` under each group."""
    return RegressionSpec(learner, "y", without=without, with_treatment=True)


def model_per_group(
    learner: BaseLearner, without: Scope, groups: int, label: str = "y"
) -> Predictor:
    """Define one model per group, each trained only on that group's rows."""
    return Stack(
        [
            RegressionSpec(learner, label, without=without, groups=(group,))
            for group in range(groups)
        ]
    )


def cross_fit(
    training: TrainingSet, learner: BaseLearner = BoostedTrees()
) -> DataFrame:
    """Return the training rows with out-of-fold predictions and residuals.

    ``m`` is the outcome probability, ``e`` holds the group propensities and ``mu`` the expected outcome under
    each group. ``y_res`` is ``y - m``, and ``t_res`` holds each arm's indicator minus its propensity.
    """
    groups = training.groups
    scopes = training.fold_scopes
    model_specs = [
        Stack(
            [
                outcome_probability(learner, s),
                group_chances(learner, s, groups),
                outcome_with_treatment(learner, s),
            ]
        )
        for s in scopes
    ]
    scored = training.with_outputs("_all", dict(zip(scopes, training.fit(model_specs))))
    return derive(
        scored.rows.select("row_id", "t", "y", "fold", "_all"),
        m="_all[0]",
        e=f"slice(_all, 2, {groups})",
        mu=f"slice(_all, {groups + 2}, {groups})",
        y_res="y - _all[0]",
        t_res=array(f"IF(t = {arm}, 1, 0) - _all[{arm + 1}]" for arm in training.arms),
    ).drop("_all")


def dr_outcomes(
    training: TrainingSet, learner: BaseLearner = BoostedTrees()
) -> DataFrame:
    """Return cross-fitted ``mu0``, ``mu1``, ``e`` and the doubly robust outcome ``g`` for each ``arm`` versus control.

    Each arm's models are trained only on that arm's rows and the control rows. In the result, ``t`` is 1 for the arm.
    """

    def build_arm_specs(arm: int, without: Scope) -> list[Predictor]:
        propensity = RegressionSpec(
            learner,
            f"IF(t = {arm}, 1, 0)",
            without=without,
            groups=(0, arm),
            probability=True,
        )
        return [
            *(
                RegressionSpec(learner, "y", without=without, groups=(group,))
                for group in (0, arm)
            ),
            propensity,
        ]

    scopes = training.fold_scopes
    model_specs = [
        Stack([spec for arm in training.arms for spec in build_arm_specs(arm, scope)])
        for scope in scopes
    ]
    scored = training.with_outputs("_all", dict(zip(scopes, training.fit(model_specs))))
    scored_df = scored.rows.select("row_id", "t", "y", "fold", "_all")
    mu0, mu1, propensity = (f"get(_all, 3 * arm - {offset})" for offset in (3, 2, 1))
    per_arm_df = one_vs_control(scored_df, len(training.arms))
    return derive(
        per_arm_df,
        mu0=mu0,
        mu1=mu1,
        e=clip_propensity(propensity),
        g=dr_outcome(mu0, mu1, propensity),
    ).drop("_all")
