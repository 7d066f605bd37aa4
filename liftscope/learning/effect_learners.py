"""Seven built-in estimators of conditional treatment effects, plus support for custom learners.

Each learner specifies a base learner for every role it needs. Learners are fitted for several scopes
(sets of excluded folds) at once: with each fold held out for out-of-fold effects, and on all rows for
the final model. Cross-fitted learners reuse the remaining folds as inner folds, so neither nuisance nor
final models are trained on the fold they score. A nuisance model that excludes two folds is shared by both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, ClassVar, Self

from pyspark import ml
from pyspark.sql import Column, DataFrame

from liftscope.functions.effects import clip_propensity, dr_outcome
from liftscope.functions.sql import derive
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.forests import HonestForest
from liftscope.learning.least_squares import Linear
from liftscope.learning.level_scores import FeatureView, Viewed
from liftscope.learning.nuisance import (
    group_chances,
    model_per_group,
    outcome_probability,
    outcome_with_treatment,
)
from liftscope.learning.predictors import Blend, Contrast, Predictor, Stack
from liftscope.learning.registry import new_estimator, register_estimator, validate_name
from liftscope.learning.spark_models import SparkModel, model_input, with_default_seed
from liftscope.learning.training import (
    ALL_ROWS,
    BaseLearner,
    RegressionSpec,
    Scope,
    TrainingSet,
)
from liftscope.runtime import run_concurrently
from liftscope.settings import Settings, require

PredictorsByScope = Mapping[Scope, Predictor]

# With fewer folds, cross-validating a cross-fitted learner leaves no rows to train its nuisance models.
MIN_NESTED_FOLDS = 3

# Effect model labels are mostly noise, so use a lower learning rate and larger leaves.
EFFECT_TREES = BoostedTrees(learning_rate=0.05, min_leaf_rows=50)


@dataclass(frozen=True)
class EffectLearner(Settings):
    """Base class for treatment effect estimators. Add one with :func:`register_learner` or by subclassing.

    Results are identified by ``name``, which defaults to the learner's kind. ``features`` restricts the
    learner to a subset of the analysis features, so that several variants of one kind can be compared.
    """

    presets: ClassVar[dict[str, EffectLearner]] = {}
    supports_several_arms: ClassVar[bool] = False

    # Maps each role to its tuning task. Final models are tuned separately and inherit no tuned parameters.
    tuning_tasks: ClassVar[Mapping[str, str]] = {}

    name: str = field(default="", kw_only=True)
    features: tuple[str, ...] | None = field(default=None, kw_only=True)

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name or self.kind)
        validate_name(self.name)
        require(
            self.features is None or self.features,
            f"{self.name} needs at least one feature.",
        )

    def restricted(self, spec: Predictor) -> Predictor:
        """Return the model spec with its regressions restricted to this learner's features."""
        return spec.replaced(
            lambda node: (
                replace(node, features=self.features)
                if type(node) is RegressionSpec
                else node
            )
        )

    def tuned(self, **params_by_role: Mapping[str, Any]) -> Self:
        """Return a copy with tuned parameters overriding the configured ones for the given roles."""
        return replace(
            self,
            **{
                role: getattr(self, role).tuned(params)
                for role, params in params_by_role.items()
            },
        )

    def nuisance(self, n_groups: int, excluded_folds: Scope) -> Predictor:
        """Build the spec for the first-stage (nuisance) models."""
        raise NotImplementedError

    def nuisance_scopes(
        self, training: TrainingSet, scopes: Sequence[Scope]
    ) -> Sequence[Scope]:
        """Return the nuisance model scopes required to fit the given scopes."""
        return scopes

    def effects(
        self,
        training: TrainingSet,
        scopes: Sequence[Scope],
        nuisances: PredictorsByScope,
    ) -> list[Predictor]:
        """Return a fitted effect model for each scope, with one output per arm."""
        return [Contrast([nuisances[scope]]) for scope in scopes]


@dataclass(frozen=True)
class SLearner(EffectLearner):
    """Fits one outcome model on features and treatment; the effect is the treated minus the control prediction."""

    kind = "s_learner"
    tuning_tasks = {"outcome": "outcome_with_t"}

    outcome: BaseLearner = BoostedTrees()

    def nuisance(self, n_groups: int, excluded_folds: Scope) -> Predictor:
        return outcome_with_treatment(self.outcome, excluded_folds)


@dataclass(frozen=True)
class TLearner(EffectLearner):
    """Fits one outcome model per group; the effect is the difference between their predictions."""

    kind = "t_learner"
    tuning_tasks = {"outcome": "outcome_per_group"}

    outcome: BaseLearner = BoostedTrees()

    def nuisance(self, n_groups: int, excluded_folds: Scope) -> Predictor:
        return model_per_group(self.outcome, excluded_folds, n_groups)


@dataclass(frozen=True)
class XLearner(EffectLearner):
    """Regresses imputed effects per group and blends the predictions by propensity (Künzel et al. 2019)."""

    kind = "x_learner"
    tuning_tasks = {
        "outcome": "outcome_per_group",
        "effect": "imputed_effect",
        "propensity": "propensity",
    }

    outcome: BaseLearner = BoostedTrees()
    effect: BaseLearner = EFFECT_TREES
    propensity: BaseLearner = BoostedTrees()

    def nuisance(self, n_groups: int, excluded_folds: Scope) -> Predictor:
        return Stack(
            [
                model_per_group(self.outcome, excluded_folds, n_groups),
                group_chances(self.propensity, excluded_folds, n_groups),
            ]
        )

    def effects(
        self,
        training: TrainingSet,
        scopes: Sequence[Scope],
        nuisances: PredictorsByScope,
    ) -> list[Predictor]:
        outcome_models, propensity_models = zip(
            *(nuisances[scope].parts for scope in scopes)
        )
        staged = training.with_outputs("_outcomes", Stack(outcome_models))
        labels = [
            imputed_effect(f"_outcomes[{2 * i}]", f"_outcomes[{2 * i + 1}]")
            for i in range(len(scopes))
        ]
        effect_specs = [
            model_per_group(self.effect, scope, 2, label)
            for scope, label in zip(scopes, labels)
        ]
        return staged.fit(
            [
                self.restricted(Blend(parts))
                for parts in zip(propensity_models, effect_specs)
            ]
        )


class CrossFittedLearner(EffectLearner):
    """A learner whose ``final`` model is fitted on terms derived from out-of-fold nuisance estimates."""

    supports_several_arms = True

    def terms(
        self, estimates: Sequence[str], n_groups: int, arm: int
    ) -> dict[str, str]:
        """Build one arm's named SQL terms from the nuisance output expressions."""
        raise NotImplementedError

    def final_regression(
        self, terms: Mapping[str, str], arm: int, excluded_folds: Scope
    ) -> RegressionSpec:
        """Build the spec for the regression on ``terms`` that predicts the arm's effect."""
        raise NotImplementedError

    def final_model(
        self, terms_by_arm: Mapping[int, Mapping[str, str]], excluded_folds: Scope
    ) -> Predictor:
        """Build the final model spec from each arm's terms, with one output per arm."""
        return Stack(
            [
                self.final_regression(terms, arm, excluded_folds)
                for arm, terms in terms_by_arm.items()
            ]
        )

    def nuisance_width(self, n_groups: int) -> int:
        """Return the number of first-stage outputs."""
        raise NotImplementedError

    def nuisance_scopes(
        self, training: TrainingSet, scopes: Sequence[Scope]
    ) -> Sequence[Scope]:
        min_folds = MIN_NESTED_FOLDS if any(scopes) else 2
        require(
            training.folds >= min_folds,
            f"{self.name} needs at least {min_folds} folds here.",
        )
        return list(
            dict.fromkeys(
                scope | inner for scope in scopes for inner in training.fold_scopes
            )
        )

    def staged(
        self,
        training: TrainingSet,
        scopes: Sequence[Scope],
        nuisances: PredictorsByScope,
    ) -> tuple[TrainingSet, dict[tuple[Scope, int], dict[str, str]]]:
        """Return the training set with nuisance estimates added, and the SQL terms for each scope and arm."""
        stacks = {
            inner: Stack([nuisances[scope | inner] for scope in scopes])
            for inner in training.fold_scopes
        }
        n_outputs = self.nuisance_width(training.groups)
        terms = {
            (scope, arm): self.terms(
                [f"_nuisance[{i * n_outputs + j}]" for j in range(n_outputs)],
                training.groups,
                arm,
            )
            for i, scope in enumerate(scopes)
            for arm in training.arms
        }
        return training.with_outputs("_nuisance", stacks), terms

    def effects(
        self,
        training: TrainingSet,
        scopes: Sequence[Scope],
        nuisances: PredictorsByScope,
    ) -> list[Predictor]:
        staged, terms = self.staged(training, scopes, nuisances)
        final_specs = [
            self.final_model({arm: terms[scope, arm] for arm in training.arms}, scope)
            for scope in scopes
        ]
        return staged.fit(list(map(self.restricted, final_specs)))


@dataclass(frozen=True)
class DRLearner(CrossFittedLearner):
    """Regresses cross-fitted doubly robust pseudo-outcomes on the features (Kennedy 2023)."""

    kind = "dr_learner"
    tuning_tasks = {"regression": "outcome_with_t", "propensity": "propensity"}

    regression: BaseLearner = BoostedTrees()
    propensity: BaseLearner = BoostedTrees()
    final: BaseLearner = EFFECT_TREES

    def nuisance(self, n_groups: int, excluded_folds: Scope) -> Predictor:
        return Stack(
            [
                outcome_with_treatment(self.regression, excluded_folds),
                group_chances(self.propensity, excluded_folds, n_groups),
            ]
        )

    def nuisance_width(self, n_groups: int) -> int:
        return 2 * n_groups

    def terms(
        self, estimates: Sequence[str], n_groups: int, arm: int
    ) -> dict[str, str]:
        mu, e = estimates[:n_groups], estimates[n_groups:]
        pseudo_outcome = dr_outcome(mu[0], mu[arm], e[arm], e[0], arm)
        return {
            "mu0": mu[0],
            "mu1": mu[arm],
            "e": clip_propensity(e[arm]),
            "g": pseudo_outcome,
        }

    def final_regression(
        self, terms: Mapping[str, str], arm: int, excluded_folds: Scope
    ) -> RegressionSpec:
        return RegressionSpec(self.final, terms["g"], without=excluded_folds)


@dataclass(frozen=True)
class NonparametricDML(CrossFittedLearner):
    """Double machine learning: the final model minimizes ``sum((y_res - effect * t_res)^2)`` (Nie and Wager 2021).

    This is equivalent to regressing ``y_res / t_res`` with weight ``t_res^2``. Each arm is compared with
    control using only the rows of those two groups.
    """

    kind = "dml_nonparametric"
    tuning_tasks = {"outcome": "outcome", "treatment": "propensity"}

    outcome: BaseLearner = BoostedTrees()
    treatment: BaseLearner = BoostedTrees()
    final: BaseLearner = EFFECT_TREES

    def nuisance(self, n_groups: int, excluded_folds: Scope) -> Predictor:
        outcome_specs = (
            outcome_probability(self.outcome, excluded_folds, (0, arm))
            for arm in range(1, n_groups)
        )
        return Stack(
            [group_chances(self.treatment, excluded_folds, n_groups), *outcome_specs]
        )

    def nuisance_width(self, n_groups: int) -> int:
        return 2 * n_groups - 1

    def terms(
        self, estimates: Sequence[str], n_groups: int, arm: int
    ) -> dict[str, str]:
        e = estimates[:n_groups]
        m = estimates[n_groups + arm - 1]
        return {
            "y_res": f"(y - {m})",
            "t_res": f"(IF(t = {arm}, 1, 0) - {e[arm]} / ({e[0]} + {e[arm]}))",
        }

    def final_regression(
        self, terms: Mapping[str, str], arm: int, excluded_folds: Scope
    ) -> RegressionSpec:
        y_res, t_res = terms["y_res"], terms["t_res"]
        return RegressionSpec(
            self.final,
            f"{y_res} / {t_res}",
            f"{t_res} * {t_res}",
            excluded_folds,
            groups=(0, arm),
        )


@dataclass(frozen=True)
class JointDML(NonparametricDML):
    """Fits all arms' effects jointly over all groups, minimizing ``sum((y_res - effects . t_res)^2)``."""

    kind = None

    def nuisance(self, n_groups: int, excluded_folds: Scope) -> Predictor:
        outcome_spec = outcome_probability(
            self.outcome, excluded_folds, tuple(range(n_groups))
        )
        return Stack(
            [group_chances(self.treatment, excluded_folds, n_groups), outcome_spec]
        )

    def nuisance_width(self, n_groups: int) -> int:
        return n_groups + 1

    def terms(
        self, estimates: Sequence[str], n_groups: int, arm: int
    ) -> dict[str, str]:
        return {
            "y_res": f"(y - {estimates[n_groups]})",
            "t_res": f"(IF(t = {arm}, 1, 0) - {estimates[arm]})",
        }

    def final_model(
        self, terms_by_arm: Mapping[int, Mapping[str, str]], excluded_folds: Scope
    ) -> Predictor:
        t_residuals = tuple(terms["t_res"] for terms in terms_by_arm.values())
        return RegressionSpec(
            self.final,
            terms_by_arm[1]["y_res"],
            without=excluded_folds,
            factors=t_residuals,
        )


@dataclass(frozen=True)
class LinearDML(JointDML):
    """Double machine learning with an effect that is linear in the features (Chernozhukov et al. 2018)."""

    kind = "dml_linear"

    final: Linear = Linear()


@dataclass(frozen=True)
class CausalForest(JointDML):
    """Double machine learning with an honest forest as the final model."""

    kind = "causal_forest"

    final: HonestForest = HonestForest()


@dataclass(frozen=True)
class EstimatorLearner(EffectLearner):
    """Wraps a registered ``pyspark.ml`` estimator as a standalone effect learner.

    The estimator is fitted on ``row_id``, ``t``, ``y`` and the features: numeric ones as doubles and
    categorical ones as strings, with nulls for missing values. The fitted model receives only the features.
    It must preserve all rows and columns and add the ``output`` column, holding either the effect or an
    array with one effect per arm.
    """

    kind = "estimator"
    supports_several_arms = True

    estimator: str
    output: str = "effect"

    def __post_init__(self) -> None:
        super().__post_init__()
        new_estimator(self.estimator)

    def nuisance(self, n_groups: int, excluded_folds: Scope) -> Predictor:
        return Stack([])

    def effects(
        self,
        training: TrainingSet,
        scopes: Sequence[Scope],
        nuisances: PredictorsByScope,
    ) -> list[Predictor]:
        view = FeatureView(training.space.positions(self.features), ())
        labels = {name: name for name in ("row_id", "t", "y")}

        def fit_scope(scope: Scope) -> Predictor:
            train_df = training.rows.filter(~training.rows["fold"].isin(*scope))
            input_df = model_input(
                train_df, view.of(training.space), "columns", 1, labels
            )
            model = ml.PipelineModel(
                [
                    with_default_seed(new_estimator(self.estimator), training.seed).fit(
                        input_df
                    )
                ]
            )
            return Viewed(
                SparkModel(model, "columns", self.output, len(training.arms)), view
            )

        return run_concurrently(
            training.rows.sparkSession, [partial(fit_scope, scope) for scope in scopes]
        )


ALL_LEARNERS = (
    SLearner(),
    TLearner(),
    XLearner(),
    DRLearner(),
    NonparametricDML(),
    LinearDML(),
    CausalForest(),
)


def register_learner(name: str, learner: EffectLearner | ml.Estimator) -> EffectLearner:
    """Register a learner under ``name`` for use in configs. Estimators are wrapped in :class:`EstimatorLearner`."""
    require(
        name not in EffectLearner.kinds(),
        f"{name!r} is the name of a built-in learner.",
    )
    if not isinstance(learner, EffectLearner):
        learner = EstimatorLearner(register_estimator(learner, name))
    EffectLearner.presets[name] = replace(learner, name=name)
    return EffectLearner.presets[name]


@dataclass(frozen=True)
class EffectFit:
    """A learner's fitted effect and nuisance models, keyed by scope."""

    learner: EffectLearner
    training: TrainingSet
    effects: PredictorsByScope
    nuisances: PredictorsByScope

    @property
    def final(self) -> Predictor:
        """The effect model fitted on all training rows."""
        return self.effects[ALL_ROWS]

    def out_of_fold(self) -> Column:
        """Return the out-of-fold effect predictions for each training row."""
        return self.training.out_of_fold(self.effects)

    def rows_with_terms(self, arm: int = 1) -> DataFrame:
        """Return a cross-fitted learner's training rows with the terms used to fit its final model."""
        staged, terms = self.learner.staged(self.training, [ALL_ROWS], self.nuisances)
        return derive(staged.rows, **terms[ALL_ROWS, arm]).drop("_nuisance")


def fit_learners(
    training: TrainingSet,
    learners: Sequence[EffectLearner],
    scopes: Sequence[Scope] = (ALL_ROWS,),
) -> list[EffectFit]:
    """Fit learners for each scope. First stages are fitted together, with identical models deduplicated."""
    nuisances = fit_nuisances(training, learners, scopes)
    second_stages = [
        partial(learner.effects, training, scopes, nuisance)
        for learner, nuisance in zip(learners, nuisances)
    ]
    effects = run_concurrently(training.rows.sparkSession, second_stages)
    return [
        EffectFit(learner, training, dict(zip(scopes, effect_models)), nuisance)
        for learner, effect_models, nuisance in zip(learners, effects, nuisances)
    ]


def fit_nuisances(
    training: TrainingSet, learners: Sequence[EffectLearner], scopes: Sequence[Scope]
) -> list[PredictorsByScope]:
    """Fit each learner's nuisance models and return them keyed by scope."""
    learner_specs = [
        {
            scope: learner.restricted(learner.nuisance(training.groups, scope))
            for scope in learner.nuisance_scopes(training, scopes)
        }
        for learner in learners
    ]
    for learner in learners:
        require(
            training.groups == 2 or learner.supports_several_arms,
            f"{learner.name} supports only one treatment.",
        )
    fitted = iter(
        training.fit(
            [
                spec
                for specs_by_scope in learner_specs
                for spec in specs_by_scope.values()
            ]
        )
    )
    return [
        {scope: next(fitted) for scope in specs_by_scope}
        for specs_by_scope in learner_specs
    ]


def imputed_effect(mu0: str, mu1: str) -> str:
    """Return SQL that imputes a row's effect from its observed outcome and the other group's outcome model."""
    return f"IF(t = 1, y - {mu0}, {mu1} - y)"
