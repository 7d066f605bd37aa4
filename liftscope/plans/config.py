"""Analysis configuration, validated on construction before any data is read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from liftscope.functions.statistics import DEFAULT_SEED
from liftscope.learning.base_tuning import TuningSettings
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.effect_learners import (
    MIN_NESTED_FOLDS,
    CrossFittedLearner,
    EffectLearner,
)
from liftscope.learning.features import DEFAULT_BINS, DEFAULT_NAMED_LEVELS
from liftscope.learning.final_tuning import FinalTuningSettings, ForestTuningSettings
from liftscope.learning.forests import SingleTree
from liftscope.learning.selection import SelectionSettings
from liftscope.learning.training import MAX_GROUPS, BaseLearner
from liftscope.operators.comparison import SURROGATE
from liftscope.operators.metrics import BENCHMARK, METRICS
from liftscope.operators.policy import multi_arm_metric_names
from liftscope.operators.validation import CONFIDENCE_INTERVALS
from liftscope.plans.explain import ExplainSettings
from liftscope.settings import Settings, require
from liftscope.sources.predictions import EXPORT_FORMATS

VALIDATION_MODES = ("cross", "holdout", "external")


@dataclass(frozen=True)
class BenchmarkSettings(Settings):
    """Settings for benchmarking the models of a two-group experiment against ``hist_score``, if present."""

    name: str = BENCHMARK
    higher_is_better: bool = True


@dataclass(frozen=True)
class ChampionSettings(Settings):
    """The champion selection rule; setting ``manual`` overrides it."""

    metric: str = "qini"
    higher_is_better: bool = True
    manual: str | None = None


@dataclass(frozen=True)
class DoublyRobustSettings(Settings):
    """Settings for the doubly robust tests: the nuisance models and the confidence interval for policy values."""

    learner: BaseLearner = BoostedTrees()
    folds: int = 3
    interval: str = "normal"

    def __post_init__(self) -> None:
        require(self.folds >= 2, "Cross-fitting needs at least two folds.")
        require(
            self.interval in CONFIDENCE_INTERVALS,
            f"interval must be one of {sorted(CONFIDENCE_INTERVALS)}",
        )


@dataclass(frozen=True)
class ExportSettings(Settings):
    """Settings for exporting predictions as flat files for downstream teams, with an optional row limit per model."""

    formats: tuple[str, ...] = ("csv",)
    max_rows: int | None = None

    def __post_init__(self) -> None:
        require(
            set(self.formats) <= set(EXPORT_FORMATS),
            f"formats must be among {EXPORT_FORMATS}",
        )


@dataclass(frozen=True)
class BundleSettings(Settings):
    """Settings for saving a bundle as ``name`` under ``folder``, which defaults to the analysis output folder.

    With ``refit``, a holdout analysis refits its models on all rows before saving them.
    """

    name: str = "bundle"
    folder: str | None = None
    challengers: bool = True
    refit: bool = True


@dataclass(frozen=True)
class AnalysisConfig(Settings):
    """The models, validation strategy and optional steps of an analysis; a step set to ``None`` is skipped.

    ``validation`` is ``cross`` (every row is scored out of fold), ``holdout`` (one stratified
    ``test_share``) or ``external`` (separate evaluation rows). With ``masked``, cross-validation
    trains on all rows but evaluates only those flagged ``is_eval``. ``features`` defaults to all
    non-reserved columns. A categorical feature with more than ``named_levels`` levels is encoded using
    per-level scores. ``reports`` also writes the source tables for the evaluation charts.

    The ``surrogate`` is distilled from the champion unless ``surrogate_teacher`` is set. ``explanation`` applies to
    the champion; any ``also_explain`` models are explained too, and their feature importances are compared with
    the champion's.
    """

    models: tuple[EffectLearner, ...] = ()
    groups: int = 2
    control_group: int = 0
    features: tuple[str, ...] | None = None
    categorical: tuple[str, ...] = ()
    sample_fraction: float | None = None
    validation: str = "cross"
    folds: int = 5
    test_share: float = 0.2
    masked: bool = False
    max_bins: int = DEFAULT_BINS
    named_levels: int = DEFAULT_NAMED_LEVELS
    seed: int = DEFAULT_SEED
    benchmark: BenchmarkSettings = BenchmarkSettings()
    champion: ChampionSettings = ChampionSettings()
    selection: SelectionSettings | None = None
    tuning: TuningSettings | None = None
    final_tuning: FinalTuningSettings | None = None
    forest_tuning: ForestTuningSettings | None = None
    surrogate: SingleTree | None = None
    surrogate_teacher: str | None = None
    doubly_robust: DoublyRobustSettings | None = None
    explanation: ExplainSettings | None = None
    also_explain: tuple[str, ...] = ()
    export: ExportSettings | None = None
    bundle: BundleSettings | None = None
    reports: bool = False

    def __post_init__(self) -> None:
        names = self.model_names
        require(names, "Name at least one model.")
        require(
            len(set(map(str.lower, names))) == len(names),
            f"Each model's name may appear only once: {names}",
        )
        require(SURROGATE not in names, f"The name {SURROGATE!r} is reserved.")
        require(
            self.benchmark.name not in (*names, SURROGATE),
            "The benchmark needs a name of its own.",
        )
        require(
            self.champion.manual in (None, *names),
            f"The manual champion {self.champion.manual!r} is not trained.",
        )
        require(
            self.surrogate_teacher in (None, *names),
            f"The teacher {self.surrogate_teacher!r} is not trained.",
        )
        require(
            self.surrogate or not self.surrogate_teacher,
            "surrogate_teacher needs a surrogate.",
        )
        require(
            set(self.also_explain) <= set(names),
            f"also_explain must be among the trained models {names}",
        )
        require(
            self.explanation or not self.also_explain,
            "also_explain needs an explanation.",
        )
        require(self.control_group == 0, "The control group must be 0.")
        require(
            2 <= self.groups <= MAX_GROUPS,
            f"An experiment has 2 to {MAX_GROUPS} groups.",
        )
        single_arm_models = [
            model.name for model in self.models if not model.supports_several_arms
        ]
        require(
            self.arms == 1 or not single_arm_models,
            f"{single_arm_models} cannot handle several treatments.",
        )
        metrics = METRICS if self.arms == 1 else multi_arm_metric_names(self.arms)
        require(
            self.champion.metric in metrics,
            f"With {self.groups} groups the metric must be one of {list(metrics)}",
        )
        require(
            self.validation in VALIDATION_MODES,
            f"validation must be one of {VALIDATION_MODES}",
        )
        require(
            not self.masked or self.validation == "cross",
            "A mask applies only to cross-validation.",
        )
        is_nested_cv = self.validation == "cross" and any(
            isinstance(model, CrossFittedLearner) for model in self.models
        )
        require(
            self.folds >= (MIN_NESTED_FOLDS if is_nested_cv else 2),
            f"{self.folds} folds are too few for these models.",
        )
        require(
            0 < self.test_share < 1, "test_share must lie strictly between 0 and 1."
        )
        require(
            self.sample_fraction is None or 0 < self.sample_fraction <= 1,
            "sample_fraction must lie in (0, 1]",
        )

    @property
    def model_names(self) -> list[str]:
        return [model.name for model in self.models]

    @property
    def arms(self) -> int:
        return self.groups - 1

    def with_categorical(self, names: Sequence[str]) -> AnalysisConfig:
        """Return a copy with additional features marked as categorical, such as a preprocessor's encoded columns."""
        return replace(
            self, categorical=tuple(dict.fromkeys([*self.categorical, *names]))
        )
