"""Effect learners as stages of a ``pyspark.ml`` pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from liftscope.functions.statistics import DEFAULT_SEED
from liftscope.learning.effect_learners import (
    CrossFittedLearner,
    EffectFit,
    EffectLearner,
    fit_learners,
)
from liftscope.learning.features import FeatureSpace
from liftscope.learning.model_files import load_predictor, save_predictor
from liftscope.learning.predictors import Predictor
from liftscope.learning.training import ALL_ROWS, Scope, TrainingSet
from liftscope.sources.outputs import Folder


class EffectModel(Model, HasOutputCol, MLWritable, MLReadable):
    """Adds ``effects``, each arm's estimated effect relative to control, to a batch or streaming DataFrame.

    The input is first conformed to the training schema. Absent columns and values that cannot be cast are
    treated as missing, and unseen categorical levels are treated as ordinary levels.
    """

    def __init__(self, space: FeatureSpace, predictor: Predictor, arms: int):
        super().__init__()
        self._setDefault(outputCol="effects")
        self.space = space
        self.predictor = predictor
        self.arms = arms

    @classmethod
    def of(cls, fit: EffectFit, scope: Scope = ALL_ROWS) -> EffectModel:
        """Create a model from the effect predictor fitted for ``scope``."""
        return cls(fit.training.space, fit.effects[scope], len(fit.training.arms))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.space.with_outputs(dataset, self.getOutputCol(), self.predictor)

    def write(self) -> MLWriter:
        return _EffectModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EffectModelReader()


class EffectEstimator(Estimator):
    """Fits a learner on a DataFrame with a unique ``row_id``, treatment ``t``, outcome ``y`` and the given features."""

    def __init__(
        self,
        learner: EffectLearner,
        features: Sequence[str],
        categorical: Sequence[str] = (),
        *,
        groups: int = 2,
        folds: int = 5,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__()
        self.learner = learner
        self.features = features
        self.categorical = categorical
        self.groups = groups
        self.folds = folds
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> EffectModel:
        folds = self.folds if isinstance(self.learner, CrossFittedLearner) else 1
        training = TrainingSet.build(
            dataset,
            self.features,
            self.categorical,
            groups=self.groups,
            folds=folds,
            seed=self.seed,
        )
        return EffectModel.of(fit_learners(training, [self.learner])[0])


class _EffectModelWriter(MLWriter):
    def __init__(self, model: EffectModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        predictor = save_predictor(
            self.model.predictor, Folder(self.sparkSession, path)
        )
        payload = {
            "space": self.model.space.to_dict(),
            "predictor": predictor,
            "arms": self.model.arms,
        }
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, {"model": payload}
        )


class _EffectModelReader(MLReader):
    def load(self, path: str) -> EffectModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        payload = metadata["model"]
        predictor = load_predictor(
            payload["predictor"], Folder(self.sparkSession, path)
        )
        model = EffectModel(
            FeatureSpace.from_dict(payload["space"]), predictor, payload["arms"]
        )._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
