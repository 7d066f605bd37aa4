"""Use any ``pyspark.ml`` estimator as a base learner: a built-in estimator, a pipeline or a custom class.

Each fold and role is fitted separately, with all stages trained only on its rows. The fits run concurrently.
A fitted model must preserve its input rows and columns, as Spark's transformers do.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark import ml
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import ArrayType

from liftscope.functions.sql import array, double, aliased_columns, quoted, text
from liftscope.functions.values import finite_or
from liftscope.learning.features import External, FeatureSpace
from liftscope.learning.predictors import BinTables, Predictor, Stack
from liftscope.learning.registry import (
    estimator_class,
    new_estimator,
    register_estimator,
)
from liftscope.learning.training import (
    BaseLearner,
    RegressionSpec,
    TrainingSet,
    target_columns,
)
from liftscope.operators.sampling import group_sizes
from liftscope.runtime import cached_for, run_concurrently, materialize
from liftscope.settings import require

INPUTS = ("vector", "columns")


@dataclass(frozen=True)
class SparkModels(BaseLearner):
    """A base learner with a ``regressor`` and, for probabilities, a ``classifier``, by built-in or registered name.

    With ``inputs="vector"``, the estimators receive one sparse ``features`` column of unbinned numeric features,
    imputed with the training mean, and one-hot encoded categoricals. With ``inputs="columns"``, they receive one
    nullable column per feature (numerics as doubles, categoricals as strings), plus ``t`` for roles that use the
    treatment. Parameters apply to a pipeline's last stage, which also determines the label and output columns.
    """

    kind = "spark_ml"

    regressor: str = "LinearRegression"
    classifier: str = "LogisticRegression"
    regressor_params: Mapping[str, Any] = field(default_factory=dict, hash=False)
    classifier_params: Mapping[str, Any] = field(default_factory=dict, hash=False)
    inputs: str = "vector"

    def __post_init__(self) -> None:
        require(self.inputs in INPUTS, f"inputs must be one of {INPUTS}")
        estimator_class(self.regressor, probability=False)
        estimator_class(self.classifier, probability=True)

    @classmethod
    def of(
        cls,
        regressor: ml.Estimator,
        classifier: ml.Estimator | None = None,
        inputs: str = "vector",
    ) -> SparkModels:
        """Register the configured estimators and create a base learner from them."""
        return cls(
            *map(register_estimator, filter(None, [regressor, classifier])),
            inputs=inputs,
        )

    def tuned(self, parameters: Mapping[str, Any]) -> Self:
        """Return a copy with each tuned parameter applied to the estimators that support it."""
        regressor_overrides, classifier_overrides = (
            {
                name: value
                for name, value in parameters.items()
                if last_stage(estimator).hasParam(name)
            }
            for estimator in (
                new_estimator(self.regressor),
                new_estimator(self.classifier, probability=True),
            )
        )
        unknown = (
            parameters.keys() - regressor_overrides.keys() - classifier_overrides.keys()
        )
        require(
            not unknown,
            f"Unknown parameters of {self.regressor} and {self.classifier}: {sorted(unknown)}",
        )
        return replace(
            self,
            regressor_params={**self.regressor_params, **regressor_overrides},
            classifier_params={**self.classifier_params, **classifier_overrides},
        )

    @classmethod
    def fit_all(
        cls, training: TrainingSet, regressions: Sequence[RegressionSpec]
    ) -> list[Predictor]:
        targets = target_columns(regressions)
        space = training.space
        target_exprs = aliased_columns(
            _targets=array(f"CAST({target} AS DOUBLE)" for target in targets)
        )
        training_df = materialize(
            training.rows.select(*map(quoted, space.names), "fold", "t", *target_exprs)
        )
        row_counts = group_sizes(training_df, ["fold", "t"])

        def fit_regression(regression: RegressionSpec) -> Predictor:
            learner = regression.learner
            coverage = regression.coverage(training)
            groups = range(training.groups) if regression.with_treatment else [None]
            if not any(coverage[group_key] for group_key in row_counts):
                return BinTables(np.zeros(len(groups)), np.zeros(0))
            estimator = learner._estimator(regression, training.seed)
            extra_columns = {
                get_column_name(
                    estimator, "label"
                ): f"_targets[{targets[regression.label]}]"
            }
            extra_columns["_weight"] = f"_targets[{targets[regression.weight]}]"
            fit_df = training_df.filter(regression.condition(training))
            model = ml.PipelineModel(
                [
                    estimator.fit(
                        model_input(
                            fit_df, space, learner.inputs, len(groups), extra_columns
                        )
                    )
                ]
            )
            output_col = get_column_name(
                estimator, "probability" if regression.probability else "prediction"
            )
            return Stack(
                [
                    SparkModel(model, learner.inputs, output_col, 1, group, len(groups))
                    for group in groups
                ]
            )

        with cached_for(len(regressions), training_df):
            return run_concurrently(
                training_df.sparkSession,
                [partial(fit_regression, regression) for regression in regressions],
            )

    def _estimator(self, regression: RegressionSpec, seed: int) -> ml.Estimator:
        name = self.classifier if regression.probability else self.regressor
        params = dict(
            self.classifier_params if regression.probability else self.regressor_params
        )
        estimator = with_default_seed(new_estimator(name, regression.probability), seed)
        final_stage = last_stage(estimator)
        if regression.weight != RegressionSpec.weight:
            require(
                final_stage.hasParam("weightCol"),
                f"This role needs row weights, which {name} cannot take.",
            )
            params["weightCol"] = "_weight"
        if self.inputs == "vector" and estimator.hasParam("featuresCol"):
            params["featuresCol"] = "features"
        for param, value in params.items():
            require(
                final_stage.hasParam(param), f"Unknown parameter of {name}: {param}"
            )
            final_stage.set(final_stage.getParam(param), value)
        return estimator


@dataclass(frozen=True, eq=False)
class SparkModel(External):
    """Predict from a fitted model's ``output`` column, with the treatment fixed to ``group`` if it is an input.

    The column holds a scalar, an array of ``width`` numbers, or a class probability vector, from which
    the probability of label 1 is used. Missing or infinite outputs are replaced with 0.
    """

    model: ml.PipelineModel
    inputs: str
    output: str
    width: int = 1
    group: int | None = None
    groups: int = 1

    def transform(
        self, rows: DataFrame, space: FeatureSpace, kept: Sequence[str]
    ) -> DataFrame:
        passthrough = {name: name for name in kept}
        input_df = model_input(
            rows.withColumn("t", lit(self.group)),
            space,
            self.inputs,
            self.groups,
            passthrough,
        )
        scored_df = self.model.transform(input_df)
        require(
            self.output in scored_df.columns,
            f"The model {self.model.stages[0].uid} adds no column {self.output!r}.",
        )
        output_type = scored_df.schema[self.output].dataType
        output = col(quoted(self.output))
        if isinstance(output_type, VectorUDT):
            output = F.slice(vector_to_array(output), 2, 1)
        elif not isinstance(output_type, ArrayType):
            require(
                self.width == 1,
                f"{self.output!r} must be an array of {self.width} numbers.",
            )
            output = F.array(output)
        outputs = (
            finite_or(f"DOUBLE(get(_outputs, {index}))", "0D")
            for index in range(self.width)
        )
        return scored_df.select(*kept, output.alias("_outputs")).select(
            *kept, *aliased_columns(_outputs=array(outputs))
        )

    def to_dict(self) -> dict[str, Any]:
        return {"form": "SparkModel", **vars(self), "model": self.model.uid}


def model_input(
    rows: DataFrame,
    space: FeatureSpace,
    inputs: str,
    groups: int,
    others: Mapping[str, str],
) -> DataFrame:
    """Build the input for fitting or scoring: the ``others`` columns, the features, and ``t`` if ``groups > 1``."""
    feature_exprs = space.plain_values(rows)
    if inputs == "columns":
        collisions = set(map(str.lower, feature_exprs)) & set(map(str.lower, others))
        require(
            not collisions,
            f"The estimator needs the names of these features for itself: {sorted(collisions)}",
        )
        return rows.select(
            *aliased_columns(**others, **feature_exprs), *["t"] * (groups > 1)
        )

    numeric_exprs = []
    vocabulary = []
    token_exprs = []
    for position, feature in enumerate(space.features):
        # Omit constant features and the first level of fully enumerated categoricals; the intercept covers them.
        if feature.is_categorical:
            vocabulary += (
                f"{position}:{level}"
                for level in feature.levels[0 if feature.has_many_levels else 1 :]
            )
            token_exprs.append(
                f"{text(f'{position}:')} || {space.level_of(rows, feature.name)}"
            )
        elif not np.allclose(feature.edges, feature.centre, rtol=1e-14, atol=0):
            numeric_exprs.append(
                f"coalesce({feature_exprs[feature.name]}, {double(feature.centre)})"
            )
    numeric_exprs += (f"DOUBLE(t = {arm})" for arm in range(1, groups))
    dense_vector = array_to_vector(expr(array(numeric_exprs or ["0D"])))
    metadata = {"ml_attr": {"num_attrs": len(numeric_exprs) or 1}}
    if not vocabulary:
        return rows.select(
            *aliased_columns(**others),
            dense_vector.alias("features", metadata=metadata),
        )
    tokenized_df = rows.select(
        *aliased_columns(**others, _levels=array(token_exprs)),
        dense_vector.alias("_numbers", metadata=metadata),
    )
    encoded_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "_levels", "_flags"
    ).transform(tokenized_df)
    assembler = VectorAssembler(
        inputCols=["_numbers"] * bool(numeric_exprs) + ["_flags"], outputCol="features"
    )
    return assembler.transform(encoded_df).drop("_levels", "_numbers", "_flags")


def iter_stages(estimator: Params) -> Iterator[Params]:
    """Iterate over a pipeline's stages recursively, or over just the estimator if it is not a pipeline."""
    if isinstance(estimator, ml.Pipeline):
        return (
            inner for stage in estimator.getStages() for inner in iter_stages(stage)
        )
    return iter([estimator])


def last_stage(estimator: ml.Estimator) -> Params:
    return list(iter_stages(estimator))[-1]


def get_column_name(estimator: ml.Estimator, role: str) -> str:
    """Return the estimator's ``label``, ``prediction`` or ``probability`` column name, defaulting to ``role``."""
    final_stage = last_stage(estimator)
    return (
        final_stage.getOrDefault(f"{role}Col")
        if final_stage.hasParam(f"{role}Col")
        else role
    )


def with_default_seed(estimator: ml.Estimator, seed: int) -> ml.Estimator:
    """Seed every stage with an unset ``seed`` param, since Spark's default varies between processes."""
    for stage in iter_stages(estimator):
        if stage.hasParam("seed") and not stage.isSet("seed"):
            stage.set(stage.getParam("seed"), seed)
    return estimator
