"""Two example custom models: a Spark ML pipeline and a standalone effect learner.

The core library does not depend on them. This module is a plugin: ``register`` registers them by name.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from liftscope.functions.sql import derive, aliased_columns, quoted
from liftscope.functions.statistics import rate_difference
from liftscope.learning.effect_learners import TLearner, register_learner
from liftscope.learning.registry import register_estimator
from liftscope.learning.spark_models import SparkModels
from liftscope.runtime import hold, join_materialized

NUMERIC_FEATURES = ("age", "annual_premium", "policies")
FEATURES = (*NUMERIC_FEATURES, "segment")

CELL_KEY_EXPR = (
    "concat(IF(annual_premium > 600, 'high', 'low'), coalesce('=' || segment, ''))"
)


class MeanImputer(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes the mean of each input column. Unlike Spark's Imputer, it falls back to 0 for an all-null column."""

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(inputCols=inputCols or [])

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        means = dataset.selectExpr(
            *(f"coalesce(avg({quoted(name)}), 0D)" for name in self.getInputCols())
        ).first()
        return self._copyValues(MeanImputerModel())._set(means=list(means))


class MeanImputerModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Imputes missing values in each input column with its fitted mean."""

    means = Param(
        Params._dummy(),
        "means",
        "what fills each input column",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.fillna(
            dict(zip(self.getInputCols(), self.getOrDefault(self.means)))
        )


class CellUpliftEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimates uplift (treated minus control outcome rate) for each (segment, high/low premium) cell."""

    def _fit(self, dataset: DataFrame) -> CellUpliftModel:
        return CellUpliftModel(
            hold(
                dataset.groupBy(*aliased_columns(cell=CELL_KEY_EXPR)).agg(
                    *aliased_columns(effect=rate_difference())
                )
            )
        )


class CellUpliftModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the uplift of each row's cell as ``effect``, or 0 if the cell lacked treated or control training rows."""

    def __init__(self, cells: DataFrame | None = None):
        super().__init__()
        self.cells = cells

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            join_materialized(
                derive(dataset, cell=CELL_KEY_EXPR), self.cells, ["cell"], "left"
            )
            .drop("cell")
            .fillna(0.0, "effect")
        )

    def write(self) -> DefaultParamsWriter:
        return _CellUpliftModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _CellUpliftModelReader(cls)


class _CellUpliftModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.cells.write.parquet(f"{path}/cells")


class _CellUpliftModelReader(DefaultParamsReader):
    def load(self, path: str) -> CellUpliftModel:
        model = super().load(path)
        model.cells = hold(self.sparkSession.read.parquet(f"{path}/cells"))
        return model


def products_regression() -> Pipeline:
    """Build a linear regression pipeline on mean-imputed numeric features and their pairwise interactions."""
    interactions = {
        f"{left}_by_{right}": f"{left} * {right}"
        for left, right in combinations(NUMERIC_FEATURES, 2)
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in interactions.items())
    return Pipeline(
        stages=[
            MeanImputer(list(NUMERIC_FEATURES)),
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, *interactions], outputCol="features"
            ),
            LinearRegression(solver="normal"),
        ]
    )


def register() -> None:
    register_estimator(products_regression(), "products_regression")
    register_learner(
        "chained",
        TLearner(
            SparkModels("products_regression", inputs="columns"),
            features=NUMERIC_FEATURES,
        ),
    )
    register_learner("cell_rates", CellUpliftEstimator())
