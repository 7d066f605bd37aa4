"""Custom pipelines and estimators are cross-fitted, bundled and explained like the built-in ones."""

import itertools
import math
import subprocess
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, StandardScaler
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression
from liftscope.learning import registry
from liftscope.learning.effect_learners import TLearner, fit_learners
from liftscope.learning.estimator import EffectModel
from liftscope.learning.features import FeatureSpace
from liftscope.learning.hybrids import permuted_rows
from liftscope.learning.importance import (
    OutcomePermutation,
    effect_permutation_importance,
)
from liftscope.learning.predictors import Stack
from liftscope.learning.shapley import shapley_values
from liftscope.learning.spark_models import SparkModel, SparkModels, model_input
from liftscope.learning.training import RegressionSpec
from liftscope.queries import analysis, explanation
from liftscope.queries.own_models import FEATURES, NUMERIC_FEATURES
from liftscope.queries.tables import study
from tests.support import parametrize_queries, data_dir, to_pandas, load_mailing_rows

EffectPredictor = Callable[[pd.DataFrame], np.ndarray]


@pytest.fixture(scope="module")
def mailing() -> pd.DataFrame:
    return load_mailing_rows("sf0.01")


@pytest.fixture(scope="module")
def linear(training) -> tuple[EffectModel, np.ndarray]:
    """Return a T-learner fitted with Spark's linear regression and its treatment effect coefficients."""
    (fit,) = fit_learners(
        training.narrowed(["price", "wealth"]), [TLearner(SparkModels())]
    )
    control, treated = (
        member.model.stages[0].coefficients.toArray() for member in fit.final.members()
    )
    return EffectModel.of(fit), treated - control


def plain_chained(seen: pd.DataFrame) -> EffectPredictor:
    def build_design_matrix(pdf: pd.DataFrame, means: pd.Series) -> np.ndarray:
        x = pdf[list(NUMERIC_FEATURES)].astype(float).fillna(means).to_numpy()
        return np.column_stack([np.ones(len(x)), x, x * np.roll(x, 1, axis=1)])

    groups = [
        (group, group[list(NUMERIC_FEATURES)].mean()) for _, group in seen.groupby("t")
    ]
    fits = [
        (means, np.linalg.lstsq(build_design_matrix(group, means), group.y)[0])
        for group, means in groups
    ]
    return lambda pdf: np.diff(
        [build_design_matrix(pdf, means) @ coefs for means, coefs in fits], axis=0
    )[0]


def plain_cell_rates(seen: pd.DataFrame) -> EffectPredictor:
    def get_cell_keys(pdf: pd.DataFrame) -> pd.Series:
        return np.where(pdf.annual_premium > 600, "high", "low") + (
            "=" + pdf.segment
        ).fillna("")

    rates = seen.groupby([get_cell_keys(seen), "t"]).y.mean().unstack()
    return lambda pdf: get_cell_keys(pdf).map(rates[1] - rates[0]).fillna(0).to_numpy()


REFERENCE_MODELS = {"chained": plain_chained, "cell_rates": plain_cell_rates}


def test_model_input_encodes_categories_in_one_sparse_vector(spark):
    df = spark.range(1000).selectExpr(
        "IF(id > 0, id, NULL) AS size", "STRING(id % 200 + 100) AS job"
    )
    features_df = model_input(
        df, FeatureSpace.fit(df, df.columns, (), 1000), "vector", 1, {}
    )
    imputed, one_hot = (row.features for row in features_df.take(2))
    assert imputed.values == pytest.approx([500]) and one_hot == SparseVector(
        200, {0: 1, 1: 1}
    )


def test_pipelines_support_weighted_regression_and_classification(training):
    expansion = PolynomialExpansion(inputCol="features", outputCol="terms")
    scaler = StandardScaler(inputCol="features", outputCol="terms")
    learner = SparkModels.of(
        Pipeline(
            stages=[
                expansion,
                LinearRegression(
                    featuresCol="terms", labelCol="goal", predictionCol="guess"
                ),
            ]
        ),
        Pipeline(stages=[scaler, LogisticRegression(featuresCol="terms", maxIter=0)]),
    ).tuned({"threshold": 0.4, "maxIter": 10})
    subset = training.narrowed(["wealth"])
    models = subset.fit(
        [
            RegressionSpec(learner, "y", weight="price"),
            RegressionSpec(learner, "t", probability=True),
        ]
    )
    pdf = to_pandas(subset.with_outputs("found", Stack(models)).rows)
    y_pred, propensity = np.vstack(pdf.found).T
    assert y_pred == pytest.approx(
        np.polyval(np.polyfit(pdf.wealth, pdf.y, 2, w=pdf.price**0.5), pdf.wealth)
    )
    assert (
        propensity.mean() == pytest.approx(pdf.t.mean(), abs=1e-3)
        and np.corrcoef(propensity, pdf.wealth)[0, 1] > 0.99
    )


@pytest.mark.parametrize("exact", [False, True])
def test_linear_model_shapley_values_match_closed_form(training, linear, exact):
    (model, coefs), background = linear, training.rows.where("row_id < 150")
    actual = to_pandas(
        shapley_values(
            model,
            training.rows.where("row_id BETWEEN 900 AND 999"),
            background,
            exact=exact,
        )
    )
    attributions = pd.DataFrame(map(dict, actual.attributions))
    expected = coefs * (
        actual[model.space.names] - to_pandas(background)[model.space.names].mean()
    )
    assert len(actual) == 34 and np.allclose(attributions, expected, atol=1e-12)
    assert np.allclose(
        actual.base_value + attributions.sum(axis=1), actual.effect, atol=1e-12
    )


def test_permutation_preserves_values_and_changes_only_one_feature(spark):
    df = spark.range(20_000).selectExpr("id AS row_id", "id AS a", "id AS b")
    for (_, feature), group in to_pandas(
        permuted_rows(df, ["a", "b"], 20_000, 2, seed=0)
    ).groupby(["_repeat", "_feature"]):
        permuted = group[["a", "b"][feature]]
        unchanged = group[["b", "a"][feature]]
        assert (
            sorted(permuted) == list(range(20_000))
            and abs(permuted.corr(group.row_id)) < 0.03
            and unchanged.equals(group.row_id)
        )


def test_linear_model_permutation_importances_match_reference(
    training, planted, linear
):
    (model, coefs), shuffled = linear, planted.sample(
        frac=1, random_state=0, ignore_index=True
    )
    expected = (
        ((planted[model.space.names] - shuffled[model.space.names]) * coefs)
        .abs()
        .mean()
    )
    actual = to_pandas(effect_permutation_importance(model, training.rows)).set_index(
        "feature"
    )
    assert actual.importance.to_dict() == pytest.approx(expected.to_dict(), rel=0.02)
    _, losses = OutcomePermutation(SparkModels()).fit_and_losses(
        training.narrowed(model.space.names)
    )
    assert losses["wealth"] == pytest.approx(
        2 * planted.y.corr(planted.wealth) ** 2, rel=0.05
    )


@parametrize_queries(analysis.analyze_registered_models)
def test_registered_models_match_reference_fits(rows, mailing):
    assert set(rows.model[rows.is_champion]) == {
        rows.model[rows.qini.idxmax()]
    } and len(rows) == 2 * len(mailing)
    for name, group in rows.groupby("model"):
        inputs = mailing.loc[group.row_id].set_axis(group.index)
        assert group.bundle_effect.to_numpy() == pytest.approx(
            REFERENCE_MODELS[name](inputs)(inputs), abs=1e-7
        )
        for fold in range(5):
            expected = REFERENCE_MODELS[name](inputs[group.fold != fold])(
                inputs[group.fold == fold]
            )
            assert group.effect[group.fold == fold].to_numpy() == pytest.approx(
                expected, abs=1e-7
            )


@parametrize_queries(explanation.explain_registered_models)
def test_registered_model_explanations_match_reference(rows, mailing):
    requests = pd.read_parquet(
        f"{data_dir('sf0.01')}/scoring_requests.parquet"
    ).drop_duplicates("request_id")
    requests = requests.set_index("request_id")[list(FEATURES)]
    requests[list(NUMERIC_FEATURES)] = requests[list(NUMERIC_FEATURES)].apply(
        pd.to_numeric, errors="coerce"
    )
    background = requests.loc[rows.request_id[rows.in_background].unique()]
    assert len(background) == 200 and len(rows) == 8 * len(requests)
    for name, group in rows.groupby("model"):
        predict = REFERENCE_MODELS[name](mailing)

        def evaluate_coalition(request_id: int, features: tuple[str, ...]) -> float:
            return predict(
                background.assign(**requests.loc[request_id, list(features)])
            ).mean()

        for row in group[group.request_id.isin(requests.index[::800])].itertuples():
            other_features = [feature for feature in FEATURES if feature != row.feature]
            coalitions = (
                subset
                for size in range(4)
                for subset in itertools.combinations(other_features, size)
            )
            contributions = (
                (
                    evaluate_coalition(row.request_id, (*s, row.feature))
                    - evaluate_coalition(row.request_id, s),
                    len(s),
                )
                for s in coalitions
            )
            assert row.attribution == pytest.approx(
                sum(delta / 4 / math.comb(3, n) for delta, n in contributions), abs=1e-7
            )
        assert np.allclose(
            group.base_value + group.groupby("request_id").attribution.transform("sum"),
            group.effect,
        )
        for feature, importance in (
            group.groupby("feature").permutation_importance.first().items()
        ):
            shuffled = requests.assign(
                **{feature: np.random.default_rng(0).permutation(requests[feature])}
            )
            assert importance == pytest.approx(
                np.abs(predict(shuffled) - predict(requests)).mean(), rel=0.1, abs=1e-12
            )


def test_long_chain_of_constant_models_keeps_query_plan_small(training):
    constant_model = PipelineModel(
        [SQLTransformer(statement="SELECT *, 0.25D AS effect FROM __THIS__")]
    )
    scored = training.with_outputs(
        "found",
        Stack([SparkModel(constant_model, "columns", "effect") for _ in range(12)]),
    )
    assert scored.rows.first().found == [0.25] * 12
