"""Models of high-cardinality categorical features generalise to holdout rows without overfitting to noise."""

import dataclasses

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array

from liftscope.functions.sql import derive
from liftscope.functions.statistics import seeded_hash
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.estimator import EffectModel
from liftscope.learning.forests import SingleTree
from liftscope.learning.importance import effect_permutation_importance
from liftscope.learning.level_scores import (
    INNER_FOLDS,
    PRIOR_ROWS,
    TargetEncodedRows,
    EncodingTarget,
)
from liftscope.learning.predictors import Stack
from liftscope.learning.shapley import shapley_values
from liftscope.learning.spark_models import SparkModels
from liftscope.learning.surrogate import Surrogate
from liftscope.learning.training import RegressionSpec, TrainingSet
from liftscope.queries import analysis
from liftscope.streaming.scoring import score_stream
from tests.support import parametrize_queries, to_pandas

FIRST_FOLD_EXCLUDED = frozenset({0})


@pytest.fixture(scope="module")
def customers(spark) -> TrainingSet:
    """Simulate 2,000 postcodes of about 30 rows each, with base rates of 0.3 or 0.5 and 0.3 uplift in the first 1,000."""
    rng, n = np.random.default_rng(0), 60_000
    postcode = rng.integers(2000, size=n)
    t = rng.integers(2, size=n)
    pdf = pd.DataFrame(
        {
            "row_id": np.arange(n),
            "postcode": postcode.astype(str),
            "agent": np.where(
                rng.random(n) < 1 / 3, None, rng.integers(3000, size=n).astype(str)
            ),
            "rate": np.where(postcode % 2, 0.5, 0.3),
            "lift": np.where(postcode < 1000, 0.3, 0.0),
            "luck": rng.random(n),
            "t": t,
        }
    )
    labelled_df = derive(
        spark.createDataFrame(pdf),
        unprompted="INT(luck < rate)",
        y="INT(luck < rate + t * lift)",
    )
    return TrainingSet.build(labelled_df, ["postcode", "agent"], folds=5)


@pytest.fixture(scope="module")
def model(customers) -> EffectModel:
    (predictor,) = customers.fit(
        [RegressionSpec(BoostedTrees(), "unprompted", without=FIRST_FOLD_EXCLUDED)]
    )
    return EffectModel(customers.space, predictor, arms=1)


def group_holdout_predictions(
    customers: TrainingSet, models: list, group_col: str
) -> pd.core.groupby.DataFrameGroupBy:
    holdout_pdf = to_pandas(
        customers.with_outputs("found", Stack(models))
        .rows.where("fold = 0")
        .select("found", group_col)
    )
    return pd.DataFrame(np.vstack(holdout_pdf.found)).groupby(holdout_pdf[group_col])


def test_target_encodings_are_smoothed_out_of_fold_means(customers):
    target = EncodingTarget("agent", "y", "1 + t", "1D", "fold > 0")
    encoded = TargetEncodedRows.fit(customers.rows, customers.space, [target], seed=3)
    encoding = encoded.scores[target]
    inner_fold_expr = f"pmod({seeded_hash('levels', 3)}, {INNER_FOLDS})"
    pdf = to_pandas(
        derive(
            encoded.rows,
            inner=inner_fold_expr,
            level="coalesce('=' || agent, 'missing')",
        )
    )
    pdf["w"] = (pdf.fold > 0) * (1 + pdf.t)
    pdf["gap"] = pdf.w * (pdf.y - np.average(pdf.y, weights=pdf.w))
    level_sums, fold_sums = (
        pdf.groupby(keys)[["gap", "w"]].transform("sum")
        for keys in (["level"], ["level", "inner"])
    )
    prior = PRIOR_ROWS * pdf.w[pdf.w > 0].mean()
    assert np.allclose(
        pdf[encoding.column],
        (level_sums.gap - fold_sums.gap) / (level_sums.w - fold_sums.w + prior),
        atol=1e-7,
    )
    lookup = to_pandas(encoding.table.rows).set_index("level")[encoding.column]
    assert np.allclose(
        lookup[pdf.level], level_sums.gap / (level_sums.w + prior), atol=1e-7
    )


def test_noise_identifier_has_negligible_effect_on_holdout_error(customers):
    (noise_model,) = customers.fit(
        [
            RegressionSpec(
                BoostedTrees(), "y", without=FIRST_FOLD_EXCLUDED, features=("agent",)
            )
        ]
    )
    scored_df = customers.with_outputs("found", noise_model).rows.where("fold = 0")
    assert scored_df.selectExpr("avg(pow(y - found[0], 2)) / var_pop(y)").first()[
        0
    ] == pytest.approx(1, abs=0.002)


def test_rare_levels_are_pooled_without_target_encoding(customers):
    subset = TrainingSet.build(
        customers.rows.drop("fold").where("postcode % 1000 < 100"), ["postcode"]
    )
    unpenalised = BoostedTrees(trees=8, level_penalty=0.0)
    models = subset.fit(
        [
            RegressionSpec(learner, "unprompted", without=FIRST_FOLD_EXCLUDED)
            for learner in (BoostedTrees(), unpenalised)
        ]
    )
    assert len(subset.space.features[0].levels) == 200
    assert (
        group_holdout_predictions(subset, models, "rate").mean().diff().iloc[1]
        > [0.04, 0.08]
    ).all()


def test_surrogate_fits_rare_levels_with_rules_matching_encoding_table(customers):
    train_set = customers.refolded(1, rows=customers.rows.where("fold > 0"))
    holdout_df = customers.rows.where("fold = 0")
    surrogate, unencoded_surrogate = (
        Surrogate.fit(
            train_set,
            array("lift"),
            SingleTree(max_leaves=2, max_depth=1, named_levels_only=named_only),
            folds=None,
        )
        for named_only in (False, True)
    )
    leaf_pdf = to_pandas(surrogate.with_leaf(holdout_df))
    encodings = to_pandas(surrogate.level_scores())
    assert (leaf_pdf.leaf_effect - leaf_pdf.lift).abs().mean() < 0.005
    assert encodings[encodings.level.isna()].score.tolist() == ["agent_score_0"]
    leaf_pdf = leaf_pdf.join(
        encodings.dropna().pivot(index="level", columns="score", values="value"),
        "postcode",
    )
    for rule in leaf_pdf.leaf_rule.unique():
        assert leaf_pdf.eval(rule).tolist() == (leaf_pdf.leaf_rule == rule).tolist()
    assert (
        unencoded_surrogate.level_scores().isEmpty()
        and to_pandas(unencoded_surrogate.with_leaf(holdout_df)).leaf_effect.std()
        < 0.01
    )


def test_target_encoding_does_not_leak_excluded_fold(customers, model):
    altered = dataclasses.replace(
        customers, rows=derive(customers.rows, unprompted="IF(fold = 0, 1, unprompted)")
    )
    (refit_predictor,) = altered.fit(
        [RegressionSpec(BoostedTrees(), "unprompted", without=FIRST_FOLD_EXCLUDED)]
    )
    scored_df = customers.with_outputs(
        "found", Stack([model.predictor, refit_predictor])
    ).rows
    assert scored_df.where("found[0] != found[1]").isEmpty()


def test_explanations_attribute_target_encoding_to_source_feature(customers, model):
    sample_df = customers.rows.where("row_id < 20")
    background_df = customers.rows.where("row_id BETWEEN 100 AND 130")
    attributions = to_pandas(
        shapley_values(model, sample_df, background_df).selectExpr(
            "row_id", "attributions.postcode AS found"
        )
    )
    pairs_df = sample_df.selectExpr(
        "row_id", "postcode AS own", "agent AS own_agent"
    ).crossJoin(background_df.drop("row_id"))

    def evaluate_coalition(postcode: str, agent: str) -> pd.Series:
        scored_df = model.transform(derive(pairs_df, postcode=postcode, agent=agent))
        return (
            to_pandas(scored_df.selectExpr("row_id", "effects[0] AS effect"))
            .groupby("row_id")
            .effect.mean()
        )

    expected = (
        sum(
            evaluate_coalition("own", agent) - evaluate_coalition("postcode", agent)
            for agent in ("own_agent", "agent")
        )
        / 2
    )
    assert attributions.found.tolist() == pytest.approx(
        expected[attributions.row_id].tolist(), abs=1e-12
    )
    importance_pdf = to_pandas(
        effect_permutation_importance(model, customers.rows.where("fold = 0"), 1)
    ).set_index("feature")
    assert (
        importance_pdf.importance["postcode"]
        > 0.05
        > 5 * importance_pdf.importance["agent"]
    )


@parametrize_queries(analysis.analyze_many_levels)
def test_high_cardinality_analysis_query(rows):
    assert (
        set(rows.model) == {"agent_only", "both_codes"}
        and len(rows) == 2 * rows.row_id.nunique()
    )
    assert (
        np.allclose(rows.effect, rows.mu1 - rows.mu0)
        and np.isfinite(rows.bundle_effect).all()
    )
    assert (
        rows.eval("(y - mu0 - t * effect) ** 2").groupby(rows.model).mean()
        < 1.02 * rows.y.var()
    ).all()
    agents = rows[rows.model == "agent_only"]
    assert (
        agents.groupby(agents.row_id // 30).bundle_effect.nunique().max() == 1
        and abs(agents.qini.iloc[0]) < 0.01
    )


@parametrize_queries(analysis.surrogate_many_levels)
def test_high_cardinality_surrogate_query(rows):
    assert (
        rows.row_id.is_unique
        and 1 < rows.leaf_rule.nunique() == rows.leaf_no.nunique() <= 8
    )
    assert (
        rows.leaf_rule.str.contains("_score_0").all()
        and rows.leaf_effect.corr(rows.teacher_effect) > 0.5
    )
    assert rows.groupby(["cell", "agent"]).leaf_no.nunique().max() == 1
