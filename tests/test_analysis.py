"""End-to-end analysis tests: metrics are consistent with predictions, and the best model is selected as champion."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from liftscope.learning.effect_learners import TLearner
from liftscope.plans.analyze import analyze
from liftscope.plans.config import (
    AnalysisConfig,
)
from liftscope.plans.explain import ExplainSettings, explain_bundle
from liftscope.queries import analysis
from tests.support import parametrize_queries, values


def qini(predictions: pd.DataFrame) -> float:
    ranked = predictions.sort_values(["effect", "row_id"], ascending=[False, True])
    treated_rate, control_rate = (
        (ranked.y * mask).cumsum() / mask.cumsum().clip(1)
        for mask in (ranked.t, 1 - ranked.t)
    )
    targeted_fraction = np.arange(1, len(predictions) + 1) / len(predictions)
    uplift = (treated_rate - control_rate).to_numpy() * targeted_fraction
    return np.trapezoid(uplift - uplift[-1] * targeted_fraction, targeted_fraction)


def assert_champion_by_qini(rows: pd.DataFrame) -> None:
    expected = {model: qini(model_rows) for model, model_rows in rows.groupby("model")}
    assert dict(zip(rows.model, rows.qini)) == pytest.approx(expected)
    assert all(0.02 < value < 0.07 for value in expected.values())
    assert set(rows.model[rows.is_champion]) == {max(expected, key=expected.get)}


@parametrize_queries(analysis.analyze_binary)
def test_cross_validation(rows):
    assert_champion_by_qini(rows)
    assert (
        rows.groupby(["model", "t", "y", "fold"])
        .size()
        .unstack()
        .agg(np.ptp, axis=1)
        .max()
        <= 1
    )


@parametrize_queries(analysis.analyze_external)
def test_external_validation(rows):
    assert_champion_by_qini(rows)


@parametrize_queries(analysis.analyze_holdout)
def test_holdout_validation(rows):
    assert_champion_by_qini(rows[rows.is_test])
    assert (
        rows.is_test.sum() == 2 * math.ceil(len(rows) / 10)
        and np.isfinite(rows.effect).all()
    )


@pytest.mark.parametrize(
    "query",
    [analysis.analyze_masked, analysis.analyze_boosted, analysis.analyze_all_learners],
)
def test_models_outperform_historical_score(rows):
    models = rows.set_index("model")
    assert (
        models.qini.drop("historical_score").between(0.02, 0.07).all()
        and models.qini["historical_score"] < 0.01
    )
    learners = models.drop(["historical_score", "surrogate"], errors="ignore")
    assert models.index[models.is_champion].tolist() == [learners.qini.idxmax()]


@parametrize_queries(analysis.analyze_multi_arm)
def test_multi_arm_optimal_treatment_and_policy_value(rows):
    for _, group in rows.groupby("model"):
        assert (
            group.optimal_treatment
            == np.argmax([0 * group.y, group.effect_1, group.effect_2], axis=0)
        ).all()
        ipw_outcomes = (
            group.y
            * (group.t == group.optimal_treatment)
            / group.t.map(group.t.value_counts(normalize=True))
        )
        assert group.policy_value.iloc[0] == pytest.approx(
            ipw_outcomes.mean() - group.y[group.t == 0].mean()
        )
        assert 0.11 < group.policy_value.iloc[0] < 0.23


@parametrize_queries(analysis.validate_multi_arm)
def test_blp_slope_and_ate_per_arm(rows):
    for _, group in rows.groupby("arm"):
        assert group.blp_slope.iloc[0] == pytest.approx(
            np.polyfit(group.effect, group.g, 1)[0]
        )
        assert group.blp_slope.iloc[0] == pytest.approx(1, abs=0.25)
        assert group.ate.iloc[0] == pytest.approx(
            group.groupby("t").y.mean().diff()[1], abs=0.03
        )


@parametrize_queries(analysis.compare_explanations)
def test_learners_agree_on_most_important_features(rows):
    importances = rows.pivot(index="feature", columns="model", values="importance")
    shares = importances / importances.sum()
    assert shares.shape == (14, 3) and set(shares.idxmax()) <= {
        "annual_premium",
        "monthly_premium",
    }
    assert np.allclose(
        rows.pivot(index="feature", columns="model", values="importance_share"), shares
    )
    assert np.allclose(
        rows.share_spread, rows.feature.map(shares.max(axis=1) - shares.min(axis=1))
    )
    assert rows.model[rows.is_champion].nunique() == rows.n_rows.nunique() == 1


@parametrize_queries(analysis.export_bundle)
def test_model_bundle_round_trip(rows):
    registry = rows.set_index("model")
    assert (registry.reload_gap == 0).all() and registry.qini.between(0.02, 0.07).all()
    assert registry.index[registry.is_champion].tolist() == [
        registry.qini.drop("surrogate").idxmax()
    ]


def test_all_zero_effects_are_logged_without_report(experiment, tmp_path, caplog):
    zero_outcome_df = experiment.selectExpr("row_id", "price", "t", "0 AS y")
    analyze(zero_outcome_df, AnalysisConfig((TLearner(),), folds=2), str(tmp_path))
    assert "The effects of t_learner are all zero." in caplog.messages
