"""Queries that depend on fitted models satisfy their invariants and recover the known signals in the campaign data."""

import json

import numpy as np
import pandas as pd
import pytest

from liftscope.queries import explanation
from tests.support import parametrize_queries

PREMIUMS = ["annual_premium", "monthly_premium"]
LOYALTY = ["tenure_months", "loyalty_points"]
DR_OUTCOME_EXPR = "mu1 - mu0 + t * (y - mu1) / e - (1 - t) * (y - mu0) / (1 - e)"


def compute_observed_effect(pdf: pd.DataFrame) -> float:
    return pdf.y[pdf.t == 1].mean() - pdf.y[pdf.t == 0].mean()


def log_loss(probabilities) -> float:
    return -np.log(probabilities).mean()


@parametrize_queries(explanation.shapley_values)
def test_shapley_values_are_additive(rows):
    assert rows.effect.to_numpy() == pytest.approx(
        rows.base_value + rows.groupby("row_id").attribution.transform("sum")
    )
    mean_abs = rows.attribution.abs().groupby(rows.feature).mean()
    assert (
        mean_abs[PREMIUMS].sum() > 2 * mean_abs["days_since_contact"]
        and mean_abs["tariff_year"] == 0
    )


@parametrize_queries(explanation.attribution_profile)
def test_attribution_profile_identifies_most_responsive_segment(rows):
    segments = rows.query("feature == 'segment'").set_index("bucket_label")
    assert segments.mean_attribution.idxmax() == "=family"


@parametrize_queries(explanation.explain_bundle)
def test_bundle_explanation(rows):
    mean_abs = rows.set_index("feature").mean_abs
    assert mean_abs[PREMIUMS].sum() > 2 * mean_abs["days_since_contact"]
    assert mean_abs["area_income"] == mean_abs["tariff_year"] == 0


@parametrize_queries(explanation.effect_permutation_importance)
def test_effect_permutation_importance(rows):
    importance = rows.set_index("feature").importance
    assert (
        min(importance[PREMIUMS].sum(), importance[LOYALTY].sum())
        > importance["policies"]
    )
    assert importance["area_income"] == importance["tariff_year"] == 0
