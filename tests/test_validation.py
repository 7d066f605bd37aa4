import math

import numpy as np
import pandas as pd
import pytest

from liftscope.functions.statistics import normal_two_sided_p
from liftscope.operators.model_scores import classifier_scores
from liftscope.operators.validation import EffectValidation, compare_policy_values
from tests.support import to_pandas


@pytest.fixture(scope="module")
def scored() -> pd.DataFrame:
    """Return scores from an oracle model, a model with three distinct values and a constant model."""
    rng = np.random.default_rng(2)
    effect = rng.normal(0.1, 0.3, 1500)
    pdf = pd.DataFrame(
        {"row_id": range(len(effect)), "g": effect + rng.normal(0, 0.5, len(effect))}
    )
    scores = {"truth": effect, "coarse": np.sign(effect.round(0)), "constant": 0.0}
    return pd.concat(
        pdf.assign(model=name, score=score, train_score=score)
        for name, score in scores.items()
    )


@pytest.fixture(scope="module")
def tests(spark, scored) -> EffectValidation:
    return EffectValidation(spark.createDataFrame(scored))


def test_oracle_passes_validation_and_constant_model_has_undefined_fit(tests):
    summary = to_pandas(tests.summary()).set_index("model")
    assert summary.blp_slope["truth"] == pytest.approx(1, abs=0.1)
    assert summary.blp_p_value["truth"] == 0
    assert summary.calibration_r_squared["truth"] > 0.8
    assert summary.loc["constant", ["blp_slope", "calibration_r_squared"]].isna().all()
    assert summary.autoc["constant"] == 0


@pytest.mark.parametrize("model", ["truth", "coarse"])
def test_uniform_bands_match_row_level_multiplier_bootstrap(tests, scored, model):
    pdf = scored[scored.model == model]
    n = len(pdf)
    centered = (pdf.g - pdf.g.mean()).to_numpy()[:, None]
    thresholds = np.sort(pdf.score)[
        [n - math.ceil(pct * n / 100) for pct in range(5, 96)]
    ]
    top_mask = pdf.score.to_numpy()[:, None] >= thresholds
    top_mask = top_mask[:, ~top_mask.all(axis=0)]
    influence = centered * (top_mask - top_mask.mean(axis=0)) - (
        centered * top_mask
    ).mean(axis=0)
    deviations = (
        np.random.default_rng(3).standard_normal((8000, n))
        @ influence
        / np.linalg.norm(influence, axis=0)
    )

    actual = tests.uniform_bands(replicates=20_000).where(f"model = '{model}'").first()
    assert actual.critical_two == pytest.approx(
        np.quantile(np.abs(deviations).max(axis=1), 0.95), abs=0.07
    )
    assert actual.critical_one == pytest.approx(
        np.quantile(deviations.max(axis=1), 0.95), abs=0.07
    )


def test_confidence_interval_types(tests):
    def get_bounds(interval: str) -> pd.DataFrame:
        return (
            to_pandas(tests.policy_values(interval).where("model = 'truth'"))
            .set_index("treated_pct")
            .sort_index()
        )

    pointwise, two_sided, one_sided = map(
        get_bounds, ["normal", "uniform_two_sided", "uniform_one_sided"]
    )
    assert (two_sided.lower_bound < one_sided.lower_bound).all()
    assert (one_sided.lower_bound < pointwise.lower_bound).all()
    assert (one_sided.upper_bound == pointwise.policy_value).all()
    with pytest.raises(ValueError, match="Unknown interval"):
        tests.policy_values("wide")


def test_any_model_can_be_the_baseline(tests):
    comparison = to_pandas(
        compare_policy_values(tests.policy_values(), "coarse")
    ).set_index("model")
    assert (comparison.difference["coarse"] == 0).all()
    assert (comparison.difference["truth"] > 0).all()
    with pytest.raises(ValueError, match="not among the models"):
        compare_policy_values(tests.policy_values(), "absent")


def test_normal_two_sided_p_matches_erfc(table):
    z_scores = [0.0, -0.3, 1.96, 2.999, 3.0, 7.0]
    actual = (
        table([(z,) for z in z_scores], "z DOUBLE")
        .selectExpr(normal_two_sided_p("z"))
        .collect()
    )
    assert [p for (p,) in actual] == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], rel=1e-12, abs=0
    )


def test_single_class_gets_neutral_scores(table):
    df = table(
        [("a", 1, [0.2, 0.8]), ("a", 1, [0.6, 0.4])],
        "task STRING, label INT, probabilities ARRAY<DOUBLE>",
    )
    assert classifier_scores(df, ["task"]).first() == ("a", 2, 0, 0, 0.5)
