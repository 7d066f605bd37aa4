import pytest

from liftscope.operators import comparison, curves, metrics, policy
from liftscope.queries import evaluation
from tests.support import assert_same_rows, to_pandas, values

SCORES_SCHEMA = "model STRING, row_id BIGINT, t INT, y INT, score DOUBLE"
ARM_SCORES_SCHEMA = "model STRING, row_id BIGINT, t INT, y INT, effects ARRAY<DOUBLE>"
METRIC_VALUES_SCHEMA = "model STRING, metric STRING, metric_value DOUBLE"


@pytest.fixture
def by_hand(table):
    """Return eight scored rows that include a tie, a score of exactly 0 and no control at the top rank."""
    rows = zip(
        [1, 0] * 4,
        [1, 0, 1, 1, 0, 0, 0, 1],
        [0.9, 0.7, 0.5, 0.5, 0.0, -0.1, -0.3, -0.6],
    )
    return table([("m", i, *row) for i, row in enumerate(rows)], SCORES_SCHEMA)


def test_curve_and_metrics_match_hand_computed_values(by_hand):
    curve = curves.uplift_curve(by_hand)
    assert values(curve, "uplift") == pytest.approx(
        [1 / 8, 1 / 4, 3 / 8, 1 / 4, 5 / 48, 1 / 4, 7 / 48, 0]
    )
    assert metrics.uplift_metrics(by_hand).first()[1:] == pytest.approx(
        (8, 0.1796875, 0.1796875, 0.125, 0.25, 0.25, 1 / 6)
    )
    assert [
        metrics.uplift_at(curve, fraction).first().uplift for fraction in (0, 0.3, 2)
    ] == [0, 0.375, 0]


def test_uplift_curve_downsamples_to_requested_points(by_hand):
    assert values(curves.uplift_curve(by_hand, points=3), "rank_no") == [3, 6, 8]


def test_metrics_for_perfect_ranking(table):
    rows = [(1, 1, 1.0)] * 200 + [(1, 0, 0.5)] * 300 + [(0, 0, 0.0)] * 500
    actual = metrics.uplift_metrics(
        table([("m", i, *row) for i, row in enumerate(rows)], SCORES_SCHEMA)
    ).first()
    assert actual[2:] == pytest.approx((0.03, 0.23, 0.1, 0.2, 0.2, 0.4), abs=1e-6)


def test_policy_value_is_zero_when_no_rows_are_targeted(by_hand):
    assert metrics.uplift_metrics(by_hand, threshold=999).first().policy_value == 0


def test_uplift_by_percentile_includes_empty_bins(by_hand):
    actual = values(
        curves.uplift_by_percentile(by_hand.where("row_id < 3")),
        "n_treated",
        "n_control",
        by="bin_no",
    )
    assert [sum(counts) for counts in actual] == [0, 0, 0, 1, 0, 0, 1, 0, 0, 1]


def test_relative_qini_axes_end_at_one(by_hand):
    last = (
        to_pandas(curves.qini_curve(by_hand.where("row_id < 6"), relative=True))
        .nlargest(1, "n_targeted")
        .iloc[0]
    )
    assert (last.targeted_share, last.random_share) == pytest.approx((1, 1))
    assert last.qini_share == pytest.approx(last.qini / last.random_line)


def test_approximate_metrics_stay_within_tolerance_with_tied_scores(spark, sliced):
    df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 'tied', 'rare_control') AS model",
        "id AS row_id",
        "IF(pmod(hash(id), IF(id % 2 = 0, 2, 400)) = 0, 0, 1) AS t",
        "IF(id DIV 700 % 2 = 0, t, pmod(hash(id, 1), 2)) AS y",
        "IF(id % 2 = 0, 0D, sin(id)) AS score",
    )
    exact = to_pandas(metrics.uplift_metrics(df)).set_index("model")
    error = (
        to_pandas(metrics.approximate_uplift_metrics(df, tolerance=0.01)).set_index(
            "model"
        )
        - exact
    ).abs()
    assert 1e-12 < error[["qini", "auuc"]].max(axis=None) <= 0.01
    assert error.drop(columns=["qini", "auuc"]).max(axis=None) < 1e-12


def test_approximate_query_matches_exact_metrics_on_edge_cases(spark, odd_dir, sliced):
    exact = to_pandas(
        metrics.uplift_metrics(spark.read.parquet(f"{odd_dir}/past_scores.parquet"))
    ).set_index("model")
    approximate = to_pandas(
        evaluation.evaluate_binary_approx(spark, odd_dir)
    ).set_index("model")
    assert ((approximate - exact).abs() <= 0.001).all(axis=None)


def test_single_arm_metrics_match_binary_metrics(by_hand):
    per_arm_df = policy.arm_metrics(
        by_hand.selectExpr("* EXCEPT (score)", "array(score) AS effects"), arms=1
    )
    assert_same_rows(per_arm_df.drop("arm"), metrics.uplift_metrics(by_hand))


def test_metrics_are_zero_for_arm_without_rows_or_controls(table):
    actual = (
        policy.arm_metrics(
            table([("m", 0, 1, 1, [0.3, 0.2])], ARM_SCORES_SCHEMA), arms=2
        )
        .where("arm = 2")
        .first()
    )
    assert actual[2:] == (0,) * 7


def test_treatment_assignment(table):
    effects = [
        [-1.0, -2.0],
        [0.0, 0.0],
        [0.25, 0.25],
        [0.25, 0.75],
        [-0.5],
        [],
        [0.5, None],
    ]
    assigned_df = policy.assign_treatment(
        table(
            [("m", i, 0, 0, row_effects) for i, row_effects in enumerate(effects)],
            ARM_SCORES_SCHEMA,
        )
    )
    unknown = (None, None)
    assert values(assigned_df, "optimal_treatment", "confidence") == [
        (0, 1),
        (0, 0),
        (1, 0),
        (2, 0.5),
        (0, 0.5),
        unknown,
        unknown,
    ]


def test_champion_ties_and_exclusions(table):
    qini_by_model = {
        "a": 0.1,
        "b": 0.1,
        "c": 0.8,
        "d": 0.8 - 1e-14,
        "surrogate": 9.0,
        "historical_score": -9.0,
    }
    df = table(
        [(name, "qini", value) for name, value in qini_by_model.items()],
        METRIC_VALUES_SCHEMA,
    )
    champions_df = comparison.select_champions(df, (True, False))
    assert values(champions_df, "champion", "n_candidates", by="higher_is_better") == [
        ("a", 4),
        ("d", 4),
    ]
    assert comparison.select_champions(df, manual="b").first().champion == "b"
    assert comparison.select_champions(df.where("false")).isEmpty()
    with pytest.raises(ValueError, match="not among the candidates"):
        comparison.select_champions(df, manual="surrogate")
