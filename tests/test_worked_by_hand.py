"""Check report tables on small datasets against hand-calculated expected values."""

import math

import pytest

from liftscope.operators import comparison, curves, diagnostics, model_scores, segments
from liftscope.queries import evaluation
from tests.support import data_dir, to_pandas, values


@pytest.fixture
def four_rows(table):
    """Return rows scored 4 to 1, with the historical ranking reversed. Both treated rows and the second control convert."""
    rows = [(0, 1, 1, 4, "a"), (1, 0, 0, 3, "a"), (2, 1, 1, 2, "b"), (3, 0, 1, 1, None)]
    scored_df = table(rows, "row_id BIGINT, t INT, y INT, score DOUBLE, kind STRING")
    return scored_df.selectExpr(
        "*", "'m' AS model", "-score AS hist_score", "10 * row_id AS age"
    )


def test_qini_gain(four_rows):
    # The model curve is 0, 1, 1, 2 and the historical curve is 0, 0, 0, 0.5; both then end at 1.
    assert curves.qini_gain(four_rows).first()[1:] == (1, 0, 0.75, 133.3, None)


def test_treatment_balance(four_rows):
    windows_df = curves.treatment_balance_curve(four_rows, window_share=0.75)
    actual = values(
        windows_df,
        "window_rows",
        "fraction",
        "treated_share",
        "overall_share",
        by="window_no",
    )
    assert actual == [(3, 0, 2 / 3, 0.5), (3, 0.25, 1 / 3, 0.5)]


def test_effect_histogram(four_rows):
    # The pooled scores are 1, 1, 2, 3, 4, 4, 4, 4, so the histogram ranges from 1 to 4.
    bins_df = diagnostics.effect_histogram(
        four_rows.selectExpr("*", "IF(row_id = 0, 1D, 4D) AS train_score"), bins=3
    )
    actual = values(bins_df, "bin_start", "n_out_of_fold", "n_in_sample", by="bin_no")
    assert actual == [(1, 1, 1), (2, 1, 0), (3, 2, 3)]


def test_effect_diagnostics(spark, four_rows):
    summary = diagnostics.effect_diagnostics(four_rows).first()
    assert summary[1:] == (
        4,
        0,
        1,
        2.5,
        4,
        2.5,
        pytest.approx(math.sqrt(5 / 3)),
        4,
        4,
        "fine",
    )
    stack_expr = "stack(4, 'all_zero', -0D, 'collapsed', 50 + id % 5, 'coarse', id % 19, 'fine', id % 20) AS (model, score)"
    scored_df = (
        spark.range(1001)
        .selectExpr("id AS row_id", "DOUBLE(id) AS id")
        .selectExpr("row_id", stack_expr)
    )
    for status_df in (
        diagnostics.effect_diagnostics(scored_df),
        diagnostics.effect_status(scored_df),
    ):
        assert status_df.where("model = status").count() == 4


def test_leaderboard_and_retention(table):
    rows = [("a", "qini", 0.5), ("b", "qini", 0.25), ("surrogate", "qini", 0.375)]
    metrics_df = table(rows, "model STRING, metric STRING, metric_value DOUBLE")
    actual = values(
        comparison.leaderboard(metrics_df),
        "model",
        "is_best",
        "lead_over_next",
        by="place",
    )
    assert actual == [
        ("a", True, 0.125),
        ("surrogate", False, 0.125),
        ("b", False, None),
    ]
    assert comparison.surrogate_retention(metrics_df).first() == (
        "qini",
        "a",
        0.5,
        0.375,
        75,
        "fair",
    )


def test_folds_and_treatment_groups_are_weighted_equally(table):
    rows = [
        (0, 0, -1),
        (0, 0, -3),
        (0, 1, -6),
        (1, 0, -4),
        (1, 0, -4),
        (1, 1, -9),
        (1, 1, -9),
    ]
    scored_df = table(rows, "fold INT, t INT, row_score DOUBLE").selectExpr(
        "*", "'m' AS model"
    )
    # Holding out fold 1 leaves a single treated training row, so that fold is scored on its control rows only.
    fold_scores_df = model_scores.fold_scores(
        scored_df, ["model"], per_treatment="true"
    )
    assert model_scores.cross_validated_scores(fold_scores_df, ["model"]).first()[
        1:
    ] == (2, -4, -4)


def test_effect_model_scores(table):
    rows = [("m", 0, 0, 1, 1, 0.5, 3), ("m", 1, 1, 3, -2, -0.5, 3)]
    scored_df = table(
        rows,
        "model STRING, row_id BIGINT, fold INT, score DOUBLE, y_res DOUBLE, t_res DOUBLE, g DOUBLE",
    )
    # Both rows have an absolute residual of 0.5, the same as under the best constant effect of 3.
    penalty = 0.3 * math.log(1.5)
    actual = model_scores.effect_model_scores(scored_df).first()
    assert actual[1:] == pytest.approx((2, 0, 2, penalty, -penalty, -2 - penalty))


def test_segment_report(four_rows):
    report_df = segments.segment_report(four_rows, segments=2)
    columns = (
        "n_rows",
        "effect_mean",
        "effect_p10",
        "y_mean",
        "cum_rows",
        "cum_effect_mean",
    )
    lower, upper = values(report_df, *columns, by="segment_no")
    assert (lower, upper) == (
        pytest.approx((2, 1.5, 1.1, 1, 4, 2.5)),
        pytest.approx((2, 3.5, 3.1, 0.5, 2, 3.5)),
    )


def test_feature_profile(four_rows):
    profile_df = segments.feature_profile(four_rows, ["age"], ["kind"], bins=3)
    actual = values(
        profile_df,
        "bucket_label",
        "bin_center",
        "mean_effect",
        by="feature, bucket_label",
    )
    assert actual[:3] == [("1", 5, 3.5), ("2", 15, 2), ("3", 25, 1)]
    assert actual[3:] == [("=a", None, 3.5), ("=b", None, 2), ("missing", None, 1)]


def test_feature_segments(four_rows):
    report_df = segments.feature_segment_report(four_rows, [], ["kind"], max_labels=1)
    actual = values(
        report_df,
        "segment_label",
        "n_rows",
        "effect_p50",
        "observed_diff",
        "t_rate",
        by="segment_label",
    )
    assert actual == [("=a", 2, 3.5, 1, 0.5), ("other", 2, 1.5, 0, 0.5)]


def test_analysis_report_matches_standalone_curves(spark, caplog):
    input_dir = data_dir("sf0.001")
    report = (
        to_pandas(evaluation.analysis_report(spark, input_dir))
        .set_index(["curve", "model", "point_no"])
        .sort_index()
    )
    qini = to_pandas(evaluation.qini_curve(spark, input_dir)).sort_values(
        ["model", "n_targeted"]
    )
    assert report.curve_value["qini"].tolist() == qini.qini.tolist() and len(
        report.loc["historical"]
    ) == len(qini)
    models = report.groupby("model").first()
    assert (
        models.is_champion.sum() == 1 and models.effect_status["stub_e"] == "all_zero"
    )
    assert "The effects of stub_e are all zero." in caplog.messages
