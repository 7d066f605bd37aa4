"""Uplift evaluation queries for stored scores from past campaigns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.labels import benchmark_score
from liftscope.functions.sql import derive, text
from liftscope.operators import comparison, curves, diagnostics, metrics, policy
from liftscope.plans.reports import write_evaluation_report
from liftscope.queries.tables import outputs, table
from liftscope.runtime import join_summary, hold, new_scratch_path
from liftscope.sources import predictions
from liftscope.sources.outputs import Folder

N_PAST_ARMS = 3

# Maps each curve to its (report table, x-axis column, y-axis column).
REPORT_CURVES = {
    "qini": ("qini_curve", "n_targeted", "qini"),
    "random": ("qini_curve", "n_targeted", "random_line"),
    "historical": ("historical_qini_curve", "n_targeted", "qini"),
    "percentile": ("uplift_by_percentile", "bin_no", "uplift"),
    "balance": ("treatment_balance_curve", "window_no", "treated_share"),
}


def evaluate_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six uplift metrics on the mailing campaign for each model and the historical benchmark."""
    benchmark_df = metrics.benchmark_rows(table(spark, data_dir, "past_units"))
    model_scores_df = _load_scores(spark, data_dir).filter(
        f"model != {text(metrics.BENCHMARK)}"
    )
    scores_df = model_scores_df.selectExpr(*benchmark_df.columns).union(benchmark_df)
    with outputs(spark, "evaluation") as folder:
        written_tables = folder.write_tables(
            metrics=lambda: metrics.uplift_metrics(scores_df),
            left_out=metrics.count_excluded_rows(scores_df),
        )
    return written_tables["metrics"]


def evaluate_binary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's six uplift metrics to within 0.001, avoiding a full sort on large experiments."""
    return metrics.approximate_uplift_metrics(_load_scores(spark, data_dir))


def uplift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative uplift at every row, ordered by descending score."""
    return curves.uplift_curve(_load_scores(spark, data_dir))


def uplift_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed uplift per score decile for each model."""
    return curves.uplift_by_percentile(_load_scores(spark, data_dir))


def treatment_balance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment rate over a sliding window covering 10% of each model's ranked rows."""
    return curves.treatment_balance_curve(_load_scores(spark, data_dir))


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's incremental responders by number targeted, with a random-targeting baseline."""
    return curves.qini_curve(_load_scores(spark, data_dir))


def qini_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Qini gain over the historical benchmark on the same rows."""
    return curves.qini_gain(_load_scores_with_benchmark(spark, data_dir))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the evaluation report and return its curve points with each model's gain over the benchmark and status."""
    summary_df = hold(_compute_metric_values(spark, data_dir))
    with outputs(spark, "report") as folder:
        report = write_evaluation_report(
            _load_scores_with_benchmark(spark, data_dir), summary_df, folder
        )
    curve_dfs = (
        report[name].selectExpr(
            "model",
            f"'{curve}' AS curve",
            f"BIGINT({x}) AS point_no",
            f"{y} AS curve_value",
        )
        for curve, (name, x, y) in REPORT_CURVES.items()
    )
    champion_df = comparison.select_champions(
        report["summary"].filter("metric = 'qini'")
    )
    model_summary_df = (
        report["qini_gain"]
        .join(report["effect_diagnostics"], "model", "left")
        .join(
            champion_df.selectExpr("champion AS model", "true AS chosen"),
            "model",
            "left",
        )
        .selectExpr(
            "model",
            "absolute_gain",
            "status AS effect_status",
            "chosen IS NOT NULL AS is_champion",
        )
    )
    return join_summary(reduce(DataFrame.union, curve_dfs), model_summary_df, ["model"])


def choose_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion model for each metric and optimisation direction."""
    return comparison.select_champions(
        _compute_metric_values(spark, data_dir), directions=(True, False)
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models on each metric."""
    return comparison.leaderboard(_compute_metric_values(spark, data_dir))


def surrogate_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of the champion's performance retained by the stored surrogate."""
    return comparison.surrogate_retention(_compute_metric_values(spark, data_dir))


def effect_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag models whose predicted effects are all zero, are nearly constant or have too few distinct values."""
    return diagnostics.effect_diagnostics(_load_scores(spark, data_dir))


def effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each model's in-sample and out-of-fold effects using shared bins."""
    return diagnostics.effect_histogram(_load_scores(spark, data_dir))


def sanitize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two finite versions of each score: one with non-finite values replaced, and one winsorised."""
    scores_df = _load_scores(spark, data_dir)
    row_count = scores_df.count()
    repaired_df = diagnostics.repair_scores(
        scores_df, output="repaired", at_most=row_count
    )
    sanitized_df = diagnostics.winsorise_scores(
        repaired_df, output="winsorised", at_most=row_count
    )
    return sanitized_df.select("model", "row_id", "repaired", "winsorised")


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scores to text files and read them back as a downstream consumer would."""
    scores_df = _load_scores(spark, data_dir).select(
        "model", "row_id", "t", "y", "score", "train_score"
    )
    folder = Folder(spark, new_scratch_path(spark, "predictions"))
    predictions.export_predictions(scores_df, folder)
    return predictions.read_exported_text(folder, scores_df.schema)


def evaluate_multi_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six uplift metrics per model for each of the three treatment arms against control."""
    scores_df = _load_arm_scores(spark, data_dir)
    arm_metrics_df = hold(policy.arm_metrics(scores_df, N_PAST_ARMS))
    with outputs(spark, "arm_evaluation") as folder:
        folder.write_tables(
            summary=policy.multi_arm_summary(arm_metrics_df, scores_df, N_PAST_ARMS),
            left_out=metrics.count_excluded_rows(
                scores_df, usable=policy.is_usable(N_PAST_ARMS)
            ),
        )
    return arm_metrics_df


def uplift_curve_per_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative uplift against control for each model and arm."""
    return curves.uplift_curve(
        policy.arm_scores(_load_arm_scores(spark, data_dir), N_PAST_ARMS), policy.BY_ARM
    )


def assign_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal treatment (or control) and its decision margin for each row."""
    assignments_df = policy.assign_treatment(_load_arm_scores(spark, data_dir))
    return assignments_df.select(
        "model", "row_id", "best_effect", "optimal_treatment", "confidence"
    )


def assignment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers that each model assigns to each treatment."""
    return policy.assignment_shares(_load_arm_scores(spark, data_dir), N_PAST_ARMS)


def policy_value_ipw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's inverse probability weighted policy value, from group shares and stored propensities."""
    scores_df = _load_arm_scores(spark, data_dir)
    share_weighted_df, propensity_weighted_df = (
        derive(
            policy.weighted_policy_value(scores_df, N_PAST_ARMS, propensity_col),
            weighting=text(weighting),
        )
        for weighting, propensity_col in {
            "group_share": None,
            "propensity": "propensities",
        }.items()
    )
    return share_weighted_df.union(propensity_weighted_df).select(
        "model", "weighting", "n_rows", "n_matched", "control_rate", "policy_value"
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "past_scores")


def _load_scores_with_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    benchmark_df = table(spark, data_dir, "past_units").select("row_id", "hist_score")
    joined_df = _load_scores(spark, data_dir).join(benchmark_df, "row_id", "left")
    return derive(joined_df, hist_score=benchmark_score("hist_score"))


def _load_arm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "past_arm_scores")


def _compute_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.unpivot_metrics(
        metrics.uplift_metrics(_load_scores(spark, data_dir))
    )
