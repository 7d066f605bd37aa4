"""Compare models by their metrics, given as rows of ``(model, metric, metric_value)``, and by feature importance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftscope.functions.sql import array, derive, aliased_columns, over, text
from liftscope.operators.metrics import BENCHMARK
from liftscope.runtime import hold

SURROGATE = "surrogate"

# Differences below this come from floating-point summation order and are treated as ties.
TIE_TOLERANCE = "1e-12D"

# Minimum percentage of the champion's metric value for a surrogate to be rated good or fair.
GOOD_RETENTION = 80
FAIR_RETENTION = 60


def select_champions(
    metrics: DataFrame,
    directions: Sequence[bool] = (True,),
    manual: str | None = None,
    excluded: Sequence[str] = (SURROGATE, BENCHMARK),
) -> DataFrame:
    """Select the champion model for each metric and ``higher_is_better`` direction.

    Ties are broken by model name: last in sort order if higher is better, otherwise first. A ``manual``
    champion overrides the selection, but must be one of the candidates.
    """
    candidates_df = metrics.filter(~metrics["model"].isin(*excluded))
    if manual is not None:
        candidates_df = hold(candidates_df)
        if candidates_df.filter(f"model = {text(manual)}").isEmpty():
            raise ValueError(
                f"The manual champion {manual!r} is not among the candidates."
            )
    group_cols = ["metric", "higher_is_better"]
    exploded_df = candidates_df.selectExpr(
        "*", f"explode({array(map(str, directions))}) AS higher_is_better"
    )
    signed_value = "IF(higher_is_better, metric_value, -metric_value)"
    is_best = (
        f"{signed_value} >= max({signed_value}) {over(group_cols)} - {TIE_TOLERANCE}"
    )
    is_selected = is_best if manual is None else f"model = {text(manual)}"
    return (
        derive(
            exploded_df, entry=f"IF({is_selected}, struct(model, metric_value), NULL)"
        )
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                winner="IF(higher_is_better, max(entry), min(entry))",
                n_candidates="CAST(count(*) AS INT)",
            )
        )
        .selectExpr(
            *group_cols,
            "winner.model AS champion",
            "winner.metric_value",
            "n_candidates",
        )
    )


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank models per metric, flag those tied for best, and compute each model's margin over the next."""
    rank_window = over(["metric"], ["round(metric_value, 12) DESC", "model"])
    return metrics.selectExpr(
        "metric",
        "model",
        "metric_value",
        f"row_number() {rank_window} AS place",
        f"max(metric_value) {over(['metric'])} - metric_value < 1e-9D AS is_best",
        f"metric_value - lead(metric_value) {rank_window} AS lead_over_next",
    )


def surrogate_retention(
    metrics: DataFrame, champion: str | None = None, selection_metric: str = "qini"
) -> DataFrame:
    """Compute each surrogate metric as a percentage of the champion's; empty if either model is missing."""
    metrics = hold(metrics)
    if champion is None:
        champion_row = select_champions(
            metrics.filter(f"metric = {text(selection_metric)}")
        ).first()
        champion = champion_row.champion if champion_row else None
    champion_literal = "CAST(NULL AS STRING)" if champion is None else text(champion)
    pivoted_df = metrics.groupBy("metric").agg(
        *aliased_columns(
            champion=champion_literal,
            champion_value=f"max(IF(model = {champion_literal}, metric_value, NULL))",
            surrogate_value=f"max(IF(model = {text(SURROGATE)}, metric_value, NULL))",
        )
    )
    return derive(
        pivoted_df.dropna(),
        retention_pct="coalesce(try_divide(100 * surrogate_value, champion_value), 0D)",
        band=f"""CASE WHEN retention_pct >= {GOOD_RETENTION} THEN 'good'
                      WHEN retention_pct >= {FAIR_RETENTION} THEN 'fair' ELSE 'poor' END""",
    )


def importance_comparison(importances: DataFrame) -> DataFrame:
    """Normalise feature importances so that they are comparable across models.

    Expects ``model``, ``feature``, ``importance`` and ``importance_rank``. Adds ``importance_share``, the
    feature's fraction of its model's total (0 if the total is 0), and ``share_spread``, the feature's maximum
    minus minimum share across models. A high spread means the models disagree on that feature.
    """
    share_expr = (
        f"coalesce(try_divide(importance, sum(importance) {over(['model'])}), 0D)"
    )
    spread_expr = f"max(importance_share) {over(['feature'])} - min(importance_share) {over(['feature'])}"
    return derive(
        derive(importances, importance_share=share_expr), share_spread=spread_expr
    )
