"""Treatment assignment and policy evaluation for multi-arm experiments.

Rows are ``(model, row_id, t, y, effects)``, where ``effects`` holds one estimate per arm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftscope.functions.effects import (
    best_treatment,
    is_finite_array,
    treatment_margin,
)
from liftscope.functions.labels import has_labels
from liftscope.functions.sql import explode_records, derive, aliased_columns, over
from liftscope.operators.metrics import METRICS, unpivot_metrics, uplift_metrics

BY_ARM = ("model", "arm")
MIN_PROPENSITY = "1e-10D"


def is_usable(arms: int) -> str:
    """Return a SQL predicate for rows with valid labels and a finite effect for each arm."""
    return f"{has_labels(arms + 1)} AND {is_finite_array('effects', arms)}"


def assign_treatment(df: DataFrame) -> DataFrame:
    """Add ``best_effect``, ``optimal_treatment`` and ``confidence``; null unless all effects are finite."""
    return derive(
        derive(df, _checked=f"IF({is_finite_array('effects')}, effects, NULL)"),
        best_effect="array_max(_checked)",
        optimal_treatment=best_treatment("_checked"),
        confidence=treatment_margin("_checked"),
    ).drop("_checked")


def one_vs_control(df: DataFrame, arms: int) -> DataFrame:
    """Build one binary experiment per ``arm`` from that arm's rows (``t`` = 1) and all control rows."""
    per_arm_df = df.selectExpr(
        "*", f"explode(IF(t = 0, sequence(1, {arms}), array(CAST(t AS INT)))) AS arm"
    )
    return derive(per_arm_df, t="IF(t = 0, 0, 1)")


def arm_scores(df: DataFrame, arms: int) -> DataFrame:
    """Return the valid rows per arm, scored by that arm's effect, for computing curves grouped ``BY_ARM``."""
    return derive(
        one_vs_control(df.filter(is_usable(arms)), arms), score="get(effects, arm - 1)"
    )


def arm_metrics(df: DataFrame, arms: int, at_most: int | None = None) -> DataFrame:
    """Compute the six uplift metrics per model and arm; all are 0 for an arm with no treated or control rows."""
    metrics_df = uplift_metrics(arm_scores(df, arms), BY_ARM, at_most=at_most)
    models_df = df.filter(is_usable(arms)).select("model").distinct()
    all_arms_df = models_df.selectExpr("model", f"explode(sequence(1, {arms})) AS arm")
    return all_arms_df.join(metrics_df, list(BY_ARM), "left").fillna(
        0, ["n_rows", *METRICS]
    )


def assignment_shares(df: DataFrame, arms: int) -> DataFrame:
    """Compute the count and fraction of rows each model assigns to each treatment, where 0 is no treatment."""
    assigned_df = derive(df.filter(is_usable(arms)), assigned=best_treatment("effects"))
    treatments = range(arms + 1)
    counts_df = assigned_df.groupBy("model").agg(
        *aliased_columns(
            n_rows="count(*)",
            **{f"n_{k}": f"count_if(assigned = {k})" for k in treatments},
        )
    )
    shares = (
        {
            "treatment": str(k),
            "n_assigned": f"n_{k}",
            "assigned_share": f"n_{k} / n_rows",
        }
        for k in treatments
    )
    return counts_df.select("model", explode_records(shares))


def weighted_policy_value(
    df: DataFrame, arms: int, propensity_col: str | None = None
) -> DataFrame:
    """Estimate the gain of each model's best-treatment policy over no treatment, by inverse propensity weighting.

    ``propensity_col`` names an array of assignment probabilities, control first; rows where it is
    incomplete are excluded. If omitted, each treatment group's fraction of the rows is its propensity.
    """
    df = df.filter(is_usable(arms))
    if propensity_col:
        df = df.filter(is_finite_array(propensity_col, arms + 1))
    row_propensity = (
        f"greatest(get({propensity_col}, t), {MIN_PROPENSITY})"
        if propensity_col
        else "1D"
    )
    group_propensity = (
        "1D"
        if propensity_col
        else f"greatest(n / sum(n) {over(['model'])}, {MIN_PROPENSITY})"
    )
    group_stats_df = (
        derive(df, matched=f"t = {best_treatment('effects')}")
        .groupBy("model", "t")
        .agg(
            *aliased_columns(
                n="count(*)",
                hits="count_if(matched)",
                rate="avg(y)",
                won=f"sum(IF(matched, y / {row_propensity}, 0D))",
            )
        )
    )
    control_rate = "coalesce(max(IF(t = 0, rate, NULL)), 0D)"
    return (
        derive(group_stats_df, chance=group_propensity)
        .groupBy("model")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                n_matched="sum(hits)",
                control_rate=control_rate,
                policy_value=f"sum(won / chance) / sum(n) - {control_rate}",
            )
        )
    )


def multi_arm_summary(arm_metrics_df: DataFrame, df: DataFrame, arms: int) -> DataFrame:
    """Combine per-arm metrics, policy value and assignment shares into ``(model, metric, metric_value)`` rows.

    Metric names include ``qini_t1``, ``policy_value`` and ``assigned_share_t0``.
    """
    unpivoted_df = unpivot_metrics(arm_metrics_df, BY_ARM).selectExpr(
        "model", "metric || '_t' || arm AS metric", "metric_value"
    )
    policy_df = weighted_policy_value(df, arms).selectExpr(
        "model", "'policy_value'", "policy_value"
    )
    shares_df = assignment_shares(df, arms).selectExpr(
        "model", "'assigned_share_t' || treatment", "assigned_share"
    )
    return unpivoted_df.union(policy_df).union(shares_df)


def multi_arm_metric_names(arms: int) -> list[str]:
    """Return the :func:`multi_arm_summary` metrics that can be used to select a champion model."""
    return [
        "policy_value",
        *(f"{metric}_t{arm}" for arm in range(1, arms + 1) for metric in METRICS),
    ]
