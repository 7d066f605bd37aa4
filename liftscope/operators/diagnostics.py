"""Diagnostics and cleaning for predicted treatment effects. No labels are required."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftscope.functions.sql import explode_records, derive, aliased_columns
from liftscope.functions.statistics import capped_count_distinct
from liftscope.functions.values import finite_or, is_finite
from liftscope.operators.curves import BY_MODEL
from liftscope.operators.quantiles import exact_quantiles
from liftscope.runtime import join_summary, hold

# Quantiles used to replace infinite scores, and those used as a distribution's lower and upper bounds.
REPAIR_QUANTILES = {"_low": 0.01, "_high": 0.99}
TAIL_QUANTILES = {"_low": 0.005, "_high": 0.995}

# Minimum number of distinct scores needed to rank a large experiment.
LOW_CARDINALITY_THRESHOLD = 20
_STATUS_INPUTS = {
    "n_scores": "count(value)",
    "n_nonzero": "count_if(value != 0)",
    "min_score": "min(value)",
    "max_score": "max(value)",
    "mean_score": "avg(value)",
}


def effect_diagnostics(
    scores: DataFrame,
    group: Sequence[str] = BY_MODEL,
    folds: int = 5,
    at_most: int | None = None,
) -> DataFrame:
    """Summarise each group's finite scores and flag groups whose scores are unsuitable for ranking.

    The ``collapsed`` status detects models that predict a constant, which yields one value per fold.
    """
    values_df = scores.select(
        *group, "row_id", *aliased_columns(value=finite_or("score"))
    )
    medians_df = exact_quantiles(
        values_df, group, "value", {"median_score": 0.5}, at_most=at_most
    )
    stats_df = values_df.groupBy(*group).agg(
        *aliased_columns(
            **_STATUS_INPUTS,
            n_unusable="count_if(value IS NULL)",
            std_score="stddev_samp(value)",
            n_unique="count(DISTINCT value)",
        )
    )
    return stats_df.join(medians_df, list(group)).select(
        *group,
        "n_scores",
        "n_unusable",
        "min_score",
        "median_score",
        "max_score",
        "mean_score",
        "std_score",
        "n_unique",
        "n_nonzero",
        *aliased_columns(status=_status_sql(folds)),
    )


def effect_status(
    scores: DataFrame, group: Sequence[str] = BY_MODEL, folds: int = 5
) -> DataFrame:
    """Compute only the ``status`` of :func:`effect_diagnostics`, in one aggregation that shuffles no score rows."""
    values_df = scores.select(*group, *aliased_columns(value="score + 0")).filter(
        is_finite("value")
    )
    stats_df = values_df.groupBy(*group).agg(
        *aliased_columns(
            **_STATUS_INPUTS,
            n_unique=capped_count_distinct(
                "value", max(LOW_CARDINALITY_THRESHOLD, folds + 2)
            ),
        )
    )
    return stats_df.select(*group, *aliased_columns(status=_status_sql(folds)))


def _status_sql(folds: int) -> str:
    return f"""CASE WHEN n_nonzero = 0 THEN 'all_zero'
                    WHEN n_unique <= {folds + 1} AND max_score - min_score < 0.1D * abs(mean_score) THEN 'collapsed'
                    WHEN n_unique < {LOW_CARDINALITY_THRESHOLD} AND n_scores > 1000 THEN 'coarse'
                    ELSE 'fine' END"""


def effect_histogram(
    scores: DataFrame,
    group: Sequence[str] = BY_MODEL,
    bins: int = 79,
    at_most: int | None = None,
) -> DataFrame:
    """Count ``score`` and ``train_score`` values in shared equal-width bins.

    A much wider in-sample distribution indicates overfitting.
    """
    score_records = explode_records(
        [
            {"in_sample": "false", "value": "score"},
            {"in_sample": "true", "value": "train_score"},
        ]
    )
    pooled_df = scores.select(*group, "row_id", score_records).filter(
        is_finite("value")
    )
    bounds_df = hold(
        exact_quantiles(pooled_df, group, "value", TAIL_QUANTILES, at_most=at_most)
    )
    bin_no = f"IF(_low = _high, 0, least({bins - 1}, CAST(floor((value - _low) / (_high - _low) * {bins}) AS INT)))"
    counts_df = (
        join_summary(pooled_df, bounds_df, group)
        .filter("value BETWEEN _low AND _high")
        .groupBy(*group, *aliased_columns(bin_no=bin_no))
        .agg(
            *aliased_columns(
                n_out_of_fold="count_if(NOT in_sample)",
                n_in_sample="count_if(in_sample)",
            )
        )
    )
    all_bins_df = bounds_df.selectExpr(
        "*", f"explode(sequence(0, IF(_low = _high, 0, {bins - 1}))) AS bin_no"
    )
    return all_bins_df.join(counts_df, [*group, "bin_no"], "left").selectExpr(
        *group,
        "bin_no",
        f"_low + bin_no * (_high - _low) / {bins} AS bin_start",
        f"_low + (bin_no + 1) * (_high - _low) / {bins} AS bin_end",
        "coalesce(n_out_of_fold, 0) AS n_out_of_fold",
        "coalesce(n_in_sample, 0) AS n_in_sample",
    )


def repair_scores(
    scores: DataFrame,
    group: Sequence[str] = BY_MODEL,
    output: str = "score",
    at_most: int | None = None,
) -> DataFrame:
    """Replace null and NaN scores with 0, and infinite scores with the group's ``REPAIR_QUANTILES``."""
    bounds_df = exact_quantiles(
        scores, group, finite_or("score"), REPAIR_QUANTILES, at_most=at_most
    )
    replacement_expr = "CASE WHEN isnan(score) THEN 0D WHEN score > 0 THEN _high WHEN score < 0 THEN _low END"
    repaired_score = finite_or("score", f"coalesce({replacement_expr}, 0D)")
    return derive(
        join_summary(scores, bounds_df, group, "left"), **{output: repaired_score}
    ).drop(*REPAIR_QUANTILES)


def winsorise_scores(
    scores: DataFrame,
    group: Sequence[str] = BY_MODEL,
    output: str = "score",
    at_most: int | None = None,
) -> DataFrame:
    """Set non-finite scores to 0, then clip all scores to the group's ``TAIL_QUANTILES``."""
    finite_score = finite_or("score", "0D")
    bounds_df = exact_quantiles(
        scores, group, finite_score, TAIL_QUANTILES, at_most=at_most
    )
    clipped_score = f"least(greatest({finite_score}, _low), _high)"
    return derive(
        join_summary(scores, bounds_df, group), **{output: clipped_score}
    ).drop(*TAIL_QUANTILES)
