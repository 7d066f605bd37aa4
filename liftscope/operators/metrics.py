"""The six uplift metrics used to compare scores, computed exactly or within a given tolerance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftscope.functions.labels import benchmark_score, has_labels
from liftscope.functions.sql import (
    explode_records,
    derive,
    double,
    aliased_columns,
    over,
    text,
)
from liftscope.functions.statistics import magnitude_bucket
from liftscope.operators.curves import (
    BY_MODEL,
    CURVE_SUMS,
    RANK_ORDER,
    cumulative_uplift,
    prepare_for_ranking,
)
from liftscope.operators.ordering import (
    SLICE,
    running_totals,
    running_totals_within,
    slice_totals,
)
from liftscope.runtime import join_summary, hold

BENCHMARK = "historical_score"
UPLIFT_SHARES = {"uplift_at_10pct": 0.1, "uplift_at_20pct": 0.2, "uplift_at_50pct": 0.5}
METRICS = ("qini", "auuc", *UPLIFT_SHARES, "policy_value")

# Ranks at which the metrics evaluate the curve.
_CURVE_CHECKPOINTS = {
    "first_uplift": "1",
    "last_uplift": "rank_no_total",
    **{
        name: f"ceil({double(share)} * rank_no_total)"
        for name, share in UPLIFT_SHARES.items()
    },
}


def uplift_metrics(
    scores: DataFrame,
    group: Sequence[str] = BY_MODEL,
    *,
    threshold: float = 0.0,
    at_most: int | None = None,
) -> DataFrame:
    """Return one row per group with ``n_rows`` and the six ``METRICS``.

    ``auuc`` is the trapezoidal area under the uplift curve and ``qini`` is the area above the random
    baseline. ``uplift_at_*`` evaluate the curve at a share of the rows. ``policy_value`` is the treated
    minus control rate among rows scoring at least ``threshold``, or 0 if either arm has no such rows.
    """
    curve_df = running_totals(
        prepare_for_ranking(scores, group),
        group,
        RANK_ORDER,
        CURVE_SUMS,
        at_most=at_most,
    )
    return _finish(_row_terms(curve_df, group, threshold), group)


def approximate_uplift_metrics(
    scores: DataFrame,
    group: Sequence[str] = BY_MODEL,
    *,
    threshold: float = 0.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Approximate :func:`uplift_metrics` with a much smaller shuffle, keeping ``qini`` and ``auuc`` within ``tolerance``.

    The ranking is split into thousands of slices that are aggregated without sorting. The totals bound
    the curve inside each slice. Where the bounds are within the tolerance, the curve is linearly
    interpolated; the remaining slices, and those containing a metric checkpoint, are sorted. The error
    bound therefore holds for any data, and the other metrics are exact.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    banded_df = derive(
        prepare_for_ranking(scores, group), _band=magnitude_bucket("_negated")
    )
    bands_df = hold(_band_extents(banded_df, group))
    n_slices = math.ceil(3 / tolerance)
    bucket_expr = f"width_bucket(IF(_tied, row_id, _negated), _low, _high, ceil({n_slices} * _band_rows / _group_rows))"
    sliced_df = derive(
        join_summary(banded_df, bands_df, [*group, "_band"]),
        **{SLICE: f"_band * {n_slices + 2} + coalesce({bucket_expr}, 0)"},
    )
    policy_sums = _policy_sums(threshold)
    totals_df = hold(
        derive(
            slice_totals(sliced_df, group, CURVE_SUMS | policy_sums),
            straight=_is_within_tolerance(tolerance),
        )
    )

    start_uplift = cumulative_uplift(*(f"{name}_before" for name in CURVE_SUMS))
    end_uplift = cumulative_uplift(
        *(f"({name}_before + {name}_within)" for name in CURVE_SUMS)
    )
    interpolated_df = totals_df.filter("straight").select(
        *group,
        *aliased_columns(
            n_rows="rank_no_within",
            area=f"(({start_uplift} + {end_uplift}) * rank_no_within + {end_uplift} - {start_uplift}) / 2",
            **dict.fromkeys(_CURVE_CHECKPOINTS, "0D"),
            **{name: f"{name}_within" for name in policy_sums},
        ),
    )
    exact_slices_df = hold(totals_df.filter("NOT straight"))
    exact_rows_df = join_summary(
        sliced_df.select(*banded_df.columns, SLICE),
        exact_slices_df,
        [*group, SLICE],
        "left_semi",
    )
    ranked_df = running_totals_within(
        exact_rows_df, exact_slices_df, group, RANK_ORDER, CURVE_SUMS
    )
    return _finish(
        interpolated_df.unionByName(_row_terms(ranked_df, group, threshold)), group
    )


def uplift_at(
    curve_df: DataFrame, share: float, group: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return each curve's uplift at the first rank that covers ``share`` of its rows, or 0 if no rows are targeted."""
    is_target_rank = (
        f"rank_no = ceil({double(min(share, 1.0))} * round(rank_no / fraction))"
    )
    return curve_df.groupBy(*group).agg(
        *aliased_columns(uplift=f"sum(IF({is_target_rank}, uplift, 0D))")
    )


def benchmark_rows(
    labelled_df: DataFrame, name: str = BENCHMARK, higher_is_better: bool = True
) -> DataFrame:
    """Convert ``hist_score`` to the scored-row schema so it can be evaluated as an additional model."""
    score = benchmark_score("hist_score", higher_is_better)
    return labelled_df.select(
        *aliased_columns(model=text(name)),
        "row_id",
        "t",
        "y",
        *aliased_columns(score=score),
    )


def count_excluded_rows(
    df: DataFrame, group: Sequence[str] = BY_MODEL, usable: str = has_labels()
) -> DataFrame:
    """Count each group's total rows and those excluded from evaluation by the ``usable`` predicate."""
    return df.groupBy(*group).agg(
        *aliased_columns(n_rows="count(*)", n_left_out=f"count(*) - count_if({usable})")
    )


def unpivot_metrics(metrics: DataFrame, group: Sequence[str] = BY_MODEL) -> DataFrame:
    """Unpivot the six metrics into rows of ``metric`` and ``metric_value``."""
    return metrics.select(
        *group,
        explode_records(
            {"metric": text(name), "metric_value": name} for name in METRICS
        ),
    )


def _policy_sums(threshold: float) -> dict[str, str]:
    is_targeted = f"_negated <= {double(-threshold)}"
    sum_exprs = {
        "treated": "t",
        "control": "1 - t",
        "treated_y": "t * y",
        "control_y": "(1 - t) * y",
    }
    return {
        f"targeted_{name}": f"IF({is_targeted}, {expr}, 0L)"
        for name, expr in sum_exprs.items()
    }


def _row_terms(
    curve_df: DataFrame, group: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each ranked row's contribution to the sums used to derive the metrics."""
    checkpoint_exprs = {
        name: f"IF(rank_no = {rank}, area, 0D)"
        for name, rank in _CURVE_CHECKPOINTS.items()
    }
    return derive(curve_df, area=cumulative_uplift(*CURVE_SUMS)).select(
        *group,
        "area",
        *aliased_columns(n_rows="1L", **checkpoint_exprs, **_policy_sums(threshold)),
    )


def _finish(terms_df: DataFrame, group: Sequence[str]) -> DataFrame:
    sums_df = terms_df.groupBy(*group).agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in terms_df.columns if name not in group}
        )
    )
    auuc = "(area - (first_uplift + last_uplift) / 2) / n_rows"
    rate_diff = "try_divide(targeted_treated_y, targeted_treated) - try_divide(targeted_control_y, targeted_control)"
    return sums_df.selectExpr(
        *group,
        "n_rows",
        f"{auuc} - last_uplift * (1 - 1 / pow(n_rows, 2)) / 2 AS qini",
        f"{auuc} AS auuc",
        *UPLIFT_SHARES,
        f"coalesce({rate_diff}, 0D) AS policy_value",
    )


def _band_extents(banded_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute each score band's row count and bucketing range: its scores, or its row IDs if all scores are tied."""
    all_tied = "min(_negated) = max(_negated)"
    bound_exprs = {
        f"_{bound}": f"IF({all_tied}, {agg_func}(row_id), {agg_func}(_negated))"
        for bound, agg_func in [("low", "min"), ("high", "max")]
    }
    bands_df = banded_df.groupBy(*group, "_band").agg(
        *aliased_columns(_band_rows="count(*)", _tied=all_tied, **bound_exprs)
    )
    return derive(bands_df, _group_rows=f"sum(_band_rows) {over(group)}")


def _is_within_tolerance(tolerance: float) -> str:
    """Build a SQL predicate for slices with no checkpoint where row order can move the curve by at most ``tolerance``."""

    def build_rate_bounds(
        responders: str, n_before: str, n_within: str
    ) -> tuple[str, str]:
        lower_bound = f"{responders}_before / greatest({n_before} + {n_within} - {responders}_within, 1)"
        upper_bound = f"({responders}_before + {responders}_within) / greatest({n_before} + {responders}_within, 1)"
        return lower_bound, upper_bound

    treated_bounds = build_rate_bounds(
        "y_treated", "n_treated_before", "n_treated_within"
    )
    control_bounds = build_rate_bounds(
        "y_control",
        "rank_no_before - n_treated_before",
        "rank_no_within - n_treated_within",
    )
    low = f"({treated_bounds[0]} - {control_bounds[1]})"
    high = f"({treated_bounds[1]} - {control_bounds[0]})"
    start = "rank_no_before"
    end = "(rank_no_before + rank_no_within)"
    max_error = f"(greatest({high} * {start}, {high} * {end}) - least({low} * {start}, {low} * {end})) / rank_no_total"
    has_checkpoint = " OR ".join(
        f"({rank} > {start} AND {rank} <= {end})"
        for rank in _CURVE_CHECKPOINTS.values()
    )
    return f"{max_error} <= {double(tolerance)} AND NOT ({has_checkpoint})"
