"""Evaluation curves for a treatment/control experiment ranked by model score.

Every operator takes scored rows ``(group..., row_id, t, y, score)`` and handles all groups, such as
models and arms, in one job. Rows without valid labels are excluded. Rows are ranked by score
descending, with null and NaN together last and ties broken by ``row_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from liftscope.functions.labels import has_labels
from liftscope.functions.sql import explode_records, derive, aliased_columns
from liftscope.operators.ordering import expand_ranges, running_totals
from liftscope.operators.quantiles import exact_quantiles
from liftscope.runtime import join_summary, hold, get_max_count, materialize

BY_MODEL = ("model",)
SCORE_ORDER = ("_negated",)
RANK_ORDER = (*SCORE_ORDER, "row_id")
CURVE_SUMS = {
    "rank_no": "1L",
    "n_treated": "t",
    "y_treated": "t * y",
    "y_control": "(1 - t) * y",
}


def prepare_for_ranking(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Filter to rows with valid labels and add the ``RANK_ORDER`` sort keys. Nulls become NaN, which Spark sorts last."""
    columns = aliased_columns(
        t="CAST(t AS INT)",
        y="CAST(y AS INT)",
        _negated="coalesce(0D - score, CAST('NaN' AS DOUBLE))",
    )
    return scores.filter(has_labels()).select(*group, "row_id", *columns)


def cumulative_uplift(
    rank_no: str, n_treated: str, y_treated: str, y_control: str
) -> str:
    """Build SQL for the treated minus control rate in the top ``rank_no`` rows, scaled by their share of the group."""
    rate_diff = f"{y_treated} / greatest({n_treated}, 1) - {y_control} / greatest({rank_no} - {n_treated}, 1)"
    return f"(({rate_diff}) * {rank_no} / rank_no_total)"


def uplift_curve(
    scores: DataFrame, group: Sequence[str] = BY_MODEL, *, points: int | None = None
) -> DataFrame:
    """Compute cumulative group sizes, responders and uplift at every rank, or at evenly spaced ``points`` for plotting."""
    ranked_df = running_totals(
        prepare_for_ranking(scores, group), group, RANK_ORDER, CURVE_SUMS
    )
    if points:
        ranked_df = ranked_df.filter(
            f"rank_no * {points} DIV rank_no_total > (rank_no - 1) * {points} DIV rank_no_total"
        )
    return ranked_df.selectExpr(
        *group,
        "rank_no",
        "row_id",
        "rank_no / rank_no_total AS fraction",
        "n_treated",
        "rank_no - n_treated AS n_control",
        "y_treated",
        "y_control",
        f"{cumulative_uplift(*CURVE_SUMS)} AS uplift",
    )


def uplift_by_percentile(
    scores: DataFrame, group: Sequence[str] = BY_MODEL, bins: int = 10
) -> DataFrame:
    """Compute the observed uplift in equal-sized rank bins, including empty bins."""
    ranked_df = running_totals(
        prepare_for_ranking(scores, group), group, RANK_ORDER, {"rank_no": "1L"}
    )
    # A bin's first row also emits placeholders for the empty bins before it; their labels are not counted.
    row_bin = f"(rank_no * {bins} - 1) DIV rank_no_total + 1"
    start_bin = f"(rank_no - 1) * {bins} DIV rank_no_total + 1"
    binned_df = ranked_df.selectExpr(
        *group,
        "t",
        "y",
        f"{row_bin} AS own",
        f"explode(sequence({start_bin}, {row_bin})) AS bin_no",
    )
    rates_df = binned_df.groupBy(
        *group, *aliased_columns(bin_no="CAST(bin_no AS INT)")
    ).agg(
        *aliased_columns(
            n_treated="count_if(bin_no = own AND t = 1)",
            n_control="count_if(bin_no = own AND t = 0)",
            treated_rate="avg(IF(bin_no = own AND t = 1, y, NULL))",
            control_rate="avg(IF(bin_no = own AND t = 0, y, NULL))",
        )
    )
    return derive(rates_df, uplift="coalesce(treated_rate - control_rate, 0D)")


def treatment_balance_curve(
    scores: DataFrame, group: Sequence[str] = BY_MODEL, window_share: float = 0.1
) -> DataFrame:
    """Compute the treated share in every full sliding window over the ranking.

    A window holds a fixed share of all rows, far too many for a window frame. Its count is the
    difference of two running sums, so each rank contributes to the window it ends and the one it starts.
    """
    if not 0 < window_share <= 1:
        raise ValueError(f"window_share must lie in (0, 1], not {window_share}")
    share = Fraction(str(window_share))
    ranked_df = running_totals(
        prepare_for_ranking(scores, group),
        group,
        RANK_ORDER,
        {"rank_no": "1L", "n_treated": "t"},
    )
    window_sizes_df = derive(
        ranked_df,
        window_rows=f"greatest(1, rank_no_total * {share.numerator} DIV {share.denominator})",
    )
    constant_columns = ["window_rows", "rank_no_total", "n_treated_total"]
    window_boundaries = explode_records(
        [
            {"window_no": "rank_no - window_rows", "treated": "n_treated"},
            {"window_no": "rank_no - 1", "treated": "t - n_treated"},
        ]
    )
    return (
        window_sizes_df.select(*group, *constant_columns, window_boundaries)
        .filter("window_no BETWEEN 0 AND rank_no_total - window_rows")
        .groupBy(*group, "window_no", *constant_columns)
        .agg(*aliased_columns(treated="sum(treated)"))
        .selectExpr(
            *group,
            "window_no",
            "window_rows",
            "window_no / rank_no_total AS fraction",
            "treated / window_rows AS treated_share",
            "n_treated_total / rank_no_total AS overall_share",
        )
    )


def qini_curve(
    scores: DataFrame, group: Sequence[str] = BY_MODEL, *, relative: bool = False
) -> DataFrame:
    """Compute incremental responders by number targeted, along with the random targeting baseline.

    Tied scores form one linear segment. ``relative`` adds both axes as shares of the maximum number
    targeted and of the random baseline's peak.
    """
    points = _qini_points(_qini_segments(scores, group))
    columns = {
        "qini": _snap_to_zero("qini"),
        "random_line": _snap_to_zero("n_targeted / n * final_height"),
    }
    if relative:
        peak = _random_baseline_peak("final_height", "n")
        columns |= {
            "targeted_share": "try_divide(n_targeted, n - 1)",
            "qini_share": f"try_divide(qini, {peak})",
            "random_share": f"try_divide(n_targeted / n * final_height, {peak})",
        }
    return points.select(*group, "n_targeted", *aliased_columns(**columns))


def qini_gain(
    scores: DataFrame, group: Sequence[str] = BY_MODEL, quantile: float = 0.5
) -> DataFrame:
    """Compute the gain of ``score`` over ``hist_score`` on the same rows, at a quantile of each Qini curve's values."""
    rankings = explode_records(
        [
            {"historical": "false", "score": "score"},
            {"historical": "true", "score": "hist_score"},
        ]
    )
    curve_keys = [*group, "historical"]
    segments_df = materialize(
        _qini_segments(scores.select(*group, "row_id", "t", "y", rankings), curve_keys)
    )
    summary_df = hold(
        segments_df.groupBy(*group).agg(
            *aliased_columns(
                n="max(n)",
                random_max=f"max({_random_baseline_peak('final_height', 'n')})",
            )
        )
    )
    quantiles_df = exact_quantiles(
        _qini_points(segments_df),
        curve_keys,
        "qini",
        {"q": quantile},
        get_max_count(summary_df, "n"),
    )
    pivoted_df = quantiles_df.groupBy(*group).agg(
        *aliased_columns(
            q_model=_snap_to_zero("max(IF(historical, NULL, q))"),
            q_historical=_snap_to_zero("max(IF(historical, q, NULL))"),
        )
    )
    return join_summary(pivoted_df, summary_df, group).selectExpr(
        *group,
        "q_model",
        "q_historical",
        "random_max",
        "round(try_divide(100 * (q_model - q_historical), random_max), 1) AS absolute_gain",
        "round(try_divide(100 * (q_model - q_historical), q_historical), 1) AS relative_gain",
    )


def _qini_segments(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return one linear segment of the Qini curve per distinct score."""

    def build_qini_sql(
        rank_no: str, n_treated: str, y_treated: str, y_control: str
    ) -> str:
        expected_responders = f"try_divide(CAST({y_control} AS DOUBLE) * {n_treated}, {rank_no} - {n_treated})"
        return f"{y_treated} - coalesce({expected_responders}, 0D)"

    return running_totals(
        prepare_for_ranking(scores, group),
        group,
        SCORE_ORDER,
        CURVE_SUMS,
        merge_ties=True,
    ).select(
        *group,
        *aliased_columns(
            n="rank_no_total",
            start="rank_no - rank_no_tied",
            stop="rank_no",
            start_height=build_qini_sql(
                *(f"({name} - {name}_tied)" for name in CURVE_SUMS)
            ),
            stop_height=build_qini_sql(*CURVE_SUMS),
            final_height=build_qini_sql(*(f"{name}_total" for name in CURVE_SUMS)),
        ),
    )


def _qini_points(segments_df: DataFrame) -> DataFrame:
    points = expand_ranges(segments_df, "start", "stop - 1", "n_targeted")
    return derive(
        points,
        qini="start_height + (stop_height - start_height) * (n_targeted - start) / (stop - start)",
    )


def _random_baseline_peak(final_height: str, n: str) -> str:
    return f"greatest(0D, {final_height} * ({n} - 1) / {n})"


def _snap_to_zero(expr: str) -> str:
    return f"IF(abs({expr}) <= 1e-9D, 0D, {expr})"
