"""Exact order statistics without collecting a group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. Here a first scan
builds a fine-grained histogram to find the few buckets that contain the requested ranks, and a
second scan shuffles only the distinct values in those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from liftscope.functions.sql import array, derive, aliased_columns, over
from liftscope.functions.statistics import interpolate, magnitude_bucket
from liftscope.operators.ordering import (
    SLICE,
    is_small_group,
    running_totals,
    running_totals_within,
    slice_totals,
)
from liftscope.runtime import join_summary, hold, get_max_count


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    ranks: str,
    at_most: int | None = None,
) -> DataFrame:
    """Return each group's non-null count ``n`` and the values of numeric ``value_expr`` at ``ranks`` as ``picked``.

    ``ranks`` is an array expression of 1-based ranks over ``n`` and the group columns; an out-of-range
    rank gives null. Groups with only nulls are omitted. ``at_most`` is a known upper bound on group size.
    """
    values_df = df.select(*group_cols, *aliased_columns(_value=value_expr)).filter(
        "_value IS NOT NULL"
    )
    matches_df = _hits(values_df, group_cols, ranks, at_most)
    rank_map_df = matches_df.groupBy(*group_cols, "n").agg(
        *aliased_columns(
            _by_rank="map_from_entries(collect_list(struct(_hit, _value)))"
        )
    )
    return rank_map_df.select(
        *group_cols,
        "n",
        *aliased_columns(
            picked=f"transform({ranks}, _r -> try_element_at(_by_rank, bigint(_r)))"
        ),
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    probabilities: Mapping[str, float],
    at_most: int | None = None,
) -> DataFrame:
    """Compute one linearly interpolated quantile column per named probability, for each group with non-null values."""
    positions = {
        name: quantile_position(probability, "n")
        for name, probability in probabilities.items()
    }
    ranks = array(
        f"{lower_index} + {offset}"
        for lower_index, _ in positions.values()
        for offset in (1, 2)
    )
    quantiles = {
        name: interpolate(f"picked[{2 * i}]", f"picked[{2 * i + 1}]", fraction)
        for i, (name, (_, fraction)) in enumerate(positions.items())
    }
    return order_statistics(df, group_cols, value_expr, ranks, at_most).select(
        *group_cols, *aliased_columns(**quantiles)
    )


def quantile_position(probability: float, n: str) -> tuple[str, str]:
    """Return SQL for the integer and fractional parts of ``probability * (n - 1)``, avoiding floating-point error."""
    ratio = Fraction(str(probability)).limit_denominator(10**6)
    scaled = f"({ratio.numerator} * ({n} - 1))"
    return (
        f"({scaled} DIV {ratio.denominator})",
        f"({scaled} % {ratio.denominator} / {ratio.denominator})",
    )


def _hits(
    values_df: DataFrame, group_cols: Sequence[str], ranks: str, at_most: int | None
) -> DataFrame:
    """Return the ``_value`` at each requested rank ``_hit``. If all groups are small, they are sorted directly."""
    spark = values_df.sparkSession
    if group_cols and is_small_group(spark, at_most):
        ranked_df = running_totals(
            values_df, group_cols, ["_value"], {"_rank": "1L"}, at_most=at_most
        )
        group_ranks = f"first(IF(_hit = 1, {ranks}, NULL), true) {over(group_cols)}"
        renamed_df = ranked_df.withColumnsRenamed({"_rank": "_hit", "_rank_total": "n"})
        return derive(renamed_df, _wanted=group_ranks).filter(
            "array_contains(_wanted, _hit)"
        )

    bucketed_df = derive(values_df, **{SLICE: magnitude_bucket("_value")})
    histogram_df = derive(
        slice_totals(bucketed_df, group_cols, {"_rank": "1L"}), n="_rank_total"
    )
    bucket_ranks = f"filter(CAST({ranks} AS ARRAY<BIGINT>), _r -> _r > _rank_before AND _r <= _rank_before + _rank_within)"
    target_buckets_df = hold(
        derive(histogram_df, _wanted=f"array_distinct({bucket_ranks})").filter(
            "size(_wanted) > 0"
        )
    )
    if group_cols and is_small_group(
        spark, at_most := get_max_count(target_buckets_df, "n")
    ):
        return _hits(values_df, group_cols, ranks, at_most)
    candidates_df = join_summary(
        bucketed_df, target_buckets_df, [*group_cols, SLICE], "left_semi"
    )
    counts_df = candidates_df.groupBy(*group_cols, SLICE, "_value").agg(
        *aliased_columns(_copies="count(*)")
    )
    ranked_df = running_totals_within(
        counts_df, target_buckets_df, group_cols, ["_value"], {"_rank": "_copies"}
    )
    return ranked_df.selectExpr("*", "explode(_wanted) AS _hit").filter(
        "_hit > _rank - _copies AND _hit <= _rank"
    )
