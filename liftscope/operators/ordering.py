"""Exact ranks and running sums over groups that are too large for one task.

A window partitioned by model would sort each model's rows in a single task. Instead, rows are
range-partitioned into slices at sampled split points. Per-slice totals are aggregated map-side and
used as offsets, and the window runs within each slice. Rows are shuffled once, regardless of skew.

Split points are embedded as literals, so a retried task assigns every row to the same slice. They
affect only load balancing, never the result. The input is read several times and must be
deterministic; group keys must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, get, lit
from pyspark.sql.types import ArrayType

from liftscope.functions.sql import (
    derive,
    aliased_columns,
    over,
    quoted,
    cumulative_over,
)
from liftscope.runtime import (
    broadcast_if_small,
    hold,
    get_max_count,
    materialize,
    get_task_slots,
)

SLICE = "_slice"

# Groups of up to this many rows are sorted in a single task, which is faster than slicing them.
WHOLE_GROUP_SETTING = "spark.liftscope.maxWholeGroupRows"
DEFAULT_WHOLE_GROUP_ROWS = 150_000

ROWS_PER_TASK = 2_000_000
MAX_SLICES = 1 << 16
MAX_SAMPLED_KEYS = 1 << 20
SAMPLED_KEYS_PER_SLICE = 100

Sums = Mapping[str, str]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Sums,
    *,
    merge_ties: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    """Add each running sum by ascending ``order_cols`` as ``<name>``, and its group total as ``<name>_total``.

    Summing ``1`` gives ranks. ``order_cols`` should end in a unique key, so that a hot key spreads over
    several slices. Alternatively, ``merge_ties`` aggregates rows with equal sort keys into one row,
    with their sum as ``<name>_tied``. ``at_most`` is a known upper bound on group size, which can
    avoid a count.
    """
    spark = df.sparkSession
    if not (group_cols and is_small_group(spark, at_most)):
        counts_df = df.groupBy(*group_cols).count()
        at_most, n_rows = counts_df.selectExpr(
            "coalesce(max(count), 0)", "sum(count)"
        ).first()
        if n_rows and not (group_cols and is_small_group(spark, at_most)):
            depth = (
                min(estimate_num_tasks(spark, n_rows), MAX_SLICES) - 1
            ).bit_length()
            sliced_df = assign_range_slices(
                df, [*group_cols, *order_cols], depth, n_rows
            )
            offsets_df = hold(slice_totals(sliced_df, group_cols, sums))
            slice_sums_df = _with_window_sums(
                sliced_df,
                [*group_cols, SLICE],
                order_cols,
                sums,
                merge_ties,
                slices=1 << depth,
            )
            return _add_slice_offsets(slice_sums_df, offsets_df, group_cols, sums)
    return _with_window_sums(df, group_cols, order_cols, sums, merge_ties)


def slice_totals(
    sliced_df: DataFrame, group_cols: Sequence[str], sums: Sums
) -> DataFrame:
    """Compute each slice's sum (``<name>_within``), offset (``<name>_before``) and group total (``<name>_total``)."""
    agg_cols = aliased_columns(
        **{f"{name}_within": f"sum({expression})" for name, expression in sums.items()}
    )
    return derive(
        sliced_df.groupBy(*group_cols, SLICE).agg(*agg_cols),
        **{
            f"{name}_before": f"sum({name}_within) {cumulative_over(group_cols, [SLICE])} - {name}_within"
            for name in sums
        },
        **{f"{name}_total": f"sum({name}_within) {over(group_cols)}" for name in sums},
    )


def running_totals_within(
    df: DataFrame,
    totals_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Sums,
) -> DataFrame:
    """Compute :func:`running_totals` for a subset of slices, which may be of any size.

    ``totals_df`` is the matching subset of :func:`slice_totals`, materialized with ``hold``.
    Its first sum must be a row count.
    """
    at_most = get_max_count(totals_df, f"{next(iter(sums))}_within")
    slices_df = df.withColumnRenamed(SLICE, "_part")
    if not is_small_group(df.sparkSession, at_most):
        slices_df = materialize(slices_df)
    slice_sums_df = running_totals(
        slices_df, [*group_cols, "_part"], order_cols, sums, at_most=at_most
    )
    return _add_slice_offsets(
        slice_sums_df.withColumnRenamed("_part", SLICE), totals_df, group_cols, sums
    )


def assign_range_slices(
    df: DataFrame, key_cols: Sequence[str], depth: int, n_rows: int
) -> DataFrame:
    """Add ``_slice``, which splits the rows by ascending ``key_cols`` into ``2 ** depth`` roughly equal ranges."""
    key_expr = (
        "struct("
        + ", ".join(
            f"{quoted(name)} AS k{position}" for position, name in enumerate(key_cols)
        )
        + ")"
    )
    keyed_df = derive(df, _key=key_expr, **{SLICE: "0"})
    split_points_type = ArrayType(keyed_df.schema["_key"].dataType)
    # Unroll the binary search into one projection per level so it stays within Spark's codegen.
    for split_points_json in _split_points_by_level(keyed_df, depth, n_rows):
        split_point = get(from_json(lit(split_points_json), split_points_type), SLICE)
        keyed_df = derive(
            keyed_df.withColumn("_cut", split_point),
            **{SLICE: f"2 * {SLICE} + IF(_cut < _key, 1, 0)"},
        )
    return keyed_df.drop("_key", "_cut")


def expand_ranges(
    df: DataFrame, start: str, end: str, output_col: str, run_length: int = 50_000
) -> DataFrame:
    """Explode each non-empty range ``[start, end]`` into one row per integer, splitting long ranges across tasks."""
    chunks_df = df.selectExpr(
        "*", f"explode(sequence({start}, {end}, {run_length}L)) AS _run"
    )
    explode_expr = f"explode(sequence(_run, least(_run + {run_length - 1}, {end}))) AS {output_col}"
    return (
        chunks_df.repartition(get_task_slots(df.sparkSession))
        .selectExpr("*", explode_expr)
        .drop("_run")
    )


def is_small_group(spark: SparkSession, n_rows: int | None) -> bool:
    """Return whether a group is known to be small enough to be sorted in one task."""
    return n_rows is not None and n_rows <= int(
        spark.conf.get(WHOLE_GROUP_SETTING, str(DEFAULT_WHOLE_GROUP_ROWS))
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every task slot and bounds the number of rows per task."""
    return max(2, get_task_slots(spark), math.ceil(n_rows / ROWS_PER_TASK))


def _with_window_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Sums,
    merge_ties: bool,
    slices: int = 0,
) -> DataFrame:
    if merge_ties:
        df = df.groupBy(*key_cols, *order_cols).agg(
            *aliased_columns(**{f"{name}_tied": f"sum({sums[name]})" for name in sums})
        )
        sums = {name: f"{name}_tied" for name in sums}
    if slices:
        df = df.repartitionById(slices, SLICE)
    order_exprs = [quoted(column) for column in order_cols]
    full_window = over(
        key_cols,
        order_exprs,
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    return derive(
        df,
        **{
            name: f"sum({expression}) {cumulative_over(key_cols, order_exprs)}"
            for name, expression in sums.items()
        },
        **{
            f"{name}_total": f"sum({expression}) {full_window}"
            for name, expression in sums.items()
        },
    )


def _add_slice_offsets(
    df: DataFrame, offsets_df: DataFrame, group_cols: Sequence[str], sums: Sums
) -> DataFrame:
    """Convert per-slice running sums to per-group running sums by adding each slice's offset."""
    running_df = df.drop(*(f"{name}_total" for name in sums))
    joined_df = running_df.join(
        broadcast_if_small(offsets_df), [*group_cols, SLICE], "left"
    )
    adjusted_df = derive(
        joined_df, **{name: f"{name} + {name}_before" for name in sums}
    )
    return adjusted_df.drop(
        SLICE, *(f"{name}_{suffix}" for name in sums for suffix in ("within", "before"))
    )


def _split_points_by_level(
    keyed_df: DataFrame, depth: int, n_rows: int
) -> Sequence[str]:
    """Return one JSON array of sampled split points per search level: the median, then Q1 and Q3, and so on."""
    sample_size = min(MAX_SAMPLED_KEYS, SAMPLED_KEYS_PER_SLICE << depth)
    sample_df = keyed_df.select("_key").sample(min(1.0, sample_size / n_rows), seed=0)
    sorted_keys_df = sample_df.selectExpr("sort_array(collect_list(_key)) AS keys")
    return sorted_keys_df.selectExpr(
        *(
            f"to_json(transform(sequence(1L, {n_slices}L, 2L), i -> get(keys, CAST(i * size(keys) DIV {n_slices} AS INT))))"
            for n_slices in (2 << level for level in range(depth))
        )
    ).first()
