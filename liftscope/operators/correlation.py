"""Pairwise absolute correlations between columns, computed on rows where both values are finite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, combinations_with_replacement, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftscope.functions.sql import array, double, aliased_columns, quoted
from liftscope.functions.values import finite_or, is_boolean, is_number
from liftscope.operators.array_sums import Batches, KeyedArrays, to_matrix, sum_arrays
from liftscope.operators.ordering import running_totals, estimate_num_tasks
from liftscope.runtime import (
    MAX_BROADCAST_BYTES,
    run_concurrently,
    local_table,
    materialize,
    salted_join,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# A variance below this fraction of the mean square is rounding error, so the column is treated as constant.
CONSTANT_TOLERANCE = 1e-13

RANKS_PER_BATCH = 1 << 20

# Rank correlations are computed in square tiles of TILE_COLUMNS columns per side, TILES_PER_BATCH tiles at a time.
TILE_COLUMNS = 20
TILES_PER_BATCH = 4


@dataclass(frozen=True)
class Correlations:
    """Pairwise row counts and absolute correlations, as square matrices over ``columns``.

    ``strength`` is NaN where either column is constant on the pair's rows.
    """

    columns: Sequence[str]
    n_rows: np.ndarray
    strength: np.ndarray

    def pairs_above(self, threshold: float) -> list[tuple[str, str]]:
        """Return ``(earlier, later)`` column pairs strictly above ``threshold``, ordered by later column, then earlier."""
        later, earlier = np.nonzero(np.tril(self.strength > threshold, k=-1))
        return [(self.columns[a], self.columns[b]) for a, b in zip(earlier, later)]

    def to_table(self, spark: SparkSession) -> DataFrame:
        abs_corr = np.where(np.isnan(self.strength), None, self.strength)
        records = (
            (self.columns[a], self.columns[b], int(self.n_rows[a, b]), abs_corr[a, b])
            for a, b in zip(*np.triu_indices(len(self.columns), k=1))
        )
        return local_table(
            spark,
            records,
            "feature_a STRING, feature_b STRING, n_rows BIGINT, abs_corr DOUBLE",
        )


def numeric_columns(rows: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the candidate columns that are numeric or boolean and can therefore be correlated."""
    return [
        name
        for name in candidates
        if is_number(rows.schema[name].dataType)
        or is_boolean(rows.schema[name].dataType)
    ]


def pearson(rows: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute Pearson correlations from per-task matrix products, without shuffling input rows."""
    value_exprs = _finite_values(columns)
    # Centre on the approximate median to preserve precision when a column is far from zero.
    n_rows, *medians = rows.selectExpr(
        "count(*)", *(f"percentile_approx({expr}, 0.5, 20)" for expr in value_exprs)
    ).first()
    centred_df = rows.select(
        *aliased_columns(
            x=array(
                f"{expr} - {double(median)}"
                for expr, median in zip(value_exprs, medians)
            )
        )
    )
    n_columns = len(columns)

    def accumulate_moments(batches: Batches) -> KeyedArrays:
        moments = np.zeros((4, n_columns, n_columns))
        for batch in batches:
            x = to_matrix(batch.column(0), n_columns)
            finite_mask = np.isfinite(x).astype(float)
            x = np.where(finite_mask, x, 0.0)
            moments += [
                finite_mask.T @ finite_mask,
                x.T @ finite_mask,
                (x * x).T @ finite_mask,
                x.T @ x,
            ]
        yield 0, moments

    return _from_moments(
        columns,
        sum_arrays(
            centred_df,
            accumulate_moments,
            estimate_num_tasks(rows.sparkSession, n_rows),
        ),
    )


def spearman(
    rows: DataFrame,
    columns: Sequence[str],
    key: str = "row_id",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    tile_columns: int = TILE_COLUMNS,
) -> Correlations:
    """Compute Spearman correlations, assigning ties their average rank within each pair's rows.

    A value's rank depends on the paired column, whose missing values determine which rows are included. The
    pairs are therefore split into tiles, in which a value has at most ``tile_columns`` ranks. This caps the
    width of shuffled rows regardless of table width, and only a few tiles' ranks are materialized at a time.
    """
    value_exprs = _finite_values(columns)
    n_columns = len(columns)
    n_rows, *n_finite = rows.selectExpr(
        "count(*)", *(f"count({expr})" for expr in value_exprs)
    ).first()
    tiles = list(
        combinations_with_replacement(batched(range(n_columns), tile_columns), 2)
    )

    def compute_tile_moments(
        left: tuple[int, ...], right: tuple[int, ...]
    ) -> Mapping[int, np.ndarray]:
        column_indices = list(dict.fromkeys(left + right))
        wide = rows.selectExpr(
            f"{key} AS row_key", f"{array(value_exprs[i] for i in column_indices)} AS x"
        )
        has_nulls = [n_finite[i] < n_rows for i in column_indices]
        sides = list(range(len(left))), list(
            range(len(column_indices) - len(right), len(column_indices))
        )
        return _rank_moments(wide, n_rows, sides, has_nulls, max_broadcast_bytes)

    moments = np.zeros((4, n_columns, n_columns))
    tile_moments = run_concurrently(
        rows.sparkSession,
        [partial(compute_tile_moments, *tile) for tile in tiles],
        TILES_PER_BATCH,
    )
    for (left, right), sums in zip(tiles, tile_moments):
        moments[:, *np.ix_(left, right)], moments[:, *np.ix_(right, left)] = sums.get(
            0, 0
        ), sums.get(1, 0)
    return _from_moments(columns, {0: moments})


def _rank_moments(
    wide: DataFrame,
    n_rows: int,
    sides: Sequence[list[int]],
    has_nulls: Sequence[bool],
    max_broadcast_bytes: int,
) -> Mapping[int, np.ndarray]:
    """Compute rank moments for the columns on each of a tile's two ``sides`` against those on the other.

    Each column's distinct values are sorted once, with one running count per paired column. The smallest
    rank tables are broadcast, up to ``max_broadcast_bytes`` in total, and only the rest are joined to the rows.
    """
    spark = wide.sparkSession
    n_columns = len(has_nulls)
    side_pairs = [sides, sides[::-1]]
    # Paired columns without nulls include every row, so they share one running count.
    conditions = [
        [f"x[{b}] IS NOT NULL" if has_nulls[b] else "true" for b in other_side]
        for _, other_side in side_pairs
    ]
    distinct_conditions = [
        list(dict.fromkeys(side_conditions)) for side_conditions in conditions
    ]
    counter_indices = [
        list(map(distinct.index, side_conditions))
        for distinct, side_conditions in zip(distinct_conditions, conditions)
    ]
    condition_pairs = enumerate(zip_longest(*distinct_conditions, fillvalue="false"))
    counters = {
        f"c{i}": f"BIGINT(IF(a < {len(sides[0])}, {left}, {right}))"
        for i, (left, right) in condition_pairs
    }

    exploded_df = wide.selectExpr("*", "posexplode(x) AS (a, v)")
    counts_df = running_totals(
        exploded_df.filter("v IS NOT NULL"),
        ["a"],
        ["v"],
        counters,
        merge_ties=True,
        at_most=n_rows,
    )
    centred_ranks = array(
        f"{name} - ({name}_tied + {name}_total) / 2" for name in counters
    )
    ranks_df = materialize(
        counts_df.select("a", "v", *aliased_columns(ranks=centred_ranks))
    )
    small_tables, large_columns = _collect_small_rank_tables(
        ranks_df, len(counters), max_broadcast_bytes
    )
    broadcast_tables = spark.sparkContext.broadcast(small_tables)
    if large_columns:
        large_values_df = exploded_df.filter(col("a").isin(large_columns)).drop("x")
        joined_df = salted_join(
            large_values_df, ranks_df, ["a", "v"], "left", spread_by="row_key"
        ).drop("v")
        # Shuffle ranks as one record per column, and assemble each row's array only after repartitioning.
        joined_df, wide = (
            df.repartition(estimate_num_tasks(spark, n_rows * n_columns), "row_key")
            for df in (joined_df, wide)
        )
        rank_struct = f"struct(a, coalesce(ranks, array_repeat({double(None)}, {len(counters)})) AS ranks)"
        row_ranks_df = joined_df.groupBy("row_key").agg(
            *aliased_columns(
                joined=f"flatten(sort_array(collect_list({rank_struct})).ranks)"
            )
        )
        wide = wide.join(row_ranks_df.hint("merge"), "row_key")

    def lookup_ranks(batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return one rank array per side, with shape ``(rows, columns, paired columns)``."""
        x = to_matrix(batch["x"], n_columns)
        ranks = np.full((len(batch), n_columns, len(counters)), np.nan)
        for a, (sorted_values, rank_table) in broadcast_tables.value.items():
            finite_mask = np.isfinite(x[:, a])
            ranks[finite_mask, a] = rank_table[
                np.searchsorted(sorted_values, x[finite_mask, a])
            ]
        if large_columns:
            ranks[:, large_columns] = to_matrix(batch["joined"], -1).reshape(
                len(batch), len(large_columns), -1
            )
        return [
            ranks[:, side][:, :, indices]
            for side, indices in zip(sides, counter_indices)
        ]

    def accumulate_moments(batches: Batches) -> KeyedArrays:
        moments = [np.zeros((4, *map(len, pair))) for pair in side_pairs]
        chunk_size = max(1, RANKS_PER_BATCH // n_columns**2)
        for ranks in (
            lookup_ranks(batch[start : start + chunk_size])
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            x, y = ranks[0], ranks[1].transpose(0, 2, 1)
            both_finite = np.isfinite(x + y)
            x = np.where(both_finite, x, 0.0)
            y = np.where(both_finite, y, 0.0)
            n = both_finite.sum(axis=0)
            products = (x * y).sum(axis=0)
            moments[0] += [n, x.sum(axis=0), (x * x).sum(axis=0), products]
            moments[1] += [n.T, y.sum(axis=0).T, (y * y).sum(axis=0).T, products.T]
        return enumerate(moments)

    return sum_arrays(
        wide.drop("row_key"),
        accumulate_moments,
        estimate_num_tasks(spark, n_rows * n_columns),
        n_keys=2,
    )


def _collect_small_rank_tables(
    ranks_df: DataFrame, n_counters: int, max_bytes: int
) -> tuple[dict[int, tuple], list[int]]:
    """Collect the smallest rank tables that together fit within ``max_bytes``.

    Return their sorted values and ranks keyed by column index, and the indices of the remaining columns.
    """
    sizes = sorted(ranks_df.groupBy("a").count().collect(), key=lambda row: row[::-1])
    cumulative_bytes = accumulate(
        8 * (n_counters + 1) * n_values for _, n_values in sizes
    )
    large_columns = sorted(
        a
        for (a, _), total_bytes in zip(sizes, cumulative_bytes)
        if total_bytes > max_bytes
    )
    arrow_table = ranks_df.filter(~col("a").isin(large_columns)).toArrow().sort_by("v")
    small_tables = {}
    for a in {a for a, _ in sizes} - set(large_columns):
        rank_table = arrow_table.filter(pc.field("a") == a)
        small_tables[a] = rank_table["v"].to_numpy(), to_matrix(
            rank_table["ranks"].combine_chunks(), n_counters
        )
    return small_tables, large_columns


def _finite_values(columns: Sequence[str]) -> list[str]:
    return [finite_or(f"CAST({quoted(name)} AS DOUBLE)") for name in columns]


def _from_moments(
    columns: Sequence[str], moments: dict[int, np.ndarray]
) -> Correlations:
    """Compute correlations from moments, where entry ``[a, b]`` covers column ``a`` on rows where ``b`` is also finite."""
    n, sums, squares, products = moments.get(
        0, np.zeros((4, len(columns), len(columns)))
    )
    with np.errstate(all="ignore"):
        centred_squares = squares - sums**2 / n
        norms = np.sqrt(
            np.where(
                centred_squares > CONSTANT_TOLERANCE * squares, centred_squares, np.nan
            )
        )
        abs_corr = np.abs(products - sums * sums.T / n) / (norms * norms.T)
    return Correlations(list(columns), n, np.minimum(abs_corr, 1.0))
