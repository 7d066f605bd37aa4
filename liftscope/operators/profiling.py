"""Data profiling for raw extracts: column statistics and distinct-value lists computed over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from liftscope.functions.sql import (
    explode_records,
    derive,
    aliased_columns,
    over,
    quoted,
    text,
)
from liftscope.functions.statistics import capped_count_distinct
from liftscope.functions.values import (
    finite_or,
    is_floating,
    is_integer,
    is_number,
    nan_to_null,
)
from liftscope.runtime import join_summary, local_table

# A numeric column with at most this many distinct values is suggested as categorical.
MAX_CATEGORY_VALUES = 15

# Maximum number of distinct values in each kind of value list.
LIST_LENGTHS = {"sample": 20, "target": 50, "treatment": 20}

# An HLL sketch of 2^14 registers has a standard error of 0.8%; the median's rank error is at most 0.1%.
DISTINCT_SKETCH_BITS = 14
MEDIAN_ACCURACY = 1000

_SLOT_TYPES = {"word": "STRING", "whole": "BIGINT", "real": "DOUBLE"}
_IS_PRESENT_SQL = "word IS NOT NULL OR whole IS NOT NULL OR real IS NOT NULL"
_NUMERIC_VALUE_SQL = "coalesce(real, whole)"


def profile_columns(
    df: DataFrame, max_category_values: int = MAX_CATEGORY_VALUES
) -> DataFrame:
    """Compute exact statistics per column and classify it as ``cat`` or ``num``, by cardinality and by type alone."""
    counts_df = _cells(df).groupBy("position", "word", "whole", "real").count()
    total_expr = "coalesce(sum(real * count), sum(CAST(whole AS DECIMAL(19)) * count))"
    stats_df = counts_df.groupBy("position").agg(
        *aliased_columns(
            n_rows="sum(count)",
            n_given=f"sum(IF({_IS_PRESENT_SQL}, count, 0))",
            n_unique=f"count_if({_IS_PRESENT_SQL})",
            low=f"min({_NUMERIC_VALUE_SQL})",
            high=f"max({_NUMERIC_VALUE_SQL})",
            total=total_expr,
        )
    )
    return (
        _column_metadata(df)
        .join(stats_df, "position", "left")
        .fillna(0, ["n_rows", "n_unique"])
        .selectExpr(
            "column_name",
            "n_rows",
            "n_unique",
            "round(try_divide(100 * (n_rows - n_given), n_rows), 1) AS null_pct",
            f"{finite_or('low')} AS min_value",
            f"{finite_or('high')} AS max_value",
            f"round({finite_or('try_divide(total, n_given)')}, 4) AS mean_value",
            f"IF(is_number AND n_unique > {max_category_values}, 'num', 'cat') AS kind",
            "IF(is_number, 'num', 'cat') AS kind_by_type",
        )
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute missing counts plus approximate distinct counts and medians in one scan, without shuffling values."""
    column_stats = []
    for field in df.schema:
        value = _normalise_value(field)
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {DISTINCT_SKETCH_BITS})"
        median = (
            f"percentile_approx({value}, 0.5, {MEDIAN_ACCURACY})"
            if is_number(field.dataType)
            else "NULL"
        )
        column_stats.append(
            {
                "column_name": text(field.name),
                "n_rows": "count(*)",
                "n_missing": f"count(*) - count({value})",
                "n_unique": f"hll_sketch_estimate({sketch})",
                "median_value": f"CAST({median} AS DOUBLE)",
            }
        )
    return df.select(explode_records(column_stats))


def column_kinds(
    df: DataFrame, max_category_values: int = MAX_CATEGORY_VALUES
) -> DataFrame:
    """Compute only the ``kind`` from :func:`profile_columns`, without shuffling values or reading string columns."""
    kinds = []
    for field in df.schema:
        n_distinct = capped_count_distinct(
            _normalise_value(field), max_category_values + 1
        )
        is_continuous = (
            f"{n_distinct} > {max_category_values}"
            if is_number(field.dataType)
            else "any(false)"
        )
        kinds.append(
            {
                "column_name": text(field.name),
                "kind": f"IF({is_continuous}, 'num', 'cat')",
            }
        )
    return df.select(explode_records(kinds))


def value_domains(
    df: DataFrame,
    target_cols: Sequence[str],
    treatment_col: str,
    order_col: str = "row_id",
) -> DataFrame:
    """List the first distinct values of every column, plus sorted lists of the first target and treatment values."""
    first_seen_df = (
        _cells(df, first_seen=order_col)
        .filter(_IS_PRESENT_SQL)
        .groupBy("position", "word", "whole", "real")
        .agg(*aliased_columns(first_seen="min(first_seen)"))
    )
    # Spark applies this limit in each task before the shuffle, so no task receives all of a column's values.
    ranked_df = derive(
        first_seen_df, appearance=f"row_number() {over(['position'], ['first_seen'])}"
    )
    limited_df = ranked_df.filter(f"appearance <= {max(LIST_LENGTHS.values())}")
    list_cols = {
        "sample": df.columns,
        "target": target_cols,
        "treatment": [treatment_col],
    }
    column_lookup = {
        name.lower(): (position, name) for position, name in enumerate(df.columns)
    }
    list_specs_df = local_table(
        df.sparkSession,
        (
            (kind, LIST_LENGTHS[kind], *column_lookup[name.lower()])
            for kind in list_cols
            for name in list_cols[kind]
        ),
        "list_name STRING, list_length INT, position INT, column_name STRING",
    )
    list_window = over(
        ["position", "list_name"],
        ["IF(list_name = 'sample', appearance, 0)", "whole", "real", "word"],
    )
    return (
        join_summary(limited_df, list_specs_df, ["position"])
        .filter("appearance <= list_length")
        .selectExpr(
            "list_name",
            "column_name",
            f"row_number() {list_window} AS ordinal",
            "word AS text_value",
            f"{_NUMERIC_VALUE_SQL} AS number_value",
        )
    )


def _normalise_value(field: StructField) -> str:
    """Return a SQL expression for the column that maps NaN to null and negative zero to zero."""
    value = nan_to_null(quoted(field.name), field.dataType)
    return f"({value} + 0)" if is_floating(field.dataType) else value


def _cells(df: DataFrame, **passthrough_exprs: str) -> DataFrame:
    """Unpivot to one row per cell, with a separate value column per type so large integers keep their precision."""
    cells = []
    for position, field in enumerate(df.schema):
        value_col = (
            "whole"
            if is_integer(field.dataType)
            else "real" if is_number(field.dataType) else "word"
        )
        values = dict.fromkeys(_SLOT_TYPES, "NULL") | {
            value_col: _normalise_value(field)
        }
        cast_exprs = {
            name: f"CAST({value} AS {_SLOT_TYPES[name]})"
            for name, value in values.items()
        }
        cells.append({"position": str(position), **cast_exprs})
    return df.select(*aliased_columns(**passthrough_exprs), explode_records(cells))


def _column_metadata(df: DataFrame) -> DataFrame:
    columns = (
        (position, field.name, is_number(field.dataType))
        for position, field in enumerate(df.schema)
    )
    return local_table(
        df.sparkSession, columns, "position INT, column_name STRING, is_number BOOLEAN"
    )
