"""Helpers for safely building Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, hex-encoded to avoid escape processing and variable substitution."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double(value: float | None) -> str:
    """Build a double literal. Spark would parse a bare ``0.1`` as a decimal."""
    if value is None or math.isnan(value):
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliased by keyword name."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns listed before it."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator column that explodes each input row into one row per record of named expressions."""
    structs = (
        ", ".join(f"{value} AS {quoted(name)}" for name, value in record.items())
        for record in records
    )
    return expr(f"inline({array(f'struct({fields})' for fields in structs)})")


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a window's ``OVER`` clause. ``order_by`` takes SQL expressions."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))}" if partition_by else ""
    )
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def cumulative_over(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build an ``OVER`` clause whose frame runs from the start of the partition to the current row."""
    return over(
        partition_by, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )


def count_below(
    sorted_array: str, value: str, max_length: int, *, inclusive: bool = False
) -> str:
    """Count elements ``< value`` (``<=`` if inclusive) in an ascending array. Long arrays use binary search."""
    predicate = f"{'<=' if inclusive else '<'} {value}"
    if max_length <= 16:
        return (
            "("
            + " + ".join(
                f"IF(get({sorted_array}, {i}) {predicate}, 1, 0)"
                for i in range(max_length)
            )
            + ")"
        )
    steps = array(str(1 << bit) for bit in reversed(range(max_length.bit_length())))
    should_advance = f"get({sorted_array}, _found + _step - 1) {predicate}"
    return f"aggregate({steps}, 0, (_found, _step) -> IF({should_advance}, _found + _step, _found))"
