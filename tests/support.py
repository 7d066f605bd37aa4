"""Helpers for running queries and comparing tables."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

SYNTHETIC_FEATURES = ("price", "wealth", "noise", "year", "region")


def parametrize_queries(*queries: Callable) -> pytest.MarkDecorator:
    """Parametrize a test to run on the result of each query."""
    return pytest.mark.parametrize("query", queries)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
        if previous_value is not None:
            spark.conf.set(key, previous_value)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def load_mailing_rows(scale: str) -> pd.DataFrame:
    """Load the mailing experiment's study features and binary labels, indexed by ``row_id``."""
    features = pd.read_parquet(f"{data_dir(scale)}/study_features.parquet")
    labels = pd.read_parquet(f"{data_dir(scale)}/mailing_labels.parquet")
    return (
        features.merge(labels).query("t in (0, 1) and y in (0, 1)").set_index("row_id")
    )


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and float rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatched_cols = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ: {actual_row} != {expected_row}"


def values(df: DataFrame, *columns: str, by: str = "row_id") -> list:
    """Collect one column as a list of values, or several as a list of tuples, sorted by the ``by`` columns."""
    rows = [
        tuple(row) for row in df.orderBy(*by.split(", ")).select(*columns).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for name, value in row.items() if name not in float_cols
        ]
        return exact_values, [
            "" if row[name] is None else f"{row[name] + 0:.6e}" for name in float_cols
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected
