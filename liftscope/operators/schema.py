"""Schema utilities: detecting numeric string columns, downcasting, and enforcing an expected schema on new data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from liftscope.functions.sql import (
    explode_records,
    derive,
    double,
    aliased_columns,
    quoted,
    text,
)
from liftscope.functions.values import (
    try_cast,
    is_floating,
    is_integer,
    is_number,
    parse_number,
    nan_to_null,
)
from liftscope.runtime import local_table

# A string column is treated as numeric if at least this fraction of its non-null values parse as numbers.
MIN_NUMERIC_SHARE = 0.5

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
LARGEST_FLOAT = float(np.finfo(np.float32).max)


def find_field(schema: StructType, name: str) -> StructField | None:
    """Look up a field by name, ignoring case as Spark does; return ``None`` if it is absent."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def common_schema(schemas: Sequence[StructType]) -> StructType:
    """Merge schemas, keeping each column's first-seen casing and widening conflicting types to a common type."""
    fields_by_name: dict[str, list[StructField]] = {}
    for schema in schemas:
        for field in schema:
            fields_by_name.setdefault(field.name.lower(), []).append(field)

    def find_common_type(types: set[DataType]) -> DataType:
        if len(types) == 1:
            return next(iter(types))
        if all(map(is_integer, types)):
            return LongType()
        return DoubleType() if all(map(is_number, types)) else StringType()

    return StructType(
        [
            StructField(fields[0].name, find_common_type({f.dataType for f in fields}))
            for fields in fields_by_name.values()
        ]
    )


def conformed_values(actual: StructType, expected: StructType) -> dict[str, str]:
    """Map each expected column to a SQL expression that casts it from the actual schema, or to null if absent."""
    exprs = {}
    for target in expected:
        source = find_field(actual, target.name)
        null_expr = f"CAST(NULL AS {target.dataType.simpleString()})"
        exprs[target.name] = (
            try_cast(quoted(source.name), source.dataType, target.dataType)
            if source
            else null_expr
        )
    return exprs


def conform(df: DataFrame, expected: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep``, then the expected columns in order and type; missing columns and failed casts become null."""
    return df.select(
        *map(quoted, keep), *aliased_columns(**conformed_values(df.schema, expected))
    )


def conversion_checks(actual: StructType, target: StructField) -> tuple[str, str]:
    """Return two SQL predicates: the value is missing, and the value is present but fails to cast."""
    source = find_field(actual, target.name)
    if source is None:
        return "true", "false"
    is_missing = f"{nan_to_null(quoted(source.name), source.dataType)} IS NULL"
    return (
        is_missing,
        f"NOT {is_missing} AND {try_cast(quoted(source.name), source.dataType, target.dataType)} IS NULL",
    )


def schema_drift(df: DataFrame, expected: StructType) -> DataFrame:
    """Report how each column differs from the expected schema and how many of its values would fail to cast.

    Only columns with a type mismatch are scanned. Extra columns fail only the strict check.
    """
    sources = {target.name: find_field(df.schema, target.name) for target in expected}
    mismatched = [
        t
        for t in expected
        if sources[t.name] and sources[t.name].dataType != t.dataType
    ]
    failure_exprs = {
        target.name: f"count_if({conversion_checks(df.schema, target)[1]})"
        for target in mismatched
    }
    failure_counts = (
        df.select(*aliased_columns(**failure_exprs)).first().asDict()
        if failure_exprs
        else {}
    )

    records = []
    for target in expected:
        source = sources[target.name]
        expected_type = target.dataType.simpleString()
        if source is None:
            records.append((target.name, expected_type, None, "missing", None))
        else:
            status = "type_mismatch" if target.name in failure_counts else "ok"
            records.append(
                (
                    target.name,
                    expected_type,
                    _type_name(source),
                    status,
                    failure_counts.get(target.name, 0),
                )
            )
    extra_fields = (
        field for field in df.schema if find_field(expected, field.name) is None
    )
    records += [
        (field.name, None, _type_name(field), "extra", None) for field in extra_fields
    ]
    schema = "column_name STRING, expected_type STRING, actual_type STRING, status STRING, n_lost BIGINT"
    report_df = local_table(df.sparkSession, records, schema)
    return derive(
        report_df, passes="status IN ('ok', 'extra')", passes_strict="status = 'ok'"
    )


def numeric_text_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report how many values of each string column parse as numbers, and whether it counts as numeric (``rescued``)."""
    values_df = df.select(
        explode_records(
            {"column_name": text(name), "value": quoted(name)} for name in columns
        )
    )
    is_numeric = (
        f"count(number) > 0 AND count(number) >= {MIN_NUMERIC_SHARE} * count(value)"
    )
    return (
        derive(values_df, number=parse_number("value"))
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                n_present="count(value)",
                n_numeric="count(number)",
                rescued=is_numeric,
                n_null_after=f"count(*) - IF({is_numeric}, count(number), count(value))",
                min_value=f"IF({is_numeric}, min(number), NULL)",
                max_value=f"IF({is_numeric}, max(number), NULL)",
                mean_value=f"IF({is_numeric}, avg(number), NULL)",
            )
        )
    )


def numeric_text_columns(report_df: DataFrame) -> list[str]:
    """Return the columns that :func:`numeric_text_report` classified as numeric."""
    return [
        row.column_name
        for row in report_df.filter("rescued").select("column_name").collect()
    ]


def parse_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; non-numeric values become null."""
    return derive(df, **{name: parse_number(quoted(name)) for name in columns})


def narrowest_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Report the range of each integer or floating-point column and the narrowest type that fits it."""
    fields = [df.schema[name] for name in (df.columns if columns is None else columns)]
    records = []
    for field in fields:
        value = nan_to_null(quoted(field.name), field.dataType)
        if is_integer(field.dataType):
            type_ranges = {
                name: (-(1 << bits - 1), (1 << bits - 1) - 1)
                for name, bits in INTEGER_BITS.items()
            }
        elif is_floating(field.dataType):
            type_ranges = {"float": (double(-LARGEST_FLOAT), double(LARGEST_FLOAT))}
        else:
            continue
        when_clauses = (
            f"WHEN min({value}) >= {low} AND max({value}) <= {high} THEN '{name}'"
            for name, (low, high) in type_ranges.items()
        )
        records.append(
            {
                "column_name": text(field.name),
                "type_before": text(_type_name(field)),
                "min_value": f"CAST(min({value}) AS DOUBLE)",
                "max_value": f"CAST(max({value}) AS DOUBLE)",
                "type_after": f"CASE {' '.join(when_clauses)} ELSE {text(_type_name(field))} END",
            }
        )
    if records:
        return df.select(explode_records(records))
    schema = "column_name STRING, type_before STRING, min_value DOUBLE, max_value DOUBLE, type_after STRING"
    return local_table(df.sparkSession, [], schema)


def get_downcast_types(report_df: DataFrame) -> dict[str, str]:
    """Return the target type for each column in a :func:`narrowest_types` report."""
    return {row.column_name: row.type_after for row in report_df.collect()}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the named types."""
    return derive(
        df,
        **{
            name: f"CAST({quoted(name)} AS {type_name})"
            for name, type_name in types.items()
        },
    )


def _type_name(field: StructField) -> str:
    return (
        "timestamp"
        if isinstance(field.dataType, TimestampNTZType)
        else field.dataType.simpleString()
    )
