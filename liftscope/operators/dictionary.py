"""Feature dictionaries: tables that assign a role and a measurement level to each column of an extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftscope.functions.sql import derive, aliased_columns, quoted, text
from liftscope.operators.profiling import (
    MAX_CATEGORY_VALUES,
    column_kinds,
    profile_columns,
)
from liftscope.runtime import join_summary, local_table

# Accepted headers for each of the dictionary's three columns.
HEADER_ALIASES = {
    "name": ("FEATURE_NAME", "NAME", "VARIABLE", "FEATURE"),
    "role": ("FEATURE_ROLE", "ROLE", "ROLLE", "USE"),
    "level": ("FEATURE_LEVEL", "LEVEL", "TYPE", "TYP", "DTYPE"),
}

# Measurement levels that mark a column as categorical.
CATEGORICAL_LEVELS = ("NOMINAL", "CATEGORICAL", "CAT", "BINARY")


def build_dictionary(
    df: DataFrame,
    targets: Sequence[str],
    treatment: str,
    score: str | None = None,
    excluded: Sequence[str] = (),
    max_category_values: int = MAX_CATEGORY_VALUES,
) -> DataFrame:
    """Build a feature dictionary with column statistics. Each column is assigned the first matching role."""
    roles = {
        "TARGET": targets,
        "TREATMENT": [treatment],
        "SCORE": [score] if score else [],
        "EXCLUDE": excluded,
    }
    when_clauses = " ".join(
        f"WHEN upper({text(name)}) THEN '{role}'"
        for role, names in roles.items()
        for name in names
    )
    return profile_columns(df, max_category_values).selectExpr(
        "column_name AS feature_name",
        f"CASE upper(column_name) {when_clauses} ELSE 'INPUT' END AS feature_role",
        "IF(kind = 'cat', 'NOMINAL', 'INTERVAL') AS feature_level",
        "n_unique",
        "null_pct",
        "min_value",
        "max_value",
        "mean_value",
    )


def clean_entries(dictionary_df: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Normalise entries to trimmed, upper-case ``name``, ``role`` and ``level``, dropping those without a name."""
    columns_by_header = {
        column.strip().upper(): column for column in dictionary_df.columns
    }
    source_columns = {
        field: next(
            (columns_by_header[h] for h in headers if h in columns_by_header), None
        )
        for field, headers in HEADER_ALIASES.items()
    }
    missing_fields = [
        field
        for field, column in source_columns.items()
        if column is None and field not in optional
    ]
    if missing_fields:
        raise ValueError(
            f"The dictionary has no column for {missing_fields}; its columns are {dictionary_df.columns}"
        )
    source_exprs = {
        field: quoted(column) if column else "NULL"
        for field, column in source_columns.items()
    }
    cleaned_exprs = {
        field: f"upper(trim(CAST({expr} AS STRING)))"
        for field, expr in source_exprs.items()
    }
    return dictionary_df.select(*aliased_columns(**cleaned_exprs)).filter("name != ''")


def select_features(
    dictionary_df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the columns marked INPUT by any entry, and the subset of those marked NOMINAL by any entry."""
    columns_df = local_table(
        dictionary_df.sparkSession,
        ((column,) for column in columns),
        "column_name STRING",
    )
    entries_df = join_summary(
        clean_entries(dictionary_df),
        derive(columns_df, name="upper(trim(column_name))"),
        ["name"],
    )
    flags_df = entries_df.groupBy("column_name").agg(
        *aliased_columns(
            is_input="any(role = 'INPUT')", nominal="any(level = 'NOMINAL')"
        )
    )
    nominal_by_input = {
        row.column_name: row.nominal for row in flags_df.filter("is_input").collect()
    }
    input_columns = [column for column in columns if column in nominal_by_input]
    return input_columns, [
        column for column in input_columns if nominal_by_input[column]
    ]


def reconcile(
    dictionary_df: DataFrame,
    df: DataFrame,
    max_category_values: int = MAX_CATEGORY_VALUES,
) -> DataFrame:
    """Match dictionary inputs to an extract's columns, and flag mismatches between declared and inferred kinds."""
    is_categorical = f"any(level IN ({', '.join(map(text, CATEGORICAL_LEVELS))}))"
    inputs_df = clean_entries(dictionary_df, optional=["level"]).filter(
        "role = 'INPUT'"
    )
    declared_df = inputs_df.groupBy("name").agg(
        *aliased_columns(dictionary_kind=f"IF({is_categorical}, 'cat', 'num')")
    )
    inferred_df = column_kinds(df, max_category_values).selectExpr(
        "upper(trim(column_name)) AS name", "kind AS data_kind"
    )
    return declared_df.join(inferred_df, "name", "full").selectExpr(
        "name AS feature_name",
        """CASE WHEN data_kind IS NULL THEN 'missing_in_data' WHEN dictionary_kind IS NULL THEN 'not_input'
                ELSE 'matched' END AS status""",
        "dictionary_kind",
        "data_kind",
        "coalesce(dictionary_kind != data_kind, false) AS kinds_differ",
    )
