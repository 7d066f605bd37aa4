"""Validation of an experiment's labels and design, to run before fitting any model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from liftscope.functions.labels import numeric_label
from liftscope.functions.sql import (
    explode_records,
    derive,
    aliased_columns,
    over,
    quoted,
    text,
)
from liftscope.functions.statistics import rate_difference

# SQL predicate that a label's numeric value must satisfy under each rule.
LABEL_RULES = {"binary": "{0} IN (0, 1)", "discrete": "{0} >= 0 AND {0} % 1 = 0"}

# Maximum differences between the training and evaluation sets for their metrics to remain comparable.
MAX_RATE_GAP = 0.05
MAX_EFFECT_GAP = 0.02


def check_labels(
    rows: DataFrame,
    columns: Sequence[str],
    label_mapping: Mapping[str, float] | None = None,
) -> DataFrame:
    """Count null and invalid values per column and rule, after converting strings to numbers with ``label_mapping``."""
    checks = []
    for column in columns:
        for rule in LABEL_RULES:
            n_null = f"count_if({quoted(column)} IS NULL)"
            n_invalid = f"count_if({_violates_rule(rows, column, rule, label_mapping)})"
            checks.append(
                {
                    "label_name": text(column),
                    "rule_name": text(rule),
                    "n_rows": "count(*)",
                    "n_null": n_null,
                    "n_invalid": n_invalid,
                    "passed": f"{n_null} + {n_invalid} = 0",
                }
            )
    return rows.select(explode_records(checks))


def require_labels(
    rows: DataFrame,
    column: str,
    rule: str,
    label_mapping: Mapping[str, float] | None = None,
) -> None:
    """Raise ``ValueError`` if any value is null or violates ``rule``, listing the most frequent invalid values."""
    invalid_df = rows.filter(
        f"{quoted(column)} IS NULL OR {_violates_rule(rows, column, rule, label_mapping)}"
    )
    counts_df = invalid_df.groupBy(*aliased_columns(value=quoted(column))).count()
    most_frequent = (
        counts_df.orderBy(counts_df["count"].desc(), "value").limit(10).collect()
    )
    if most_frequent:
        details = ", ".join(
            f"{value!r} ({count} rows)" for value, count in most_frequent
        )
        raise ValueError(f"Label {column!r} is not {rule}: {details}")


def experiment_summary(
    rows: DataFrame, n_numeric: int, n_categorical: int
) -> DataFrame:
    """Compute row counts and outcome rates for each ``experiment``, by treatment group and overall.

    For a binary treatment, the overall row also includes the unadjusted average treatment effect (ATE).
    """
    totals_df = rows.groupingSets(
        [["experiment", "t"], ["experiment"]], "experiment", "t"
    ).agg(*aliased_columns(n_rows="count(*)", outcome_rate="avg(y)"))
    experiment_window = over(["experiment"])
    treated_rate, control_rate = (
        f"max(IF(t = {group}, outcome_rate, NULL)) {experiment_window}"
        for group in (1, 0)
    )
    return totals_df.selectExpr(
        "experiment",
        "coalesce('T=' || t, 'all') AS group_name",
        "n_rows",
        f"n_rows / max(n_rows) {experiment_window} AS row_share",
        "outcome_rate",
        f"IF(t IS NULL AND max(t) {experiment_window} = 1, {treated_rate} - {control_rate}, NULL) AS ate",
        f"{n_numeric} AS n_numeric",
        f"{n_categorical} AS n_categorical",
    )


def train_eval_shift(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Return one row comparing the outcome rate and unadjusted ATE of the training and evaluation sets."""
    combined_df = train_df.selectExpr("t", "y", "true AS trains").union(
        eval_df.selectExpr("t", "y", "false")
    )
    stats_df = combined_df.selectExpr(
        "count_if(trains) AS n_train",
        "count_if(NOT trains) AS n_eval",
        "avg(IF(trains, y, NULL)) AS rate_train",
        "avg(IF(trains, NULL, y)) AS rate_eval",
        f"{rate_difference('trains')} AS ate_train",
        f"{rate_difference('NOT trains')} AS ate_eval",
    )
    return derive(
        stats_df,
        rate_gap="abs(rate_train - rate_eval)",
        ate_gap="abs(ate_train - ate_eval)",
        shifted=f"coalesce(rate_gap > {MAX_RATE_GAP}D OR ate_gap > {MAX_EFFECT_GAP}D, false)",
    )


def _violates_rule(
    rows: DataFrame, column: str, rule: str, label_mapping: Mapping[str, float] | None
) -> str:
    label_expr = numeric_label(
        quoted(column), rows.schema[column].dataType, label_mapping or {}
    )
    return f"{quoted(column)} IS NOT NULL AND NOT coalesce({LABEL_RULES[rule].format(f'({label_expr})')}, false)"
