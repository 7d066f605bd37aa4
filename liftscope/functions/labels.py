"""Treatment and outcome label expressions. ``t`` is the treatment group (0 = control) and ``y`` is the outcome."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import DataType, IntegerType

from liftscope.functions.sql import double, text
from liftscope.functions.values import try_cast, finite_or, is_text, to_double


def has_labels(n_groups: int = 2) -> str:
    """Check that a row has a valid treatment group and a binary outcome."""
    return f"t IN ({', '.join(map(str, range(n_groups)))}) AND y IN (0, 1)"


def treatment_group(value: str, data_type: DataType, mapping: Mapping[str, int]) -> str:
    """Map a raw value to a group. Unmapped values become null unless they are whole numbers or one-digit strings."""
    if is_text(data_type):
        fallback = rf"IF({value} RLIKE r'\A[0-9]\z', try_cast({value} AS INT), NULL)"
    else:
        fallback = try_cast(value, data_type, IntegerType())
    return _map_values(
        value, {label: str(int(group)) for label, group in mapping.items()}, fallback
    )


def numeric_label(value: str, data_type: DataType, mapping: Mapping[str, float]) -> str:
    """Convert a raw label to a double using ``mapping``, falling back to numeric parsing."""
    return _map_values(
        value,
        {label: double(number) for label, number in mapping.items()},
        to_double(value, data_type),
    )


def outcome_total(targets: Iterable[str]) -> str:
    """Sum numeric targets, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({target}, 0D)" for target in targets) + ")"


def binary_outcome(targets: Iterable[str]) -> str:
    """Return 1 if the sum of the targets is positive, otherwise 0."""
    return f"IF(nanvl({outcome_total(targets)}, 0D) > 0, 1, 0)"


def benchmark_score(score: str, higher_is_better: bool = True) -> str:
    """Prepare a historical score for ranking: replace non-finite values with 0 and negate if lower is better."""
    finite_score = finite_or(score, "0D")
    return finite_score if higher_is_better else f"(0D - {finite_score})"


def _map_values(value: str, mapping: Mapping[str, str], fallback: str) -> str:
    cases = " ".join(
        f"WHEN {text(label)} THEN {result}" for label, result in mapping.items()
    )
    return (
        f"CASE CAST({value} AS STRING) {cases} ELSE {fallback} END"
        if cases
        else fallback
    )
