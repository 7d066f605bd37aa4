"""Missing value handling, numeric string parsing and safe casts that never raise."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

# ASCII digits with optional sign, decimal point, exponent and leading or trailing spaces.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

MISSING_LABEL = "missing"


def is_text(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def is_boolean(data_type: DataType) -> bool:
    return isinstance(data_type, BooleanType)


def is_number(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType)


def is_integer(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType)


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def is_finite(value: str) -> str:
    """Return false for null, NaN and infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return f"coalesce(abs({value}) < CAST('inf' AS DOUBLE), false)"


def all_finite(*values: str) -> str:
    return " AND ".join(is_finite(value) for value in values)


def finite_or(value: str, fallback: str = "NULL") -> str:
    return f"IF({is_finite(value)}, {value}, {fallback})"


def nan_to_null(value: str, data_type: DataType) -> str:
    """Replace NaN with null so that missing values have a single representation."""
    return f"IF(isnan({value}), NULL, {value})" if is_floating(data_type) else value


def parse_number(value: str) -> str:
    """Parse a numeric string as a double. Anything else, such as ``N/A``, ``NaN`` or ``412,50``, becomes null."""
    return f"IF({value} RLIKE r'{NUMBER_PATTERN}', try_cast({value} AS DOUBLE), NULL)"


def to_double(value: str, data_type: DataType) -> str:
    """Cast a string, number or boolean to a double. Missing or unparseable values become null."""
    if is_text(data_type):
        return parse_number(value)
    if is_number(data_type) or is_boolean(data_type):
        return f"CAST({nan_to_null(value, data_type)} AS DOUBLE)"
    return "CAST(NULL AS DOUBLE)"


def try_cast(value: str, source_type: DataType, target_type: DataType) -> str:
    """Cast to ``target_type``, or return null if not representable: ``'51.0'`` is a valid int, ``37.5`` is not."""
    type_name = target_type.simpleString()
    if source_type == target_type:
        return nan_to_null(value, source_type)
    if not is_number(target_type) or (
        is_integer(source_type) and is_integer(target_type)
    ):
        return f"try_cast({nan_to_null(value, source_type)} AS {type_name})"
    double_expr = to_double(value, source_type)
    if not is_integer(target_type):
        return f"try_cast({double_expr} AS {type_name})"
    integer_expr = (
        f"IF({double_expr} % 1 = 0, try_cast({double_expr} AS {type_name}), NULL)"
    )
    if is_text(source_type) and isinstance(target_type, LongType):
        # Try a direct cast first, because large IDs lose precision as doubles.
        return f"IF({double_expr} IS NULL, NULL, coalesce(try_cast({value} AS BIGINT), {integer_expr}))"
    return integer_expr


def level_text(value: str, data_type: DataType) -> str:
    """Cast a categorical value to a string, or null if missing. Adding zero normalizes -0.0 to 0.0."""
    normalized = (
        f"{nan_to_null(value, data_type)} + 0" if is_floating(data_type) else value
    )
    return f"CAST({normalized} AS STRING)"


def level_label(value: str, data_type: DataType) -> str:
    """Return ``=<category>`` or ``missing``. The prefix prevents collisions with sentinel labels."""
    return f"coalesce('=' || {level_text(value, data_type)}, '{MISSING_LABEL}')"
