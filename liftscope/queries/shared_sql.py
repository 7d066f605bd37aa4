"""Shared fragments of the DuckDB reference SQL that the tests use to verify the exact queries."""

STUDY_NUMERIC_FEATURES = (
    "age tenure_months annual_premium monthly_premium loyalty_points policies claims days_since_contact "
    "area_income tariff_year"
).split()
STUDY_INTEGER_FEATURES = ["age", "tenure_months", "policies", "claims", "tariff_year"]
STUDY_CATEGORICAL_FEATURES = ["segment", "channel", "occupation"]

TREATMENT = """CASE WHEN mailed = 'J' THEN 1 WHEN mailed = 'N' THEN 0
    WHEN regexp_full_match(mailed, '[0-9]') THEN TRY_CAST(mailed AS INT) END"""
OUTCOME = "(coalesce(bought_online, 0)::BIGINT + coalesce(bought_agent, 0) > 0)::INT"


def number(value: str) -> str:
    """Build SQL that parses a string as a double, returning null if it is not numeric."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST(trim({value}) AS DOUBLE) END"


def given(value: str) -> str:
    """Build SQL that casts a number to double, mapping NaN to null.

    Avoids ``isnan`` because DuckDB would evaluate it from Parquet statistics, which omit NaN.
    """
    return f"IF({value}::VARCHAR LIKE '%nan', NULL, {value}::DOUBLE)"


def finite_or_default(value: str, default: str = "NULL") -> str:
    return (
        f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE ELSE {default} END"
    )


def whole(value: str) -> str:
    """Build SQL that casts a double to a 32-bit integer, returning null if it is fractional or out of range."""
    return f"CASE WHEN ({value}) = floor({value}) THEN TRY_CAST({value} AS INT) END"


def union_all_sql(queries: list[str]) -> str:
    return "\nUNION ALL\n".join(queries)


REQUEST_NUMERIC_EXPRS = {name: given(name) for name in STUDY_NUMERIC_FEATURES} | {
    "age": number("age"),
    "annual_premium": number("annual_premium"),
    "area_income": "NULL::DOUBLE",
}
CONFORMED_NUMERIC_EXPRS = {
    name: whole(expr) if name in STUDY_INTEGER_FEATURES else expr
    for name, expr in REQUEST_NUMERIC_EXPRS.items()
}
