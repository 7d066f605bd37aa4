"""DuckDB reference SQL for the final outputs of the encoding and monitoring streams."""

from liftscope.queries.preparation_sql import code
from liftscope.queries.shared_sql import (
    CONFORMED_NUMERIC_EXPRS,
    REQUEST_NUMERIC_EXPRS,
    STUDY_CATEGORICAL_FEATURES,
    given,
    union_all_sql,
)

_IMPUTED_EXPRS = [
    f"coalesce({expr}, (SELECT median({given(f's.{name}')}) FROM study_features s)) AS {name}"
    for name, expr in REQUEST_NUMERIC_EXPRS.items()
]

ENCODED_REQUESTS = f"""
SELECT request_id, {", ".join(_IMPUTED_EXPRS)}, has_email, {
    ", ".join(code(name, "study_features") for name in STUDY_CATEGORICAL_FEATURES)
}
FROM scoring_requests r"""

_RAW_FEATURE_EXPRS = REQUEST_NUMERIC_EXPRS | {
    name: name
    for name in ["age", "annual_premium", "has_email", *STUDY_CATEGORICAL_FEATURES]
}
_UNSEEN_CATEGORY_CONDITIONS = {
    name: f"{name} NOT IN (SELECT {name} FROM study_features WHERE {name} IS NOT NULL)"
    for name in STUDY_CATEGORICAL_FEATURES
}

DAILY_SCHEMA_REPORT = union_all_sql(
    [
        f"""SELECT coalesce(strftime(make_timestamp(epoch_us(requested_at)), '%Y-%m-%d'), 'unknown') AS request_day,
            '{name}' AS feature, count(*) AS n_rows, count(*) - count({raw_expr}) AS n_missing,
            count({raw_expr}) - count({CONFORMED_NUMERIC_EXPRS.get(name, name)}) AS n_lost,
            count({raw_expr}) FILTER ({_UNSEEN_CATEGORY_CONDITIONS.get(name, "false")}) AS n_unseen
        FROM scoring_requests GROUP BY request_day"""
        for name, raw_expr in _RAW_FEATURE_EXPRS.items()
    ]
)
