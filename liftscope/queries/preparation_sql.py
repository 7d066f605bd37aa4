"""DuckDB reference SQL for the preparation queries."""

from liftscope.queries.profiling_sql import EXTRACT_NUMERIC_COLUMNS
from liftscope.queries.shared_sql import (
    CONFORMED_NUMERIC_EXPRS,
    OUTCOME,
    STUDY_NUMERIC_FEATURES,
    TREATMENT,
    given,
    number,
    union_all_sql,
)

_IMPUTED_COLUMNS = ["age", "annual_premium", "policies", "claims", "days_since_contact"]
_TEXT_FEATURES = ["annual_premium", "segment", "channel", "occupation", "agent_note"]


def _deduplicate_sql(table: str) -> str:
    return f"SELECT * FROM {table} QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)"


def _labelled(table: str, **overrides: str) -> str:
    column_exprs = (
        {name: given(name) for name in _IMPUTED_COLUMNS}
        | {"annual_premium": number("annual_premium")}
        | overrides
    )
    return f"""
    SELECT row_id, file_index, {TREATMENT} AS t, {OUTCOME} AS y, {given("hist_score")} AS hist_score,
        {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())}, segment, occupation
    FROM ({_deduplicate_sql(table)})"""


def code(column: str, train_table: str, order_by: str = "row_id") -> str:
    """Build SQL that label-encodes ``r.<column>`` with the training categories, using -1 for unseen values."""
    mapping_sql = f"""SELECT {column} AS level, row_number() OVER (ORDER BY min({order_by})) - 1 AS code
        FROM {train_table} GROUP BY level"""
    return f"coalesce((SELECT code FROM ({mapping_sql}) WHERE level IS NOT DISTINCT FROM r.{column}), -1)::INT AS {column}"


_ENCODED_FEATURES = ", ".join(
    [
        f"coalesce(r.{name}, (SELECT median({name}) FROM training)) AS {name}"
        for name in _IMPUTED_COLUMNS
    ]
    + [code(name, "training") for name in ("segment", "occupation")]
)

DEDUPLICATED_RECORDS = _deduplicate_sql("campaign_extracts")

EXPERIMENT_TABLE = f"""
WITH training AS ({_labelled("campaign_extracts")})
SELECT row_id, t, y, IF((SELECT bool_or(file_index = 3) FROM training), file_index = 3, NULL) AS is_eval,
    hist_score, {_ENCODED_FEATURES}
FROM training r"""

EVALUATION_TABLE = f"""
WITH training AS ({_labelled("campaign_extracts")})
SELECT row_id, t, y, {_ENCODED_FEATURES} FROM ({_labelled("eval_extracts", age=number("age"), claims="NULL::DOUBLE")}) r"""

_UNPIVOTED_FEATURES = union_all_sql(
    [
        f"""SELECT row_id, '{name.upper()}' AS feature, true AS is_text, {name} AS level, {number(name)} AS value
        FROM campaign_extracts"""
        for name in _TEXT_FEATURES
    ]
    + [
        f"SELECT row_id, '{name.upper()}', false, {given(name)}::VARCHAR, {given(name)} FROM campaign_extracts"
        for name in [
            *EXTRACT_NUMERIC_COLUMNS[EXTRACT_NUMERIC_COLUMNS.index("age") :],
            "has_email",
        ]
    ]
)

DICTIONARY_FEATURES = f"""
WITH chosen AS (
    SELECT upper(trim(feature_name)) AS feature,
        coalesce(bool_or(upper(trim(feature_level)) = 'NOMINAL'), false) AS nominal
    FROM feature_dictionary GROUP BY feature HAVING bool_or(upper(trim(feature_role)) = 'INPUT')),
cells AS (
    SELECT *, min(row_id) OVER (PARTITION BY feature, level) AS first_seen,
        nominal OR (is_text AND (count(value) OVER w = 0 OR 2 * count(value) OVER w < count(level) OVER w)) AS coded
    FROM ({_UNPIVOTED_FEATURES}) JOIN chosen USING (feature) WINDOW w AS (PARTITION BY feature))
SELECT row_id, feature, IF(coded, 'cat', 'num') AS kind,
    IF(coded, dense_rank() OVER (PARTITION BY feature ORDER BY first_seen) - 1, value) AS encoded
FROM cells"""

TREATED_ONLY_EXPERIMENT = f"""
WITH labelled AS (
    SELECT *, {TREATMENT} AS raw_t, count(DISTINCT file_index) OVER () > 1 AS several,
        row_number() OVER (ORDER BY file_index != 0, row_id) AS place
    FROM campaign_extracts),
kept AS (SELECT * FROM labelled WHERE raw_t = 1 OR NOT several
    QUALIFY place = min(place) OVER (PARTITION BY customer_id))
SELECT row_id, file_index, IF(several AND file_index = 0, 0, raw_t) AS t, {OUTCOME} AS y, age,
    {number("annual_premium")} AS annual_premium, {code("segment", "kept", "place")}
FROM kept r"""

_NULL_CHECK_EXPRS = [
    *map(given, STUDY_NUMERIC_FEATURES),
    "has_email",
    "segment",
    "channel",
    "occupation",
]

ALIGNED_INPUTS = f"""
SELECT row_id,
    CASE WHEN f.row_id IS NULL THEN 'no_features' WHEN l.row_id IS NULL THEN 'no_labels'
         WHEN t IN (0, 1) AND y IN (0, 1) THEN 'ok' ELSE 'bad_labels' END AS status,
    t, y, coalesce(l.is_eval, false) AS is_eval, coalesce(isfinite(s.hist_score), false) AS has_score,
    IF(has_score, s.hist_score, 0) AS hist_score, IF(has_score, 0 - s.hist_score, 0) AS hist_score_reversed,
    IF(f.row_id IS NULL, NULL, {" + ".join(f"({expr} IS NULL)::INT" for expr in _NULL_CHECK_EXPRS)}) AS n_missing
FROM study_features f FULL JOIN mailing_labels l USING (row_id) LEFT JOIN legacy_scores s USING (row_id)"""

NUMERIC_STRING_CHECKS = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(raw) AS n_present, count(v) AS n_numeric,
            n_present > 0 AND 2 * n_numeric >= n_present AS rescued,
                count(*) - IF(rescued, n_numeric, n_present) AS n_null_after,
            IF(rescued, min(v), NULL) AS min_value, IF(rescued, max(v), NULL) AS max_value,
                IF(rescued, avg(v), NULL) AS mean_value
        FROM (SELECT {name} AS raw, {number(name)} AS v FROM {table})"""
        for table, columns in {
            "campaign_extracts": _TEXT_FEATURES,
            "eval_extracts": [*_TEXT_FEATURES, "age"],
        }.items()
        for name in columns
    ]
)

_IMPUTATION_QUERIES = {
    "median": "SELECT median(v) FROM {}",
    "mean": "SELECT avg(v) FROM {}",
    "zero": "SELECT 0",
    "mode": "SELECT v FROM {} WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1",
    "max": "SELECT max(v) FROM {}",
}


def _impute_expr(column: str, query_template: str) -> str:
    fill_value_sql = query_template.format(
        f"(SELECT {given(column)} AS v FROM study_features)"
    )
    return f"coalesce({given(column)}, {given(f'({fill_value_sql})')}) AS {column}"


IMPUTED_FEATURES = union_all_sql(
    [
        f"""SELECT '{method}' AS fill_method, row_id, {", ".join(_impute_expr(name, query_template) for name in STUDY_NUMERIC_FEATURES)}
        FROM study_features"""
        for method, query_template in _IMPUTATION_QUERIES.items()
    ]
)

CONFORMED_REQUESTS = f"""
SELECT request_id, {", ".join(f"{expr} AS {name}" for name, expr in CONFORMED_NUMERIC_EXPRS.items())},
    has_email, segment, channel, occupation
FROM scoring_requests"""

_COLUMN_RANGES = union_all_sql(
    [
        f"""SELECT '{name}' AS column_name, replace(lower(typeof(min({name}))), 'integer', 'int') AS type_before,
            min({given(name)}) AS min_value, max({given(name)}) AS max_value FROM campaign_extracts"""
        for name in EXTRACT_NUMERIC_COLUMNS
    ]
)

DOWNCAST_TYPES = f"""
SELECT *, CASE WHEN min_value IS NULL THEN type_before
    WHEN type_before = 'double' THEN IF(greatest(-min_value, max_value) <= 3.4028234663852886e38, 'float', 'double')
    WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
    WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
    WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int' ELSE 'bigint' END AS type_after
FROM ({_COLUMN_RANGES})"""
