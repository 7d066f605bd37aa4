"""DuckDB reference SQL for the profiling queries."""

from liftscope.queries.shared_sql import (
    CONFORMED_NUMERIC_EXPRS,
    OUTCOME,
    TREATMENT,
    finite_or_default,
    given,
    number,
    union_all_sql,
)

EXTRACT_NUMERIC_COLUMNS = (
    "row_id file_index customer_id bought_online bought_agent hist_score age tenure_months insured_sum policies "
    "claims days_since_contact payment_code"
).split()
_EXTRACT_STRING_COLUMNS = (
    "mailed annual_premium has_email segment channel occupation agent_note".split()
)

_UNPIVOTED_VALUES = union_all_sql(
    [
        f"""SELECT row_id, '{name}' AS column_name, true AS is_number, NULL::VARCHAR AS word, {given(name)} AS value
        FROM campaign_extracts"""
        for name in EXTRACT_NUMERIC_COLUMNS
    ]
    + [
        f"SELECT row_id, '{name}', false, {name}::VARCHAR, NULL FROM campaign_extracts"
        for name in _EXTRACT_STRING_COLUMNS
    ]
)

COLUMN_PROFILE = f"""
SELECT column_name, count(*) AS n_rows, count(DISTINCT word) + count(DISTINCT value) AS n_unique,
    (2000 * (n_rows - count(word) - count(value)) + n_rows) // (2 * n_rows) / 10 AS null_pct,
    {finite_or_default("min(value)")} AS min_value, {finite_or_default("max(value)")} AS max_value,
        round({finite_or_default("avg(value)")}, 4) AS mean_value,
    IF(is_number AND n_unique > 15, 'num', 'cat') AS kind, IF(is_number, 'num', 'cat') AS kind_by_type
FROM ({_UNPIVOTED_VALUES}) GROUP BY column_name, is_number"""

VALUE_DOMAINS = f"""
WITH firsts AS (
    SELECT column_name, word, value, row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) AS place
    FROM ({_UNPIVOTED_VALUES}) WHERE word IS NOT NULL OR value IS NOT NULL GROUP BY column_name, word, value)
SELECT 'sample' AS list_name, column_name, place::INT AS ordinal, word AS text_value, value AS number_value
FROM firsts WHERE place <= 20
UNION ALL
SELECT IF(column_name = 'mailed', 'treatment', 'target'), column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY value, word))::INT, word, value
FROM firsts
WHERE (column_name = 'mailed' AND place <= 20) OR (column_name IN ('bought_online', 'bought_agent') AND place <= 50)"""

DERIVED_DICTIONARY = f"""
SELECT column_name AS feature_name,
    CASE WHEN column_name IN ('bought_online', 'bought_agent') THEN 'TARGET'
        WHEN column_name = 'mailed' THEN 'TREATMENT'
         WHEN column_name = 'hist_score' THEN 'SCORE'
         WHEN column_name IN ('row_id', 'file_index', 'customer_id', 'agent_note') THEN 'EXCLUDE'
         ELSE 'INPUT' END AS feature_role,
    IF(kind = 'cat', 'NOMINAL', 'INTERVAL') AS feature_level, n_unique, null_pct, min_value, max_value, mean_value
FROM ({COLUMN_PROFILE})"""

DICTIONARY_RECONCILIATION = f"""
WITH inputs AS (
    SELECT upper(trim(feature_name)) AS name,
        IF(bool_or(upper(trim(feature_level)) IN ('NOMINAL', 'CATEGORICAL', 'CAT', 'BINARY')), 'cat', 'num')
            AS dictionary_kind
    FROM feature_dictionary WHERE upper(trim(feature_role)) = 'INPUT' AND trim(feature_name) != '' GROUP BY name),
found AS (SELECT upper(column_name) AS name, kind AS data_kind FROM ({COLUMN_PROFILE}))
SELECT name AS feature_name,
    CASE WHEN data_kind IS NULL THEN 'missing_in_data' WHEN dictionary_kind IS NULL THEN 'not_input'
        ELSE 'matched' END AS status,
    dictionary_kind, data_kind, coalesce(dictionary_kind != data_kind, false) AS kinds_differ
FROM inputs FULL JOIN found USING (name)"""

SOURCE_BALANCE = """
SELECT *, max(treated_share) OVER () - min(treated_share) OVER () AS share_spread, share_spread > 0.05 AS imbalanced
FROM (
    SELECT file_index, count(*) AS n_rows, count(*) FILTER (mailed IN ('J', '1')) AS n_treated,
        n_treated / n_rows AS treated_share
    FROM campaign_extracts GROUP BY file_index)"""

EXPERIMENT_SUMMARY = """
WITH labelled AS (
    SELECT * FROM (SELECT 'mailing' AS experiment, row_id, t, y FROM mailing_labels WHERE t IN (0, 1)
                   UNION ALL SELECT 'offer', row_id, t, y FROM offer_labels WHERE t IN (0, 1, 2))
    WHERE y IN (0, 1) AND row_id IN (SELECT row_id FROM study_features))
SELECT *, 11 AS n_numeric, 3 AS n_categorical
FROM (
    SELECT experiment, 'T=' || t AS group_name, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY experiment) AS row_share, avg(y) AS outcome_rate,
            NULL::DOUBLE AS ate
    FROM labelled GROUP BY experiment, t
    UNION ALL
    SELECT experiment, 'all', count(*), 1, avg(y), IF(max(t) = 1, avg(y) FILTER (t = 1) - avg(y) FILTER (t = 0), NULL)
    FROM labelled GROUP BY experiment)"""


def _campaign_totals_sql(table: str, split: str) -> str:
    return f"""
    SELECT count(*) AS n_{split}, avg(y) AS rate_{split}, avg(y) FILTER (t = 1) - avg(y) FILTER (t = 0) AS ate_{split}
    FROM (SELECT {TREATMENT} AS t, {OUTCOME} AS y FROM {table}) WHERE t IN (0, 1)"""


TRAIN_EVAL_SHIFT = f"""
SELECT n_train, n_eval, rate_train, rate_eval, ate_train, ate_eval, abs(rate_train - rate_eval) AS rate_gap,
    abs(ate_train - ate_eval) AS ate_gap, coalesce(rate_gap > 0.05 OR ate_gap > 0.02, false) AS shifted
FROM ({_campaign_totals_sql("campaign_extracts", "train")}) POSITIONAL JOIN ({_campaign_totals_sql("eval_extracts", "eval")})"""

_LABEL_COLUMNS = {
    f"{name}_labels.{column}": column
    for name in ("mailing", "offer")
    for column in "ty"
} | {
    "campaign_extracts.mailed": f"CASE mailed WHEN 'J' THEN 1 WHEN 'N' THEN 0 ELSE {number('mailed')} END"
}
_LABEL_RULES = {
    "binary": "v IN (0, 1)",
    "discrete": "v >= 0 AND isfinite(v) AND v = floor(v)",
}

LABEL_CHECKS = union_all_sql(
    [
        f"""SELECT '{label}' AS label_name, '{rule}' AS rule_name, count(*) AS n_rows, count(*) - count(raw) AS n_null,
            count(raw) - count(*) FILTER ({predicate}) AS n_invalid, n_null + n_invalid = 0 AS passed
        FROM (SELECT {label} AS raw, ({expr})::DOUBLE AS v FROM {label.split(".")[0]})"""
        for label, expr in _LABEL_COLUMNS.items()
        for rule, predicate in _LABEL_RULES.items()
    ]
)


def _column_types_sql(table: str, alias: str) -> str:
    return f"""
    SELECT column_name, CASE WHEN column_type = 'INTEGER' THEN 'int' WHEN column_type = 'VARCHAR' THEN 'string'
        ELSE lower(split_part(column_type, ' ', 1)) END AS {alias}
    FROM (DESCRIBE {table}) WHERE column_name != 'row_id'"""


_CAST_INPUT_EXPRS = {
    "age": "age",
    "annual_premium": "annual_premium",
    "tenure_months": "tenure_months",
    "claims": given("claims"),
}
_CAST_FAILURE_COUNTS = union_all_sql(
    [
        f"SELECT '{name}' AS column_name, count({raw_expr}) - count({CONFORMED_NUMERIC_EXPRS[name]}) AS lost FROM scoring_requests"
        for name, raw_expr in _CAST_INPUT_EXPRS.items()
    ]
)

SCHEMA_DRIFT = f"""
SELECT column_name, expected_type, actual_type,
    CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
         WHEN expected_type != actual_type THEN 'type_mismatch' ELSE 'ok' END AS status,
    IF(status = 'ok', 0, lost) AS n_lost, status IN ('ok', 'extra') AS passes, status = 'ok' AS passes_strict
FROM ({_column_types_sql("study_features", "expected_type")}) FULL JOIN ({_column_types_sql("scoring_requests", "actual_type")})
    USING (column_name)
LEFT JOIN ({_CAST_FAILURE_COUNTS}) USING (column_name)"""
