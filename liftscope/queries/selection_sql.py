"""DuckDB reference SQL for the correlation queries, computed separately for each pair of columns."""

from liftscope.queries.shared_sql import (
    STUDY_CATEGORICAL_FEATURES,
    STUDY_NUMERIC_FEATURES,
    union_all_sql,
)

_FEATURE_COLUMNS = [*STUDY_NUMERIC_FEATURES, "has_email"]
_UNPIVOTED_FEATURES = union_all_sql(
    [
        f"SELECT row_id, {i} AS place, '{name}' AS feature, {name}::DOUBLE AS v FROM study_features"
        for i, name in enumerate(_FEATURE_COLUMNS)
    ]
)


def _correlations_sql(x_expr: str, y_expr: str) -> str:
    return f"""
    WITH cells AS ({_UNPIVOTED_FEATURES}),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, a.v AS va, b.v AS vb,
            coalesce(isfinite(a.v) AND isfinite(b.v), false) AS used
        FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place)
    SELECT feature_a, feature_b, count(x) AS n_rows,
        IF(min(x) < max(x) AND min(y) < max(y), abs(corr(x, y)), NULL) AS abs_corr
    FROM (SELECT *, IF(used, {x_expr}, NULL) AS x, IF(used, {y_expr}, NULL) AS y FROM pairs) GROUP BY feature_a, feature_b"""


def _midrank_expr(column: str) -> str:
    partition_clause = "PARTITION BY feature_a, feature_b, used"
    return f"rank() OVER ({partition_clause} ORDER BY {column}) + (count(*) OVER ({partition_clause}, {column}) - 1) / 2"


PEARSON_CORRELATIONS = _correlations_sql("va", "vb")
SPEARMAN_CORRELATIONS = _correlations_sql(_midrank_expr("va"), _midrank_expr("vb"))


def _dropped_features_sql(method: str) -> str:
    return f"""
    SELECT feature_b AS feature, '{method}' AS dropped_in,
        arg_min(feature_a, list_position({_FEATURE_COLUMNS}, feature_a))
            FILTER (feature_a NOT IN (SELECT feature_b FROM {method})) AS absorbed_by
    FROM {method} GROUP BY feature_b"""


PRUNED_FEATURES = f"""
WITH pearson AS (SELECT * FROM ({PEARSON_CORRELATIONS}) WHERE abs_corr > 0.9),
spearman AS (
    SELECT * FROM ({SPEARMAN_CORRELATIONS})
    WHERE abs_corr > 0.9 AND feature_a NOT IN (SELECT feature_b FROM pearson)
        AND feature_b NOT IN (SELECT feature_b FROM pearson))
SELECT feature, dropped_in IS NULL AS kept, dropped_in, absorbed_by
FROM (SELECT unnest({_FEATURE_COLUMNS + STUDY_CATEGORICAL_FEATURES}) AS feature)
LEFT JOIN ({_dropped_features_sql("pearson")} UNION ALL {_dropped_features_sql("spearman")}) USING (feature)"""
