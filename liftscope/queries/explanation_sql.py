"""DuckDB SQL equivalents of the segment queries."""

from liftscope.queries.shared_sql import finite_or_default, union_all_sql

_SCORES_WITH_FEATURES = (
    "past_scores s JOIN past_units USING (row_id) WHERE isfinite(score)"
)
_NUMERIC_VALUES = union_all_sql(
    [
        f"SELECT model, '{name}' AS feature, score, s.t, s.y, {finite_or_default(name)} AS x FROM {_SCORES_WITH_FEATURES}"
        for name in ("age", "annual_premium", "claims", "tariff_year")
    ]
)
_CATEGORICAL_VALUES = union_all_sql(
    [
        f"""SELECT model, '{name}' AS feature, score, s.t, s.y, coalesce('=' || {name}, 'missing') AS label
        FROM {_SCORES_WITH_FEATURES}"""
        for name in ("segment", "occupation")
    ]
)
_EFFECT_AGGREGATES = """count(*) AS n_rows, avg(score) AS effect_mean, quantile_cont(score, 0.1) AS effect_p10,
    quantile_cont(score, 0.5) AS effect_p50, quantile_cont(score, 0.9) AS effect_p90"""

FEATURE_PROFILE = f"""
WITH ranged AS (
    SELECT *, min(x) OVER w AS lo, max(x) OVER w AS hi, greatest(2, least(10, count(DISTINCT x) OVER w)) AS b
    FROM ({_NUMERIC_VALUES}) WHERE x IS NOT NULL WINDOW w AS (PARTITION BY model, feature)),
binned AS (SELECT *, IF(lo = hi, 1, least(b, greatest(1, ceil((x - lo) * b / (hi - lo)))))::INT AS bin FROM ranged)
SELECT model, feature, bin::VARCHAR AS bucket_label, lo + (bin - 0.5) * (hi - lo) / b AS bin_center,
    count(*) AS n_rows, avg(score) AS mean_effect
FROM binned GROUP BY model, feature, bin, lo, hi, b
UNION ALL
SELECT model, feature, label, NULL, count(*), avg(score) FROM ({_CATEGORICAL_VALUES}) GROUP BY model, feature, label"""

SEGMENT_REPORT = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY score, row_id) AS r, count(*) OVER w AS n,
        least(10, count(DISTINCT score) OVER w) AS b
    FROM past_scores WHERE isfinite(score) AND t IN (0, 1) AND y IN (0, 1) WINDOW w AS (PARTITION BY model)),
parts AS (
    SELECT model, IF(b = 1, 0, greatest(0, ((r - 1) * b + n - 2) // greatest(n - 1, 1) - 1))::INT AS segment_no,
        {_EFFECT_AGGREGATES}, avg(y) AS y_mean, avg(t) AS t_rate
    FROM ranked GROUP BY model, segment_no)
SELECT *, (sum(n_rows) OVER w)::BIGINT AS cum_rows,
    sum(n_rows * effect_mean) OVER w / sum(n_rows) OVER w AS cum_effect_mean
FROM parts WINDOW w AS (PARTITION BY model ORDER BY segment_no DESC)"""

FEATURE_SEGMENTS = f"""
WITH numbers AS (SELECT * FROM ({_NUMERIC_VALUES}) WHERE t IN (0, 1) AND y IN (0, 1)),
sorted AS (
    SELECT model, feature, list_sort(list(x)) AS xs, count(*) - 1 AS span, least(6, count(DISTINCT x)) AS b
    FROM numbers WHERE x IS NOT NULL GROUP BY model, feature HAVING b >= 2),
edges AS (
    SELECT model, feature, list_distinct([
        xs[1 + k * span // b] + (xs[1 + (k * span + b - 1) // b] - xs[1 + k * span // b]) * (k * span % b) / b
        FOR k IN range(b + 1)]) AS edges
    FROM sorted),
binned AS (
    SELECT *, IF(x IS NULL, NULL, greatest(1, len([e FOR e IN edges IF e < x]))) AS bin
    FROM numbers LEFT JOIN edges USING (model, feature)),
labelled AS (
    SELECT model, feature, score, t, y, CASE WHEN edges IS NULL THEN 'constant' WHEN x IS NULL THEN 'missing'
        ELSE (dense_rank() OVER (PARTITION BY model, feature ORDER BY bin NULLS LAST))::VARCHAR END AS label
    FROM binned
    UNION ALL
    SELECT * FROM ({_CATEGORICAL_VALUES}) WHERE t IN (0, 1) AND y IN (0, 1)),
places AS (
    SELECT model, feature, label, row_number() OVER (PARTITION BY model, feature ORDER BY count(*) DESC, label) AS place
    FROM labelled GROUP BY model, feature, label)
SELECT model, feature, IF(place <= 15, label, 'other') AS segment_label, {_EFFECT_AGGREGATES},
    avg(y) FILTER (t = 1) AS treated_rate, avg(y) FILTER (t = 0) AS control_rate,
    treated_rate - control_rate AS observed_diff, avg(t) AS t_rate
FROM labelled JOIN places USING (model, feature, label) GROUP BY model, feature, segment_label"""
