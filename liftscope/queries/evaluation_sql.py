"""DuckDB SQL equivalents of the evaluation queries."""

from liftscope.queries.shared_sql import finite_or_default, given

_LABELLED_SCORES = "SELECT model, row_id, t, y, score FROM past_scores WHERE t IN (0, 1) AND y IN (0, 1)"
_VALID_ARM_SCORES = """
    SELECT *, CASE WHEN list_max(effects) > 0 THEN list_position(effects, list_max(effects)) ELSE 0 END AS assigned
    FROM past_arm_scores
    WHERE t IN (0, 1, 2, 3) AND y IN (0, 1) AND len(effects) = 3
      AND isfinite(effects[1]) AND isfinite(effects[2]) AND isfinite(effects[3])"""
_PER_ARM_SCORES = f"""
    SELECT model, arm, row_id, (t > 0)::INT AS t, y, effects[arm] AS score
    FROM (SELECT *, unnest([1, 2, 3]) AS arm FROM ({_VALID_ARM_SCORES})) WHERE t IN (0, arm)"""
_METRIC_NAMES = [
    "qini",
    "auuc",
    "uplift_at_10pct",
    "uplift_at_20pct",
    "uplift_at_50pct",
    "policy_value",
]
_CURVE_COLUMNS = "rank_no, row_id, rank_no / n AS fraction, n_treated, n_control, y_treated, y_control, uplift"


def _uplift_curve_sql(scores_sql: str, group_cols: str = "model") -> str:
    return f"""
    SELECT *, (y_treated / greatest(n_treated, 1) - y_control / greatest(n_control, 1)) * rank_no / n AS uplift
    FROM (
        SELECT *, row_number() OVER w AS rank_no, count(*) OVER (PARTITION BY {group_cols}) AS n,
            (sum(t) OVER w)::BIGINT AS n_treated, (sum(1 - t) OVER w)::BIGINT AS n_control,
            (sum(t * y) OVER w)::BIGINT AS y_treated, (sum((1 - t) * y) OVER w)::BIGINT AS y_control
        FROM ({scores_sql})
        WINDOW w AS (PARTITION BY {group_cols} ORDER BY {given("score")} DESC NULLS LAST, row_id
                     ROWS UNBOUNDED PRECEDING))"""


def _uplift_metrics_sql(scores_sql: str, group_cols: str = "model") -> str:
    def uplift_at(rank: str) -> str:
        return f"max(uplift) FILTER (rank_no = {rank})"

    auuc_expr = f"(sum(uplift) - ({uplift_at('1')} + {uplift_at('n')}) / 2) / n"
    is_targeted = f"{given('score')} >= 0"
    return f"""
    SELECT {group_cols}, n AS n_rows, {auuc_expr} - {uplift_at("n")} * (1 - 1 / n ** 2) / 2 AS qini, {auuc_expr} AS auuc,
        {uplift_at("ceil(0.1::DOUBLE * n)")} AS uplift_at_10pct,
        {uplift_at("ceil(0.2::DOUBLE * n)")} AS uplift_at_20pct,
        {uplift_at("ceil(0.5::DOUBLE * n)")} AS uplift_at_50pct,
        coalesce(avg(y) FILTER (t = 1 AND {is_targeted}) - avg(y) FILTER (t = 0 AND {is_targeted}), 0) AS policy_value
    FROM ({_uplift_curve_sql(scores_sql, group_cols)}) GROUP BY {group_cols}, n"""


def _qini_points_sql(scores_sql: str) -> str:
    return f"""
    WITH ends AS (
        SELECT model, n, rank_no AS stop,
            y_treated - coalesce(y_control * n_treated / nullif(n_control, 0), 0) AS height
        FROM ({_uplift_curve_sql(scores_sql)})
        QUALIFY rank_no = max(rank_no) OVER (PARTITION BY model, {given("score")})),
    pieces AS (
        SELECT *, lag(stop, 1, 0) OVER w AS start, lag(height, 1, 0) OVER w AS start_height,
            arg_max(height, stop) OVER (PARTITION BY model) AS final_height
        FROM ends WINDOW w AS (PARTITION BY model ORDER BY stop))
    SELECT model, x AS n_targeted, start_height + (height - start_height) * (x - start) / (stop - start) AS qini,
        x / n * final_height AS random_line
    FROM (SELECT *, unnest(range(start, stop)) AS x FROM pieces)"""


_METRIC_VALUES = f"""
    SELECT model, metric, metric_value
    FROM (UNPIVOT ({_uplift_metrics_sql(_LABELLED_SCORES)}) ON {", ".join(_METRIC_NAMES)} INTO NAME metric VALUE metric_value)"""

METRICS_WITH_BENCHMARK = _uplift_metrics_sql(
    f"""{_LABELLED_SCORES} AND model != 'historical_score' UNION ALL
    SELECT 'historical_score', row_id, t, y, {finite_or_default("hist_score", "0")}
    FROM past_units WHERE t IN (0, 1) AND y IN (0, 1)"""
)

UPLIFT_CURVE = (
    f"SELECT model, {_CURVE_COLUMNS} FROM ({_uplift_curve_sql(_LABELLED_SCORES)})"
)

UPLIFT_BY_PERCENTILE = f"""
WITH ranked AS ({_uplift_curve_sql(_LABELLED_SCORES)}),
bins AS (SELECT model, n, unnest(range(1, 11))::INT AS bin_no FROM (SELECT DISTINCT model, n FROM ranked))
SELECT b.model, bin_no, count(*) FILTER (t = 1) AS n_treated, count(*) FILTER (t = 0) AS n_control,
    avg(y) FILTER (t = 1) AS treated_rate, avg(y) FILTER (t = 0) AS control_rate,
    coalesce(treated_rate - control_rate, 0) AS uplift
FROM bins b LEFT JOIN ranked r
    ON b.model = r.model AND rank_no > (bin_no - 1) * b.n // 10 AND rank_no <= bin_no * b.n // 10
GROUP BY b.model, bin_no"""

TREATMENT_BALANCE_CURVE = f"""
WITH ranked AS (SELECT *, greatest(1, n // 10) AS w, avg(t) OVER (PARTITION BY model) AS share
    FROM ({_uplift_curve_sql(_LABELLED_SCORES)}))
SELECT a.model, a.rank_no - 1 AS window_no, a.w AS window_rows, (a.rank_no - 1) / a.n AS fraction,
    (b.n_treated - a.n_treated + a.t) / a.w AS treated_share, a.share AS overall_share
FROM ranked a JOIN ranked b ON a.model = b.model AND b.rank_no = a.rank_no + a.w - 1"""

QINI_CURVE = f"""
SELECT model, n_targeted, IF(abs(qini) <= 1e-9, 0, qini) AS qini,
    IF(abs(random_line) <= 1e-9, 0, random_line) AS random_line
FROM ({_qini_points_sql(_LABELLED_SCORES)})"""

_HISTORICAL_SCORES = f"""SELECT s.* REPLACE ({finite_or_default("hist_score", "0")} AS score)
    FROM ({_LABELLED_SCORES}) s LEFT JOIN past_units USING (row_id)"""

QINI_GAIN = f"""
SELECT model, q_model, q_historical, random_max,
    round(100 * (q_model - q_historical) / nullif(random_max, 0), 1) AS absolute_gain,
    round(100 * (q_model - q_historical) / nullif(q_historical, 0), 1) AS relative_gain
FROM (SELECT model, median(qini) AS q_model, max(random_line) AS random_max
    FROM ({_qini_points_sql(_LABELLED_SCORES)}) GROUP BY model)
JOIN (SELECT model, median(qini) AS q_historical FROM ({_qini_points_sql(_HISTORICAL_SCORES)}) GROUP BY model) USING (model)"""

CHAMPIONS = f"""
WITH entries AS (
    SELECT *, IF(higher_is_better, metric_value, -metric_value) AS merit
    FROM (SELECT *, unnest([true, false]) AS higher_is_better FROM ({_METRIC_VALUES}))
    WHERE model NOT IN ('surrogate', 'historical_score')),
level AS (
    SELECT *, (count(*) OVER w)::INT AS n_candidates FROM entries
    WINDOW w AS (PARTITION BY metric, higher_is_better) QUALIFY merit >= max(merit) OVER w - 1e-12)
SELECT metric, higher_is_better, model AS champion, metric_value, n_candidates FROM level
WINDOW w AS (PARTITION BY metric, higher_is_better)
QUALIFY model = IF(higher_is_better, max(model) OVER w, min(model) OVER w)"""

LEADERBOARD = f"""
SELECT metric, model, metric_value, (row_number() OVER w)::INT AS place,
    max(metric_value) OVER (PARTITION BY metric) - metric_value < 1e-9 AS is_best,
    metric_value - lead(metric_value) OVER w AS lead_over_next
FROM ({_METRIC_VALUES}) WINDOW w AS (PARTITION BY metric ORDER BY round(metric_value, 12) DESC, model)"""

SURROGATE_RETENTION = f"""
WITH vals AS ({_METRIC_VALUES}),
winner AS (
    SELECT model FROM vals WHERE metric = 'qini' AND model NOT IN ('surrogate', 'historical_score')
    ORDER BY metric_value DESC, model DESC LIMIT 1)
SELECT c.metric, c.model AS champion, c.metric_value AS champion_value, s.metric_value AS surrogate_value,
    coalesce(100 * surrogate_value / nullif(champion_value, 0), 0) AS retention_pct,
    CASE WHEN retention_pct >= 80 THEN 'good' WHEN retention_pct >= 60 THEN 'fair' ELSE 'poor' END AS band
FROM vals c JOIN winner USING (model) JOIN vals s ON s.metric = c.metric AND s.model = 'surrogate'"""

EFFECT_DIAGNOSTICS = f"""
SELECT model, count(v) AS n_scores, count(*) - count(v) AS n_unusable, min(v) AS min_score, median(v) AS median_score,
    max(v) AS max_score, avg(v) AS mean_score, stddev_samp(v) AS std_score, count(DISTINCT v) AS n_unique,
    count(*) FILTER (v != 0) AS n_nonzero,
    CASE WHEN n_nonzero = 0 THEN 'all_zero'
         WHEN n_unique <= 6 AND max_score - min_score < 0.1 * abs(mean_score) THEN 'collapsed'
         WHEN n_unique < 20 AND n_scores > 1000 THEN 'coarse' ELSE 'fine' END AS status
FROM (SELECT model, {finite_or_default("score")} AS v FROM past_scores) GROUP BY model HAVING count(v) > 0"""

EFFECT_HISTOGRAM = """
WITH pool AS (
    SELECT * FROM (SELECT model, score AS v, false AS in_sample FROM past_scores
                   UNION ALL SELECT model, train_score, true FROM past_scores) WHERE isfinite(v)),
ends AS (SELECT model, quantile_cont(v, 0.005) AS lo, quantile_cont(v, 0.995) AS hi FROM pool GROUP BY model),
placed AS (
    SELECT model, in_sample, IF(lo = hi, 0, least(78, floor((v - lo) / (hi - lo) * 79))) AS bin_no
    FROM pool JOIN ends USING (model) WHERE v BETWEEN lo AND hi),
bins AS (SELECT *, unnest(range(IF(lo = hi, 1, 79)))::INT AS bin_no FROM ends)
SELECT model, bins.bin_no, lo + bins.bin_no * (hi - lo) / 79 AS bin_start,
    lo + (bins.bin_no + 1) * (hi - lo) / 79 AS bin_end,
    count(*) FILTER (NOT in_sample) AS n_out_of_fold, count(*) FILTER (in_sample) AS n_in_sample
FROM bins LEFT JOIN placed USING (model, bin_no) GROUP BY model, bins.bin_no, lo, hi"""

SANITIZED_SCORES = f"""
WITH scores AS (SELECT *, {finite_or_default("score")} AS v, {finite_or_default("score", "0")} AS z FROM past_scores),
ends AS (
    SELECT model, quantile_cont(v, 0.01) AS p1, quantile_cont(v, 0.99) AS p99,
        quantile_cont(z, 0.005) AS lo, quantile_cont(z, 0.995) AS hi
    FROM scores GROUP BY model)
SELECT model, row_id, coalesce(v, CASE score WHEN 'inf' THEN p99 WHEN '-inf' THEN p1 END, 0) AS repaired,
    least(greatest(z, lo), hi) AS winsorised
FROM scores JOIN ends USING (model)"""

ROUNDED_PREDICTIONS = f"""
SELECT model, row_id, t, y, printf('%.10g', {given("score")})::DOUBLE AS score,
    printf('%.10g', {given("train_score")})::DOUBLE AS train_score
FROM past_scores"""

ARM_METRICS = f"""
SELECT model, arm, {", ".join(f"coalesce({name}, 0) AS {name}" for name in ["n_rows", *_METRIC_NAMES])}
FROM (SELECT model, unnest([1, 2, 3]) AS arm FROM (SELECT DISTINCT model FROM ({_VALID_ARM_SCORES})))
LEFT JOIN ({_uplift_metrics_sql(_PER_ARM_SCORES, "model, arm")}) USING (model, arm)"""

ARM_CURVES = f"SELECT model, arm, {_CURVE_COLUMNS} FROM ({_uplift_curve_sql(_PER_ARM_SCORES, 'model, arm')})"

ASSIGNED_TREATMENTS = """
SELECT model, row_id, list_max(e) AS best_effect,
    CASE WHEN best_effect > 0 THEN list_position(e, best_effect) WHEN best_effect <= 0 THEN 0 END AS optimal_treatment,
    IF(len(e) = 1, abs(best_effect), best_effect - list_reverse_sort(e)[2]) AS confidence
FROM (SELECT *, IF(len([v FOR v IN effects IF isfinite(v)]) = len(effects), effects, NULL) AS e FROM past_arm_scores)"""

ASSIGNMENT_SHARES = f"""
SELECT model, treatment, count(*) FILTER (assigned = treatment) AS n_assigned, n_assigned / count(*) AS assigned_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS treatment FROM ({_VALID_ARM_SCORES})) GROUP BY model, treatment"""

WEIGHTED_POLICY_VALUES = f"""
WITH usable AS ({_VALID_ARM_SCORES}),
weighted AS (
    SELECT *, 'group_share' AS weighting,
        count(*) OVER (PARTITION BY model, t) / count(*) OVER (PARTITION BY model) AS e
    FROM usable
    UNION ALL
    SELECT *, 'propensity', propensities[t + 1] FROM usable
    WHERE len(propensities) = 4 AND len([p FOR p IN propensities IF isfinite(p)]) = 4)
SELECT model, weighting, count(*) AS n_rows, count(*) FILTER (t = assigned) AS n_matched,
    coalesce(avg(y) FILTER (t = 0), 0) AS control_rate,
    sum(IF(t = assigned, y / greatest(e, 1e-10), 0)) / count(*) - control_rate AS policy_value
FROM weighted GROUP BY model, weighting"""
