"""DuckDB SQL versions of the validation queries, computed from individual rows rather than aggregated moments."""

from liftscope.queries.shared_sql import finite_or_default

_DR_OUTCOMES = """
    SELECT *, mu1 - mu0 + t * (y - mu1) / e - (1 - t) * (y - mu0) / (1 - e) AS g
    FROM (SELECT *, least(greatest(propensity, 0.01), 0.99) AS e FROM past_units)
    WHERE t IN (0, 1) AND y IN (0, 1) AND isfinite(mu0) AND isfinite(mu1) AND isfinite(propensity)"""
_SCORED_ROWS = f"SELECT model, score, train_score, g, is_eval FROM past_scores JOIN ({_DR_OUTCOMES}) USING (row_id)"


def _repaired_scores_ctes(source_sql: str) -> str:
    """Build the CTEs ``repaired`` (non-finite scores imputed) and ``models`` (sorted in-sample scores per model)."""
    return f"""
    WITH raw AS (SELECT *, {finite_or_default("score")} AS v FROM ({source_sql})),
    ends AS (SELECT model, quantile_cont(v, 0.01) AS p1, quantile_cont(v, 0.99) AS p99 FROM raw GROUP BY model),
    repaired AS (
        SELECT model, g, coalesce(v, CASE score WHEN 'inf' THEN p99 WHEN '-inf' THEN p1 END, 0) AS x,
            {finite_or_default("train_score", "x")} AS train_x
        FROM raw JOIN ends USING (model)),
    models AS (SELECT model, count(*) AS n, avg(g) AS ate, list_sort(list(train_x)) AS sorted
        FROM repaired GROUP BY model)"""


def _line(source_sql: str) -> str:
    # Approximate the two-sided normal tail probability using Craig's formula and the midpoint rule.
    p_value_expr = "list_avg([exp(-z * z / (2 * sin((k + 0.5) * pi() / 40000) ** 2)) FOR k IN range(20000)])"
    return f"""{_repaired_scores_ctes(source_sql)},
    fit AS (
        SELECT model, regr_slope(g, x) AS slope, regr_intercept(g, x) AS intercept, avg(x) AS mean_x
        FROM repaired GROUP BY model HAVING count(*) >= 3 AND min(x) < max(x)),
    errors AS (
        SELECT model, count(*) AS n_rows, slope, intercept,
            sqrt(sum((g - intercept - slope * x) ** 2) / (count(*) - 2) / sum((x - mean_x) ** 2)) AS std_err,
            slope / nullif(std_err, 0) AS z
        FROM repaired LEFT JOIN fit USING (model) GROUP BY model, slope, intercept)
    SELECT model, n_rows, slope, intercept, std_err, IF(p < 1e-12, 0, p) AS p_value
    FROM (SELECT *, {p_value_expr} AS p FROM errors)"""


def _calibration_sql(source_sql: str) -> str:
    return f"""{_repaired_scores_ctes(source_sql)},
    cuts AS (SELECT model, n, ate, [sorted[(j * n + 9) // 10] FOR j IN range(1, 10)] AS cuts FROM models),
    parts AS (
        SELECT model, (1 + len([c FOR c IN cuts IF c < x]))::INT AS group_no, count(*) AS n_rows,
            count(*) / n AS row_share,
            avg(x) AS mean_score, avg(g) AS mean_g, stddev_pop(g) / sqrt(count(*)) AS std_err, ate
        FROM repaired JOIN cuts USING (model) GROUP BY model, group_no, n, ate)
    SELECT * EXCLUDE (ate), IF(count(*) OVER w > 1,
        1 - sum(row_share * abs(mean_g - mean_score)) OVER w / nullif(sum(row_share * abs(mean_g - ate)) OVER w, 0),
        NULL) AS r_squared
    FROM parts WINDOW w AS (PARTITION BY model)"""


def _dr_curves_sql(source_sql: str, percentages_expr: str = "range(5, 96)") -> str:
    return f"""{_repaired_scores_ctes(source_sql)},
    cuts AS (
        SELECT model, n, ate, treated_pct, sorted[n + 1 - (treated_pct * n + 99) // 100] AS cut
        FROM (SELECT *, unnest({percentages_expr})::INT AS treated_pct FROM models)),
    marked AS (
        SELECT *, avg(top) OVER w AS s, avg(d * top) OVER w AS q
        FROM (SELECT model, treated_pct, n, g - ate AS d, (x >= cut)::INT AS top FROM repaired JOIN cuts USING (model))
        WINDOW w AS (PARTITION BY model, treated_pct)),
    points AS (
        SELECT model, treated_pct, s, IF(s IN (0, 1), 0, max(q)) AS qini,
            IF(s IN (0, 1), 0, sqrt(avg((d * (top - s) - q) ** 2) / n)) AS qini_err
        FROM marked GROUP BY model, treated_pct, s, n)
    SELECT model, treated_pct, s AS top_share, IF(s = 0, 0, qini / s) AS toc, IF(s = 0, 0, qini_err / s) AS toc_err,
        qini, qini_err
    FROM points"""


def _policy_values_sql(source_sql: str) -> str:
    return f"""
    SELECT model, treated_pct, round(qini, 6) AS policy_value,
        round(qini - 1.96 * qini_err, 6) AS lower_bound, round(qini + 1.96 * qini_err, 6) AS upper_bound
    FROM ({_dr_curves_sql(source_sql, "range(10, 91, 10)")})"""


def _summary_sql(scope: str, source_sql: str) -> str:
    return f"""
    SELECT model, '{scope}' AS scope, n_rows, ate, slope AS blp_slope, std_err AS blp_std_err, p_value AS blp_p_value,
        calibration_r_squared, autoc, qini_area
    FROM ({_line(source_sql)})
    JOIN (SELECT model, avg(g) AS ate FROM ({source_sql}) GROUP BY model) USING (model)
    JOIN (SELECT model, max(r_squared) AS calibration_r_squared FROM ({_calibration_sql(source_sql)}) GROUP BY model)
        USING (model)
    JOIN (SELECT model, 0.01 * sum(toc) AS autoc, 0.01 * sum(qini) AS qini_area
          FROM ({_dr_curves_sql(source_sql, "range(5, 95)")}) GROUP BY model) USING (model)"""


BEST_LINEAR_PREDICTOR = _line(_SCORED_ROWS)
CALIBRATION = _calibration_sql(_SCORED_ROWS)
DR_CURVES = _dr_curves_sql(_SCORED_ROWS)
POLICY_VALUES = _policy_values_sql(_SCORED_ROWS)
VALIDATION_SUMMARY = f"{_summary_sql('all', _SCORED_ROWS)} UNION ALL {_summary_sql('masked', f'{_SCORED_ROWS} WHERE is_eval')}"

_BASELINE_SCORES = f"SELECT '' AS model, {finite_or_default('hist_score', '0')} AS score, score AS train_score, g FROM ({_DR_OUTCOMES})"

POLICY_VALUES_AGAINST_BASELINE = f"""
SELECT m.model, treated_pct, m.policy_value, b.policy_value AS baseline_value,
    round(m.policy_value - b.policy_value, 6) AS difference
FROM ({POLICY_VALUES}) m JOIN ({_policy_values_sql(_BASELINE_SCORES)}) b USING (treated_pct)"""

CLASSIFIER_SCORES = f"""
WITH cases AS (
    SELECT 'outcome' AS task, y AS label, [1 - p_outcome, p_outcome] AS ps, (p_outcome >= 0.5)::INT AS guess
    FROM past_units WHERE y IN (0, 1) AND {finite_or_default("p_outcome")} BETWEEN 0 AND 1
    UNION ALL
    SELECT 'propensity', t, [1 - propensity, propensity], (propensity >= 0.5)::INT
    FROM past_units WHERE t IN (0, 1) AND {finite_or_default("propensity")} BETWEEN 0 AND 1
    UNION ALL
    SELECT 'arms:' || model, t, propensities, list_position(propensities, list_max(propensities)) - 1
    FROM past_arm_scores
    WHERE t IN (0, 1, 2, 3) AND len(propensities) = 4 AND len([p FOR p IN propensities IF p BETWEEN 0 AND 1]) = 4),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY task, k ORDER BY ps[k + 1])
        + (count(*) OVER (PARTITION BY task, k, ps[k + 1]) - 1) / 2 AS midrank
    FROM (SELECT *, unnest(IF(len(ps) = 2, [1], [0, 1, 2, 3])) AS k FROM cases)),
areas AS (
    SELECT task, count(*) FILTER (label = k) AS members,
        (sum(midrank) FILTER (label = k) - members * (members + 1) / 2) / (members * (count(*) - members)) AS area
    FROM ranked GROUP BY task, k HAVING members BETWEEN 1 AND count(*) - 1),
pooled AS (SELECT task, sum(members * area) / sum(members) AS area FROM areas GROUP BY task)
SELECT task, count(*) AS n_rows, IF(area IS NULL, 0, avg(ln(greatest(ps[label + 1], 1e-15)))) AS neg_log_loss,
    IF(area IS NULL, 0, avg((guess = label)::INT)) AS accuracy, coalesce(area, 0.5) AS auc
FROM cases LEFT JOIN pooled USING (task) GROUP BY task, area"""

CROSS_VALIDATED_SCORES = f"""
WITH units AS (
    SELECT *, -((y - IF(t = 1, mu1, mu0)) ** 2) AS closeness, count(*) OVER (PARTITION BY t) AS group_rows
    FROM past_units
    WHERE t IN (0, 1) AND y IN (0, 1) AND fold IS NOT NULL AND isfinite(mu0) AND isfinite(mu1)
      AND {finite_or_default("p_outcome")} BETWEEN 0 AND 1 AND {finite_or_default("propensity")} BETWEEN 0 AND 1),
folds AS (
    SELECT 'outcome' AS objective, fold, avg(ln(greatest(IF(y = 1, p_outcome, 1 - p_outcome), 1e-15))) AS score
    FROM units GROUP BY fold
    UNION ALL
    SELECT 'propensity', fold, avg(ln(greatest(IF(t = 1, propensity, 1 - propensity), 1e-15))) FROM units GROUP BY fold
    UNION ALL
    SELECT 'outcome_with_t', fold, avg(closeness) FROM units GROUP BY fold
    UNION ALL
    SELECT 'outcome_per_group', fold, avg(score)
    FROM (SELECT fold, avg(closeness) AS score
        FROM units GROUP BY fold, t, group_rows HAVING group_rows - count(*) >= 2)
    GROUP BY fold)
SELECT objective, count(*)::INT AS n_folds, avg(score) AS cv_score, arg_min(score, fold) AS single_fold_score
FROM folds GROUP BY objective"""

EFFECT_MODEL_SCORES = f"""
WITH joined AS (
    SELECT model, fold, score, g, u.y - p_outcome AS a, u.t - propensity AS b
    FROM past_scores JOIN ({_DR_OUTCOMES}) u USING (row_id)
    WHERE isfinite(score) AND fold IS NOT NULL AND isfinite(p_outcome)),
constants AS (SELECT model, sum(a * b) / nullif(sum(b * b), 0) AS c FROM joined GROUP BY model),
losses AS (
    SELECT model, avg(loss) AS dr_loss
    FROM (SELECT model, avg((g - score) ** 2) AS loss FROM joined GROUP BY model, fold) GROUP BY model)
SELECT model, count(*) AS n_rows,
    1 - sum((a - score * b) ** 2) / nullif(round(sum((a - c * b) ** 2), 20), 0) AS r_score, dr_loss,
    0.3 * ln(1 + stddev_pop(score) / (abs(median(score)) + 1e-8)) AS penalty,
    r_score - penalty AS r_objective, -dr_loss - penalty AS dr_objective
FROM joined JOIN constants USING (model) JOIN losses USING (model) GROUP BY model, dr_loss"""
