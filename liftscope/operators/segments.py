"""Effect heterogeneity reports: estimated effects by score rank and by feature.

Input rows are ``(group..., row_id, score)`` plus the features. If they also have ``t`` and ``y``, observed
rates are reported alongside the estimates. Rows without a finite score are filtered out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from liftscope.functions.sql import (
    explode_records,
    count_below,
    derive,
    aliased_columns,
    over,
    quoted,
    cumulative_over,
    text,
)
from liftscope.functions.statistics import (
    capped_count_distinct,
    interpolate,
    rate_difference,
)
from liftscope.functions.values import (
    MISSING_LABEL,
    all_finite,
    finite_or,
    is_finite,
    level_label,
    to_double,
)
from liftscope.operators.curves import BY_MODEL
from liftscope.operators.ordering import running_totals
from liftscope.operators.quantiles import (
    exact_quantiles,
    order_statistics,
    quantile_position,
)
from liftscope.runtime import join_summary, hold, get_max_count, materialize

EFFECT_QUANTILES = {"effect_p10": 0.1, "effect_p50": 0.5, "effect_p90": 0.9}


def segment_report(
    rows: DataFrame, group: Sequence[str] = BY_MODEL, segments: int = 10
) -> DataFrame:
    """Aggregate effects by equal-frequency score segment (0 is lowest), with cumulative totals from the top down."""
    observed_aggs = (
        {"y_mean": "avg(y)", "t_rate": "avg(t)"} if _has_labels(rows) else {}
    )
    rows = rows.filter(is_finite("score")).select(
        *group, "row_id", "score", *_label_columns(rows)
    )
    group_sizes = hold(
        rows.groupBy(*group).agg(
            *aliased_columns(
                n="count(*)", parts=capped_count_distinct("score + 0", max(2, segments))
            )
        )
    )
    ranked = running_totals(
        rows,
        group,
        ["score", "row_id"],
        {"rank_no": "1L"},
        at_most=get_max_count(group_sizes, "n"),
    )
    segmented = derive(
        join_summary(ranked, group_sizes, group),
        segment_no="IF(rank_no = 1, 0, CAST(((rank_no - 1) * parts - 1) DIV greatest(n - 1, 1) AS INT))",
        lowest="IF(segment_no = 0, 1, segment_no * (n - 1) DIV parts + 2)",
        n_rows="(segment_no + 1) * (n - 1) DIV parts + 2 - lowest",
    )
    # Each segment's rank range is known, so look up its quantiles by rank to avoid another sort.
    quantile_aggs = {}
    for name, probability in EFFECT_QUANTILES.items():
        offset, fraction = quantile_position(probability, "n_rows")
        lower, upper = (
            f"max(IF(rank_no = lowest + {offset} + {step}, score, NULL))"
            for step in (0, 1)
        )
        quantile_aggs[name] = interpolate(lower, upper, fraction)
    report = segmented.groupBy(*group, "segment_no", "n_rows").agg(
        *aliased_columns(effect_mean="avg(score)", **quantile_aggs, **observed_aggs)
    )
    cumulative_window = cumulative_over(group, ["segment_no DESC"])
    return derive(
        report,
        cum_rows=f"sum(n_rows) {cumulative_window}",
        cum_effect_mean=f"sum(n_rows * effect_mean) {cumulative_window} / sum(n_rows) {cumulative_window}",
    )


def feature_profile(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    group: Sequence[str] = BY_MODEL,
    bins: int = 10,
    score: str = "score",
) -> DataFrame:
    """Compute the mean score per category, or per equal-width, right-closed bin of a feature's finite values.

    ``score`` is a SQL expression and may reference ``feature``, for example to profile each feature's own attribution.
    """
    keys = [*group, "feature"]
    feature_dfs = []
    if categorical:
        labelled = derive(
            _unpivot_categorical_features(rows, categorical),
            bin_center="CAST(NULL AS DOUBLE)",
            _score=score,
        )
        feature_dfs.append(labelled.filter(is_finite("_score")))
    if numeric:
        values = derive(_unpivot_numeric_features(rows, numeric), _score=score).filter(
            all_finite("_value", "_score")
        )
        ranges = values.groupBy(*keys).agg(
            *aliased_columns(
                _low="min(_value)",
                _high="max(_value)",
                _bins=f"greatest(2, {capped_count_distinct('_value + 0', bins)})",
            )
        )
        binned = derive(
            join_summary(values, ranges, keys),
            _bin="IF(_low = _high, 1, least(_bins, greatest(1, ceil((_value - _low) * _bins / (_high - _low)))))",
            _label="CAST(_bin AS STRING)",
            bin_center="_low + (_bin - 0.5D) * (_high - _low) / _bins",
        )
        feature_dfs.append(binned)
    buckets = reduce(
        DataFrame.union,
        (df.select(*keys, "_label", "bin_center", "_score") for df in feature_dfs),
    )
    return buckets.groupBy(
        *keys, *aliased_columns(bucket_label="_label"), "bin_center"
    ).agg(*aliased_columns(n_rows="count(*)", mean_effect="avg(_score)"))


def feature_segment_report(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    group: Sequence[str] = BY_MODEL,
    max_bins: int = 6,
    max_labels: int = 15,
    score: str = "score",
) -> DataFrame:
    """Aggregate effects per quantile bin or category of each feature, grouping infrequent labels as ``other``."""
    keys = [*group, "feature"]
    passthrough_cols = ["_score", *_label_columns(rows)]
    features = map(quoted, [*numeric, *categorical])
    rows = materialize(
        derive(rows, _score=score)
        .filter(is_finite("_score"))
        .selectExpr(*group, *passthrough_cols, *features)
    )
    max_group_size = get_max_count(rows.groupBy(*group).count(), "count")
    feature_dfs = (
        [_unpivot_categorical_features(rows, categorical)] if categorical else []
    )
    if numeric:
        feature_dfs.append(
            _assign_quantile_bins(
                _unpivot_numeric_features(rows, numeric), keys, max_bins, max_group_size
            )
        )
    labelled = reduce(
        DataFrame.union,
        (df.select(*keys, "_label", *passthrough_cols) for df in feature_dfs),
    )

    label_counts = labelled.groupBy(*keys, "_label").count()
    ranked_labels = derive(
        label_counts, place=f"row_number() {over(keys, ['count DESC', '_label'])}"
    )
    top_labels = ranked_labels.filter(f"place <= {max_labels}").drop("count")
    segmented = derive(
        join_summary(labelled, top_labels, [*keys, "_label"], "left"),
        segment_label="IF(place IS NULL, 'other', _label)",
    )

    observed_aggs = {}
    if _has_labels(rows):
        observed_aggs = {
            "treated_rate": "avg(IF(t = 1, y, NULL))",
            "control_rate": "avg(IF(t = 0, y, NULL))",
            "observed_diff": rate_difference(),
            "t_rate": "avg(t)",
        }
    segment_keys = [*keys, "segment_label"]
    means = segmented.groupBy(*segment_keys).agg(
        *aliased_columns(n_rows="count(*)", effect_mean="avg(_score)", **observed_aggs)
    )
    quantiles = exact_quantiles(
        segmented, segment_keys, "_score", EFFECT_QUANTILES, max_group_size
    )
    return means.join(quantiles, segment_keys).select(
        *segment_keys, "n_rows", "effect_mean", *EFFECT_QUANTILES, *observed_aggs
    )


def _assign_quantile_bins(
    values: DataFrame, keys: list[str], max_bins: int, max_group_size: int
) -> DataFrame:
    """Label each value with the number of its right-closed quantile bin, counting only non-empty bins."""
    with_bin_counts = join_summary(
        values,
        values.groupBy(*keys).agg(
            *aliased_columns(_bins=capped_count_distinct("_value + 0", max_bins))
        ),
        keys,
    )
    # Bin edge k lies between two adjacent values. No value lies strictly between them, so the lower value
    # gives the same split as the edge; the upper value shows whether the edge equals the minimum.
    adjacent_ranks = (
        "k -> array(1 + k * (n - 1) DIV _bins, 1 + (k * (n - 1) + _bins - 1) DIV _bins)"
    )
    edges = order_statistics(
        with_bin_counts.filter("_bins >= 2"),
        [*keys, "_bins"],
        "_value",
        f"flatten(transform(sequence(0, _bins), {adjacent_ranks}))",
        at_most=max_group_size,
    )
    above_minimum = "filter(sequence(1, _bins), k -> picked[2 * k + 1] > picked[0])"
    cut_points = edges.select(
        *keys,
        *aliased_columns(
            _cuts=f"array_distinct(transform({above_minimum}, k -> picked[2 * k] + 0))"
        ),
    )
    label_expr = f"""CASE WHEN _cuts IS NULL THEN 'constant' WHEN _value IS NULL THEN '{MISSING_LABEL}'
                     ELSE CAST(1 + {count_below("_cuts", "_value", max_bins)} AS STRING) END"""
    return derive(join_summary(values, cut_points, keys, "left"), _label=label_expr)


def _unpivot_numeric_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    values = {
        name: finite_or(to_double(quoted(name), rows.schema[name].dataType))
        for name in features
    }
    return rows.select(
        "*",
        explode_records(
            {"feature": text(name), "_value": value} for name, value in values.items()
        ),
    )


def _unpivot_categorical_features(
    rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    labels = {
        name: level_label(quoted(name), rows.schema[name].dataType) for name in features
    }
    return rows.select(
        "*",
        explode_records(
            {"feature": text(name), "_label": label} for name, label in labels.items()
        ),
    )


def _has_labels(rows: DataFrame) -> bool:
    return {"t", "y"} <= set(rows.columns)


def _label_columns(rows: DataFrame) -> list[str]:
    return ["t", "y"] if _has_labels(rows) else []
