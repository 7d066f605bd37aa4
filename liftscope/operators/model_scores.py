"""Scores of fitted models on held-out rows, used for tuning. Higher is better, except for losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftscope.functions.sql import derive, double, aliased_columns, over
from liftscope.functions.statistics import log_likelihood, residual_sum_of_squares
from liftscope.operators.curves import BY_MODEL
from liftscope.operators.ordering import running_totals
from liftscope.operators.quantiles import exact_quantiles

DEFAULT_STABILITY_WEIGHT = 0.3


def classifier_scores(
    df: DataFrame, group: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Compute negative log loss, accuracy and exact ROC AUC from ``(label, probabilities)`` rows.

    ``probabilities`` has one element per class; rows with an out-of-range label or probability are
    excluded. Multiclass AUC is one-vs-rest, weighted by class size. A group with a single class
    gets the neutral scores 0, 0 and 0.5.
    """
    df = df.filter(
        "label >= 0 AND label < size(probabilities) AND forall(probabilities, p -> p BETWEEN 0 AND 1)"
    )
    predicted_label = """IF(size(probabilities) = 2, IF(probabilities[1] >= 0.5D, 1, 0),
                      array_position(probabilities, array_max(probabilities)) - 1)"""
    has_multiple_classes = "min(label) < max(label)"
    pointwise_df = df.groupBy(*group).agg(
        *aliased_columns(
            n_rows="count(*)",
            neg_log_loss=f"IF({has_multiple_classes}, avg({log_likelihood('get(probabilities, label)')}), 0D)",
            accuracy=f"IF({has_multiple_classes}, count_if(label = {predicted_label}) / count(*), 0D)",
        )
    )
    per_class_df = df.selectExpr("*", "posexplode(probabilities) AS (class, p)").filter(
        "class > 0 OR size(probabilities) != 2"
    )
    class_indicators = {
        "members": "IF(label = class, 1L, 0L)",
        "others": "IF(label = class, 0L, 1L)",
    }
    ranked_df = running_totals(
        per_class_df,
        [*group, "class"],
        ["p"],
        class_indicators,
        merge_ties=True,
        at_most=at_most,
    )
    negatives_below_share = "try_divide(others - others_tied / 2, others_total)"
    auc = f"try_divide(sum(members_tied * {negatives_below_share}), sum(members_tied * sign(others_total)))"
    auc_df = ranked_df.groupBy(*group).agg(
        *aliased_columns(auc=f"coalesce({auc}, 0.5D)")
    )
    return pointwise_df.join(auc_df, list(group))


def fold_scores(
    df: DataFrame,
    group: Sequence[str],
    per_treatment: str = "false",
    group_size_expr: str | None = None,
) -> DataFrame:
    """Compute ``fold_score``, the mean ``row_score`` per fold, from ``(group..., fold, t)`` rows.

    Where the ``per_treatment`` predicate holds, each treatment group has its own model and is weighted
    equally; a group with fewer than two training rows could not have been fitted and is skipped.
    If some folds are missing, ``group_size_expr`` must give the full size of the treatment group ``part``.
    """
    fold_stats_df = df.groupBy(
        *group, "fold", *aliased_columns(part=f"IF({per_treatment}, t, NULL)")
    ).agg(*aliased_columns(n="count(*)", score="avg(row_score)"))
    group_size_expr = group_size_expr or f"sum(n) {over([*group, 'part'])}"
    train_sizes_df = derive(fold_stats_df, n_training=f"{group_size_expr} - n")
    return (
        train_sizes_df.filter("part IS NULL OR n_training >= 2")
        .groupBy(*group, "fold")
        .agg(*aliased_columns(fold_score="avg(score)"))
    )


def cross_validated_scores(
    fold_scores_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return the unweighted mean of the fold scores and the score of the first fold."""
    return fold_scores_df.groupBy(*group).agg(
        *aliased_columns(
            n_folds="CAST(count(*) AS INT)",
            cv_score="avg(fold_score)",
            single_fold_score="min_by(fold_score, fold)",
        )
    )


def r_scores(df: DataFrame, group: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the R-score: how much better ``score * t_res`` explains ``y_res`` than the best constant effect does."""
    explained = "try_divide(pow(avg(y_res * t_res), 2), avg(t_res * t_res))"
    losses_df = df.groupBy(*group).agg(
        *aliased_columns(
            n_rows="count(*)",
            r_loss="avg(pow(y_res - score * t_res, 2))",
            constant_loss=residual_sum_of_squares("avg(y_res * y_res)", explained),
        )
    )
    return derive(losses_df, r_score="1 - try_divide(r_loss, constant_loss)")


def dr_losses(df: DataFrame, group: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the mean squared error between ``score`` and the doubly robust outcome ``g``, averaged over folds."""
    fold_losses_df = df.groupBy(*group, "fold").agg(
        *aliased_columns(loss="avg(pow(g - score, 2))")
    )
    return fold_losses_df.groupBy(*group).agg(*aliased_columns(dr_loss="avg(loss)"))


def stability_penalties(
    df: DataFrame,
    group: Sequence[str] = BY_MODEL,
    weight: float = DEFAULT_STABILITY_WEIGHT,
    at_most: int | None = None,
) -> DataFrame:
    """Compute a penalty that grows with the standard deviation of the scores relative to their median."""
    medians_df = exact_quantiles(df, group, "score", {"middle": 0.5}, at_most=at_most)
    stddev_df = df.groupBy(*group).agg(*aliased_columns(spread="stddev_pop(score)"))
    penalty = f"{double(weight)} * log1p(spread / (abs(middle) + 1e-8D))"
    return stddev_df.join(medians_df, list(group)).select(
        *group, *aliased_columns(penalty=penalty)
    )


def effect_model_scores(
    df: DataFrame,
    group: Sequence[str] = BY_MODEL,
    stability_weight: float = DEFAULT_STABILITY_WEIGHT,
) -> DataFrame:
    """Compute an effect model's R and doubly robust objectives from ``(row_id, fold, score, y_res, t_res, g)`` rows."""
    join_keys = list(group)
    metrics_df = r_scores(df, group).join(dr_losses(df, group), join_keys)
    return metrics_df.join(
        stability_penalties(df, group, stability_weight), join_keys
    ).selectExpr(
        *group,
        "n_rows",
        "r_score",
        "dr_loss",
        "penalty",
        "r_score - penalty AS r_objective",
        "-dr_loss - penalty AS dr_objective",
    )
