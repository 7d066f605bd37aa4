"""Combine multiple input files into one experiment dataset. ``file_index`` identifies each row's source file."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from liftscope.functions.labels import benchmark_score, has_labels
from liftscope.functions.sql import derive, aliased_columns, quoted
from liftscope.functions.statistics import DEFAULT_SEED
from liftscope.functions.values import is_finite, nan_to_null
from liftscope.operators.sampling import SampleSpec, draw_samples
from liftscope.runtime import join_summary, hold

# Files are imbalanced if their treated shares differ by more than MAX_SHARE_SPREAD.
# A file within SHARE_TOLERANCE of the lowest share is not downsampled.
MAX_SHARE_SPREAD = Fraction(5, 100)
SHARE_TOLERANCE = Fraction(1, 100)


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Keep the first row per id according to ``order_by``, treating all missing ids as the same id.

    Partial aggregation leaves one candidate per id and task before the shuffle, so hot keys do not cause skew.
    """
    column_list = ", ".join(map(quoted, df.columns))
    first_row_expr = f"min_by(struct({column_list}), struct({', '.join(order_by)}))"
    dedup_key = nan_to_null(quoted(id_column), df.schema[id_column].dataType)
    return (
        df.groupBy(*aliased_columns(_id=dedup_key))
        .agg(*aliased_columns(_first=first_row_expr))
        .select("_first.*")
    )


def treated_only(df: DataFrame, control_file: int = 0) -> DataFrame:
    """Keep only treated rows and relabel those from ``control_file`` as control, to compare campaigns.

    Input from a single file is returned unchanged, since there is nothing to compare it with.
    """
    if not df.selectExpr("min(file_index) < max(file_index)").first()[0]:
        return df
    return derive(df.filter("t = 1"), t=f"IF(file_index = {int(control_file)}, 0, 1)")


def source_balance(df: DataFrame) -> DataFrame:
    """Compute each file's treated share and flag whether the shares differ enough to confound file with treatment."""
    shares_df = derive(
        _file_counts(df).drop("n_control"), treated_share="n_treated / n_rows"
    )
    spread_df = shares_df.selectExpr(
        "max(treated_share) - min(treated_share) AS share_spread"
    )
    return derive(
        join_summary(shares_df, spread_df, ()),
        imbalanced=f"share_spread > {float(MAX_SHARE_SPREAD)}D",
    )


def balance_quotas(df: DataFrame) -> DataFrame:
    """Compute the ``quota`` of treated rows each file should keep to match the lowest treated share.

    Shares are compared as exact fractions. Files without control rows cannot be balanced and keep all rows.
    """
    counts_df = _file_counts(df)
    share_args = "struct(n_treated, n_rows), n_treated / n_rows"
    min_max_counts = counts_df.selectExpr(
        f"min_by({share_args})", f"max_by({share_args})"
    ).first()
    min_share, max_share = (
        Fraction(*counts) if counts else Fraction(0) for counts in min_max_counts
    )
    quota_expr = "n_treated"
    if max_share - min_share > MAX_SHARE_SPREAD:
        share_threshold = min_share + SHARE_TOLERANCE
        target_odds = min_share / (1 - min_share)
        is_within_tolerance = f"n_treated * {share_threshold.denominator}BD < n_rows * {share_threshold.numerator}BD"
        downsampled_count = f"least(n_treated, greatest(1, n_control * {target_odds.numerator}BD DIV {target_odds.denominator}BD))"
        quota_expr = f"IF(n_control = 0 OR {is_within_tolerance}, n_treated, {downsampled_count})"
    return hold(
        derive(
            counts_df,
            target_share=f"{float(min_share)!r}D",
            quota=quota_expr,
            n_rows_after="n_rows - n_treated + quota",
        )
    )


def downsample_treated(
    df: DataFrame, quotas: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the per-file ``quota`` and a ``kept`` flag that is false only for treated rows excluded from the sample."""
    flagged_df = derive(
        join_summary(df, quotas.select("file_index", "quota"), ["file_index"]),
        _treated="t <=> 1",
    )
    sample_spec = SampleSpec(
        "IF(_treated, quota, n)", ["file_index", "quota", "_treated"]
    )
    return draw_samples(flagged_df, {"kept": sample_spec}, seed).drop(
        "_treated", "kept_rows", "kept_quota"
    )


def mark_evaluation_file(df: DataFrame, file_index: int) -> DataFrame:
    """Add an ``is_eval`` flag for rows from the given file; the column is all null if that file has no rows."""
    in_file = f"file_index = {int(file_index)}"
    return derive(
        df, is_eval="CAST(NULL AS BOOLEAN)" if df.filter(in_file).isEmpty() else in_file
    )


def align_inputs(
    features: DataFrame,
    labels: DataFrame,
    scores: DataFrame | None = None,
    n_groups: int = 2,
) -> DataFrame:
    """Full outer join features and labels on ``row_id``, then left join the optional historical scores.

    ``status`` is ``no_features``, ``no_labels``, ``bad_labels`` or ``ok``. ``labels`` may include an ``is_eval`` flag.
    """
    feature_exprs = [
        nan_to_null(quoted(field.name), field.dataType)
        for field in features.schema
        if field.name != "row_id"
    ]
    with_null_counts_df = derive(
        features,
        n_missing=" + ".join(f"IF({expr} IS NULL, 1, 0)" for expr in feature_exprs)
        or "0",
    )
    joined_df = with_null_counts_df.join(
        derive(labels, _labelled="true"), "row_id", "full"
    )
    if scores is None:
        joined_df = derive(joined_df, hist_score="CAST(NULL AS DOUBLE)")
    else:
        joined_df = joined_df.join(
            scores.select("row_id", "hist_score"), "row_id", "left"
        )
    return derive(
        joined_df,
        status=f"""CASE WHEN n_missing IS NULL THEN 'no_features' WHEN _labelled IS NULL THEN 'no_labels'
                        WHEN {has_labels(n_groups)} THEN 'ok' ELSE 'bad_labels' END""",
        is_eval="is_eval <=> true" if "is_eval" in labels.columns else "false",
        has_score=is_finite("hist_score"),
        hist_score=benchmark_score("hist_score"),
    ).drop("_labelled")


def _file_counts(df: DataFrame) -> DataFrame:
    count_cols = aliased_columns(
        n_rows="count(*)", n_treated="count_if(t = 1)", n_control="count_if(t = 0)"
    )
    return hold(df.groupBy("file_index").agg(*count_cols))
