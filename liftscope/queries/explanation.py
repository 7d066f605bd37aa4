"""Feature attribution and customer segmentation queries for estimated treatment effects."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.labels import has_labels
from liftscope.functions.sql import text
from liftscope.learning import importance, shapley
from liftscope.learning.effect_learners import DRLearner, TLearner, fit_learners
from liftscope.learning.estimator import EffectEstimator, EffectModel
from liftscope.operators import segments
from liftscope.operators.sampling import with_row_keys
from liftscope.plans import explain
from liftscope.plans.refit import fit_bundle
from liftscope.queries.analysis import build_custom_models_study
from liftscope.queries.scoring import build_study_bundle
from liftscope.queries.tables import (
    GROUP_COUNTS,
    STUDY_CATEGORICAL_FEATURES,
    STUDY_FEATURES,
    STUDY_NUMERIC_FEATURES,
    load_holdout_study,
    outputs,
    read_raw_table,
    study,
    table,
)
from liftscope.runtime import (
    join_summary,
    run_concurrently,
    materialize,
    new_scratch_path,
)
from liftscope.sources.outputs import get_latest_version

PAST_NUMERIC_FEATURES = ("age", "annual_premium", "claims", "tariff_year")
PAST_CATEGORICAL_FEATURES = ("segment", "occupation")


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the predicted effect of each mailing holdout row into per-feature Shapley values."""
    exploded_df = shapley.explode_attributions(_compute_shapley_values(spark, data_dir))
    attributions_df = exploded_df.select(
        "row_id", "feature", "attribution", "base_value", "effect"
    )
    with outputs(spark, "attributions") as folder:
        return folder.write_table("attributions", attributions_df)


def attribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean Shapley value per bin or category."""
    shapley_df = materialize(_compute_shapley_values(spark, data_dir))
    categorical_cols = ("has_email", *STUDY_CATEGORICAL_FEATURES)
    profile_df = segments.feature_profile(
        shapley_df,
        STUDY_NUMERIC_FEATURES,
        categorical_cols,
        group=(),
        score="attributions[feature]",
    )
    return profile_df.withColumnRenamed("mean_effect", "mean_attribution")


def explain_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by Shapley attribution for a saved champion model across all scoring requests."""
    bundle = build_study_bundle(spark, data_dir, "mailing", [TLearner()])
    return explain.explain_bundle(
        bundle,
        read_raw_table(spark, data_dir, "scoring_requests"),
        new_scratch_path(spark, "explained"),
    )


def explain_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-request Shapley values and permutation importances for a bundle of two custom models."""
    study_df, config = build_custom_models_study(study(spark, data_dir, "mailing"))
    fit_bundle(
        study_df,
        config,
        bundle_path := f"{new_scratch_path(spark, 'bundles')}/{config.bundle.name}",
    )
    requests_df = read_raw_table(spark, data_dir, "scoring_requests").dropDuplicates(
        ["request_id"]
    )

    def explain_model(model_name: str) -> DataFrame:
        output_path = new_scratch_path(spark, "explained")
        settings = explain.ExplainSettings("both", exact=True)
        explain.explain_bundle(
            bundle_path,
            requests_df,
            output_path,
            model_name,
            settings,
            key="request_id",
        )
        read_table = get_latest_version(spark, output_path).read_table
        attributions_df = join_summary(
            read_table("attributions"),
            read_table("background").selectExpr("row_id", "1 AS drawn"),
            ["row_id"],
            "left",
        )
        return join_summary(
            attributions_df,
            read_table("permutation_importances").select("feature", "importance"),
            ["feature"],
        ).selectExpr(
            f"{text(model_name)} AS model",
            "row_id AS request_id",
            "feature",
            "drawn IS NOT NULL AS in_background",
            "effect",
            "base_value",
            "attribution",
            "importance AS permutation_importance",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(explain_model, name) for name in config.model_names]
        ),
    )


def effect_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance for both offers' predicted effects on the scoring requests."""
    model = EffectEstimator(
        DRLearner(), STUDY_FEATURES, groups=GROUP_COUNTS["offer"]
    ).fit(study(spark, data_dir, "offer"))
    requests_df = materialize(
        with_row_keys(read_raw_table(spark, data_dir, "scoring_requests"))
    )
    importances_df = importance.effect_permutation_importance(model, requests_df)
    with outputs(spark, "importances") as folder:
        folder.write_table("importances", importances_df)
    return importances_df


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's mean effect per category or equal-width bin of each feature."""
    return segments.feature_profile(
        _load_scores_with_features(spark, data_dir),
        PAST_NUMERIC_FEATURES,
        PAST_CATEGORICAL_FEATURES,
    )


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into deciles by each stored model's predicted effect."""
    return segments.segment_report(
        table(spark, data_dir, "past_scores").filter(has_labels())
    )


def feature_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and observed effects per quantile bin or category of each feature."""
    labelled_df = _load_scores_with_features(spark, data_dir).filter(has_labels())
    return segments.feature_segment_report(
        labelled_df, PAST_NUMERIC_FEATURES, PAST_CATEGORICAL_FEATURES
    )


def _compute_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    study_df, training = load_holdout_study(spark, data_dir)
    model = EffectModel.of(fit_learners(training, [TLearner()])[0])
    return shapley.shapley_values(model, study_df.filter("held_out"), training.rows)


def _load_scores_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = table(spark, data_dir, "past_units").select(
        "row_id", *PAST_NUMERIC_FEATURES, *PAST_CATEGORICAL_FEATURES
    )
    return table(spark, data_dir, "past_scores").join(features_df, "row_id")
