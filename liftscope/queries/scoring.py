"""Batch and streaming scoring of new customer requests using saved model bundles."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.sql import derive, text
from liftscope.learning.effect_learners import (
    DRLearner,
    EffectLearner,
    LinearDML,
    SLearner,
    TLearner,
    XLearner,
)
from liftscope.learning.forests import SingleTree
from liftscope.operators.comparison import SURROGATE
from liftscope.operators.preprocessing import Preprocessor
from liftscope.plans.analyze import analyze
from liftscope.plans.bundle import Bundle, promote
from liftscope.plans.config import AnalysisConfig, BundleSettings
from liftscope.plans.prepare import prepare
from liftscope.plans.refit import fit_bundle
from liftscope.plans.score import score_table
from liftscope.queries.analysis import MAILING_CONFIG, OFFER_CONFIG
from liftscope.queries.preparation import EXPERIMENT_CONFIG
from liftscope.queries.tables import (
    STUDY_CATEGORICAL_FEATURES,
    STUDY_FEATURES,
    read_request_stream,
    read_raw_table,
    study,
    table,
)
from liftscope.runtime import new_scratch_path
from liftscope.sources.outputs import Folder, get_latest_version
from liftscope.streaming import monitoring, scoring

logger = logging.getLogger(__name__)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mailing treatment effect for each request with a saved bundle's champion model."""
    scores_df = _score(
        spark, data_dir, build_study_bundle(spark, data_dir, "mailing", [TLearner()])
    )
    return scores_df.toDF("request_id", "cate", "bundle_id", "model_name")


def score_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the treatment effect for each request with the champion and both challengers."""
    learners = [SLearner(), TLearner(), XLearner()]
    bundle_path = build_study_bundle(spark, data_dir, "mailing", learners)
    return _score(spark, data_dir, bundle_path, [learner.kind for learner in learners])


def score_multi_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the effects of a letter and a call for each request, and recommend a treatment."""
    return _rename_to_offer_columns(
        _score(
            spark, data_dir, build_study_bundle(spark, data_dir, "offer", [LinearDML()])
        )
    )


def score_with_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a treatment using the bundle's interpretable surrogate trees instead of its champion."""
    bundle_path = build_study_bundle(
        spark, data_dir, "offer", [DRLearner()], SingleTree()
    )
    return _rename_to_offer_columns(_score(spark, data_dir, bundle_path, [SURROGATE]))


def raw_extracts_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation, analysis, bundling and scoring end to end, showing the training encodings and medians in use."""
    prepared = prepare(
        read_raw_table(spark, data_dir, "campaign_extracts"),
        EXPERIMENT_CONFIG,
        new_scratch_path(spark, "experiment"),
    )
    config = AnalysisConfig(
        (SLearner(), TLearner()),
        bundle=BundleSettings("campaign_v1", challengers=False),
    )
    analysis = analyze(
        prepared.table,
        config,
        new_scratch_path(spark, "analysis"),
        preprocessor=prepared.preprocessor,
    )
    scores_df = _score(
        spark,
        data_dir,
        analysis.bundle_path,
        keep=["request_id", "segment", "annual_premium"],
    )
    return scores_df.drop("bundle_id").toDF(
        "request_id", "segment_code", "premium_used", "cate", "model_name"
    )


def promote_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request before and after promoting the challenger, alongside the challenger's own score."""
    bundle_path = build_study_bundle(
        spark, data_dir, "mailing", [SLearner(), TLearner()]
    )
    requests_df = table(spark, data_dir, "scoring_requests").distinct()

    def add_scores(
        df: DataFrame, stage: str, model_name: str | None = None
    ) -> DataFrame:
        bundle = Bundle.load(spark, bundle_path)
        model_name = model_name or bundle.champion
        score_exprs = {
            f"model_{stage}": text(model_name),
            f"cate_{stage}": "effects[0]",
        }
        return derive(bundle.model(model_name).transform(df), **score_exprs)

    pre_promotion_df = add_scores(
        add_scores(requests_df, "before"), "challenger", TLearner.kind
    )
    promote(spark, bundle_path, TLearner.kind)
    try:
        promote(spark, bundle_path, XLearner.kind)
    except ValueError as exc:
        logger.info("The champion stays: %s", exc)
    comparison_df = add_scores(pre_promotion_df, "after")
    return comparison_df.select(
        "request_id",
        "model_before",
        "model_after",
        "cate_before",
        "cate_after",
        "cate_challenger",
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with a restartable streaming query and return its output."""
    bundle_path = build_study_bundle(spark, data_dir, "mailing", [TLearner()])
    folder = Folder(spark, new_scratch_path(spark, "score_stream"))
    output_path = folder.path_of("scores")
    checkpoint_path = folder.path_of("state")
    passthrough_columns = ["request_id", "requested_at"]
    scoring.score_stream(
        read_request_stream(spark, data_dir),
        bundle_path,
        output_path,
        checkpoint_path,
        keep=passthrough_columns,
    ).awaitTermination()
    return folder.read_table("scores").toDF(
        *passthrough_columns, "cate", "bundle_id", "model_name"
    )


def encode_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the request stream with the encodings and medians fitted on the study's features."""
    folder = Folder(spark, new_scratch_path(spark, "encode_stream"))
    preprocessor_folder = folder / "preprocessor"
    output_path = folder.path_of("encoded")
    checkpoint_path = folder.path_of("state")
    Preprocessor.fit(
        table(spark, data_dir, "study_features"), STUDY_FEATURES, fill_method="median"
    ).save(preprocessor_folder)
    request_stream = read_request_stream(spark, data_dir)
    scoring.encode_stream(
        request_stream,
        preprocessor_folder.path,
        output_path,
        checkpoint_path,
        keep=["request_id"],
    ).awaitTermination()
    return folder.read_table("encoded")


def schema_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, cast failures and unseen categories in the request stream, per day and feature."""
    features_df = table(spark, data_dir, "study_features")
    expected_schema = features_df.drop("row_id").schema
    preprocessor = Preprocessor.fit(features_df, STUDY_CATEGORICAL_FEATURES)
    output_path = new_scratch_path(spark, "schema_report")
    checkpoint_path = new_scratch_path(spark, "schema_state")
    request_stream = read_request_stream(spark, data_dir)
    monitoring.monitor_schema(
        request_stream,
        expected_schema,
        preprocessor,
        "requested_at",
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return get_latest_version(spark, output_path).read_table("report")


def build_study_bundle(
    spark: SparkSession,
    data_dir: str,
    experiment: str,
    learners: Sequence[EffectLearner],
    surrogate: SingleTree | None = None,
) -> str:
    """Fit learners on an experiment, save them with the first as champion, and return the bundle's path."""
    base_config = {"mailing": MAILING_CONFIG, "offer": OFFER_CONFIG}[experiment]
    champion_config = replace(base_config.champion, manual=learners[0].kind)
    config = replace(
        base_config,
        models=tuple(learners),
        champion=champion_config,
        surrogate=surrogate,
    )
    bundle_path = f"{new_scratch_path(spark, 'bundles')}/{config.bundle.name}"
    fit_bundle(study(spark, data_dir, experiment), config, bundle_path)
    return bundle_path


def _score(
    spark: SparkSession,
    data_dir: str,
    bundle_path: str,
    models: Sequence[str] = (),
    keep: Sequence[str] = ("request_id",),
) -> DataFrame:
    return score_table(
        bundle_path,
        read_raw_table(spark, data_dir, "scoring_requests"),
        new_scratch_path(spark, "scores"),
        keep,
        models,
    )


def _rename_to_offer_columns(scores_df: DataFrame) -> DataFrame:
    recommendation_columns = (
        "cate_t1",
        "cate_t2",
        "optimal_treatment",
        "treatment_confidence",
    )
    return scores_df.toDF(
        "request_id", *recommendation_columns, "bundle_id", "model_name"
    )
