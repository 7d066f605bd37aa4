"""Readers and shared query helpers for the insurance campaign tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.labels import has_labels
from liftscope.functions.sql import derive
from liftscope.learning.training import TrainingSet
from liftscope.operators.sampling import LABEL_STRATA
from liftscope.plans.prepare import PrepareConfig
from liftscope.runtime import new_scratch_path
from liftscope.sources.outputs import Folder, publishing
from liftscope.streaming.files import read_file_stream

# Explicit schemas avoid a schema inference job. Raw extracts use the schema stored in their files.
SCHEMAS = {
    "study_features": """row_id BIGINT, age INT, tenure_months INT, annual_premium DOUBLE, monthly_premium DOUBLE,
        loyalty_points DOUBLE, policies INT, claims INT, days_since_contact DOUBLE, area_income DOUBLE,
        tariff_year INT, has_email BOOLEAN, segment STRING, channel STRING, occupation STRING""",
    "mailing_labels": "row_id BIGINT, t INT, y INT, is_eval BOOLEAN",
    "offer_labels": "row_id BIGINT, t INT, y INT",
    "legacy_scores": "row_id BIGINT, hist_score DOUBLE",
    "past_units": """row_id BIGINT, t INT, y INT, is_eval BOOLEAN, fold INT, hist_score DOUBLE, mu0 DOUBLE,
        mu1 DOUBLE, p_outcome DOUBLE, propensity DOUBLE, age INT, annual_premium DOUBLE, claims INT,
        tariff_year INT, segment STRING, occupation STRING""",
    "past_scores": "row_id BIGINT, model STRING, t INT, y INT, score DOUBLE, train_score DOUBLE",
    "past_arm_scores": "row_id BIGINT, model STRING, t INT, y INT, effects ARRAY<DOUBLE>, propensities ARRAY<DOUBLE>",
    "scoring_requests": """request_id BIGINT, requested_at TIMESTAMP, customer_id BIGINT, segment STRING,
        channel STRING, occupation STRING, age STRING, annual_premium STRING, monthly_premium DOUBLE,
        tenure_months BIGINT, loyalty_points DOUBLE, policies INT, claims DOUBLE, days_since_contact DOUBLE,
        tariff_year INT, has_email BOOLEAN, app_logins INT""",
}

STUDY_NUMERIC_FEATURES = (
    "age",
    "tenure_months",
    "annual_premium",
    "monthly_premium",
    "loyalty_points",
    "policies",
    "claims",
    "days_since_contact",
    "area_income",
    "tariff_year",
)
STUDY_CATEGORICAL_FEATURES = ("segment", "channel", "occupation")
STUDY_FEATURES = (*STUDY_NUMERIC_FEATURES, "has_email", *STUDY_CATEGORICAL_FEATURES)

# Number of groups per experiment, including control: "mailing" tests a letter, "offer" a letter or a call.
GROUP_COUNTS = {"mailing": 2, "offer": 3}

# The extracts use German yes/no flags (ja/nein).
YES_NO = {"J": 1, "N": 0}
CAMPAIGN_LABEL_CONFIG = PrepareConfig(
    targets=("bought_online", "bought_agent"),
    treatment="mailed",
    treatment_labels=YES_NO,
)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests as a stream. The path is a glob so that it can match a file or a directory."""
    return read_file_stream(
        spark, f"{data_dir}/{{scoring_requests}}.parquet", SCHEMAS["scoring_requests"]
    )


def study(spark: SparkSession, data_dir: str, experiment: str) -> DataFrame:
    """Join the study features to an experiment's labels, keeping only rows with valid labels."""
    labels_df = table(spark, data_dir, f"{experiment}_labels").filter(
        has_labels(GROUP_COUNTS[experiment])
    )
    return table(spark, data_dir, "study_features").join(labels_df, "row_id")


def load_study_training_set(
    spark: SparkSession,
    data_dir: str,
    experiment: str,
    folds: int = 1,
    strata: Sequence[str] = LABEL_STRATA,
) -> TrainingSet:
    """Build a training set from all study rows of an experiment."""
    study_df = study(spark, data_dir, experiment)
    return TrainingSet.build(
        study_df,
        STUDY_FEATURES,
        groups=GROUP_COUNTS[experiment],
        folds=folds,
        strata=strata,
    )


def load_holdout_study(
    spark: SparkSession, data_dir: str, folds: int = 1
) -> tuple[DataFrame, TrainingSet]:
    """Return all mailing rows and a training set that excludes the holdout rows."""
    study_df = derive(
        study(spark, data_dir, "mailing"), held_out="is_eval <=> true"
    ).drop("is_eval")
    return study_df, TrainingSet.build(
        study_df.filter("NOT held_out"), STUDY_FEATURES, folds=folds
    )


def outputs(spark: SparkSession, job_name: str) -> AbstractContextManager[Folder]:
    """Return a context manager that publishes a query's output to a new folder in shared storage."""
    return publishing(spark, new_scratch_path(spark, job_name))
