"""Data preparation queries for the raw campaign extracts and the study tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.labels import benchmark_score
from liftscope.functions.sql import (
    array,
    explode_records,
    derive,
    aliased_columns,
    text,
)
from liftscope.functions.values import is_text
from liftscope.operators import combining, schema
from liftscope.operators.preprocessing import FILL_METHODS, fill_values, filled_columns
from liftscope.plans.prepare import prepare
from liftscope.queries.tables import (
    CAMPAIGN_LABEL_CONFIG,
    STUDY_NUMERIC_FEATURES,
    outputs,
    read_raw_table,
    table,
)
from liftscope.runtime import run_concurrently, hold, new_scratch_path

EXPERIMENT_FEATURES = (
    "age",
    "annual_premium",
    "policies",
    "claims",
    "days_since_contact",
    "segment",
    "occupation",
)
EXPERIMENT_CONFIG = replace(
    CAMPAIGN_LABEL_CONFIG,
    score="hist_score",
    features=EXPERIMENT_FEATURES,
    numeric=("age", "annual_premium"),
    categorical=("segment", "occupation"),
    fill_method="median",
    id_column="customer_id",
    evaluation_file=3,
)


def prepare_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the experiment table: deduplicate by customer, encode categoricals and impute with medians."""
    prepared = prepare(
        read_raw_table(spark, data_dir, "campaign_extracts"),
        EXPERIMENT_CONFIG,
        new_scratch_path(spark, "experiment"),
    )
    return prepared.table.drop("file_index")


def prepare_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training encodings and medians to the evaluation campaign, whose schema has drifted."""
    train_df, eval_df = (
        read_raw_table(spark, data_dir, name)
        for name in ("campaign_extracts", "eval_extracts")
    )
    config = replace(EXPERIMENT_CONFIG, score=None, evaluation_file=None)
    return prepare(
        train_df, config, new_scratch_path(spark, "eval_set"), evaluation=eval_df
    ).evaluation.drop("file_index")


def prepare_by_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the features selected by the manually maintained dictionary and return them in long format."""
    prepared = prepare(
        read_raw_table(spark, data_dir, "campaign_extracts"),
        replace(CAMPAIGN_LABEL_CONFIG, excluded=("customer_id",)),
        new_scratch_path(spark, "by_dictionary"),
        dictionary=read_raw_table(spark, data_dir, "feature_dictionary"),
    )
    categorical_features = prepared.preprocessor.categorical
    feature_structs = array(
        f"struct({text(name.upper())}, '{'cat' if name in categorical_features else 'num'}', CAST({name} AS DOUBLE))"
        for name in prepared.preprocessor.schema.names
    )
    typed_structs = f"CAST({feature_structs} AS ARRAY<STRUCT<feature: STRING, kind: STRING, encoded: DOUBLE>>)"
    return prepared.table.selectExpr("row_id", f"inline({typed_structs})")


def prepare_treated_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cross-campaign experiment from treated rows, using those in the first file as the control group."""
    config = replace(
        CAMPAIGN_LABEL_CONFIG,
        features=("age", "annual_premium", "segment"),
        numeric=("annual_premium",),
        categorical=("segment",),
        control_file=0,
        id_column="customer_id",
    )
    prepared = prepare(
        read_raw_table(spark, data_dir, "campaign_extracts"),
        config,
        new_scratch_path(spark, "treated_only"),
    )
    return derive(prepared.table, age="CAST(age AS INT)")


def prepare_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows remain after downsampling each file's treated rows to match the lowest treated share."""
    config = replace(
        EXPERIMENT_CONFIG,
        balance=True,
        id_column=None,
        fill_method=None,
        evaluation_file=None,
    )
    prepared = prepare(
        read_raw_table(spark, data_dir, "campaign_extracts"),
        config,
        new_scratch_path(spark, "balanced"),
    )
    return prepared.folder.read_table("thinning")


def align_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the study's feature, label and score tables and report each row's status."""
    input_dfs = (
        table(spark, data_dir, name)
        for name in ("study_features", "mailing_labels", "legacy_scores")
    )
    with outputs(spark, "aligned") as folder:
        aligned_df = folder.write_table("rows", combining.align_inputs(*input_dfs))
        folder.write_tables(
            analysis=aligned_df.filter("status = 'ok'").drop(
                "status", "has_score", "n_missing"
            ),
            status_counts=aligned_df.groupBy("status").count(),
        )
    reversed_score = aliased_columns(
        hist_score_reversed=benchmark_score("hist_score", higher_is_better=False)
    )
    return aligned_df.select(
        "row_id",
        "status",
        "t",
        "y",
        "is_eval",
        "has_score",
        "hist_score",
        *reversed_score,
        "n_missing",
    )


def rescue_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which string features in both extracts hold numeric values, and write the converted tables."""
    with outputs(spark, "rescued") as folder:

        def convert_numeric_strings(table_name: str) -> DataFrame:
            raw_df = read_raw_table(spark, data_dir, table_name)
            string_features = [
                f.name
                for f in raw_df.schema
                if is_text(f.dataType) and f.name != CAMPAIGN_LABEL_CONFIG.treatment
            ]
            report_df = hold(schema.numeric_text_report(raw_df, string_features))
            folder.write_table(
                table_name,
                schema.parse_columns(raw_df, schema.numeric_text_columns(report_df)),
            )
            return report_df.select(*aliased_columns(table_name=text(table_name)), "*")

        train_report_df, eval_report_df = run_concurrently(
            spark,
            [
                partial(convert_numeric_strings, "campaign_extracts"),
                partial(convert_numeric_strings, "eval_extracts"),
            ],
        )
    return train_report_df.union(eval_report_df)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the study's numeric features with each of the five fill methods."""
    features_df = table(spark, data_dir, "study_features")
    results = run_concurrently(
        spark,
        [
            partial(fill_values, features_df, STUDY_NUMERIC_FEATURES, method)
            for method in FILL_METHODS
        ],
    )
    fill_values_by_method = dict(zip(FILL_METHODS, results))
    with outputs(spark, "fill_values") as folder:
        folder.write_json("fill_values", fill_values_by_method)
    imputed_records = (
        {"fill_method": text(method), **filled_columns(features_df.schema, values)}
        for method, values in fill_values_by_method.items()
    )
    return features_df.select("row_id", explode_records(imputed_records)).select(
        "fill_method", "row_id", *STUDY_NUMERIC_FEATURES
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the scoring requests to the study's feature schema (columns, order and types)."""
    expected_schema = (
        read_raw_table(spark, data_dir, "study_features").drop("row_id").schema
    )
    return schema.conform(
        read_raw_table(spark, data_dir, "scoring_requests"),
        expected_schema,
        keep=["request_id"],
    )


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the narrowest type for each numeric column and write the extract downcast to those types."""
    extract_df = read_raw_table(spark, data_dir, "campaign_extracts")
    report_df = hold(schema.narrowest_types(extract_df))
    target_types = schema.get_downcast_types(report_df)
    with outputs(spark, "narrowed") as folder:
        folder.write_table("extract", schema.cast_columns(extract_df, target_types))
        folder.write_json("types", target_types)
    return report_df


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw extract, keeping the first record for each customer."""
    return combining.deduplicate_by_id(
        read_raw_table(spark, data_dir, "campaign_extracts"), "customer_id"
    )
