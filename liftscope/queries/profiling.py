"""Profiling and data quality checks for the extracts, labels and scoring requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftscope.functions.labels import has_labels
from liftscope.functions.sql import derive, aliased_columns, text
from liftscope.functions.values import is_text
from liftscope.operators import (
    combining,
    dictionary,
    experiment_checks,
    profiling,
    schema,
)
from liftscope.plans.prepare import label_rows
from liftscope.queries.tables import (
    CAMPAIGN_LABEL_CONFIG,
    GROUP_COUNTS,
    YES_NO,
    outputs,
    read_raw_table,
    table,
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each extract column and infer whether it is categorical or numeric."""
    return profiling.profile_columns(
        read_raw_table(spark, data_dir, "campaign_extracts")
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract in a single scan, using approximate distinct counts and medians."""
    return profiling.approximate_profile(
        read_raw_table(spark, data_dir, "campaign_extracts")
    )


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sample values for each extract column and the distinct values of the label columns."""
    extract_df = read_raw_table(spark, data_dir, "campaign_extracts")
    return profiling.value_domains(
        extract_df, CAMPAIGN_LABEL_CONFIG.targets, CAMPAIGN_LABEL_CONFIG.treatment
    )


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature dictionary from the extract and write it in the format the preparation step expects."""
    dictionary_df = dictionary.build_dictionary(
        read_raw_table(spark, data_dir, "campaign_extracts"),
        CAMPAIGN_LABEL_CONFIG.targets,
        CAMPAIGN_LABEL_CONFIG.treatment,
        score="hist_score",
        excluded=["row_id", "file_index", "customer_id", "agent_note"],
    )
    with outputs(spark, "dictionary") as folder:
        return folder.write_table("dictionary", dictionary_df)


def reconcile_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches and mismatches between the manually maintained feature dictionary and the extract."""
    return dictionary.reconcile(
        *(
            read_raw_table(spark, data_dir, name)
            for name in ("feature_dictionary", "campaign_extracts")
        )
    )


def source_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treated share of each campaign file and flag imbalance across files."""
    return combining.source_balance(
        label_rows(
            read_raw_table(spark, data_dir, "campaign_extracts"), CAMPAIGN_LABEL_CONFIG
        )
    )


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize group sizes, outcome rates and the unadjusted treatment effect for both study experiments."""
    features_df = read_raw_table(spark, data_dir, "study_features")
    label_dfs = (
        table(spark, data_dir, f"{name}_labels")
        .filter(has_labels(n_groups))
        .select(*aliased_columns(experiment=text(name)), "row_id", "t", "y")
        for name, n_groups in GROUP_COUNTS.items()
    )
    matched_labels_df = reduce(DataFrame.union, label_dfs).join(
        features_df, "row_id", "left_semi"
    )
    categorical_flags = [
        is_text(field.dataType) for field in features_df.drop("row_id").schema
    ]
    return experiment_checks.experiment_summary(
        matched_labels_df, categorical_flags.count(False), categorical_flags.count(True)
    )


def train_eval_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for a shift in outcome rate or average treatment effect between the training and evaluation campaigns."""
    campaign_dfs = (
        label_rows(read_raw_table(spark, data_dir, name), CAMPAIGN_LABEL_CONFIG)
        for name in ("campaign_extracts", "eval_extracts")
    )
    return experiment_checks.train_eval_shift(
        *(df.filter(has_labels()) for df in campaign_dfs)
    )


def check_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the treatment and outcome values that the metrics would reject as invalid."""

    def check_table(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
        return derive(
            experiment_checks.check_labels(df, columns, YES_NO),
            label_name=f"'{table_name}.' || label_name",
        )

    report_dfs = [
        check_table(name, table(spark, data_dir, name), ["t", "y"])
        for name in ("mailing_labels", "offer_labels")
    ]
    report_dfs.append(
        check_table(
            "campaign_extracts",
            read_raw_table(spark, data_dir, "campaign_extracts"),
            ["mailed"],
        )
    )
    return reduce(DataFrame.union, report_dfs)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scoring requests with the saved training schema and count values that casting would lose."""
    with outputs(spark, "schema_drift") as folder:
        folder.write_json(
            "expected",
            read_raw_table(spark, data_dir, "study_features")
            .drop("row_id")
            .schema.jsonValue(),
        )
        expected_schema = StructType.fromJson(folder.read_json("expected"))
        return folder.write_table(
            "report",
            schema.schema_drift(
                read_raw_table(spark, data_dir, "scoring_requests"), expected_schema
            ),
        )
