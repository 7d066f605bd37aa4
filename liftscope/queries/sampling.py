"""Reproducible sampling and splitting of the study's experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.labels import has_labels
from liftscope.functions.sql import explode_records, text
from liftscope.operators import sampling
from liftscope.queries.tables import GROUP_COUNTS, outputs, table
from liftscope.runtime import materialize


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the labelled rows in a 20% sample and in a sample capped at 10,000 rows, and write both samples."""
    labelled_df = materialize(
        table(spark, data_dir, "study_features").join(
            table(spark, data_dir, "mailing_labels"), "row_id"
        )
    )
    sample_specs = {
        "in_fraction": sampling.by_fraction(0.2),
        "in_cap": sampling.by_cap(10_000),
    }
    flagged_df = sampling.draw_samples(
        labelled_df, sample_specs, at_most=labelled_df.count()
    )
    with outputs(spark, "samples") as folder:
        folder.write_tables(
            **{
                name: flagged_df.filter(name).select(*labelled_df.columns)
                for name in sample_specs
            }
        )
    return flagged_df.selectExpr(
        "row_id", "t", "y", "in_cap_rows AS n_rows", *sample_specs
    )


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the offer rows sampled under each of two row caps, stratified by treatment group."""
    labels_df = table(spark, data_dir, "offer_labels").filter(
        f"t >= 0 AND t < {GROUP_COUNTS['offer']}"
    )
    n_rows = labels_df.count()
    caps = {f"cap_{cap}": cap for cap in (100_000, 1000)}
    sample_specs = {
        name: sampling.stratified_cap(cap, n_rows) for name, cap in caps.items()
    }
    cap_records = explode_records(
        {
            "row_cap": str(cap),
            "group_rows": f"{name}_rows",
            "quota": f"{name}_quota",
            "picked": name,
        }
        for name, cap in caps.items()
    )
    flagged_df = sampling.draw_samples(labels_df, sample_specs, at_most=n_rows).select(
        "row_id", "t", cap_records
    )
    return flagged_df.select("row_cap", "row_id", "t", "group_rows", "quota", "picked")


def sample_for_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw each learner's tuning sample, plus the union for the three learners that share the propensity task."""
    labels_df = table(spark, data_dir, "mailing_labels").filter(has_labels())
    group_sizes = sampling.group_sizes(labels_df, ["t"])
    min_group_size = min(group_sizes.get((group,), 0) for group in (0, 1))
    sample_specs = {
        name: sampling.learner_sample(fraction)
        for name, fraction in {"s": 0.25, "dr": 0.5, "dml": 0.75}.items()
    }
    sample_specs |= {
        name: sampling.learner_sample(fraction, min_group_size)
        for name, fraction in {"t": 1.0, "x": 0.5}.items()
    }
    flagged_df = sampling.draw_samples(
        labels_df,
        {f"in_{name}": spec for name, spec in sample_specs.items()},
        at_most=sum(group_sizes.values()),
    )
    sample_records = [
        {"sample_name": text(name), "quota": f"in_{name}_quota", "picked": f"in_{name}"}
        for name in sample_specs
    ]
    sample_records.append(
        {
            "sample_name": "'shared'",
            "quota": "CAST(NULL AS BIGINT)",
            "picked": "in_x OR in_dr OR in_dml",
        }
    )
    return flagged_df.select("row_id", "t", explode_records(sample_records)).select(
        "sample_name", "row_id", "t", "quota", "picked"
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the offer rows to shuffled cross-validation folds, stratified by treatment and outcome."""
    labels_df = table(spark, data_dir, "offer_labels").filter(
        has_labels(GROUP_COUNTS["offer"])
    )
    return sampling.assign_folds(labels_df).select(
        "row_id", "t", "y", "stratum_rows", "n_folds", "fold"
    )


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 20% of the mailing rows as a holdout test set, stratified by treatment and outcome."""
    labels_df = table(spark, data_dir, "mailing_labels").filter(has_labels())
    return sampling.split_holdout(labels_df).select("row_id", "t", "y", "is_test")
