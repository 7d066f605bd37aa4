"""Monitor incoming requests for missing values, failed casts and unseen categories.

The streaming state is one row of counters per day. It is small enough to keep without a watermark,
so late-arriving rows are always counted.
"""

from __future__ import annotations

from collections import deque
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from liftscope.functions.sql import (
    explode_records,
    derive,
    aliased_columns,
    quoted,
    text,
)
from liftscope.operators.preprocessing import Preprocessor
from liftscope.operators.schema import conform, conversion_checks
from liftscope.settings import require
from liftscope.sources import storage
from liftscope.sources.outputs import Folder, get_latest_version, publishing
from liftscope.streaming.files import checkpointed

QUALITY_METRICS = ("n_missing", "n_lost", "n_unseen")


def daily_schema_report(
    requests: DataFrame, expected: StructType, known: Preprocessor, time_column: str
) -> DataFrame:
    """Compute data quality metrics per UTC day and expected feature, for batch or streaming input.

    ``known`` provides the category levels seen in training.
    """
    day_expr = f"date_from_unix_date(CAST(floor(unix_seconds({quoted(time_column)}) / 86400) AS INT))"
    flags = {"request_day": f"coalesce(CAST({day_expr} AS STRING), 'unknown')"}
    for i, feature in enumerate(expected):
        flags[f"n_missing_{i}"], flags[f"n_lost_{i}"] = conversion_checks(
            requests.schema, feature
        )
        flags[f"n_unseen_{i}"] = "false"
    flagged_df = conform(derive(requests, **flags), known.schema, keep=list(flags))
    for name in known.categorical:
        unseen_flag = {
            f"n_unseen_{expected.names.index(name)}": f"{quoted(name)} IS NOT NULL AND _code IS NULL"
        }
        flagged_df = derive(
            known.with_code(flagged_df, name, "_code"), **unseen_flag
        ).drop("_code")

    count_exprs = {flag: f"count_if({flag})" for flag in flags if flag != "request_day"}
    daily_counts_df = flagged_df.groupBy("request_day").agg(
        *aliased_columns(n_day="count(*)", **count_exprs)
    )
    feature_metrics = explode_records(
        {
            "feature": text(name),
            "n_rows": "n_day",
            **{metric: f"{metric}_{i}" for metric in QUALITY_METRICS},
        }
        for i, name in enumerate(expected.names)
    )
    return daily_counts_df.select("request_day", feature_metrics)


def monitor_schema(
    requests: DataFrame,
    expected: StructType,
    known: Preprocessor,
    time_column: str,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
    keep_reports: int = 24,
) -> StreamingQuery:
    """Publish the full ``report`` after each micro-batch; a replayed batch republishes the same totals.

    Only the latest ``keep_reports`` versions published by this run of the stream are retained.
    If the known levels are too many to broadcast, each micro-batch is aggregated as a static DataFrame, whose
    join spreads hot keys across all tasks, and the counts are added to the previous batch's running totals.
    """
    require(keep_reports >= 1, "keep_reports must be positive")
    report_paths: deque[str] = deque()

    def publish_report(report_df: DataFrame, _: int) -> None:
        with publishing(report_df.sparkSession, output) as folder:
            folder.write_table("report", report_df)
        report_paths.append(folder.path)
        if len(report_paths) > keep_reports:
            storage.delete_folder(report_df.sparkSession, report_paths.popleft())

    build_report = partial(
        daily_schema_report, expected=expected, known=known, time_column=time_column
    )
    totals_folder = Folder(requests.sparkSession, checkpoint_dir) / "totals"
    snapshot_paths = deque()

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = build_report(batch_df)
        if batch_id:
            counts_df = counts_df.union(
                get_latest_version(
                    totals_folder.spark, totals_folder.path_of(str(batch_id - 1))
                ).read_table("report")
            )
        sum_aggs = aliased_columns(
            **{name: f"sum({name})" for name in ("n_rows", *QUALITY_METRICS)}
        )
        with publishing(
            totals_folder.spark, totals_folder.path_of(str(batch_id))
        ) as folder:
            publish_report(
                folder.write_table(
                    "report", counts_df.groupBy("request_day", "feature").agg(*sum_aggs)
                ),
                batch_id,
            )
        snapshot_paths.append(folder.path)
        if len(snapshot_paths) > 2:
            storage.delete_folder(totals_folder.spark, snapshot_paths.popleft())

    if not known.codes.isLocal():
        return (
            checkpointed(requests, checkpoint_dir, interval)
            .foreachBatch(update_totals)
            .start()
        )
    return (
        checkpointed(build_report(requests), checkpoint_dir, interval)
        .outputMode("complete")
        .foreachBatch(publish_report)
        .start()
    )
