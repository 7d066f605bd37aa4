"""File source and sink shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from liftscope.settings import require
from liftscope.sources import storage
from liftscope.sources.outputs import Folder, get_latest_version, publishing

# Hidden from readers: the staging directory for micro-batch output, and Spark's file sink commit log.
STAGING_DIR = "_drafts"
COMMIT_LOG = "_spark_metadata"

Transform = Callable[[DataFrame], DataFrame]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or match a glob pattern."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch or 2**31 - 1)
        .parquet(path)
    )


def checkpointed(
    stream_df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Return a checkpointed stream writer. Without an ``interval``, it processes the available data and stops."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_exactly_once(
    stream_df: DataFrame,
    transform: Transform,
    output: str,
    checkpoint_dir: str,
    interval: str | None,
    *,
    by_batch: bool,
) -> StreamingQuery:
    """Append transformed rows to a Parquet folder with exactly-once semantics across restarts.

    A streaming join with a large table cannot be salted, so a hot key would skew one task. ``by_batch`` transforms
    each micro-batch as a static DataFrame instead. An output folder started in that mode stays in that mode.
    """
    folder = Folder(stream_df.sparkSession, output)
    if not (by_batch or folder.has(STAGING_DIR)):
        return (
            checkpointed(transform(stream_df), checkpoint_dir, interval)
            .format("parquet")
            .start(output)
        )
    require(
        not folder.has(COMMIT_LOG),
        f"{output} was begun with tables small enough to broadcast; use a new folder.",
    )
    writer = checkpointed(stream_df, checkpoint_dir, interval)
    return writer.foreachBatch(
        lambda batch_df, batch_id: append_batch(batch_df, batch_id, transform, folder)
    ).start()


def append_batch(
    batch_df: DataFrame, batch_id: int, transform: Transform, folder: Folder
) -> None:
    """Stage a complete micro-batch, then move its files into ``folder``. A replay moves only the remaining files."""
    staging_path = folder.path_of(f"{STAGING_DIR}/{batch_id}")
    try:
        staged_version = get_latest_version(folder.spark, staging_path)
    except FileNotFoundError:
        with publishing(folder.spark, staging_path) as staged_version:
            staged_version.write_table("rows", transform(batch_df))
    for name in storage.list_names(folder.spark, staged_version.path_of("rows")):
        if name.endswith(".parquet"):
            storage.move(
                folder.spark,
                staged_version.path_of(f"rows/{name}"),
                folder.path_of(name),
            )
