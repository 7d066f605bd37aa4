"""Spark runtime utilities for shared storage, size-checked broadcasts and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A table is broadcast only if it is within both the row and byte limits.
BROADCAST_ROWS_SETTING = "spark.liftscope.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

# Populating a cache costs more than a single scan, so skip caching for fewer readers than this.
MIN_CACHE_READERS = 4

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, which every executor must be able to read.

    On a cluster, it must be configured with ``spark.checkpoint.dir``; only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="liftscope-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/liftscope/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached_for(readers: int, stored: DataFrame) -> Iterator[None]:
    """Cache a result of :func:`materialize` within the block if ``readers`` is at least ``MIN_CACHE_READERS``.

    Every scan of a checkpoint deserializes full rows, whereas the columnar cache supports column pruning.
    """
    if readers < MIN_CACHE_READERS:
        yield
        return
    stored.persist()
    try:
        yield
    finally:
        stored.unpersist()


def hold(summary: DataFrame) -> DataFrame:
    """Materialize and measure a DataFrame on the cluster, collecting it only if it is within the broadcast limits."""
    if summary.isLocal():
        return summary
    spark = summary.sparkSession
    observation_name = f"size-{uuid.uuid4().hex}"
    observed_df = summary.observe(
        observation_name,
        expr("count(*)"),
        expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)"),
    )
    materialized_df = materialize(observed_df)
    # Read the metrics from the query plan: once a session has used an Observation, Spark ML models fail to serialize.
    size_metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    if (
        size_metrics.getLong(0) > max_rows
        or size_metrics.getLong(1) > MAX_BROADCAST_BYTES
    ):
        return materialized_df
    return spark.createDataFrame(materialized_df.toArrow(), summary.schema)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a result of :func:`hold` if it passed the size check."""
    return broadcast(materialized_df) if materialized_df.isLocal() else materialized_df


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary to ``df``, using a broadcast join if the summary is small and a salted join otherwise.

    If there are no join keys, the summary must have at most one row.
    """
    if not on:
        values = summary.first() or [None] * len(summary.columns)
        return df.withColumns(
            {
                f.name: lit(value).cast(f.dataType)
                for f, value in zip(summary.schema, values)
            }
        )
    return join_materialized(df, hold(summary), on, how)


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Join selected ``columns`` of a table already size-checked by :func:`hold`. See :func:`join_summary`."""
    if lookup_df.isLocal():
        return df.join(broadcast(lookup_df.select(*columns)), list(on), how)
    if df.isStreaming:
        return df.join(lookup_df.select(*columns), list(on), how)
    # Salt on a checkpointed row ID, which distributes even exact duplicates and is stable across task retries.
    indexed_df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    return salted_join(
        indexed_df, lookup_df.select(*columns), on, how, spread_by="_serial"
    ).drop("_serial")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join a large lookup table, salting the join keys to distribute hot keys across all tasks.

    Lookup rows are replicated only for the salt values that occur with their key, so rare keys add no overhead.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), get_task_slots(df.sparkSession))
    )
    salted_lookup_df = (
        salted_df.select(*on, "_salt").distinct().join(lookup_df, list(on))
    )
    return salted_df.join(salted_lookup_df, [*on, "_salt"], how).drop("_salt")


def get_max_count(summary: DataFrame, count_expr: str) -> int:
    """Return the maximum count in a summary, or 0 if there is none. A local DataFrame does not trigger a job."""
    counts = summary.selectExpr(
        count_expr if summary.isLocal() else f"max({count_expr})"
    ).collect()
    return max((value or 0 for (value,) in counts), default=0)


def local_table(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as one row per feature or per trial."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, record)) for record in records],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def get_task_slots(spark: SparkSession) -> int:
    """Estimate the number of task slots, allowing for executors that dynamic allocation may still add."""
    parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return parallelism
    return max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def is_stopping() -> bool:
    """Whether no further job can run, because Python is exiting or Spark was started and has stopped."""
    if not threading.main_thread().is_alive():
        return True
    sc = SparkContext._active_spark_context
    return sc._jsc.sc().isStopped() if sc else SparkContext._gateway is not None


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value with its pickled-by-value code, to avoid shipping and deserializing both for every job."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    """Serialize a value with cloudpickle, since broadcasts use standard pickle, which stores code by reference."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)
