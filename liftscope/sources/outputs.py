"""Versioned output folders whose tables are published atomically.

Each job run writes a new timestamped version under its output path, then adds a completion marker.
Readers use the latest complete version. A rerun therefore supersedes the previous output, a failed
run is never visible, and a table is never paired with another run's preprocessor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.sql import quoted
from liftscope.runtime import run_concurrently
from liftscope.sources import storage

VERSION_PREFIX = "run-"
COMPLETE_MARKER = "_complete"


@dataclass(frozen=True)
class Folder:
    """A folder of named Parquet tables and JSON documents."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.path_of(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        (df.coalesce(1) if df.isLocal() else df).write.partitionBy(
            *partition_by
        ).parquet(self.path_of(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path_of(name))
        return (
            stored_df.selectExpr(*map(quoted, df.columns))
            if partition_by
            else stored_df
        )

    def write_tables(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently. If building a table triggers jobs, it can be passed as a callable."""

        def write(name: str) -> DataFrame:
            return self.write_table(
                name, tables[name]() if callable(tables[name]) else tables[name]
            )

        return dict(
            zip(
                tables,
                run_concurrently(self.spark, [partial(write, name) for name in tables]),
            )
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def write_json(self, name: str, document: Any) -> None:
        storage.write_json(self.spark, self.path_of(f"{name}.json"), document)

    def update_json(self, name: str, document: Any) -> None:
        storage.update_json(self.spark, self.path_of(f"{name}.json"), document)

    def read_json(self, name: str) -> Any:
        return storage.read_json(self.spark, self.path_of(f"{name}.json"))


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[Folder]:
    """Yield a folder for a new output version and mark it complete if the block exits without error."""
    folder = (
        Folder(spark, output)
        / f"{VERSION_PREFIX}{datetime.now(UTC):%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:4]}"
    )
    yield folder
    folder.write_json(COMPLETE_MARKER, {"completed_at": datetime.now(UTC).isoformat()})


def get_latest_version(spark: SparkSession, output: str) -> Folder:
    """Return the latest complete version of an output."""
    for name in reversed(storage.list_names(spark, output)):
        folder = Folder(spark, output) / name
        if name.startswith(VERSION_PREFIX) and folder.has(f"{COMPLETE_MARKER}.json"):
            return folder
    raise FileNotFoundError(f"No complete output in {output}")
