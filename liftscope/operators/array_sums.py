"""Distributed sums of NumPy arrays, for matrix-valued statistics such as moments and histograms.

Each task reduces its partition to a few keyed arrays. These are summed by key using tree aggregation,
which bounds the number of arrays a task receives per key. Only the totals are collected to the driver.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from liftscope.runtime import register_pickle_by_value, get_task_slots

register_pickle_by_value(__name__)

FAN_IN = 128

# Up to this many partitions, skip the shuffle and merge on the driver if the full totals are collected anyway.
MERGE_FAN_IN = 8

_SCHEMA = "key BIGINT, origin BIGINT, payload BINARY"
_BYTES_PER_BATCH = 4 << 20

Batches = Iterator[pa.RecordBatch]
KeyedArrays = Iterable[tuple[int, np.ndarray]]


def sum_arrays(
    rows: DataFrame,
    partition_fn: Callable[[Batches], KeyedArrays],
    n_partitions: int,
    finalise_fn: Callable[[int, np.ndarray], Any] | None = None,
    n_keys: int = 1,
) -> dict[int, Any]:
    """Sum by key the arrays that ``partition_fn`` yields for each of roughly ``n_partitions`` partitions.

    Keys are ``n_keys`` consecutive integers. ``finalise_fn`` reduces each total on the executor, for example
    to a histogram's best split. Arrays are summed in partition order, so results are bitwise reproducible.
    """
    if finalise_fn is None and n_partitions <= MERGE_FAN_IN:
        partials_by_key = itertools.groupby(
            collect_keyed(rows, partition_fn), lambda record: record[0]
        )
        return {
            key: sum(values for _, values in partials)
            for key, partials in partials_by_key
        }

    def merge_partials(batches: Batches) -> Batches:
        return _serialise_batches(
            _sum_partials(batches, lambda source_id: source_id // FAN_IN)
        )

    def finalise_totals(batches: Batches) -> Batches:
        totals = _sum_partials(batches, lambda source_id: 0)
        return _serialise_batches(
            (key, 0, finalise_fn(key, total) if finalise_fn else total)
            for key, _, total in totals
        )

    partials_df = _summarise_partitions(rows, partition_fn)
    n_sources = n_partitions
    task_slots = get_task_slots(rows.sparkSession)
    while n_sources > FAN_IN:
        n_sources = math.ceil(n_sources / FAN_IN)
        shuffled_df = partials_df.repartition(
            min(n_keys * n_sources, task_slots),
            "key",
            (partials_df["origin"] / FAN_IN).cast("bigint"),
        )
        partials_df = shuffled_df.sortWithinPartitions("key", "origin").mapInArrow(
            merge_partials, _SCHEMA
        )
    shuffled_df = partials_df.repartitionById(
        min(n_keys, task_slots), partials_df["key"].cast("int")
    )
    totals_df = shuffled_df.sortWithinPartitions("key", "origin").mapInArrow(
        finalise_totals, _SCHEMA
    )
    return {
        key: values
        for key, _, values in _deserialise_batches(totals_df.toArrow().to_batches())
    }


def collect_keyed(
    rows: DataFrame, partition_fn: Callable[[Batches], KeyedArrays]
) -> list[tuple[int, Any]]:
    """Collect the model-sized results of ``partition_fn`` to the driver, sorted by key and then partition id."""
    partials = sorted(
        _deserialise_batches(
            _summarise_partitions(rows, partition_fn).toArrow().to_batches()
        ),
        key=lambda record: record[:2],
    )
    return [(key, values) for key, _, values in partials]


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length, non-null arrays to a ``(rows, width)`` matrix; null elements become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(values, dtype=float).ravel()
    )


def _summarise_partitions(
    rows: DataFrame, partition_fn: Callable[[Batches], KeyedArrays]
) -> DataFrame:
    def compute_partials(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        return _serialise_batches(
            (key, partition_id, values) for key, values in partition_fn(batches)
        )

    return rows.mapInArrow(compute_partials, _SCHEMA)


def _sum_partials(
    batches: Batches, get_parent_id: Callable[[int], int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    for (key, parent_id), partials in itertools.groupby(
        _deserialise_batches(batches),
        lambda record: (record[0], get_parent_id(record[1])),
    ):
        yield key, parent_id, sum(values for _, _, values in partials)


def _deserialise_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for key, source_id, payload in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            yield key, source_id, pickle.loads(payload)


def _serialise_batches(arrays: Iterable[tuple[int, int, np.ndarray]]) -> Batches:
    buffer, buffered_bytes = [], 0
    for key, source_id, values in arrays:
        buffer.append(
            {"key": int(key), "origin": source_id, "payload": pickle.dumps(values)}
        )
        buffered_bytes += len(buffer[-1]["payload"])
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
