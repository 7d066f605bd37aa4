"""Best-fit bin packing of documents into training sequences, with conflicts (based on Ding et al. 2024).

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into shards of
bounded size, so a hot source or a large group of duplicates is spread across all tasks. Within a shard,
long pieces and those with many conflicts are placed first, each in the fullest bin with space and no conflict.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftscope.functions.sql import derive, aliased_columns
from liftscope.llm.batches import sizes_to_offsets
from liftscope.operators.ordering import expand_ranges
from liftscope.runtime import (
    join_summary,
    materialize,
    new_scratch_path,
    register_pickle_by_value,
)
from liftscope.sources.outputs import Folder

register_pickle_by_value(__name__)

PIECE_COLUMNS = ("doc_id", "copy", "start", "length", "source", "cluster")

# Emit sequences in batches of this size so that a task never holds two copies of a shard's tokens in memory.
BINS_PER_BATCH = 128


class Bin(NamedTuple):
    """A bin, ordered by remaining capacity. The bitmaps hold a unary counter per source and a bit per cluster."""

    room: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int | None = 4,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of the documents (``doc_id``, ``n_tokens``, ``source``, ``cluster``) to a bin.

    A bin holds at most ``capacity`` tokens, ``max_per_source`` pieces per source and one piece per duplicate
    cluster. The result has one row per piece: the ``length`` tokens beginning at ``start`` in the document
    are placed at ``offset`` in bin ``bin_id``. The result does not depend on input row order.

    A null source or cluster never conflicts. A document whose ``n_tokens`` is 0, negative or null produces
    one row with a null bin. Duplicate rows are all packed and numbered by ``copy``. Ties in packing
    difficulty are broken by id, nulls last. Empty input returns an empty result.
    """
    _validate_limits(capacity, max_per_source, shard_pieces)
    n_tokens_col = expr("greatest(CAST(n_tokens AS BIGINT), 0L) AS n_tokens")
    grouped_docs = docs.select("doc_id", n_tokens_col, "source", "cluster").groupBy(
        "doc_id", "n_tokens", "source", "cluster"
    )
    piece_counts = materialize(
        derive(
            grouped_docs.count(),
            cuts=f"greatest((n_tokens + {capacity - 1}) DIV {capacity}, 1L)",
        )
    )
    n_shards = math.ceil(
        (piece_counts.selectExpr("sum(count * cuts)").first()[0] or 1) / shard_pieces
    )
    pieces = derive(
        expand_ranges(piece_counts, "0L", "count * cuts - 1", "piece"),
        copy="piece DIV cuts",
        start=f"piece % cuts * {capacity}",
        length=f"least(n_tokens - start, {capacity})",
        shard=f"pmod(xxhash64(doc_id, n_tokens, source, cluster, piece), {n_shards})",
    ).select("shard", *PIECE_COLUMNS)

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _assign_bins(shard, PIECE_COLUMNS, capacity, max_per_source)

    schema = derive(
        pieces, bin="CAST(NULL AS BIGINT)", offset="CAST(NULL AS BIGINT)"
    ).schema
    packed = pieces.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.selectExpr(
        *PIECE_COLUMNS, f"bin * {n_shards} + shard AS bin_id", "offset"
    )


def pack_tokens(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int | None = 4,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack documents (``doc_id``, ``ids``, ``source``, ``cluster``) using the rules of :func:`pack_documents`.

    The result has one row per ``bin_id`` with its unpadded token ``ids`` and its ``pieces``. Each piece has an
    ``offset``, ``length``, ``doc_id`` and ``start``, from which a trainer can build the attention mask.

    The input is evaluated once. Documents of any length are split to fit, and their tokens are shuffled once,
    to the shard that handles both bin assignment and sequence assembly. Rows with null or empty ``ids`` are
    skipped. Rows with a null or duplicate ``doc_id`` are all packed, and duplicate rows are salted to spread
    them across shards. Empty input returns an empty result.
    """
    _validate_limits(capacity, max_per_source, shard_pieces)
    metadata_cols = aliased_columns(
        n_tokens="array_size(ids)",
        key="xxhash64(doc_id, ids)",
        serial="monotonically_increasing_id()",
    )
    scratch_folder = Folder(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "tokens")
    )
    staged_docs = scratch_folder.write_table(
        "rows", docs.select("doc_id", "ids", "source", "cluster", *metadata_cols)
    )
    staged_docs = staged_docs.filter("n_tokens > 0")
    n_shards = math.ceil(
        (staged_docs.selectExpr(f"sum(ceil(n_tokens / {capacity}))").first()[0] or 1)
        / shard_pieces
    )
    docs_with_counts = join_summary(
        staged_docs,
        staged_docs.groupBy("key").count().filter("count > 1"),
        ["key"],
        "left",
    )
    piece_expr = f"struct(BIGINT(at), least(n_tokens - at, {capacity}L), slice(ids, at + 1, {capacity}))"
    pieces = docs_with_counts.selectExpr(
        "doc_id",
        "source",
        "cluster",
        "xxhash64(key, IF(count > 1, serial, 0)) AS key",
        f"inline(transform(sequence(0, n_tokens - 1, {capacity}), at -> {piece_expr})) AS (start, length, ids)",
    ).withColumn("shard", expr(f"pmod(xxhash64(key, start), {n_shards})"))

    def assemble_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        piece_metadata = shard.drop_columns("ids").append_column(
            "row", pa.array(range(len(shard)))
        )
        assignments = _assign_bins(
            piece_metadata, ("doc_id", "key", "start"), capacity, max_per_source
        )
        assignments = assignments.sort_by(
            [("bin", "ascending"), ("offset", "ascending")]
        )
        piece_structs = (
            assignments.select(["offset", "length", "doc_id", "start"])
            .to_struct_array()
            .combine_chunks()
        )
        tokens = shard["ids"]
        bin_offsets = sizes_to_offsets(np.bincount(assignments["bin"]))
        for first_bin in range(0, len(bin_offsets) - 1, BINS_PER_BATCH):
            batch_offsets = bin_offsets[first_bin : first_bin + BINS_PER_BATCH + 1]
            ids = [
                tokens[row].values
                for row in assignments["row"][
                    batch_offsets[0] : batch_offsets[-1]
                ].to_pylist()
            ]
            token_offsets = sizes_to_offsets(list(map(len, ids)))[
                batch_offsets - batch_offsets[0]
            ]
            yield pa.record_batch(
                {
                    "bin_id": (first_bin + np.arange(len(batch_offsets) - 1)) * n_shards
                    + shard["shard"][0].as_py(),
                    "ids": pa.ListArray.from_arrays(
                        token_offsets, pa.concat_arrays(ids)
                    ),
                    "pieces": pa.ListArray.from_arrays(
                        batch_offsets - batch_offsets[0],
                        piece_structs[batch_offsets[0] : batch_offsets[-1]],
                    ),
                }
            )

    id_type, token_type = (
        staged_docs.schema[name].dataType.simpleString() for name in ("doc_id", "ids")
    )
    piece_type = f"STRUCT<offset BIGINT, length BIGINT, doc_id {id_type}, start BIGINT>"
    schema = f"bin_id BIGINT, ids {token_type}, pieces ARRAY<{piece_type}>"
    return pieces.groupBy("shard").applyInArrow(assemble_shard, schema)


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int | None,
) -> Iterator[tuple[int | None, int | None]]:
    """Yield the bin and offset of each piece, choosing the fullest bin with enough space and no conflict."""
    counter_width = max_per_source or 0
    source_bits = _bit_fields(sources, counter_width) if counter_width else {}
    cluster_bits = _bit_fields(clusters, 1)
    open_bins: list[Bin] = []
    n_bins = 0
    for length, source, cluster in zip(lengths, sources, clusters):
        if not length:
            yield None, None
            continue
        source_low_bit = source_bits.get(source, 0)
        cluster_bit = cluster_bits.get(cluster, 0)
        source_high_bit = source_low_bit << counter_width >> 1
        for bin_idx in range(bisect_left(open_bins, (length,)), len(open_bins)):
            if not (
                open_bins[bin_idx].clusters & cluster_bit
                or open_bins[bin_idx].sources & source_high_bit
            ):
                best_bin = open_bins.pop(bin_idx)
                break
        else:
            best_bin = Bin(capacity, n_bins)
            n_bins = n_bins + 1
        yield best_bin.number, capacity - best_bin.room
        if best_bin.room > length:
            source_counters = best_bin.sources | (best_bin.sources + source_low_bit)
            insort(
                open_bins,
                Bin(
                    best_bin.room - length,
                    best_bin.number,
                    source_counters,
                    best_bin.clusters | cluster_bit,
                ),
            )


def _validate_limits(
    capacity: int, max_per_source: int | None, shard_pieces: int
) -> None:
    if min(capacity, shard_pieces, 1 if max_per_source is None else max_per_source) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be positive")


def _assign_bins(
    shard: pa.Table,
    tiebreak_cols: Sequence[str],
    capacity: int,
    max_per_source: int | None,
) -> pa.Table:
    """Add ``bin`` and ``offset`` columns to a shard's pieces, breaking ties in difficulty by ``tiebreak_cols``."""
    shard = shard.sort_by([(name, "ascending") for name in tiebreak_cols])
    shard = shard.take(
        _order_by_difficulty(*_packing_attributes(shard), capacity, max_per_source)
    )
    bins, offsets = zip(
        *best_fit(*_packing_attributes(shard), capacity, max_per_source)
    )
    return shard.append_column("bin", pa.array(bins, pa.int64())).append_column(
        "offset", pa.array(offsets, pa.int64())
    )


def _packing_attributes(shard: pa.Table) -> list[list]:
    return [shard[name].to_pylist() for name in ("length", "source", "cluster")]


def _order_by_difficulty(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int | None,
) -> list[int]:
    """Return piece indices in descending order of packing difficulty.

    Difficulty is the fraction of a bin that a piece fills plus the fraction of all bins that its source or
    cluster requires. If sorted by length alone, short pieces with many conflicts would be placed when no
    compatible bins remain open (Muritiba et al. 2010).
    """
    partial_pieces = [
        piece for piece, length in enumerate(lengths) if 0 < length < capacity
    ]
    source_counts, cluster_counts = (
        Counter(values[piece] for piece in partial_pieces)
        for values in (sources, clusters)
    )
    source_counts[None] = cluster_counts[None] = 0
    n_bins = max(1, sum(lengths[piece] for piece in partial_pieces) / capacity)

    def compute_difficulty(piece: int) -> float:
        required_bins = max(
            1,
            source_counts[sources[piece]] / (max_per_source or math.inf),
            cluster_counts[clusters[piece]],
        )
        return lengths[piece] / capacity + required_bins / n_bins

    return sorted(range(len(lengths)), key=compute_difficulty, reverse=True)


def _bit_fields(values: Sequence[Hashable], width: int) -> dict[Hashable, int]:
    """Map each non-null value occurring more than ``width`` times to the lowest bit of its own ``width``-bit field."""
    frequent_values = (
        value
        for value, count in Counter(values).items()
        if count > width and value is not None
    )
    return {
        value: 1 << width * field_idx for field_idx, value in enumerate(frequent_values)
    }
