"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar 2002).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An inverted
index from (position, byte) to fingerprints counts the matching bytes of each pair; candidate pairs that
reach this threshold are verified by their exact distance.

A single global index would have only 2,048 posting lists, each growing with the corpus, so the index is
sharded. A qualifying pair has at least half of the required matches in one half of the fingerprint, so
it shares a shard keyed on those bytes. At distance 3 there are 134 million shards, eight per fingerprint.
Fingerprints are deduplicated first, oversized shards are split into tiles, and each task returns a
spanning forest instead of all its pairs. None of these optimisations changes the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from liftscope.functions.sql import array, derive
from liftscope.llm.batches import as_bytes, sizes_to_offsets, map_text_batches, runs
from liftscope.llm.components import component_roots, with_group_min
from liftscope.llm.documents import filter_by_keys, row_key
from liftscope.runtime import (
    join_summary,
    materialize,
    salted_join,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

HASH_SEED = 42
BYTES = 8
MAX_DISTANCE = 6

# Batch sizes for counting shingles and inverted index hits.
SHINGLES_PER_BATCH = (1 << 16) - 1
HITS_PER_BATCH = 1 << 20


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the full text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. A null text, or one without words, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(content, shingle_words) for content in as_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_text_batches(compute_fingerprints, text, "BIGINT")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if all ids in the group are null. Empty input produces an empty result.
    The ``keep`` columns are appended; they are shuffled with the fingerprints, so they should be small.
    """
    passthrough_cols = [struct(*keep).alias("kept")] if keep else []
    exprs = (
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "smallest.doc_id AS component_id",
    )
    return _assign_components(
        docs, shingle_words, max_distance, *passthrough_cols
    ).selectExpr(*exprs, *(["kept.*"] if keep else []))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group in :func:`near_duplicate_groups`, keeping the smallest id.

    Ties between rows with the same id are broken by a content hash.
    """
    key_counts_df = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("key", expr("key = smallest AS stays"))
        .count()
    )
    duplicates_df = materialize(key_counts_df.filter("NOT stays OR count > 1"))
    deduped_df = filter_by_keys(docs, row_key("text"), duplicates_df, "left_anti")
    if not duplicates_df.filter("stays").isEmpty():
        tied_df = filter_by_keys(
            docs, row_key("text"), duplicates_df.filter("stays"), "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            tied_df.groupBy("key").agg(
                expr("min_by(row, xxhash64(to_json(row))) AS row")
            )
        )
    return deduped_df.select("row.*")


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 4096
) -> DataFrame:
    """Build edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    The input must be unique on ``fingerprint`` and is read twice. A shard with more than twice ``block_rows``
    rows is hash-partitioned into blocks of about ``block_rows``, and each pair of blocks forms one tile.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    min_shared_bytes = BYTES - max_distance
    shard_key_bytes = (min_shared_bytes + 1) // 2
    positions = (
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, shard_key_bytes)
    )
    masks = array(
        " | ".join(f"shiftleft(255L, {8 * position})" for position in subset)
        for subset in positions
    )
    entries_df = derive(
        fingerprints.selectExpr("fingerprint", f"explode({masks}) AS mask"),
        shard="fingerprint & mask",
    )

    oversized_df = (
        entries_df.groupBy("mask", "shard").count().filter(f"count > {2 * block_rows}")
    )
    blocks_df = oversized_df.selectExpr(
        "mask", "shard", f"ceil(count / {block_rows}) AS blocks"
    )
    salted_df = derive(
        join_summary(entries_df, blocks_df, ["mask", "shard"], "left"),
        block="pmod(xxhash64(fingerprint), blocks)",
    )
    other_blocks = "array_remove(sequence(0, blocks - 1), block)"
    tiles = f"transform({other_blocks}, other -> least(block, other) * blocks + greatest(block, other))"
    tiled_df = salted_df.selectExpr(
        "mask", "shard", f"explode(coalesce({tiles}, array(0L))) AS tile", "fingerprint"
    )

    search = partial(
        _search_tiles,
        min_tally=min_shared_bytes - shard_key_bytes,
        max_distance=max_distance,
    )
    partitioned_df = tiled_df.repartition("mask", "shard", "tile").sortWithinPartitions(
        "mask", "shard", "tile"
    )
    return partitioned_df.mapInArrow(search, "node BIGINT, other BIGINT")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, *passthrough_cols: Column
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``passthrough_cols``, with the ``smallest`` key in its group."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_df = materialize(
        docs.select(row_key("text").alias("key"), fingerprint, *passthrough_cols)
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots_df = component_roots(
        build_similarity_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = derive(
        distinct_df.join(roots_df, "fingerprint", "left"),
        root="coalesce(root, fingerprint)",
    )
    groups_df = with_group_min(components_df, "root", "first").select(
        "fingerprint", "smallest"
    )
    return salted_join(hashed_df, groups_df, ["fingerprint"], "inner", spread_by="key")


def _compute_fingerprint(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _search_tiles(
    batches: Iterator[pa.RecordBatch], min_tally: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tile, mask, fingerprint in _rebatch_by_tile(batches):
        nodes, node_idx = np.unique(fingerprint, return_inverse=True)
        root = np.arange(len(nodes))
        for left, right in _count_filter(tile, mask, fingerprint, min_tally):
            is_match = (
                np.bitwise_count(
                    (fingerprint[left] ^ fingerprint[right]).view(np.uint64)
                )
                <= max_distance
            )
            root = _union_components(
                root, node_idx[left[is_match]], node_idx[right[is_match]]
            )
        has_parent = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[has_parent], "other": nodes[root[has_parent]]}
        )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sorted entries' tile numbers, masks and fingerprints in batches aligned to tile boundaries."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        tile = sizes_to_offsets((entries[:3, 1:] != entries[:3, :-1]).any(axis=0))
        last_tile_start = np.searchsorted(tile, tile[-1])
        pending = entries[:, last_tile_start:]
        if last_tile_start:
            yield tile[:last_tile_start], entries[0, :last_tile_start], entries[
                3, :last_tile_start
            ]
    if pending.size:
        yield np.zeros(pending.shape[1], np.int64), pending[0], pending[3]


def _count_filter(
    tile: np.ndarray, mask: np.ndarray, fingerprint: np.ndarray, min_tally: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs within a tile that share at least ``min_tally`` bytes outside the shard key."""
    n = len(tile)
    entry, position = np.nonzero(mask.view(np.uint8).reshape(n, BYTES) == 0)
    term = (tile[entry] * BYTES + position) * 256 + fingerprint.view(np.uint8).reshape(
        n, BYTES
    )[entry, position]
    order = np.argsort(term, kind="stable")
    postings = entry[order]
    next_posting = np.argsort(order).reshape(n, -1) + 1
    n_remaining = (
        np.searchsorted(term[order], term, side="right").reshape(n, -1) - next_posting
    )
    hits_per_entry = n_remaining.sum(axis=1)
    for chunk in runs(hits_per_entry, HITS_PER_BATCH):
        sizes = n_remaining[chunk].ravel()
        offsets = sizes_to_offsets(sizes)
        right = postings[
            np.repeat(next_posting[chunk].ravel() - offsets[:-1], sizes)
            + np.arange(offsets[-1])
        ]
        left = np.repeat(np.arange(chunk.start, chunk.stop), hits_per_entry[chunk])
        pairs, match_counts = np.unique(left * n + right, return_counts=True)
        yield np.divmod(pairs[match_counts >= min_tally], n)


def _union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find with path compression, so every node points directly to the smallest node in its component."""
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root
