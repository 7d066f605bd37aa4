"""Histogram-based tree training for many models at once, growing one level per pass over the data.

Rows are binned once and randomly partitioned into blocks. In each pass, a task builds a histogram of its
block for every tree and open node. The histograms are summed across the cluster and the best splits are
chosen on the reduce side, so splits are based on all rows and only the splits are returned to the driver.
"""

from __future__ import annotations

import math
import pickle
from bisect import bisect_left
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, batched, islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftscope.learning.predictors import NO_SPLIT, Points, Trees, descend
from liftscope.learning.splits import SplitCriterion, HistogramLayout, Split
from liftscope.learning.training import MAX_PARTITION_ROWS, TrainingSet
from liftscope.operators.array_sums import Batches, KeyedArrays, to_matrix, sum_arrays
from liftscope.runtime import materialize, register_pickle_by_value, get_task_slots

register_pickle_by_value(__name__)

# Below MIN_BLOCK_ROWS, sending histograms costs more than building them. As the data grows, the block count
# doubles up to FEW_BLOCKS; after that, blocks grow to the size of a training partition before more are added.
MIN_BLOCK_ROWS = 16_000
FEW_BLOCKS = 8

# A task combines BATCHES_PER_SHUFFLE Arrow batches and splits them into one piece per block. Above MANY_BLOCKS,
# those pieces would be tiny, so the rows are repartitioned by block first.
BATCHES_PER_SHUFFLE = 16
MANY_BLOCKS = 256

# Approximate number of histogram cells that are aggregated and searched for splits as a single array.
CELLS_PER_KEY = 100_000


class PartialTree(NamedTuple):
    """A tree under construction.

    Split ``i`` has the child nodes ``2i + 1`` and ``2i + 2``. ``buds`` holds the open nodes, which may still split.
    """

    splits: tuple[Split, ...] = ()
    buds: tuple[int, ...] = (0,)
    depth: int = 0

    @property
    def n_nodes(self) -> int:
        return 2 * len(self.splits) + 1

    def split_above(self, node: int) -> Split:
        return self.splits[(node - 1) // 2]

    def grown(
        self, splits: Sequence[Split], min_leaf_rows: int, max_depth: int
    ) -> PartialTree:
        """Return the tree extended by one level, applying ``splits`` to the corresponding open nodes."""
        children = enumerate(
            (n_rows for split in splits for n_rows in split.rows), self.n_nodes
        )
        open_nodes = (node for node, n_rows in children if n_rows >= 2 * min_leaf_rows)
        depth = self.depth + bool(splits)
        return PartialTree(
            (*self.splits, *splits),
            tuple(open_nodes) if depth < max_depth else (),
            depth,
        )

    def tables(self) -> tuple[np.ndarray, bytes]:
        """Return the ``nodes`` and ``turns`` lookup tables used by :class:`Trees`."""
        nodes = [(0, node, NO_SPLIT) for node in range(self.n_nodes)]
        offset = 0
        for split_idx, split in enumerate(self.splits):
            nodes[split.node] = split.feature, 2 * split_idx + 1, offset
            offset += len(split.turns)
        return (
            np.array(list(zip(*nodes))),
            b"".join(split.turns for split in self.splits) + b"\0",
        )

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node of each row."""
        nodes, directions = self.tables()
        return descend(nodes, np.frombuffer(directions, np.uint8), bins, 0, self.depth)

    def slots(self, leaf_ids: np.ndarray) -> np.ndarray:
        """Return the index of each row's leaf among the open nodes, or -1 if the leaf is not open."""
        slots = np.full(self.n_nodes, -1)
        slots[list(self.buds)] = range(len(self.buds))
        return slots.take(leaf_ids)

    def pruned(self, kept: Collection[int]) -> PartialTree:
        """Return the finished tree pruned to the splits at the ``kept`` nodes, which must include their ancestors."""
        node_map, splits = {0: (0, 0)}, []
        for split_idx, split in enumerate(self.splits):
            if split.node in kept:
                node, level = node_map[split.node]
                node_map |= {
                    2 * split_idx + side: (2 * len(splits) + side, level + 1)
                    for side in (1, 2)
                }
                splits.append(split._replace(node=node))
        return PartialTree(
            tuple(splits), (), max(level for _, level in node_map.values())
        )


class Block(NamedTuple):
    """A task's rows, indexed along the last axis of each array. ``bins[-1]`` holds the treatment group."""

    bins: np.ndarray
    targets: np.ndarray
    fold: np.ndarray
    draw: np.ndarray

    @classmethod
    def joined(cls, pieces: Iterable[bytes]) -> Block:
        """Deserialize and concatenate a block's pieces, sorting by ``draw`` for a deterministic row order."""
        unsorted = cls(
            *(
                np.concatenate(parts, axis=-1)
                for parts in zip(*map(pickle.loads, pieces))
            )
        )
        return unsorted.take(unsorted.draw.argsort(kind="stable"))

    def take(self, rows: np.ndarray) -> Block:
        return Block(*(values.take(rows, axis=-1) for values in self))

    def seen_by(self, coverage: np.ndarray, targets: list[int]) -> Block:
        """Filter rows to the ``(fold, group)`` pairs in ``coverage`` and select the given target indices."""
        return self._replace(targets=self.targets[targets]).take(
            np.flatnonzero(coverage[self.fold, self.bins[-1]])
        )

    def places(self, multiplier: int) -> np.ndarray:
        """Return a uniform value between 0 and 1 per row. Each random multiplier gives a different sample."""
        return self._scrambled(multiplier) / 2.0**64

    def placed_within(self, multiplier: int, low: float, high: float) -> np.ndarray:
        """Return the indices of rows whose :meth:`places` value is in ``[low, high)``, comparing hashes as integers."""
        start = _min_integer_at_position(low)
        end = _min_integer_at_position(high)
        hashes = self._scrambled(multiplier)
        return np.flatnonzero(
            (hashes >= start) & (hashes < end) if start else hashes < end
        )

    def _scrambled(self, multiplier: int) -> np.ndarray:
        return self.draw.view(np.uint64) * np.uint64(multiplier | 1)


LayoutFactory = Callable[[int], HistogramLayout]


@dataclass(eq=False)
class TreeBatch:
    """Trees of one model that a task processes in order.

    ``coverage`` selects the ``(fold, group)`` pairs to train on, and ``targets`` indexes a block's label, weight
    and any factors. At each level, each tree samples ``n_offered`` split candidates from ``features``.
    """

    trees: list[PartialTree]
    coverage: np.ndarray
    targets: list[int]
    criterion: SplitCriterion
    max_depth: int
    min_leaf_rows: int
    features: Sequence[int]
    n_offered: int
    seed: Sequence[int]

    def histograms(
        self, block: Block, layout_factory: LayoutFactory
    ) -> Iterator[np.ndarray]:
        """Yield the block's histogram for each tree that has open nodes."""
        raise NotImplementedError

    def leaf_sums(self, block: Block) -> Iterator[np.ndarray]:
        """Yield the block's leaf statistics for each tree, with shape ``(sums, nodes)``."""
        raise NotImplementedError

    def multipliers(self) -> list[int]:
        return (
            np.random.default_rng(self.seed)
            .integers(1 << 64, size=len(self.trees), dtype=np.uint64)
            .tolist()
        )

    def offers(self, level: int) -> list[list[int]]:
        shuffled = np.random.default_rng([level, *self.seed]).permuted(
            [self.features] * len(self.trees), axis=1
        )
        return np.sort(shuffled[:, : self.n_offered]).tolist()

    def likeness(self) -> Hashable:
        """Return a grouping key for tree batches whose next histograms are identical.

        Batches with equal keys differ only in depth and leaf size limits that have not taken effect yet.
        """
        structures = tuple(
            (tuple(split[:3] for split in tree.splits), tree.buds)
            for tree in self.trees
        )
        return structures, repr(
            replace(
                self,
                trees=[],
                coverage=self.coverage.tolist(),
                max_depth=0,
                min_leaf_rows=0,
            )
        )


@dataclass(frozen=True)
class BinnedDataset:
    """Blocks of binned rows. Each of the ``lanes`` is a replica of all ``blocks`` that trains a subset of models."""

    rows: DataFrame
    n_bins: Sequence[int]
    is_categorical: Sequence[bool]
    blocks: int
    lanes: int

    @classmethod
    def of(
        cls, training: TrainingSet, targets: Iterable[str], n_groves: int
    ) -> BinnedDataset:
        """Build and materialize a binned dataset for training ``n_groves`` tree batches."""
        n_doublings = (training.n_rows // (2 * MIN_BLOCK_ROWS)).bit_length()
        n_blocks = max(
            2,
            min(FEW_BLOCKS, 1 << n_doublings),
            math.ceil(training.n_rows / MAX_PARTITION_ROWS),
        )
        dataset = cls.dealt(training, targets, n_groves, n_blocks)
        return replace(dataset, rows=materialize(dataset.rows))

    @classmethod
    def dealt(
        cls,
        training: TrainingSet,
        targets: Iterable[str],
        n_models: int,
        n_blocks: int,
        n_tasks: int | None = None,
    ) -> BinnedDataset:
        """Bin the training rows and partition them deterministically into blocks.

        If there are too few blocks to fill the cluster, they are replicated into lanes that divide up the models.
        Each lane has ``n_tasks`` tasks (default one per block), and each task receives its blocks sequentially.
        """
        space = training.space
        n_tasks = n_tasks or n_blocks
        n_lanes = max(
            1, min(n_models, get_task_slots(training.rows.sparkSession) // n_tasks)
        )
        binners = space.binners
        n_bins = [*space.n_bins, training.groups]

        def bin_batch(batch: pa.RecordBatch) -> Block:
            feature_batch = Points.from_matrix(
                to_matrix(batch["x"], len(binners)), binners
            )
            fold, t, draw = (
                batch[name].to_numpy().copy() for name in ("fold", "t", "draw")
            )
            bins = np.array([*feature_batch.bins, t]).astype(
                np.min_scalar_type(max(n_bins) - 1)
            )
            return Block(bins, to_matrix(batch["targets"], -1).T.copy(), fold, draw)

        def serialize_blocks(batches: Batches) -> Batches:
            for parts in batched(map(bin_batch, batches), BATCHES_PER_SHUFFLE):
                rows = Block(
                    *(np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
                )
                block_ids = rows.draw % n_blocks
                for block_id in np.unique(block_ids).tolist():
                    piece = pickle.dumps(
                        tuple(rows.take(np.flatnonzero(block_ids == block_id)))
                    )
                    for lane in range(n_lanes):
                        yield pa.record_batch(
                            {"lane": [lane], "block": [block_id], "piece": [piece]}
                        )

        rows = training.encoded(targets)
        if n_blocks > MANY_BLOCKS:
            rows = rows.repartitionById(n_blocks, expr(f"INT(pmod(draw, {n_blocks}))"))
        pieces_df = rows.mapInArrow(
            serialize_blocks, "lane BIGINT, block BIGINT, piece BINARY"
        )
        if n_blocks <= MANY_BLOCKS or n_lanes > 1 or n_tasks < n_blocks:
            pieces_df = pieces_df.repartitionById(
                n_lanes * n_tasks, expr(f"INT(lane * {n_tasks} + block % {n_tasks})")
            )
        if n_tasks < n_blocks:
            pieces_df = pieces_df.sortWithinPartitions("block")
        is_categorical = [*(feature.is_categorical for feature in space.features), True]
        return cls(pieces_df, n_bins, is_categorical, n_blocks, n_lanes)

    def grow(self, tree_batches: Sequence[TreeBatch]) -> None:
        """Grow all trees in place. Tree batches share histograms for as long as they remain equivalent."""
        for level in range(max(tree_batch.max_depth for tree_batch in tree_batches)):
            batch_groups: dict[Hashable, list[TreeBatch]] = {}
            for tree_batch in sorted(
                tree_batches,
                key=lambda grove: -sum(len(tree.buds) for tree in grove.trees),
            ):
                if any(tree.buds for tree in tree_batch.trees):
                    batch_groups.setdefault(tree_batch.likeness(), []).append(
                        tree_batch
                    )
            if batch_groups:
                self._grow_level(list(batch_groups.values()), level)

    def fill(self, tree_batches: Sequence[TreeBatch]) -> list[np.ndarray]:
        """Return a ``(sums, nodes)`` array of leaf statistics per tree batch, concatenated across its trees."""
        totals = self.total(
            tree_batches, lambda grove, block: np.hstack(list(grove.leaf_sums(block)))
        )
        shapes = (
            (_n_sums(tree_batch), sum(tree.n_nodes for tree in tree_batch.trees))
            for tree_batch in tree_batches
        )
        return [
            totals.get(batch_idx, np.zeros(shape))
            for batch_idx, shape in enumerate(shapes)
        ]

    def total(
        self,
        tree_batches: Sequence[TreeBatch],
        stat_fn: Callable[[TreeBatch, Block], np.ndarray],
    ) -> dict[int, np.ndarray]:
        """Apply ``stat_fn`` to each tree batch's training rows and sum across blocks, keyed by tree batch index."""
        n_lanes = self.lanes
        loaders = list(map(_sealed, tree_batches))

        def compute_partial_sums(batches: Batches) -> KeyedArrays:
            return (
                (batch_idx, stat_fn(tree_batch, block))
                for batch_idx, tree_batch, block in _iter_tree_batch_blocks(
                    batches, loaders, n_lanes
                )
            )

        return sum_arrays(
            self.rows, compute_partial_sums, self.blocks, n_keys=len(tree_batches)
        )

    def _grow_level(
        self, batch_groups: Sequence[Sequence[TreeBatch]], level: int
    ) -> None:
        n_lanes = self.lanes
        n_bins = self.n_bins
        is_categorical = self.is_categorical
        tree_batches = [group[0] for group in batch_groups]
        min_leaf_sizes = [
            {tree_batch.min_leaf_rows for tree_batch in group} for group in batch_groups
        ]
        chunks_by_batch = [
            list(_batch_growing_trees(tree_batch.trees, CELLS_PER_KEY // sum(n_bins)))
            for tree_batch in tree_batches
        ]
        key_offsets = list(accumulate(map(len, chunks_by_batch), initial=0))
        chunks = [
            (batch_idx, chunk)
            for batch_idx, batch_chunks in enumerate(chunks_by_batch)
            for chunk in batch_chunks
        ]
        loaders = list(map(_sealed, tree_batches))

        def make_layout_factory(grove: TreeBatch) -> LayoutFactory:
            candidate_features = grove.offers(level)
            return lambda tree: HistogramLayout(
                candidate_features[tree], n_bins, is_categorical
            )

        def build_histograms(batches: Batches) -> KeyedArrays:
            for batch_idx, tree_batch, block in _iter_tree_batch_blocks(
                batches, loaders, n_lanes
            ):
                histograms = tree_batch.histograms(
                    block, make_layout_factory(tree_batch)
                )
                for key, chunk in enumerate(
                    chunks_by_batch[batch_idx], key_offsets[batch_idx]
                ):
                    yield key, np.hstack(
                        [
                            sums.reshape(len(sums), -1)
                            for sums in islice(histograms, len(chunk))
                        ]
                    )

        def find_best_splits(
            key: int, totals: np.ndarray
        ) -> dict[tuple[int, int], list[tuple]]:
            batch_idx, chunk = chunks[key]
            tree_batch = loaders[batch_idx]()
            layout_factory = make_layout_factory(tree_batch)
            best_splits = {}
            for tree_idx in chunk:
                layout = layout_factory(tree_idx)
                open_nodes = tree_batch.trees[tree_idx].buds
                sums = totals[:, : len(open_nodes) * layout.size].reshape(
                    len(totals), len(open_nodes), -1
                )
                totals = totals[:, len(open_nodes) * layout.size :]
                for size in min_leaf_sizes[batch_idx]:
                    best_splits[tree_idx, size] = list(
                        map(
                            tuple,
                            layout.best_splits(
                                sums, open_nodes, tree_batch.criterion, size
                            ),
                        )
                    )
            return best_splits

        results = sum_arrays(
            self.rows, build_histograms, self.blocks, find_best_splits, len(chunks)
        )
        for key, (batch_idx, chunk) in enumerate(chunks):
            for tree_batch, tree_idx in product(batch_groups[batch_idx], chunk):
                splits = (
                    list(
                        map(
                            Split._make,
                            results[key][tree_idx, tree_batch.min_leaf_rows],
                        )
                    )
                    if key in results
                    else []
                )
                tree_batch.trees[tree_idx] = tree_batch.trees[tree_idx].grown(
                    splits, tree_batch.min_leaf_rows, tree_batch.max_depth
                )


def non_constant_features(training: TrainingSet) -> list[int]:
    return [
        feature_idx
        for feature_idx, n_bins in enumerate(training.space.n_bins)
        if n_bins > 1
    ] or [0]


def sums_by_node(
    tree: PartialTree, leaf_ids: np.ndarray, weights: Sequence[np.ndarray | None]
) -> np.ndarray:
    """Aggregate rows by leaf into a ``(sums, nodes)`` array, with ``weights`` as in :meth:`HistogramLayout.histogram`."""
    return np.array(
        [
            np.bincount(leaf_ids, weight, tree.n_nodes)
            for weight in (None, *weights[:-1])
        ],
        dtype=float,
    )


def as_trees(
    trees: Sequence[PartialTree], leaves: np.ndarray, rows: np.ndarray
) -> Trees:
    """Build a :class:`Trees` predictor from finished trees, their ``(nodes, outputs)`` values and node row counts."""
    nodes, directions = zip(*(tree.tables() for tree in trees))
    sizes = [tree.n_nodes for tree in trees]
    roots, offsets = (
        np.cumsum([0, *counts])[:-1] for counts in (sizes, map(len, directions))
    )
    nodes = np.hstack(nodes) + np.repeat(
        [np.zeros_like(roots), roots, offsets], sizes, axis=1
    )
    gains = np.zeros(sum(sizes))
    for root, tree in zip(roots.tolist(), trees):
        for split in tree.splits:
            gains[root + split.node] = split.gain
    packed = np.packbits(np.frombuffer(b"".join(directions), np.uint8))
    return Trees(
        roots,
        np.array([tree.depth for tree in trees]),
        nodes,
        packed,
        leaves,
        gains,
        rows.astype(np.int64),
    )


def _min_integer_at_position(place: float) -> int:
    """Return the smallest integer that is at least ``place * 2**64`` when rounded to a double."""
    threshold = math.ceil(min(place, 2.0) * 2.0**64)
    candidates = range(max(0, threshold - 4096), threshold + 1)
    return candidates[bisect_left(candidates, threshold, key=float)]


def _n_sums(grove: TreeBatch) -> int:
    return 1 + grove.criterion.factors * (grove.criterion.factors + 3) // 2


def _batch_growing_trees(
    trees: Sequence[PartialTree], max_open_nodes: int
) -> Iterator[list[int]]:
    """Yield the indices of trees that are still growing, in chunks of about ``max_open_nodes`` open nodes."""
    chunk, n_open_nodes = [], 0
    for tree_idx, tree in enumerate(trees):
        if tree.buds:
            chunk.append(tree_idx)
            n_open_nodes += len(tree.buds)
            if n_open_nodes >= max_open_nodes:
                yield chunk
                chunk, n_open_nodes = [], 0
    if chunk:
        yield chunk


def _sealed(grove: TreeBatch) -> Callable[[], TreeBatch]:
    """Serialize a batch's trees and return a lazy loader, so that each task deserializes only the trees it needs."""
    empty_batch = replace(grove, trees=[])
    serialized = pickle.dumps(
        [(list(map(tuple, tree.splits)), tree.buds, tree.depth) for tree in grove.trees]
    )

    def deserialize() -> TreeBatch:
        trees = [
            PartialTree(tuple(map(Split._make, splits)), *rest)
            for splits, *rest in pickle.loads(serialized)
        ]
        return replace(empty_batch, trees=trees)

    return deserialize


def _iter_tree_batch_blocks(
    batches: Batches, loaders: Sequence[Callable[[], TreeBatch]], n_lanes: int
) -> Iterator[tuple[int, TreeBatch, Block]]:
    """Yield ``(index, tree batch, block)`` for the task's lane, filtering the block to each batch's training rows."""
    records = [row for batch in batches for row in batch.to_pylist()]
    if records:
        block = Block.joined(row.pop("piece") for row in records)
        last_filter_key = None
        for batch_idx in range(records[0]["lane"], len(loaders), n_lanes):
            tree_batch = loaders[batch_idx]()
            if (
                filter_key := (tree_batch.coverage.tolist(), tree_batch.targets)
            ) != last_filter_key:
                filtered_block = block.seen_by(tree_batch.coverage, tree_batch.targets)
                last_filter_key = filter_key
            yield batch_idx, tree_batch, filtered_block
