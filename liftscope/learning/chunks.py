"""Chunked training data for boosting, which tasks scan once per tree level.

A chunk is small enough to fit in the CPU cache. Blocks are sorted by group and fold before chunking, so a model
usually reads one contiguous slice of a chunk or skips it entirely, and later passes need no sorting or copying.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np

from liftscope.learning.booster import Booster, HistogramRequest, Tree
from liftscope.learning.tree_growth import Block, PartialTree
from liftscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_ROWS = 1 << 17

# Looking up each row's split direction costs about as much as this many vectorized column comparisons.
MAX_COMPARISONS = 8

# Binned features, target columns, random draws, and the start offset of each ``(group, fold)`` pair.
Chunk = tuple[np.ndarray, list[np.ndarray], np.ndarray, list[int]]

# Computes current scores for a model's rows in a chunk from their bins and row indices (``None`` means all rows).
Scorer = Callable[[np.ndarray, np.ndarray | None], np.ndarray]


def iter_chunks(
    block: Block, coverage: np.ndarray, with_draws: bool
) -> Iterator[Chunk]:
    """Yield evenly sized chunks of the block's rows for the ``(fold, group)`` pairs in ``coverage``."""
    sort_keys = block.bins[-1] * np.intp(len(coverage)) + block.fold
    selected = np.flatnonzero(coverage.T.take(sort_keys))
    selected = selected[sort_keys[selected].argsort(kind="stable")]
    for rows in (
        np.array_split(selected, math.ceil(len(selected) / CHUNK_ROWS))
        if len(selected)
        else ()
    ):
        bins, targets, _, draw = block.take(rows)
        offsets = sort_keys[rows].searchsorted(range(coverage.size + 1)).tolist()
        yield bins, list(map(_downcast_binary, targets)), (
            draw if with_draws else draw[:0]
        ), offsets


def own_rows(chunk: Chunk, booster: Booster) -> Block:
    """Select a model's training rows from a chunk, with its label and weight columns."""
    bins, targets, draw, offsets = chunk
    row_slices = [
        slice(offsets[start], offsets[end])
        for start, end in booster.runs
        if offsets[start] < offsets[end]
    ]

    def select_rows(values: np.ndarray) -> np.ndarray:
        parts = [values[..., row_slice] for row_slice in row_slices or [slice(0)]]
        return parts[0] if len(parts) == 1 else np.concatenate(parts, axis=-1)

    return Block(
        select_rows(bins),
        [select_rows(targets[column]) for column in booster.targets],
        None,
        select_rows(draw),
    )


class LeafRouter:
    """Maps each row to the label of its leaf. ``node_labels`` defaults to the node indices.

    Vectorized comparisons on byte columns are much faster than gathering rows, so each split is evaluated
    on all rows and selects between the labels from its left and right subtrees.
    """

    def __init__(self, shape: PartialTree, node_labels: Sequence[int] | None = None):
        node_labels = node_labels or range(shape.n_nodes)
        self._marks = list(np.array(node_labels, np.min_scalar_type(max(node_labels))))
        self._splits = {
            split.node: (
                split.feature,
                _build_split_predicate(split.turns),
                2 * split_idx + 1,
            )
            for split_idx, split in enumerate(shape.splits)
        }

    def __call__(self, bins: np.ndarray) -> np.ndarray:
        return (
            self._below(0, bins)
            if self._splits
            else np.full(bins.shape[1], self._marks[0])
        )

    def _below(self, node: int, bins: np.ndarray) -> np.ndarray:
        if node not in self._splits:
            return self._marks[node]
        feature, goes_right, left_child = self._splits[node]
        left_labels = self._below(left_child, bins)
        right_mask = goes_right(bins[feature]).view(np.uint8)
        # The unsigned subtraction may wrap around; adding the left labels back reverses it.
        delta = np.subtract(self._below(left_child + 1, bins), left_labels)
        if not delta.ndim and delta == 1:
            return right_mask + left_labels
        leaf_labels = delta * right_mask
        leaf_labels += left_labels
        return leaf_labels


class PendingTrees:
    """A model's trees that have not yet been applied to its cached scores."""

    def __init__(self, booster: Booster, trees: Sequence[Tree]):
        self.booster = booster
        self._trees = [(LeafRouter(tree.shape), tree.values) for tree in trees]

    def caught_up(
        self, chunk: Chunk, cached_scores: np.ndarray | None
    ) -> tuple[Block, Scorer]:
        """Return the model's rows in a chunk and a scorer, so that a pass can score only the rows it needs."""
        return own_rows(chunk, self.booster), partial(self._scores_at, cached_scores)

    def scores(self, chunk: Chunk, cached_scores: np.ndarray | None) -> np.ndarray:
        """Return the current scores for all of the model's rows in a chunk."""
        return self._scores_at(cached_scores, own_rows(chunk, self.booster).bins, None)

    def _scores_at(
        self,
        cached_scores: np.ndarray | None,
        bins: np.ndarray,
        rows: np.ndarray | None,
    ) -> np.ndarray:
        score = (
            np.full(bins.shape[1], self.booster.start)
            if cached_scores is None
            else _take_rows(cached_scores, rows)
        )
        for router, values in self._trees if len(score) else ():
            score = score + values.take(router(bins), mode="clip")
        return score


class HistogramAccumulator:
    """Accumulates the histograms for one request across chunks.

    Features are bundled into joint histograms of up to ``max_cells`` cells, so one update per row covers several
    features. The sums are exact, so the marginals are identical to the per-feature histograms.
    """

    def __init__(self, booster: Booster, request: HistogramRequest, max_cells: int):
        self.booster, self.question = booster, request
        layout = request.layout
        n_slots = len(request.nodes)
        slot_by_node = {node: slot for slot, node in enumerate(request.nodes)}
        self._route = LeafRouter(
            request.shape,
            [slot_by_node.get(node, n_slots) for node in range(request.shape.n_nodes)],
        )
        self._starts = dict(zip(layout.numbers + layout.categories, layout.starts))
        self._bundles = _bundles(
            list(self._starts), booster.n_bins, max_cells // n_slots
        )
        # Pack the count and gradient into the real and imaginary parts to accumulate both in one operation.
        self._sums = [np.zeros(n_slots * size, complex) for _, size in self._bundles]
        self._curvatures: list[np.ndarray] = []
        self._squares = np.zeros(n_slots)

    def add(self, block: Block, scorer: Scorer) -> None:
        if not block.bins.size:
            return
        slot = self._route(block.bins)
        rows = (
            np.flatnonzero(slot < len(self.question.nodes))
            if self.question.shape.splits
            else None
        )
        sample_mask = self.booster.drawn(
            block._replace(draw=_take_rows(block.draw, rows)), self.question.tree_no
        )
        if sample_mask is not None:
            rows = (
                np.flatnonzero(sample_mask)
                if rows is None
                else rows.compress(sample_mask)
            )
        if rows is None or len(rows):
            slot, draw, *targets = (
                _take_rows(column, rows)
                for column in (slot, block.draw, *block.targets)
            )
            bins = _take_bins(
                block.bins, rows, [*self.booster.features, *self.booster.treatment]
            )
            self._count(Block(bins, targets, None, draw), slot, scorer(bins, rows))

    def histograms(self) -> np.ndarray:
        """Return the ``(sums, nodes, cells)`` histograms in the request's layout."""
        n_slots = len(self._squares)
        result = np.zeros((3, n_slots, self.question.layout.size))
        result[0, :, -1] = self._squares
        hessians = self._curvatures or [sums.real for sums in self._sums]
        for (features, _), sums, hessian in zip(self._bundles, self._sums, hessians):
            joint = np.array([sums.real, hessian, sums.imag])
            for feature in features:
                start = self._starts[feature]
                width = self.booster.n_bins[feature]
                joint = joint.reshape(3, n_slots, width, -1)
                result[:, :, start : start + width], joint = joint.sum(
                    axis=3
                ), joint.sum(axis=2)
        return result

    def _count(self, block: Block, slot: np.ndarray, score: np.ndarray) -> None:
        n_bins = self.booster.n_bins
        n_slots = len(self._squares)
        hessian, gradient, squared_gradient = self.booster.gradients(
            block, score, self.question.tree_no
        )
        self._squares += (
            np.bincount(slot, squared_gradient, n_slots)
            if n_slots > 1
            else squared_gradient.sum()
        )
        packed_stats = np.empty(len(gradient), complex)
        packed_stats.real, packed_stats.imag = 1, gradient
        if hessian is not None and not self._curvatures:
            self._curvatures = [sums.real.copy() for sums in self._sums]

        cell_indices = np.empty(len(slot), np.intp)
        for bundle_idx, (features, _) in enumerate(self._bundles):
            axes = [(slot, n_slots)] * (n_slots > 1) + [
                (block.bins[feature], n_bins[feature]) for feature in features
            ]
            cell_indices[:] = _joint_bin_indices(axes)
            np.add.at(self._sums[bundle_idx], cell_indices, packed_stats)
            if self._curvatures:
                np.add.at(
                    self._curvatures[bundle_idx],
                    cell_indices,
                    1.0 if hessian is None else hessian,
                )


def _take_rows(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    return values if rows is None or not values.size else values.take(rows, mode="clip")


def _take_bins(
    bins: np.ndarray, rows: np.ndarray | None, used_features: Sequence[int]
) -> np.ndarray:
    """Gather ``rows`` for ``used_features`` only. Gathering all features at once would first copy the chunk slice."""
    if rows is None:
        return bins
    selected = np.zeros((len(bins), len(rows)), bins.dtype)
    for feature in used_features:
        bins[feature].take(rows, out=selected[feature], mode="clip")
    return selected


def _joint_bin_indices(axes: Sequence[tuple[np.ndarray, int]]) -> np.ndarray:
    """Return each row's flat index into a table with the given ``(bins, width)`` axes, in the smallest integer dtype."""
    (indices, size), *remaining_axes = axes
    for bins, width in remaining_axes:
        size *= width
        indices = (
            indices.astype(
                np.promote_types(np.min_scalar_type(size), bins.dtype), copy=False
            )
            * width
        )
        indices += bins
    return indices


def _bundles(
    features: Sequence[int], n_bins: Sequence[int], max_size: int
) -> list[tuple[list[int], int]]:
    """Pack features into ``(features, joint bin count)`` bundles, using first-fit decreasing by bin count."""
    bundles = []
    for feature in sorted(features, key=lambda feature: -n_bins[feature]):
        for bundle_idx, (members, size) in enumerate(bundles):
            if size * n_bins[feature] <= max_size:
                bundles[bundle_idx] = [*members, feature], size * n_bins[feature]
                break
        else:
            bundles.append(([feature], n_bins[feature]))
    return bundles


def _build_split_predicate(turns: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Build a predicate for rows that go right: the first bin's direction, flipped at each threshold the bin exceeds."""
    directions = np.frombuffer(turns, bool)
    thresholds = np.flatnonzero(directions[1:] != directions[:-1]).tolist()
    if not 0 < len(thresholds) <= MAX_COMPARISONS:
        return partial(_lookup_directions, turns)
    compare_first = operator.le if turns[0] else operator.gt
    return lambda bins: reduce(
        operator.ixor,
        (bins > threshold for threshold in thresholds[1:]),
        compare_first(bins, thresholds[0]),
    )


def _lookup_directions(turns: bytes, bins: np.ndarray) -> np.ndarray:
    """Look up each row's split direction. ``bytes.translate`` avoids upcasting single-byte bins to indices."""
    if bins.itemsize > 1:
        return np.frombuffer(turns, bool).take(bins, mode="clip")
    return np.frombuffer(
        bins.tobytes().translate(turns[:256].ljust(256, turns[-1:])), bool
    )


def _downcast_binary(line: np.ndarray) -> np.ndarray:
    """Downcast a label or weight column to ``uint8`` if all its values are 0 or 1."""
    return line.astype(np.uint8) if ((line == 0) | (line == 1)).all() else line
