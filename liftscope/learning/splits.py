"""Build histograms for a tree's active nodes and find the best split for each node."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement
from typing import NamedTuple

import numpy as np

from liftscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Smoothing for sorting categorical levels: a level with this many rows is shrunk halfway to the node's value.
PRIOR_ROWS = 10

# Prevents division by zero in empty cells.
EPSILON = 1e-9


class Split(NamedTuple):
    """A node split. Bins whose byte in ``turns`` is 1 go right; ``sides`` holds the left and right child sums.

    ``evidence`` is the gain divided by the noise, minus a penalty for the chance gain of choosing among levels.
    """

    node: int
    feature: int
    turns: bytes
    gain: float
    evidence: float
    sides: tuple[list[float], list[float]]

    @property
    def rows(self) -> tuple[float, float]:
        return self.sides[0][0], self.sides[1][0]


@dataclass(frozen=True)
class SplitCriterion:
    """Least-squares criterion with ``factors`` regressors; a single constant regressor gives the weighted mean.

    Each cell holds its row count and the sums of all pairwise regressor products and regressor-label products.

    Sorting ``n`` levels of pure noise and splitting in the middle gains ``2n / pi`` times the noise variance.
    A split into ``a`` and ``b`` levels is therefore penalized by ``level_penalty * sqrt(a * b)`` times that variance.
    """

    factors: int = 1
    l1: float = 0.0
    l2: float = 0.0
    level_penalty: float = 1.5

    def moments(self, sums: np.ndarray) -> np.ndarray:
        moments = sums[-self.factors :]
        return moments - moments.clip(-self.l1, self.l1) if self.l1 else moments

    def explained(self, sums: np.ndarray) -> np.ndarray:
        """Compute the explained sum of squares by Gaussian elimination, vectorized over all cells."""
        gram = dict(
            zip(combinations_with_replacement(range(self.factors), 2), sums[1:])
        )
        moments, total = list(self.moments(sums)), 0
        for i in range(self.factors):
            pivot = np.abs(gram[i, i]) + (self.l2 + EPSILON)
            total = total + moments[i] * moments[i] / pivot
            for j in range(i + 1, self.factors):
                moments[j] = moments[j] - moments[i] * gram[i, j] / pivot
                for k in range(j, self.factors):
                    gram[j, k] = gram[j, k] - gram[i, k] * gram[i, j] / pivot
        return total

    def gain(self, left: np.ndarray, parent: np.ndarray) -> np.ndarray:
        return (
            self.explained(left)
            + self.explained(parent - left)
            - self.explained(parent)
        )

    def value(self, sums: np.ndarray) -> np.ndarray:
        """Return the coefficient of a single regressor, or a sort key for cells if there are several."""
        return self.moments(sums).sum(axis=0) / (sums[1] + (self.l2 + EPSILON))

    def noise(self, parent: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        """Estimate the expected gain of a random split from a node's sums and its sum of squared labels."""
        return np.maximum(
            sum_squares - self.explained(parent), 1e-12 * sum_squares
        ) / np.maximum(parent[0], 1)


@dataclass(frozen=True)
class NewtonCriterion(SplitCriterion):
    """Second-order criterion on sums of loss Hessians and gradients; the sum of squares is over the gradients."""

    def noise(self, parent: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        n_rows, hessian, gradient = parent
        return np.maximum(
            sum_squares - gradient * gradient / np.maximum(n_rows, 1),
            1e-12 * sum_squares,
        ) / (hessian + EPSILON)


@dataclass(frozen=True)
class GroupDifferenceCriterion(SplitCriterion):
    """Score splits only by the change in the treated-control mean difference. The regressors are group indicators."""

    factors: int = 2

    def gain(self, left: np.ndarray, parent: np.ndarray) -> np.ndarray:
        right = parent - left
        variance = sum(
            1 / (np.abs(child[weight_index]) + EPSILON)
            for child in (left, right)
            for weight_index in (1, 3)
        )
        return (self.value(left) - self.value(right)) ** 2 / variance

    def value(self, sums: np.ndarray) -> np.ndarray:
        return sums[5] / (np.abs(sums[3]) + EPSILON) - sums[4] / (
            np.abs(sums[1]) + EPSILON
        )


class HistogramLayout:
    """Cell layout of a node histogram: numeric features padded to equal size, categoricals, then the sum of squares."""

    def __init__(
        self,
        offered: Sequence[int],
        n_bins: Sequence[int],
        is_categorical: Sequence[bool],
    ):
        self.numbers = [feature for feature in offered if not is_categorical[feature]]
        self.categories = [feature for feature in offered if is_categorical[feature]]
        self.number_bins = max((n_bins[feature] for feature in self.numbers), default=0)
        self.widths = [self.number_bins] * len(self.numbers) + [
            n_bins[feature] for feature in self.categories
        ]
        self.starts = list(accumulate(self.widths, initial=0))
        self.size = self.starts[-1] + 1

    def cells(self, feature: int) -> slice:
        index = (self.numbers + self.categories).index(feature)
        return slice(self.starts[index], self.starts[index + 1])

    def histogram(
        self,
        bins: np.ndarray,
        row_slots: np.ndarray | None,
        n_slots: int,
        row_stats: Sequence[np.ndarray | None],
        row_indices: np.ndarray | None = None,
        copies: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build a ``(sums, slots, cells)`` histogram of ``row_indices`` (default: all), grouped by optional ``row_slots``.

        ``row_stats`` holds the terms of the criterion's sums after the count (``None`` for ones), then the squares.
        ``copies`` gives optional frequency weights for the rows.
        """
        if row_indices is not None:
            copies, *row_stats = (
                None if stat is None else stat[row_indices]
                for stat in (copies, *row_stats)
            )
        if copies is not None:
            row_stats = [None if stat is None else stat * copies for stat in row_stats]
        sums = np.zeros((len(row_stats), n_slots, self.size))
        slot_offsets = (
            {}
            if row_slots is None
            else {width: row_slots * width for width in set(self.widths)}
        )
        for feature, start, width in zip(
            self.numbers + self.categories, self.starts, self.widths
        ):
            cells = (
                bins[feature]
                if row_indices is None
                else bins[feature].take(row_indices)
            ).astype(np.intp)
            if slot_offsets:
                cells += slot_offsets[width]
            counts = np.bincount(cells, copies, n_slots * width)
            for stat_index, stat in enumerate([None, *row_stats[:-1]]):
                bin_sums = (
                    counts
                    if stat is None
                    else np.bincount(cells, stat, n_slots * width)
                )
                sums[stat_index, :, start : start + width] = bin_sums.reshape(
                    n_slots, width
                )
        sums[0, :, -1] = (
            row_stats[-1].sum()
            if row_slots is None
            else np.bincount(row_slots, row_stats[-1], n_slots)
        )
        return sums

    def totals(self, sums: np.ndarray) -> np.ndarray:
        """Return per-node totals with shape ``(sums, slots, 1)``."""
        return sums[:, :, : self.widths[0]].sum(axis=-1, keepdims=True)

    def best_splits(
        self,
        sums: np.ndarray,
        nodes: Sequence[int],
        criterion: SplitCriterion,
        min_rows: float,
    ) -> list[Split]:
        """Find each node's best split, if any, with at least ``min_rows`` in both children.

        Numeric features are split in bin order, trying missing values on both sides. Categorical features are
        split over all levels sorted by value, so that rare levels are pooled. Missing values and levels that
        were not observed in the node go to the larger child.
        """
        parent = self.totals(sums)
        slots = np.arange(len(nodes))[:, None]
        noise = criterion.noise(parent, np.abs(sums[0, :, -1:])) + 1e-200
        parent_value = criterion.value(parent)
        shape = (*sums.shape[:2], len(self.numbers), self.number_bins)
        cumulative = (
            sums[:, :, : self.starts[len(self.numbers)]].reshape(shape).cumsum(axis=-1)
        )
        left_sums = [
            side.reshape(*shape[:2], shape[2] * shape[3])
            for side in (cumulative - cumulative[..., :1], cumulative)
        ]
        level_orders = []
        level_count_products = [np.zeros((len(nodes), 2 * shape[2] * shape[3]))]
        for index, feature in enumerate(self.categories, len(self.numbers)):
            level_sums = sums[:, :, self.starts[index] : self.starts[index + 1]]
            sort_key = (criterion.value(level_sums) - parent_value) * (
                level_sums[0] / (level_sums[0] + PRIOR_ROWS)
            )
            level_orders.append(
                (feature, order := sort_key.argsort(axis=-1, kind="stable"))
            )
            level_sums = level_sums[:, slots, order]
            n_left_levels = (level_sums[0] > 0).cumsum(axis=-1)
            left_sums.append(level_sums.cumsum(axis=-1))
            level_count_products.append(
                n_left_levels * (n_left_levels[:, -1:] - n_left_levels)
            )

        left = np.concatenate(left_sums, axis=-1)
        gains = criterion.gain(left, parent) * (
            np.minimum(left[0], parent[0] - left[0]) >= min_rows
        )
        penalized_gains = gains - criterion.level_penalty * noise * np.sqrt(
            np.concatenate(level_count_products, axis=-1)
        )
        tolerance = 1e-9 * noise + 1e-11 * criterion.explained(parent)
        splits = []
        for slot, best in enumerate(penalized_gains.argmax(axis=-1).tolist()):
            if (penalized_gain := penalized_gains.item(slot, best)) > tolerance.item(
                slot
            ):
                child_sums = (
                    left[:, slot, best].tolist(),
                    (parent[:, slot, 0] - left[:, slot, best]).tolist(),
                )
                feature, goes_right = self._cut(best, slot, level_orders)
                unordered = goes_right[:1] if feature in self.numbers else goes_right
                start = self.starts[(self.numbers + self.categories).index(feature)]
                unordered[sums[0, slot, start : start + len(unordered)] == 0] = (
                    child_sums[1][0] > child_sums[0][0]
                )
                evidence = penalized_gain / noise.item(slot)
                splits.append(
                    Split(
                        nodes[slot],
                        feature,
                        goes_right.tobytes(),
                        gains.item(slot, best),
                        evidence,
                        child_sums,
                    )
                )
        return splits

    def halving_split(
        self, sums: np.ndarray, node: int, feature: int, criterion: SplitCriterion
    ) -> Split:
        """Return a feature's most balanced split, regardless of gain, from one node's ``(sums, cells)`` histogram."""
        index = (self.numbers + self.categories).index(feature)
        cumulative = sums[:, self.starts[index] : self.starts[index + 1]].cumsum(
            axis=-1
        )
        split_bin = np.abs(2 * cumulative[0] - cumulative[0, -1]).argmin()
        left = cumulative[:, split_bin]
        parent = cumulative[:, -1]
        goes_right = np.arange(cumulative.shape[1]) > split_bin
        child_sums = left.tolist(), (parent - left).tolist()
        return Split(
            node,
            feature,
            goes_right.tobytes(),
            float(criterion.gain(left, parent)),
            0.0,
            child_sums,
        )

    def _cut(
        self, candidate: int, slot: int, level_orders: Sequence[tuple[int, np.ndarray]]
    ) -> tuple[int, np.ndarray]:
        """Decode a candidate index into its feature and a mask of the bins that go right.

        Candidates are ordered: numeric with missing values right, numeric with missing values left, then categorical.
        """
        if candidate < 2 * len(self.numbers) * self.number_bins:
            block_index, split_bin = divmod(candidate, self.number_bins)
            goes_right = np.arange(self.number_bins) > split_bin
            goes_right[0] = block_index < len(self.numbers)
            return self.numbers[block_index % len(self.numbers)], goes_right
        candidate -= 2 * len(self.numbers) * self.number_bins
        for feature, order in level_orders:
            if candidate < order.shape[1]:
                break
            candidate -= order.shape[1]
        return feature, order[slot].argsort() > candidate
