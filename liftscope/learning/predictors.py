"""Fitted models as plain arrays, which tasks evaluate a batch of rows at a time.

Whatever fitted a model on the cluster, its result takes one of a few forms here. They can be
combined into effect models, stored as JSON and applied without the learner that made them.
"""

from __future__ import annotations

import dataclasses
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np

from liftscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Estimated probabilities stay this far from 0 and 1, so that residuals and logs are well defined.
PROBABILITY_MARGIN = 1e-6

# The offset of a tree node that sends no row right: beyond all turns, whose last is always 0.
NO_SPLIT = 1 << 40

# Leaf masks are worth building for batches of this many rows, as far as a model's masks stay within the bound.
MIN_MASKED_ROWS = 1_000
MAX_MASK_BYTES = 1 << 20
MASK_BYTES_AT_ONCE = 128 << 10

Binner = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class NumericBinner:
    """The bins of a number: 0 if it is missing, else from 1 on between its ``edges``, closed on the right."""

    edges: np.ndarray

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(values), 0, np.searchsorted(self.edges, values) + 1)


@dataclass(frozen=True, eq=False)
class CategoricalBinner:
    """The bins of a category: from 1 on for the known ``keys``, and 0 for any other level."""

    keys: np.ndarray

    def __call__(self, values: np.ndarray) -> np.ndarray:
        order = self.keys.argsort()
        nearest = order.take(np.searchsorted(self.keys[order], values), mode="clip")
        return np.where(self.keys[nearest] == values, nearest + 1, 0)


@dataclass(frozen=True, eq=False)
class Points:
    """A batch of rows: per feature, its values (NaN if missing) and their bins."""

    values: Sequence[np.ndarray]
    bins: Sequence[np.ndarray]

    @classmethod
    def from_matrix(cls, matrix: np.ndarray, binners: Sequence[Binner]) -> Points:
        values = list(np.ascontiguousarray(matrix.T))
        return cls(values, [binner(column) for column, binner in zip(values, binners)])

    def __len__(self) -> int:
        return len(self.values[0])

    @cached_property
    def bin_matrix(self) -> np.ndarray:
        """The bins as ``(features, rows)``."""
        return np.stack(self.bins)

    def take(self, rows: np.ndarray) -> Points:
        return Points(
            [column[rows] for column in self.values],
            [column[rows] for column in self.bins],
        )

    def with_features(
        self, features: Sequence[int], donors: Points, rows: np.ndarray
    ) -> Points:
        """The same rows, with some features taken from the given rows of ``donors``."""
        values, bins = list(self.values), list(self.bins)
        for feature in features:
            values[feature], bins[feature] = (
                donors.values[feature][rows],
                donors.bins[feature][rows],
            )
        return Points(values, bins)


class Predictor:
    """Maps points to a ``(rows, outputs)`` matrix. A row's result never depends on the other rows."""

    # Whether every output is a sum of functions of single features.
    is_additive = False

    def predict(self, points: Points) -> np.ndarray:
        raise NotImplementedError

    def members(self) -> Iterator[Predictor]:
        """The single models from which the predictor is combined."""
        yield self

    def replaced(self, replace: Callable[[Predictor], Predictor]) -> Predictor:
        """The same combination of other members."""
        return replace(self)

    def as_trees(self) -> Trees | None:
        """The predictor as one sum of trees, if it is one."""
        return None

    def as_sql(self, columns: Sequence[str]) -> list[str] | None:
        """The outputs as expressions over the features' columns, if no task is needed to compute them."""
        return None

    def split_gains(self, names: Sequence[str]) -> Counter[str]:
        """The gain of all tree splits by the name of their feature; 0 for a model without trees."""
        return Counter()

    def to_dict(self) -> dict[str, Any]:
        arrays = {
            field.name: getattr(self, field.name).tolist()
            for field in dataclasses.fields(self)
        }
        return {"form": type(self).__name__, **arrays}


@dataclass(frozen=True, eq=False)
class Passed(Predictor):
    """An output that was computed earlier and arrives as a feature."""

    position: int

    def predict(self, points: Points) -> np.ndarray:
        return points.values[self.position][:, None]

    def as_sql(self, columns: Sequence[str]) -> list[str]:
        return [columns[self.position]]


@dataclass(frozen=True, eq=False)
class FeatureSubsetPredictor(Predictor):
    """A model that knows only the features at some ``positions``."""

    inner: Predictor
    positions: np.ndarray

    @property
    def is_additive(self) -> bool:
        return self.inner.is_additive

    def predict(self, points: Points) -> np.ndarray:
        return self.inner.predict(
            Points(
                *(
                    [own[at] for at in self.positions]
                    for own in (points.values, points.bins)
                )
            )
        )

    def as_trees(self) -> Trees | None:
        trees = self.inner.as_trees()
        return trees and dataclasses.replace(
            trees, nodes=np.vstack([self.positions[trees.nodes[0]], trees.nodes[1:]])
        )


@dataclass(frozen=True, eq=False)
class BinTables(Predictor):
    """An intercept plus one looked-up value per feature; ``tables`` is ``(features, bins, outputs)``."""

    intercept: np.ndarray
    tables: np.ndarray
    is_additive = True

    def predict(self, points: Points) -> np.ndarray:
        total = np.tile(self.intercept, (len(points), 1))
        for table, bins in zip(self.tables, points.bins):
            total += table.take(bins, axis=0)
        return total


@dataclass(frozen=True, eq=False)
class LinearTerms(BinTables):
    """Bin tables plus a slope on each number's distance from its centre; ``slopes`` is ``(features, outputs)``."""

    centres: np.ndarray
    slopes: np.ndarray

    def predict(self, points: Points) -> np.ndarray:
        total = BinTables.predict(self, points)
        for values, centre, slope in zip(points.values, self.centres, self.slopes):
            total += centred(values, centre)[:, None] * slope
        return total


@dataclass(frozen=True, eq=False)
class Trees(Predictor):
    """The sum of the leaves that a row reaches from the ``roots`` of some trees, within their ``depths``.

    ``nodes`` has three lines: the feature that a node reads, its left child, and where its turns begin.
    A row goes on to the node after the left child if the turn of its bin is 1. A leaf is its own left
    child. ``leaves`` is ``(nodes, outputs)``. Each node has the ``gains`` of its split, and the training ``rows``
    on which its value rests.
    """

    roots: np.ndarray
    depths: np.ndarray
    nodes: np.ndarray
    packed_turns: np.ndarray
    leaves: np.ndarray
    gains: np.ndarray
    rows: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> Trees:
        roots = []
        nodes = []
        first_node = 0
        first_turn = 0
        for part in parts:
            roots.append(part.roots + first_node)
            nodes.append(part.nodes + [[0], [first_node], [first_turn]])
            first_node = first_node + len(part.leaves)
            first_turn = first_turn + 8 * len(part.packed_turns)
        arrays = zip(
            *(
                (part.depths, part.packed_turns, part.leaves, part.gains, part.rows)
                for part in parts
            )
        )
        depths, *others = map(np.concatenate, arrays)
        return cls(np.concatenate(roots), depths, np.hstack(nodes), *others)

    @property
    def turns(self) -> np.ndarray:
        return np.unpackbits(self.packed_turns.astype(np.uint8))

    def predict(self, points: Points) -> np.ndarray:
        return self.total(points.bin_matrix)

    def total(self, bins: np.ndarray) -> np.ndarray:
        if bins.shape[1] >= MIN_MASKED_ROWS and self._masks:
            return self._masks.total(bins)
        total = np.zeros((bins.shape[1], self.leaves.shape[1]))
        turns = self.turns
        for root, depth in zip(self.roots.tolist(), self.depths.tolist()):
            total += self.leaves.take(
                descend(self.nodes, turns, bins, root, depth), axis=0
            )
        return total

    @cached_property
    def _masks(self) -> LeafMasks | None:
        return LeafMasks.of(self)

    def paths(
        self, n_bins: Sequence[int]
    ) -> Iterator[tuple[int, int, dict[int, np.ndarray]]]:
        """Every leaf that a row can reach, from left to right: its node, its depth, and the bins that lead there."""
        turns = self.turns.astype(bool)
        nodes = self.nodes.T.tolist()
        waiting = [(root, 0, {}) for root in reversed(self.roots.tolist())]
        while waiting:
            node, depth, allowed = waiting.pop()
            feature, left, offset = nodes[node]
            if left == node:
                yield node, depth, allowed
            elif offset >= NO_SPLIT:
                waiting.append((left, depth, allowed))
            else:
                right = turns[offset : offset + n_bins[feature]]
                reaching = allowed.get(feature, True)
                waiting.append(
                    (left + 1, depth + 1, allowed | {feature: reaching & right})
                )
                waiting.append(
                    (left, depth + 1, allowed | {feature: reaching & ~right})
                )

    def given(self, position: int, bin_no: int) -> Trees:
        """The trees without one feature, whose nodes send every row the way of one bin."""
        feature, left, offset = nodes = self.nodes.copy()
        fixed = (feature == position) & (offset < NO_SPLIT)
        left[fixed] += self.turns[offset[fixed] + bin_no]
        feature[fixed], offset[fixed] = 0, NO_SPLIT
        return dataclasses.replace(self, nodes=nodes, gains=self.gains * ~fixed)

    def by_features(self) -> dict[tuple[int, ...], Trees]:
        """The same sum in parts, each of the trees that read just the same features."""
        numbers = {}
        for number, (feature, _, offset) in enumerate(
            np.split(self.nodes, self.roots[1:], axis=1)
        ):
            numbers.setdefault(
                tuple(np.unique(feature[offset < NO_SPLIT]).tolist()), []
            ).append(number)
        parts = (
            {"roots": self.roots[own], "depths": self.depths[own]}
            for own in numbers.values()
        )
        return {
            read: dataclasses.replace(self, **part)
            for read, part in zip(numbers, parts)
        }

    def as_trees(self) -> Trees:
        return self

    def split_gains(self, names: Sequence[str]) -> Counter[str]:
        gains = Counter()
        for name, gain in zip(names, np.bincount(self.nodes[0], self.gains).tolist()):
            gains[name] += gain
        return gains


@dataclass(frozen=True, eq=False)
class LeafMasks:
    """Finds a row's leaves in all trees by one lookup per feature, instead of one per level of each tree.

    A feature's table is ``(bins, trees)``, with a bit for each leaf that the bin does not rule out. Only the
    bit of a row's own leaf is set for all features (Lucchese et al. 2015). ``values`` has each tree's leaves.
    """

    tables: dict[int, np.ndarray]
    values: Sequence[np.ndarray]

    @classmethod
    def of(cls, trees: Trees) -> LeafMasks | None:
        """The masks; none if a tree has over 64 leaves, or if they would be large or save no lookups."""
        (feature, left, offset), turns = trees.nodes, trees.turns.astype(bool)
        splits, leaves = [], [[] for _ in trees.roots]

        def bits_below(node: int, tree: int) -> int:
            if left[node] == node:
                leaves[tree].append(node)
                return 1 << len(leaves[tree]) - 1
            if offset[node] >= NO_SPLIT:
                return bits_below(left[node], tree)
            sides = bits_below(left[node], tree), bits_below(left[node] + 1, tree)
            splits.append((tree, feature.item(node), offset.item(node), *sides))
            return sum(sides)

        every = [
            bits_below(root, tree) for tree, root in enumerate(trees.roots.tolist())
        ]
        starts = np.sort(offset[offset < NO_SPLIT]).tolist()
        ends = dict(zip(starts, [*starts[1:], len(turns)]))
        widths = {}
        for _, read, start, *_ in splits:
            widths[read] = min(widths.get(read, len(turns)), ends[start] - start)
        if not 0 < len(widths) < trees.depths.sum() or max(map(len, leaves)) > 64:
            return None
        whole = np.array(every, np.min_scalar_type(max(every)))
        if whole.nbytes * sum(widths.values()) > MAX_MASK_BYTES:
            return None
        tables = {read: np.tile(whole, (width, 1)) for read, width in widths.items()}
        for tree, read, start, *sides in splits:
            tables[read][:, tree] &= ~np.where(
                turns[start : start + widths[read]], *map(whole.dtype.type, sides)
            )
        return cls(tables, [trees.leaves[own] for own in leaves])

    def total(self, bins: np.ndarray) -> np.ndarray:
        (first, first_table), *others = self.tables.items()
        n_rows = bins.shape[1]
        step = max(1, MASK_BYTES_AT_ONCE // first_table[0].nbytes)
        reached = np.empty((len(self.values), n_rows), np.uint8)
        for rows in (slice(start, start + step) for start in range(0, n_rows, step)):
            masks = first_table.take(bins[first, rows], axis=0, mode="clip")
            for feature, table in others:
                masks &= table.take(bins[feature, rows], axis=0, mode="clip")
            reached[:, rows] = np.bitwise_count(masks - 1).T
        total = np.zeros((n_rows, self.values[0].shape[1]))
        for values, leaf in zip(self.values, reached):
            total += values.take(leaf, axis=0, mode="clip")
        return total


@dataclass(frozen=True, eq=False)
class Stack(Predictor):
    """The outputs of several predictors side by side. Subclasses combine those outputs."""

    parts: Sequence[Predictor]
    is_linear = True

    @property
    def is_additive(self) -> bool:
        return self.is_linear and all(part.is_additive for part in self.parts)

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        return outputs

    def predict(self, points: Points) -> np.ndarray:
        return self._combined(points, {})

    def _combined(self, points: Points, known: dict[int, np.ndarray]) -> np.ndarray:
        """A model that occurs in several places, such as beside a blend and within it, is evaluated once."""
        for part in self.parts:
            if id(part) not in known:
                known[id(part)] = (
                    part._combined(points, known)
                    if isinstance(part, Stack)
                    else part.predict(points)
                )
        return self.combine(np.hstack([known[id(part)] for part in self.parts]))

    def members(self) -> Iterator[Predictor]:
        return (member for part in self.parts for member in part.members())

    def replaced(self, replace: Callable[[Predictor], Predictor]) -> Stack:
        return type(self)([part.replaced(replace) for part in self.parts])

    def as_trees(self) -> Trees | None:
        parts = [part.as_trees() for part in self.parts] if self.is_linear else [None]
        if None in parts:
            return None
        ends = np.cumsum([0, *(part.leaves.shape[1] for part in parts)])
        among_all = (
            np.pad(part.leaves, [(0, 0), (ends[i], ends[-1] - ends[i + 1])])
            for i, part in enumerate(parts)
        )
        combined = map(self.combine, among_all)
        return Trees.joined(
            [
                dataclasses.replace(part, leaves=leaves)
                for part, leaves in zip(parts, combined)
            ]
        )

    def as_sql(self, columns: Sequence[str]) -> list[str] | None:
        parts = (
            [part.as_sql(columns) for part in self.parts] if self.is_linear else [None]
        )
        return None if None in parts else [output for part in parts for output in part]

    def split_gains(self, names: Sequence[str]) -> Counter[str]:
        return sum((part.split_gains(names) for part in self.parts), Counter())

    def to_dict(self) -> dict[str, Any]:
        return {
            "form": type(self).__name__,
            "parts": [part.to_dict() for part in self.parts],
        }


class Contrast(Stack):
    """From the outcome under each group, control first, to each arm's effect."""

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        return outputs[:, 1:] - outputs[:, :1]

    def as_sql(self, columns: Sequence[str]) -> list[str] | None:
        outcomes = Stack.as_sql(self, columns)
        return outcomes and [f"({outcome} - {outcomes[0]})" for outcome in outcomes[1:]]


class Probability(Stack):
    """Estimates of a 0/1 label, held strictly between 0 and 1."""

    is_linear = False

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        return np.clip(outputs, PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)


class Shares(Probability):
    """The chances of all groups, adding up to 1. A single input is the chance of the second of two groups."""

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        chances = Probability.combine(self, outputs)
        if chances.shape[1] == 1:
            return np.hstack([1 - chances, chances])
        return chances / chances.sum(axis=1, keepdims=True)


class Logistic(Stack):
    """From log odds to a probability."""

    is_linear = False

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(outputs / 2)) / 2


class Solution(Stack):
    """From a regression's upper triangle of cross products, and its moments, to its coefficients; 0 without rows."""

    is_linear = False

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        size = (math.isqrt(9 + 8 * outputs.shape[1]) - 3) // 2
        if size == 1:
            return np.divide(
                outputs[:, 1:],
                outputs[:, :1],
                out=np.zeros((len(outputs), 1)),
                where=outputs[:, :1] > 0,
            )
        products, (upper, lower) = np.empty(
            (len(outputs), size, size)
        ), np.triu_indices(size)
        products[:, upper, lower] = products[:, lower, upper] = outputs[:, :-size]
        return np.linalg.solve(
            products + 1e-9 * np.eye(size), outputs[:, -size:, None]
        )[:, :, 0]


class Blend(Stack):
    """From both groups' chances and the effects fitted on each, to their mix, weighted by the other group's chance."""

    is_linear = False

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        control_chance, treated_chance, on_control, on_treated = np.hsplit(outputs, 4)
        return treated_chance * on_control + control_chance * on_treated


class Largest(Stack):
    """The largest input, such as the best arm's effect."""

    is_linear = False

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        return outputs.max(axis=1, keepdims=True)


def predictor_from_dict(
    document: dict[str, Any],
    load_other: Callable[[dict[str, Any]], Predictor] | None = None,
) -> Predictor:
    """The inverse of :meth:`Predictor.to_dict`; ``load_other`` restores members of forms that are not defined here."""
    forms = (
        BinTables,
        LinearTerms,
        Trees,
        Stack,
        Contrast,
        Probability,
        Shares,
        Logistic,
        Solution,
        Blend,
        Largest,
    )
    form = {form.__name__: form for form in forms}.get(document["form"])
    if form is None:
        return load_other(document)
    if issubclass(form, Stack):
        return form(
            [predictor_from_dict(part, load_other) for part in document["parts"]]
        )
    return form(
        **{
            field.name: np.array(document[field.name])
            for field in dataclasses.fields(form)
        }
    )


def centred(values: np.ndarray, centre: float) -> np.ndarray:
    """Distances from the centre, 0 where missing, and bounded so that their squares stay finite."""
    return np.clip(np.nan_to_num(values - centre), -1e30, 1e30)


def descend(
    nodes: np.ndarray, turns: np.ndarray, bins: np.ndarray, root: int, levels: int
) -> np.ndarray:
    """The node that each row of ``(features, rows)`` bins reaches from a root in some levels."""
    (feature, left, offset), n_rows = nodes, bins.shape[1]
    node = left[root] + turns[min(offset[root], len(turns) - 1) :].take(
        bins[feature[root]], mode="clip"
    )
    for _ in range(levels - 1):
        cell = feature.take(node)
        cell *= n_rows
        cell += np.arange(n_rows)
        turn = offset.take(node)
        turn += bins.take(cell)
        node = left.take(node)
        node += turns.take(turn, mode="clip")
    return node
