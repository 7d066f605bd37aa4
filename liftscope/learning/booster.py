"""Core state for boosting a single model: per-row running scores and histogram-based tree growth.

Gradients are quantized to about 24 bits so that their sums are exact. Split selection, including tie-breaking,
is therefore independent of how rows are partitioned into blocks and the order in which blocks are aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import takewhile
from random import Random
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from liftscope.learning.predictors import PROBABILITY_MARGIN, Trees
from liftscope.learning.splits import HistogramLayout, NewtonCriterion, Split
from liftscope.learning.tree_growth import Block, PartialTree, as_trees
from liftscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Cap the log-odds step, which is otherwise unbounded for a leaf whose predicted probabilities are near 0 or 1.
MAX_LOG_ODDS_STEP = 10.0

GRADIENT_BITS = 24


class Tree(NamedTuple):
    """A completed tree, with per-node ``values`` and row counts (``rows``)."""

    shape: PartialTree
    values: np.ndarray
    rows: np.ndarray


class HistogramRequest(NamedTuple):
    """A request for the histograms of ``nodes`` in the tree currently being built."""

    tree_no: int
    layout: HistogramLayout
    shape: PartialTree
    nodes: tuple[int, ...]


@dataclass(frozen=True, eq=False)
class Booster:
    """Training configuration for one model, including its learner's ``settings``.

    ``coverage`` selects the ``(fold, group)`` pairs to train on, and ``targets`` indexes a block's label and
    weight columns. Each tree considers a sample of ``features``, plus ``treatment`` if it is used as a feature.
    """

    settings: SimpleNamespace
    probability: bool
    coverage: np.ndarray
    targets: list[int]
    features: list[int]
    treatment: list[int]
    n_bins: Sequence[int]
    is_categorical: Sequence[bool]
    seed: int
    start: float = 0.0
    typical_weight: float = 0.0
    typical_gradient: float = 0.0

    @property
    def histogram_bytes(self) -> int:
        """Upper bound on histogram memory per pass. The root pass may include both of the root's children."""
        max_level_nodes = min(
            self.settings.max_leaves // 2, 2 ** max(self.settings.max_depth - 2, 0)
        )
        return 24 * self.layout(0).size * max(2, max_level_nodes)

    @property
    def samples_rows(self) -> bool:
        return self.settings.row_sampling == "bayesian" or self.settings.subsample < 1

    @cached_property
    def runs(self) -> list[list[int]]:
        """The ``[start, end)`` ranges of consecutive ``(group, fold)`` pairs that the model trains on."""
        return (
            np.flatnonzero(
                np.diff(self.coverage.T.ravel(), prepend=False, append=False)
            )
            .reshape(-1, 2)
            .tolist()
        )

    def own_rows(self, block: Block) -> Block:
        return block.seen_by(self.coverage, self.targets)

    def started(self, moments: np.ndarray) -> Booster:
        """Return a copy initialized to the label mean, or its log odds, given the :func:`label_moments` of all its rows."""
        n_rows, weight_sum, label_sum, sum_squares = moments.tolist()
        base_score = label_sum / (weight_sum or 1.0)
        mean_weight = weight_sum / (n_rows or 1.0)
        label_std = math.sqrt(
            max(sum_squares / (weight_sum or 1.0) - base_score * base_score, 0.0)
        )
        if self.probability:
            base_rate = min(max(base_score, PROBABILITY_MARGIN), 1 - PROBABILITY_MARGIN)
            base_score = math.log(base_rate / (1 - base_rate))
        return replace(
            self,
            start=base_score,
            typical_weight=mean_weight,
            typical_gradient=mean_weight * label_std,
        )

    def layout(self, tree_no: int) -> HistogramLayout:
        candidates = self.features
        n_sampled = math.ceil(self.settings.feature_share * len(self.features))
        if n_sampled < len(candidates):
            candidates = sorted(
                Random(f"features/{self.seed}/{tree_no}").sample(candidates, n_sampled)
            )
        return HistogramLayout(
            [*candidates, *self.treatment], self.n_bins, self.is_categorical
        )

    def drawn(self, block: Block, tree_no: int) -> np.ndarray | None:
        """Return a mask of the model's rows sampled for a tree, or ``None`` if all rows are used."""
        if self.settings.row_sampling == "bayesian" or self.settings.subsample == 1:
            return None
        return self._places(block, tree_no) < self.settings.subsample

    def gradients(
        self, block: Block, score: np.ndarray, tree_no: int
    ) -> list[np.ndarray | None]:
        """Return the per-row Hessians (``None`` if all are 1), gradients and squared gradients."""
        label, weight = block.targets
        weight = None if (weight == 1).all() else weight
        if self.settings.row_sampling == "bayesian":
            exponential = -np.log(np.maximum(self._places(block, tree_no), 2.0**-64))
            weight = _apply_weight(weight, exponential**self.settings.temperature)
        prediction, hessian = score, weight
        if self.probability:
            prediction = 1 / (1 + np.exp(np.minimum(-score, 700)))
            hessian = _apply_weight(weight, prediction - prediction * prediction)
        gradient = _quantize(
            _apply_weight(weight, label - prediction), self.typical_gradient
        )
        hessian = None if hessian is None else _quantize(hessian, self.typical_weight)
        return [hessian, gradient, gradient * gradient]

    def _places(self, block: Block, tree_no: int) -> np.ndarray:
        return block.places(Random(f"rows/{self.seed}/{tree_no}").getrandbits(64))


def label_moments(block: Block, copies: np.ndarray | None = None) -> np.ndarray:
    label, weight = block.targets
    n_rows = len(label) if copies is None else copies.sum()
    weight = _apply_weight(copies, weight)
    return np.array(
        [n_rows, weight.sum(), (weight * label).sum(), (weight * label * label).sum()]
    )


class RunningScores:
    """Tracks the cumulative ``score`` of a model's rows in one block. ``copies`` holds optional frequency weights."""

    def __init__(
        self, booster: Booster, block: Block, copies: np.ndarray | None = None
    ):
        self.booster = booster
        self.block = block
        self.copies = copies
        self.score = np.full(len(block.draw), booster.start)
        self._members = [np.arange(len(self.score))]
        self._routed = ()
        self._amounts = None

    def add(self, tree: Tree) -> None:
        internal_nodes = {split.node for split in tree.shape.splits}
        for node, rows in enumerate(self._rows_by_node(tree.shape)):
            if node not in internal_nodes:
                self.score[rows] += tree.values[node]
        self._amounts = None

    def histograms(self, request: HistogramRequest) -> np.ndarray:
        """Return ``(sums, nodes, cells)`` histograms of the tree's sampled rows, scored by all previous trees."""
        tree_no, layout, shape, nodes = request
        if self._amounts is None:
            self._drawn = self.booster.drawn(self.block, tree_no)
            self._amounts = self.booster.gradients(self.block, self.score, tree_no)
        if self._drawn is None and not shape.splits:
            return layout.histogram(
                self.block.bins, None, 1, self._amounts, copies=self.copies
            )
        rows_by_node = self._rows_by_node(shape)
        node_rows = [rows_by_node[node] for node in nodes]
        if self._drawn is not None:
            node_rows = [rows.compress(self._drawn[rows]) for rows in node_rows]
        slot = (
            np.arange(len(node_rows)).repeat(list(map(len, node_rows)))
            if len(node_rows) > 1
            else None
        )
        return layout.histogram(
            self.block.bins,
            slot,
            len(node_rows),
            self._amounts,
            np.concatenate(node_rows),
            self.copies,
        )

    def _rows_by_node(self, shape: PartialTree) -> list[np.ndarray]:
        """Return row indices per node, recomputing only from the first split that differs from the cached tree."""
        n_shared = len(
            list(
                takewhile(
                    lambda pair: pair[0][:3] == pair[1][:3],
                    zip(shape.splits, self._routed),
                )
            )
        )
        if n_shared < len(shape.splits):
            self._members, self._routed = (
                self._members[: 2 * n_shared + 1],
                shape.splits,
            )
        for split in shape.splits[n_shared:]:
            rows = self._members[split.node]
            bins = self.block.bins[split.feature]
            goes_right = np.frombuffer(split.turns, bool).take(
                bins[rows] if split.node else bins
            )
            self._members += [rows.compress(~goes_right), rows.compress(goes_right)]
        return self._members[: shape.n_nodes]


class BoostingState:
    """A model's completed ``trees`` and pending histogram request (``question``, ``None`` once training is done).

    Trees grow level by level. Histograms are requested only for the smaller of two siblings, since the other's
    can be derived by subtraction from the parent's.

    Two features may matter only through their interaction, so that neither wins a split alone. If the best root
    split is below ``min_evidence``, successive trees try a median split on each feature in round-robin order,
    staying on a feature while it yields significant splits further down. Similarly, a treatment split is tried
    where a branch has no significant split left, and is pruned if no significant split follows it.
    """

    def __init__(self, booster: Booster):
        self.booster = booster
        self.trees = []
        self._turn = 0
        settings = booster.settings
        self._criterion = NewtonCriterion(
            l1=settings.l1, l2=settings.l2, level_penalty=settings.level_penalty
        )
        self._plant()

    def answer(self, sums: np.ndarray) -> Tree | None:
        """Grow one level from histograms aggregated over all rows, and return the tree if it is complete."""
        _, layout, shape, requested_nodes = self.question
        histograms = dict(zip(requested_nodes, sums.swapaxes(0, 1)))
        if not shape.splits:
            self._root = layout.totals(sums).ravel()
        for node in filter(None, requested_nodes):
            histograms[_sibling(node)] = (
                self._known[shape.split_above(node).node] - histograms[node]
            )
        self._known, n_prior_splits = histograms, len(shape.splits)
        shape = self._deepened(
            shape, np.stack([histograms[node] for node in shape.buds], axis=1)
        )
        if not shape.buds:
            return self._finish(shape)
        new_splits = enumerate(shape.splits[n_prior_splits:], n_prior_splits)
        smaller_children = (
            2 * split_idx + 1 + (split.rows[1] < split.rows[0])
            for split_idx, split in new_splits
        )
        next_nodes = tuple(
            node
            for node in smaller_children
            if node in shape.buds or _sibling(node) in shape.buds
        )
        self.question = self.question._replace(shape=shape, nodes=next_nodes)
        return None

    def model(self) -> Trees:
        """Return the ensemble: a single-leaf tree holding the base score, followed by the completed trees."""
        base_tree = Tree(
            PartialTree(),
            np.array([self.booster.start]),
            self.trees[0].rows[:1] if self.trees else np.zeros(1),
        )
        shapes, values, row_counts = zip(base_tree, *self.trees)
        return as_trees(
            shapes, np.concatenate(values)[:, None], np.concatenate(row_counts)
        )

    def _plant(self) -> None:
        tree_no, self.question, self._known = len(self.trees), None, {}
        if tree_no < self.booster.settings.trees:
            self.question = HistogramRequest(
                tree_no, self.booster.layout(tree_no), PartialTree(), (0,)
            )

    def _has_evidence(self, split: Split) -> bool:
        return split.evidence >= self.booster.settings.min_evidence

    def _deepened(self, shape: PartialTree, sums: np.ndarray) -> PartialTree:
        """Apply eligible splits in descending order of gain, up to ``max_leaves``."""
        settings = self.booster.settings
        split_budget = self.booster.settings.max_leaves - 1 - len(shape.splits)
        splits = self.question.layout.best_splits(
            sums, shape.buds, self._criterion, settings.min_leaf_rows
        )
        candidates = [split for split in splits if split.gain > settings.min_gain]
        if shape.splits:
            candidates = list(filter(self._has_evidence, candidates))
            for slot, node in enumerate(shape.buds if self.booster.treatment else ()):
                if self._has_evidence(shape.split_above(node)) and all(
                    split.node != node for split in candidates
                ):
                    candidates += self._halving(
                        sums[:, slot], node, self.booster.treatment
                    )
        elif (
            candidates
            and not self._has_evidence(candidates[0])
            and settings.max_depth > 1
        ):
            features = self.question.layout.numbers + self.question.layout.categories
            self._turn = min(
                features, key=lambda feature: (feature < self._turn, feature)
            )
            candidates = self._halving(sums[:, 0], 0, [self._turn]) or candidates
        candidates.sort(key=lambda split: -split.gain)
        expanded = shape.grown(
            candidates[:split_budget], settings.min_leaf_rows, settings.max_depth
        )
        return (
            expanded if len(candidates) < split_budget else expanded._replace(buds=())
        )

    def _halving(
        self, sums: np.ndarray, node: int, features: Sequence[int]
    ) -> list[Split]:
        settings = self.booster.settings
        layout = self.question.layout
        splits = (
            layout.halving_split(sums, node, feature, self._criterion)
            for feature in features
        )
        return [
            split
            for split in splits
            if split.gain > settings.min_gain
            and min(split.rows) >= settings.min_leaf_rows
        ]

    def _finish(self, shape: PartialTree) -> Tree:
        significant_nodes = {
            split.node for split in shape.splits[1:] if self._has_evidence(split)
        }
        shape = shape.pruned(
            {
                0,
                *significant_nodes,
                *(shape.split_above(node).node for node in significant_nodes),
            }
        )
        self._turn += not significant_nodes
        sums = np.array(
            [self._root, *(side for split in shape.splits for side in split.sides)]
        ).T
        steps = self._criterion.value(sums)
        if self.booster.probability:
            steps = steps.clip(-MAX_LOG_ODDS_STEP, MAX_LOG_ODDS_STEP)
        self.trees.append(
            Tree(shape, self.booster.settings.learning_rate * steps, sums[0])
        )
        self._plant()
        return self.trees[-1]


def _sibling(node: int) -> int:
    return node + 1 if node % 2 else node - 1


def _apply_weight(weight: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    return values if weight is None else weight * values


def _quantize(values: np.ndarray, scale: float) -> np.ndarray:
    """Round off the low-order mantissa bits by adding and then subtracting a large offset."""
    offset = math.ldexp(1.5, round(math.log2(scale or 1.0)) + 52 - GRADIENT_BITS)
    rounded = values + offset
    rounded -= offset
    return rounded
