"""Compute the first two levels of a boosted tree in a single pass over the data.

The root pass scans every row anyway, so it can build two histograms, one for each side of the predicted root split.
Their sum is the root histogram, and if the prediction is correct they are also the child histograms.
Splits are still chosen from exact sums only: a misprediction just means that no pass is saved.
"""

from __future__ import annotations

from copy import copy

import numpy as np

from liftscope.learning.booster import Booster, BoostingState, HistogramRequest, Tree
from liftscope.learning.splits import EPSILON
from liftscope.learning.tree_growth import PartialTree

# Lookahead makes a pass slightly more expensive, so it is only used while the hit rate exceeds this threshold.
MIN_HIT_SHARE = 0.2

CHILDREN = (1, 2)


class LookaheadState(BoostingState):
    """Boosting state whose ``request`` for the next pass may cover two tree levels."""

    def __init__(self, booster: Booster):
        super().__init__(booster)
        self._guess = PartialTree()
        self._hits = 0
        self._seen = {}

    @property
    def request(self) -> HistogramRequest:
        return (
            self.question._replace(shape=self._guess, nodes=CHILDREN)
            if self._looks_ahead
            else self.question
        )

    def receive(self, histograms: np.ndarray) -> Tree | None:
        """Grow the tree as far as the requested histograms allow, and return it if it is complete."""
        if not self._looks_ahead:
            return self.answer(histograms)
        tree = self.answer(histograms.sum(axis=1, keepdims=True))
        if tree or not self._was_guessed(self.question.shape):
            return tree
        return self.answer(
            histograms[:, list(map(CHILDREN.index, self.question.nodes))]
        )

    @property
    def _looks_ahead(self) -> bool:
        is_reliable = self._hits > MIN_HIT_SHARE * len(self.trees)
        return (
            is_reliable and bool(self._guess.splits) and not self.question.shape.splits
        )

    def _was_guessed(self, shape: PartialTree) -> bool:
        return any(
            actual[:3] == predicted[:3]
            for actual, predicted in zip(shape.splits, self._guess.splits)
        )

    def _deepened(self, shape: PartialTree, histograms: np.ndarray) -> PartialTree:
        self._seen |= self._known
        return super()._deepened(shape, histograms)

    def _finish(self, shape: PartialTree) -> Tree:
        self._hits += self._was_guessed(shape)
        tree, self._guess, settings = (
            super()._finish(shape),
            PartialTree(),
            self.booster.settings,
        )
        # With feature subsampling, there are no histograms for the features that the last tree did not sample.
        if self.question and settings.feature_share == 1 and settings.max_depth > 1:
            # Work on a copy, because choosing a root split may advance the feature rotation.
            self._guess = BoostingState._deepened(
                copy(self), PartialTree(), self._next_root(shape, tree)
            )
        self._seen = {}
        return tree

    def _next_root(self, unpruned: PartialTree, tree: Tree) -> np.ndarray:
        """Estimate the root histogram after ``tree``, which was pruned from ``unpruned``, has updated the scores."""
        left_children = {
            split.node: 2 * i + 1 for i, split in enumerate(unpruned.splits)
        }
        retained_splits = {
            split.node: (split, 2 * i + 1) for i, split in enumerate(tree.shape.splits)
        }

        def gradient_update(node: int, pruned_node: int) -> np.ndarray:
            hessian = self._seen[node][1]
            if pruned_node not in retained_splits:
                return tree.values[pruned_node] * hessian
            split, left = retained_splits[pruned_node]
            if left_children[node] in self._seen:
                return gradient_update(left_children[node], left) + gradient_update(
                    left_children[node] + 1, left + 1
                )
            # The deepest leaves have no histograms, so assume both have the same distribution over other features.
            values = tree.values[left : left + 2]
            cells = self.question.layout.cells(split.feature)
            steps = np.full(
                len(hessian),
                np.average(
                    values, weights=[abs(side[1]) + EPSILON for side in split.sides]
                ),
            )
            steps[cells] = values[np.frombuffer(split.turns, np.uint8)]
            return steps * hessian

        root = self._seen[0].copy()
        root[2] -= gradient_update(0, 0)
        return root[:, None]
