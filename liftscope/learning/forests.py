"""Tree learners that MLlib lacks: an honest forest, and a single tree with a maximum leaf count."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, combinations_with_replacement

import numpy as np

from liftscope.learning.chunks import LeafRouter
from liftscope.learning.predictors import Predictor, Solution
from liftscope.learning.search_space import FloatRange, IntRange
from liftscope.learning.splits import SplitCriterion, GroupDifferenceCriterion
from liftscope.learning.training import (
    BaseLearner,
    RegressionSpec,
    TrainingSet,
    target_columns,
)
from liftscope.learning.tree_growth import (
    Block,
    TreeBatch,
    LayoutFactory,
    BinnedDataset,
    PartialTree,
    as_trees,
    sums_by_node,
    non_constant_features,
)
from liftscope.runtime import register_pickle_by_value
from liftscope.settings import require

register_pickle_by_value(__name__)

MAX_DEPTH = 12
TREES_PER_BATCH = 13
GROUP_INDICATORS = ("IF(t = 0, 1, 0)", "IF(t = 0, 0, 1)")

# Columnar routing is faster than row-wise traversal when a tree has few splits relative to its depth and row count.
MAX_SPLITS_PER_LEVEL = 12
MIN_ROWS_PER_SPLIT = 200


@dataclass(frozen=True)
class HonestForest(BaseLearner):
    """A forest that uses half of each tree's ``subsample`` to choose splits and the rest to estimate leaf values.

    Each prediction solves the regression on the training rows, weighted by how often they share a leaf
    with the new row (Athey, Tibshirani and Wager 2019). With the treatment as a feature, splits target
    differences between treated and control means. Each tree level considers a random
    ``feature_share`` of the features.
    """

    kind = "honest_forest"
    supports_factors = True
    search_space = {
        "max_depth": IntRange(2, 7),
        "min_leaf_rows": IntRange(10, 200),
        "subsample": FloatRange(0.2, 0.5),
    }
    final_search_space = search_space

    trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = 20
    subsample: float = 0.45
    feature_share: float = 0.5

    def __post_init__(self) -> None:
        require(
            self.trees >= 1 and self.min_leaf_rows >= 1,
            "trees and min_leaf_rows must be positive",
        )
        require(
            1 <= self.max_depth <= MAX_DEPTH,
            f"max_depth must lie between 1 and {MAX_DEPTH}",
        )
        require(
            0 < self.subsample <= 1 and 0 < self.feature_share <= 1,
            "subsample and feature_share must lie in (0, 1]",
        )

    @classmethod
    def fit_all(
        cls, training: TrainingSet, regressions: Sequence[RegressionSpec]
    ) -> list[Predictor]:
        uses_treatment = any(regression.with_treatment for regression in regressions)
        require(
            not uses_treatment or training.groups == 2,
            "A forest compares only two groups directly.",
        )
        regressions = [
            replace(spec, factors=GROUP_INDICATORS) if spec.with_treatment else spec
            for spec in regressions
        ]
        targets = target_columns(regressions)
        forests = [
            regression.learner._groves(training, regression, targets)
            for regression in regressions
        ]
        batches = [batch for forest in forests for batch in forest]
        dataset = BinnedDataset.of(training, targets, len(batches))
        dataset.grow(batches)
        sums_by_batch = dict(zip(batches, dataset.fill(batches)))

        def build_predictor(forest: Sequence[TreeBatch]) -> Predictor:
            # Normalize each leaf's sums by its row count so that all trees have equal weight.
            sums = np.hstack([sums_by_batch[batch] for batch in forest])
            trees = [tree for batch in forest for tree in batch.trees]
            return Solution(
                [as_trees(trees, (sums[1:] / np.maximum(sums[0], 1)).T.copy(), sums[0])]
            )

        return list(map(build_predictor, forests))

    def _groves(
        self,
        training: TrainingSet,
        regression: RegressionSpec,
        targets: Mapping[str, int],
    ) -> list[TreeBatch]:
        features = non_constant_features(training)
        return [
            IndependentTrees(
                trees=[PartialTree()] * len(tree_indices),
                coverage=regression.coverage(training),
                targets=[targets[target] for target in regression.targets],
                criterion=(
                    GroupDifferenceCriterion()
                    if regression.with_treatment
                    else SplitCriterion(len(regression.factors) or 1)
                ),
                max_depth=self.max_depth,
                min_leaf_rows=self.min_leaf_rows,
                features=features,
                n_offered=max(3, math.ceil(self.feature_share * len(features))),
                seed=(training.seed, tree_indices[0]),
                splitting=(0.0, self.subsample / 2),
                filling=(self.subsample / 2, self.subsample),
            )
            for tree_indices in batched(range(self.trees), TREES_PER_BATCH)
        ]


@dataclass(frozen=True)
class SingleTree(BaseLearner):
    """A regression tree fitted on all rows and pruned by split gain to at most ``max_leaves`` leaves.

    High-cardinality categories are split on their target encodings, which take a lookup table to interpret. With
    ``named_levels_only``, the tree only distinguishes levels that its rules can list by name.
    """

    kind = "single_tree"

    max_leaves: int = 31
    max_depth: int = 6
    min_leaf_rows: int = 50
    named_levels_only: bool = False

    def __post_init__(self) -> None:
        require(
            self.max_leaves >= 2 and self.min_leaf_rows >= 1,
            "A tree needs two leaves and a row in each.",
        )
        require(
            1 <= self.max_depth <= MAX_DEPTH,
            f"max_depth must lie between 1 and {MAX_DEPTH}",
        )

    @property
    def uses_level_scores(self) -> bool:
        return not self.named_levels_only

    @classmethod
    def fit_all(
        cls, training: TrainingSet, regressions: Sequence[RegressionSpec]
    ) -> list[Predictor]:
        require(
            not any(r.with_treatment for r in regressions),
            "A single tree cannot take the treatment as a feature.",
        )
        targets = target_columns(regressions)
        features = non_constant_features(training)
        batches = [
            IndependentTrees(
                trees=[PartialTree()],
                coverage=regression.coverage(training),
                targets=[targets[target] for target in regression.targets],
                criterion=SplitCriterion(),
                max_depth=regression.learner.max_depth,
                min_leaf_rows=regression.learner.min_leaf_rows,
                features=features,
                n_offered=len(features),
                seed=(training.seed,),
            )
            for regression in regressions
        ]
        dataset = BinnedDataset.of(training, targets, len(batches))
        dataset.grow(batches)
        for batch, regression in zip(batches, regressions):
            batch.trees = [
                _prune_to_best_splits(batch.trees[0], regression.learner.max_leaves - 1)
            ]
        return [
            as_trees(
                batch.trees, (total / np.where(weight > 0, weight, 1))[:, None], n_rows
            )
            for batch, (n_rows, weight, total) in zip(batches, dataset.fill(batches))
        ]


@dataclass(eq=False)
class IndependentTrees(TreeBatch):
    """Trees that each choose splits on the ``splitting`` sample range and estimate leaves on the ``filling`` range."""

    splitting: tuple[float, float] = (0.0, math.inf)
    filling: tuple[float, float] = (0.0, math.inf)

    def histograms(
        self, block: Block, layout_factory: LayoutFactory
    ) -> Iterator[np.ndarray]:
        for i, (tree, multiplier) in enumerate(zip(self.trees, self.multipliers())):
            if tree.buds:
                layout = layout_factory(i)
                sampled_rows = block.placed_within(multiplier, *self.splitting)
                bins, leaf, row_stats = _sample(
                    block, sampled_rows, tree, layout.numbers + layout.categories
                )
                slot = tree.slots(leaf)
                active_rows = np.flatnonzero(slot >= 0) if (slot < 0).any() else None
                yield layout.histogram(
                    bins, slot[slot >= 0], len(tree.buds), row_stats, active_rows
                )

    def leaf_sums(self, block: Block) -> Iterator[np.ndarray]:
        for tree, multiplier in zip(self.trees, self.multipliers()):
            _, leaf, row_stats = _sample(
                block, block.placed_within(multiplier, *self.filling), tree
            )
            yield sums_by_node(tree, leaf, row_stats)


def _sample(
    block: Block,
    row_indices: np.ndarray,
    tree: PartialTree,
    offered: Iterable[int] = (),
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the bins, leaf assignments and split criterion statistics of the selected rows.

    Only the tree's split features and the candidate features in ``offered`` are read; all other bins are 0.
    """
    bins = np.zeros((len(block.bins), len(row_indices)), block.bins.dtype)
    for feature in {*offered, *(split.feature for split in tree.splits)}:
        block.bins[feature].take(row_indices, out=bins[feature], mode="clip")
    use_columnar = len(tree.splits) <= min(
        MAX_SPLITS_PER_LEVEL * tree.depth, len(row_indices) // MIN_ROWS_PER_SPLIT
    )
    leaf = LeafRouter(tree)(bins) if use_columnar else tree.route(bins)
    label, weight, *factors = block.targets.take(row_indices, axis=1, mode="clip")
    factors = factors or [1.0]
    products = [weight * a * b for a, b in combinations_with_replacement(factors, 2)]
    return (
        bins,
        leaf,
        [*products, *(weight * label * factor for factor in (*factors, label))],
    )


def _prune_to_best_splits(tree: PartialTree, n_splits: int) -> PartialTree:
    """Prune a tree to the first ``n_splits`` splits that best-first growth by gain would have made."""
    entries = {
        split.node: (-split.gain, i, split.node) for i, split in enumerate(tree.splits)
    }
    retained_nodes = set()
    frontier = [entries[0]] if entries else []
    while frontier and len(retained_nodes) < n_splits:
        _, i, node = heapq.heappop(frontier)
        retained_nodes.add(node)
        for child in {2 * i + 1, 2 * i + 2} & entries.keys():
            heapq.heappush(frontier, entries[child])
    return tree.pruned(retained_nodes)
