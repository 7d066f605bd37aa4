"""Generate trees with random splits and values, and random feature batches to test them on."""

import numpy as np

from liftscope.learning.predictors import Points, Trees
from liftscope.learning.splits import Split
from liftscope.learning.tree_growth import PartialTree, as_trees

N_BINS = (32, 300, 5, 9, 2)


def random_trees(
    n_trees: int, max_depth: int, outputs: int = 1, seed: int = 0
) -> Trees:
    """Generate random trees: the first is complete, the last is a single leaf, and the rest are partially grown."""
    rng, trees = np.random.default_rng(seed), []
    for split_probability in np.linspace(1, 0, n_trees) ** 0.3:
        tree = PartialTree()
        while tree.buds:
            features = {
                node: rng.integers(len(N_BINS))
                for node in tree.buds
                if rng.random() < split_probability
            }
            bin_masks = {
                node: (rng.random(N_BINS[feature]) < 0.5).tobytes()
                for node, feature in features.items()
            }
            splits = [
                Split(node, feature, bin_masks[node], 1.0, 1.0, ([2], [2]))
                for node, feature in features.items()
            ]
            tree = tree.grown(splits, 1, max_depth)
        trees.append(tree)
    n_nodes = sum(tree.n_nodes for tree in trees)
    return as_trees(trees, rng.normal(size=(n_nodes, outputs)), np.ones(n_nodes))


def random_points(n_rows: int, seed: int = 0) -> Points:
    bins = list(
        np.random.default_rng(seed).integers(N_BINS, size=(n_rows, len(N_BINS))).T
    )
    return Points(bins, bins)
