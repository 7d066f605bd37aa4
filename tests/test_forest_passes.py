"""A forest training pass reads and aggregates only the data that its trees need."""

import math
from itertools import product

import numpy as np
import pytest

from liftscope.learning import forests, tree_growth
from liftscope.learning.forests import HonestForest
from liftscope.learning.splits import Split
from liftscope.learning.training import RegressionSpec
from liftscope.learning.tree_growth import Block, PartialTree


@pytest.mark.parametrize(
    ("low", "high"), [(0.0, 0.225), (0.225, 0.45), (0.5, 1.0), (0.0, math.inf)]
)
def test_range_sampling_is_exact_at_boundaries(low, high):
    bounds = (int(fraction * 2.0**64) for fraction in (0.225, 0.45, 0.5, 1.0))
    draws = np.array(
        [(bound + offset) % 2**64 for bound in bounds for offset in range(-3000, 3000)],
        np.uint64,
    )
    block = Block(None, None, None, draws.view(np.int64))
    positions = block.places(1)
    assert np.array_equal(
        block.placed_within(1, low, high),
        np.flatnonzero((positions >= low) & (positions < high)),
    )


@pytest.mark.parametrize("n_drawn", [0, 50, 2000])
def test_sampling_reads_only_split_and_candidate_features(n_drawn):
    rng, n = np.random.default_rng(4), 4000
    block = Block(
        rng.integers(1, 4, size=(6, n), dtype=np.uint8), rng.random((2, n)), None, None
    )
    splits = Split(0, 1, b"\0\0\1\1", 1.0, 1.0, None), Split(
        2, 4, b"\0\1\0\1", 1.0, 1.0, None
    )
    tree = PartialTree(splits, (), 2)
    row_indices = np.arange(n_drawn) * 2
    bins, leaf, _ = forests._sample(block, row_indices, tree, offered=[2])
    assert np.array_equal(leaf, tree.route(block.bins)[row_indices])
    assert (
        np.array_equal(bins[[1, 2, 4]], block.bins[[1, 2, 4]][:, row_indices])
        and not bins[[0, 3, 5]].any()
    )


def test_forests_differing_only_in_limits_share_histograms_until_they_diverge(
    training, monkeypatch
):
    grid = [
        RegressionSpec(HonestForest(4, *limits), "y")
        for limits in product((1, 2), (5, 6, 1200), (0.4, 0.5))
    ]
    original_sealed = tree_growth._sealed
    sent_trees = []
    monkeypatch.setattr(
        tree_growth,
        "_sealed",
        lambda batch: sent_trees.append(batch.trees[0]) or original_sealed(batch),
    )
    shared_models = [
        forest.to_dict() for forest in HonestForest.fit_all(training, grid)
    ]
    assert sent_trees.count(PartialTree()) == 2

    monkeypatch.setattr(tree_growth.TreeBatch, "likeness", lambda batch: batch)
    assert shared_models == [
        forest.to_dict() for forest in HonestForest.fit_all(training, grid)
    ]
    assert shared_models[1] != shared_models[7] != shared_models[11]
