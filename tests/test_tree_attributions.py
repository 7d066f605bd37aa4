"""Check tree Shapley values from contribution lookup tables against the exact permutation definition."""

import itertools

import numpy as np
import pytest

from liftscope.learning import shapley
from tests.random_trees import N_BINS, random_points, random_trees

FEATURE_COLUMN_INDICES = [[0], [1, 4], [2], [3]]


@pytest.mark.parametrize(
    ("max_cells", "keeps_tables"), [(4096, True), (6, True), (4096, False)]
)
def test_attributions_are_exact_and_reuse_cached_tables_across_batches(
    monkeypatch, max_cells, keeps_tables
):
    trees = random_trees(20, 4)
    batch = random_points(40)
    background = random_points(3, seed=1)
    permutations = list(itertools.permutations(range(len(FEATURE_COLUMN_INDICES))))
    baselines = background.take(np.arange(len(background)).repeat(len(permutations)))
    expected = shapley._sampled_attributions(
        trees,
        FEATURE_COLUMN_INDICES,
        baselines,
        np.array(permutations * len(background)),
        batch,
    )

    monkeypatch.setattr(shapley, "MAX_TABLE_CELLS", max_cells)
    monkeypatch.setattr(
        shapley, "MAX_TABLE_BYTES", shapley.MAX_TABLE_BYTES * keeps_tables
    )
    explainer = shapley._TreeAttributions(
        trees, N_BINS, FEATURE_COLUMN_INDICES, background
    )
    explainer(background)
    if keeps_tables:
        monkeypatch.delattr(shapley, "_leaf_credits")
    assert explainer(batch) == pytest.approx(expected, abs=1e-12)
