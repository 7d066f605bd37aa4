"""Mask-based leaf lookup for large batches gives exactly the same predictions as tree traversal."""

import numpy as np
import pytest

from liftscope.learning import predictors
from liftscope.learning.predictors import Trees
from tests.random_trees import random_points, random_trees


@pytest.mark.parametrize("depth", [1, 3, 4, 5, 6, 7])
def test_large_batch_predictions_match_without_traversing_shallow_trees(
    monkeypatch, depth
):
    trees = random_trees(12, depth, outputs=2)
    points = random_points(2500)
    models = [
        trees,
        trees.given(4, 1),
        Trees.joined([trees.given(4, 0), random_trees(7, 2, outputs=2, seed=1)]),
    ]
    small_batches = [
        points.take(indices) for indices in np.split(np.arange(len(points)), 5)
    ]
    traversal_predictions = [
        np.vstack([model.predict(batch) for batch in small_batches]) for model in models
    ]
    assert sum(
        part.predict(points) for part in trees.by_features().values()
    ) == pytest.approx(traversal_predictions[0])
    if depth <= 6:
        monkeypatch.delattr(predictors, "descend")
    for model, expected in zip(models, traversal_predictions):
        assert np.array_equal(model.predict(points), expected)
