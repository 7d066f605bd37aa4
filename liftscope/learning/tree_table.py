"""Export a boosted model as a table from which its predictions and feature importances can be recomputed."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from liftscope.learning.features import Feature, FeatureSpace
from liftscope.learning.level_scores import Viewed
from liftscope.learning.predictors import Predictor, Trees
from liftscope.runtime import local_table
from liftscope.settings import require

SCHEMA = """tree_no INT, node_no INT, n_rows BIGINT, node_value DOUBLE, gain DOUBLE,
            feature STRING, threshold DOUBLE, missing_left BOOLEAN, left_levels ARRAY<STRING>, others_left BOOLEAN"""


def tree_table(spark: SparkSession, space: FeatureSpace, model: Predictor) -> DataFrame:
    """Return one row per node of a single-output boosted model.

    The root is node 1, and node ``k`` has the children ``2k`` and ``2k + 1``. Tree 0 is a single leaf holding
    the base score. A row's prediction, or its log odds, is the sum of ``node_value`` over the leaves it reaches.

    Numeric values up to and including ``threshold`` go left, and ``missing_left`` routes non-finite values.
    Categorical values in ``left_levels`` go left, and ``others_left`` routes levels outside the model's
    vocabulary. The split columns and ``gain`` are null for leaves.
    """
    trees, *other_members = model.members()
    if isinstance(trees, Viewed):
        space, trees = trees.view.of(space), trees.inner
    require(
        isinstance(trees, Trees) and not other_members,
        "Only a boosted model with one output can be listed.",
    )
    return local_table(spark, _iter_nodes(space, trees), SCHEMA)


def _iter_nodes(space: FeatureSpace, trees: Trees) -> Iterator[tuple]:
    goes_right = trees.turns.astype(bool)
    nodes = trees.nodes.T.tolist()
    for tree_no, root in enumerate(trees.roots.tolist()):
        queue = deque([(root, 1)])
        while queue:
            node, node_no = queue.popleft()
            feature_idx, left, offset = nodes[node]
            split = [None] * 6
            if left != node:
                feature = space.features[feature_idx]
                split = [
                    trees.gains.item(node),
                    feature.name,
                    *_split_rule(feature, goes_right[offset : offset + feature.n_bins]),
                ]
                queue += [(left, 2 * node_no), (left + 1, 2 * node_no + 1)]
            yield tree_no, node_no, trees.rows.item(node), trees.leaves.item(
                node
            ), *split


def _split_rule(feature: Feature, goes_right: np.ndarray) -> tuple:
    if feature.is_categorical:
        return (
            None,
            None,
            list(compress(feature.levels, ~goes_right[1:])),
            not goes_right[0],
        )
    bounds = [-sys.float_info.max, *feature.edges, sys.float_info.max]
    return bounds[np.count_nonzero(~goes_right[1:])], not goes_right[0], None, None
