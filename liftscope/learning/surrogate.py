"""Surrogate models: one interpretable tree per arm that approximates a teacher model's effects."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from liftscope.functions.sql import derive, aliased_columns, text
from liftscope.functions.values import MISSING_LABEL
from liftscope.learning.estimator import EffectModel
from liftscope.learning.features import Feature, FeatureSpace
from liftscope.learning.forests import SingleTree
from liftscope.learning.level_scores import Viewed
from liftscope.learning.predictors import Predictor, Stack, Trees
from liftscope.learning.training import ALL_ROWS, RegressionSpec, Scope, TrainingSet
from liftscope.runtime import join_summary, local_table


class Leaf(NamedTuple):
    arm: int
    leaf_no: int
    depth: int
    leaf_rule: str
    leaf_effect: float
    position: int


@dataclass(frozen=True)
class Surrogate:
    """Surrogate trees keyed by scope. The training rows store the teacher's effects in ``teacher_effects``."""

    training: TrainingSet
    trees: Mapping[Scope, Stack]

    @classmethod
    def of(
        cls,
        training: TrainingSet,
        teacher: Predictor | Mapping[Scope, Predictor],
        tree: SingleTree,
        folds: int | None,
    ) -> Surrogate:
        """Fit a surrogate to a model's in-sample effects, or to the out-of-fold effects of one model per scope."""
        return cls.fit(
            training.with_outputs("teacher_effects", teacher),
            col("teacher_effects"),
            tree,
            folds,
        )

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        teacher: Column,
        tree: SingleTree = SingleTree(),
        folds: int | None = 5,
    ) -> Surrogate:
        """Fit a surrogate to ``teacher``, any array column of effects on the training rows.

        If ``folds`` is set, additional trees are fitted on unstratified random folds for out-of-fold evaluation.
        """
        labelled = training.with_columns(teacher_effects=teacher)
        if folds:
            labelled = labelled.refolded(folds, strata=())
        scopes = [ALL_ROWS, *(labelled.fold_scopes if folds else ())]
        model_specs = [
            Stack(
                [
                    RegressionSpec(tree, f"teacher_effects[{arm - 1}]", without=scope)
                    for arm in labelled.arms
                ]
            )
            for scope in scopes
        ]
        return cls(labelled, dict(zip(scopes, labelled.fit(model_specs))))

    @property
    def model(self) -> EffectModel:
        return EffectModel(
            self.training.space, self.trees[ALL_ROWS], len(self.training.arms)
        )

    def leaves(self) -> DataFrame:
        """Return one row per leaf of the final trees, with its depth, human-readable rule and effect."""
        schema = "arm INT, leaf_no INT, depth INT, leaf_rule STRING, leaf_effect DOUBLE, position INT"
        leaves = (leaf for arm in self.training.arms for leaf in self._leaves(arm))
        return local_table(self.training.rows.sparkSession, leaves, schema)

    def level_scores(self) -> DataFrame:
        """Return the ``value`` of each ``level`` for every target encoding (``score``) that a rule can reference.

        The result is empty if no feature is target-encoded. A null level represents a missing value, and
        unlisted levels encode to 0. Leaves are fitted on out-of-fold encodings so that their effects
        generalize to new rows of the same level.
        """
        schema = "arm INT, score STRING, level STRING, value DOUBLE"
        level_expr = f"IF(level = {text(MISSING_LABEL)}, NULL, substring(level, 2))"
        score_dfs = []
        for arm, tree in zip(self.training.arms, self.trees[ALL_ROWS].parts):
            if isinstance(tree, Viewed):
                for score, feature in zip(tree.view.scores, tree.view.score_features()):
                    columns = aliased_columns(
                        arm=str(arm),
                        score=text(feature.name),
                        level=level_expr,
                        value=score.column,
                    )
                    score_dfs.append(score.table.rows.select(*columns))
        return reduce(
            lambda a, b: a.union(b),
            score_dfs,
            local_table(self.training.rows.sparkSession, [], schema),
        )

    def shapes(self) -> list[dict[str, int]]:
        """Return the depth and leaf count of each arm's final tree."""
        depths_by_arm = {
            arm: [leaf.depth for leaf in self._leaves(arm)]
            for arm in self.training.arms
        }
        return [
            {"arm": arm, "depth": max(depths), "n_leaves": len(depths)}
            for arm, depths in depths_by_arm.items()
        ]

    def with_leaf(self, rows: DataFrame, arm: int = 1) -> DataFrame:
        """Add each row's ``leaf_no``, ``leaf_rule`` and ``leaf_effect`` from the given arm's final tree."""
        tree = self.trees[ALL_ROWS].parts[arm - 1]
        inner = self._tree(arm)[0]
        indexer = dataclasses.replace(
            inner, leaves=np.arange(len(inner.leaves), dtype=float)[:, None]
        )
        if isinstance(tree, Viewed):
            indexer = Viewed(indexer, tree.view)
        indexed_df = derive(
            self.training.space.with_outputs(rows, "_position", indexer),
            _position="INT(_position[0])",
        )
        arm_leaves_df = self.leaves().filter(f"arm = {arm}")
        lookup_df = arm_leaves_df.selectExpr(
            "position AS _position", "leaf_no", "leaf_rule", "leaf_effect"
        )
        return join_summary(indexed_df, lookup_df, ["_position"], "left").drop(
            "_position"
        )

    def _tree(self, arm: int) -> tuple[Trees, FeatureSpace]:
        """Return an arm's final tree and its input feature space."""
        tree = self.trees[ALL_ROWS].parts[arm - 1]
        space = self.training.space
        return (
            (tree.inner, tree.view.of(space))
            if isinstance(tree, Viewed)
            else (tree, space)
        )

    def _leaves(self, arm: int) -> list[Leaf]:
        (tree, space), leaves = self._tree(arm), []

        def format_condition(feature_idx: int, bins: np.ndarray) -> str:
            """Format one condition. Target encodings are indexed after the original features and are never missing."""
            excluded_bins = (
                {0} if feature_idx >= len(self.training.space.features) else set()
            )
            return _describe_condition(
                space.features[feature_idx], set(np.flatnonzero(bins)) - excluded_bins
            )

        for leaf_no, (node, depth, allowed_bins) in enumerate(tree.paths(space.n_bins)):
            rule = (
                " and ".join(map(format_condition, allowed_bins, allowed_bins.values()))
                or "all rows"
            )
            leaves.append(Leaf(arm, leaf_no, depth, rule, tree.leaves.item(node), node))
        return leaves


def _describe_condition(feature: Feature, bins: set[int]) -> str:
    """Format a set of bins as a human-readable condition.

    Bin 0 means "missing" for a numeric feature and "any other level" for a categorical feature.
    """
    if feature.is_categorical:
        names = [
            lvl if lvl == MISSING_LABEL else json.dumps(lvl[1:], ensure_ascii=False)
            for lvl in feature.levels
        ]
        listed_names = (
            name
            for bin_idx, name in enumerate(names, 1)
            if (bin_idx in bins) != (0 in bins)
        )
        return f"{feature.name} {'not in' if 0 in bins else 'in'} ({', '.join(listed_names)})"
    value_bins = sorted(bins - {0})
    if not value_bins:
        return f"{feature.name} is missing"
    lower = f"{feature.edges[value_bins[0] - 2]:.12g} < " if value_bins[0] > 1 else ""
    upper = (
        f" <= {feature.edges[value_bins[-1] - 1]:.12g}"
        if value_bins[-1] <= len(feature.edges)
        else ""
    )
    interval = (
        f"{lower}{feature.name}{upper}"
        if lower or upper
        else f"{feature.name} is present"
    )
    return f"({interval} or missing)" if 0 in bins else interval
