"""Shapley attribution of each row's estimated effect to its features.

Features outside a coalition take their values from a background row. This gives exact, closed-form
Shapley values for additive models and tree ensembles (Lundberg et al. 2020). For other models, each
background row is paired with one random feature permutation (Štrumbelj and Kononenko 2014). In both
cases the attributions sum to the effect minus the mean background effect. With multiple treatment
arms, the largest effect is explained. Models that cannot be evaluated inside a task, such as Spark ML
models, are scored on hybrid rows instead (:mod:`liftscope.learning.hybrids`).
"""

from __future__ import annotations

import math
import operator
import statistics
from collections.abc import Iterator, Sequence
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftscope.functions.sql import array, derive, double, aliased_columns, text
from liftscope.functions.statistics import DEFAULT_SEED, seeded_hash
from liftscope.learning.estimator import EffectModel
from liftscope.learning.features import PredictorBinding, FeatureSpace, has_external
from liftscope.learning.hybrids import sample_feature_permutations, hybrid_attributions
from liftscope.learning.importance import rank_features
from liftscope.learning.predictors import Largest, Points, Predictor, Trees
from liftscope.operators.array_sums import to_matrix
from liftscope.operators.schema import conform, conformed_values
from liftscope.runtime import local_table, register_pickle_by_value, get_task_slots

register_pickle_by_value(__name__)

BACKGROUND_ROWS = 200

# Cell limit for an attribution table shared by several leaves, and byte limit for caching all tables in a task.
MAX_TABLE_CELLS = 4_096
MAX_TABLE_BYTES = 64 << 20

# For each feature, the positions of the predictor inputs that depend on it.
FeatureInputPositions = Sequence[Sequence[int]]

# A lookup table: per-bin cell offsets by input position, the features of those inputs, and their attributions by cell.
AttributionTable = tuple[dict[int, np.ndarray], list[int], np.ndarray]


def sample_background(
    rows: DataFrame, space: FeatureSpace, n_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``n_rows`` rows into an in-memory DataFrame of ``row_id`` and the schema-conformed features."""
    conformed_df = conform(rows, space.schema, ["row_id"])
    sample_df = conformed_df.orderBy(expr(seeded_hash("background", seed))).limit(
        n_rows
    )
    return rows.sparkSession.createDataFrame(sample_df.toArrow(), conformed_df.schema)


def shapley_values(
    model: EffectModel,
    rows: DataFrame,
    reference_df: DataFrame,
    background_rows: int = BACKGROUND_ROWS,
    seed: int = DEFAULT_SEED,
    exact: bool = False,
) -> DataFrame:
    """Add the columns ``effect``, ``base_value`` and ``attributions`` (a map from feature to Shapley value).

    The background is sampled from ``reference_df`` by ``row_id``; if it is empty, a single all-null row is
    used. With ``exact``, models with no closed form are evaluated on every feature subset.
    """
    space = model.space
    background = sample_background(
        reference_df, model.space, background_rows, seed
    ).drop("row_id")
    if background.isEmpty():
        background = local_table(rows.sparkSession, [[]], space.schema.toDDL())
    result = (
        None
        if has_external(model.predictor)
        else _explain_in_tasks(model, rows, background, seed, exact)
    )
    explained_df, base_value = result or _explain_by_hybrids(
        model, rows, background, seed, exact
    )
    return derive(
        explained_df,
        effect="_parts[0]",
        base_value=double(base_value),
        attributions=f"map_from_arrays({array(map(text, space.names))}, slice(_parts, 2, {len(space.names)}))",
    ).drop("_parts")


def explode_attributions(explained_df: DataFrame) -> DataFrame:
    """Explode the ``attributions`` map into one row per ``feature`` with its ``attribution``."""
    return explained_df.selectExpr(
        "*", "explode(attributions) AS (feature, attribution)"
    ).drop("attributions")


def attribution_importance(explained_df: DataFrame, features: list[str]) -> DataFrame:
    """Rank features by mean absolute attribution."""
    stats_df = (
        explode_attributions(explained_df)
        .groupBy("feature")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                mean_abs="avg(abs(attribution))",
                max_abs="max(abs(attribution))",
            )
        )
    )
    stats_by_feature = {row.feature: tuple(row) for row in stats_df.collect()}
    records = [
        stats_by_feature.get(feature, (feature, 0, 0.0, 0.0)) for feature in features
    ]
    return rank_features(
        explained_df.sparkSession,
        records,
        stats_df.schema.toDDL(),
        [record[2] for record in records],
    )


def _explain_by_hybrids(
    model: EffectModel, rows: DataFrame, background: DataFrame, seed: int, exact: bool
) -> tuple[DataFrame, float]:
    space = model.space
    score = partial(model.space.with_outputs, predictor=model.predictor)
    conformed_df = rows.select(
        *aliased_columns(
            _given="struct(*)", **conformed_values(rows.schema, space.schema)
        )
    )
    explained_df = hybrid_attributions(
        score, conformed_df, space.names, background.toArrow(), exact, seed
    )
    effects = score(background, "_effects").selectExpr("array_max(_effects)").collect()
    return explained_df.select("_given.*", "_parts"), statistics.fmean(
        effect for (effect,) in effects
    )


def _explain_in_tasks(
    model: EffectModel, rows: DataFrame, background: DataFrame, seed: int, exact: bool
) -> tuple[DataFrame, float] | None:
    """Return the rows with ``_parts`` added and the base value, or ``None`` if ``exact`` values have no closed form."""
    binding = PredictorBinding(
        background,
        model.space,
        model.predictor if model.arms == 1 else Largest([model.predictor]),
    )
    space = binding.space
    predictor = binding.predictor
    vectors = to_matrix(
        binding.rows.select(space.vector(binding.rows)).toArrow()[0].combine_chunks(),
        len(space.features),
    )
    background_batch = Points.from_matrix(vectors[np.lexsort(vectors.T)], space.binners)
    if predictor.is_additive:
        explainer = partial(
            _additive_attributions, predictor, binding.carriers, background_batch
        )
    elif trees := predictor.as_trees():
        explainer = _TreeAttributions(
            trees, space.n_bins, binding.carriers, background_batch
        )
    elif exact:
        return None
    else:
        permutations = sample_feature_permutations(
            len(binding.carriers), len(background_batch), seed
        )
        explainer = partial(
            _sampled_attributions,
            predictor,
            binding.carriers,
            background_batch,
            permutations,
        )
    # Each row costs thousands of leaves or model calls, so repartition even a small input to use all cores.
    if not predictor.is_additive and rows.rdd.getNumPartitions() < get_task_slots(
        rows.sparkSession
    ):
        rows = rows.repartition(get_task_slots(rows.sparkSession))
    rows = PredictorBinding(rows, model.space, model.predictor).rows
    explained_df = rows.withColumn("_parts", space.apply(space.vector(rows), explainer))
    return explained_df.drop(*binding.added), predictor.predict(background_batch).mean()


def _additive_attributions(
    predictor: Predictor,
    carriers: FeatureInputPositions,
    background: Points,
    points: Points,
) -> np.ndarray:
    """Explain an additive model, where each feature's term relative to a fixed row is independent of the others."""

    def compute_terms(rows: Points) -> tuple[np.ndarray, np.ndarray]:
        effect = predictor.predict(rows)
        reference_indices = np.zeros(len(rows), dtype=np.intp)
        perturbed = [
            predictor.predict(
                rows.with_features(positions, background, reference_indices)
            )
            for positions in carriers
        ]
        return effect, effect - np.hstack(perturbed)

    effect, terms = compute_terms(points)
    return np.hstack([effect, terms - compute_terms(background)[1].mean(axis=0)])


class _TreeAttributions:
    """Compute exact Shapley values for a tree ensemble using lookup tables.

    A leaf's attributions depend only on which of its conditions a row and a background row satisfy. Leaves that
    use the same features are therefore aggregated into one table per task, which needs only one lookup per row.
    """

    def __init__(
        self,
        trees: Trees,
        n_bins: Sequence[int],
        carriers: FeatureInputPositions,
        background: Points,
    ):
        self.trees = trees
        self.n_bins = n_bins
        self.n_features = len(carriers)
        self.background = background
        self.owners = {
            position: feature
            for feature, positions in enumerate(carriers)
            for position in positions
        }

    def __call__(self, points: Points) -> np.ndarray:
        totals = np.zeros((self.n_features, len(points)))
        for offsets, features, attributions in self._kept or self._tables():
            cells = reduce(
                np.add,
                (
                    bin_offsets.take(points.bins[pos])
                    for pos, bin_offsets in offsets.items()
                ),
            )
            for feature, attribution in zip(features, attributions):
                totals[feature] += attribution.take(cells)
        return np.hstack([self.trees.predict(points), totals.T])

    @cached_property
    def _kept(self) -> list[AttributionTable]:
        """The cached tables. Empty if they exceed ``MAX_TABLE_BYTES``, in which case every batch rebuilds them."""
        tables, n_bytes = [], 0
        for offsets, features, attributions in self._tables():
            tables.append((offsets, features, attributions))
            n_bytes += attributions.nbytes + sum(
                bin_offsets.nbytes for bin_offsets in offsets.values()
            )
            if n_bytes > MAX_TABLE_BYTES:
                return []
        return tables

    def _tables(self) -> Iterator[AttributionTable]:
        leaves_by_positions = {}
        for node, _, bin_masks in self.trees.paths(self.n_bins):
            if bin_masks:
                leaves_by_positions.setdefault(tuple(sorted(bin_masks)), {})[
                    node
                ] = bin_masks
        for positions, leaves in leaves_by_positions.items():
            yield from self._tables_of(positions, list(leaves.items()))

    def _tables_of(
        self, positions: Sequence[int], leaves: Sequence[tuple[int, dict]]
    ) -> Iterator[AttributionTable]:
        """Yield the tables for leaves that use the same inputs. Bins that no leaf distinguishes share cells."""
        representatives, classes = zip(
            *(
                _group_equivalent_bins([bin_masks[pos] for _, bin_masks in leaves])
                for pos in positions
            )
        )
        shape = list(map(len, representatives))
        if math.prod(shape) > MAX_TABLE_CELLS and (mid := len(leaves) // 2):
            yield from self._tables_of(positions, leaves[:mid])
            yield from self._tables_of(positions, leaves[mid:])
            return
        features = list(dict.fromkeys(self.owners[pos] for pos in positions))
        grid = np.ix_(*representatives)
        attributions = np.zeros((len(features), *shape))
        full_mask = (1 << len(features)) - 1
        background_bins = [self.background.bins[pos] for pos in positions]
        for node, bin_masks in leaves:
            satisfied = [
                full_mask - (~bin_masks[pos] << features.index(self.owners[pos]))
                for pos in positions
            ]
            cell_masks, background_masks = (
                reduce(np.bitwise_and, map(np.take, satisfied, bins))
                for bins in (grid, background_bins)
            )
            attributions += (
                self.trees.leaves[node, 0]
                * _leaf_credits(len(features), background_masks)
            ).take(cell_masks, axis=1)
        offsets = {
            pos: classes[axis] * math.prod(shape[axis + 1 :])
            for axis, pos in enumerate(positions)
        }
        yield offsets, features, attributions.reshape(len(features), -1)


def _group_equivalent_bins(
    conditions: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Group bins that satisfy the same conditions; return one representative per class and each bin's class."""
    patterns = np.column_stack(conditions).view(f"V{len(conditions)}").ravel()
    return np.unique(patterns, return_index=True, return_inverse=True)[1:]


def _leaf_credits(n_conditions: int, background: np.ndarray) -> np.ndarray:
    """Return each condition's Shapley value for reaching a leaf, indexed by a row's bitmask of satisfied conditions.

    For a given background row, the leaf is reached if the coalition includes every condition that only the
    explained row satisfies and none that only the background row satisfies.
    """
    masks, counts = np.unique(background, return_counts=True)
    row_bits = np.arange(1 << n_conditions)[:, None] >> np.arange(n_conditions) & 1
    bg_bits = row_bits[masks]
    n_row_only = row_bits @ (1 - bg_bits).T
    n_bg_only = (1 - row_bits) @ bg_bits.T
    n_neither = (1 - row_bits) @ (1 - bg_bits).T
    factorial = np.cumprod([1.0, *range(1, n_conditions + 1)])
    weights = (
        factorial[n_row_only] * factorial[n_bg_only] / factorial[n_row_only + n_bg_only]
    )
    weights *= (n_neither == 0) * counts / len(background)
    positive = (weights / np.maximum(n_row_only, 1)) @ (1 - bg_bits)
    negative = (weights / np.maximum(n_bg_only, 1)) @ bg_bits
    return (row_bits * positive - (1 - row_bits) * negative).T


def _sampled_attributions(
    predictor: Predictor,
    carriers: FeatureInputPositions,
    background: Points,
    orders: np.ndarray,
    points: Points,
) -> np.ndarray:
    """Estimate Shapley values by swapping in background values in permutation order and averaging the changes."""
    predictor = predictor.replaced(
        lambda member: (
            _CachedTreeScorer(trees) if (trees := member.as_trees()) else member
        )
    )
    effect = predictor.predict(points)
    totals = np.zeros((len(points), len(carriers)))
    for background_index, permutation in enumerate(orders):
        hybrid = points
        previous_effect = effect
        background_indices = np.full(len(points), background_index)
        for feature in permutation:
            hybrid = hybrid.with_features(
                carriers[feature], background, background_indices
            )
            current_effect = predictor.predict(hybrid)
            totals[:, feature] += (previous_effect - current_effect)[:, 0]
            previous_effect = current_effect
    return np.hstack([effect, totals / len(background)])


class _CachedTreeScorer(Predictor):
    """A tree ensemble that re-evaluates only the trees whose input features changed since the last call."""

    def __init__(self, trees: Trees):
        self.parts = trees.by_features()
        self.inputs, self.outputs = {}, {}

    def predict(self, points: Points) -> np.ndarray:
        for features, tree_group in self.parts.items():
            inputs = [points.bins[feature] for feature in features]
            if features not in self.inputs or any(
                map(operator.is_not, inputs, self.inputs[features])
            ):
                self.inputs[features], self.outputs[features] = (
                    inputs,
                    tree_group.predict(points),
                )
        return sum(self.outputs.values())
