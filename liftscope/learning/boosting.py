"""Gradient-boosted trees, each fitted to the exact residuals of all previous trees.

Rows are binned once and cached in small chunks along with their running scores. Each pass aggregates the
chunks' histograms for the next level of every model being fitted, so folds, roles and trials share passes.
The first two levels of a tree usually share a pass too. If the rows fit in a single block, no aggregation is
needed: the models are distributed across tasks and each is trained locally. The same applies to a table of
pre-aggregated row counts, if the features have few enough bins for one. All strategies produce identical trees.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Row, SparkSession

from liftscope.learning.booster import (
    Booster,
    BoostingState,
    HistogramRequest,
    RunningScores,
    Tree,
    label_moments,
)
from liftscope.learning.chunks import (
    PendingTrees,
    Chunk,
    HistogramAccumulator,
    iter_chunks,
    own_rows,
)
from liftscope.learning.foresight import LookaheadState
from liftscope.learning.predictors import Logistic, Predictor, Stack, Trees
from liftscope.learning.row_counts import RowCounts, count_rows
from liftscope.learning.search_space import FloatRange, IntRange
from liftscope.learning.splits import SplitCriterion, Split
from liftscope.learning.training import (
    MAX_PARTITION_ROWS,
    BaseLearner,
    RegressionSpec,
    TrainingSet,
    target_columns,
)
from liftscope.learning.tree_growth import (
    MIN_BLOCK_ROWS,
    Block,
    BinnedDataset,
    PartialTree,
    non_constant_features,
)
from liftscope.operators.array_sums import Batches, KeyedArrays, collect_keyed
from liftscope.runtime import (
    broadcast_with_code,
    get_shared_folder,
    register_pickle_by_value,
    get_task_slots,
)
from liftscope.settings import require
from liftscope.sources import storage

register_pickle_by_value(__name__)

MAX_DEPTH = 12
ROW_SAMPLINGS = ("bernoulli", "bayesian")

BLOCK_ROWS_SETTING = "spark.liftscope.maxBlockRows"

# Cache and checkpoint intervals for the running scores. In between, tasks apply the few trees completed since.
PASSES_PER_CACHE = 8
PASSES_PER_CHECKPOINT = 128

# Limits on batching models into shared passes: histogram memory per pass, and score memory and models per task.
MAX_HISTOGRAM_BYTES = 32 << 20
MAX_SCORE_BYTES = 256 << 20
MAX_TASK_MODELS = 64

# Minimum number of values (rows x features x models) that justifies launching a task on every pass.
MIN_TASK_VALUES = 3_000_000

# Joint histogram limits: cells per histogram, total bytes per task, and minimum task rows per cell.
MAX_JOINT_CELLS = 1 << 14
MAX_JOINT_BYTES = 128 << 20
ROWS_PER_JOINT_CELL = 16

# Chunks paired with their cached scores, keyed by model index.
ScoredChunks = Iterable[tuple[Chunk, dict[int, np.ndarray]]]

# Per-pass task payloads by model: (splits, values) of trees not yet in the cached scores, and (index, splits,
# requested nodes) of the current tree. These are plain tuples because a class would be pickled with its code.
PendingTreesByModel = Mapping[int, list[tuple[list[tuple], np.ndarray]]]
RequestsByModel = Mapping[int, tuple[int, list[tuple], tuple[int, ...]]]


@dataclass(frozen=True)
class BoostedTrees(BaseLearner):
    """Newton boosting on squared error starting from the mean, or on log loss from the log odds for probabilities.

    A leaf's value is ``learning_rate`` times its residual sum, shrunk by ``l1``, divided by its weight plus ``l2``.
    A split's gain must exceed ``min_gain``. A non-root split is kept only if its gain, or that of a direct child,
    reaches ``min_evidence`` times the noise variance. ``level_penalty`` corrects for the spurious gain of
    high-cardinality categorical features. Setting both to 0 gives standard gradient boosting.

    Each tree considers a random ``feature_share`` of the features. With ``bernoulli`` row sampling it trains on
    a random ``subsample`` of the rows. With ``bayesian`` it trains on all rows, weighted by standard exponential
    draws raised to the power ``temperature``.
    """

    kind = "boosted_trees"
    search_space = {
        "trees": IntRange(200, 600),
        "learning_rate": FloatRange(0.01, 0.15, log=True),
        "max_leaves": IntRange(15, 127),
        "max_depth": IntRange(3, 8),
        "min_leaf_rows": IntRange(10, 200),
        "subsample": FloatRange(0.5, 1.0),
        "feature_share": FloatRange(0.3, 0.9),
        "min_gain": FloatRange(0.0, 1.0),
        "l1": FloatRange(1e-6, 20.0, log=True),
        "l2": FloatRange(1e-6, 20.0, log=True),
    }
    final_search_space = search_space | {
        "trees": IntRange(100, 400),
        "max_leaves": IntRange(7, 63),
        "max_depth": IntRange(2, 6),
        "min_leaf_rows": IntRange(20, 500),
        "subsample": FloatRange(0.4, 0.85),
        "feature_share": FloatRange(0.25, 0.7),
        "min_gain": FloatRange(0.0, 3.0),
    }

    trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    subsample: float = 1.0
    feature_share: float = 1.0
    min_gain: float = 0.0
    max_leaves: int = 31
    l1: float = 0.0
    l2: float = 0.0
    min_evidence: float = 10.0
    level_penalty: float = SplitCriterion.level_penalty
    row_sampling: str = "bernoulli"
    temperature: float = 1.0

    def __post_init__(self) -> None:
        require(
            self.trees >= 1 and self.min_leaf_rows >= 1,
            "trees and min_leaf_rows must be positive",
        )
        require(
            1 <= self.max_depth <= MAX_DEPTH,
            f"max_depth must lie between 1 and {MAX_DEPTH}",
        )
        require(self.max_leaves >= 2, "max_leaves must be at least 2")
        penalties = (
            self.l1,
            self.l2,
            self.min_gain,
            self.min_evidence,
            self.level_penalty,
        )
        require(
            min(*penalties, self.temperature) >= 0,
            "Penalties and temperature must not be negative.",
        )
        require(
            self.row_sampling in ROW_SAMPLINGS,
            f"row_sampling must be one of {ROW_SAMPLINGS}",
        )
        fractions = (self.learning_rate, self.subsample, self.feature_share)
        require(
            all(0 < fraction <= 1 for fraction in fractions),
            "learning_rate, subsample and feature_share must lie in (0, 1]",
        )

    @classmethod
    def fit_all(
        cls, training: TrainingSet, regressions: Sequence[RegressionSpec]
    ) -> list[Predictor]:
        max_block_rows = int(
            training.rows.sparkSession.conf.get(
                BLOCK_ROWS_SETTING, str(MAX_PARTITION_ROWS)
            )
        )
        targets = target_columns(regressions)
        # Models are assigned to lanes (task groups) round-robin, so sorting by cost balances the load.
        sorted_specs = sorted(
            regressions,
            key=lambda spec: -spec.learner.trees * spec.coverage(training).sum(),
        )
        boosters = [
            spec.learner._booster(training, spec, targets) for spec in sorted_specs
        ]
        uses_all_rows = not any(booster.samples_rows for booster in boosters)
        if training.n_rows <= max_block_rows:
            fitted = _boost_in_tasks(
                BinnedDataset.dealt(training, targets, len(boosters), 1), boosters
            )
        elif uses_all_rows and (
            counts := count_rows(training, regressions, max_block_rows)
        ):
            fitted = _boost_on_counts(training.rows.sparkSession, counts, boosters)
        else:
            fitted = _boost_distributed(training, targets, boosters, max_block_rows)
        models = dict(zip(sorted_specs, fitted))
        return [
            _build_predictor(models[regression], regression, training)
            for regression in regressions
        ]

    def _booster(
        self, training: TrainingSet, spec: RegressionSpec, targets: Mapping[str, int]
    ) -> Booster:
        return Booster(
            settings=SimpleNamespace(**vars(self)),
            probability=spec.probability,
            coverage=spec.coverage(training),
            targets=[targets[target] for target in spec.targets],
            features=non_constant_features(training),
            treatment=[len(training.space.names)] * spec.with_treatment,
            n_bins=[*training.space.n_bins, training.groups],
            is_categorical=[
                *(feature.is_categorical for feature in training.space.features),
                True,
            ],
            seed=training.seed,
        )


def _boost_in_tasks(dataset: BinnedDataset, boosters: Sequence[Booster]) -> list[Trees]:
    n_lanes = dataset.lanes

    def fit_partition(batches: Batches) -> KeyedArrays:
        records = [row for batch in batches for row in batch.to_pylist()]
        if records:
            block = Block.joined(row.pop("piece") for row in records)
            for model_id in range(records[0]["lane"], len(boosters), n_lanes):
                yield model_id, vars(
                    _boost_locally(
                        boosters[model_id], boosters[model_id].own_rows(block)
                    )
                )

    fitted = {
        model_id: Trees(**arrays)
        for model_id, arrays in collect_keyed(dataset.rows, fit_partition)
    }
    return [
        fitted.get(model_id) or BoostingState(booster).model()
        for model_id, booster in enumerate(boosters)
    ]


def _boost_on_counts(
    spark: SparkSession, counts: RowCounts, boosters: Sequence[Booster]
) -> list[Trees]:
    def fit_model(model_id: int) -> dict[str, np.ndarray]:
        booster = boosters[model_id]
        block = counts.block().seen_by(booster.coverage, [*booster.targets, -1])
        return vars(
            _boost_locally(
                booster, block._replace(targets=block.targets[:-1]), block.targets[-1]
            )
        )

    model_ids_rdd = spark.sparkContext.parallelize(range(len(boosters)), len(boosters))
    return [Trees(**arrays) for arrays in model_ids_rdd.map(fit_model).collect()]


def _boost_locally(
    booster: Booster, own: Block, copies: np.ndarray | None = None
) -> Trees:
    """Fit all trees of a model on a single in-memory block."""
    booster = booster.started(label_moments(own, copies))
    scores = RunningScores(booster, own, copies)
    state = BoostingState(booster)
    while state.question:
        if tree := state.answer(scores.histograms(state.question)):
            scores.add(tree)
    return state.model()


def _boost_distributed(
    training: TrainingSet,
    targets: Iterable[str],
    boosters: Sequence[Booster],
    max_block_rows: int,
) -> list[Trees]:
    """Fit models on partitioned rows, with equal block counts per task and no more tasks per pass than task slots."""
    spark = training.rows.sparkSession
    n_values = training.n_rows * sum(
        booster.coverage.mean() * len(booster.features) for booster in boosters
    )
    n_tasks = max(
        2,
        min(
            get_task_slots(spark),
            math.ceil(n_values / MIN_TASK_VALUES),
            training.n_rows // MIN_BLOCK_ROWS,
        ),
    )
    task_rows = math.ceil(training.n_rows / n_tasks)
    max_lanes = min(len(boosters), int(n_values / (n_tasks * MIN_TASK_VALUES)))
    dataset = BinnedDataset.dealt(
        training,
        targets,
        max_lanes,
        n_tasks * math.ceil(task_rows / max_block_rows),
        n_tasks,
    )
    task_layout = _TaskLayout(dataset.lanes, n_tasks, task_rows)
    coverage = np.any([booster.coverage for booster in boosters], axis=0)
    with_draws = any(booster.samples_rows for booster in boosters)

    def split_into_chunks(records: Iterable[Row]) -> ScoredChunks:
        for _, block_records in groupby(records, lambda row: row.block):
            for chunk in iter_chunks(
                Block.joined(row.piece for row in block_records), coverage, with_draws
            ):
                yield chunk, {}

    def compute_moments(partition_id: int, chunks: ScoredChunks) -> KeyedArrays:
        moments = {
            model_id: np.zeros(4)
            for model_id in task_layout.share(partition_id, range(len(boosters)))
        }
        for chunk, _ in chunks:
            for model_id, total in moments.items():
                total += label_moments(own_rows(chunk, boosters[model_id]))
        return moments.items()

    chunks_rdd = dataset.rows.rdd.mapPartitions(split_into_chunks).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        moments = task_layout.totals(
            chunks_rdd.mapPartitionsWithIndex(compute_moments), [32] * len(boosters)
        )
        states = [
            LookaheadState(booster.started(moments[model_id]))
            for model_id, booster in enumerate(boosters)
        ]
        max_pass_models = MAX_HISTOGRAM_BYTES // max(
            booster.histogram_bytes for booster in boosters
        )
        max_lane_models = min(MAX_TASK_MODELS, MAX_SCORE_BYTES // (8 * task_rows))
        batch_size = max(1, min(max_pass_models, task_layout.lanes * max_lane_models))
        for start in range(0, len(states), batch_size):
            _ModelBatch(
                spark,
                chunks_rdd,
                task_layout,
                dict(enumerate(states[start : start + batch_size], start)),
            ).grow()
    finally:
        chunks_rdd.unpersist()
    return [state.model() for state in states]


@dataclass(frozen=True)
class _TaskLayout:
    """Assigns models to ``lanes``: task groups that each hold all rows in ``tasks`` partitions of about ``task_rows``."""

    lanes: int
    tasks: int
    task_rows: int

    def share(self, partition_id: int, model_ids: Iterable[int]) -> list[int]:
        return [
            model_id
            for model_id in model_ids
            if model_id % self.lanes == partition_id // self.tasks
        ]

    def joint_cells(self, n_histograms: int) -> int:
        """Return the cell limit per joint histogram. A cell takes 24 bytes and covers at least two feature histograms."""
        cell_budget = self.lanes * MAX_JOINT_BYTES // (12 * n_histograms)
        return min(MAX_JOINT_CELLS, cell_budget, self.task_rows // ROWS_PER_JOINT_CELL)

    def totals(self, parts: RDD, n_bytes: Sequence[int]) -> dict[int, np.ndarray]:
        """Sum the tasks' arrays by model, reducing by key first if they are too large to collect directly."""
        if self.tasks * sum(n_bytes) > MAX_HISTOGRAM_BYTES:
            parts = parts.reduceByKey(
                operator.add, min(len(n_bytes), self.lanes * self.tasks)
            )
        totals = {}
        for model_id, partial_sum in parts.collect():
            totals[model_id] = totals.get(model_id, 0) + partial_sum
        return totals


@dataclass(frozen=True)
class _ChunkProcessor:
    """Executor-side chunk processing for a model batch. It is the same for every pass, so it is broadcast once."""

    crew: _TaskLayout
    boosters: Mapping[int, Booster]

    def summarise(
        self,
        partition_id: int,
        chunks: ScoredChunks,
        pending_trees: PendingTreesByModel,
        requests: RequestsByModel,
        max_cells: int,
    ) -> KeyedArrays:
        pending_by_model = self._backlogs(partition_id, pending_trees)
        accumulators = {}
        for model_id in pending_by_model:
            booster, (tree_no, splits, nodes) = (
                self.boosters[model_id],
                requests[model_id],
            )
            request = HistogramRequest(
                tree_no, booster.layout(tree_no), _deserialize_splits(splits), nodes
            )
            accumulators[model_id] = HistogramAccumulator(booster, request, max_cells)
        for chunk, scores in chunks:
            for model_id, pending in pending_by_model.items():
                accumulators[model_id].add(
                    *pending.caught_up(chunk, scores.get(model_id))
                )
        return (
            (model_id, accumulator.histograms())
            for model_id, accumulator in accumulators.items()
        )

    def advance(
        self,
        partition_id: int,
        chunks: ScoredChunks,
        pending_trees: PendingTreesByModel,
    ) -> ScoredChunks:
        pending_by_model = self._backlogs(partition_id, pending_trees)
        for chunk, scores in chunks:
            yield chunk, {
                model_id: pending.scores(chunk, scores.get(model_id))
                for model_id, pending in pending_by_model.items()
            }

    def _backlogs(
        self, partition_id: int, pending_trees: PendingTreesByModel
    ) -> dict[int, PendingTrees]:
        def deserialize_trees(model_id: int) -> list[Tree]:
            return [
                Tree(_deserialize_splits(splits), values, None)
                for splits, values in pending_trees[model_id]
            ]

        return {
            model_id: PendingTrees(self.boosters[model_id], deserialize_trees(model_id))
            for model_id in self.crew.share(partition_id, pending_trees)
        }


class _ModelBatch:
    """A batch of models trained in shared passes. ``rows`` is the RDD of chunks with those models' scores.

    The RDD is cached on the executors. If an executor is lost, only its chunks are recomputed, starting from
    the latest checkpoint. Older checkpoints are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        rows: RDD,
        crew: _TaskLayout,
        growths: Mapping[int, LookaheadState],
    ):
        self.spark = spark
        self.rows = rows
        self.crew = crew
        self.growths = dict(growths)
        self.steps = broadcast_with_code(
            spark,
            _ChunkProcessor(
                crew, {model_id: state.booster for model_id, state in growths.items()}
            ),
        )
        self.unstored: PendingTreesByModel = {model_id: [] for model_id in growths}
        self.cached: list[RDD] = []
        self.checkpointed: list[RDD] = []

    def grow(self) -> None:
        n_passes = 0
        try:
            while self.growths:
                if n_passes and not (
                    n_passes % PASSES_PER_CACHE and n_passes % PASSES_PER_CHECKPOINT
                ):
                    self._store_scores(checkpoint=n_passes % PASSES_PER_CHECKPOINT == 0)
                self._deepen()
                self._release(kept=1)
                n_passes += 1
        finally:
            self._release(kept=0)
            self.steps.destroy()

    def _deepen(self) -> None:
        task_layout = self.crew
        processor_bc = self.steps
        pending_trees = self.unstored
        requests = {model_id: state.request for model_id, state in self.growths.items()}
        payloads = {
            model_id: (request.tree_no, _serialize_splits(request.shape), request.nodes)
            for model_id, request in requests.items()
        }
        max_cells = task_layout.joint_cells(
            sum(len(request.layout.widths) for request in requests.values())
        )
        histograms_rdd = self.rows.mapPartitionsWithIndex(
            lambda partition_id, chunks: processor_bc.value.summarise(
                partition_id, chunks, pending_trees, payloads, max_cells
            )
        )
        n_bytes = [
            24 * len(request.nodes) * request.layout.size
            for request in requests.values()
        ]
        for model_id, sums in task_layout.totals(histograms_rdd, n_bytes).items():
            if tree := self.growths[model_id].receive(sums):
                pending_trees[model_id].append(
                    (_serialize_splits(tree.shape), tree.values)
                )
        self.growths = {
            model_id: state
            for model_id, state in self.growths.items()
            if state.question
        }
        self.unstored = {model_id: pending_trees[model_id] for model_id in self.growths}

    def _store_scores(self, checkpoint: bool) -> None:
        """Persist and optionally checkpoint the updated scores. They are materialized lazily by the next pass."""
        processor_bc = self.steps
        pending_trees = self.unstored
        updated_rdd = self.rows.mapPartitionsWithIndex(
            lambda partition_id, chunks: processor_bc.value.advance(
                partition_id, chunks, pending_trees
            )
        )
        self.rows = updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.cached.append(self.rows)
        if checkpoint:
            get_shared_folder(self.spark)
            self.rows.checkpoint()
            self.checkpointed.append(self.rows)
        self.unstored = {model_id: [] for model_id in self.growths}

    def _release(self, kept: int) -> None:
        """Unpersist this batch's cached RDDs and delete its checkpoints, except for the latest ``kept`` of each."""
        while len(self.cached) > kept:
            self.cached.pop(0).unpersist()
        while len(self.checkpointed) > kept:
            if checkpoint_path := self.checkpointed.pop(0).getCheckpointFile():
                storage.delete_folder(self.spark, checkpoint_path)


def _serialize_splits(shape: PartialTree) -> list[tuple]:
    return list(map(tuple, shape.splits))


def _deserialize_splits(splits: Iterable[tuple]) -> PartialTree:
    return PartialTree(tuple(map(Split._make, splits)))


def _build_predictor(
    trees: Trees, regression: RegressionSpec, training: TrainingSet
) -> Predictor:
    """Build the final predictor, replacing the treatment feature, if used, with one output per group."""
    treatment_idx = len(training.space.names)
    groups = range(training.groups)
    outputs = (
        [trees.given(treatment_idx, group) for group in groups]
        if regression.with_treatment
        else [trees]
    )
    return Logistic(outputs) if regression.probability else Stack(outputs)
