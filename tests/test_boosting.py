"""Test that boosting matches exact sequential boosting regardless of how rows are partitioned into blocks."""

import subprocess
import sys
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from liftscope.learning import boosting, chunks
from liftscope.learning.booster import (
    Booster,
    BoostingState,
    RunningScores,
    label_moments,
)
from liftscope.learning.boosting import BLOCK_ROWS_SETTING, BoostedTrees
from liftscope.learning.predictors import NO_SPLIT, Points
from liftscope.learning.row_counts import RowCounts
from liftscope.learning.training import RegressionSpec
from liftscope.learning.tree_growth import Block
from liftscope.learning.tree_table import tree_table
from liftscope.runtime import get_task_slots
from liftscope.sources import storage
from tests.support import to_pandas, setting

UNREGULARIZED_TREES = BoostedTrees(min_evidence=0.0, level_penalty=0.0)
NONLINEAR_LABEL_EXPR = "sin(price / 20) * wealth + wealth / 2 + y"


@pytest.fixture(scope="module")
def examples(training) -> pd.DataFrame:
    labelled_df = training.rows.selectExpr("*", f"{NONLINEAR_LABEL_EXPR} AS curve")
    return to_pandas(labelled_df.withColumn("x", training.space.vector(labelled_df)))


@pytest.fixture(scope="module")
def points(training, examples) -> Points:
    return Points.from_matrix(np.vstack(examples.x), training.space.binners)


def compute_split_gains(split_masks: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return the gain of each candidate split, or 0 if either child has fewer than 20 rows."""
    n_left = split_masks.sum(axis=1)
    left_sum = split_masks @ (residual - residual.mean())
    n_right = len(residual) - n_left
    return np.where(
        np.minimum(n_left, n_right) >= 20,
        left_sum**2 * len(residual) / np.maximum(n_left * n_right, 1),
        0,
    )


def fit_reference_boosting(
    split_masks: np.ndarray,
    label: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
) -> np.ndarray:
    predictions = np.full(len(label), label.mean())

    def grow_subtree(row_indices: np.ndarray, remaining_depth: int) -> None:
        residual = label[row_indices] - predictions[row_indices]
        if (
            remaining_depth
            and (
                gains := compute_split_gains(split_masks[:, row_indices], residual)
            ).max()
            > 0
        ):
            left_mask = split_masks[gains.argmax(), row_indices]
            grow_subtree(row_indices[left_mask], remaining_depth - 1)
            grow_subtree(row_indices[~left_mask], remaining_depth - 1)
        else:
            predictions[row_indices] += learning_rate * residual.mean()

    for _ in range(n_trees):
        grow_subtree(np.arange(len(label)), max_depth)
    return predictions


def fit_in_blocks(training, specs: list[RegressionSpec], n_blocks: int) -> list:
    with setting(
        training.rows.sparkSession, BLOCK_ROWS_SETTING, str(training.n_rows // n_blocks)
    ):
        return BoostedTrees.fit_all(training, specs)


@pytest.mark.parametrize(
    ("blocks", "trees", "rate"), [(1, 200, 0.03), (2, 9, 0.3), (8, 9, 0.3)]
)
def test_depth_four_trees_match_reference_boosting(
    training, examples, points, blocks, trees, rate
):
    learner = replace(UNREGULARIZED_TREES, trees=trees, learning_rate=rate)
    (model,) = fit_in_blocks(
        training.narrowed(["price", "wealth"]),
        [RegressionSpec(learner, NONLINEAR_LABEL_EXPR)],
        blocks,
    )
    split_masks = np.array(
        [bins <= threshold for bins in points.bins[:2] for threshold in range(1, 31)]
    )
    expected = fit_reference_boosting(
        split_masks, examples.curve.to_numpy(), trees, 4, rate
    )
    assert model.predict(points)[:, 0] == pytest.approx(expected, abs=1e-6)


def test_batched_multi_block_fit_matches_single_block_for_all_model_types(
    training, points, monkeypatch
):
    learner = BoostedTrees(trees=3, max_depth=3, feature_share=0.7)
    specs = [
        RegressionSpec(
            replace(learner, subsample=0.6),
            "y",
            without=frozenset({1}),
            probability=True,
        ),
        RegressionSpec(
            replace(learner, row_sampling="bayesian", trees=2), "y", with_treatment=True
        ),
        RegressionSpec(
            replace(learner, l1=1.0, l2=5.0, max_leaves=3),
            NONLINEAR_LABEL_EXPR,
            weight="price",
            groups=(1,),
        ),
    ]
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 4)
    monkeypatch.setattr(boosting, "MAX_SCORE_BYTES", 2 * 8 * 1200)
    for single_block, multi_block in zip(
        fit_in_blocks(training, specs, 1), fit_in_blocks(training, specs, 10)
    ):
        assert multi_block.predict(points) == pytest.approx(
            single_block.predict(points), abs=1e-9
        )


def test_each_tree_respects_subsample_feature_share_and_min_gain(training):
    learner = replace(
        UNREGULARIZED_TREES, trees=40, subsample=0.5, feature_share=0.5, min_gain=3.0
    )
    (model,) = training.fit([RegressionSpec(learner, NONLINEAR_LABEL_EXPR)])
    trees = model.as_trees()
    sample_sizes = trees.rows[trees.roots[1:]]
    assert (
        sample_sizes == pytest.approx([6000] * 40, abs=250)
        and len(set(sample_sizes)) > 20
    )
    assert max(map(len, trees.by_features())) == 2 and len(trees.by_features()) > 4
    assert trees.gains[trees.nodes[2] < NO_SPLIT].min() > 3


@pytest.mark.parametrize(
    ("temperature", "relative_variance"), [(0.0, 0), (1.0, 1), (2.0, 5)]
)
def test_bayesian_weights_are_powers_of_exponential_draws(
    training, examples, temperature, relative_variance
):
    no_split_learner = BoostedTrees(
        400,
        learning_rate=1.0,
        min_gain=1e9,
        row_sampling="bayesian",
        temperature=temperature,
    )
    (model,) = training.fit([RegressionSpec(no_split_learner, "price")])
    weighted_means = model.as_trees().leaves.cumsum()
    expected = relative_variance * examples.price.var() / len(examples)
    assert weighted_means.var() == pytest.approx(expected, rel=0.25, abs=1e-9)


def test_tree_table_lists_categorical_and_missing_value_splits(spark, training):
    label = "IF(region = 'south', 2, 0) + IF(noise BETWEEN -9 AND 9, 0, 1)"
    (model,) = training.fit([RegressionSpec(BoostedTrees(1, 2, 1.0), label)])
    nodes = to_pandas(tree_table(spark, training.space, model)).set_index(
        ["tree_no", "node_no"]
    )
    root, child = nodes.loc[1, 1], nodes.loc[1, 2]
    assert (root.feature, set(root.left_levels), root.others_left) == (
        "region",
        {"=north", "=west", "missing"},
        True,
    )
    assert (child.feature, child.missing_left) == (
        "noise",
        False,
    ) and child.threshold > 1e300
    assert (
        nodes.node_value[0, 1] + nodes.node_value[1].loc[4:]
    ).tolist() == pytest.approx([0, 1, 2, 3], abs=1e-6)


def test_fit_retains_only_latest_checkpoint_and_cleans_up(spark, training, monkeypatch):
    sc = spark.sparkContext
    original_deepen = boosting._ModelBatch._deepen
    checkpoint_counts = []
    checkpoint_dir = sc.getCheckpointDir()
    initial_checkpoints = set(storage.list_names(spark, checkpoint_dir))
    initial_rdd_ids = set(sc._jsc.getPersistentRDDs())

    def deepen_spy(batch) -> None:
        checkpoint_counts.append(
            len(set(storage.list_names(spark, checkpoint_dir)) - initial_checkpoints)
        )
        original_deepen(batch)

    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting._ModelBatch, "_deepen", deepen_spy)
    fit_in_blocks(
        training,
        [RegressionSpec(replace(UNREGULARIZED_TREES, trees=2), NONLINEAR_LABEL_EXPR)],
        4,
    )
    assert max(checkpoint_counts) == 1
    assert (
        set(storage.list_names(spark, checkpoint_dir)) <= initial_checkpoints
        and set(sc._jsc.getPersistentRDDs()) <= initial_rdd_ids
    )


def test_task_count_is_bounded_and_task_layout_preserves_predictions(
    spark, training, points, monkeypatch
):
    learner = BoostedTrees(trees=3, max_depth=3)
    original_totals = boosting._TaskLayout.totals
    task_counts = []
    specs = [
        RegressionSpec(
            learner, "y", without=frozenset({1}), groups=(0,), probability=True
        ),
        RegressionSpec(learner, NONLINEAR_LABEL_EXPR, weight="IF(price > 30, 1, 0)"),
        RegressionSpec(learner, "y", without=frozenset({0, 1, 2})),
    ]

    def force_shuffle_on_first_calls(layout, partials_rdd, n_bytes):
        task_counts.append(partials_rdd.getNumPartitions())
        return original_totals(
            layout,
            partials_rdd,
            [1 << 30] * len(n_bytes) if len(task_counts) < 3 else n_bytes,
        )

    monkeypatch.setattr(boosting, "MIN_TASK_VALUES", 1)
    monkeypatch.setattr(boosting._TaskLayout, "totals", force_shuffle_on_first_calls)
    for single_block, multi_block in zip(
        fit_in_blocks(training, specs, 1), fit_in_blocks(training, specs, 100)
    ):
        assert multi_block.predict(points) == pytest.approx(
            single_block.predict(points), abs=1e-9
        )
    assert max(task_counts) <= max(2, get_task_slots(spark))


def test_per_pass_closure_excludes_histogram_code(training, monkeypatch):
    original_totals = boosting._TaskLayout.totals
    closure_sizes = []

    def totals_spy(layout, partials_rdd, n_bytes):
        closure_sizes.append(len(cloudpickle.dumps(partials_rdd.func)))
        return original_totals(layout, partials_rdd, n_bytes)

    monkeypatch.setattr(boosting._TaskLayout, "totals", totals_spy)
    fit_in_blocks(
        training,
        [RegressionSpec(replace(UNREGULARIZED_TREES, trees=2), NONLINEAR_LABEL_EXPR)],
        2,
    )
    _, *per_pass_sizes = closure_sizes
    assert len(per_pass_sizes) == 8 and max(per_pass_sizes) < 8_000


def test_low_cardinality_features_fit_same_trees_from_aggregated_counts(
    training, points, monkeypatch
):
    training_subset = training.narrowed(["noise", "year", "region"])
    learner = replace(UNREGULARIZED_TREES, trees=20)
    specs = [
        RegressionSpec(
            learner, "y", without=frozenset({1}), groups=(0,), probability=True
        ),
        RegressionSpec(
            BoostedTrees(20),
            "y",
            "IF(price > 30, 1, 0)",
            frozenset({1}),
            with_treatment=True,
        ),
        RegressionSpec(learner, "y", without=frozenset({0, 1, 2})),
    ]
    monkeypatch.setattr(
        boosting._ModelBatch,
        "grow",
        lambda batch: pytest.fail("The rows are read for every level."),
    )
    subset_points = Points(points.values[2:], points.bins[2:])
    with setting(training_subset.rows.sparkSession, BLOCK_ROWS_SETTING, "10000"):
        count_based_models = BoostedTrees.fit_all(training_subset, specs)
    for single_block, count_based in zip(
        fit_in_blocks(training_subset, specs, 1), count_based_models
    ):
        assert count_based.to_dict() == single_block.to_dict()
        assert np.array_equal(
            count_based.predict(subset_points), single_block.predict(subset_points)
        )


@pytest.mark.parametrize(
    ("label", "subsample"), [("IF(row_id = 300, 40, y)", 1.0), ("y", 0.5)]
)
def test_non_binary_labels_and_subsampling_skip_count_based_fit(
    training, points, label, subsample
):
    training_subset = training.narrowed(["price"])
    specs = [RegressionSpec(BoostedTrees(2, 2, subsample=subsample), label)]
    (single_block,), (multi_block,) = (
        fit_in_blocks(training_subset, specs, n_blocks) for n_blocks in (1, 2)
    )
    assert multi_block.predict(points) == pytest.approx(
        single_block.predict(points), abs=1e-9
    )


def test_boosting_task_code_unpickles_without_liftscope():
    script = "import pickle, sys; sys.modules['liftscope'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        [RowCounts, boosting._boost_locally, boosting._ChunkProcessor]
    )
    subprocess.run(
        [sys.executable, "-c", script], input=payload, check=True, timeout=120
    )


@pytest.mark.parametrize("max_cells", [0, 700, 1 << 18])
@pytest.mark.parametrize("widest", [256, 300])
@pytest.mark.parametrize("probability", [False, True])
def test_chunked_joint_histograms_match_per_feature_histograms(
    monkeypatch, max_cells, widest, probability
):
    rng = np.random.default_rng(1)
    n = 3000
    n_bins = [32, widest, 8, 7, 2]
    bins = np.array(
        [rng.integers(bin_count, size=n) for bin_count in n_bins],
        np.min_scalar_type(widest - 1),
    )
    weight = np.where(np.arange(n) // 1000 == 1, rng.random(n), 1)
    targets = np.array(
        [rng.random(n) < 0.2 + 0.4 * (bins[0] % 31 == 0) + 0.3 * (bins[3] % 2), weight]
    )
    block = Block(bins, targets, rng.integers(3, size=n), rng.integers(1 << 62, size=n))
    settings = SimpleNamespace(
        **vars(replace(UNREGULARIZED_TREES, trees=3, subsample=0.8))
    )
    coverage = np.array([[1, 1], [0, 1], [1, 0]], bool)
    is_categorical = [False, False, False, True, True]
    booster = Booster(
        settings,
        probability,
        coverage,
        [0, 1],
        [0, 1, 2, 3],
        [4],
        n_bins,
        is_categorical,
        0,
    )
    booster = booster.started(label_moments(booster.own_rows(block)))
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 1000)

    state = BoostingState(booster)
    scores = RunningScores(booster, booster.own_rows(block))
    while state.question:
        accumulator = chunks.HistogramAccumulator(booster, state.question, max_cells)
        expected = scores.histograms(state.question)
        for chunk in chunks.iter_chunks(block, np.ones_like(coverage), with_draws=True):
            accumulator.add(
                *chunks.PendingTrees(booster, state.trees).caught_up(chunk, None)
            )
        assert np.array_equal(accumulator.histograms()[:, :, :-1], expected[:, :, :-1])
        assert accumulator.histograms()[:, :, -1] == pytest.approx(
            expected[:, :, -1], rel=1e-12
        )
        if tree := state.answer(expected):
            scores.add(tree)
