"""Test each base learner against a local brute-force reference implementation."""

import itertools
import json

import numpy as np
import pandas as pd
import pytest
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.forests import HonestForest, IndependentTrees, SingleTree
from liftscope.learning.predictors import Points
from liftscope.learning.splits import SplitCriterion
from liftscope.learning.training import RegressionSpec
from liftscope.learning.tree_growth import Block, BinnedDataset, PartialTree
from tests.support import to_pandas


@pytest.fixture(scope="module")
def rows(training) -> pd.DataFrame:
    return to_pandas(
        training.rows.withColumn("x", training.space.vector(training.rows))
    )


@pytest.fixture(scope="module")
def points(training, rows) -> Points:
    return Points.from_matrix(np.vstack(rows.x), training.space.binners)


def test_binning_separates_missing_values_and_ignores_constant_features(
    training, rows, points
):
    noise_bins, year_bins = (
        points.bins[training.space.names.index(name)] for name in ("noise", "year")
    )
    assert ((noise_bins == 0) == ~np.isfinite(rows.noise)).all()
    assert not year_bins.any()
    assert np.ptp(np.bincount(points.bins[0])[1:]) <= 2


def test_single_boosting_step_applies_learning_rate_and_regularization(
    training, rows, points
):
    label = (rows.price > training.space.features[0].edges[9]).to_numpy(float)
    stump = BoostedTrees(1, 1, 0.1)
    label_expr = f"IF(price > {training.space.features[0].edges[9]!r}D, 1, 0)"
    baseline, regularized, classifier = training.fit(
        [
            RegressionSpec(stump, label_expr),
            RegressionSpec(stump.tuned({"l1": 100.0, "l2": 500.0}), label_expr),
            RegressionSpec(stump, label_expr, probability=True),
        ]
    )
    mean = label.mean()
    leaf_sizes = np.where(label, label.sum(), (1 - label).sum())
    assert baseline.predict(points)[:, 0] == pytest.approx(mean + 0.1 * (label - mean))
    assert baseline.split_gains(training.space.names) == pytest.approx(
        {"price": len(label) * label.var()}
    )
    regularized_step = (leaf_sizes * (label - mean) - 100 * np.sign(label - mean)) / (
        leaf_sizes + 500
    )
    assert regularized.predict(points)[:, 0] == pytest.approx(
        mean + 0.1 * regularized_step
    )
    log_odds = np.log(mean / (1 - mean)) + 0.1 * (label - mean) / label.var()
    assert classifier.predict(points)[:, 0] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_small_and_large_stump_ensembles_match_reference(training, rows, points):
    label = (np.sin(rows.price / 20) + rows.wealth / 2).to_numpy()
    split_masks = [
        bins <= threshold for bins in points.bins[:2] for threshold in range(1, 31)
    ]
    predictions = np.full(len(label), label.mean())
    expected_by_n_trees = {}
    for n_trees in range(1, 101):
        residual = label - predictions
        steps = (
            np.where(mask, residual[mask].mean(), residual[~mask].mean())
            for mask in split_masks
        )
        expected_by_n_trees[n_trees] = predictions = predictions + 0.1 * max(
            steps, key=lambda step: step @ step
        )
    learners = [BoostedTrees(3, max_depth=1), BoostedTrees(100, max_depth=1)]
    small_model, large_model = training.fit(
        [
            RegressionSpec(learner, "sin(price / 20) + wealth / 2")
            for learner in learners
        ]
    )
    assert small_model.predict(points)[:, 0] == pytest.approx(
        expected_by_n_trees[3], abs=1e-7
    )
    assert large_model.predict(points)[:, 0] == pytest.approx(
        expected_by_n_trees[100], abs=1e-7
    )


def test_boosted_trees_respect_size_limits_and_share_spark_jobs(
    spark, training, points
):
    learner = BoostedTrees(
        trees=6,
        max_depth=4,
        max_leaves=5,
        min_leaf_rows=700,
        min_evidence=0.0,
        subsample=0.9,
    )

    def fit_and_count_jobs(job_group: str, scopes: list) -> tuple[list, int]:
        spark.sparkContext.setJobGroup(job_group, job_group)
        models = BoostedTrees.fit_all(
            training,
            [
                RegressionSpec(learner, "price * wealth", without=scope)
                for scope in scopes
            ],
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return models, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    (baseline_model,), n_baseline_jobs = fit_and_count_jobs("one", [frozenset()])
    (model, *_), n_jobs = fit_and_count_jobs(
        "all", [frozenset(), *training.fold_scopes]
    )
    assert (
        0 < n_jobs <= n_baseline_jobs + 2
        and model.to_dict() == baseline_model.to_dict()
    )
    _, *leaves = model.as_trees().paths(training.space.n_bins)
    leaf_sizes = [
        np.all([bins[points.bins[f]] for f, bins in allowed.items()], axis=0).sum()
        for *_, allowed in leaves
    ]
    assert (
        len(leaves) == 6 * 5
        and min(leaf_sizes) >= 700
        and max(depth for _, depth, _ in leaves) <= 4
    )


@pytest.mark.parametrize(
    "label",
    ["y", "IF(region IN ('west', 'north'), 1, 0)", "IF(noise BETWEEN -9 AND 1, 0, 1)"],
)
def test_single_tree_finds_optimal_split(training, points, label):
    target = to_pandas(training.rows.selectExpr(f"{label} AS target")).target.to_numpy(
        float
    )
    (stump,) = training.fit(
        [RegressionSpec(SingleTree(max_leaves=2, max_depth=1, min_leaf_rows=1), label)]
    )
    split_masks = [
        np.isin(points.bins[4], levels)
        for size in (1, 2)
        for levels in itertools.combinations(range(5), size)
    ]
    for bins in points.bins[:3]:
        split_masks += [
            (bins <= threshold) & (bins >= min_bin)
            for threshold in range(32)
            for min_bin in (0, 1)
        ]
    min_sse = min(
        target[s].var() * s.sum() + target[~s].var() * (~s).sum()
        for s in split_masks
        if 0 < s.mean() < 1
    )
    assert ((target - stump.predict(points)[:, 0]) ** 2).sum() == pytest.approx(min_sse)


def test_single_tree_respects_size_limits(training, rows, points):
    learner = SingleTree(max_leaves=7, max_depth=4, min_leaf_rows=900)
    tree, constant_tree = training.fit(
        [RegressionSpec(learner, "price + 9 * wealth"), RegressionSpec(learner, "0.1")]
    )
    leaves = (
        (rows.price + 9 * rows.wealth)
        .groupby(tree.predict(points)[:, 0])
        .agg(["mean", "size"])
    )
    assert len(leaves) == 7 and leaves["size"].min() >= 900
    assert leaves["mean"].tolist() == pytest.approx(leaves.index.tolist())
    assert not constant_tree.depths.any()


def test_honest_trees_use_disjoint_split_and_estimation_samples(training, points):
    full_coverage = np.ones((training.folds, 2), bool)
    sample_ranges = {"splitting": (0, 0.5), "filling": (0.5, 1)}
    baseline, perturbed = (
        IndependentTrees(
            [PartialTree()],
            full_coverage,
            [label, 2],
            SplitCriterion(),
            2,
            20,
            [0, 1, 2, 4],
            4,
            (0,),
            **sample_ranges,
        )
        for label in (0, 1)
    )
    encoded = to_pandas(
        training.encoded(["y", "row_id"]).selectExpr(
            "draw", "targets[0] AS y", "INT(targets[1]) AS row_id"
        )
    )
    estimation_mask = (
        Block(None, None, None, encoded.draw.to_numpy()).places(
            baseline.multipliers()[0]
        )
        >= 0.5
    )
    estimation_ids = ", ".join(map(str, encoded.row_id[estimation_mask]))
    dataset = BinnedDataset.of(
        training,
        ["y", f"IF(row_id IN ({estimation_ids}), 5 * price, y)", "1"],
        n_groves=2,
    )
    dataset.grow([baseline, perturbed])
    assert baseline.trees == perturbed.trees and baseline.trees[0].depth == 2

    leaf_ids = baseline.trees[0].route(points.bin_matrix)[estimation_mask]
    ((count, _, total),) = dataset.fill([baseline])
    assert (count.tolist(), total.tolist()) == (
        np.bincount(leaf_ids).tolist(),
        np.bincount(leaf_ids, encoded.y[estimation_mask]).tolist(),
    )


def test_data_parallel_and_tree_parallel_forests_match(training, points, monkeypatch):
    specs = [RegressionSpec(HonestForest(trees=15, max_depth=2), "y")]
    (tree_parallel,) = HonestForest.fit_all(training, specs)
    monkeypatch.setattr("liftscope.learning.tree_growth.MAX_PARTITION_ROWS", 1000)
    (data_parallel,) = HonestForest.fit_all(training, specs)
    assert tree_parallel.predict(points) == pytest.approx(data_parallel.predict(points))


def test_tuned_parameters_override_fixed_ones():
    assert BoostedTrees(trees=7, max_depth=2).tuned({"max_depth": 5}) == BoostedTrees(
        trees=7, max_depth=5
    )
    with pytest.raises(ValueError, match="num_leaves"):
        BoostedTrees().tuned({"num_leaves": 31})
