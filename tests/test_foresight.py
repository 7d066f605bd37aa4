"""Speculating on a tree's root split saves data passes without changing the tree."""

from types import SimpleNamespace

import numpy as np
import pytest

from liftscope.learning import boosting, chunks, foresight
from liftscope.learning.booster import (
    Booster,
    BoostingState,
    RunningScores,
    label_moments,
)
from liftscope.learning.boosting import BLOCK_ROWS_SETTING, BoostedTrees
from liftscope.learning.training import RegressionSpec
from liftscope.learning.tree_growth import Block
from tests.support import setting

N_BINS = [32, 20, 6, 40, 2]
N_TREES = 40


@pytest.fixture(scope="module")
def block() -> Block:
    rng, n = np.random.default_rng(3), 6000
    bins = np.array([rng.integers(bin_count, size=n) for bin_count in N_BINS], np.uint8)
    probability = bins[0] / 100 + 0.3 * (bins[2] % 2) + 0.3 * bins[4] * (bins[1] > 9)
    targets = np.array([rng.random(n) < probability, np.ones(n), rng.random(n)])
    return Block(bins, targets, np.zeros(n, int), rng.integers(1 << 62, size=n))


def count_passes_saved(
    block: Block, targets: list[int], probability: bool = False, **settings: float
) -> int:
    """Train with and without lookahead, assert that the trees match, and return the number of passes saved."""
    learner = SimpleNamespace(**vars(BoostedTrees(N_TREES, **settings)))
    is_categorical = [False] * 2 + [True] * 3
    coverage = np.ones((1, 2), bool)
    booster = Booster(
        learner,
        probability,
        coverage,
        targets,
        [0, 1, 2, 3],
        [4],
        N_BINS,
        is_categorical,
        0,
    )
    booster = booster.started(label_moments(booster.own_rows(block)))
    baseline = BoostingState(booster)
    scores = RunningScores(booster, booster.own_rows(block))
    passes_saved = 0
    while baseline.question:
        passes_saved += 1
        if tree := baseline.answer(scores.histograms(baseline.question)):
            scores.add(tree)

    lookahead, (chunk,) = foresight.LookaheadState(booster), chunks.iter_chunks(
        block, booster.coverage, with_draws=True
    )
    while lookahead.question:
        passes_saved -= 1
        accumulator = chunks.HistogramAccumulator(booster, lookahead.request, 1024)
        accumulator.add(
            *chunks.PendingTrees(booster, lookahead.trees).caught_up(chunk, None)
        )
        histograms = accumulator.histograms()
        assert histograms.nbytes <= booster.histogram_bytes or learner.feature_share < 1
        lookahead.receive(histograms)
    assert lookahead.model().to_dict() == baseline.model().to_dict()
    return passes_saved


@pytest.mark.parametrize(
    ("targets", "probability"),
    [([0, 1], False), ([0, 1], True), ([0, 2], False), ([2, 1], False)],
)
@pytest.mark.parametrize("depth", [2, 4])
def test_lookahead_saves_one_pass_for_most_trees(block, targets, probability, depth):
    assert (
        count_passes_saved(block, targets, probability, max_depth=depth) > N_TREES / 2
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"subsample": 0.3},
        {"feature_share": 0.5},
        {"max_leaves": 2},
        {"max_depth": 1},
        {"min_gain": 1e9},
    ],
)
def test_mispredicted_or_unused_lookahead_adds_no_passes(block, monkeypatch, settings):
    monkeypatch.setattr(foresight, "MIN_HIT_SHARE", -1)
    assert 0 <= count_passes_saved(block, [0, 1], **settings) < N_TREES - 1


def test_distributed_training_builds_same_trees_in_fewer_jobs_than_levels(
    spark, training, monkeypatch
):
    specs = [RegressionSpec(BoostedTrees(8, max_depth=2, min_evidence=0.0), "y")]
    (single_block_model,), original_deepen, jobs = (
        BoostedTrees.fit_all(training, specs),
        boosting._ModelBatch._deepen,
        [],
    )
    monkeypatch.setattr(
        boosting._ModelBatch,
        "_deepen",
        lambda batch: jobs.append(original_deepen(batch)),
    )
    with setting(spark, BLOCK_ROWS_SETTING, str(training.n_rows // 2)):
        (distributed_model,) = BoostedTrees.fit_all(training, specs)
    assert distributed_model.to_dict() == single_block_model.to_dict()
    assert 8 <= len(jobs) <= 12
