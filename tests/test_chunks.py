"""Chunked passes skip processing for rows that do not contribute to the histograms."""

import tracemalloc
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest

from liftscope.learning import chunks
from liftscope.learning.booster import (
    Booster,
    BoostingState,
    RunningScores,
    label_moments,
)
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.tree_growth import Block

N_BINS = [32, 32, 40, 2]
ALL_TRUE_MASK = np.ones((4, 2), bool)


@pytest.fixture(scope="module")
def block() -> Block:
    rng, n = np.random.default_rng(2), 8000
    bins = np.array([rng.integers(bin_count, size=n) for bin_count in N_BINS], np.uint8)
    targets = np.array([bins[:3].sum(axis=0) + rng.random(n), np.ones(n)])
    return Block(bins, targets, rng.integers(4, size=n), rng.integers(1 << 62, size=n))


def grown(
    block: Block, coverage: np.ndarray, levels: int, **settings: int
) -> tuple[BoostingState, RunningScores]:
    learner = SimpleNamespace(**vars(BoostedTrees(min_evidence=0.0, **settings)))
    booster = Booster(
        learner,
        False,
        coverage,
        [0, 1],
        [0, 1, 2],
        [],
        N_BINS,
        [False, False, True, True],
        0,
    )
    booster = booster.started(label_moments(booster.own_rows(block)))
    state = BoostingState(booster)
    scores = RunningScores(booster, booster.own_rows(block))
    for _ in range(levels):
        if tree := state.answer(scores.histograms(state.question)):
            scores.add(tree)
    return state, scores


def test_only_histogram_rows_are_routed_through_pending_trees(block, monkeypatch):
    state, scores = grown(block, ALL_TRUE_MASK, levels=6)
    (chunk,), routed_counts, route = (
        chunks.iter_chunks(block, ALL_TRUE_MASK, with_draws=False),
        [],
        chunks.LeafRouter.__call__,
    )
    monkeypatch.setattr(
        chunks.LeafRouter,
        "__call__",
        lambda self, bins: routed_counts.append(bins.shape[1]) or route(self, bins),
    )
    accumulator = chunks.HistogramAccumulator(state.booster, state.question, 4096)
    accumulator.add(
        *chunks.PendingTrees(state.booster, state.trees).caught_up(chunk, None)
    )
    expected = scores.histograms(state.question)
    assert np.array_equal(accumulator.histograms()[:, :, :-1], expected[:, :, :-1])
    assert sorted(routed_counts) == [
        state.question.layout.totals(expected)[0].sum(),
        len(block.draw),
    ]


def test_single_group_model_reads_rows_without_copying(block, monkeypatch):
    booster = grown(
        block, np.outer([True, False, True, True], [False, True]), levels=0
    )[0].booster
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 800)
    parts = [
        (chunk[0], chunks.own_rows(chunk, booster))
        for chunk in chunks.iter_chunks(block, ALL_TRUE_MASK, True)
    ]
    assert sorted(np.concatenate([selected.draw for _, selected in parts])) == sorted(
        booster.own_rows(block).draw
    )
    assert all(
        np.shares_memory(bins, selected.bins)
        for bins, selected in parts
        if selected.bins.size
    )


@pytest.mark.parametrize("depth", [1, 4, 9])
def test_columnar_routing_matches_tree_traversal(block, depth):
    (tree,) = grown(
        block, ALL_TRUE_MASK, depth, max_depth=depth, max_leaves=512, min_leaf_rows=2
    )[0].trees
    assert tree.shape.n_nodes > 2**depth
    assert np.array_equal(
        chunks.LeafRouter(tree.shape)(block.bins), tree.shape.route(block.bins)
    )


def test_split_predicate_handles_every_split_of_ten_bins():
    bins = np.arange(10, dtype=np.uint8)
    for split_mask in map(bytes, product((0, 1), repeat=10)):
        assert chunks._build_split_predicate(split_mask)(bins).tobytes() == split_mask


def test_high_cardinality_split_does_not_allocate_per_row_indices():
    rng = np.random.default_rng(4)
    split_mask = rng.random(246) < 0.5
    bins = rng.integers(246, size=100_000, dtype=np.uint8)
    goes_right = chunks._build_split_predicate(split_mask.tobytes())
    tracemalloc.start()
    try:
        right_mask, (_, peak_bytes) = goes_right(bins), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(right_mask, split_mask[bins])
    assert peak_bytes < 3 * bins.nbytes


@pytest.mark.parametrize("max_cells", [1, 256, 1 << 14, 1 << 20])
@pytest.mark.parametrize(
    "n_bins", [[256, 2, 128, 2], [300, 32, 4, 2], [1, 256, 256, 2]]
)
def test_joint_histograms_are_exact_at_integer_dtype_limits(block, n_bins, max_cells):
    rng, n = np.random.default_rng(5), len(block.draw)
    bins = np.array(
        [rng.integers(bin_count, size=n) for bin_count in n_bins],
        np.min_scalar_type(max(n_bins) - 1),
    )
    block = block._replace(
        bins=bins,
        targets=np.array([bins[:3].sum(axis=0) % 7 + rng.random(n), np.ones(n)]),
    )
    learner = SimpleNamespace(
        **vars(BoostedTrees(2, min_evidence=0.0, level_penalty=0.0))
    )
    booster = Booster(
        learner, False, ALL_TRUE_MASK, [0, 1], [0, 1, 2], [], n_bins, [True] * 4, 0
    )
    booster = booster.started(label_moments(block))
    state = BoostingState(booster)
    scores = RunningScores(booster, block)
    (chunk,) = chunks.iter_chunks(block, ALL_TRUE_MASK, with_draws=False)
    while state.question:
        accumulator = chunks.HistogramAccumulator(booster, state.question, max_cells)
        expected = scores.histograms(state.question)
        accumulator.add(
            *chunks.PendingTrees(booster, state.trees).caught_up(chunk, None)
        )
        assert np.array_equal(accumulator.histograms()[:, :, :-1], expected[:, :, :-1])
        if tree := state.answer(expected):
            scores.add(tree)
