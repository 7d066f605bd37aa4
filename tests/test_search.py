import random
import statistics
import threading

import numpy as np
import pytest
from liftscope.learning.search import SearchSettings, TrialStore, best_trial, run_search
from liftscope.learning.search_space import (
    Choice,
    Conditional,
    FloatRange,
    IntRange,
    Range,
)
from liftscope.sources.outputs import Folder

SEARCH_SPACE = {"x": FloatRange(0.0, 1.0)}
CONDITIONAL_SEARCH_SPACE = {
    "depth": Conditional("shape", {"deep": IntRange(6, 9), "flat": IntRange(1, 2)}),
    "shape": Conditional("family", {"tree": Choice(("deep", "flat", "stump"))}),
    "family": Choice(("tree", "line")),
    "penalty": Conditional(
        "family", {"line": Conditional("shrunk", {"True": FloatRange(1.0, 2.0)})}
    ),
    "shrunk": Choice((True, False)),
} | SEARCH_SPACE


class QuadraticObjective:
    """Quadratic objective with its maximum at x = 0.3. Records every requested value of x."""

    def __init__(self, fails_above: float = 1.0):
        self.fails_above = fails_above
        self.asked = []

    def __call__(self, batch):
        self.asked += [params["x"] for params, _ in batch]
        if any(params["x"] > self.fails_above for params, _ in batch):
            raise ArithmeticError("too large")
        return [
            {"score": -((params["x"] - 0.3) ** 2) - fold / 1000}
            for params, fold in batch
        ]


def test_prunes_below_median_trials_after_warmup():
    trials = run_search(QuadraticObjective(), SEARCH_SPACE, SearchSettings())
    pruned = [trial for trial in trials if trial.state == "pruned"]
    assert [trial.number for trial in trials] == list(range(30)) and pruned[
        0
    ].number >= 6
    for trial in pruned:
        previous_scores = [
            other.mean()
            for other in trials[: trial.number]
            if other.state == "complete"
        ]
        assert (
            statistics.fmean(trial.fold_scores) < statistics.median(previous_scores)
            and trial.mean() is None
        )
    assert best_trial(trials) is min(
        trials, key=lambda trial: abs(trial.parameters["x"] - 0.3)
    )


def test_failed_trial_is_recorded_without_failing_batch():
    for trial in run_search(
        QuadraticObjective(fails_above=0.7), SEARCH_SPACE, SearchSettings(prune=False)
    ):
        assert (trial.state, trial.error) == (
            ("failed", "ArithmeticError: too large")
            if trial.parameters["x"] > 0.7
            else ("complete", None)
        )


def test_timeout_and_single_fold():
    trials = run_search(
        QuadraticObjective(),
        SEARCH_SPACE,
        SearchSettings(timeout_seconds=0, batch=4, single_fold=True),
    )
    assert [len(trial.fold_scores) for trial in trials] == [1] * 4


def test_zero_timeout_stops_default_search_early():
    trials = run_search(
        QuadraticObjective(), SEARCH_SPACE, SearchSettings(timeout_seconds=0)
    )
    assert 0 < len(trials) < 6 and best_trial(trials)
    assert (
        len(
            run_search(
                QuadraticObjective(), SEARCH_SPACE, SearchSettings(timeout_seconds=3600)
            )
        )
        == 30
    )


def test_samples_only_active_parameters_from_their_ranges():
    samples = [
        trial.parameters
        for trial in run_search(
            QuadraticObjective(), CONDITIONAL_SEARCH_SPACE, SearchSettings(trials=99)
        )
    ]
    for params in samples:
        assert ("shape" in params) == (params["family"] == "tree")
        assert ("penalty" in params) == (
            params["family"] == "line" and params["shrunk"]
        )
        assert params.get("depth") in {"deep": range(6, 10), "flat": (1, 2)}.get(
            params.get("shape"), [None]
        )
    assert len(set(map(frozenset, samples))) == 4


def test_conditional_search_resumes_sequence_regardless_of_declaration_order(
    spark, tmp_path
):
    store = TrialStore.open(Folder(spark, str(tmp_path)), "branching")
    run_search(
        QuadraticObjective(),
        CONDITIONAL_SEARCH_SPACE,
        SearchSettings(trials=7, prune=False),
        store,
    )
    reversed_settings = SearchSettings(
        trials=8, prune=False, space=dict(reversed(CONDITIONAL_SEARCH_SPACE.items()))
    )
    run_search(
        QuadraticObjective(),
        {},
        SearchSettings.from_dict(reversed_settings.to_dict()),
        store,
    )
    single_run_trials = run_search(
        QuadraticObjective(),
        CONDITIONAL_SEARCH_SPACE,
        SearchSettings(trials=15, prune=False),
    )
    assert [trial.parameters for trial in store.load()] == [
        trial.parameters for trial in single_run_trials
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"x": Conditional("size", {"big": FloatRange(0.0, 1.0)})}, "not searched"),
        (
            {"x": Conditional("family", {"forest": FloatRange(0.0, 1.0)})},
            "not a choice",
        ),
        ({"x": Conditional("depth", {"6": FloatRange(0.0, 1.0)})}, "not a choice"),
        (
            {"family": Conditional("shape", {"deep": Choice(("tree", "line"))})},
            "circle",
        ),
    ],
)
def test_unsatisfiable_conditions_are_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        SearchSettings(space=CONDITIONAL_SEARCH_SPACE | change)


def test_interrupted_search_resumes_without_repeating_trials(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    settings = SearchSettings(trials=6, batch=2, prune=False)
    first_objective = QuadraticObjective()

    def interrupt_on_third_batch(batch):
        if len(set(first_objective.asked)) == 4:
            raise KeyboardInterrupt
        return first_objective(batch)

    with pytest.raises(KeyboardInterrupt):
        run_search(
            interrupt_on_third_batch,
            SEARCH_SPACE,
            settings,
            TrialStore.open(folder, "peak"),
        )
    second_objective = QuadraticObjective()
    store = TrialStore.open(folder, "peak")
    trials = run_search(second_objective, SEARCH_SPACE, settings, store)
    assert [trial.run for trial in trials] == [1] * 4 + [2] * 6
    assert not set(first_objective.asked) & set(second_objective.asked)

    assert (
        len(
            run_search(
                QuadraticObjective(),
                SEARCH_SPACE,
                settings,
                TrialStore.open(folder, "peak", reuse=False),
            )
        )
        == 6
    )
    assert store.load() == trials


@pytest.mark.parametrize(
    "described",
    [
        {"kind": "int", "low": 5, "high": 1},
        {"kind": "int", "low": 0.5, "high": 3},
        {"kind": "float", "low": 0, "high": 1, "log": True},
        {"kind": "float", "low": 0, "high": 1, "step": 0},
        {"kind": "float", "low": 0},
        {"kind": "choice", "values": []},
        {"kind": "normal"},
    ],
)
def test_invalid_ranges_are_rejected(described):
    with pytest.raises(ValueError):
        Range.from_dict(described)


def test_range_sampling_respects_step_and_log_scale():
    rng = random.Random(0)
    assert {IntRange(2, 9, step=3).draw(rng) for _ in range(99)} == {2, 5, 8}
    assert statistics.median(
        FloatRange(1e-4, 1.0, log=True).draw(rng) for _ in range(999)
    ) == pytest.approx(0.01, rel=0.5)


def test_application_shutdown_does_not_record_trials_as_failed(
    spark, tmp_path, monkeypatch
):
    store = TrialStore.open(Folder(spark, str(tmp_path)), "outcome")

    def raise_shutdown_error(batch):
        raise RuntimeError("no further job can run")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="no further job"
    ):
        patch.setattr(threading.main_thread(), "is_alive", lambda: False)
        run_search(raise_shutdown_error, SEARCH_SPACE, SearchSettings(trials=3), store)
    resumed = run_search(
        lambda batch: [{"score": 1.0}] * len(batch),
        SEARCH_SPACE,
        SearchSettings(trials=3),
        store,
    )
    assert [(trial.number, trial.state) for trial in resumed] == [
        (number, "complete") for number in range(3)
    ]
