"""Random search (Bergstra and Bengio 2012) whose trials are evaluated in batches and stored as they finish."""

from __future__ import annotations

import dataclasses
import logging
import math
import statistics
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from liftscope.functions.statistics import DEFAULT_SEED
from liftscope.learning.search_space import (
    Range,
    sample_parameters,
    resolve_sampling_order,
)
from liftscope.runtime import is_stopping
from liftscope.settings import Settings, require
from liftscope.sources import storage
from liftscope.sources.outputs import Folder

logger = logging.getLogger(__name__)

# Warm-up trials are never pruned, so that pruning has a baseline to compare against.
PRUNING_WARMUP_TRIALS = 6

# Maximum batch size when a timeout is set, because the deadline is only checked between batches.
TIMED_BATCH_SIZE = 4

Parameters = Mapping[str, Any]
Measures = Mapping[str, float]

# Evaluates many (parameters, fold) pairs in shared passes. Each result holds at least a "score"; higher is better.
Objective = Callable[[Sequence[tuple[Parameters, int]]], Sequence[Measures]]


@dataclass(frozen=True)
class SearchSettings(Settings):
    """Hyperparameter search settings. ``space`` overrides the base learner's default search space.

    ``single_fold`` evaluates trials on the first fold only. After ``timeout_seconds``, no new trial starts,
    but running trials finish. Up to ``batch`` trials share each pass over the data.
    """

    trials: int = 30
    folds: int = 3
    single_fold: bool = False
    prune: bool = True
    timeout_seconds: float | None = None
    batch: int = 30
    seed: int = DEFAULT_SEED
    space: Mapping[str, Range] | None = None

    def __post_init__(self) -> None:
        require(
            self.trials >= 1 and self.batch >= 1, "trials and batch must be positive"
        )
        require(self.folds >= 2, "A search needs at least two folds.")
        require(
            self.timeout_seconds is None or self.timeout_seconds >= 0,
            "timeout_seconds must not be negative",
        )
        resolve_sampling_order(self.space or {})


@dataclass
class Trial:
    """One sampled configuration. ``state`` goes from ``running`` to ``complete``, ``pruned`` or ``failed``."""

    number: int
    run: int
    parameters: Parameters
    measures: list[Measures] = field(default_factory=list)
    state: str = "running"
    error: str | None = None

    @property
    def fold_scores(self) -> list[float]:
        return [metrics["score"] for metrics in self.measures]

    def mean(self, name: str = "score") -> float | None:
        """Return a metric's mean across folds, or None if the trial is not complete."""
        return (
            statistics.fmean(metrics[name] for metrics in self.measures)
            if self.state == "complete"
            else None
        )


@dataclass(frozen=True)
class TrialStore:
    """Append-only storage for a search's finished trials, so an interruption loses only the running trials."""

    folder: Folder

    @classmethod
    def open(cls, root_folder: Folder, name: str, reuse: bool = True) -> TrialStore:
        """Open the latest search with this name, or start a new one if none exists or ``reuse`` is False."""
        attempts = len(storage.list_names(root_folder.spark, root_folder.path_of(name)))
        return cls(
            root_folder
            / name
            / f"search-{max(1, attempts if reuse else attempts + 1):04d}"
        )

    def load(self) -> list[Trial]:
        names = [
            name
            for name in storage.list_names(self.folder.spark, self.folder.path)
            if name.startswith("trials-")
        ]
        return [
            Trial(**record)
            for name in names
            for record in self.folder.read_json(name.removesuffix(".json"))
        ]

    def add(self, trials: Sequence[Trial]) -> None:
        self.folder.update_json(
            f"trials-{trials[0].number:08d}",
            [dataclasses.asdict(trial) for trial in trials],
        )


def run_search(
    objective: Objective,
    space: Mapping[str, Range],
    settings: SearchSettings,
    store: TrialStore | None = None,
) -> list[Trial]:
    """Run up to ``settings.trials`` new trials and return them along with those already in the store.

    A trial's parameters depend only on the seed and its number, so a resumed search continues the
    sequence instead of replaying it. Trials finish in order, so each is evaluated against all earlier ones.
    """
    finished = store.load() if store else []
    run = max((trial.run for trial in finished), default=0) + 1
    trial_numbers = range(len(finished), len(finished) + settings.trials)
    pending = [
        Trial(
            n, run, sample_parameters(settings.space or space, f"{settings.seed}/{n}")
        )
        for n in trial_numbers
    ]
    n_folds = 1 if settings.single_fold else settings.folds
    deadline, batch_size = math.inf, settings.batch
    if settings.timeout_seconds is not None:
        deadline = time.monotonic() + settings.timeout_seconds
        batch_size = min(batch_size, TIMED_BATCH_SIZE)

    def get_next_folds(trial: Trial) -> range:
        """Return the folds to evaluate next, or an empty range if the trial is ready to finish."""
        remaining = range(len(trial.measures), 0 if trial.error else n_folds)
        if not settings.prune or trial.number < PRUNING_WARMUP_TRIALS:
            return remaining
        return remaining[: 0 if _should_prune(trial, finished) else 1]

    running: list[Trial] = []
    while running or pending:
        free_slots = batch_size - len(running)
        running, pending = running + pending[:free_slots], pending[free_slots:]
        _evaluate(
            objective,
            [(trial, fold) for trial in running for fold in get_next_folds(trial)],
        )
        n_finished_before = len(finished)
        while running and not get_next_folds(running[0]):
            trial = running.pop(0)
            trial.state = (
                "failed"
                if trial.error
                else "complete" if len(trial.measures) == n_folds else "pruned"
            )
            finished.append(trial)
        if store and finished[n_finished_before:]:
            store.add(finished[n_finished_before:])
        if time.monotonic() >= deadline:
            pending = []
    return finished


def best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the completed trial with the highest mean score, choosing the earliest on ties."""
    return max(
        (trial for trial in trials if trial.state == "complete"),
        key=Trial.mean,
        default=None,
    )


def _should_prune(trial: Trial, previous_trials: Sequence[Trial]) -> bool:
    """Return whether a trial's running mean is below the median of completed trials, on the same folds and overall."""
    completed_scores = [
        other.fold_scores for other in previous_trials if other.state == "complete"
    ]
    if not completed_scores or not trial.measures:
        return False
    partial_median = statistics.median(
        statistics.fmean(scores[: len(trial.measures)]) for scores in completed_scores
    )
    overall_median = statistics.median(map(statistics.fmean, completed_scores))
    return statistics.fmean(trial.fold_scores) < min(partial_median, overall_median)


def _evaluate(objective: Objective, trial_folds: Sequence[tuple[Trial, int]]) -> None:
    """Evaluate a batch and record the results. If it fails, retry each trial separately to isolate the failures.

    Errors during application shutdown are re-raised without failing any trial, so a resumed search reruns them.
    """
    trials = {trial.number: trial for trial, _ in trial_folds}
    try:
        results = objective([(trial.parameters, fold) for trial, fold in trial_folds])
    except Exception as error:
        if is_stopping():
            raise
        for number, trial in trials.items():
            if len(trials) > 1:
                _evaluate(objective, [pair for pair in trial_folds if pair[0] is trial])
            else:
                logger.warning(
                    "Trial %d with %s failed: %s", number, trial.parameters, error
                )
                trial.error = f"{type(error).__name__}: {error}"
        return
    for (trial, fold), metrics in zip(trial_folds, results):
        if not math.isfinite(metrics["score"]):
            trial.error = f"Fold {fold} gave no finite score."
        elif not trial.error:
            trial.measures.append(metrics)
