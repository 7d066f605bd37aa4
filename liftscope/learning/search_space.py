"""Hyperparameter search spaces, including conditional parameters that are active only for certain choices."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from typing import Any

from liftscope.settings import Settings, require


class Range(Settings):
    """The possible values of one parameter."""

    def draw(self, rng: random.Random) -> Any:
        raise NotImplementedError

    def given(self, sampled: Mapping[str, Any]) -> Range | None:
        """Resolve the range against the parameters sampled so far. Return None if the parameter is inactive."""
        return self

    def conditions(self) -> set[tuple[str, str]]:
        """Return the ``(parent parameter, value)`` pairs that this range is conditional on."""
        return set()

    def choices(self) -> set[str]:
        """Return the values that other ranges can be conditional on."""
        return set()


@dataclass(frozen=True)
class Choice(Range):
    """A categorical parameter sampled from a list of values."""

    kind = "choice"
    values: tuple[Any, ...]

    def __post_init__(self) -> None:
        require(self.values, "A choice needs at least one value.")

    def draw(self, rng: random.Random) -> Any:
        return rng.choice(self.values)

    def choices(self) -> set[str]:
        return set(map(str, self.values))


@dataclass(frozen=True)
class FloatRange(Range):
    """A float between two bounds, sampled uniformly, log-uniformly or from an evenly spaced grid."""

    kind = "float"
    low: float
    high: float
    log: bool = False
    step: float | None = None

    def __post_init__(self) -> None:
        require(
            self.low <= self.high,
            f"low ({self.low}) must not exceed high ({self.high})",
        )
        require(not self.log or self.low > 0, "A logarithmic range must be positive.")
        require(
            self.step is None or (self.step > 0 and not self.log),
            "A step must be positive, and not logarithmic.",
        )

    def draw(self, rng: random.Random) -> float:
        if self.step:
            return self.low + self.step * rng.randint(
                0, math.floor((self.high - self.low) / self.step + 1e-9)
            )
        if self.log:
            return self.low * (self.high / self.low) ** rng.random()
        return rng.uniform(self.low, self.high)


@dataclass(frozen=True)
class IntRange(FloatRange):
    """An integer between two inclusive bounds."""

    kind = "int"
    low: int
    high: int
    step: int | None = None

    def draw(self, rng: random.Random) -> int:
        return (
            round(super().draw(rng))
            if self.log or self.step
            else rng.randint(self.low, self.high)
        )


@dataclass(frozen=True)
class Conditional(Range):
    """Selects a range by the string value of the parent choice ``on``. The parameter is inactive for other values.

    The parent and the entries of ``ranges`` may themselves be conditional, giving a tree-structured search space.
    """

    kind = "conditional"
    on: str
    ranges: Mapping[str, Range]

    def __post_init__(self) -> None:
        require(self.ranges, "A conditional range needs at least one case.")

    def given(self, sampled: Mapping[str, Any]) -> Range | None:
        selected = (
            self.ranges.get(str(sampled[self.on])) if self.on in sampled else None
        )
        return selected and selected.given(sampled)

    def conditions(self) -> set[tuple[str, str]]:
        return {(self.on, value) for value in self.ranges}.union(
            *(case.conditions() for case in self.ranges.values())
        )

    def choices(self) -> set[str]:
        return set().union(*(case.choices() for case in self.ranges.values()))


def resolve_sampling_order(space: Mapping[str, Range]) -> list[str]:
    """Return the parameter names in topological order, rejecting cycles and unsatisfiable conditions."""
    for name, param_range in space.items():
        for parent, value in sorted(param_range.conditions(), key=str):
            require(
                parent in space, f"{name} depends on {parent}, which is not searched."
            )
            require(
                value in space[parent].choices(),
                f"{name} depends on {parent} being {value!r}, which is not a choice.",
            )
    parents = {
        name: sorted({parent for parent, _ in param_range.conditions()})
        for name, param_range in space.items()
    }
    try:
        return list(TopologicalSorter(parents).static_order())
    except CycleError as error:
        raise ValueError(
            f"These parameters depend on each other in a circle: {error.args[1]}"
        ) from None


def sample_parameters(space: Mapping[str, Range], seed: str) -> dict[str, Any]:
    """Sample a value for each active parameter. Each uses its own RNG, so parameter order does not matter."""
    sampled = {}
    for name in resolve_sampling_order(space):
        if active_range := space[name].given(sampled):
            sampled[name] = active_range.draw(random.Random(f"{seed}/{name}"))
    return sampled
