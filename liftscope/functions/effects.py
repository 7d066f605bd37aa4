"""Treatment effect expressions. An effects array holds the effects of arms 1, 2, ... relative to control."""

from __future__ import annotations

from liftscope.functions.sql import double
from liftscope.functions.values import is_finite

# Propensity scores are clipped to these bounds when used as a denominator.
PROPENSITY_BOUNDS = (0.01, 0.99)


def clip_propensity(propensity: str) -> str:
    lower, upper = map(double, PROPENSITY_BOUNDS)
    return f"least(greatest({propensity}, {lower}), {upper})"


def dr_outcome(
    mu0: str, mu1: str, e: str, e_control: str | None = None, arm: int = 1
) -> str:
    """Return an arm's doubly robust pseudo-outcome, an unbiased but noisy estimate of the row's effect.

    ``mu0`` and ``mu1`` estimate ``y`` under control and under the arm. ``e`` is the arm's propensity
    score and ``e_control`` is the control propensity, which defaults to ``1 - e``.
    """
    e = clip_propensity(e)
    e_control = clip_propensity(e_control) if e_control else f"(1 - {e})"
    return f"({mu1} - {mu0} + IF(t = {arm}, (y - {mu1}) / {e}, 0D) - IF(t = 0, (y - {mu0}) / {e_control}, 0D))"


def is_finite_array(values: str, length: int | None = None) -> str:
    """Check that an array is non-empty (or has the given length) and contains only finite values."""
    size_check = f"size({values}) = {length}" if length else f"size({values}) > 0"
    return f"coalesce({size_check} AND forall({values}, _value -> {is_finite('_value')}), false)"


def best_treatment(effects: str) -> str:
    """Return the arm with the largest effect (lowest index on ties), or 0 if no effect is positive."""
    return f"CAST(array_position({effects}, array_max({effects})) AS INT) * IF(array_max({effects}) > 0, 1, 0)"


def treatment_margin(effects: str) -> str:
    """Return the absolute difference between the two largest effects. A single arm is compared with control."""
    return f"abs(array_max({effects}) - coalesce(get(sort_array({effects}, false), 1), 0D))"
