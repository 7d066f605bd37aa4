"""Statistical functions and aggregates that are not built into Spark SQL."""

from __future__ import annotations

import math

from liftscope.functions.sql import double, text

DEFAULT_SEED = 42


def seeded_hash(salt: str, seed: int, key: str = "row_id") -> str:
    """Return a uniform 64-bit hash of the key that is deterministic across retries and row orderings.

    Distinct bigint keys never collide, and each salt produces an independent ordering.
    """
    return f"xxhash64({text(salt)}, {int(seed)}L, {key})"


def capped_count_distinct(value: str, cap: int) -> str:
    """Return the exact count of distinct non-null values, capped at ``cap``.

    Uses a theta sketch, which is exact until it reaches capacity, to avoid shuffling the values.
    """
    sketch = f"theta_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {max(6, cap.bit_length() + 1)})"
    return f"least(theta_sketch_estimate({sketch}), {cap})"


def magnitude_bucket(value: str) -> str:
    """Return an order-preserving log-scale bucket ID, with NaN last. Buckets have a relative width of 0.4%."""
    # The log of a finite double lies between -745 and 710, so the offset keeps ``bucket`` positive.
    bucket = f"floor(256 * least(ln(abs(CAST({value} AS DOUBLE))), 710)) + 200000"
    return f"""CASE WHEN isnan({value}) THEN 400000 WHEN {value} > 0 THEN {bucket}
                    WHEN {value} < 0 THEN -({bucket}) ELSE 0 END"""


def rate_difference(condition: str = "true") -> str:
    """Return treated minus control mean outcome for rows matching ``condition``, or null if a group is empty."""
    return f"(avg(IF(t = 1 AND {condition}, y, NULL)) - avg(IF(t = 0 AND {condition}, y, NULL)))"


def log_likelihood(probability: str) -> str:
    """Return the log of the observed outcome's predicted probability, clipped to avoid log(0)."""
    return f"ln(greatest({probability}, 1e-15D))"


def residual_sum_of_squares(total: str, explained: str) -> str:
    """Return the residual sum of squares, or exactly 0 if it is within floating-point tolerance."""
    return f"IF({total} - {explained} <= 1e-14D * {total}, 0D, {total} - {explained})"


def interpolate(lower: str, upper: str, fraction: str) -> str:
    """Interpolate linearly from ``lower`` to ``upper``. Exact when ``fraction`` is 0 or the bounds are equal."""
    return f"IF({fraction} = 0 OR {lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def normal_two_sided_p(z: str) -> str:
    """Return the two-sided standard normal p-value for ``z``, to nearly full double precision.

    Uses a power series near the centre and Laplace's continued fraction in the tails.
    """
    abs_z = f"abs({z})"
    twice_density = f"{double(math.sqrt(2 / math.pi))} * exp(-{abs_z} * {abs_z} / 2)"
    series = f"aggregate(sequence(80, 1), 1D, (_rest, _k) -> 1 + _rest * {abs_z} * {abs_z} / (2 * _k + 1))"
    continued_fraction = (
        f"aggregate(sequence(80, 1), {abs_z}, (_rest, _k) -> {abs_z} + _k / _rest)"
    )
    return f"IF({abs_z} < 3, 1 - {twice_density} * {abs_z} * {series}, {twice_density} / {continued_fraction})"
