"""Gaussian multiplier bootstrap for Qini curves, sampled from aggregated moments instead of individual rows.

Each replicate assigns every row a standard normal weight ``w``. The curve depends on those weights only
through ``sum(w)`` and ``sum(w * d)`` between adjacent thresholds. These sums are jointly normal, with a
covariance determined by the rows' moments, so sampling them directly yields exactly the same
distribution at a cost independent of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from liftscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CONFIDENCE = 0.95


def critical_values(
    bin_moments: DataFrame, group_cols: Sequence[str], n_replicates: int, seed: int
) -> DataFrame:
    """Compute two- and one-sided critical values per group; null if no curve point has positive variance.

    ``bin_moments`` has at most one row per group and percentage (``enters_at``), with the count, sum and
    sum of squares of the centred outcomes of the rows first targeted at that percentage.
    """

    def bootstrap_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        moments = (
            group_pdf.sort_values("enters_at")[["n_cell", "d_sum", "d_squares"]]
            .to_numpy(float)
            .T
        )
        deviations = _bootstrap_deviations(*moments, n_replicates, seed)
        two_sided = one_sided = np.nan
        if deviations.size:
            two_sided = np.quantile(np.abs(deviations).max(axis=1), CONFIDENCE)
            one_sided = np.quantile(deviations.max(axis=1), CONFIDENCE)
        return (
            group_pdf[list(group_cols)]
            .head(1)
            .assign(critical_two=two_sided, critical_one=one_sided)
        )

    result_fields = [
        StructField(name, DoubleType()) for name in ("critical_two", "critical_one")
    ]
    return bin_moments.groupBy(*group_cols).applyInPandas(
        bootstrap_group,
        StructType([*bin_moments.select(*group_cols).schema, *result_fields]),
    )


def _bootstrap_deviations(
    counts: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
    n_replicates: int,
    seed: int,
) -> np.ndarray:
    """Return standardised deviations per replicate (rows) and curve point with positive variance (columns)."""
    z_mean, z_within = np.random.default_rng(seed).standard_normal(
        (2, n_replicates, len(counts))
    )
    within_ss = sum_squares - sums**2 / counts
    within_ss = np.where(within_ss > 1e-12 * sum_squares, within_ss, 0.0)
    weighted_sums = z_mean * sums / np.sqrt(counts) + z_within * np.sqrt(within_ss)
    total_weight = (z_mean * np.sqrt(counts)).sum(axis=1, keepdims=True)

    n = counts.sum()
    share, qini, cum_second_moment = (
        np.cumsum(values)[:-1] / n for values in (counts, sums, sum_squares)
    )
    variance = (
        (1 - share) ** 2 * cum_second_moment
        + share**2 * (sum_squares.sum() / n - cum_second_moment)
        - qini**2
    )
    deviations = (
        np.cumsum(weighted_sums, axis=1)[:, :-1]
        - share * weighted_sums.sum(axis=1, keepdims=True)
        - qini * total_weight
    )
    has_variance = variance > 1e-14 * qini**2
    return deviations[:, has_variance] / np.sqrt(n * variance[has_variance])
