"""Reproducible exact-size random samples, cross-validation folds and holdout splits.

Rows are ordered pseudo-randomly by a hash of ``row_id``. A sample of ``k`` rows consists of the
rows up to the ``k``-th smallest hash, so only that threshold has to be computed. The table itself is
filtered or flagged in place and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from liftscope.functions.sql import count_below, derive, aliased_columns, quoted
from liftscope.functions.statistics import DEFAULT_SEED, seeded_hash
from liftscope.operators.ordering import expand_ranges
from liftscope.operators.quantiles import order_statistics
from liftscope.runtime import join_summary, run_concurrently, hold, local_table

LABEL_STRATA = ("t", "y")
MIN_LEARNER_SAMPLE = 1000


@dataclass(frozen=True)
class SampleSpec:
    """Specification for sampling ``quota`` rows from each ``group``.

    ``quota`` is a SQL expression over the group size ``n`` and the group columns; at most ``n`` rows are sampled.
    """

    quota: str
    group: Sequence[str] = ()


def by_fraction(fraction: float) -> SampleSpec:
    """Return a spec that samples a fraction of all rows, rounded to the nearest row."""
    if not 0 < fraction <= 1:
        raise ValueError(f"A sample fraction must lie in (0, 1], not {fraction}")
    ratio = Fraction(str(fraction)).limit_denominator(10**6)
    return SampleSpec(
        f"(2 * n * {ratio.numerator} + {ratio.denominator}) DIV {2 * ratio.denominator}"
    )


def by_cap(max_rows: int) -> SampleSpec:
    """Return a spec that samples a fixed number of rows."""
    return SampleSpec(f"{int(max_rows)}L")


def stratified_cap(
    max_rows: int, n_rows: int, strata: Sequence[str] = ("t",)
) -> SampleSpec:
    """Return a spec that samples about ``max_rows`` of ``n_rows`` rows proportionally, at least one per stratum."""
    return SampleSpec(
        f"greatest(1, CAST(n AS DECIMAL(19)) * {int(max_rows)}L DIV {max(n_rows, 1)}L)",
        strata,
    )


def learner_sample(fraction: float, min_group_size: int | None = None) -> SampleSpec:
    """Return the spec for a learner's tuning sample.

    Samples ``fraction`` of all rows or, given ``min_group_size``, that fraction of it from each treatment group.
    """
    if min_group_size is None:
        return SampleSpec(f"greatest({MIN_LEARNER_SAMPLE}, floor(n * {fraction!r}D))")
    return SampleSpec(
        f"{max(MIN_LEARNER_SAMPLE, math.floor(min_group_size * fraction))}L", ("t",)
    )


def with_row_keys(rows: DataFrame) -> DataFrame:
    """Add a deterministic surrogate key ``row_id`` hashed from row content; duplicate rows get distinct keys."""
    columns = [quoted(name) for name in rows.columns]
    counts_df = rows.groupBy(*columns).agg(*aliased_columns(_copies="count(*)"))
    key_expr = f"xxhash64(to_json(struct({', '.join(columns)})), _copy)"
    return expand_ranges(counts_df, "1L", "_copies", "_copy").select(
        *aliased_columns(row_id=key_expr), *columns
    )


def group_sizes(rows: DataFrame, strata: Sequence[str]) -> dict[tuple, int]:
    """Collect the row count per stratum. Strata are label combinations, so their cardinality is low."""
    sizes_df = hold(rows.groupBy(*strata).count())
    if not sizes_df.isLocal():
        raise ValueError(
            f"Too many distinct values of {list(strata)} to serve as strata."
        )
    return {tuple(row[:-1]): row[-1] for row in sizes_df.collect()}


def draw_samples(
    rows: DataFrame,
    specs: Mapping[str, SampleSpec],
    seed: int = DEFAULT_SEED,
    at_most: int | None = None,
) -> DataFrame:
    """For each independent sample, add the flag ``<name>``, its size ``<name>_quota`` and group size ``<name>_rows``."""
    threshold_jobs = [
        partial(
            _thresholds,
            rows,
            spec.group,
            seeded_hash(name, seed),
            f"array(least({spec.quota}, n), n)",
            at_most,
        )
        for name, spec in specs.items()
    ]
    flagged_df = rows
    for (name, spec), thresholds_df in zip(
        specs.items(), run_concurrently(rows.sparkSession, threshold_jobs)
    ):
        summary_exprs = {
            f"{name}_rows": "n",
            f"{name}_quota": f"least({spec.quota}, n)",
            "_limit": "picked[0]",
        }
        joined_df = join_summary(
            flagged_df,
            thresholds_df.select(*spec.group, *aliased_columns(**summary_exprs)),
            spec.group,
        )
        flagged_df = derive(
            joined_df, **{name: f"coalesce({seeded_hash(name, seed)} <= _limit, false)"}
        ).drop("_limit")
    return flagged_df


def take_sample(
    rows: DataFrame,
    draw: SampleSpec,
    seed: int = DEFAULT_SEED,
    at_most: int | None = None,
) -> DataFrame:
    """Return the rows selected by the sample spec ``draw``."""
    flagged_df = draw_samples(rows, {"_sample": draw}, seed, at_most)
    return flagged_df.filter("_sample").drop("_sample", "_sample_rows", "_sample_quota")


def assign_balanced_folds(
    rows: DataFrame,
    n_folds: int,
    strata: Sequence[str] = LABEL_STRATA,
    seed: int = DEFAULT_SEED,
    at_most: int | None = None,
) -> DataFrame:
    """Add a random ``fold`` from 0 to ``n_folds - 1``; within each stratum, fold sizes differ by at most one."""
    hash_expr = seeded_hash("fold", seed)
    ranks = (
        f"transform(sequence(1, {n_folds}), j -> (j * n + {n_folds - 1}) DIV {n_folds})"
    )
    thresholds_df = _thresholds(rows, strata, hash_expr, ranks, at_most).selectExpr(
        *strata, "picked AS _limits"
    )
    return derive(
        join_summary(rows, thresholds_df, strata),
        fold=count_below("_limits", hash_expr, n_folds),
    ).drop("_limits")


def assign_folds(
    rows: DataFrame,
    max_folds: int = 5,
    strata: Sequence[str] = LABEL_STRATA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``stratum_rows``, ``n_folds`` and ``fold``, capping the fold count at the smallest stratum's size.

    Stratification is skipped if any stratum has a single row. Inputs with fewer than two rows cannot be
    split and yield an empty DataFrame.
    """
    sizes_df = hold(
        rows.groupBy(*strata).agg(*aliased_columns(stratum_rows="count(*)"))
    )
    min_size, n_rows = sizes_df.selectExpr(
        "coalesce(min(stratum_rows), 0)", "coalesce(sum(stratum_rows), 0)"
    ).first()
    stratified = min_size >= 2
    n_folds = max(1, min(max_folds, min_size if stratified else n_rows))
    assigned_df = assign_balanced_folds(
        rows, n_folds, strata if stratified else (), seed, n_rows
    )
    return derive(
        join_summary(assigned_df, sizes_df, strata), n_folds=str(n_folds)
    ).filter("n_folds >= 2")


def split_holdout(
    rows: DataFrame,
    test_fraction: float = 0.2,
    strata: Sequence[str] = LABEL_STRATA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag ``test_fraction`` of the rows, rounded up, as ``is_test``.

    Each stratum contributes proportionally, to within one row. Stratification is skipped if any stratum
    has a single row.
    """
    sizes = group_sizes(rows, strata)
    n_rows = sum(sizes.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
    spec = by_cap(n_test)
    if sizes and min(sizes.values()) >= 2:
        quotas = (
            (*stratum, quota)
            for stratum, quota in _allocate_proportionally(n_test, sizes).items()
        )
        schema = f"{rows.select(*strata).schema.toDDL()}, _quota BIGINT"
        rows = join_summary(
            rows, local_table(rows.sparkSession, quotas, schema), strata
        )
        spec = SampleSpec("_quota", [*strata, "_quota"])
    return draw_samples(rows, {"is_test": spec}, seed, n_rows).drop(
        "_quota", "is_test_rows", "is_test_quota"
    )


def _allocate_proportionally(
    sample_size: int, sizes: Mapping[tuple, int]
) -> dict[tuple, int]:
    """Allocate ``sample_size`` across strata in proportion to their sizes, using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sample_size * sizes[stratum] % total), stratum)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _thresholds(
    rows: DataFrame, group: Sequence[str], draw: str, ranks: str, at_most: int | None
) -> DataFrame:
    return hold(order_statistics(rows, group, draw, ranks, at_most))
