"""Model-agnostic explanations, computed from predictions only.

Shapley values and permutation importance both evaluate a model on hybrid rows, in which some feature values
come from another row. The hybrids are generated as a DataFrame, scored like any other rows and aggregated.
They are generated and summed within a task, so only one row of sums per explained row, or per feature, is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from liftscope.functions.sql import array, derive, double, aliased_columns, over, quoted
from liftscope.functions.statistics import seeded_hash
from liftscope.operators.ordering import estimate_num_tasks
from liftscope.runtime import materialize
from liftscope.settings import require

# The cost of enumerating all coalitions doubles with each feature.
MAX_EXACT_FEATURES = 12

# Features are permuted within random blocks of about this many rows.
BLOCK_ROWS = 8_000

# Hybrid rows are deduplicated within partitions of about this many (row, coalition) pairs.
BLOCK_CASES = 500_000

# Appends a model's outputs as an array column with the given name, preserving the other columns.
Scorer = Callable[[DataFrame, str], DataFrame]


def sample_feature_permutations(
    n_features: int, n_permutations: int, seed: int
) -> np.ndarray:
    """Sample feature permutations. Pairing each with its reverse (antithetic sampling) cancels most of the noise."""
    rng = np.random.default_rng(seed)
    samples = [rng.permutation(n_features) for _ in range(0, n_permutations, 2)]
    return np.array(
        [permutation[::direction] for permutation in samples for direction in (1, -1)]
    )[:n_permutations]


def hybrid_attributions(
    score: Scorer,
    rows: DataFrame,
    features: Sequence[str],
    background: pa.Table,
    exact: bool,
    seed: int,
) -> DataFrame:
    """Add ``_parts``: each row's maximum model output, followed by each feature's Shapley value for it.

    ``background`` holds the features of a small sample of rows. With ``exact``, every feature subset is
    replaced with the values of every background row. Otherwise each background row replaces the features one
    at a time, in its own permutation order. In both cases the values sum to the output minus the background mean.
    """
    n = len(features)
    require(
        not exact or n <= MAX_EXACT_FEATURES,
        f"Exact values need at most {MAX_EXACT_FEATURES} features, not {n}.",
    )
    donors = background.rename_columns([f"_given_{i}" for i in range(n)])
    keyed_df = materialize(derive(rows, _key="monotonically_increasing_id()"))
    scored_df, sums_df = (
        _attribute_by_coalitions
        if exact
        else partial(_attribute_by_permutations, seed=seed)
    )(score, keyed_df, features, donors)
    return derive(scored_df.join(sums_df, "_key"), _parts="array(_own) || _sums").drop(
        "_key", "_own", "_sums"
    )


def _attribute_by_permutations(
    score: Scorer, rows: DataFrame, features: Sequence[str], donors: pa.Table, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Estimate Shapley values from one feature permutation per background row in ``donors``.

    Returns the rows with their maximum output in ``_own``, and the attributions per ``_key`` in ``_sums``.
    """
    n = len(features)
    n_donors = len(donors)
    spark = rows.sparkSession
    n_steps, is_replaced, weights = _permutation_steps(n)
    ranks = sample_feature_permutations(n, n_donors, seed).argsort(axis=1).tolist()
    donors = donors.append_column("_donor", pa.array(range(n_donors))).append_column(
        "_places", pa.array(ranks)
    )

    partitioned_df = rows.repartition(
        estimate_num_tasks(spark, rows.count() * n_donors * n_steps // 10), "_key"
    )
    scored_df = materialize(
        derive(score(partitioned_df, "_own"), _own="array_max(_own)")
    )
    pairs_df = scored_df.selectExpr(
        "*", f"explode(sequence(0L, {n_donors - 1})) AS _donor"
    )
    joined_df = pairs_df.join(broadcast(spark.createDataFrame(donors)), "_donor")
    hybrid_exprs = {
        name: f"IF({is_replaced[i]}, _given_{i}, {quoted(name)})"
        for i, name in enumerate(features)
    }
    hybrids_df = joined_df.selectExpr(
        "*", f"explode(sequence(1, {n_steps})) AS _step"
    ).select("_key", "_own", "_step", "_places", *aliased_columns(**hybrid_exprs))
    deltas_df = derive(score(hybrids_df, "_moved"), _moved="array_max(_moved) - _own")
    sums_expr = array(f"sum({weight} * _moved) / {n_donors}" for weight in weights)
    return scored_df, deltas_df.groupBy("_key").agg(*aliased_columns(_sums=sums_expr))


def _attribute_by_coalitions(
    score: Scorer, rows: DataFrame, features: Sequence[str], donors: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """Compute exact Shapley values over all coalitions, in the same format as :func:`_attribute_by_permutations`.

    Duplicate hybrids are scored once per partition: at each step, rows are grouped into cases by their retained
    features, and background rows are deduplicated on the replaced features. Range partitioning by the
    highest-cardinality features first co-locates similar rows.
    """
    spark, (n_steps, is_replaced, weights) = rows.sparkSession, _coalition_steps(
        len(features)
    )
    codes = [
        column.combine_chunks().dictionary_encode("encode").indices.to_pylist()
        for column in donors.columns
    ]
    range_columns = [
        quoted(features[i])
        for i in sorted(range(len(features)), key=lambda i: -max(codes[i]))
    ]
    n_cases = rows.count() * n_steps
    n_partitions = max(
        estimate_num_tasks(spark, n_cases), math.ceil(n_cases / BLOCK_CASES)
    )
    blocks_df = derive(
        rows.repartitionByRange(n_partitions, *range_columns, "_key"),
        _block="spark_partition_id()",
    )
    scored_df = materialize(derive(score(blocks_df, "_own"), _own="array_max(_own)"))

    partitioned_df = scored_df.select(
        "_block", "_key", "_own", *map(quoted, features)
    ).repartitionById(n_partitions, "_block")
    mask_exprs = {
        name: f"IF({is_replaced[i]}, NULL, {quoted(name)})"
        for i, name in enumerate(features)
    }
    steps_df = derive(
        partitioned_df.selectExpr("*", f"explode(sequence(1, {n_steps})) AS _step"),
        **mask_exprs,
    )
    cases_df = steps_df.groupBy("_block", "_step", *map(quoted, features)).agg(
        *aliased_columns(_case="min(_key)", _members="collect_list(struct(_key, _own))")
    )
    pairs_df = cases_df.join(
        broadcast(spark.createDataFrame(_deduplicate_background(codes))), "_step"
    )
    indexed_donors = donors.append_column("_donor", pa.array(range(len(donors))))
    hybrid_exprs = {
        name: f"IF({is_replaced[i]}, _given_{i}, {quoted(name)})"
        for i, name in enumerate(features)
    }
    hybrids_df = pairs_df.join(
        broadcast(spark.createDataFrame(indexed_donors)), "_donor"
    ).select(
        "_block",
        "_step",
        "_case",
        "_count",
        *aliased_columns(_members="IF(_donor = 0, _members, NULL)", **hybrid_exprs),
    )
    # Only a case's first donor carries its member list. Once exploded, each member gets the sum over all donors.
    members_df = score(hybrids_df, "_moved").selectExpr(
        "*", "explode_outer(_members) AS _member"
    )
    partial_sums_df = members_df.groupBy(
        "_block",
        "_step",
        "_case",
        *aliased_columns(_key="_member._key", _own="_member._own"),
    ).agg(
        *aliased_columns(
            _part="sum(IF(_member._key != _case, 0, _count * array_max(_moved)))"
        )
    )
    # Sorting by step first fixes the summation order, so a row's sums do not depend on its partition.
    coalition_value = f"sum(_part) {over(['_step', '_case', '_block'])} / {len(donors)}"
    values_df = derive(partial_sums_df, _worth=coalition_value).filter(
        "_key IS NOT NULL"
    )
    sums_expr = array(f"sum({weight} * (_worth - _own))" for weight in weights)
    return scored_df.drop("_block"), values_df.groupBy("_block", "_key").agg(
        *aliased_columns(_sums=sums_expr)
    ).drop("_block")


def _deduplicate_background(codes: Sequence[Sequence[int]]) -> pa.Table:
    """Deduplicate donors on the replaced features per ``_step``, keeping the first ``_donor`` and the ``_count``."""
    records = []
    for step in range(1, 1 << len(codes)):
        keys, first_donors = (
            zip(
                *(
                    feature_codes
                    for i, feature_codes in enumerate(codes)
                    if step >> i & 1
                )
            ),
            {},
        )
        counts = Counter(
            first_donors.setdefault(key, donor) for donor, key in enumerate(keys)
        )
        records += ((step, *donor_count) for donor_count in counts.items())
    return pa.table(
        list(np.array(records, np.int32).T), names=["_step", "_donor", "_count"]
    )


def permuted_rows(
    rows: DataFrame, features: Sequence[str], n_rows: int, repeats: int, seed: int
) -> DataFrame:
    """Return a copy of each row per ``_repeat`` and ``_feature``, the index of the permuted feature.

    ``row_id`` must be unique. Each repeat assigns the rows to new random blocks, orders each block randomly and
    shifts the values cyclically by one row. Every value is therefore used exactly once, any row can receive any
    other row's value, and a single shuffle covers all features.
    """
    n_blocks = max(1, math.ceil(n_rows / BLOCK_ROWS))
    feature_struct = f"struct({', '.join(map(quoted, features))})"
    repeated_df = rows.selectExpr(
        "*", f"explode(sequence(0, {repeats - 1})) AS _repeat"
    )
    blocks_df = derive(
        repeated_df,
        _draw=seeded_hash("shuffle", seed, "_repeat, row_id"),
        _block=f"pmod(_draw, {n_blocks})",
    )
    partitioned_df = blocks_df.repartition(
        estimate_num_tasks(rows.sparkSession, repeats * n_rows), "_repeat", "_block"
    )
    window = over(["_repeat", "_block"], ["_draw"])
    paired_df = derive(
        partitioned_df,
        _donor=f"coalesce(lead({feature_struct}) {window}, first({feature_struct}) {window})",
    )
    exploded_df = paired_df.selectExpr(
        "*", f"explode(sequence(0, {len(features) - 1})) AS _feature"
    )
    hybrid_exprs = {
        name: f"IF(_feature = {i}, _donor.{quoted(name)}, {quoted(name)})"
        for i, name in enumerate(features)
    }
    return derive(exploded_df, **hybrid_exprs).drop("_draw", "_block", "_donor")


def _coalition_steps(n: int) -> tuple[int, list[str], list[str]]:
    """Return the step count and, per feature, SQL for whether ``_step`` replaces it and for the step's Shapley weight.

    Each step is a bitmask of the replaced features.
    """
    weights = array(double(1 / (n * math.comb(n - 1, k))) for k in range(n))
    is_replaced = [f"getbit(_step, {i}) = 1" for i in range(n)]
    size = "bit_count(_step)"
    return (
        2**n - 1,
        is_replaced,
        [
            f"IF({cond}, -{weights}[{size} - 1], {weights}[{size}])"
            for cond in is_replaced
        ],
    )


def _permutation_steps(n: int) -> tuple[int, list[str], list[str]]:
    """Like :func:`_coalition_steps`, but each step is the number of features replaced so far in a permutation."""
    ranks = [f"_places[{i}]" for i in range(n)]
    return (
        n,
        [f"{r} < _step" for r in ranks],
        [f"(INT({r} = _step) - INT({r} = _step - 1))" for r in ranks],
    )
