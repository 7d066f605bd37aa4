"""What happens to a model's predictions when one feature is shuffled across all rows.

For each repeat the rows are dealt into fresh random blocks of bounded size, and each feature is
permuted within its block. Every value is used exactly once and any row can receive any other's
value, but one shuffle of the table serves all features and nothing is sorted globally or joined.
A model that tasks cannot evaluate themselves scores the permuted rows as a DataFrame instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftscope.functions.sql import derive, aliased_columns
from liftscope.functions.statistics import seeded_hash
from liftscope.learning.features import PredictorBinding, FeatureSpace, has_external
from liftscope.learning.hybrids import BLOCK_ROWS, permuted_rows
from liftscope.learning.predictors import Points, Predictor
from liftscope.learning.training import MAX_PARTITION_ROWS
from liftscope.operators.array_sums import to_matrix
from liftscope.operators.schema import conform
from liftscope.runtime import get_task_slots


def permutation_changes(
    rows: DataFrame,
    n_rows: int,
    space: FeatureSpace,
    predictor: Predictor,
    repeats: int,
    seed: int,
    label: str = "0D",
) -> tuple[np.ndarray, np.ndarray]:
    """Two ``(features, repeats)`` means over rows that have a unique ``row_id``.

    The first is the Euclidean distance that the outputs move. The second is the rise in the first
    output's squared error against ``label``.
    """
    labelled = conform(
        derive(rows, _label=f"CAST({label} AS DOUBLE)"),
        space.schema,
        ["row_id", "_label"],
    )
    measure = _permute_with_transform if has_external(predictor) else _permute_in_tasks
    means = np.zeros((2, len(space.features), repeats))
    for feature, repeat, *totals in measure(
        labelled, n_rows, space, predictor, repeats, seed
    ).collect():
        means[:, feature, repeat] = np.array(totals) / n_rows
    return means[0], means[1]


def _permute_with_transform(
    rows: DataFrame,
    n_rows: int,
    space: FeatureSpace,
    predictor: Predictor,
    repeats: int,
    seed: int,
) -> DataFrame:
    permuted = permuted_rows(
        space.with_outputs(rows, "_before", predictor),
        space.names,
        n_rows,
        repeats,
        seed,
    )
    sums = aliased_columns(
        distance="sum(aggregate(zip_with(_after, _before, (a, b) -> a - b), 0D, (total, gap) -> hypot(total, gap)))",
        error="sum(pow(_label - _after[0], 2) - pow(_label - _before[0], 2))",
    )
    return (
        space.with_outputs(permuted, "_after", predictor)
        .groupBy("_feature", "_repeat")
        .agg(*sums)
    )


def _permute_in_tasks(
    rows: DataFrame,
    n_rows: int,
    space: FeatureSpace,
    predictor: Predictor,
    repeats: int,
    seed: int,
) -> DataFrame:
    bound = PredictorBinding(rows, space, predictor)
    rows, space, predictor, carriers = (
        bound.rows,
        bound.space,
        bound.predictor,
        bound.carriers,
    )
    binners = space.binners
    blocks = max(1, math.ceil(n_rows / BLOCK_ROWS))

    def shuffle_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_id")
        block = table["block"][0].as_py()
        points = Points.from_matrix(
            to_matrix(table["x"].combine_chunks(), len(binners)), binners
        )
        truth = table["label"].to_numpy()
        before = predictor.predict(points)
        generator = np.random.default_rng([seed, block])
        changes = []
        for feature, own in enumerate(carriers):
            after = predictor.predict(
                points.with_features(own, points, generator.permutation(len(points)))
            )
            distance = np.linalg.norm(after - before, axis=1).sum()
            extra_error = (
                (truth - after[:, 0]) ** 2 - (truth - before[:, 0]) ** 2
            ).sum()
            changes.append(
                {
                    "feature": feature,
                    "repeat": block // blocks,
                    "distance": distance,
                    "error": extra_error,
                }
            )
        return pa.Table.from_pylist(changes)

    encoded = rows.select(
        "row_id", space.vector(rows).alias("x"), *aliased_columns(label="_label")
    )
    repeated = encoded.selectExpr(
        "*", f"explode(sequence(0L, {repeats - 1}L)) AS repeat"
    )
    draw = seeded_hash("shuffle", seed, "repeat, row_id")
    dealt = repeated.selectExpr(
        *encoded.columns, f"repeat * {blocks} + pmod({draw}, {blocks}) AS block"
    )
    tasks = min(
        repeats * blocks,
        max(get_task_slots(rows.sparkSession), repeats * n_rows // MAX_PARTITION_ROWS),
    )
    spread = dealt.selectExpr(
        "*", f"CAST(block % {tasks} AS INT) AS task"
    ).repartitionById(tasks, "task")
    schema = "feature BIGINT, repeat BIGINT, distance DOUBLE, error DOUBLE"
    sums = spread.groupBy("task", "block").applyInArrow(shuffle_block, schema)
    return sums.groupBy("feature", "repeat").sum("distance", "error")
