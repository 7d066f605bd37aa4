"""Tests for exact, model-agnostic Shapley values."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import udf

from liftscope.learning.hybrids import hybrid_attributions


def test_deduplicates_hybrid_rows_without_changing_attributions(spark, table):
    rows = [
        (number, [1.5, None, 4.0][number % 3], ["a", None][number % 2], 7)
        for number in range(300)
    ]
    background_rows = [
        (None, "a", 1),
        (2.0, "b", 1),
        (2.0, None, 3),
        *[(1.5, "a", None)] * 5,
    ]
    schema = "price DOUBLE, kind STRING, size INT"
    call_count = spark.sparkContext.accumulator(0)

    def predict(price, kind, size) -> float:
        return (price or -1.0) * (2 if kind == "a" else size or 5)

    @udf("array<double>")
    def predict_and_count(*features):
        call_count.add(1)
        return [predict(*features)]

    def compute_brute_force_attributions(instance: tuple) -> list[float]:
        totals = np.zeros(3)
        for background_row, permutation in itertools.product(
            background_rows, itertools.permutations(range(3))
        ):
            hybrid = list(instance)
            for feature in permutation:
                previous_prediction, hybrid[feature] = (
                    predict(*hybrid),
                    background_row[feature],
                )
                totals[feature] += previous_prediction - predict(*hybrid)
        return [predict(*instance), *totals / (6 * len(background_rows))]

    def score(hybrids_df, output_col):
        return hybrids_df.withColumn(output_col, predict_and_count(*feature_names))

    feature_names = ["price", "kind", "size"]
    background = table(background_rows, schema).toArrow()
    actual = hybrid_attributions(
        score, table(rows, f"number INT, {schema}"), feature_names, background, True, 0
    ).collect()
    assert sorted(row[:-1] for row in actual) == rows
    for row in actual:
        assert row["_parts"] == pytest.approx(
            compute_brute_force_attributions(row[1:-1]), abs=1e-12
        )
    assert call_count.value < len(rows) * len(background_rows) * 7 / 2
