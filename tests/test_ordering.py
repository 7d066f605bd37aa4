import math

import numpy as np
import pandas as pd
import pytest

from liftscope.operators import array_sums
from liftscope.operators.ordering import (
    SLICE,
    assign_range_slices,
    expand_ranges,
    running_totals,
)
from liftscope.operators.quantiles import exact_quantiles, order_statistics
from tests.support import to_pandas, get_physical_plan


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data in which most rows share one group key, and half of those share one value."""
    rng, n = np.random.default_rng(1), 6000
    return pd.DataFrame(
        {
            "row_id": rng.permutation(n),
            "name": rng.choice(["hot", "warm", "cold"], n, p=[0.9, 0.099, 0.001]),
            "value": np.where(rng.random(n) < 0.5, 1.0, rng.normal(size=n).round(2)),
            "amount": rng.integers(0, 9, n),
        }
    )


def test_running_totals_match_pandas(spark, skewed, sliced):
    totals_df = running_totals(
        spark.createDataFrame(skewed),
        ["name"],
        ["value", "row_id"],
        {"rank": "1L", "sum": "amount"},
    )
    actual = to_pandas(totals_df).sort_values(["name", "value", "row_id"])
    assert (actual["rank"] == actual.groupby("name").cumcount() + 1).all()
    assert (actual["sum"] == actual.groupby("name").amount.cumsum()).all()
    assert (actual.sum_total == actual.groupby("name").amount.transform("sum")).all()
    assert len(actual) == len(skewed)


def test_merge_ties_returns_one_row_per_value(spark, skewed):
    totals_df = running_totals(
        spark.createDataFrame(skewed), [], ["value"], {"n": "1L"}, merge_ties=True
    )
    actual = to_pandas(totals_df).sort_values("value")
    counts = skewed.value.value_counts().sort_index()
    assert actual.n_tied.tolist() == counts.tolist()
    assert actual.n.tolist() == counts.cumsum().tolist()


def test_range_slices_are_balanced_with_skewed_keys(spark, skewed):
    df = assign_range_slices(
        spark.createDataFrame(skewed), ["name", "value", "row_id"], 4, len(skewed)
    )
    sizes = to_pandas(df.groupBy(SLICE).count())["count"]
    assert len(sizes) == 16
    assert sizes.max() < 1.5 * len(skewed) / 16


def test_sliced_rows_are_shuffled_once(spark, skewed, sliced):
    plan = get_physical_plan(
        running_totals(
            spark.createDataFrame(skewed), ["name"], ["value", "row_id"], {"rank": "1L"}
        )
    )
    assert plan.count(") Exchange") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("path", ["small groups", "small bands", "one crowded band"])
def test_quantiles_match_numpy(spark, skewed, request, path):
    max_rows = len(skewed) if path == "small groups" else None
    if path == "one crowded band":
        request.getfixturevalue("sliced")
        skewed = skewed.assign(value=skewed.value + 1e4)
    probabilities = {
        "lowest": 0,
        "tail": 0.005,
        "middle": 0.5,
        "odd": 0.93,
        "highest": 1,
    }
    actual = to_pandas(
        exact_quantiles(
            spark.createDataFrame(skewed), ["name"], "value", probabilities, max_rows
        )
    ).set_index("name")
    for name, group in skewed.groupby("name"):
        assert actual.loc[name].tolist() == pytest.approx(
            np.quantile(group.value, list(probabilities.values())), abs=1e-9
        )


def test_quantiles_treat_infinities_as_values(table):
    df = table(
        [
            (0, "a", math.inf),
            (1, "a", math.inf),
            (2, "b", -math.inf),
            (3, "b", 5.0),
            (4, "c", None),
        ],
        "row_id BIGINT, name STRING, value DOUBLE",
    )
    assert dict(exact_quantiles(df, ["name"], "value", {"median": 0.5}).collect()) == {
        "a": math.inf,
        "b": -math.inf,
    }


def test_out_of_range_ranks_return_null(table, sliced):
    df = table(
        [(i, "a", float(-i)) for i in range(5)],
        "row_id BIGINT, name STRING, value DOUBLE",
    )
    assert order_statistics(
        df, ["name"], "value", "array(0, 1, n, n + 1)"
    ).first().picked == [None, -4.0, 0.0, None]


def test_long_range_is_split_across_partitions(table):
    expanded_df = expand_ranges(
        table([(3, 1002)], "low BIGINT, high BIGINT"), "low", "high", "x", run_length=64
    )
    actual = to_pandas(expanded_df.selectExpr("x", "spark_partition_id() AS task"))
    assert sorted(actual.x) == list(range(3, 1003))
    assert actual.task.value_counts().max() <= 600


def test_sum_arrays_with_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(array_sums, "FAN_IN", 2)

    def compute_partial_sums(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from (
                (key, np.array([[(ids % 3 == key).sum(), ids[ids % 3 == key].sum()]]))
                for key in range(3)
            )

    totals = array_sums.sum_arrays(
        spark.range(0, 90, 1, 7),
        compute_partial_sums,
        7,
        lambda key, total: total * (key + 1),
        3,
    )
    assert {key: total.tolist() for key, total in totals.items()} == {
        0: [[30, 1305]],
        1: [[60, 2670]],
        2: [[90, 4095]],
    }
