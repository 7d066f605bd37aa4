import re

import numpy as np
import pandas as pd
import pytest

from liftscope.learning import selection
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.effect_learners import LinearDML
from liftscope.learning.importance import EffectGain, EffectModelGain, OutcomeGain
from liftscope.learning.selection import Removal
from liftscope.operators import correlation
from liftscope.operators.array_sums import sum_arrays
from liftscope.operators.correlation import pearson, spearman
from liftscope.runtime import materialize
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def redundant() -> pd.DataFrame:
    """Return a dataset with correlated features.

    ``b`` is a noisy copy of ``a`` with a large offset, ``steep`` is a nonlinear monotonic transform of ``a``,
    and ``gappy`` is constant wherever ``c`` is non-null.
    """
    a, c, noise = np.random.default_rng(4).normal(size=(3, 400))
    columns = {
        "a": a,
        "b": 1e9 + a + 0.01 * noise,
        "c": np.where(noise > 1, np.nan, c.round(1)),
        "steep": np.exp(4 * a),
    }
    return pd.DataFrame(
        {"row_id": range(400), **columns, "gappy": np.where(noise > 1, c, 0.1)}
    )


@pytest.mark.parametrize("correlate", [pearson, spearman])
def test_correlations_match_pandas(spark, redundant, correlate):
    expected = (
        redundant.drop(columns="row_id")
        .assign(b=redundant.b - 1e9)
        .corr(correlate.__name__)
        .abs()
    )
    actual = correlate(spark.createDataFrame(redundant), list(expected.columns))
    assert actual.strength == pytest.approx(expected.to_numpy(), abs=1e-9, nan_ok=True)


def test_spearman_on_wide_table_with_nulls_matches_pandas_using_broadcast_and_join(
    spark,
):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(120, 100)) + rng.normal(size=(120, 1))
    data[:, 10:] = data[:, 10:].round()
    pdf = pd.DataFrame(data).add_prefix("x").mask(rng.random(data.shape) < 0.1)
    actual = spearman(
        spark.createDataFrame(pdf.reset_index(names="row_id")),
        list(pdf),
        max_broadcast_bytes=1 << 17,
    )
    assert actual.strength == pytest.approx(
        pdf.corr("spearman").abs().to_numpy(), abs=1e-9
    )


def test_spearman_on_wide_table_with_nulls_limits_shuffled_rows_to_tile_width(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    materialized_dfs = []
    plans = []
    data = rng.normal(size=(60, 100)) + rng.normal(size=(60, 1))
    pdf = pd.DataFrame(data).add_prefix("x").mask(rng.random(data.shape) < 0.1)

    def materialize_spy(df):
        materialized_dfs.append(result_df := materialize(df))
        return result_df

    def sum_arrays_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return sum_arrays(df, *args, **kwargs)

    monkeypatch.setattr(correlation, "materialize", materialize_spy)
    monkeypatch.setattr(correlation, "sum_arrays", sum_arrays_spy)
    input_df = spark.createDataFrame(pdf.reset_index(names="row_id"))
    actual = spearman(input_df, list(pdf), max_broadcast_bytes=0, tile_columns=34)
    assert actual.strength == pytest.approx(
        pdf.corr("spearman").abs().to_numpy(), abs=1e-9
    )
    assert (
        len(materialized_dfs) == 6
        and max(len(df.first().ranks) for df in materialized_dfs) == 34
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert set(re.findall(r"(\w+)#", "".join(shuffle_inputs))) == {
        "row_key",
        "x",
        "a",
        "v",
        "_salt",
        "ranks",
    }


@pytest.mark.parametrize(
    ("importance", "removals"),
    [
        (None, [("b", "pearson", "a"), ("steep", "spearman", "a")]),
        (
            {"a": 5, "b": 5, "c": 1, "steep": 9},
            [("a", "pearson", "b"), ("b", "spearman", "steep")],
        ),
    ],
)
def test_prunes_correlated_features(spark, redundant, importance, removals):
    assert (
        selection.prune_correlated(
            spark.createDataFrame(redundant), ["a", "b", "c", "steep"], 0.9, importance
        )
        == removals
    )


def test_dropped_feature_importances_merge_transitively():
    dropped = [Removal("a", "pearson", "b"), Removal("b", "spearman", "c")]
    assert selection.merge_dropped_importances({"a": 1, "b": 2, "c": 4}, dropped) == {
        "a": 1,
        "b": 3,
        "c": 7,
    }


def test_top_percent_returns_union_in_column_order():
    features = list("abcd")
    importances = [
        dict(zip("abcd", values)) for values in [(10, 1, 1, 2), (1, 1, 1, 10)]
    ]
    assert selection.select_top_percent(features, importances, 25) == ["a", "d"]
    assert selection.select_top_percent(features, importances, 25, max_features=1) == [
        "d"
    ]
    assert selection.select_top_percent(features, [], 25) == features
    assert selection.rank_sums(features, importances) == {
        "a": 4,
        "b": 6.5,
        "c": 6.5,
        "d": 3,
    }


def test_threshold_is_relative_to_max_importance():
    importance = {"a": 1.9, "b": 2.0, "c": 100.0, "d": 2.0}
    assert selection.select_by_threshold(importance) == ["b", "c", "d"]
    assert selection.select_by_threshold(importance, max_features=2) == ["b", "c"]


def test_outcome_and_effect_have_different_top_features(training):
    methods = [
        OutcomeGain(BoostedTrees(3, 3)),
        EffectGain(),
        EffectModelGain(LinearDML()),
    ]
    outcome, effect, linear_dml = selection.compute_importances(
        training, methods
    ).values()
    assert (max(outcome, key=outcome.get), max(effect, key=effect.get)) == (
        "wealth",
        "price",
    )
    assert (
        sum(outcome.values()),
        sum(effect.values()),
        sum(linear_dml.values()),
    ) == pytest.approx((1, 1, 0))
    assert outcome["year"] == effect["year"] == 0
