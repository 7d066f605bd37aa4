"""The default learners recover simulated treatment effects regardless of feature distribution."""

import numpy as np
import pandas as pd
import pytest

from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.effect_learners import (
    ALL_LEARNERS,
    CausalForest,
    TLearner,
    fit_learners,
)
from liftscope.learning.features import FeatureSpace
from liftscope.learning.predictors import Stack
from liftscope.learning.training import TrainingSet
from tests.support import to_pandas

RNG_FACTORY = np.random.default_rng


def estimate_effects(
    spark, features: pd.DataFrame, effect: np.ndarray, learners: list
) -> pd.DataFrame:
    t = RNG_FACTORY(1).integers(2, size=len(features))
    uniform_draws = RNG_FACTORY(2).random(len(features))
    pdf = features.assign(
        row_id=features.index, t=t, y=(uniform_draws < 0.45 + t * effect).astype(int)
    )
    training = TrainingSet.build(spark.createDataFrame(pdf), list(features), folds=2)
    models = Stack([fit.final for fit in fit_learners(training, learners)])
    estimates = to_pandas(
        training.with_outputs("effects", models).rows.select("row_id", "effects")
    ).sort_values("row_id")
    return pd.DataFrame(
        np.vstack(estimates.effects), columns=[learner.kind for learner in learners]
    )


def test_recovers_effects_of_rare_category_flag_and_zero_inflated_feature(spark):
    rng, n = RNG_FACTORY(0), 100_000
    weights = np.linspace(2, 1, 220)
    features = pd.DataFrame(
        {
            "job": rng.choice(220, n, p=weights / weights.sum()).astype(str),
            "flag": rng.choice(["Y", None], n, p=[0.1, 0.9]),
            "claims": rng.choice([0, 1, 50], n, p=[0.975, 0.0125, 0.0125]),
        }
    )
    groups = [
        features.job == features.job.value_counts().index[199],
        features.flag == "Y",
    ]
    groups += [features.claims == 1, features.claims == 50]
    true_effects = [0.5, -0.3, -0.3, 0.3]
    forest = CausalForest().tuned(final={"subsample": 1.0, "trees": 13})
    estimates = estimate_effects(
        spark, features, np.select(groups, true_effects), [TLearner(), forest]
    )
    for group, effect in zip(groups, true_effects):
        assert estimates[group & (sum(groups) == 1)].mean().tolist() == pytest.approx(
            [effect, effect], abs=0.15
        )
    assert estimates[sum(groups) == 0].abs().mean().max() < 0.02


def test_default_learners_recover_pure_interaction(spark):
    features = pd.DataFrame(RNG_FACTORY(0).normal(size=(40_000, 6))).add_prefix("x")
    effect = 0.3 * np.sign(features.x1 * features.x4)
    estimates = estimate_effects(spark, features, effect, ALL_LEARNERS[:5])
    assert estimates.groupby(effect).mean().to_numpy() == pytest.approx(
        np.repeat([[-0.3], [0.3]], 5, axis=1), abs=0.06
    )


def test_recovers_effect_among_300_features(spark):
    features = pd.DataFrame(RNG_FACTORY(0).integers(10, size=(4000, 300))).add_prefix(
        "x"
    )
    effect = np.where(features.x250 > 4, 0.4, -0.4)
    estimates = estimate_effects(
        spark, features, effect, [TLearner(BoostedTrees(max_depth=2))]
    )
    assert np.corrcoef(estimates.t_learner, effect)[0, 1] > 0.95


def test_binning_uses_all_rows_without_collecting_high_cardinality_levels(spark):
    n = 1_000_000
    df = spark.range(n).selectExpr(
        "STRING(id) AS customer", "IF(id % 10000 = 0, id, 0) AS rare", "7 AS same"
    )
    space = FeatureSpace.fit(df, df.columns, (), n, named_levels=100)
    customer, rare, constant = space.features
    assert (customer.levels, customer.has_many_levels, constant.n_bins) == ((), True, 1)
    assert (
        rare.edges[0] == 0
        and len(rare.edges) == 30
        and np.diff(rare.edges).max() <= 70_000
    )
