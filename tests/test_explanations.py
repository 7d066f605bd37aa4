import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.estimator import EffectModel
from liftscope.learning.forests import HonestForest, SingleTree
from liftscope.learning.importance import effect_permutation_importance
from liftscope.learning.predictors import Points
from liftscope.learning.shapley import shapley_values
from liftscope.learning.surrogate import Surrogate
from liftscope.learning.training import RegressionSpec
from tests.support import to_pandas


def fit_effect_model(training, learner, label: str) -> EffectModel:
    return EffectModel(
        training.space, training.fit([RegressionSpec(learner, label)])[0], arms=1
    )


def compute_exact_shapley_values(
    model: EffectModel, row: np.ndarray, background: np.ndarray
) -> list[float]:
    n = len(row)

    def evaluate_coalition(coalition: tuple[int, ...]) -> float:
        hybrids = np.where(np.isin(np.arange(n), coalition), row, background)
        return model.predictor.predict(
            Points.from_matrix(hybrids, model.space.binners)
        ).mean()

    return [
        sum(
            (evaluate_coalition((*subset, feature)) - evaluate_coalition(subset))
            / (n * math.comb(n - 1, size))
            for size in range(n)
            for subset in itertools.combinations(set(range(n)) - {feature}, size)
        )
        for feature in range(n)
    ]


@pytest.mark.parametrize(
    ("learner", "tolerance"),
    [
        (SingleTree(8, 3), 1e-12),
        (BoostedTrees(20, 3), 1e-12),
        (HonestForest(3, 3), 0.06),
    ],
)
def test_shapley_values_match_brute_force(training, learner, tolerance):
    model = fit_effect_model(
        training,
        learner,
        "IF(price > 50 AND wealth > 0, 1, 0) + IF(region = 'south', 0.5, 0)",
    )
    df = training.rows.withColumn("x", training.space.vector(training.rows))
    background_df = df.where("row_id < 600")
    vectors = np.vstack(to_pandas(background_df).x)
    for row in shapley_values(
        model, df.where("row_id BETWEEN 900 AND 915"), background_df
    ).collect():
        actual = [row.attributions[name] for name in model.space.names]
        assert actual == pytest.approx(
            compute_exact_shapley_values(model, np.array(row.x, float), vectors),
            abs=tolerance,
        )
        assert row.base_value + sum(actual) == pytest.approx(row.effect, abs=1e-12)
        assert row.attributions["year"] == 0


def test_surrogate_rules_describe_their_leaves(training):
    teacher = expr(
        "array(IF(region = 'south', 2D, 0D) + IF(noise BETWEEN -9 AND 9, 0, 1))"
    )
    surrogate = Surrogate.fit(training, teacher, SingleTree(max_depth=2), folds=None)
    assert surrogate.shapes() == [{"arm": 1, "depth": 2, "n_leaves": 4}]
    leaf_df = surrogate.with_leaf(surrogate.training.rows)
    rules = dict(
        leaf_df.selectExpr("teacher_effects[0]", "leaf_rule").distinct().collect()
    )
    assert rules[3] == 'region in ("south") and noise is missing'
    assert rules[0] == 'region not in ("south") and noise is present'
