"""Composite predictors evaluate each base model only once per batch."""

import numpy as np

from liftscope.learning.predictors import Blend, Passed, Points, Shares, Stack


def test_models_shared_by_stack_and_blend_are_evaluated_once(monkeypatch):
    propensity, control_pred, treated_pred = values = np.random.default_rng(0).uniform(
        0.1, 0.9, (3, 50)
    )
    calls, predict = [], Passed.predict
    monkeypatch.setattr(
        Passed,
        "predict",
        lambda self, batch: calls.append(self.position) or predict(self, batch),
    )
    group_probs = Shares([Passed(0)])
    group_models = Stack([Passed(1), Passed(2)])
    # Binding a predictor to rows rebuilds its composite predictors but reuses the base model instances.
    stack = Stack(
        [group_models, group_probs, Blend([group_probs, group_models])]
    ).replaced(lambda member: member)
    blended = propensity * control_pred + (1 - propensity) * treated_pred
    expected = np.column_stack(
        [control_pred, treated_pred, 1 - propensity, propensity, blended]
    )
    assert np.array_equal(stack.predict(Points(list(values), [])), expected)
    assert sorted(calls) == [0, 1, 2]
    assert np.array_equal(stack.predict(Points(list(values[:, :7]), [])), expected[:7])
