"""Test the quality rule learner and its generated expression against brute-force references."""

import math
import random
from itertools import product

import numpy as np
import pytest

from liftscope.llm.quality_rules import (
    BASE_FAILURE,
    STATISTICS,
    Condition,
    DecisionList,
    fit_decision_list,
    evaluate_rules,
)
from tests.support import to_pandas


def information_gain(covered: np.ndarray, is_bad: np.ndarray) -> float:
    true_positives = (covered & is_bad).sum()
    return (
        true_positives * math.log(true_positives / covered.sum() / is_bad.mean())
        if true_positives
        else 0.0
    )


@pytest.mark.parametrize("seed", range(3))
def test_each_condition_maximizes_information_gain_on_remaining_rows(seed):
    rng = np.random.default_rng(seed)
    statistics = rng.integers(0, 12, (900, len(STATISTICS))) / 4
    is_bad = (statistics[:, 1] > 2.2) | (
        (statistics[:, 2] < 1) & (statistics[:, 3] > 1.4)
    )
    is_bad ^= rng.random(900) < 0.01
    rules = fit_decision_list(statistics, is_bad, max_conditions=3).rules
    assert len(rules) >= 2 and max(map(len, rules)) >= 2
    for rule in rules:
        grow_mask = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 > 0
        for condition in rule:
            rows, labels = statistics[grow_mask], is_bad[grow_mask]
            splits = product(rows.T, np.arange(12) / 4, (True, False))
            best_gain = max(
                information_gain((column > threshold) == above, labels)
                for column, threshold, above in splits
            )
            assert information_gain(condition.holds(rows), labels) == pytest.approx(
                best_gain
            )
            grow_mask &= condition.holds(statistics)
        uncovered = ~np.all([condition.holds(statistics) for condition in rule], axis=0)
        statistics, is_bad = statistics[uncovered], is_bad[uncovered]


def test_generated_expression_reports_first_matching_rule(documents):
    rng = random.Random(0)
    # Synthetic texts mixing words, numbers and symbols.
    words = [
        "river",
        "of",
        "STONE",
        "1984",
        "#",
        "<b>",
        "end.",
        "\n",
        "extraordinarily",
    ]
    texts = [
        " ".join(rng.choices(words, [rng.random() for _ in words], k=size))
        for size in range(300)
    ]
    docs = documents(texts)
    statistics = to_pandas(evaluate_rules(docs, DecisionList()))
    high_cardinality_columns = [
        name for name in STATISTICS if statistics[name].nunique() > 20
    ]

    def make_random_condition() -> Condition:
        name = rng.choice(high_cardinality_columns)
        return Condition(
            name,
            rng.random() < 0.5,
            float(statistics[name].quantile(0.5, interpolation="lower")),
        )

    rules = tuple((make_random_condition(), make_random_condition()) for _ in range(5))
    evaluated_rows = evaluate_rules(docs, DecisionList(rules)).collect()
    for row in evaluated_rows:
        matched = [
            rule
            for rule in rules
            if all(
                (row[cond.statistic] > cond.threshold) == cond.above for cond in rule
            )
        ]
        reasons = [" AND ".join(cond.sql for cond in rule) for rule in matched]
        if row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words:
            reasons.insert(0, BASE_FAILURE)
        assert (row.reason, row.kept) == (next(iter(reasons), None), not reasons)
    assert len({row.reason for row in evaluated_rows}) >= 4
