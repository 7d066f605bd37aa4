"""Fits that read the same stored rows share a cache, and independent fits run concurrently."""

from liftscope.learning import spark_models
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.effect_learners import TLearner, fit_learners
from liftscope.learning.training import TrainingSet
from liftscope.plans import refit


def reads_from_cache(df) -> bool:
    """Check the physical plan for a cache scan. Uses the plan string, as printed output would interleave across threads."""
    return (
        "InMemoryTableScan"
        in df.select("t")._jdf.queryExecution().executedPlan().toString()
    )


def test_estimator_input_is_cached_during_fit_and_unpersisted_after(
    training, monkeypatch
):
    model_input, calls = spark_models.model_input, []

    def model_input_spy(df, *args):
        calls.append((df, reads_from_cache(df)))
        return model_input(df, *args)

    monkeypatch.setattr(spark_models, "model_input", model_input_spy)
    fit_learners(
        training.narrowed(["price"]),
        [TLearner(spark_models.SparkModels())],
        training.fold_scopes[:2],
    )
    assert [(was_cached, reads_from_cache(df)) for df, was_cached in calls] == [
        (True, False)
    ] * 4


def test_level_scores_are_cached_during_fit_and_unpersisted_after(
    experiment, monkeypatch
):
    training = TrainingSet.build(experiment, ["region"], folds=2, named_levels=2)
    fit_all, calls = BoostedTrees.fit_all, []

    def fit_all_spy(scored, regressions):
        calls.append((scored.rows, reads_from_cache(scored.rows)))
        return fit_all(scored, regressions)

    monkeypatch.setattr(BoostedTrees, "fit_all", fit_all_spy)
    fit_learners(training, [TLearner(BoostedTrees(1))], training.fold_scopes)
    assert [(was_cached, reads_from_cache(df)) for df, was_cached in calls] == [
        (True, False)
    ] * 4
