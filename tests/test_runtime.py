from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from liftscope.operators.metrics import uplift_metrics
from liftscope.queries import evaluation, explanation, preparation, profiling, sampling
from liftscope.runtime import join_summary, run_concurrently, get_shared_folder
from tests.support import (
    assert_same_rows,
    data_dir,
    to_pandas,
    get_physical_plan,
    setting,
)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_summary_is_broadcast_only_within_size_limit(experiment, request):
    def get_join_plan() -> str:
        return get_physical_plan(
            join_summary(experiment, experiment.groupBy("t").count(), ["t"])
        )

    assert "BroadcastHashJoin" in get_join_plan()
    request.getfixturevalue("nothing_is_small")
    assert "Broadcast" not in get_join_plan()


def test_salted_join_distributes_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(4000).selectExpr("IF(id < 3000, 0, id) AS key")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_summary(
            skewed_df,
            spark.range(3500).selectExpr("id AS key", "-id AS value"),
            ["key"],
            "left",
        )
        actual = to_pandas(joined_df.selectExpr("*", "spark_partition_id() AS task"))
    assert len(actual) == 4000 and (actual.value == -actual.key).sum() == 3500
    assert actual.task[actual.key == 0].nunique() > 1


def test_task_retries_do_not_change_results(experiment, sliced):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the first attempt of every task is lost")

    scores = experiment.selectExpr(
        "'m' AS model", "row_id", "t", "y", "round(price) AS score"
    )
    assert_same_rows(
        uplift_metrics(scores.mapInArrow(fail_first_attempt, scores.schema)),
        uplift_metrics(scores),
    )


def test_concurrent_actions_propagate_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


@pytest.mark.parametrize(
    "query",
    [
        evaluation.treatment_balance_curve,
        evaluation.uplift_curve_per_arm,
        explanation.segment_report,
        preparation.dedupe_first,
        profiling.profile_columns,
        sampling.assign_folds,
    ],
)
def test_plans_avoid_single_partition_cross_joins_and_python_udfs(spark, sliced, query):
    plan = get_physical_plan(query(spark, data_dir("sf0.001")))
    assert not [
        node
        for node in ("SinglePartition", "Cartesian", "NestedLoop", "BatchEvalPython")
        if node in plan
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(evaluation.uplift_curve(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(t, [0,1]), In(y, [0,1])]" in plan
    assert "train_score" not in plan


def test_value_domains_applies_window_limit_before_shuffle(spark):
    assert "row_number(), 50, Partial" in get_physical_plan(
        profiling.value_domains(spark, data_dir("sf0.001"))
    )
