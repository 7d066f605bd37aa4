"""Tests for model bundles and for batch and streaming scoring."""

import datetime
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest

from liftscope.learning.effect_learners import SLearner, TLearner
from liftscope.learning.spark_models import SparkModels
from liftscope.operators import preprocessing
from liftscope.operators.preprocessing import Preprocessor
from liftscope.plans.bundle import Bundle
from liftscope.plans.config import AnalysisConfig
from liftscope.plans.explain import explain_bundle
from liftscope.plans.refit import fit_bundle
from liftscope.queries import scoring
from liftscope.sources import storage
from liftscope.sources.outputs import Folder, get_latest_version
from liftscope.streaming.files import append_batch, read_file_stream
from liftscope.streaming.monitoring import monitor_schema
from liftscope.streaming.scoring import encode_stream, score_stream
from tests.support import data_dir, to_pandas, setting, values


@pytest.fixture(scope="module")
def bundle(spark, experiment, tmp_path_factory) -> Bundle:
    """Return a bundle with two models and no champion."""
    path = str(tmp_path_factory.mktemp("bundles") / "planted_v1")
    fit_bundle(experiment, AnalysisConfig((SLearner(), TLearner())), path)
    return Bundle.load(spark, path)


def test_restarted_stream_encodes_skewed_category_with_large_lookup_table(
    spark, table, tmp_path, nothing_is_small
):
    input_dir, output_dir, checkpoint_dir, preprocessor_dir = (
        str(tmp_path / name) for name in ("inbox", "encoded", "state", "preprocessor")
    )
    train_df = spark.range(30_000).selectExpr(
        "id AS row_id", "IF(id % 2 = 1, 'hot', STRING(id)) AS level"
    )
    preprocessor = Preprocessor.fit(train_df, ["level"])
    preprocessor.save(Folder(spark, preprocessor_dir))
    requests = train_df.union(
        table([(-1, None), (-2, "new")], "row_id BIGINT, level STRING")
    )
    for batch_filter in ("row_id < 9000", "row_id >= 9000"):
        requests.where(batch_filter).write.parquet(input_dir, mode="append")
        stream_df = read_file_stream(spark, input_dir, requests.schema)
        # AQE would coalesce the partitions of such a small batch, regardless of key distribution.
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            encode_stream(
                stream_df, preprocessor_dir, output_dir, checkpoint_dir, keep=["row_id"]
            ).awaitTermination()
    actual = to_pandas(
        spark.read.parquet(output_dir).selectExpr("*", "_metadata.file_name AS task")
    ).sort_values("row_id")
    assert actual.level.tolist() == [
        -1,
        -1,
        0,
        *(1 if i % 2 else i // 2 + 1 for i in range(1, 30_000)),
    ]
    assert actual.task[actual.level == 1].nunique() > 2


def test_stream_distributes_skewed_unseen_category_and_joins_rare_categories(
    spark, tmp_path, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(preprocessing, "FREQUENT_LEVELS", 3)
    preprocessor = Preprocessor.fit(
        spark.range(200).selectExpr("id AS row_id", "STRING(id) AS job"), ["job"]
    )
    requests = spark.range(4000).selectExpr(
        "id AS row_id", "IF(id < 200, STRING(id), 'renamed') AS job"
    )
    requests.write.parquet(str(tmp_path / "in"))
    encoded_df = preprocessor.transform(
        spark.readStream.schema(requests.schema).parquet(str(tmp_path / "in")),
        ["row_id"],
    )
    writer = encoded_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).writeStream.trigger(availableNow=True)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        writer.start(
            str(tmp_path / "out"), checkpointLocation=str(tmp_path / "state")
        ).awaitTermination()
    actual = to_pandas(spark.read.parquet(str(tmp_path / "out"))).sort_values("row_id")
    assert actual.job.tolist() == [*range(200), *[preprocessing.UNSEEN_CODE] * 3800]
    assert actual.task.value_counts().max() < len(actual) / 4


def test_stream_distributes_skewed_category_that_was_rare_in_training(
    spark, tmp_path, nothing_is_small
):
    input_dir, output_dir, checkpoint_dir, preprocessor_dir = (
        str(tmp_path / name) for name in ("inbox", "encoded", "state", "preprocessor")
    )
    train_df = spark.range(200).selectExpr("id AS row_id", "STRING(id) AS job")
    Preprocessor.fit(train_df, ["job"]).save(Folder(spark, preprocessor_dir))
    spark.range(4000).selectExpr(
        "id AS row_id", "STRING(least(id, 199)) AS job"
    ).write.parquet(input_dir)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        encode_stream(
            read_file_stream(spark, input_dir, train_df.schema),
            preprocessor_dir,
            output_dir,
            checkpoint_dir,
        ).awaitTermination()
    actual = to_pandas(
        spark.read.parquet(output_dir).selectExpr("job", "_metadata.file_name AS task")
    )
    assert (
        sorted(actual.job) == [*range(199), *[199] * 3801]
        and actual.task.value_counts().max() < len(actual) / 2
    )


def test_append_batch_recovers_from_partial_write_without_duplicates(
    spark, tmp_path, monkeypatch
):
    batch_df = spark.range(90, numPartitions=3)
    folder = Folder(spark, str(tmp_path))
    original_move = storage.move

    def move_then_fail(*paths):
        original_move(*paths)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "move", move_then_fail)
        append_batch(batch_df, 0, lambda df: df, folder)
    for _ in range(2):
        append_batch(batch_df, 0, lambda df: df, folder)
        assert sorted(to_pandas(spark.read.parquet(folder.path)).id) == list(range(90))


@pytest.mark.parametrize("many_levels", [False, True])
def test_restarted_schema_monitor_counts_late_rows_once_by_utc_day(
    spark, experiment, table, tmp_path, many_levels, request
):
    if many_levels:
        request.getfixturevalue("nothing_is_small")
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "report", "state")
    )
    expected_schema = experiment.select("price", "region").schema
    preprocessor = Preprocessor.fit(experiment, ["region"])
    timestamps = {
        day: datetime.datetime(2025, 3, day, 23, 30, tzinfo=datetime.UTC)
        for day in (1, 20)
    }
    ddl = "at TIMESTAMP, price STRING, region STRING"
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        for batch in (
            [(timestamps[1], "1", "south"), (timestamps[20], None, None)],
            [(timestamps[1], "n/a", "moon")],
        ):
            table(batch, ddl).write.parquet(input_dir, mode="append")
            monitor_schema(
                read_file_stream(spark, input_dir, ddl),
                expected_schema,
                preprocessor,
                "at",
                output_dir,
                checkpoint_dir,
            ).awaitTermination()
    assert sorted(
        get_latest_version(spark, output_dir).read_table("report").collect()
    ) == [
        ("2025-03-01", "price", 2, 0, 1, 0),
        ("2025-03-01", "region", 2, 0, 0, 1),
        ("2025-03-20", "price", 1, 1, 0, 0),
        ("2025-03-20", "region", 1, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("query", "effect"),
    [
        (scoring.score_batch, "cate"),
        (scoring.score_stream, "cate"),
        (scoring.score_all_models, "cate_x_learner"),
        (scoring.score_multi_arm, "cate_t1"),
        (scoring.score_with_surrogate, "cate_t1"),
        (scoring.raw_extracts_to_scores, "cate"),
    ],
)
def test_all_requests_are_scored_and_high_premiums_have_higher_uplift(rows, effect):
    requests = (
        pd.read_parquet(f"{data_dir('sf0.01')}/scoring_requests.parquet")
        .set_index("request_id")
        .sort_index()
    )
    scores = rows.set_index("request_id").sort_index()
    assert scores.index.equals(requests.index) and np.isfinite(scores[effect]).all()
    premium = pd.to_numeric(requests.annual_premium, errors="coerce")
    assert (
        scores[effect][premium > 600].mean() - scores[effect][premium <= 600].mean()
        > 0.1
    )
    if "cate_t2" in scores:
        assert (
            scores.cate_t2.groupby(requests.tenure_months > 85).mean().diff()[True]
            > 0.1
        )
        assert (
            scores.treatment_confidence == (scores.cate_t1 - scores.cate_t2).abs()
        ).all()
