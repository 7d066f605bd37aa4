from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from liftscope.learning.training import TrainingSet
from liftscope.operators.ordering import WHOLE_GROUP_SETTING
from liftscope.runtime import BROADCAST_ROWS_SETTING, local_table
from liftscope.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import SYNTHETIC_FEATURES, data_dir, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark: SparkSession) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(local_table, spark)


@pytest.fixture(scope="module")
def tables_dir() -> str:
    """Return the input directory for a module's queries; its tables are large enough for models to learn the signal."""
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, tables_dir: str
) -> dict[Callable, Future[pa.Table]]:
    """Run all queries used by the module's selected tests and return their futures.

    On small tables, query planning dominates the runtime, so the queries run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, tables_dir).toArrow(), query
            )
            for query in queries
        }


@pytest.fixture
def result(results: dict[Callable, Future[pa.Table]], query: Callable) -> pa.Table:
    """Return the result of the test's ``query`` parameter."""
    return results[query].result()


@pytest.fixture
def rows(result: pa.Table) -> pd.DataFrame:
    return result.to_pandas()


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Force the large-group code path, even for tiny groups."""
    with setting(spark, WHOLE_GROUP_SETTING, "1"):
        yield


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Make every table fail the broadcast size check."""
    with setting(spark, BROADCAST_ROWS_SETTING, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir("sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def planted() -> pd.DataFrame:
    """Generate a synthetic experiment with a known treatment ``effect`` that depends on price and region.

    Wealth is a confounder: it raises both the outcome and the propensity, so the naive difference in means is biased.
    """
    rng, n_rows = np.random.default_rng(0), 12_000
    pdf = pd.DataFrame(
        {
            "row_id": np.arange(n_rows) * 3,
            "price": rng.uniform(0, 100, n_rows),
            "wealth": rng.normal(size=n_rows),
            "noise": np.where(
                rng.random(n_rows) < 0.1, np.nan, rng.normal(size=n_rows)
            ),
            "year": 2024,
            "region": rng.choice(["north", "south", "west", None], n_rows),
        }
    )
    pdf.loc[::500, "noise"] = np.inf
    pdf["effect"] = np.where(pdf.price > 50, 0.3, -0.1) + 0.15 * (pdf.region == "south")
    pdf["t"] = (rng.random(n_rows) < np.where(pdf.wealth > 0, 0.7, 0.3)).astype("int32")
    pdf["y"] = (
        rng.random(n_rows) < np.where(pdf.wealth > 0, 0.5, 0.15) + pdf.t * pdf.effect
    ).astype("int32")
    return pdf


@pytest.fixture(scope="session")
def experiment(
    spark: SparkSession, planted: pd.DataFrame, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return the synthetic experiment as a Parquet-backed DataFrame, without the ground-truth effect."""
    path = tmp_path_factory.mktemp("planted") / "experiment.parquet"
    planted.drop(columns="effect").to_parquet(path)
    return spark.read.parquet(str(path))


@pytest.fixture(scope="session")
def training(experiment: DataFrame) -> TrainingSet:
    return TrainingSet.build(experiment, SYNTHETIC_FEATURES, folds=3)
