from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import feeds
from waybill.session import build_session
from waybill.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many short jobs, which finish faster with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("waybill-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "a lake"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_feed() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_feed() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_feed() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    return feeds.write_feed(
        tmp_path_factory.mktemp("odd"), feeds.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def skewed_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    return feeds.write_feed(
        tmp_path_factory.mktemp("skewed"), feeds.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    return feeds.write_feed(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def feed(request: pytest.FixtureRequest) -> str:
    """Return the directory of the parametrised feed: small, medium, large, odd, skewed or empty."""
    return request.getfixturevalue(f"{request.param}_feed")
