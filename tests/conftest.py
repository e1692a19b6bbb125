from __future__ import annotations

import os

import pytest

from tests.helpers import write_landing
from tests.odd_rows import generate_edge_case_tables
from waxledger.runtime.session import local_builder
from waxledger.sources.store import Store

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Disable the JVM's optimizing (C2) JIT compiler, which would cost more time than it saves.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    ),
}


@pytest.fixture(scope="session")
def spark():
    builder = local_builder(cores=8, memory="6g").config(map=TEST_SPARK_CONF)
    # Use a time zone with DST to expose jobs that don't preserve wall-clock timestamps.
    session = builder.config(
        "spark.sql.session.timeZone", "America/New_York"
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
