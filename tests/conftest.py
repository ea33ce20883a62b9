"""Shared fixtures: the Spark session, Spark config overrides and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from ledgermill.operators.skew import ROWS_PER_TASK_CONF
from ledgermill.plans.setup import init_store
from ledgermill.runtime import CHECKPOINT_DIR_KEY, build_session
from ledgermill.sources.settings_files import read_categories
from ledgermill.sources.store import Store
from tests import awkward


def pytest_addoption(parser) -> None:
    parser.addoption(
        "--all-trees", action="store_true", help="train full-size boosted models"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        # Checksum files would double the cost of the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "3g",
        # The optimizing JIT compiler is not worth its overhead on a few hundred rows.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Start outside the repository so that Python workers cannot import this package, as on a cluster.
    with chdir(work_dir):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(work_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Lower the rows-per-task threshold so that small tables exercise the skew-handling paths."""
    spark.conf.set(ROWS_PER_TASK_CONF, "16")
    yield
    spark.conf.unset(ROWS_PER_TASK_CONF)


@pytest.fixture
def few_rows(spark) -> Iterator[None]:
    """Avoid whole-stage codegen and empty-task overhead in multi-step jobs on tiny inputs."""
    overrides = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.wholeStage": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def large_tables(spark) -> Iterator[None]:
    """Lower the broadcast threshold so that tables of a few thousand rows exceed it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def whole_paths(spark) -> Iterator[None]:
    """Prevent Spark from truncating scan paths in query plans."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def bare_store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def store(bare_store) -> Store:
    """Return a store initialized with all tables and the default categories."""
    init_store(bare_store, read_categories(bare_store.spark))
    return bare_store


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir
