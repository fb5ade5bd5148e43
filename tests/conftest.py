"""Shared fixtures: a small Spark session and the test input tables."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hoplake.session import session_settings
from hoplake.sources.lake import Lake
from tests.odd_tables import generate_edge_case_tables
from tests.rows import as_table, write_tables

pytest.register_assert_rewrite("tests.comparing")

_REPO_ROOT = str(Path(__file__).resolve().parents[1])


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Failed tasks are retried, as on a cluster. The session time zone is far from UTC to expose
    # code that depends on it.
    settings = session_settings() | {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.executorEnv.PYTHONPATH": _REPO_ROOT,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        # Skipping checksum files halves the time needed to write many small directories.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """A new, empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def table(spark):
    """A factory that builds a DataFrame from an input table name or schema and dict rows."""
    return partial(as_table, spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A directory of generated sample tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder with sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """A directory of small tables that cover edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """The input directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
