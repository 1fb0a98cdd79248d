"""Shared Spark session and warehouse fixtures."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.support import Dataset

# The tests run thousands of short queries, so compilation and bookkeeping overhead outweighs execution time.
SHORT_QUERY_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
        # Without its native library, Hadoop starts a process for every file and folder that it creates.
        " -Djdk.lang.Process.launchMechanism="
        + ("VFORK" if sys.platform == "linux" else "POSIX_SPAWN")
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.ui.explainMode": "simple",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        # Use a non-UTC time zone to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Bogota")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SHORT_QUERY_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(test_data):
    """A realistic warehouse with about 70,000 fact rows."""
    return Dataset(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Dataset.of(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def ungraded(tmp_path_factory):
    """A warehouse with dimensions but no facts, grade updates or raw JSON lines."""
    tables = make_edge_case_tables()
    for name in (
        "grades_fact",
        "grade_updates",
        "student_json_lines",
        "grade_json_lines",
    ):
        del tables[name]
    return Dataset.of(tmp_path_factory.mktemp("ungraded"), **tables)


@pytest.fixture(params=["typical", "awkward", "ungraded"])
def dataset(request):
    return request.getfixturevalue(request.param)
