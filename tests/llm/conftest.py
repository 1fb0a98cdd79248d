"""Shared corpus and Spark configuration fixtures for the corpus operator tests."""

import duckdb
import pytest

from gradeloom.llm import frames
from tests.support import sql_settings


@pytest.fixture(scope="session")
def corpus(test_data):
    """Return the path to a test corpus of 1,000 documents, plus pages and embeddings."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
    return lambda query: connection.sql(query).to_arrow_table()


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a large corpus."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
