"""Tests for the join and staging helpers shared by the corpus operators."""

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import frames
from gradeloom.llm.frames import SideTable
from gradeloom.llm.text import split_words
from tests.llm.support import table
from tests.support import assert_same_rows, get_physical_plan, sql_settings


def test_broadcasts_only_tables_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    assert SideTable.of(table(spark, [(1, "short"), (None, None)])).is_small
    assert not SideTable.of(
        table(spark, [([("x" * 1000,)],)], "nested array<struct<text: string>>")
    ).is_small
    assert SideTable.of(
        spark.range(9).groupBy("id").count().filter("count > 1")
    ).is_empty


@pytest.mark.usefixtures("without_broadcasts")
def test_join_lookup_distributes_skewed_key_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS source")
    lookup_table = SideTable.of(
        spark.range(20_000).selectExpr("id AS key", "-id AS name")
    )
    with sql_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = frames.join_lookup(
            skewed_df, F.col("source"), lookup_table, "found", F.col("id")
        )
        result = joined_df.select(
            "source", "found.name", F.spark_partition_id().alias("task")
        ).toArrow()
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 3000
    assert len(result) == 30_000
    assert all(
        row["name"] == (-row["source"] if row["source"] < 20_000 else None)
        for row in result.to_pylist()
    )


def test_stage_writes_to_checkpoint_dir_and_restores_config(spark):
    original_setting = spark.conf.get(frames.SHUFFLE_CLEANUP_CONF_KEY)
    staged_df = frames.stage(spark.range(9).repartition(2))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
    assert (staged_df.count(), spark.conf.get(frames.SHUFFLE_CLEANUP_CONF_KEY)) == (
        9,
        original_setting,
    )


def test_literal_table_does_not_require_python_workers(spark):
    rows = [('quote " and \\', 2**63 - 1), (None, None)]
    literal_df = frames.literal_table(spark, rows, "name string, value long")
    assert_same_rows(literal_df, rows)
    assert "RDD" not in get_physical_plan(literal_df)


def test_split_words_splits_only_on_ascii_whitespace(spark):
    texts_df = table(spark, enumerate([" a\tb\x0b\x0cc\r\n\nd  e f\x1cg ", "", None]))
    assert_same_rows(
        texts_df.select("doc_id", split_words(F.col("text"))),
        [(0, [*"abcd", "e f\x1cg"]), (1, []), (2, [])],
    )
