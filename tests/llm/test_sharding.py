"""Tests that histogram sort produces sorted shards balanced by byte size with a single shuffle."""

import random
import zlib
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import queries, sharding
from gradeloom.llm.sharding import shard_by_bytes
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

ROW_SCHEMA = "name string, id long, size long"


def collect_in_slot_order(sharded_df):
    """Collect rows sorted by shard and slot, asserting that each shard's slots are contiguous from zero."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


def get_max_boundary_error(rows, num_shards):
    """Return the maximum distance, in bytes, between a shard boundary and its ideal offset."""
    end_offsets = list(
        accumulate(
            sum(row.size for row in rows if row.shard == shard)
            for shard in range(num_shards)
        )
    )
    return max(
        abs(offset - end_offsets[-1] * i / num_shards)
        for i, offset in enumerate(end_offsets, 1)
    )


def test_report_assigns_all_documents_to_balanced_shards(spark, corpus, corpus_sql):
    report = queries.document_shards(spark, corpus)
    plan = get_physical_plan(report)
    rows = collect_in_slot_order(report)
    texts = {
        doc_id: text.encode()
        for doc_id, text in collect_sorted_rows(
            corpus_sql("SELECT doc_id, text FROM documents")
        )
    }
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert get_max_boundary_error(rows, 8) <= max(row.size for row in rows) / 2
    assert plan.count(") Exchange") == 1 and "Python" not in plan


def test_hot_key_is_split_within_tolerance_and_shards_span_multiple_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_PROBES", 1)
    rng = random.Random(1)
    names = ["hot"] * 4 + ["", "a", "a\x00", "ab", "é", "𠮷", "z" * 500, None]
    input_rows = [(rng.choice(names), i - 2000, rng.randrange(20)) for i in range(5000)]
    sharded_df = shard_by_bytes(
        table(spark, input_rows, ROW_SCHEMA),
        ["name", "id"],
        F.col("size"),
        5,
        0.01,
        range_bytes=2500,
    )
    rows = collect_in_slot_order(sharded_df.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in rows] == sorted(
        input_rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    assert get_max_boundary_error(rows, 5) <= 0.01 * sum(row.size for row in rows) / 5
    assert len({row.task for row in rows}) == 20


def test_handles_edge_case_rows(spark):
    input_rows = [
        ("x", None, None),
        ("x", -(2**63), -5),
        ("x", 1, 10**15),
        ("x", 1, 10**15),
        ("x", 2**63 - 1, 1),
    ]
    df = add_conflicting_columns(
        table(spark, input_rows, ROW_SCHEMA), "key range sort_key slot"
    )
    rows = collect_in_slot_order(shard_by_bytes(df, ["id"], F.col("size"), 8))
    assert [row[:3] for row in rows] == input_rows
    assert rows[2].shard == rows[3].shard
    assert_conflicting_columns_preserved(rows, "key range sort_key")


def test_oversized_rows_do_not_inflate_partition_count(spark):
    oversized_df = table(spark, [("x", i, 10**15) for i in range(6)], ROW_SCHEMA)
    assert (
        shard_by_bytes(oversized_df, ["id"], F.col("size"), 3).rdd.getNumPartitions()
        <= 6
    )


@pytest.mark.parametrize("given", [[], [("only", 1, 0)]])
def test_handles_empty_and_zero_byte_input(spark, given):
    sharded_df = shard_by_bytes(
        table(spark, given, ROW_SCHEMA), ["id"], F.col("size"), 3
    )
    assert_same_rows(sharded_df.drop("shard"), [(*row, 0) for row in given])
