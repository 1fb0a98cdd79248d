"""Tests for atomic commits to versioned tables."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gradeloom.sources.jsonl import scan_documents, write_jsonl
from gradeloom.sources.versioned import CommitBarrier, VersionedTable
from tests.support import (
    Outage,
    assert_same_rows,
    get_data_file_mtimes,
    outage_while_writing,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    """Create a versioned table with ids 0 to 29, ten per slice."""
    versioned_table = VersionedTable(
        spark, tmp_path / "numbers", slice_by=F.expr("id DIV 10")
    )
    versioned_table.replace(spark.range(30), origin="fixture")
    return versioned_table


def collect_ids(df):
    return [row[0] for row in collect_sorted_rows(df)]


def test_replace_supports_query_on_same_table(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id < 2"))
    assert collect_ids(table.read()) == [0, 1]
    assert collect_ids(snapshot_df) == list(range(30))
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(F.isnull(F.assert_true(F.col("id") < 8))),
            origin="failure",
        )
    assert collect_ids(table.read()) == list(range(30))
    assert table.notes() == {"origin": "fixture"}


def test_second_commit_of_concurrent_writes_fails(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(spark.range(1), check=lambda _: table.replace(spark.range(2)))
    assert collect_ids(table.read()) == [0, 1]


def test_write_from_stale_snapshot_does_not_overwrite_newer_commit(spark, table):
    pinned_table = table.pinned()
    merged_df = pinned_table.read().union(spark.range(1))
    table.append(spark.range(99, 100))
    with pytest.raises(FileExistsError):
        pinned_table.replace(merged_df)
    assert collect_ids(table.read()) == [*range(30), 99]


def test_commit_barrier_fails_to_open_after_conflicting_write(spark, table, tmp_path):
    barrier = CommitBarrier(spark, tmp_path, "load")
    table.pinned(barrier).replace(spark.range(1))
    table.append(spark.range(99, 100))
    with pytest.raises(FileExistsError):
        barrier.open()
    assert collect_ids(table.read()) == [*range(30), 99]


def test_slice_compaction_preserves_data_and_metadata(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, slice_by=F.col("id"))
    for batch_id in range(3):
        table.append(spark.range(2), [0, 1], piece_no=batch_id)
        table.gather_slices([0, 1], most_folders=2)
    assert (collect_ids(table.read()), len(table.folders()), table.notes()) == (
        [0, 0, 0, 1, 1, 1],
        1,
        {"piece_no": 2},
    )


def test_replace_slices_preserves_existing_files_and_allows_new_columns(
    spark, table, tmp_path
):
    original_mtimes = get_data_file_mtimes(tmp_path)
    table.replace_slices(spark.range(10, 12).withColumn("note", F.lit("new")), [1, 2])
    assert_same_rows(
        table.read(), [*((i, None) for i in range(10)), (10, "new"), (11, "new")]
    )
    assert original_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_read_prunes_folders_by_slice(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, slice_by=F.col("id"))
    for slice_ids in ([1, 2], [2, 3], [4]):
        table.append(
            spark.range(5, numPartitions=1).filter(F.col("id").isin(slice_ids)),
            slice_ids,
        )
    assert collect_ids(table.read([2])) == [2, 2]
    assert len(table.read([2]).inputFiles()) == 2
    assert collect_ids(table.read([9])) == []


def test_uncommitted_first_export_is_not_readable(spark, tmp_path):
    with outage_while_writing("set"), pytest.raises(Outage):
        write_jsonl(spark.range(3), tmp_path / "set")
    with pytest.raises(FileNotFoundError):
        scan_documents(spark, tmp_path / "set", {"id": "bigint"})


def test_write_jsonl_uses_utf8_and_preserves_nulls_and_nested_arrays(spark, tmp_path):
    schema = "z string, a int, items array<struct<grade: double>>"
    output_table = write_jsonl(
        spark.createDataFrame([("Ñ\n𠮷", None, [(4.0,), (None,)])], schema), tmp_path
    )
    written_bytes = b"".join(
        path.read_bytes()
        for path in get_data_file_mtimes(Path(*output_table.folders()))
    )
    assert (
        written_bytes.decode()
        == '{"z":"Ñ\\n𠮷","a":null,"items":[{"grade":4.0},{"grade":null}]}\n'
    )


def test_scan_documents_reads_unversioned_files_and_fails_on_malformed_records(
    spark, tmp_path
):
    (tmp_path / "good.json").write_text('{"id": 1}\n{"id": null}\n')
    assert_same_rows(scan_documents(spark, tmp_path, {"id": "bigint"}), [(1,), (None,)])
    # A deliberately malformed test record.
    (tmp_path / "damaged.json").write_text('{"id": "one"}\n')
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        scan_documents(spark, tmp_path, {"id": "bigint"}).collect()
