"""Tests for wide table storage layout, reruns, failures and recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gradeloom.jobs import wide
from gradeloom.jobs.wide import sql
from gradeloom.sources.versioned import VersionedTable
from gradeloom.sources.wide_tables import (
    BY_STUDENT,
    BY_TERM,
    LAYOUTS,
    WideTable,
    pin_to_same_load,
    register_views,
    read_stored_cells,
    wide_tables,
)
from tests.support import (
    Outage,
    assert_same_rows,
    assert_same_table,
    get_data_file_mtimes,
    count_scanned_files,
    outage_while_writing,
    get_physical_plan,
)

UNUSED_SOURCE_PATH = "a folder that is never read"
TERM_2021_1 = 2021 * 2


@pytest.fixture(scope="module")
def migrated(spark, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("migrated")
    wide.migrate_wide_tables(spark, awkward.folder, output_dir)
    return output_dir


@pytest.fixture
def namespace(migrated, tmp_path):
    """Return a copy of the migrated namespace that the test can safely modify."""
    return shutil.copytree(migrated, tmp_path / "namespace")


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.name)
def test_files_are_sorted_by_key_with_one_float_column_per_label(
    spark, awkward, migrated, layout
):
    labels = [
        label for (label,) in awkward.rows(f"SELECT label FROM ({sql.COLUMN_CATALOG})")
    ]
    table = WideTable(spark, migrated, layout)
    assert table.scan().dtypes[len(layout.columns) :] == [
        (label, "float") for label in labels
    ]
    for path in get_data_file_mtimes(Path(*table.store.folders())):
        rows = pq.ParquetFile(path).read().to_pylist()
        keys = [tuple(row[name] for name in layout.key if name in row) for row in rows]
        assert keys == sorted(set(keys))


def test_migration_quarantines_rejected_facts_and_reports_duplicates(
    spark, awkward, migrated
):
    quarantine_df = VersionedTable(spark, migrated / "quarantine/grades_fact").read()
    assert_same_table(quarantine_df, awkward.sql(sql.REJECTED_FACTS))
    duplicates_df = VersionedTable(spark, migrated / "reports/duplicate_cells").read()
    assert duplicates_df.count() == awkward.sql(sql.DUPLICATE_CELLS).num_rows > 0


def test_lookups_prune_partitions_without_reading_source(spark, awkward, migrated):
    terms_df = wide.lookup_terms(spark, UNUSED_SOURCE_PATH, migrated)
    students_df = wide.lookup_students(spark, UNUSED_SOURCE_PATH, migrated)
    for result_df, partition_column in (
        (terms_df, "year"),
        (students_df, "key_bucket"),
    ):
        [partition_filters] = [
            line
            for line in get_physical_plan(result_df).splitlines()
            if line.startswith("PartitionFilters")
        ]
        assert partition_column in partition_filters
    assert_same_table(terms_df, awkward.sql(sql.TERM_LOOKUP))
    assert_same_table(students_df, awkward.sql(sql.STUDENT_LOOKUP))


def test_avg_by_term_prunes_unused_columns(spark, migrated):
    plan = get_physical_plan(
        wide.avg_by_term(spark, UNUSED_SOURCE_PATH, migrated, ["grades_46_2025972"])
    )
    assert "ReadSchema: struct<grades_46_2025972:float>" in plan


def test_registered_views_support_sql_queries(spark, awkward, migrated):
    register_views(spark, migrated)
    terms_df = spark.sql("SELECT DISTINCT year, semester FROM grades_fact_v2")
    assert_same_rows(
        terms_df, awkward.rows(f"SELECT year, semester FROM ({sql.TERM_AVERAGES})")
    )


def test_migration_deletes_existing_rows_only_on_overwrite(
    spark, awkward, ungraded, namespace
):
    upserted_df = wide.migrate_wide_tables(
        spark, ungraded.folder, namespace, mode="upsert"
    )
    assert_same_table(upserted_df, awkward.sql(sql.MIGRATED_CELLS))
    assert wide.migrate_wide_tables(spark, ungraded.folder, namespace).isEmpty()


def test_failed_upsert_is_not_visible_and_rerun_succeeds(spark, awkward, namespace):
    pinned_tables = pin_to_same_load(wide_tables(spark, namespace))
    with outage_while_writing(BY_TERM.name), pytest.raises(Outage):
        wide.upsert_wide_tables(spark, awkward.folder, namespace)
    assert_same_table(
        read_stored_cells(wide_tables(spark, namespace)),
        awkward.sql(sql.MIGRATED_CELLS),
    )
    rerun_df = wide.upsert_wide_tables(spark, awkward.folder, namespace)
    assert_same_table(rerun_df, awkward.sql(sql.UPSERTED_CELLS))
    assert_same_table(read_stored_cells(pinned_tables), awkward.sql(sql.MIGRATED_CELLS))


def test_lookup_scans_one_bucket_and_reload_can_change_bucket_count(spark, namespace):
    table = WideTable(spark, namespace, BY_STUDENT)
    result_df = wide.lookup_students(spark, UNUSED_SOURCE_PATH, namespace, [2])
    assert count_scanned_files(result_df) == 1 < len(table.scan().inputFiles()) / 10
    table.truncate_reload(table.cells(), table.labels(), buckets=3)
    assert len(table.scan().inputFiles()) == 3
    assert_same_table(
        wide.lookup_students(spark, UNUSED_SOURCE_PATH, namespace, [2]),
        result_df.toArrow(),
    )
