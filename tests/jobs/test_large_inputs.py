"""Tests for disk and runtime optimizations on large inputs, with thresholds scaled down to the test data."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradeloom import runtime
from gradeloom.examples import nesting
from gradeloom.jobs import changes, documents, wide
from gradeloom.jobs.changes import sql as changes_sql
from gradeloom.jobs.documents import sql as documents_sql
from gradeloom.jobs.documents.sets import GRADES
from gradeloom.jobs.wide import sql as wide_sql
from gradeloom.operators import relational
from gradeloom.operators.numbering import number_rows
from gradeloom.sources.manifest import Manifest
from gradeloom.sources.schemas import WIDE_KEY
from gradeloom.sources.versioned import VersionedTable
from gradeloom.sources.wide_tables import BY_PROGRAM, BY_TERM, LAYOUTS, WideTable
from tests.jobs.test_footprint import count_exchanges
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_data_file_mtimes,
    get_physical_plan,
    sql_settings,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(runtime, "LARGE_INPUT_BYTES", 0)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    dfs_by_table = {}
    original_write = VersionedTable._write

    def spy_write(table, df):
        dfs_by_table[table.path.rpartition("/")[2]] = df
        return original_write(table, df)

    monkeypatch.setattr(VersionedTable, "_write", spy_write)
    return dfs_by_table


def test_match_group_does_not_shuffle_full_documents(spark, awkward, written):
    assert_same_table(
        documents.match_group(spark, awkward.folder),
        awkward.sql(documents_sql.GROUP_MATCHES),
    )
    assert count_exchanges(written["alt_grades"], "group_id_bucket") == 0


def test_match_history_does_not_shuffle_full_documents(spark, awkward, written):
    assert_same_table(
        documents.match_history(spark, awkward.folder),
        awkward.sql(documents_sql.HISTORY_MATCHES),
    )
    assert count_exchanges(written["alt_grades"], "group_id_bucket") == 0


def test_document_workloads_do_not_shuffle_full_documents(spark, awkward, written):
    assert_same_table(
        documents.run_document_workloads(spark, awkward.folder),
        awkward.sql(documents_sql.FILTER_SIZES),
    )
    assert count_exchanges(written["alt_grades"], "group_id_bucket") == 0


def scans_wide_table(df):
    return bool(re.search(r"ReadSchema: .*grades_\d", get_physical_plan(df)))


def test_upsert_merges_and_sorts_staged_cells_in_one_shuffle_per_table(
    spark, awkward, written
):
    assert_same_table(
        wide.upsert_wide_tables(spark, awkward.folder),
        awkward.sql(wide_sql.UPSERTED_CELLS),
    )
    for layout in LAYOUTS:
        assert count_exchanges(written[layout.name], "grade") == 1
        assert not scans_wide_table(written[layout.name])


@pytest.mark.parametrize(
    "layout", [BY_PROGRAM, BY_TERM], ids=lambda layout: layout.name
)
def test_upsert_supersedes_staged_cells(spark, tmp_path, layout):
    table = WideTable(spark, tmp_path, layout)
    label = "grades_1_ñ"
    table.create([label])
    initial_df, updates_df = (
        spark.createDataFrame(
            [(1, 1, 1, 2020, 1, 1, label, grade)], table.cells().schema
        )
        for grade in (4.0, 2.0)
    )
    table.truncate_reload(initial_df, [label])
    with table.staged(terms := table.store.slices_of(initial_df)) as staged_table:
        assert_same_table(staged_table.cells(terms), initial_df.toArrow())
        staged_table.upsert(updates_df, [label], terms)
        assert_same_table(staged_table.cells(terms), updates_df.toArrow())


@pytest.fixture
def staged(monkeypatch):
    """Capture each materialized DataFrame, paired with the DataFrame that reads it back."""
    staged_pairs = []
    original_write = runtime._written_to

    def spy_write(scratch, df):
        staged_df = original_write(scratch, df)
        staged_pairs.append((df, staged_df))
        return staged_df

    monkeypatch.setattr(runtime, "_written_to", spy_write)
    return staged_pairs


def test_relabel_joins_stored_cells_to_new_codes_once(spark, awkward, staged):
    columns_df = changes.relabel_recoded_courses(spark, awkward.folder)
    assert (
        sum(any(BY_TERM.name in path for path in df.inputFiles()) for df, _ in staged)
        == 1
    )
    assert_same_table(columns_df, awkward.sql(changes_sql.RELABELLED_COLUMNS))


@pytest.fixture
def many_tasks(spark, awkward, monkeypatch):
    """Force more than one task per core and return the plan fragment of the resulting fact table shuffle."""
    cores = spark.sparkContext.defaultParallelism
    input_bytes = Path(awkward.folder, "grades_fact.parquet").stat().st_size
    monkeypatch.setattr(runtime, "INPUT_BYTES_PER_TASK", input_bytes // (cores + 1))
    return f", {2 * cores}), REPARTITION_BY_NUM"


def assert_sorted_by_key(df):
    keys_per_file = [
        pq.read_table(path, columns=list(WIDE_KEY)).drop_null()
        for path in df.inputFiles()
    ]
    assert sum(keys.num_rows for keys in keys_per_file) > len(keys_per_file)
    assert all(
        keys == keys.sort_by([(name, "ascending") for name in WIDE_KEY])
        for keys in keys_per_file
    )


def test_flat_grades_scales_partitions_with_input_size(spark, awkward, many_tasks):
    flat_df = nesting.flat_grades(spark, awkward.folder)
    assert many_tasks in get_physical_plan(flat_df)
    assert count_exchanges(flat_df, "professor_id") == 2
    assert_same_table(flat_df, awkward.sql(documents_sql.GRADE_DOCUMENTS))


def test_migration_stages_cells_sorted_by_key(spark, awkward, staged):
    assert_same_table(
        wide.migrate_wide_tables(spark, awkward.folder),
        awkward.sql(wide_sql.MIGRATED_CELLS),
    )
    [(_, staged_df)] = staged
    assert_sorted_by_key(staged_df)


def test_number_rows_does_not_reshuffle_range_partitioned_rows(spark):
    df = spark.range(500, numPartitions=4).selectExpr(
        "0 AS load", "id * 7 % 500 AS value"
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        numbered_df = number_rows(df, ["load"], ["value"], large_group_rows=50)
        assert not re.search(
            r"\) Exchange\nInput .*\bvalue#.*\brange_no#",
            get_physical_plan(numbered_df),
        )
        assert_same_rows(
            numbered_df, [(0, value, value + 1, 500) for value in range(500)]
        )


def test_nested_students_scales_partitions_with_input_size(spark, awkward, many_tasks):
    nested_df = nesting.nested_students(spark, awkward.folder)
    assert many_tasks in get_physical_plan(nested_df)
    assert count_exchanges(nested_df, "professor_id") == 2
    assert_same_table(nested_df, awkward.sql(documents_sql.STUDENT_DOCUMENTS))


def test_wide_workloads_shuffle_sorted_cells_once_per_table(
    spark, awkward, staged, written
):
    assert_same_table(
        wide.run_wide_workloads(spark, awkward.folder),
        awkward.sql(wide_sql.STATEMENT_SIZES),
    )
    assert [count_exchanges(df, "grade") for df in written.values()] == [1, 1]
    assert_sorted_by_key(staged[0][1])


def assert_written_in_passes(spark, output_dir):
    parts = GRADES.table(spark, output_dir).current().parts
    assert len(parts) > 1 and sorted(
        slice_id for part in parts for slice_id in part.slices
    ) == list(range(8))


def test_match_history_after_multi_pass_write(spark, awkward, tmp_path):
    matched_df = documents.match_history(spark, awkward.folder, tmp_path)
    assert_same_table(matched_df, awkward.sql(documents_sql.HISTORY_MATCHES))
    assert_written_in_passes(spark, tmp_path)
    stored_df = GRADES.scan(spark, tmp_path)
    assert (
        Manifest(spark, str(tmp_path)).entries()[GRADES.name]["documents"]
        == stored_df.count()
    )
    GRADES.merge(matched_df, lambda df: df, tmp_path)
    assert_same_table(
        GRADES.scan(spark, tmp_path), awkward.sql(documents_sql.GRADE_DOCUMENTS)
    )


def test_multi_pass_write_is_atomic(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(ZeroDivisionError):
        table.replace_in_passes([[1], [0]], lambda slices: spark.range(5 // slices[0]))
    assert_same_rows(table.read(), [(0,)])


def test_document_workloads_after_multi_pass_write(spark, awkward, tmp_path):
    sizes_df = documents.run_document_workloads(spark, awkward.folder, tmp_path)
    assert_same_table(sizes_df, awkward.sql(documents_sql.FILTER_SIZES))
    assert_written_in_passes(spark, tmp_path)


def test_multi_pass_write_uses_decreasing_pass_sizes_and_high_compression(
    spark, typical, tmp_path
):
    sizes_df = documents.run_document_workloads(spark, typical.folder, tmp_path)
    assert_same_table(sizes_df, typical.sql(documents_sql.FILTER_SIZES))
    assert [part.slices for part in GRADES.table(spark, tmp_path).current().parts] == [
        [0, 1, 2],
        [3, 4],
        [5],
        [6],
        [7],
    ]
    file_contents = [
        path.read_bytes() for path in get_data_file_mtimes(tmp_path / GRADES.name)
    ]
    fast_compressed = [
        gzip.compress(gzip.decompress(content), compresslevel=3)
        for content in file_contents
    ]
    assert sum(map(len, file_contents)) < 0.95 * sum(map(len, fast_compressed))


@pytest.fixture
def crowded_groups(spark, monkeypatch):
    """Make groups span multiple blocks and configure too few shuffle partitions, regardless of core count."""
    monkeypatch.setattr(relational, "BLOCK_FACTS", 2)
    with sql_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        yield


def assert_group_join_partitioning(plan_fragment, df):
    assert re.search(
        rf"course_id#\w+, group_id#\w+, block#\w+{re.escape(plan_fragment)}",
        get_physical_plan(df),
    )


def test_flat_grades_group_join_scales_partitions_with_input_size(
    spark, awkward, many_tasks, crowded_groups
):
    flat_df = nesting.flat_grades(spark, awkward.folder)
    assert_group_join_partitioning(many_tasks, flat_df)
    assert_same_table(flat_df, awkward.sql(documents_sql.GRADE_DOCUMENTS))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_min_partitions_splits_hot_and_null_keys_and_preserves_rows(
    spark, monkeypatch, how
):
    monkeypatch.setattr(relational, "BLOCK_FACTS", 10)
    facts_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    duplicate_keys_df = spark.range(1200).selectExpr(
        "nullif(id % 600, 1) AS key", "id AS value"
    )
    joined_df = relational.join_with_min_partitions(
        facts_df,
        duplicate_keys_df,
        ["key"],
        F.col("id"),
        32,
        keep_unmatched=how == "left",
    )
    assert_same_table(joined_df, facts_df.join(duplicate_keys_df, "key", how).toArrow())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_nested_students_group_join_scales_partitions_with_input_size(
    spark, awkward, many_tasks, crowded_groups
):
    nested_df = nesting.nested_students(spark, awkward.folder)
    assert_group_join_partitioning(many_tasks, nested_df)
    assert_same_table(nested_df, awkward.sql(documents_sql.STUDENT_DOCUMENTS))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (wide.run_wide_workloads, wide_sql.STATEMENT_SIZES),
        (wide.migrate_wide_tables, wide_sql.MIGRATED_CELLS),
    ],
    ids=["workloads", "migration"],
)
def test_label_join_scales_partitions_with_input_size(
    spark, awkward, staged, many_tasks, crowded_groups, job, expected
):
    assert_same_table(job(spark, awkward.folder), awkward.sql(expected))
    assert_group_join_partitioning(many_tasks, staged[0][0])
