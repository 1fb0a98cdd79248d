"""Test the jobs' shuffles, broadcasts and disk usage."""

import gzip
import re

import pytest

from gradeloom.examples import nesting
from gradeloom.jobs import audits, documents, models, reports, wide
from gradeloom.jobs.audits import sql as audits_sql
from gradeloom.jobs.documents import sql
from gradeloom.jobs.estimates import sketches
from gradeloom.plans import documents as plans
from gradeloom.runtime import SHUFFLE_CLEANUP, freeing_shuffles
from gradeloom.sources.versioned import VersionedTable
from tests.support import (
    assert_same_table,
    get_data_file_mtimes,
    get_physical_plan,
    sql_settings,
)


@pytest.fixture
def large_dimensions(spark):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def last_written(monkeypatch):
    """The last DataFrame written to each table, keyed by table name."""
    dfs_by_table = {}
    original_write = VersionedTable._write

    def record_write(table, df):
        dfs_by_table[table.path.rpartition("/")[2]] = df
        return original_write(table, df)

    monkeypatch.setattr(VersionedTable, "_write", record_write)
    return dfs_by_table


def count_exchanges(df, column, node_type="Exchange"):
    """Count the exchanges (shuffles by default) in the physical plan whose input includes ``column``."""
    inputs = re.findall(
        rf"\) {node_type}\nInput \[\d+\]: (.*)", get_physical_plan(df.select("*"))
    )
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in inputs)


def assert_compressed(folder):
    contents = [path.read_bytes() for path in get_data_file_mtimes(folder)]
    assert (
        0
        < sum(map(len, contents))
        < sum(len(gzip.decompress(content)) for content in contents) / 2
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_write_ends(spark):
    first = freeing_shuffles(spark)
    second = freeing_shuffles(spark)
    with sql_settings(spark, {SHUFFLE_CLEANUP: "false"}):
        first.__enter__()
        with second:
            first.__exit__(None, None, None)
            assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
        assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_match_group_uses_compressed_files(spark, awkward, tmp_path):
    assert_same_table(
        documents.match_group(spark, awkward.folder, tmp_path),
        awkward.sql(sql.GROUP_MATCHES),
    )
    assert_compressed(tmp_path / "alt_grades")


def test_match_history_uses_compressed_files(spark, awkward, tmp_path):
    assert_same_table(
        documents.match_history(spark, awkward.folder, tmp_path),
        awkward.sql(sql.HISTORY_MATCHES),
    )
    assert_compressed(tmp_path / "alt_grades")


def test_document_workloads_use_compressed_files(spark, awkward, tmp_path):
    assert_same_table(
        documents.run_document_workloads(spark, awkward.folder, tmp_path),
        awkward.sql(sql.FILTER_SIZES),
    )
    assert_compressed(tmp_path / "alt_grades")


def test_publish_wide_tables_dry_run_writes_compressed_files(spark, awkward, tmp_path):
    wide.publish_wide_tables(spark, awkward.folder, tmp_path)
    assert_compressed(tmp_path / "published")


@pytest.mark.usefixtures("large_dimensions")
def test_layout_sizes_use_per_history_aggregates(spark, awkward):
    sizes_df = audits.document_layout_sizes(spark, awkward.folder)
    assert count_exchanges(sizes_df, "professor_id") == 0
    assert_same_table(sizes_df, awkward.sql(audits_sql.LAYOUT_SIZES))


@pytest.fixture
def many_tasks(awkward, monkeypatch):
    """Lower ``ATTEMPTS_PER_TASK`` and return the expected task count for the fact table."""
    [(fact_count,)] = awkward.rows("SELECT count(*) FROM grades_fact")
    monkeypatch.setattr(plans, "ATTEMPTS_PER_TASK", 2)
    return fact_count // 2 + 1


def test_shard_boundaries_partitions_scale_with_fact_count(
    spark, awkward, many_tasks, monkeypatch
):
    monkeypatch.setattr(sketches, "materialize", lambda df: df)
    assert f", {many_tasks}), REPARTITION_BY_NUM" in get_physical_plan(
        sketches.approx_shard_boundaries(spark, awkward.folder)
    )


@pytest.fixture(params=["ordinary students", "outsized students"])
def record_shuffles(request, large_dimensions, monkeypatch):
    """The expected record shuffle count: one by group and one by student, or one per step for skewed student keys."""
    if request.param == "ordinary students":
        return 2
    monkeypatch.setattr(plans, "LARGE_GROUP_ROWS", 1)
    return 4


def test_flat_document_deduplication_and_enrichment_share_one_shuffle(
    spark, awkward, record_shuffles
):
    flat_df = nesting.flat_grades(spark, awkward.folder)
    assert count_exchanges(flat_df, "professor_id") == record_shuffles
    assert_same_table(flat_df, awkward.sql(sql.GRADE_DOCUMENTS))


def test_attempt_numbering_and_enrichment_share_one_shuffle(
    spark, awkward, record_shuffles
):
    attempts_df = documents.grade_detail(spark, awkward.folder)
    assert count_exchanges(attempts_df, "professor_id") == record_shuffles
    assert_same_table(attempts_df, awkward.sql(sql.ATTEMPTS))


def test_attempt_choice_impact_partitions_scale_with_fact_count(
    spark, awkward, many_tasks
):
    impact_df = audits.attempt_choice_impact(spark, awkward.folder)
    assert f", {many_tasks}), REPARTITION_BY_NUM" in get_physical_plan(impact_df)
    assert count_exchanges(impact_df, "professor_id") == 1


def test_record_deduplication_and_nesting_share_one_shuffle(
    spark, awkward, record_shuffles
):
    nested_df = nesting.nested_students(spark, awkward.folder)
    assert count_exchanges(nested_df, "professor_id") == record_shuffles
    assert_same_table(nested_df, awkward.sql(sql.STUDENT_DOCUMENTS))


def test_recommend_courses_does_not_shuffle_history_course_pairs(spark, awkward):
    inputs = re.findall(
        r"Exchange\nInput (.*)",
        get_physical_plan(models.recommend_courses(spark, awkward.folder)),
    )
    assert inputs and not any(
        "academic_history_id#" in columns and "course_id#" in columns
        for columns in inputs
    )


def test_frequent_course_bundles_avoids_fp_growth(spark, awkward):
    assert "ExistingRDD" not in get_physical_plan(
        reports.frequent_course_bundles(spark, awkward.folder)
    )
