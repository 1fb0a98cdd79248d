"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from gradeloom import streaming
from gradeloom.sources.versioned import VersionedTable
from gradeloom.streaming import sql
from gradeloom.streaming.consumer import append_once
from gradeloom.streaming.monitoring import DailyPostings
from tests.awkward import FEED_START, make_edge_case_tables
from tests.support import (
    Dataset,
    assert_same_rows,
    assert_same_table,
    outage_while_writing,
    write_table,
)

# Each entry is (job, last table it writes, SQL for the expected result).
POSTING_JOBS = [
    (streaming.stream_wide_upsert, "wide_grades", sql.LATEST_POSTED_CELLS),
    (streaming.stream_term_averages, "averages", sql.CURRENT_TERM_AVERAGES),
    (streaming.stream_grade_documents, "quarantine", sql.POSTED_DOCUMENTS),
    (streaming.stream_daily_postings, "daily_postings", sql.DAILY_FIGURES),
    (streaming.stream_grading_sessions, "grading_sessions", sql.GRADING_SESSIONS),
    (streaming.stream_verdict_reversals, "reversal_alerts", sql.REVERSED_VERDICTS),
]


def run_out_of_order_with_outage(
    spark, dataset, base_dir, job, source_table, failing_table
):
    """Run a job on three batches of randomly ordered rows, injecting a write failure in the second."""
    rows = make_edge_case_tables()[source_table]
    random.Random(7).shuffle(rows)

    def run_job():
        return job(spark, dataset.folder, base_dir / "output", base_dir / "landing")

    for batch_id in range(3):
        write_table(
            base_dir / "landing" / f"{batch_id}.parquet",
            source_table,
            rows[batch_id::3],
        )
        if batch_id == 0:
            run_job()
        elif batch_id == 1:
            with outage_while_writing(failing_table), pytest.raises(
                StreamingQueryException, match="Outage"
            ):
                run_job()
    return run_job()


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    POSTING_JOBS,
    ids=[case[0].__name__ for case in POSTING_JOBS],
)
def test_out_of_order_postings_are_processed_exactly_once(
    spark, awkward, tmp_path, job, table, expected
):
    result_df = run_out_of_order_with_outage(
        spark, awkward, tmp_path, job, "grade_updates", table
    )
    assert_same_table(result_df, awkward.sql(expected))


def test_out_of_order_raw_lines_are_processed_exactly_once(spark, awkward, tmp_path):
    job = streaming.stream_document_import
    result_df = run_out_of_order_with_outage(
        spark, awkward, tmp_path, job, "student_json_lines", "quarantine"
    )
    assert_same_table(
        result_df, job(spark, awkward.folder, tmp_path / "in_order").toArrow()
    )
    actual, expected = (
        VersionedTable(spark, tmp_path / run_dir / "quarantine")
        for run_dir in ("output", "in_order")
    )
    assert_same_table(actual.read(), expected.read().toArrow())


def test_each_posting_is_stored_or_quarantined_exactly_once_across_reruns(
    spark, awkward, tmp_path
):
    streaming.stream_grade_documents(spark, awkward.folder, tmp_path)
    stored_df = streaming.stream_grade_documents(
        spark, awkward.folder, tmp_path
    ).select("update_id")
    quarantined_df = (
        VersionedTable(spark, tmp_path / "quarantine").read().select("update_id")
    )
    assert_same_table(
        stored_df.union(quarantined_df),
        awkward.sql("SELECT DISTINCT update_id FROM grade_updates"),
    )


def test_resumed_backfill_includes_late_rows_with_lower_ids(spark, tmp_path):
    for ids in ([10, 30], [10, 20, 30, 31]):
        source = Dataset.of(
            tmp_path / f"source{len(ids)}",
            grade_updates=[
                {
                    "update_id": n,
                    "batch_no": 1,
                    "posted_at": FEED_START,
                    "program_id": 1,
                }
                for n in ids
            ],
            student_json_lines=[
                {"line_id": n, "line_text": '{"student_id": 1}'} for n in ids
            ],
        )
        assert streaming.stream_daily_postings(
            spark, source.folder, tmp_path / "days"
        ).first().postings == len(ids)
        assert streaming.stream_document_import(
            spark, source.folder, tmp_path / "lines"
        ).first().versions == len(ids)


def test_single_posting_upsert_rewrites_small_fraction_of_term(
    spark, awkward, tmp_path
):
    exam = {
        "academic_history_id": 1,
        "program_id": 1,
        "course_id": 46,
        "group_id": 1298,
        "grade_date_id": 20210301,
    }
    postings = [
        {**exam, "update_id": n, "student_id": n, "posted_at": FEED_START, "grade": 3.0}
        for n in range(1000)
    ]
    for batch_id, batch in enumerate([postings[1:], postings[:1]]):
        write_table(
            tmp_path / "landing" / f"{batch_id}.parquet", "grade_updates", batch
        )
        cells_df = streaming.stream_wide_upsert(
            spark, awkward.folder, tmp_path, tmp_path / "landing"
        )
    assert cells_df.count() == 1000
    assert (
        spark.read.parquet(
            VersionedTable(spark, tmp_path / "wide_grades").folders()[-1]
        ).count()
        < 100
    )


def test_running_stream_updates_result_after_each_batch(spark, awkward, tmp_path):
    updates = [
        row
        for row in make_edge_case_tables()["grade_updates"]
        if row["program_id"] is not None
    ]
    landing_dir = tmp_path / "landing"
    consumer = DailyPostings(spark, awkward.folder, tmp_path / "output")
    landing_dir.mkdir()
    query = consumer.start(landing_dir, interval="200 milliseconds")
    try:
        for num_updates in (10, 25):
            write_table(landing_dir / "_draft", "grade_updates", updates[:num_updates])
            (landing_dir / "_draft").rename(landing_dir / f"{num_updates}.parquet")
            query.processAllAvailable()
            assert (
                sum(row.postings for row in consumer.result().collect()) == num_updates
            )
    finally:
        query.stop()


def test_correcting_extreme_grades_leaves_no_residual_error_in_average(spark, tmp_path):
    tables = make_edge_case_tables()
    enrollment = {"academic_history_id": 1, "program_id": 1}
    exam = {**enrollment, "course_id": 46, "group_id": 1298, "grade_date_id": 20210301}
    grades = {1: 3.0, 2: 1e20, 3: -1e300}
    tables["grades_fact"] = [
        {**exam, "student_id": key, "grade": grade} for key, grade in grades.items()
    ]
    correction = {**exam, "batch_no": 1, "posted_at": FEED_START, "grade": 4.5}
    tables["grade_updates"] = [
        {**correction, "student_id": key, "update_id": key} for key in (2, 3)
    ]
    averages_df = streaming.stream_term_averages(
        spark, Dataset.of(tmp_path, **tables).folder
    )
    assert_same_rows(averages_df, [(2021, 1, "grades_46_2025972", 3, 2, 4.0)])


def test_lost_checkpoint_raises_instead_of_skipping_batch(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    append_once(table, spark.range(1), piece_no=5)
    with pytest.raises(RuntimeError, match="saved progress"):
        append_once(table, spark.range(1), piece_no=0)
