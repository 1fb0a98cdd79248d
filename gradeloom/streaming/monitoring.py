"""Monitoring of grade postings: daily metrics, grading sessions and pass/fail reversal alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_day,
    period_index,
)
from gradeloom.operators.intervals import merge_intervals
from gradeloom.operators.relational import drop_null_keys, salted_join
from gradeloom.sources.warehouse import Source
from gradeloom.streaming.consumer import (
    MicroBatch,
    PostingConsumer,
    append_once,
    merge_once,
)

SESSION_GAP_SECONDS = 30 * 60
REVERSAL_DAYS = 7
REVERSAL_SECONDS = REVERSAL_DAYS * SECONDS_PER_DAY

DAILY_KEY = {"posted_day": "date", "program_id": "bigint"}
DAILY_SUMS = {
    "postings": "bigint",
    "failed": "bigint",
    "ungraded": "bigint",
    "grade_sum": "double",
}
SESSION = {
    "professor_id": "bigint",
    "first_posted": "timestamp_ltz",
    "last_posted": "timestamp_ltz",
    "postings": "bigint",
    "failed": "bigint",
}
EXAM_KEY = ("student_id", "academic_history_id", "course_id", "grade_date_id")
ALERT = {
    "earlier_update_id": "bigint",
    "later_update_id": "bigint",
    "student_id": "bigint",
    "course_id": "bigint",
    "earlier_grade": "double",
    "later_grade": "double",
    "now_approved": "boolean",
}


class DailyPostings(PostingConsumer):
    """Aggregate postings by day and program; a micro-batch updates only the days it has postings for."""

    def open_tables(self) -> None:
        day = F.unix_date("posted_day")
        self.figures = self.table(
            "daily_postings", DAILY_KEY | DAILY_SUMS, slice_by=day
        )

    def store(self, batch: MicroBatch) -> None:
        increments = drop_null_keys(batch.postings, ["program_id"]).select(
            F.date_from_unix_date(epoch_day("posted_at")).alias("posted_day"),
            "program_id",
            F.lit(1).alias("postings"),
            F.col("approved").eqNullSafe(False).cast("int").alias("failed"),
            F.isnull("grade").cast("int").alias("ungraded"),
            F.col("grade").alias("grade_sum"),
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in DAILY_SUMS)
            return existing_df.unionByName(increments).groupBy(*DAILY_KEY).agg(*sums)

        merge_once(self.figures, batch.days, merge, batch.number)

    def result(self) -> DataFrame:
        mean_grade = F.try_divide("grade_sum", F.col("postings") - F.col("ungraded"))
        return (
            self.figures.read().withColumn("mean_grade", mean_grade).drop("grade_sum")
        )


class GradingSessions(PostingConsumer):
    """Store sessions by end date and re-merge them from each micro-batch's earliest posting onward.

    Spark's session windows would have to drop late postings or emit every session in each batch.
    """

    def open_tables(self) -> None:
        self.sessions = self.table(
            "grading_sessions", SESSION, slice_by=epoch_day("last_posted")
        )

    def store(self, batch: MicroBatch) -> None:
        new_intervals = drop_null_keys(batch.postings, ["professor_id"]).select(
            "professor_id",
            F.col("posted_at").alias("first_posted"),
            F.col("posted_at").alias("last_posted"),
            F.lit(1).alias("postings"),
            F.col("approved").eqNullSafe(False).cast("int").alias("failed"),
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            return merge_intervals(
                existing_df.unionByName(new_intervals),
                ["professor_id"],
                "first_posted",
                "last_posted",
                SESSION_GAP_SECONDS,
                sums=["postings", "failed"],
            )

        # The session gap is under a day, so a one-day lookback covers every session that can be extended.
        affected_days = [
            day for day in self.sessions.written_slices() if day >= batch.days[0] - 1
        ]
        merge_once(
            self.sessions, sorted({*batch.days, *affected_days}), merge, batch.number
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class VerdictReversals(PostingConsumer):
    """Join each new pass/fail verdict to conflicting verdicts in the same and adjacent weeks.

    Earlier verdicts are read from the journal rather than join state, so other weeks stay on disk.
    """

    def open_tables(self) -> None:
        self.alerts = self.table("reversal_alerts", ALERT)

    def store(self, batch: MicroBatch) -> None:
        window_days = {
            day + offset
            for day in batch.days
            for offset in range(-REVERSAL_DAYS, REVERSAL_DAYS + 1)
        }
        prior_postings = self.journal.read(sorted(window_days)).filter(
            F.col("piece_no") < batch.number
        )
        new_df = _extract_verdicts(batch.postings)
        prior_df = _extract_verdicts(prior_postings)
        intra_batch_pairs = _join_conflicting_verdicts(
            new_df.filter("approved"), new_df
        )
        append_once(
            self.alerts,
            _build_alerts(
                _join_conflicting_verdicts(new_df, prior_df).unionByName(
                    intra_batch_pairs
                )
            ),
            batch.number,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _extract_verdicts(postings: DataFrame) -> DataFrame:
    micros = F.unix_micros("posted_at").alias("micros")
    return drop_null_keys(postings, [*EXAM_KEY, "approved"]).select(
        *EXAM_KEY,
        "approved",
        period_index("posted_at", REVERSAL_SECONDS).alias("week"),
        F.struct(micros, "update_id", "grade", "approved").alias("posting"),
    )


def _join_conflicting_verdicts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Pair each ``posting`` with every ``other`` of the same exam and opposite verdict within the time limit."""
    week = F.col("week")
    negated_df = left_df.withColumn("approved", ~F.col("approved"))
    exploded_df = negated_df.withColumn(
        "week", F.explode(F.array(week - 1, week, week + 1))
    )
    join_keys = [*EXAM_KEY, "approved", "week"]
    pairs = salted_join(
        exploded_df,
        right_df.withColumnRenamed("posting", "other"),
        join_keys,
        F.col("other.update_id"),
    )
    gap_micros = F.abs(F.col("posting.micros") - F.col("other.micros"))
    return pairs.filter(gap_micros <= REVERSAL_SECONDS * MICROS_PER_SECOND)


def _build_alerts(pairs: DataFrame) -> DataFrame:
    earlier = F.least("posting", "other")
    later = F.greatest("posting", "other")
    return pairs.select(
        earlier["update_id"].alias("earlier_update_id"),
        later["update_id"].alias("later_update_id"),
        "student_id",
        "course_id",
        earlier["grade"].alias("earlier_grade"),
        later["grade"].alias("later_grade"),
        later["approved"].alias("now_approved"),
    )


def stream_daily_postings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain metrics over deduplicated postings by program and UTC posting date (event time).

    ``failed`` counts postings with a failing verdict and ``ungraded`` those with a null grade. A
    day's metrics are never final: a posting that arrives weeks late still updates them.
    """
    return DailyPostings(spark, source, output).run(landing)


def stream_grading_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Sessionize each professor's postings, splitting on inactivity gaps longer than 30 minutes.

    Late-arriving postings are included and may merge two sessions.
    """
    return GradingSessions(spark, source, output).run(landing)


def stream_verdict_reversals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Emit one alert for each pair of postings that pass and fail the same exam within a week."""
    return VerdictReversals(spark, source, output).run(landing)
