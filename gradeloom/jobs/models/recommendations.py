"""Next-term course recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.functions.dates import term_index
from gradeloom.operators.relational import (
    drop_null_keys,
    join_group_aggregates,
    union_all,
)
from gradeloom.plans.star import with_term_and_group
from gradeloom.runtime import materialize
from gradeloom.sources.warehouse import Source, open_warehouse

HISTORY_COLUMN = "academic_history_id"
PEER_GROUP_KEY = ["program_id", "stage"]

# Maximum contribution of each signal to a course's score. Votes are truncated to integers so that
# sums are order-independent and rankings stay deterministic across task retries.
SAME_STAGE_WEIGHT = 10_000_000
SAME_PROGRAM_WEIGHT = 10_000_000
RETAKE_WEIGHT = 10_000_000
POPULARITY_WEIGHT = 10_000


def recommend_courses(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """Recommend next-term courses for each active academic history, holding out the latest term.

    Courses are scored by their share of enrollments in the history's program, overall and at its next
    stage, with a boost for courses just taken but not passed. Globally popular courses backfill the
    remaining slots. Passed courses are never recommended.
    """
    warehouse = open_warehouse(spark, source)
    facts = drop_null_keys(warehouse.facts, [HISTORY_COLUMN])
    term_facts = with_term_and_group(facts, warehouse).withColumn("term", term_index())
    last_terms = term_facts.select("term").distinct().orderBy(F.desc("term")).take(2)
    current_term = F.lit(last_terms[1].term if len(last_terms) == 2 else None)
    history_terms = materialize(
        _with_stages(term_facts.filter(F.col("term") <= current_term), current_term)
    )

    active_histories = history_terms.filter(F.col("term") == current_term).withColumn(
        "stage", F.col("stage") + 1
    )
    enrollments = history_terms.select(
        *PEER_GROUP_KEY, F.explode("courses").alias("course_id")
    )
    enrollment_counts = materialize(
        enrollments.groupBy(*PEER_GROUP_KEY, "course_id").count()
    )
    peer_groups = materialize(
        active_histories.groupBy(*PEER_GROUP_KEY).agg(
            F.max(F.size("passed")).alias("most_passed")
        )
    )
    return (
        join_group_aggregates(
            active_histories,
            _generate_candidates(peer_groups, enrollment_counts, places),
            PEER_GROUP_KEY,
        )
        .select(
            HISTORY_COLUMN,
            F.posexplode(_select_top_courses(places)).alias("place", "course_id"),
        )
        .withColumn("place", F.col("place") + 1)
    )


def _with_stages(facts: DataFrame, current_term: Column) -> DataFrame:
    """Return one row per history and term, with its most frequent program, ordinal ``stage`` and ``courses``.

    Rows for ``current_term`` also list all ``passed`` courses, once per term in which they were passed.
    """
    term_window = Window.partitionBy(HISTORY_COLUMN).orderBy("term")
    history_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        facts.select(HISTORY_COLUMN, "term", "program_id", "course_id", "approved")
        .repartition(HISTORY_COLUMN)
        .groupBy(HISTORY_COLUMN, "term", "program_id")
        .agg(
            F.count("program_id").alias("facts"),
            F.collect_set("course_id").alias("courses"),
            F.collect_set(F.when(F.col("approved"), F.col("course_id"))).alias(
                "passed"
            ),
        )
        .groupBy(HISTORY_COLUMN, "term")
        .agg(
            F.max_by("program_id", F.struct("facts", "program_id")).alias("program_id"),
            *(
                F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
                for name in ("courses", "passed")
            ),
        )
        .withColumn("stage", F.row_number().over(term_window))
        .withColumn(
            "passed",
            F.when(
                F.col("term") == current_term,
                F.flatten(F.collect_list("passed").over(history_window)),
            ),
        )
    )


def _count_course_enrollments(
    enrollment_counts: DataFrame, *group_cols: str
) -> DataFrame:
    return enrollment_counts.groupBy(*group_cols, "course_id").agg(
        F.sum("count").alias("takers")
    )


def _compute_peer_votes(
    peer_groups: DataFrame,
    enrollment_counts: DataFrame,
    group_cols: list[str],
    weight: int,
) -> DataFrame:
    share = F.col("takers") / F.sum("takers").over(Window.partitionBy(*group_cols))
    votes = _count_course_enrollments(enrollment_counts, *group_cols).withColumn(
        "vote", share * weight
    )
    return join_group_aggregates(peer_groups, votes, group_cols).select(
        *PEER_GROUP_KEY, "course_id", "vote"
    )


def _generate_candidates(
    peer_groups: DataFrame, enrollment_counts: DataFrame, top_k: int
) -> DataFrame:
    """Return candidate courses (``offers``) per program and stage, with peer ``points`` and popularity ``rank``.

    Includes enough unscored popular courses to fill ``top_k`` slots after excluding any history's passed courses.
    """
    # This unpartitioned window only sorts one row per course.
    popularity_window = Window.orderBy(F.desc("takers"), "course_id")
    ranking = _count_course_enrollments(enrollment_counts).withColumn(
        "rank", F.row_number().over(popularity_window)
    )
    fallback_ranks = F.explode(F.sequence(F.lit(1), F.col("most_passed") + top_k))
    votes = [
        _compute_peer_votes(
            peer_groups, enrollment_counts, PEER_GROUP_KEY, SAME_STAGE_WEIGHT
        ),
        _compute_peer_votes(
            peer_groups, enrollment_counts, ["program_id"], SAME_PROGRAM_WEIGHT
        ),
        peer_groups.withColumn("rank", fallback_ranks)
        .join(ranking, "rank")
        .select(*PEER_GROUP_KEY, "course_id", F.lit(None).alias("vote")),
    ]
    return (
        union_all(votes)
        .groupBy(*PEER_GROUP_KEY, "course_id")
        .agg(F.sum(F.col("vote").cast("long")).alias("points"))
        .join(ranking, "course_id")
        .groupBy(*PEER_GROUP_KEY)
        .agg(F.collect_list(F.struct("course_id", "points", "rank")).alias("offers"))
    )


def _select_top_courses(top_k: int) -> Column:
    """Select a history's top courses from ``offers``, using array functions to avoid shuffling votes by history."""

    def is_popular(candidate: Column) -> Column:
        return candidate["rank"] <= F.size("passed") + top_k

    def is_eligible(candidate: Column) -> Column:
        return (
            F.isnotnull(candidate["points"]) | is_popular(candidate)
        ) & ~F.array_contains("passed", candidate["course_id"])

    def build_sort_key(candidate: Column) -> Column:
        retake_score = F.when(
            F.array_contains("courses", candidate["course_id"]), RETAKE_WEIGHT
        ).otherwise(0)
        popularity_score = F.when(
            is_popular(candidate), (POPULARITY_WEIGHT / candidate["rank"]).cast("long")
        ).otherwise(0)
        score = (
            F.coalesce(candidate["points"], F.lit(0)) + retake_score + popularity_score
        )
        return F.struct(
            (-score).alias("order"), candidate["course_id"].alias("course_id")
        )

    ranked = F.sort_array(F.transform(F.filter("offers", is_eligible), build_sort_key))
    return F.slice(ranked, 1, max(top_k, 0)).getField("course_id")
