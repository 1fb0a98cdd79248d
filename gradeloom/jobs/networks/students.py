"""Student graph jobs: entity resolution, classmate distance and schedule similarity."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.functions.text import normalize_name
from gradeloom.jobs.wide.workloads import STANDARD_STUDENTS
from gradeloom.operators.graph import connected_components, group_edges, nearest_sources
from gradeloom.operators.relational import drop_null_keys, join_group_aggregates
from gradeloom.operators.similarity import find_similar_sets
from gradeloom.plans.documents import OWNER_KEY, of_known_owners
from gradeloom.plans.star import with_group, with_term
from gradeloom.runtime import materialize
from gradeloom.sources.warehouse import GROUP_KEY, Source, open_warehouse


def student_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster student ids that refer to the same person, using the smallest id as ``person_id``.

    Two ids are linked if they share a name and birthdate, or have facts in the same academic history.
    Clusters are the connected components of these links, so matching is transitive.
    """
    warehouse = open_warehouse(spark, source)
    normalized_students = warehouse.students.withColumn("name", normalize_name("name"))
    matchable_students = normalized_students.filter(
        (F.col("name") != "") & F.isnotnull("birthdate")
    )
    student_histories = materialize(
        of_known_owners(warehouse.facts.select(*OWNER_KEY).distinct(), warehouse)
    )
    identity_edges = group_edges(
        matchable_students, "student_id", ["name", "birthdate"]
    )
    history_edges = group_edges(
        student_histories, "student_id", ["academic_history_id"]
    )
    components = connected_components(identity_edges.union(history_edges)).toDF(
        "student_id", "person_id"
    )
    components_with_size = join_group_aggregates(
        components, components.groupBy("person_id").count(), ["person_id"]
    )
    return warehouse.students.join(components_with_size, "student_id", "left").select(
        "student_id",
        F.coalesce("person_id", "student_id").alias("person_id"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
    )


def classmate_distance(
    spark: SparkSession, source: Source, student_ids: Sequence[int] = STANDARD_STUDENTS
) -> DataFrame:
    """Compute each student's shortest-path distance to any of ``student_ids``, with shared classes as hops.

    A class is a teaching group in one term. Unreachable students get nulls.
    """
    warehouse = open_warehouse(spark, source)
    students = warehouse.students.select("student_id")
    class_key = [*GROUP_KEY, *TERM]
    enrollments = (
        with_term(warehouse.facts, warehouse)
        .select("student_id", *class_key)
        .distinct()
    )
    valid_enrollments = with_group(enrollments, warehouse).join(students, "student_id")
    source_nodes = students.filter(F.col("student_id").isin(list(student_ids)))
    return students.join(
        nearest_sources(valid_enrollments, "student_id", class_key, source_nodes),
        "student_id",
        "left",
    )


def similar_schedules(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.6,
    min_groups: int = 10,
) -> DataFrame:
    """Find all pairs of histories that share most of their teaching groups, by Jaccard similarity.

    Matches indicate study partners or duplicate records. The search is exact.
    """
    warehouse = open_warehouse(spark, source)
    history_col = "academic_history_id"
    enrollments = (
        drop_null_keys(warehouse.facts, [history_col])
        .select(history_col, *GROUP_KEY)
        .distinct()
    )
    valid_enrollments = with_group(enrollments, warehouse)
    pairs = find_similar_sets(
        valid_enrollments,
        history_col,
        GROUP_KEY,
        Fraction(str(min_similarity)),
        min_groups,
    )
    return pairs.toDF("history_a", "history_b", "shared_groups", "similarity")
