"""Graph analysis of student transitions between courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.operators.gram import collect_basket, pair_sums
from gradeloom.operators.graph import page_rank
from gradeloom.plans.star import with_term_and_group
from gradeloom.runtime import materialize
from gradeloom.sources.warehouse import Source, open_warehouse


def course_flow_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Rank courses by PageRank on the graph of term-to-term course transitions.

    Each history that takes one course, then another in its next recorded term, adds 1 to that edge's weight.
    """
    warehouse = open_warehouse(spark, source)
    facts = warehouse.facts.filter(F.isnotnull("academic_history_id"))
    term_window = Window.partitionBy("academic_history_id").orderBy(*TERM)
    term_courses = materialize(
        with_term_and_group(facts, warehouse)
        .select("academic_history_id", *TERM, "course_id")
        .distinct()
        .groupBy("academic_history_id", *TERM)
        .agg(collect_basket("course_id").alias("courses"))
        .select("courses", F.lead("courses").over(term_window).alias("next_courses"))
    )
    transitions = pair_sums(
        term_courses.filter(F.isnotnull("next_courses")), "courses", "next_courses"
    )
    edges = transitions.toDF("source", "target", "weight").filter("source != target")
    courses = term_courses.select(F.explode("courses.item").alias("node")).distinct()
    return page_rank(courses, edges, damping).withColumnRenamed("node", "course_id")
