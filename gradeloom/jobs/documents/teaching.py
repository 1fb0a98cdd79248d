"""Export jobs for group rosters and professor teaching records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.jobs.documents.sets import DocumentSet
from gradeloom.operators.nesting import Level, nest_children, nest_levels
from gradeloom.operators.numbering import paginate
from gradeloom.plans.documents import OWNER_KEY, first_records, of_known_owners
from gradeloom.plans.star import with_group, with_term
from gradeloom.runtime import materialize
from gradeloom.sources.schemas import array_type_of
from gradeloom.sources.warehouse import GROUP_KEY, Source, open_warehouse

ROSTER_ENTRY = {
    "student_id": "bigint",
    "academic_history_id": "bigint",
    "grade": "double",
    "approved": "boolean",
}
ROSTER_PAGES = DocumentSet(
    "group_rosters",
    {
        "course_id": "bigint",
        "group_id": "bigint",
        "page_no": "int",
        "page_count": "int",
        "entries": "int",
        "roster": array_type_of(ROSTER_ENTRY),
    },
    (*GROUP_KEY, "page_no"),
)

TAUGHT_GROUP = {
    "course_id": "bigint",
    "group_id": "bigint",
    "students": "bigint",
    "passed": "bigint",
}
TAUGHT_TERM = {"year": "int", "semester": "int", "groups": array_type_of(TAUGHT_GROUP)}
TEACHING_RECORDS = DocumentSet(
    "professor_teaching",
    {
        "professor_id": "bigint",
        "name": "string",
        "status": "string",
        "terms": array_type_of(TAUGHT_TERM),
    },
    ("professor_id",),
)


def group_roster_documents(
    spark: SparkSession, source: Source, output: str | None = None, page_size: int = 200
) -> DataFrame:
    """Export each teaching group's first attempts, paginated to stay within document store size limits.

    Row numbering for large groups is distributed across tasks, and no collected array exceeds one page.
    """
    warehouse = open_warehouse(spark, source)
    records = of_known_owners(first_records(warehouse), warehouse).select(
        *GROUP_KEY, *ROSTER_ENTRY
    )
    paginated = paginate(
        materialize(records), ["group_id", "course_id"], OWNER_KEY, page_size
    )
    roster_level = Level(
        [*ROSTER_PAGES.key, "page_count"], "roster", list(ROSTER_ENTRY), OWNER_KEY
    )
    pages = nest_children(paginated, roster_level).withColumn(
        "entries", F.size("roster")
    )
    return ROSTER_PAGES.export(pages, output)


def professor_teaching_documents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export one document per professor, with the terms taught and each group's student and pass counts."""
    warehouse = open_warehouse(spark, source)
    group_cols = ["professor_id", *TERM, *GROUP_KEY]
    group_counts = (
        with_term(warehouse.facts, warehouse)
        .groupBy(*group_cols, "student_id")
        .agg(F.bool_or("approved").alias("approved"))
        .groupBy(*group_cols)
        .agg(
            F.count("student_id").alias("students"),
            F.count_if(F.col("approved") & F.isnotnull("student_id")).alias("passed"),
        )
    )
    groups = with_group(group_counts, warehouse).join(
        warehouse.professors.select("professor_id"), "professor_id"
    )
    levels = [
        Level(["professor_id", *TERM], "groups", list(TAUGHT_GROUP), GROUP_KEY),
        Level(["professor_id"], "terms", list(TAUGHT_TERM), TERM),
    ]
    terms = nest_levels(groups, levels)
    professors = warehouse.professors.join(terms, "professor_id", "left")
    return TEACHING_RECORDS.export(
        professors.withColumn("terms", F.coalesce("terms", F.array())), output
    )
