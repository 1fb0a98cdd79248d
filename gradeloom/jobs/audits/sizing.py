"""Audits of partition skew, shard key distribution and document sizes for the data to be migrated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.functions.grades import sum_or_zero
from gradeloom.functions.records import make_record, record_to_json
from gradeloom.functions.text import string_array_literal
from gradeloom.jobs.documents.sets import GRADES, STUDENTS
from gradeloom.operators.relational import union_all
from gradeloom.plans.documents import (
    OWNER_KEY,
    Owners,
    format_date_columns,
    get_eligible_students,
    first_records,
    with_owner_fields,
)
from gradeloom.plans.wide_grades import get_loadable_facts
from gradeloom.runtime import materialize
from gradeloom.sources.schemas import (
    GRADE_DOCUMENT,
    GRADE_RECORD,
    HISTORY_RECORD,
    STUDENT_DOCUMENT,
    Fields,
    is_array_type,
)
from gradeloom.sources.warehouse import Source, Warehouse, open_warehouse
from gradeloom.sources.wide_tables import BY_STUDENT, LAYOUTS, Layout

SHARD_KEY_CANDIDATES = (
    "student_id",
    "academic_history_id",
    "program_id",
    "course_id",
    "group_id",
    "professor_id",
)


def partition_size_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the distribution of rows per partition across the three wide table layouts.

    Percentiles are exact. They are computed from a histogram of partition sizes, which has at most
    ``sqrt(2 * row_count)`` entries.
    """

    def build_partition_record(layout: Layout) -> Column:
        return make_record(
            table_name=F.lit(layout.name),
            key=F.array(*layout.partition_key).cast("array<bigint>"),
            rows=F.lit(1).cast("long") if layout.carried else F.col("groups"),
        )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("size"))
        )

    table_window = Window.partitionBy("table_name")
    return (
        get_loadable_facts(open_warehouse(spark, source))
        .groupBy(*BY_STUDENT.key)
        .agg(F.count_distinct("group_id").alias("groups"))
        .select(F.inline(F.array(*map(build_partition_record, LAYOUTS))))
        .groupBy("table_name", "key")
        .agg(F.sum("rows").alias("size"))
        .groupBy("table_name", "size")
        .agg(F.count("*").alias("partitions"), F.min("key").alias("key"))
        .withColumn("up_to", F.sum("partitions").over(table_window.orderBy("size")))
        .withColumn("all", F.sum("partitions").over(table_window))
        .groupBy("table_name")
        .agg(
            F.sum("partitions").alias("partition_count"),
            F.sum(F.col("size") * F.col("partitions")).alias("row_count"),
            percentile(50).alias("median_rows"),
            percentile(99).alias("p99_rows"),
            F.max("size").alias("max_rows"),
            F.array_join(F.max_by("key", "size").cast("array<string>"), "-").alias(
                "largest_key"
            ),
        )
    )


def shard_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile candidate shard keys for flat grade documents by cardinality, nulls and most frequent value.

    Documents with the same key value go to the same shard, so ``top_share`` is a lower bound on the
    fraction of the collection in the largest shard, regardless of the number of shards.
    """
    warehouse = open_warehouse(spark, source)
    value_counts = (
        first_records(warehouse)
        .join(warehouse.students, "student_id", "left_semi")
        .join(warehouse.histories, "academic_history_id")
        .unpivot([], list(SHARD_KEY_CANDIDATES), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    most_frequent = F.min(
        F.when(F.isnotnull("value"), F.struct(-F.col("count"), "value", "count"))
    )
    profile = value_counts.groupBy("field_name").agg(
        F.count("value").alias("distinct_values"),
        sum_or_zero(F.when(F.isnull("value"), F.col("count"))).alias("null_documents"),
        most_frequent["value"].alias("top_value"),
        most_frequent["count"].alias("top_documents"),
        (most_frequent["count"] / F.sum("count")).alias("top_share"),
    )
    fields = spark.range(1).select(
        F.explode(string_array_literal(SHARD_KEY_CANDIDATES)).alias("field_name")
    )
    return fields.join(profile, "field_name", "left").fillna(
        0, ["distinct_values", "null_documents"]
    )


def base_record_bytes(fields: Fields) -> Column:
    """Return the size in bytes of a record as compact UTF-8 JSON, with its array fields empty."""
    values = (
        F.array().alias(name) if is_array_type(dtype) else name
        for name, dtype in fields.items()
    )
    return F.octet_length(record_to_json(make_record(*values))).cast("long")


def record_sizes(warehouse: Warehouse) -> DataFrame:
    """Compute ``grade_records``, ``record_bytes`` and ``largest_record`` per student and history."""
    return (
        first_records(warehouse, Owners(warehouse))
        .withColumn("size", base_record_bytes(GRADE_RECORD))
        .groupBy(*OWNER_KEY)
        .agg(
            F.count("*").alias("grade_records"),
            F.sum("size").alias("record_bytes"),
            F.max("size").alias("largest_record"),
        )
    )


def student_document_sizes(history_sizes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute ``size_bytes`` and ``grade_records`` per nested student document from ``record_sizes`` output.

    Sizes are summed from the component records, so even a document too large to build can be measured.
    """

    def sum_with_separators(item_bytes: Column) -> Column:
        return (F.sum(item_bytes + 1) - 1).alias("list_bytes")

    return (
        history_sizes.withColumn(
            "list_bytes", F.col("record_bytes") + F.col("grade_records") - 1
        )
        .join(format_date_columns(warehouse.histories), "academic_history_id")
        .groupBy("student_id")
        .agg(
            sum_with_separators(
                base_record_bytes(HISTORY_RECORD) + F.col("list_bytes")
            ),
            F.sum("grade_records").alias("grade_records"),
        )
        .join(get_eligible_students(warehouse), "student_id")
        .withColumn(
            "size_bytes", base_record_bytes(STUDENT_DOCUMENT) + F.col("list_bytes")
        )
        .select("student_id", "size_bytes", "grade_records")
    )


def largest_student_documents(
    spark: SparkSession, source: Source, top: int = 100
) -> DataFrame:
    """Rank the largest nested student documents by their size as compact UTF-8 JSON.

    A document store rejects documents above its size limit. Use this to see how close the export is to
    that limit and whether it needs a ``page_size``.
    """
    warehouse = open_warehouse(spark, source)
    size_order = [F.desc("size_bytes"), F.asc("student_id")]
    return (
        student_document_sizes(record_sizes(warehouse), warehouse)
        .orderBy(*size_order)
        .limit(top)
        .withColumn("size_rank", F.row_number().over(Window.orderBy(*size_order)))
        .select("student_id", "size_rank", "size_bytes", "grade_records")
    )


def document_layout_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the storage size of nested student documents and flat grade documents.

    Byte counts match an export exactly, excluding line endings, and are computed without writing it.
    """
    warehouse = open_warehouse(spark, source)
    history_sizes = materialize(record_sizes(warehouse))
    # A flat document concatenates the owner and grade record fields, replacing two braces with one comma.
    owner_bytes = (
        base_record_bytes(
            {
                name: dtype
                for name, dtype in GRADE_DOCUMENT.items()
                if name not in GRADE_RECORD
            }
        )
        - 1
    )
    nested_metrics = {"documents": F.lit(1), "largest_bytes": F.col("size_bytes")}
    flat_metrics = {
        "documents": F.col("grade_records"),
        "size_bytes": owner_bytes * F.col("grade_records") + F.col("record_bytes"),
        "largest_bytes": owner_bytes + F.col("largest_record"),
    }
    sizes_by_layout = {
        STUDENTS.name: student_document_sizes(history_sizes, warehouse).withColumns(
            nested_metrics
        ),
        GRADES.name: with_owner_fields(history_sizes, warehouse).withColumns(
            flat_metrics
        ),
    }
    return union_all(
        sizes.agg(
            F.lit(name).alias("set_name"),
            sum_or_zero("documents").alias("documents"),
            sum_or_zero("grade_records").alias("grade_records"),
            sum_or_zero("size_bytes").alias("total_bytes"),
            F.max("largest_bytes").alias("largest_bytes"),
            F.try_divide(F.sum("size_bytes"), F.sum("grade_records")).alias(
                "bytes_per_grade"
            ),
        )
        for name, sizes in sizes_by_layout.items()
    )
