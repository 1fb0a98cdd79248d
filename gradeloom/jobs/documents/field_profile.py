"""Profile the fields in raw document files for schema discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators.json_paths import count_json_paths
from gradeloom.operators.relational import union_all
from gradeloom.plans.raw_documents import RAW_FILES
from gradeloom.runtime import repartition_small_scan
from gradeloom.sources.warehouse import Source, open_warehouse


def document_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count every JSON path and value type in the raw files, including those unknown to the importer.

    Run this before declaring a schema. Paths have the form ``academic_histories[].grades[].grade``.
    For each path and type, ``occurrences`` counts the values and ``line_count`` the lines containing them.
    """
    warehouse = open_warehouse(spark, source)

    def profile_table(table_name: str) -> DataFrame:
        path_counts = count_json_paths(
            repartition_small_scan(warehouse.table(table_name), "line_id"), "line_text"
        )
        return path_counts.select(F.lit(table_name).alias("source_table"), "*")

    return union_all(profile_table(raw_file.table) for raw_file in RAW_FILES)
