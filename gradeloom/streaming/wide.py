"""Incrementally update wide table cells and their averages from the postings stream.

Each cell records its source posting, so a late-arriving posting cannot overwrite a newer grade.
Cells are stored in slices by term and student hash, and a micro-batch rewrites only the affected slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM, term_index
from gradeloom.functions.grades import sum_or_zero
from gradeloom.functions.ordering import hash_bucket
from gradeloom.operators.cells import unpivot_cells, pivot_cells
from gradeloom.operators.dedup import dedup_last
from gradeloom.plans.wide_grades import (
    CELL_KEY,
    course_labels,
    fact_cells,
    get_latest_cells,
    get_loadable_rows,
    get_unloadable_rows,
)
from gradeloom.runtime import run_concurrently
from gradeloom.sources.schemas import UPDATE, WIDE_KEY
from gradeloom.sources.versioned import VersionedTable
from gradeloom.sources.warehouse import POSTING_ORDER, Source, Warehouse
from gradeloom.sources.wide_tables import BY_TERM
from gradeloom.streaming.consumer import (
    MicroBatch,
    PostingConsumer,
    append_once,
    merge_once,
)

SLICE = "slice_no"
SLICES_PER_TERM = 32
WIDE_ROW = {
    **WIDE_KEY,
    SLICE: "bigint",
    "postings": "map<string, struct<posted_at: timestamp_ltz, update_id: bigint>>",
}
POSTED_CELL = {
    **WIDE_KEY,
    "label": "string",
    "grade": "float",
    "posted_at": "timestamp_ltz",
    "update_id": "bigint",
    "fact_grade": "float",
    SLICE: "bigint",
}
# Subtracting a larger grade from a floating-point sum would lose precision in the remaining total.
MAX_SUMMABLE_GRADE = 1e4


def _is_summable() -> Column:
    return F.abs("fact_grade") <= MAX_SUMMABLE_GRADE


def _with_slice(cells: DataFrame) -> DataFrame:
    """Add the slice column. Files are sorted by it, so reads can skip the Parquet pages of other slices."""
    return cells.withColumn(
        SLICE,
        term_index() * SLICES_PER_TERM + hash_bucket("student_id", SLICES_PER_TERM),
    )


def _postings_to_cells(postings: DataFrame, warehouse: Warehouse) -> DataFrame:
    graded_df = get_loadable_rows(postings.filter(F.isnotnull("grade")), warehouse)
    return _with_slice(
        graded_df.select(*CELL_KEY, F.col("grade").cast("float"), *POSTING_ORDER)
    )


class WideUpsert(PostingConsumer):
    """Upsert into a term-partitioned wide table whose ``postings`` column maps each label to its source posting."""

    def open_tables(self) -> None:
        self.wide = self.table(
            "wide_grades", WIDE_ROW, partition_by=TERM, slice_by=F.col(SLICE)
        )
        self.quarantine = self.table("quarantine", {**UPDATE, "reason": "string"})
        self.labels = course_labels(self.warehouse)

    def store(self, batch: MicroBatch) -> None:
        updates = _postings_to_cells(batch.postings, self.warehouse)
        rejected_df = get_unloadable_rows(batch.postings, self.warehouse)

        def merge(existing_df: DataFrame) -> DataFrame:
            cells = _with_slice(
                get_latest_cells(
                    self._cells(existing_df).unionByName(updates.drop(SLICE))
                )
            )
            labels = sorted({*self.labels, *existing_df.columns} - {*WIDE_ROW})
            posting_entries = F.collect_list(
                F.struct("label", F.struct(*POSTING_ORDER))
            )
            sort_cols = [*TERM, SLICE, *BY_TERM.clustering_key]
            wide_df = pivot_cells(
                cells,
                [*WIDE_KEY, SLICE],
                "grade",
                labels,
                sort_cols,
                postings=posting_entries,
            )
            return wide_df.withColumn("postings", F.map_from_entries("postings"))

        run_concurrently(
            self.spark,
            [
                lambda: merge_once(
                    self.wide, self.wide.slices_of(updates), merge, batch.number
                ),
                partial(append_once, self.quarantine, rejected_df, batch.number),
            ],
        )

    def result(self) -> DataFrame:
        return self._cells(self.wide.read()).drop("posted_at")

    @staticmethod
    def _cells(wide_df: DataFrame) -> DataFrame:
        cells = unpivot_cells(wide_df, list(WIDE_ROW), "grade")
        posted_cells = cells.withColumn(
            "posting", F.try_element_at("postings", "label")
        )
        return posted_cells.select(*CELL_KEY, "grade", "posting.*")


class TermAverages(PostingConsumer):
    """Maintain averages by term and label by adjusting fact table totals for posted grades.

    Fact cells are written once. Each posted cell stores the ``fact_grade`` it replaces, so
    micro-batches read the facts but never rewrite them. Extreme outliers are excluded from the
    precomputed totals and aggregated individually until they are replaced.
    """

    def open_tables(self) -> None:
        self.posted = self.table("posted_cells", POSTED_CELL, slice_by=F.col(SLICE))
        self.facts = VersionedTable(
            self.spark, f"{self.output}/fact_cells", TERM, term_index()
        )
        self.averages = VersionedTable(
            self.spark, f"{self.output}/averages", slice_by=term_index()
        )
        if not self.facts.exists():
            graded_df = fact_cells(self.warehouse).filter(F.isnotnull("grade"))
            cells = _with_slice(graded_df.withColumnRenamed("grade", "fact_grade"))
            self.facts.replace(
                cells.hint("rebalance", *TERM).sortWithinPartitions(*TERM, SLICE)
            )
        if not self.averages.exists():
            agg_exprs = [
                F.count("*").alias("fact_count"),
                F.sum("fact_grade").alias("fact_sum"),
            ]
            summable_facts = self.facts.read().filter(_is_summable())
            self.averages.replace(
                self._corrected(summable_facts.groupBy(*TERM, "label").agg(*agg_exprs))
            )

    def store(self, batch: MicroBatch) -> None:
        updates = _postings_to_cells(batch.postings, self.warehouse)
        slices = self.posted.slices_of(updates)
        terms = sorted({slice_no // SLICES_PER_TERM for slice_no in slices})

        def merge(existing_df: DataFrame) -> DataFrame:
            facts = self.facts.read(terms).filter(F.col(SLICE).isin(slices))
            matched_facts = facts.join(
                updates.select(*CELL_KEY).distinct(), list(CELL_KEY)
            )
            incoming_df = updates.unionByName(matched_facts, allowMissingColumns=True)
            fact_grade = F.max("fact_grade")
            merged_df = dedup_last(
                existing_df.unionByName(incoming_df),
                CELL_KEY,
                POSTING_ORDER,
                fact_grade=fact_grade,
            )
            return merged_df.sortWithinPartitions(SLICE)

        merge_once(self.posted, slices, merge, batch.number)
        merge_once(
            self.averages, terms, partial(self._corrected, terms=terms), batch.number
        )

    def result(self) -> DataFrame:
        return self.averages.read().drop("fact_count", "fact_sum")

    def _corrected(
        self, fact_totals: DataFrame, terms: Sequence[int] | None = None
    ) -> DataFrame:
        posted_cells = (
            self.posted.read()
            if terms is None
            else self.posted.read().filter(term_index().isin(terms))
        )
        outliers = (
            self.facts.read(terms)
            .filter(~_is_summable())
            .withColumnRenamed("fact_grade", "grade")
        )
        remaining_outliers = outliers.join(
            posted_cells.filter(~_is_summable()), list(CELL_KEY), "left_anti"
        )
        corrections = posted_cells.withColumn(
            "fact_grade", F.when(_is_summable(), F.col("fact_grade"))
        )
        cell_count = (
            sum_or_zero("fact_count") + F.count("grade") - F.count("fact_grade")
        )
        grade_sum = (
            sum_or_zero("fact_sum") + sum_or_zero("grade") - sum_or_zero("fact_grade")
        )
        return (
            fact_totals.unionByName(corrections, allowMissingColumns=True)
            .unionByName(remaining_outliers, allowMissingColumns=True)
            .groupBy(*TERM, "label")
            .agg(
                cell_count.alias("cell_count"),
                F.count("update_id").alias("updated_cells"),
                (grade_sum / cell_count).alias("avg_grade"),
                sum_or_zero("fact_count").alias("fact_count"),
                sum_or_zero("fact_sum").alias("fact_sum"),
            )
        )


def stream_wide_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Upsert postings into a wide table, keeping the latest grade per cell, and return the cells.

    Postings with a null grade are skipped, and those that cannot be loaded are quarantined.
    """
    return WideUpsert(spark, source, output).run(landing)


def stream_term_averages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain the average grade per course and term, excluding superseded grades.

    Averages are initialized from the fact table. Each cell then contributes its latest posted grade,
    and ``updated_cells`` counts the cells set by a posting.
    """
    return TermAverages(spark, source, output).run(landing)
