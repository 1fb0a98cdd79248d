"""Conversions between flat rows and nested, ordered arrays of records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.functions.records import make_record
from gradeloom.operators.numbering import paginate
from gradeloom.runtime import materialize

# Spark limits a single value to 2 GB, and the smallest record takes 48 bytes.
MAX_DOCUMENT_RECORDS = 2**31 // 48
PAGE_FIELDS = {"page_no": "int", "page_count": "int"}


@dataclass(frozen=True)
class Level:
    """One nesting level of a document: per ``keys``, an array ``name`` of ``fields`` sorted by ``order_by``.

    ``header`` lists the parent's attributes, which must be the same in all rows of a key.
    """

    keys: Sequence[str]
    name: str
    fields: Sequence[str]
    order_by: Sequence[str]
    header: Sequence[str] = ()


def nest_children(df: DataFrame, level: Level) -> DataFrame:
    """Return one row per parent with a sorted array of its children. The number of children must be bounded."""
    sortable = make_record(*level.order_by, record=make_record(*level.fields))
    children = F.sort_array(F.collect_list(sortable)).getField("record")
    return df.groupBy(*level.keys, *level.header).agg(children.alias(level.name))


def nest_levels(
    df: DataFrame, levels: Sequence[Level], num_partitions: int | None = None
) -> DataFrame:
    """Nest several levels in one shuffle, innermost first; each may include the previous level's array.

    Returns one row per parent. A parent that exceeds ``MAX_DOCUMENT_RECORDS`` fails the job with an error
    naming it. Input already partitioned by parent, into ``num_partitions`` if given, is not shuffled.
    """
    innermost, *outer_levels = levels
    parent_keys = levels[-1].keys
    nested = nest_children(
        (
            df.repartition(num_partitions, *parent_keys)
            if num_partitions
            else df.repartition(*parent_keys)
        ),
        innermost,
    )
    return reduce(
        nest_children,
        outer_levels,
        _enforce_record_limit(nested, parent_keys, innermost.name),
    )


def nest_range_partitioned(df: DataFrame, level: Level) -> DataFrame:
    """Like ``nest_children``, for a few parents with large arrays: the final task only concatenates sorted chunks."""
    chunks = _enforce_record_limit(
        collect_sorted_chunks(df, level), level.keys, level.name
    )
    concatenated = F.flatten(
        F.sort_array(F.collect_list(make_record("stretch", level.name))).getField(
            level.name
        )
    )
    return chunks.groupBy(*level.keys, *level.header).agg(
        concatenated.alias(level.name)
    )


def collect_sorted_chunks(df: DataFrame, level: Level) -> DataFrame:
    """Collect each parent's array in consecutive chunks numbered by ``stretch``; a large array spans many tasks."""
    partitioned = df.repartitionByRange(*level.keys, *level.order_by).withColumn(
        "stretch", F.spark_partition_id()
    )
    return nest_children(partitioned, replace(level, keys=[*level.keys, "stretch"]))


def nest_pages(df: DataFrame, levels: Sequence[Level], page_size: int) -> DataFrame:
    """Like ``nest_levels``, with one row per parent and page (``page_no`` of ``page_count``), for size-limited stores."""
    document_order = [name for level in reversed(levels) for name in level.order_by]
    pages = paginate(materialize(df), levels[-1].keys, document_order, page_size)
    return nest_levels(
        pages, [replace(level, keys=[*level.keys, *PAGE_FIELDS]) for level in levels]
    )


def _enforce_record_limit(
    nested: DataFrame, parent_keys: Sequence[str], array_column: str
) -> DataFrame:
    record_count = F.sum(F.size(array_column)).over(Window.partitionBy(*parent_keys))
    message = F.format_string(
        "%s has %d records, too many for one document",
        F.to_json(F.struct(*parent_keys)),
        "records",
    )
    # Assert in a filter, because Spark prunes an assertion in a projection if its column is unused.
    within_limit = F.isnull(
        F.assert_true(F.col("records") <= MAX_DOCUMENT_RECORDS, message)
    )
    return (
        nested.withColumn("records", record_count).filter(within_limit).drop("records")
    )


def unnest_children(
    df: DataFrame, array_column: str, position_column: str
) -> DataFrame:
    """Explode ``array_column`` into one row per record, numbered from 1 in ``position_column``.

    A parent with an empty or null array is kept as one row at position 0, with null fields.
    """
    parent_columns = [column for column in df.columns if column != array_column]
    children = df.select(
        *parent_columns, F.posexplode_outer(array_column).alias("offset", "child")
    )
    position = F.coalesce(F.col("offset") + 1, F.lit(0))
    return children.select(*parent_columns, position.alias(position_column), "child.*")
