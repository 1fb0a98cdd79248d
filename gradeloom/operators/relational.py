"""Projection, key handling and join operators for a star schema.

Dimensions have no broadcast hint because they grow with the fact table. Spark picks the join strategy
from their measured size, and adaptive query execution (AQE) handles skewed keys in shuffle joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 256
# Approximate limit on the fact rows one key sends to a task: a quarter of the target partition size.
BLOCK_FACTS = 250_000


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, in mapping order."""
    return df.select(*mapping).toDF(*mapping.values())


def cast_keys(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast key columns to their integer types, truncating fractions. A null key raises an error."""
    return df.withColumns(
        {
            name: F.coalesce(
                F.col(name).cast(dtype), F.raise_error(f"key column {name} is null")
            )
            for name, dtype in types.items()
        }
    )


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that support predicate pushdown."""
    return df.filter(
        reduce(lambda left, right: left & right, map(F.isnotnull, columns))
    )


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    left: str,
    right: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join a dimension on a single key, which may have a different name on each side."""
    return fact.join(dimension.withColumnRenamed(right or left, left), left, how)


def join_composite(
    fact: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a dimension on a composite key. All key columns must be equal and non-null to match."""
    return fact.join(dimension, list(keys), how)


def join_on_partition_prefix(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys``, partitioning by all but the last key.

    The last key must have low cardinality within each prefix. Input already partitioned by the prefix
    is not reshuffled. Otherwise, rows with repeated text stay together in the shuffle, so they
    compress well. Neither side is ever broadcast.
    """
    key_aliases = {name: f"joined_{name}" for name in keys}
    *prefix_keys, last_key = keys
    conditions = [F.col(name) == F.col(key_aliases[name]) for name in prefix_keys]
    # Use BETWEEN because an equality would add the last key to the shuffle keys.
    conditions.append(
        F.col(last_key).between(
            F.col(key_aliases[last_key]), F.col(key_aliases[last_key])
        )
    )
    return rows.join(
        other.withColumnsRenamed(key_aliases).hint("merge"), conditions, how
    ).drop(*key_aliases.values())


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to rows that may be skewed on ``keys``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. Aggregating by the same keys before or after the join prevents
    that, so this joins on a struct of the keys instead. As in ``groupBy``, null keys match each other.
    """
    group_key = F.struct(*keys)
    keyed_aggregates = aggregates.withColumn("joined_group", group_key).drop(*keys)
    return rows.join(keyed_aggregates, group_key == F.col("joined_group"), how).drop(
        "joined_group"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: Column,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Inner join with salting, for many-to-many keys that produce a large number of pairs.

    AQE only considers input size, so it would leave all pairs for a key in one task. Instead, each key's
    right rows are salted into blocks of about ``block_rows``, and the left rows are replicated for each
    block so that the blocks can be joined in separate tasks.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _join_with_salt(
        left,
        right,
        keys,
        right_id,
        _find_skewed_keys(right, keys, block_rows),
        num_partitions,
        "inner",
    )


def join_with_min_partitions(
    fact: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    min_partitions: int | None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Like ``join_composite``, but use at least ``min_partitions`` so each task sorts its facts in memory.

    A regular join is limited to the session's shuffle partition count and spills once the facts outgrow
    it. Spark does not handle skew after an explicit repartition, so facts with skewed keys are salted
    by ``salt_by``. There are only a few skewed keys per partition, and only those keys are broadcast.
    """
    unsalted = join_composite(
        fact, dimension, keys, "left" if keep_unmatched else "inner"
    )
    if not min_partitions or min_partitions <= int(
        fact.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return unsalted
    skewed_keys = F.broadcast(_find_skewed_keys(fact, keys, BLOCK_FACTS))
    joined = _join_with_salt(
        dimension,
        fact,
        keys,
        salt_by,
        skewed_keys,
        min_partitions,
        "right" if keep_unmatched else "inner",
    )
    return joined.select(*unsalted.columns)


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )


def _join_with_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: Column,
    skewed_keys: DataFrame,
    num_partitions: int,
    how: str,
) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        salted = (
            join_group_aggregates(rows, skewed_keys, keys, "left")
            .withColumn("block", salt)
            .drop("blocks")
        )
        return salted.repartition(num_partitions, *keys, "block").hint("merge")

    replicated_left = salt_and_repartition(
        left, F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return replicated_left.join(
        salt_and_repartition(right, F.pmod(F.xxhash64(right_id), num_blocks)),
        [*keys, "block"],
        how,
    ).drop("block")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
