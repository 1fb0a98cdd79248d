"""Mix a corpus to target weights over a tree of domains, languages and sources.

The token budget flows down the tree. At every node it is shared by weight among the children, none
getting more than its whole subtree can supply. What a source lacks thus goes to the other sources of
its language first, and reaches another language or domain only when they are exhausted too.

Each leaf then takes whole epochs and a prefix of one more, in that epoch's seeded order. The prefix
is found from a histogram and described by its last sort key, so no source is ever sorted or numbered
as a whole. Everything is built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.llm.frames import (
    SideTable,
    literal_table,
    join_lookup,
    stage,
    unique_column_name,
)
from gradeloom.llm.text import split_words
from gradeloom.runtime import frees_scratch

WILDCARD = "*"


@dataclass(frozen=True)
class Mixture:
    """What to draw from a corpus.

    ``levels`` names the columns of the tree from the top. ``weights`` gives nodes, by their path, a
    weight relative to their siblings: ``("web",)``, ``("web", "en")``, or ``("*", "en")`` for that
    language in every domain. The path with the fewest stars counts; a node without one weighs 1, and
    a weight of 0 excludes it. The budget is ``tokens``, or else ``corpus_share`` times the corpus. No
    leaf is read more than ``max_epochs`` times, even if the budget then stays unmet.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = (
            *self.weights.values(),
            self.tokens or 0,
            self.corpus_share,
            self.max_epochs,
        )
        if not all(0 <= amount < math.inf for amount in amounts):
            raise ValueError(
                "weights, budget and max_epochs must be finite and not negative"
            )
        if not self.levels or any(
            not 1 <= len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                "every weighted path needs from one name to one name per level"
            )


@frees_scratch
def mix_corpus(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """The selected rows, once for each ``epoch`` (from 0) that takes them.

    ``tokens`` measures a row, by default as the words of its text; null or negative counts as 0. The
    ``identity`` columns seed a row's place in each epoch, so the selection depends neither on row
    order nor on partitioning. A leaf's prefix is the one whose tokens come nearest to its budget, the
    longer one on a tie; documents are never cut, however long.

    Null is a name like any other on every level. Rows of equal identity in a leaf are taken or left
    together. Rows without tokens, such as null and empty texts, go with their place in the order, and
    a leaf that has no tokens at all gives nothing.
    """
    leaf = F.array(*(F.col(level).cast("string") for level in mixture.levels))
    row_seed = F.xxhash64(F.lit(mixture.seed), *identity)
    size = F.size(split_words(F.col("text"))) if tokens is None else tokens
    size = F.greatest(size.cast("long"), F.lit(0))
    sized = stage(
        docs.select(leaf.alias("path"), row_seed.alias("seed"), size.alias("size"))
    )
    supply = stage(
        sized.groupBy("path").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("documents")
        )
    )
    plans = _build_sampling_plans(sized, allocate_budget(supply, mixture))

    plan = unique_column_name(docs, "plan")
    whole = F.col(plan).whole_epochs
    last_key = F.col(plan).last_key
    epochs = whole + F.when(_sort_key(row_seed, whole) <= last_key, 1).otherwise(0)
    numbers = F.transform(F.array_repeat(F.lit(0), epochs), lambda _, epoch: epoch)
    return (
        join_lookup(docs, leaf, plans, plan, row_seed, "inner")
        .withColumn("epoch", F.explode(numbers))
        .drop(plan)
    )


def allocate_budget(supply: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the token ``budget`` to a table with the ``path`` and the available ``tokens`` of each leaf."""
    total = mixture.tokens
    if total is None:
        total = mixture.corpus_share * (supply.agg(F.sum("tokens")).first()[0] or 0)
    depths = range(1, len(mixture.levels) + 1)
    leaves = supply.withColumn(
        "weights", F.array(*(_get_node_weight(mixture, depth) for depth in depths))
    )
    leaves = leaves.filter((F.array_min("weights") > 0) & (F.col("tokens") > 0))

    budgets = literal_table(
        supply.sparkSession, [([], float(total))], "path array<string>, budget double"
    )
    for depth in depths:
        nodes = leaves.groupBy(
            F.slice("path", 1, depth).alias("path"),
            F.col("weights")[depth - 1].alias("weight"),
        )
        nodes = nodes.agg(
            (F.sum("tokens") * float(mixture.max_epochs)).alias("capacity")
        )
        children = nodes.withColumn("parent", F.slice("path", 1, depth - 1))
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "available"), "parent")
        )
    rounded = F.coalesce(F.round("budget").cast("long"), F.lit(0))
    return supply.join(budgets, "path", "left").withColumn("budget", rounded)


def _get_node_weight(mixture: Mixture, depth: int) -> Column:
    patterns = sorted(
        (path for path in mixture.weights if len(path) == depth),
        key=lambda path: path.count(WILDCARD),
    )
    choices = []
    for pattern in patterns:
        fits = F.lit(True)
        for level, name in enumerate(pattern):
            fits &= (
                F.lit(True)
                if name == WILDCARD
                else F.col("path")[level].eqNullSafe(name)
            )
        choices.append(F.when(fits, float(mixture.weights[pattern])))
    return F.coalesce(*choices, F.lit(1.0))


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Water-filling: every child gets the same budget per unit of weight, or its capacity if that is less.

    Children run dry in the order of capacity per weight. Supposing that all before some child are dry
    gives a level for the rest, and the true level is the highest of these.
    """
    siblings = Window.partitionBy("parent")
    drying = F.col("capacity") / F.col("weight")
    before = siblings.orderBy(drying, "path").rowsBetween(Window.unboundedPreceding, -1)
    from_here = siblings.orderBy(drying.desc(), F.desc("path")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    spent = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    levelled = children.withColumn(
        "level", (F.col("available") - spent) / F.sum("weight").over(from_here)
    )
    budget = F.least("capacity", F.col("weight") * F.max("level").over(siblings))
    return levelled.select("path", budget.alias("budget"))


def _sort_key(row_seed: Column, epoch: Column) -> Column:
    return F.xxhash64(row_seed, epoch)


def _build_sampling_plans(sized: DataFrame, budgets: DataFrame) -> SideTable:
    """For each leaf as ``key``: its ``whole_epochs``, and the ``last_key`` taken from the next, if any."""
    leaves = SideTable.of(
        budgets.filter("budget > 0").select(
            F.col("path").alias("key"),
            F.expr("CAST(budget DIV tokens AS int)").alias("whole_epochs"),
            (F.col("budget") % F.col("tokens")).alias("wanted"),
            # About as many buckets as documents per bucket: each window below sees a square root of the leaf.
            (63 - F.ceil(F.log2("documents") / 2)).cast("int").alias("shift"),
        )
    )
    keyed = join_lookup(sized, F.col("path"), leaves, "leaf", F.col("seed"), "inner")
    keyed = keyed.select(
        "path",
        "size",
        "leaf.*",
        _sort_key(F.col("seed"), F.col("leaf.whole_epochs")).alias("place"),
    )
    keyed = keyed.withColumn(
        "bucket", F.expr("shiftleft(shiftright(place, shift), shift)")
    )

    buckets = keyed.groupBy("path", "wanted", "bucket").agg(F.sum("size").alias("size"))
    missing = (
        F.col("wanted")
        - F.sum("size").over(Window.partitionBy("path").orderBy("bucket"))
        + F.col("size")
    )
    last_buckets = buckets.withColumn("missing", missing).filter(
        "missing > 0 AND missing <= size"
    )
    last_buckets = SideTable.of(
        last_buckets.select(F.struct("path", "bucket").alias("key"), "missing")
    )

    edge = join_lookup(
        keyed, F.struct("path", "bucket"), last_buckets, "last", F.col("place"), "inner"
    )
    places = edge.groupBy("path", "bucket", "last.missing", "place").agg(
        F.sum("size").alias("size")
    )
    reached = F.sum("size").over(Window.partitionBy("path").orderBy("place"))
    places = places.withColumn(
        "is_taken", 2 * reached - F.col("size") <= 2 * F.col("missing")
    )
    last_key = F.coalesce(
        F.max(F.when(F.col("is_taken"), F.col("place"))),
        F.try_subtract(F.min("bucket"), F.lit(1)),
    )
    prefixes = places.groupBy(F.col("path").alias("key")).agg(
        last_key.alias("last_key")
    )
    return SideTable.of(
        leaves.rows.join(prefixes, "key", "left").select(
            "key", "whole_epochs", "last_key"
        )
    )
