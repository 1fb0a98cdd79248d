"""Course association reports: pairwise grade correlations and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.functions.grades import is_valid_grade
from gradeloom.operators.gram import ONE, collect_basket, pair_sums
from gradeloom.operators.relational import drop_null_keys, union_all
from gradeloom.plans.star import with_term
from gradeloom.runtime import IterationCheckpointer, materialize
from gradeloom.sources.warehouse import Source, open_warehouse

HISTORY_COURSE = ("academic_history_id", "course_id")

# Below this threshold, a variance computed from sums of squares loses too much precision to cancellation.
VARIANCE_STABILITY_THRESHOLD = 1e-3


def course_grade_correlation(
    spark: SparkSession, source: Source, min_histories: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of best grades per course pair, over histories with both courses.

    Moments for all pairs are computed with matrix products. The few pairs with near-zero variance
    are recomputed from individual rows, so constant grades yield null instead of floating-point noise.
    """
    facts = open_warehouse(spark, source).facts
    valid_facts = drop_null_keys(facts, HISTORY_COURSE).filter(is_valid_grade())
    best_grades = valid_facts.groupBy(*HISTORY_COURSE).agg(
        F.max("grade").alias("grade")
    )

    moments = materialize(
        _compute_pair_moments(best_grades).filter(F.col("histories") >= min_histories)
    )
    is_unstable = F.least("variance_a", "variance_b") < VARIANCE_STABILITY_THRESHOLD
    unstable_pairs = moments.filter(is_unstable)
    if not unstable_pairs.isEmpty():
        moments = moments.filter(~is_unstable).unionByName(
            _compute_stable_moments(unstable_pairs, best_grades)
        )
    pearson = F.try_divide("covariance", F.sqrt("variance_a") * F.sqrt("variance_b"))
    return moments.select(
        "course_a",
        "course_b",
        "histories",
        "mean_a",
        "mean_b",
        F.round(pearson, 9).alias("correlation"),
    )


def _compute_pair_moments(best_grades: DataFrame) -> DataFrame:
    def mean(sum_column: str) -> Column:
        return F.col(sum_column) / F.col("rows")

    grade = F.col("grade")
    course_basket = collect_basket("course_id", x=grade, xx=grade * grade).alias(
        "courses"
    )
    sums = pair_sums(
        best_grades.groupBy("academic_history_id").agg(course_basket),
        "courses",
        "courses",
        a=("x", ONE),
        b=(ONE, "x"),
        aa=("xx", ONE),
        bb=(ONE, "xx"),
        ab=("x", "x"),
    )
    return sums.filter("left_item < right_item").select(
        F.col("left_item").alias("course_a"),
        F.col("right_item").alias("course_b"),
        F.col("rows").alias("histories"),
        mean("a").alias("mean_a"),
        mean("b").alias("mean_b"),
        (mean("aa") - mean("a") * mean("a")).alias("variance_a"),
        (mean("bb") - mean("b") * mean("b")).alias("variance_b"),
        (mean("ab") - mean("a") * mean("b")).alias("covariance"),
    )


def _compute_stable_moments(pairs: DataFrame, best_grades: DataFrame) -> DataFrame:
    return (
        pairs.select("course_a", "course_b")
        .join(best_grades.toDF("history", "course_a", "a"), "course_a")
        .join(best_grades.toDF("history", "course_b", "b"), ["history", "course_b"])
        .groupBy("course_a", "course_b")
        .agg(
            F.count("*").alias("histories"),
            F.avg("a").alias("mean_a"),
            F.avg("b").alias("mean_b"),
            F.var_pop("a").alias("variance_a"),
            F.var_pop("b").alias("variance_b"),
            F.covar_pop("a", "b").alias("covariance"),
        )
    )


def frequent_course_bundles(
    spark: SparkSession, source: Source, min_share: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more courses, using one basket per academic history and term.

    These also identify the wide-table columns that are populated together. An itemset must have a
    support of at least ``min_share`` and appear in at least ``min_baskets`` baskets.
    """
    warehouse = open_warehouse(spark, source)
    facts = drop_null_keys(warehouse.facts, HISTORY_COURSE)
    baskets = materialize(
        with_term(facts, warehouse)
        .repartition("academic_history_id", *TERM)
        .groupBy("academic_history_id", *TERM)
        .agg(F.sort_array(F.collect_set("course_id")).alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_support_count = max(
        1, min_baskets, math.ceil(Fraction(str(min_share)) * basket_count)
    )
    return (
        _find_frequent_itemsets(baskets, min_support_count)
        .filter(F.size("items") > 1)
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias("courses"),
            F.size("items").alias("course_count"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / basket_count).alias("support"),
        )
    )


def _find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return the itemsets found in at least ``min_support_count`` baskets, with their count as ``freq``.

    Each basket's ``items`` must be sorted. Every iteration extends a basket's frequent itemsets by one
    subsequent item, until no candidate is frequent. Only counts are shuffled, and no task holds baskets
    in memory.
    """
    checkpointer = IterationCheckpointer()
    itemsets_by_size = []
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("items"), F.col("items").alias("later")
    )
    while True:
        candidates = prefixes.select(
            "*", F.posexplode("later").alias("position", "item")
        ).select(
            F.concat("items", F.array("item")).alias("items"),
            F.slice("later", F.col("position") + 2, F.size("later")).alias("later"),
        )
        candidate_counts = candidates.groupBy("items").agg(F.count("*").alias("freq"))
        itemsets_by_size.append(
            materialize(candidate_counts.filter(F.col("freq") >= min_support_count))
        )
        if itemsets_by_size[-1].isEmpty():
            return union_all(itemsets_by_size)
        prefixes = candidates.filter(F.size("later") > 0).join(
            itemsets_by_size[-1], "items", "left_semi"
        )
        # Most single items are frequent, so the first iteration prunes too little to be worth checkpointing.
        if len(itemsets_by_size) > 1:
            prefixes = checkpointer.advance(prefixes)
