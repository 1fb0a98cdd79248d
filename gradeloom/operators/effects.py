"""Ridge regression on two crossed factors: ``value = mean + rater effect + item effect``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.operators.gram import ONE, collect_basket, pair_sums
from gradeloom.operators.linear import solve_fixed_point
from gradeloom.operators.relational import join_group_aggregates
from gradeloom.runtime import materialize


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model; ``mean`` is ``None`` if there were no observations.

    ``raters`` has ``rater_effect``. ``items`` has ``observations``, ``raw_mean`` and ``item_effect``.
    """

    mean: float | None
    raters: DataFrame
    items: DataFrame


def fit_effects(
    observations: DataFrame, rater: str, item: str, value: str, ridge: float
) -> EffectsModel:
    """Fit the effects that minimise the squared error plus ``ridge`` times the sum of squared effects.

    Expects one observation per rater and item. Given the item effects, each rater effect has a closed
    form. Substituting it leaves one equation per item, whose coefficients take a single pass over
    the data, whereas alternating least squares would take hundreds.
    """
    if ridge <= 0:
        raise ValueError("ridge must be positive for the minimum to be unique")
    basket = collect_basket(item, y=F.col(value)).alias("seen")
    rater_aggs = [F.count("*").alias("n"), F.sum(value).alias("total")]
    raters = materialize(observations.groupBy(rater).agg(basket, *rater_aggs))
    mean = raters.agg(F.sum("total") / F.sum("n")).first()[0]

    # Rater effect = unadjusted effect ("alone") - shrinkage ("shrink") * sum of the rated items' effects.
    shrinkage = 1 / (F.col("n") + ridge)
    unadjusted_effect = (F.col("total") - F.col("n") * F.lit(mean)) * shrinkage
    raters = raters.withColumns({"shrink": shrinkage, "alone": unadjusted_effect})
    items = _fit_items(raters, mean, ridge).withColumnRenamed("node", item)
    rater_items = raters.select(
        rater, "alone", "shrink", F.explode("seen.item").alias(item)
    )
    rater_effects = (
        join_group_aggregates(rater_items, items, [item])
        .groupBy(rater, "alone", "shrink")
        .agg(
            (F.col("alone") - F.col("shrink") * F.sum("item_effect")).alias(
                "rater_effect"
            )
        )
    )
    return EffectsModel(mean, rater_effects.select(rater, "rater_effect"), items)


def _fit_items(raters: DataFrame, mean: float | None, ridge: float) -> DataFrame:
    enriched_basket = F.transform(
        "seen",
        lambda entry: entry.withField("shrink", F.col("shrink")).withField(
            "alone", F.col("alone")
        ),
    )
    products = {name: (name, ONE) for name in ("y", "shrink", "alone")}
    sums = materialize(
        pair_sums(
            raters.select(enriched_basket.alias("seen")), "seen", "seen", **products
        )
    )

    residual = F.col("y") - F.col("rows") * F.lit(mean) - F.col("alone")
    equations = sums.filter("left_item = right_item").select(
        F.col("left_item").alias("node"),
        F.col("rows").alias("observations"),
        (F.col("y") / F.col("rows")).alias("raw_mean"),
        (residual / (F.col("rows") + ridge)).alias("constant"),
    )
    edges = sums.join(equations, F.col("right_item") == F.col("node")).select(
        F.col("left_item").alias("source"),
        F.col("node").alias("target"),
        (F.col("shrink") / (F.col("observations") + ridge)).alias("weight"),
    )
    solution = equations.join(solve_fixed_point(equations, edges), "node")
    return solution.select(
        "node", "observations", "raw_mean", F.col("value").alias("item_effect")
    )
