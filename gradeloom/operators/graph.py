"""Graph algorithms on DataFrames.

When nodes are connected by sharing a group, the input is a membership table. A group of n members
then takes n rows rather than n squared edges, and is only aggregated with ``min``, which is applied
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.operators.linear import solve_fixed_point
from gradeloom.operators.relational import join_group_aggregates
from gradeloom.runtime import IterationCheckpointer, frees_scratch, materialize

HOPS_PER_CONSOLIDATION = 8


def group_edges(members: DataFrame, node: str, group: Sequence[str]) -> DataFrame:
    """Build edges from each group member (``high``) to the group's minimum member (``low``)."""
    group_bounds = members.groupBy(*group).agg(
        F.min(node).alias("low"), F.max(node).alias("last")
    )
    multi_member_groups = group_bounds.filter(F.col("low") < F.col("last"))
    edges = join_group_aggregates(members, multi_member_groups, group).select(
        F.col(node).alias("high"), "low"
    )
    return edges.filter("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``high``-to-``low`` edges with its component's minimum node as ``root``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which collapse a chain in a logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges)
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    nodes = edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("root")
    )
    return nodes.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    joined = join_group_aggregates(
        edges, _min_neighbours(edges).toDF("low", "least"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined = join_group_aggregates(edges, _min_neighbours(edges), ["high"])
    endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(endpoint.alias("high"), F.col("least").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower node has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()


@frees_scratch
def nearest_sources(
    members: DataFrame, node: str, group: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Find each reachable node's ``nearest_source`` and distance in ``hops``; ties go to the smallest source.

    This is a multi-source breadth-first search in which nodes that share a group are one hop apart.
    It runs until the frontier is empty, and each hop materializes only the newly visited nodes.
    """
    members = materialize(members.select(node, *group))
    initial_frontier = sources.select(
        node, F.lit(0).alias("hops"), F.col(node).alias("nearest_source")
    )
    visited = frontier = materialize(initial_frontier)
    min_source = F.min("nearest_source").alias("nearest_source")
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        frontier_groups = members.join(frontier, node).groupBy(*group).agg(min_source)
        neighbours = (
            join_group_aggregates(members, frontier_groups, group)
            .groupBy(node)
            .agg(min_source)
        )
        frontier = materialize(
            neighbours.join(visited, node, "left_anti").withColumn("hops", F.lit(hops))
        )
        visited = visited.unionByName(frontier)
        if hops % HOPS_PER_CONSOLIDATION == 0:
            visited = materialize(visited)
    return visited


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute each ``node``'s ``out_weight`` and weighted PageRank ``score``; the scores sum to 1.

    Random jumps and the score of dangling nodes are distributed uniformly. They therefore only scale
    the solution, which is computed with a constant of 1 in their place and then normalised.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    transition_weight = damping * F.col("weight") / F.col("out_weight")
    transitions = join_group_aggregates(edges, out_weights, ["source"]).withColumn(
        "weight", transition_weight
    )
    nodes = materialize(
        nodes.join(out_weights.withColumnRenamed("source", "node"), "node", "left")
    )
    solution = solve_fixed_point(nodes.withColumn("constant", F.lit(1.0)), transitions)
    score = F.col("value") / F.lit(solution.agg(F.sum("value")).first()[0])
    return (
        nodes.fillna(0)
        .join(solution, "node")
        .select("node", "out_weight", score.alias("score"))
    )
