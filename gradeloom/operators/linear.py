"""Linear systems whose unknowns are the nodes of a weighted graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.runtime import IterationCheckpointer

DIRECT_SOLVE_NODES = 1_000
TOLERANCE = 1e-11


def solve_fixed_point(
    constants: DataFrame, edges: DataFrame, max_direct_nodes: int = DIRECT_SOLVE_NODES
) -> DataFrame:
    """Solve for each ``node``'s ``value``: its ``constant`` plus the weighted sum of its sources' values.

    ``edges`` has one ``weight`` per ``source`` and ``target``, and must define a contraction. Systems
    with up to ``max_direct_nodes`` unknowns (a matrix of a few megabytes) are solved directly on the
    driver. Larger ones use fixed-point iteration on the cluster. Both inputs are read repeatedly and
    should be materialized.
    """
    head = (
        constants.select("node", "constant")
        .limit(max_direct_nodes + 1)
        .toArrow()
        .sort_by("node")
    )
    if head.num_rows > max_direct_nodes:
        return _iterate(constants.select("node", "constant"), edges)
    nodes = head["node"].to_numpy()
    source, target, weight = (
        c.to_numpy() for c in edges.select("source", "target", "weight").toArrow()
    )
    coefficients = np.eye(len(nodes))
    coefficients[nodes.searchsorted(target), nodes.searchsorted(source)] -= weight
    values = np.linalg.solve(coefficients, head["constant"].to_numpy())
    return constants.sparkSession.createDataFrame(
        pa.table({"node": nodes, "value": values})
    )


def _iterate(constants: DataFrame, edges: DataFrame) -> DataFrame:
    values = constants.withColumn("value", F.col("constant"))
    max_change = float("inf")
    checkpointer = IterationCheckpointer()
    while max_change > TOLERANCE:
        weighted_sums = (
            edges.join(values.withColumnRenamed("node", "source"), "source")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("weight") * F.col("value")).alias("inflow"))
        )
        new_value = F.col("constant") + F.coalesce("inflow", F.lit(0.0))
        relative_change = F.abs(new_value - F.col("value")) / F.greatest(
            F.abs(new_value), F.lit(1.0)
        )
        values = checkpointer.advance(
            values.join(weighted_sums, "node", "left").select(
                "node",
                "constant",
                new_value.alias("value"),
                relative_change.alias("change"),
            )
        )
        max_change = values.agg(F.max("change")).first()[0]
    return values.select("node", "value")
