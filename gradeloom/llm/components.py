"""Connected components. Each task reduces its local edges to star graphs, which Spark then merges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.frames import SideTable
from gradeloom.operators.graph import connected_components


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def find_component_roots(edges: DataFrame, src: str, dst: str) -> SideTable:
    """Map each node with an edge to another node (``key``) to the smallest node in its component (``root``)."""
    canonical_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return SideTable.of(
        connected_components(canonical_edges.filter("high > low").distinct()).toDF(
            "key", "root"
        )
    )
