"""Approximate aggregations using fixed-size sketches, built per partition and then merged."""

from gradeloom.jobs.estimates.sketches import (
    approx_distinct_students,
    approx_grade_quantiles,
    approx_hot_keys,
    approx_shard_boundaries,
)

__all__ = [
    "approx_distinct_students",
    "approx_grade_quantiles",
    "approx_hot_keys",
    "approx_shard_boundaries",
]
