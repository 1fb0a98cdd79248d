"""Benchmark a fixed set of statements against stored data."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.operators.relational import union_all
from gradeloom.runtime import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkloadReport:
    """Deterministic statement results, kept separate from their non-deterministic timings."""

    results: DataFrame
    seconds: Mapping[str, float]


def time_statements(summaries: Mapping[str, DataFrame]) -> WorkloadReport:
    """Materialize each statement's summary sequentially and log its elapsed time."""
    results, elapsed_seconds = [], {}
    for name, summary in summaries.items():
        start_time = time.perf_counter()
        results.append(materialize(summary.select(F.lit(name).alias("statement"), "*")))
        elapsed_seconds[name] = time.perf_counter() - start_time
        log.info("%s took %.3f s", name, elapsed_seconds[name])
    return WorkloadReport(union_all(results), elapsed_seconds)
