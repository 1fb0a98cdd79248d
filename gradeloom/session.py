"""SparkSession setup for the CLI. Jobs work with any session and leave its configuration unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Fixed at Spark startup, so only settings passed by the caller override them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Generated code for a wide table is slow to compile, and jobs query the same table repeatedly.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when not already set by spark-defaults.conf or spark-submit.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A wide table has about 100 partition folders; listing them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(
    app_name: str = "gradeloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
