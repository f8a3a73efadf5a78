"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One micro-batch generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "wickline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a new session with the configuration of `spark`, applying `defaults` for any unset keys."""
    new_session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Repartitioning with an explicit count stops AQE from coalescing partitions that are small but compute-heavy.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
