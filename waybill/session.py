"""SparkSession setup for CLI jobs, and temporary config overrides for individual steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep per-day or per-carrier sketches in memory instead of falling back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Batch runs and streaming micro-batches repeat the same plans. These two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_SPLIT_BYTES = 16 << 20


def build_session(
    app_name: str = "waybill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The config is for tuning only; results are the same in any session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def tuned(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Override a performance-only Spark setting for the whole session, restoring it when the block exits."""
    previous_value = spark.conf.get(key)
    if previous_value == str(value):
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file splits at ``MAX_SPLIT_BYTES``, for steps where each task sorts its entire input."""
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return tuned(
        spark,
        "spark.sql.files.maxPartitionBytes",
        min(current_max_bytes, MAX_SPLIT_BYTES),
    )
