"""Size estimates from Spark's optimizer. They come from file listings, so reading them triggers no job."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# The optimizer's default size for a source without statistics, such as a database.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df``, assuming filters and aggregations keep every row and unknown sources are huge."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def largest_source_bytes(df: DataFrame) -> int:
    """Return the size of the largest source that ``df`` reads, ignoring sources of unknown size."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (_plan_size_bytes(sources.apply(index)) for index in range(sources.size()))
    return max((size for size in sizes if size < _UNKNOWN_SIZE_BYTES), default=0)


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
