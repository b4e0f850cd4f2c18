"""Replay stored raw tables as landing files to run a streaming job over historical data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.plans.bronze import landed_before, landed_since
from waybill.sources.files import StoragePath

_MIN_ROWS_PER_FILE = 20_000


def replay(dfs_by_dir: Mapping[str, DataFrame], num_batches: int = 3) -> Iterator[int]:
    """Write each DataFrame unchanged to its landing directory in equal landed_at intervals, yielding after each.

    All batches are written concurrently to paths that Spark treats as hidden, then renamed one batch at a time.
    """
    timestamps_df = reduce(
        DataFrame.union, (df.select("landed_at") for df in dfs_by_dir.values())
    )
    spark = timestamps_df.sparkSession
    min_ts, max_ts, row_count = timestamps_df.agg(
        F.min("landed_at"), F.max("landed_at"), F.count("*")
    ).first()
    if row_count == 0:
        return
    start_times = sorted(
        {
            min_ts + (max_ts - min_ts) * index // num_batches
            for index in range(num_batches)
        }
    )
    # Write enough files per batch for every core to read one, regardless of the source table's file count.
    rows_per_file = max(
        row_count // (num_batches * spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_FILE,
    )

    def write_batch(
        df: DataFrame, start: datetime, end: datetime | None, path: str
    ) -> None:
        landed_before(landed_since(df, start), end).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)

    write_tasks = (
        partial(write_batch, df, *interval, f"{landing_dir}/_period-{index}")
        for landing_dir, df in dfs_by_dir.items()
        for index, interval in enumerate(pairwise([*start_times, None]))
    )
    run_concurrently(spark, *write_tasks)
    for index in range(len(start_times)):
        for landing_dir in dfs_by_dir:
            StoragePath(spark, f"{landing_dir}/_period-{index}").rename(
                f"period-{index}"
            )
        yield index
