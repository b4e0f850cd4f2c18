"""Apply vectorised functions to whole texts in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from waybill.llm.arrays import slice_by_size
from waybill.operators.sizes import largest_source_bytes

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 256
MIN_BYTES_PER_CORE = 4 << 20
# Limit the Arrow batch size, as the JVM and the Python worker each hold several copies of the current batch.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def to_valid_utf8(column: str | Column = "text") -> Column:
    """Sanitise text for the operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    columns: Iterable[str], added_columns: Iterable[str]
) -> list[str]:
    """Return the ``columns`` whose names don't collide with ``added_columns``, ignoring case."""
    reserved_names = {name.lower() for name in added_columns}
    return [name for name in columns if name.lower() not in reserved_names]


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to use all cores, as text processing is expensive per byte."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        largest_source_bytes(df) < cores * MIN_BYTES_PER_CORE
        and 0 < len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if needs_repartition else df


def map_chunks(
    df: DataFrame,
    func: Callable[..., Sequence],
    fields: Mapping[str, str | DataType],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the Arrow columns of each chunk of rows. It must return columns of the types in ``fields``.

    Each chunk holds about ``chunk_bytes`` of text or list items, and rows are never split. If
    ``BATCH_BYTES_CONFIG_KEY`` is unset in the session, it is set to ``BATCH_BYTES``; this does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    names = [f"_{i}" for i in range(len(fields))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = sum(
                map(_lengths, batch.columns), np.full(batch.num_rows, ROW_BYTES)
            )
            for chunk in slice_by_size(row_sizes, chunk_bytes):
                yield pa.record_batch(list(func(*batch[chunk].columns)), names)
            # Workers are reused and would otherwise retain their peak memory allocation in all later jobs.
            del batch
            pa.default_memory_pool().release_unused()

    renamed = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    types = (
        DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype
        for dtype in fields.values()
    )
    return renamed.mapInArrow(
        process_batches, StructType(list(map(StructField, names, types)))
    ).toDF(*fields)


def annotate(
    df: DataFrame,
    keep_columns: Sequence[str],
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    fields: Mapping[str, str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``keep_columns``, followed by the ``fields`` that ``func`` computes from chunks of ``inputs``."""
    keep_columns = passthrough_columns(keep_columns, fields)
    # Pack the passthrough columns into one struct to avoid name collisions.
    passthrough_struct = F.struct(
        F.lit(True).alias("_"),
        *(named(name).alias(f"_{i}") for i, name in enumerate(keep_columns)),
    )
    selected = repartition_small_input(
        df.select(passthrough_struct.alias("_carried"), *inputs)
    )
    all_fields = {"_carried": selected.schema[0].dataType, **fields}
    result = map_chunks(
        selected,
        lambda passthrough, *columns: [passthrough, *func(*columns)],
        all_fields,
        chunk_bytes,
    )
    return result.select(
        *(F.col(f"_carried._{i}").alias(name) for i, name in enumerate(keep_columns)),
        *fields,
    )


def _lengths(column: pa.Array) -> np.ndarray | int:
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy()
    return 0
