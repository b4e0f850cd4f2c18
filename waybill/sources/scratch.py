"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session without separate executors may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/waybill/{prefix}-{uuid4().hex}"


def write_new(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder``, which must not exist yet, and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back.

    This truncates lineage, survives executor loss, and gives Spark an actual size instead of an estimate.
    """
    return write_new(df, new_scratch_path(df.sparkSession, prefix))
