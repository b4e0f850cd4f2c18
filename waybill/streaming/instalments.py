"""Write streaming micro-batches to a lake with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.jobs.catalog import publishing_layers
from waybill.sources.lake import Transaction, Lake
from waybill.tables import Table

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_landing_stream(
    spark: SparkSession, table: Table, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a raw table from the Parquet files under ``path``, recursively and regardless of file age.

    By default, a micro-batch contains all unprocessed files. ``max_files`` splits batches by modification
    time, which can reorder rows from files written together, so use it only for order-independent jobs.
    """
    reader = spark.readStream.schema(table.ddl).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


@dataclass(frozen=True)
class LakeWriter:
    """A streaming job that commits one lake version per micro-batch and stores its checkpoint in the lake.

    Spark replays a micro-batch if the job stops between the commit and the checkpoint. Each version
    therefore records its batch ID, which makes replays idempotent. Spark does not prune the columns
    of a micro-batch, so ``stream`` should select only those that ``apply`` needs.

    Set ``state_partitions`` for a streaming aggregation. The query then runs in update mode with that
    many state store partitions, instead of the session's shuffle partition count.
    """

    stream: DataFrame
    lake: Lake
    job: str
    apply: Callable[[Transaction, DataFrame], None]
    state_partitions: int | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream
        if self.state_partitions is not None:
            isolated_df = _with_isolated_session(
                self.stream, {_SHUFFLE_PARTITIONS: str(self.state_partitions)}
            )
            writer = isolated_df.writeStream.outputMode("update")
        checkpoint = str(self.lake.root / f"_streams/{self.job}")
        return (
            writer.foreachBatch(self._publish)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )

    def drain(self) -> None:
        """Process all available files that have not been processed yet, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        bookmark_key = f"{self.job}.last_instalment"
        idempotency_key = f"{query_id}/{batch_id}"
        with publishing_layers(self.lake) as txn:
            if txn.marks.get(bookmark_key) != idempotency_key:
                self.apply(txn, batch_df)
                txn.marks[bookmark_key] = idempotency_key
            elif self.state_partitions is not None:
                # Consume the replayed batch anyway, or the aggregation will not commit its state.
                batch_df.write.save(format="noop", mode="append")


def _with_isolated_session(
    stream_df: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Return the stream bound to a copy of its session, so that config overrides do not affect other queries."""
    parent_session = stream_df.sparkSession
    view_name = f"waybill_{uuid4().hex}"
    isolated_session = parent_session.newSession()
    for key, value in {**parent_session.conf.getAll, **overrides}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{parent_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
