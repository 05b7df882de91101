"""Read file streams and process each micro-batch with exactly-once semantics."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.session import set_defaults
from shelfwise.sources.schemas import Feed
from shelfwise.sources.scratch import materialize, temporary_steps
from shelfwise.sources.warehouse import BatchId, Warehouse

# Per-user aggregation state outgrows executor memory, where the default state store keeps it.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    id_type: str = "bigint",
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir``, oldest first, using the feed's schema."""
    reader = spark.readStream.schema(feed.schema(id_type))
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(source_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    On restart, Spark replays the unfinished batch with the same ID. ``handle`` passes that
    ``BatchId`` to every write, so tables that have already committed the batch skip it.
    """

    name: str
    rows: DataFrame
    warehouse: Warehouse
    handle: Callable[[DataFrame, BatchId], object]

    def start(self, interval: str) -> StreamingQuery:
        """Start the query with a processing-time trigger interval such as ``"1 minute"``."""
        return self._started(processingTime=interval)

    def catch_up(self) -> None:
        """Process everything that has arrived since the job last ran, then stop."""
        self._started(availableNow=True).awaitTermination()

    def _started(self, **trigger: object) -> StreamingQuery:
        set_defaults(self.rows.sparkSession, ROCKSDB_STATE_SETTINGS)
        checkpoint = posixpath.join(
            self.warehouse.folder, "stream_checkpoints", self.name
        )
        writer = self.rows.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint
        )
        return writer.foreachBatch(self._on_batch).trigger(**trigger).start()

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        # Adaptive query execution is disabled in the streaming session, so move the batch to the warehouse session.
        spark = self.warehouse.spark
        with temporary_steps(spark):
            self.handle(materialize(batch_df, spark), BatchId(self.name, batch_number))
