"""Streaming sinks that write to tables with exactly-once semantics.

Spark replays the last batch on restart. Upserting running totals is idempotent; an append
commits its batch ID together with its rows and skips batches that are already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame

from shelfcast.session import temporary_defaults
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import Table

# Without a watermark, state is never evicted, so use RocksDB to keep it off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_APPENDED_FOLDERS = 256

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger of a streaming query.

    Without ``every``, the query processes all available input and stops. With a trigger interval
    such as ``"1 minute"``, it runs until it is stopped.
    """

    checkpoint: Folder
    every: str | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Run ``batch_fn`` on each micro-batch, resuming from the checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(batch_fn)
        )
        with _START_LOCK, temporary_defaults(
            stream_df.sparkSession, STATE_STORE_SETTINGS
        ):
            query = writer.start(checkpointLocation=self.checkpoint.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(self, totals_df: DataFrame, table: Table, keys: list[str]) -> None:
        """Keep a table in sync with a streaming aggregate by upserting the changed keys."""
        self.for_each_batch(
            totals_df, "update", lambda batch_df, _: table.upsert(batch_df, keys)
        )

    def append(self, stream_df: DataFrame, table: Table) -> None:
        """Append each row of a stateless stream to a table exactly once."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.notes.get("batch", -1):
                if len(table.data_folders()) >= MAX_APPENDED_FOLDERS:
                    table.compact()
                table.append(batch_df, batch=batch_id)

        self.for_each_batch(stream_df, "append", append_batch)
