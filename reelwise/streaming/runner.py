"""Helpers for running streaming queries with an available-now or processing-time trigger."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwise.sources.versioned import KeyedTable

# State grows with the number of users and never expires, so store it in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming queries that maintain it. ``read`` returns it as of the last completed micro-batch."""

    read: Callable[[], DataFrame]
    queries: tuple[StreamingQuery, ...]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return the table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting with the same path resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval. If it is None, process the available data and stop."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so the original config can be restored right afterwards.
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            return writer.option("checkpointLocation", checkpoint_path).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    path: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows and a label that is stable across retries."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
    )
    return start(stream_df.sparkSession, writer, f"{path}/checkpoint", every)


def drain_batch(rows: DataFrame) -> None:
    """Write a retried micro-batch to the noop sink when its output is already committed.

    Spark only saves a micro-batch's state after the batch has been evaluated.
    """
    rows.write.format("noop").mode("append").save()


def upsert_once(table: KeyedTable, rows: DataFrame, label: str) -> DataFrame:
    """Upsert a micro-batch idempotently and return a scan of its stored rows."""
    if version := table.find(label):
        drain_batch(rows)
        return table.rows_of(version)
    return table.upsert(label, rows)
