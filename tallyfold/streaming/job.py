"""Base class and shared helpers for streaming jobs.

Jobs accept arbitrarily late data, so none sets a watermark. Unbounded state is stored in RocksDB
or Parquet, never on the heap, and is pre-aggregated before every shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfold.operators.reshape import union_by_name
from tallyfold.session import prepare, temporary_settings
from tallyfold.sources.incremental import IndexedAppendTable

# Defaults for streaming queries; values set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A resumable streaming job that stores its checkpoint and tables under ``base_path``.

    With a trigger ``interval`` such as ``"5 minutes"`` it runs until stopped. Without one it
    processes all available data and terminates.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, interval: str | None = None
    ) -> None:
        self.spark = prepare(spark)
        self.folder = base_path.rstrip("/")
        self.interval = interval

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's directory."""
        return f"{self.folder}/{name}"

    def _start_batches(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        return self._start(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def _start_appending(self, df: DataFrame, name: str) -> StreamingQuery:
        return self._start(
            df.writeStream.format("parquet").option("path", self.path(name))
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.path("checkpoint")
        )
        config = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_CONFIG.items()
        }
        with temporary_settings(self.spark, config):
            return writer.start()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Streaming deduplication has no partial aggregation and would send all duplicates of a hot row
    to one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def append_and_load_history(
    ledger: IndexedAppendTable, incoming: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch to a ledger and return its rows with all existing rows for the same keys.

    ``is_new`` flags the incoming rows. This lets two streams be joined across any delay. A native
    stream-stream join would keep every row in state indefinitely and send each hot key to one task.
    """
    incoming = ledger.write(incoming, batch_id)
    existing = ledger.lookup(incoming, batch_id)
    return union_by_name(
        df.withColumn("is_new", lit(df is incoming)) for df in (incoming, existing)
    )
