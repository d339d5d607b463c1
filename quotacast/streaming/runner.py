"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotacast.session import changed_settings, default_settings, is_local_mode
from quotacast.sources.files import Location, write_once
from quotacast.sources.store import Change, Store
from quotacast.sources.tables import Inputs, conform_to_schema

BATCH_LIMIT_SETTING = "spark.quotacast.maxBatchBytes"
_DEFAULT_BATCH_LIMIT = 64 << 30

_POLL_SECONDS = 0.02
# A query copies the session config on startup, so jobs that override it must start one at a time.
_QUERY_START_LOCK = threading.RLock()
_PROGRESS_EVENT_SETTINGS = {"spark.sql.streaming.noDataProgressEventInterval": "0"}
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each batch checkpoints every state partition, so Spark's default of 200 is too high for small state or local mode.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that commits each micro-batch's ``changes`` to a store.

    The changes and the batch ID are committed atomically. Spark replays a batch if the query stopped
    before checkpointing it as complete, and the stored ID prevents it from being applied twice.
    ``large_state`` keeps the streaming state off-heap in RocksDB, unless the session config overrides it.
    """

    name: str
    stream: DataFrame
    store: Store
    changes: Callable[[DataFrame], list[Change]]
    output_mode: str = "append"
    large_state: bool = False

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query from its last checkpoint, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply
        )
        writer = writer.option(
            "checkpointLocation", f"{self.store.folder}/streams/{self.name}"
        )
        with _QUERY_START_LOCK, default_settings(
            self.stream.sparkSession, self._default_settings()
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def run_one_batch(self) -> None:
        """Process the next micro-batch, if there is one, then stop."""
        # The first trigger fires immediately and reports progress once it has committed or found no new data.
        with _QUERY_START_LOCK, changed_settings(
            self.stream.sparkSession, _PROGRESS_EVENT_SETTINGS
        ):
            query = self.start(processingTime="36500 days")
        try:
            while (
                not query.awaitTermination(_POLL_SECONDS) and query.lastProgress is None
            ):
                pass
        finally:
            query.stop()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.store.progress(self.name)
        if last_batch_id is None or batch_id > last_batch_id:
            changes = self.changes(batch)
            self.store.commit(*changes, progress={self.name: batch_id})
            self.store.tidy(
                *(change.table for change in changes if change.replaces == "nothing")
            )
        else:
            # Evaluate the replayed batch anyway: a stateful query only saves its state when the batch is computed.
            batch.write.format("noop").mode("append").save()

    def _default_settings(self) -> dict[str, str]:
        if not self.large_state:
            return {} if self.output_mode == "append" else _STATE_PARTITION_SETTINGS
        return _ROCKSDB_STATE_SETTINGS | (
            _STATE_PARTITION_SETTINGS if is_local_mode(self.stream.sparkSession) else {}
        )


def replay_as_stream(
    inputs: Inputs, table: str, store: Store, batches: int
) -> DataFrame:
    """Stream an input table, reading its current contents in about ``batches`` micro-batches.

    Batches are capped at ``spark.quotacast.maxBatchBytes``, unless a single file is larger. A folder
    is streamed in place regardless of its file count, so files added later are also picked up. A single-file
    table is first split into smaller files under the store's folder, and must not change afterwards.
    """
    spark = inputs.spark
    path = inputs.path(table)
    rows = inputs.scan(table)
    source = Location(spark, path)
    staging_dir = Location(spark, f"{store.folder}/feeds/{table}")
    max_bytes = int(spark.conf.get(BATCH_LIMIT_SETTING, str(_DEFAULT_BATCH_LIMIT)))
    version = source.file_version()
    if set(staging_dir.names()) - {version}:
        raise ValueError(
            f"{path} has been replaced since it was first streamed. A table that grows must be a folder."
        )

    def write_split_files(folder: str) -> None:
        num_files = max(batches, math.ceil(source.size() / max_bytes))
        rows.write.option(
            "maxRecordsPerFile", math.ceil(rows.count() / num_files)
        ).parquet(folder)

    if version:
        path = (staging_dir / version).path
        write_once(spark, path, write_split_files)
    # Files cannot span batches, so allow half a batch of slack to avoid an extra batch for a small remainder.
    batch_bytes = min(
        math.ceil(Location(spark, path).size() / (batches - 0.5)), max_bytes
    )
    stream = (
        spark.readStream.schema(rows.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
    return conform_to_schema(stream, inputs.schema(table), table)
