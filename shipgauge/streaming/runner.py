"""Shared helpers for running the streaming jobs.

A job processes all available files in size-limited micro-batches and then returns. If the session
config ``spark.shipgauge.stream.interval`` is set, it keeps polling for new files instead. Rerunning
with the same output directory resumes from the checkpoint. Sinks detect replayed batches, giving
exactly-once semantics. No watermark is set, because duplicates and corrections arrive months late.
State therefore grows with the number of keys, and is stored in RocksDB rather than on the heap.
"""

from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipgauge.runtime import default_settings
from shipgauge.sources.stored import StoredTable
from shipgauge.sources.warehouse import Warehouse

INTERVAL_SETTING = "spark.shipgauge.stream.interval"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_BATCH = "stream-"

# Takes a batch's DataFrame and name. Returns True if it read the rows, False if it skipped a replay.
BatchWriter = Callable[[DataFrame, str], bool]


def run_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_writer: BatchWriter,
    appends_to: Collection[StoredTable] = (),
) -> None:
    """Call ``batch_writer`` with each micro-batch's new or changed rows and a unique batch name.

    A stream that loses its checkpoint reprocesses all input. This is safe for upserts but would
    duplicate appended rows, so the query fails if a table in ``appends_to`` was last written from
    a different checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint; the query ID distinguishes them from replays.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_prefix = f"{_STREAM_BATCH}{query_id}-"
        for table in appends_to:
            last_batch = table.manifest().batch or ""
            if last_batch.startswith(_STREAM_BATCH) and not last_batch.startswith(
                batch_prefix
            ):
                raise RuntimeError(
                    f"{table.location.path} was written from another checkpoint; "
                    "restore that checkpoint or choose a new output folder"
                )
        if not batch_writer(batch_df, f"{batch_prefix}{batch_id}"):
            # State is only committed when the batch is fully evaluated, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()

    interval = warehouse.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**trigger)
    )
    # A query copies the session config when it starts.
    with default_settings(warehouse.spark, STATE_SETTINGS):
        query = stream_writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    df: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the named table after each batch, and return the table."""
    table = warehouse.table(name)
    run_stream(
        df, warehouse, name, lambda batch_df, batch: table.upsert(batch_df, keys, batch)
    )
    return table.read_or_empty(df.schema)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle every duplicate of a
    key to one task, so each Arrow batch is deduplicated locally first.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
