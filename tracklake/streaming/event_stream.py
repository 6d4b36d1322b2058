"""Land a stream of events in the month-partitioned event store.

Each micro-batch is written under ``<store>/batch_id=N/month=M``, sorted by
(playlist_id, track_id, added_at) within the month. Writing a batch id
replaces that batch's folder, so a micro-batch replayed after a failure is
written once, and the checkpoint records consumed input so a restarted query
continues where it stopped. Readers see one table partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake import schemas
from tracklake.sources import event_store

def start_event_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the query that lands event files from ``source`` in the store."""
    stream = (spark.readStream.schema(schemas.TRACK_EVENTS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: event_store.write_batch(batch, store, batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_store(spark: SparkSession, store: str) -> DataFrame:
    """Every landed event with its ``month``."""
    return event_store.read_batches(spark, store)
