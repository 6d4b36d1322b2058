"""Keep the daily artist rollup current from a stream of events.

Each micro-batch appends its own states (the materialized-view pattern): no
streaming state and no watermark, so a late event of any age is merged on
read like any other. A replayed batch id replaces its own states, and batches
count only once committed, so restarts neither lose nor double-count input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake import schemas
from tracklake.operators import rollup
from tracklake.sources import state_store


def _write_states(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        state_store.write_batch(batch.sparkSession, rollup.artist_daily_states(batch), store, batch_id)
    return write


def start_rollup_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                        max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the query that turns event files from ``source`` into rollup states."""
    stream = (spark.readStream.schema(schemas.TRACK_EVENTS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    writer = stream.writeStream.foreachBatch(_write_states(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The rollup merged over every committed state."""
    return rollup.rollup_from_states(state_store.read_states(spark, store))
