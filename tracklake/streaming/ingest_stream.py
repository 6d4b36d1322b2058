"""Ingest landing files as they arrive.

Playlist files, then feature files, are read as streams of ``(file_path,
body)`` rows; each micro-batch applies its files as runs in path order and
publishes a complete catalog version. The ingest skips files that a published
version already applied, so a replayed micro-batch changes nothing, and the
checkpoints record which input was consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tracklake import schemas
from tracklake.plans.defaults import INGEST_RUN_TS
from tracklake.plans.ingest import ingest
from tracklake.sources.tables import Catalog


def _apply(start: Catalog, store: str, run_ts: dt.datetime, features: bool):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        empty = spark.createDataFrame([], schemas.LANDED_FILES)
        playlist_files, feature_files = (empty, batch) if features else (batch, empty)
        ingest(spark, start, playlist_files, feature_files, store, run_ts, "quarantine")
    return apply


def run_ingest_stream(spark: SparkSession, start: Catalog, playlist_source: str, feature_source: str,
                      store: str, checkpoint: str, run_ts: dt.datetime = INGEST_RUN_TS,
                      max_files_per_trigger: int = 1) -> None:
    """Apply every landing file available now: playlist files first, then feature files."""
    for name, source, features in (("playlists", playlist_source, False), ("features", feature_source, True)):
        stream = (spark.readStream.schema(schemas.LANDED_FILES)
                  .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
        query = (stream.writeStream.foreachBatch(_apply(start, store, run_ts, features))
                 .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
        query.awaitTermination()
