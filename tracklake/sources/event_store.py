"""The month-partitioned event store.

Events are appended under ``month=yyyyMM`` folders. Within a write, rows are
range-partitioned and sorted by (month, playlist_id, track_id, added_at), so
each file covers a narrow key range and Parquet min/max statistics let scans
skip row groups; a hot month is split across many files by the range sampler
instead of landing in one task. Appends never rewrite existing files, and
repeated rows are kept: the log has no event key.

Jobs that may be repeated write numbered batches instead, under ``batch_id=N/month=yyyyMM``:
writing a number again replaces that batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas
from tracklake.functions.time import month_key, utc_date

SORT_KEY = ("playlist_id", "track_id", "added_at")


def with_month(events: DataFrame) -> DataFrame:
    return events.withColumn("month", month_key(utc_date(F.col("added_at"))))


def _write(events: DataFrame, mode: str, path: str) -> None:
    """Write events by month, sorted within it."""
    stored = with_month(events.select(*schemas.EVENT_COLUMNS))
    (stored.repartitionByRange("month", *SORT_KEY)
     .sortWithinPartitions("month", *SORT_KEY)
     .write.mode(mode).partitionBy("month").parquet(path))


def append_events(events: DataFrame, store: str) -> None:
    """Append events to the store."""
    _write(events, "append", store)


def write_batch(events: DataFrame, store: str, batch_id: int) -> None:
    """Write one numbered batch to a store of batches, in place of an earlier attempt."""
    _write(events, "overwrite", f"{store}/batch_id={batch_id}")


def read_batches(spark: SparkSession, store: str) -> DataFrame:
    """Every event in a store of batches, with its ``month``."""
    schema = T.StructType([*schemas.STORED_EVENTS.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(store).select(*schemas.EVENT_COLUMNS, "month")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All stored events with their ``month`` partition column."""
    return spark.read.schema(schemas.STORED_EVENTS).parquet(store)


def scan_events_since(spark: SparkSession, store: str, since: dt.datetime) -> DataFrame:
    """Stored events with ``added_at >= since``; months wholly before ``since`` are not read."""
    first_month = since.astimezone(dt.timezone.utc)
    return (read_store(spark, store)
            .where(F.col("month") >= F.lit(first_month.year * 100 + first_month.month))
            .where(F.col("added_at") >= F.lit(since))
            .select(*schemas.EVENT_COLUMNS))
