"""The daily per-artist rollup as mergeable states.

A state row holds, for one (UTC date, artist), a HyperLogLog sketch of the
distinct tracks added, the addition count and the popularity and energy sums.
Means are never stored: readers divide the merged sums by the merged count, so
states from any split of the log (micro-batches, late data, replays) merge to
the same answer. Sketches union exactly; only the final estimate is approximate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.time import month_key, utc_date
from tracklake.operators.events import additions

# Sketch precision: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14
STATE_COLUMNS = ("date", "artist_id", "tracks_sketch", "unique_tracks_estimate", "total_additions",
                 "popularity_sum", "energy_sum")


def artist_daily_states(events: DataFrame, *parts: str) -> DataFrame:
    """States per (date, artist_id) over add events, zero energy included; ``parts`` are columns whose values get states of their own."""
    adds = additions(events).withColumn("date", utc_date(F.col("added_at")))
    return (adds.groupBy(*parts, "date", "artist_id").agg(
        F.hll_sketch_agg("track_id", SKETCH_LG_K).alias("tracks_sketch"),
        F.count(F.lit(1)).alias("total_additions"),
        F.sum(F.col("popularity").cast("bigint")).alias("popularity_sum"),
        F.sum(F.col("energy").cast("double")).alias("energy_sum"))
        .withColumn("unique_tracks_estimate", F.hll_sketch_estimate("tracks_sketch"))
        .select(*parts, *STATE_COLUMNS))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge any number of state rows into one still-mergeable row per (date, artist_id)."""
    return (states.groupBy("date", "artist_id").agg(
        F.hll_union_agg("tracks_sketch").alias("tracks_sketch"),
        F.sum("total_additions").alias("total_additions"),
        F.sum("popularity_sum").alias("popularity_sum"),
        F.sum("energy_sum").alias("energy_sum"))
        .withColumn("unique_tracks_estimate", F.hll_sketch_estimate("tracks_sketch"))
        .select(*STATE_COLUMNS))


def with_month(states: DataFrame) -> DataFrame:
    return states.withColumn("month", month_key(F.col("date")))


def rollup_from_states(states: DataFrame) -> DataFrame:
    """Readable rollup: merged distinct estimate, count and the two means."""
    merged = merge_states(states)
    return merged.select(
        "date", "artist_id", F.col("unique_tracks_estimate").alias("unique_tracks"), "total_additions",
        (F.col("popularity_sum") / F.col("total_additions")).alias("avg_popularity"),
        (F.col("energy_sum") / F.col("total_additions")).alias("avg_energy"))


def report_start(as_of: dt.datetime, days: int) -> dt.date:
    """First date reported: the UTC date of ``as_of`` minus ``days`` (so ``days + 1`` dates)."""
    return as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=days)


def artist_daily_report(states: DataFrame, as_of: dt.datetime, days: int = 7,
                        limit: int | None = 50) -> DataFrame:
    """Merged states for dates from ``report_start(as_of, days)`` on, newest first.

    When the states carry a ``month`` partition column, whole months before the
    first date are pruned.
    """
    start = report_start(as_of, days)
    if "month" in states.columns:
        states = states.where(F.col("month") >= F.lit(start.year * 100 + start.month))
    report = rollup_from_states(states.where(F.col("date") >= F.lit(start)))
    ordered = report.orderBy(F.desc("date"), F.desc("unique_tracks"), F.asc("artist_id"))
    return ordered.limit(limit) if limit is not None else ordered


def exact_daily_rollup(events: DataFrame) -> DataFrame:
    """The daily per-artist rollup with exact distinct counts, straight from the events."""
    adds = additions(events).withColumn("date", utc_date(F.col("added_at")))
    return adds.groupBy("date", "artist_id").agg(
        F.countDistinct("track_id").alias("unique_tracks"),
        F.count(F.lit(1)).alias("total_additions"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg(F.col("energy").cast("double")).alias("avg_energy"))
