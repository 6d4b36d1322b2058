"""Daily states that answer questions about any range of dates without the event log.

Playlists keep a quantile sketch of their energies and a sketch of their most frequent
artists; artists keep a sketch of the distinct tracks that playlists added. States from any
split of the log merge to the same bounds, so later events only add states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.time import utc_date
from tracklake.operators.events import QUARTILES, additions

# Quantile sketches of this size err by about 0.4 per cent of the ranks.
QUANTILE_SIZE = 800
# Frequent-item sketches follow this many artists, for counts within 0.1 per cent of the total.
ARTISTS_FOLLOWED = 5_000
# 2^15 hashes: differences of track sets err by about 0.6 per cent of the two together, and not at all below that size.
TRACKS_LG_SIZE = 15


def playlist_energy_states(events: DataFrame) -> DataFrame:
    """One state per (date, playlist_id) over add events with a known energy."""
    known = additions(events).where(F.col("energy") > 0).withColumn("energy", F.col("energy").cast("double"))
    return known.groupBy(utc_date(F.col("added_at")).alias("date"), "playlist_id").agg(
        F.count(F.lit(1)).alias("total_tracks"), F.sum("energy").alias("energy_sum"),
        F.kll_sketch_agg_double("energy", F.lit(QUANTILE_SIZE)).alias("energies"),
        F.call_function("approx_top_k_accumulate", F.col("artist_id"), F.lit(ARTISTS_FOLLOWED)).alias("artists"))


def merge_playlist_energy(states: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge states that agree in ``keys``, by default date and playlist, into one that still merges."""
    return states.groupBy(*(keys or ("date", "playlist_id"))).agg(
        F.sum("total_tracks").alias("total_tracks"), F.sum("energy_sum").alias("energy_sum"),
        F.kll_merge_agg_double("energies", F.lit(QUANTILE_SIZE)).alias("energies"),
        F.call_function("approx_top_k_combine", F.col("artists"), F.lit(ARTISTS_FOLLOWED)).alias("artists"))


def read_playlist_energy(merged: DataFrame, k: int = 5) -> DataFrame:
    """Merged states in readable form: counts, mean, quartiles and the ``k`` most frequent artists."""
    keys = [c for c in merged.columns if c not in ("total_tracks", "energy_sum", "energies", "artists")]
    top = F.call_function("approx_top_k_estimate", F.col("artists"), F.lit(k))
    return merged.select(*keys, "total_tracks", (F.col("energy_sum") / F.col("total_tracks")).alias("avg_energy"),
                         F.kll_sketch_get_quantile_double("energies", F.array(*map(F.lit, QUARTILES))).alias("energy_quartiles"),
                         F.transform(top, lambda each: each["item"]).alias("top_artists_by_frequency"))


def artist_track_states(events: DataFrame) -> DataFrame:
    """One state per (date, artist_id): the distinct tracks added that day."""
    return additions(events).groupBy(utc_date(F.col("added_at")).alias("date"), "artist_id").agg(
        F.theta_sketch_agg("track_id", TRACKS_LG_SIZE).alias("tracks"))


def merge_artist_tracks(states: DataFrame) -> DataFrame:
    """One still-mergeable state per date and artist."""
    return states.groupBy("date", "artist_id").agg(F.theta_union_agg("tracks", TRACKS_LG_SIZE).alias("tracks"))


def artist_track_gains(states: DataFrame, last: dt.date, days: int = 30) -> DataFrame:
    """Per artist, the distinct tracks of the ``days`` dates up to ``last`` and of as many before them, and those in only one of the two."""
    since, before = last - dt.timedelta(days=days - 1), last - dt.timedelta(days=2 * days - 1)
    window = states.where(F.col("date").between(F.lit(before), F.lit(last)))
    if "month" in states.columns:  # whole months outside the windows are not read
        window = window.where(F.col("month").between(before.year * 100 + before.month, last.year * 100 + last.month))
    now = F.col("date") >= F.lit(since)
    sets = window.groupBy("artist_id").agg(F.theta_union_agg(F.when(now, F.col("tracks")), TRACKS_LG_SIZE).alias("now"),
                                           F.theta_union_agg(F.when(~now, F.col("tracks")), TRACKS_LG_SIZE).alias("before"))
    size = F.theta_sketch_estimate
    return sets.select("artist_id", size("now").alias("tracks_now"), size("before").alias("tracks_before"),
                       size(F.theta_difference("now", "before")).alias("tracks_gained"), size(F.theta_difference("before", "now")).alias("tracks_lost"))
