"""Event-log analytics over playlist-track events.

Only ``action = 'add'`` rows count as additions; a ``remove`` never subtracts.
Time windows have an inclusive lower bound ``as_of - days`` and no upper bound;
``days=None`` switches the window off and ``limit=None`` the limit.

Every report aggregates before it ranks, so the only wide data that crosses a
shuffle is partially aggregated per key. Rankings over a whole report run on
its aggregated rows (one per artist, playlist or day), never on raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.time import round_half_even, utc_date
from tracklake.session import materialize

QUARTILES = (0.25, 0.5, 0.9)
BROADCAST_ROWS = 10_000


def _instant(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def additions(events: DataFrame, as_of: dt.datetime | str | None = None,
              days: int | None = None) -> DataFrame:
    """Add events, from ``as_of - days`` onward when both are given."""
    adds = events.where(F.col("action") == F.lit("add"))
    if as_of is not None and days is not None:
        since = _instant(as_of) - dt.timedelta(days=days)
        adds = adds.where(F.col("added_at") >= F.lit(since))
    return adds


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank",
              limit: int | None = None, kind: str = "int") -> DataFrame:
    """Number rows 1..n in ``order``, keeping the first ``limit``; ``kind`` is the numbers' type.

    With a limit, the top rows are taken first (a distributed top-k), so the
    numbering runs on at most ``limit`` rows. Without one, rows are dealt to
    partitions by ranges of ``order`` and written once; each partition numbers
    its own rows after those of the partitions before it, so no task ranks them all.
    """
    if limit is not None:
        return df.orderBy(*order).limit(limit).withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(kind))
    dealt = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranked-rows")
    # One row per partition, so this window and the broadcast stay small.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (dealt.join(F.broadcast(before), "_part")
            .withColumn(name, (F.col("_before") + own).cast(kind)).drop("_part", "_before"))


def _broadcast_top(top: DataFrame, limit: int | None) -> DataFrame:
    """Broadcast rows that ``limit`` keeps few; leave the join to the optimizer otherwise."""
    return F.broadcast(top) if limit is not None and limit <= BROADCAST_ROWS else top


def _artist_measures(adds: DataFrame, approx: bool = False) -> DataFrame:
    distinct = (F.approx_count_distinct("track_id", rsd=0.01) if approx
                else F.countDistinct("track_id"))
    return adds.groupBy("artist_id").agg(
        distinct.alias("unique_tracks_added"),
        F.avg("popularity").alias("avg_popularity"),
        F.count(F.lit(1)).alias("total_additions"))


def _artist_order() -> list[Column]:
    return [F.desc("unique_tracks_added"), F.desc("avg_popularity"), F.asc("artist_id")]


_ARTIST_COLUMNS = ["rank", "artist_id", "unique_tracks_added", "avg_popularity", "total_additions"]


def top_artists(events: DataFrame, as_of: dt.datetime | str | None, days: int | None = 30,
                limit: int | None = 10, approx: bool = False) -> DataFrame:
    """Artists with the most distinct tracks added, then mean popularity, then id.

    ``approx=True`` estimates the distinct count with HyperLogLog++ (1% standard
    error) for logs too large for exact distinct counting.
    """
    measures = _artist_measures(additions(events, as_of, days), approx)
    return rank_rows(measures, _artist_order(), "rank", limit).select(*_ARTIST_COLUMNS)


def top_artists_named(events: DataFrame, artists: DataFrame, as_of: dt.datetime | str,
                      days: int = 30, limit: int = 10) -> DataFrame:
    """``top_artists`` with each artist's catalog name, popularity and followers."""
    top = materialize(top_artists(events, as_of, days, limit), "top-artists")
    # The top rows cut the artists table down before the outer join.
    wanted = artists.join(_broadcast_top(top.select(F.col("artist_id").alias("id")), limit), "id", "left_semi")
    named = wanted.select(F.col("id").alias("artist_id"), "name",
                          F.col("popularity").alias("catalog_popularity"), "followers")
    return top.join(named, "artist_id", "left").select(*_ARTIST_COLUMNS, "name",
                                                       "catalog_popularity", "followers")


def top_k_per_group(counts: DataFrame, group: str, item: str, count: str, k: int,
                    name: str) -> DataFrame:
    """The ``k`` most frequent items per group, by count desc then item asc, as an array.

    The rank filter is planned as a per-group limit before the window, and the
    collected array holds at most ``k`` elements.
    """
    w = Window.partitionBy(group).orderBy(F.desc(count), F.asc(item))
    ranked = counts.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= k)
    return ranked.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_k", item))), lambda s: s[item]).alias(name))


def _energy_cells(events: DataFrame) -> DataFrame:
    """Event counts per (playlist, artist, energy): the one pass over the log that
    quantiles, means and artist frequencies are all derived from, once written."""
    return (events.select("playlist_id", "artist_id", F.col("energy").cast("double").alias("energy"))
            .groupBy("playlist_id", "artist_id", "energy").agg(F.count(F.lit(1)).alias("n")))


def _cell_stats(cells: DataFrame) -> DataFrame:
    return cells.groupBy("playlist_id").agg(
        F.sum("n").alias("total_tracks"),
        F.percentile("energy", list(QUARTILES), F.col("n")).alias("energy_quartiles"),
        (F.sum(F.col("energy") * F.col("n")) / F.sum("n")).alias("avg_energy"))


def _artist_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("playlist_id", "artist_id").agg(F.sum("n").alias("n"))


def playlist_energy_distribution(events: DataFrame, min_tracks: int = 5, k: int = 5,
                                 limit: int = 20, approx: bool = False) -> DataFrame:
    """The most energetic playlists: counts, energy quartiles, mean and top artists.

    Over add events with known energy (``energy > 0``) and all time. Quartiles
    interpolate linearly between sorted energies. ``approx=True`` uses
    fixed-size quantile and frequent-item sketches per playlist instead.
    """
    adds = additions(events).where(F.col("energy") > 0)
    order = [F.desc("avg_energy"), F.asc("playlist_id")]
    if approx:
        energy = F.col("energy").cast("double")
        stats = adds.groupBy("playlist_id").agg(
            F.count(F.lit(1)).alias("total_tracks"),
            F.percentile_approx(energy, list(QUARTILES), 10000).alias("energy_quartiles"),
            F.avg(energy).alias("avg_energy"),
            F.call_function("approx_top_k", F.col("artist_id"), F.lit(k), F.lit(10000))
            .alias("_top"))
        top = rank_rows(stats.where(F.col("total_tracks") >= min_tracks), order, "rank", limit)
        return top.select("rank", "playlist_id", "total_tracks", "energy_quartiles", "avg_energy",
                          F.transform("_top", lambda s: s["item"]).alias("top_artists_by_frequency"))
    cells = materialize(_energy_cells(adds), "energy-cells")
    stats = _cell_stats(cells).where(F.col("total_tracks") >= min_tracks)
    top = rank_rows(stats, order, "rank", limit)
    # Restrict the artist counts to the top playlists before ranking artists.
    chosen = _artist_counts(cells).join(_broadcast_top(top.select("playlist_id"), limit), "playlist_id", "left_semi")
    freq = top_k_per_group(chosen, "playlist_id", "artist_id", "n", k, "top_artists_by_frequency")
    return (top.join(_broadcast_top(freq, limit), "playlist_id", "left")
            .select("rank", "playlist_id", "total_tracks", "energy_quartiles", "avg_energy",
                    "top_artists_by_frequency"))


def playlist_energy_profile(events: DataFrame, k: int = 5) -> DataFrame:
    """Energy quartiles and the ``k`` most frequent artists of every playlist, over all events."""
    cells = materialize(_energy_cells(events), "energy-cells")
    stats = _cell_stats(cells).select("playlist_id", "energy_quartiles")
    freq = top_k_per_group(_artist_counts(cells), "playlist_id", "artist_id", "n", k, "top_artists")
    return stats.join(freq, "playlist_id", "left").select("playlist_id", "energy_quartiles", "top_artists")


def daily_artist_measures(adds: DataFrame) -> DataFrame:
    return (adds.withColumn("date", utc_date(F.col("added_at")))
            .groupBy("date", "artist_id").agg(
                F.countDistinct("track_id").alias("unique_tracks_added"),
                F.avg("popularity").alias("avg_popularity"),
                F.count(F.lit(1)).alias("total_additions")))


def daily_top_artists(events: DataFrame, as_of: dt.datetime | str | None, days: int | None = 7,
                      n: int = 5, rounded: bool = True) -> DataFrame:
    """Per UTC day, the ``n`` artists with the most distinct tracks added.

    Ranks on the unrounded mean popularity; ``rounded`` then reports the mean to
    two decimals, halves to even. The oldest day of the window can be partial.
    """
    daily = daily_artist_measures(additions(events, as_of, days))
    w = Window.partitionBy("date").orderBy(F.desc("unique_tracks_added"), F.desc("avg_popularity"),
                                           F.asc("artist_id"))
    top = daily.withColumn("daily_rank", F.row_number().over(w)).where(F.col("daily_rank") <= n)
    if rounded:
        return top.select("date", "daily_rank", "artist_id", "unique_tracks_added",
                          round_half_even(F.col("avg_popularity")).alias("avg_popularity"),
                          "total_additions")
    return top.select("date", "daily_rank", "artist_id", "unique_tracks_added", "avg_popularity")


def energy_trend(events: DataFrame, as_of: dt.datetime | str | None, days: int | None = 30) -> DataFrame:
    """Daily mean energy of added tracks with a 7-row moving average and day-over-day change.

    The moving average is unweighted and spans seven rows, so days without
    events are skipped over rather than counted. The first day's change is null.
    """
    adds = additions(events, as_of, days).where(F.col("energy") > 0)
    daily = (adds.withColumn("date", utc_date(F.col("added_at")))
             .groupBy("date").agg(
                 F.avg(F.col("energy").cast("double")).alias("daily_avg_energy"),
                 F.count(F.lit(1)).alias("daily_additions"),
                 F.countDistinct("playlist_id").alias("active_playlists")))
    # One row per day: the unpartitioned window runs on a handful of rows.
    w = Window.orderBy("date")
    return daily.select(
        "date", "daily_avg_energy", "daily_additions", "active_playlists",
        F.avg("daily_avg_energy").over(w.rowsBetween(-6, 0)).alias("energy_7day_moving_avg"),
        (F.col("daily_avg_energy") - F.lag("daily_avg_energy", 1).over(w)).alias("energy_day_change"))
