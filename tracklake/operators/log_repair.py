"""What the event log says of playlists over time, and where it and the catalog disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake import schemas


def reconcile_playlist_tracks(events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Playlist tracks on which the log and the catalog disagree, one row per pair.

    The log holds a track to be in a playlist when the pair's latest event is an add,
    which wins over a remove of the same instant. Both sides meet in one aggregation
    that combines before its shuffle, so a hot pair costs a row per task.
    """
    logged = events.select("playlist_id", "track_id", F.struct(
        "added_at", (F.col("action") == "add").alias("is_add")).alias("event"), F.lit(False).alias("listed"))
    listed = memberships.select("playlist_id", "track_id", F.lit(None).cast(logged.schema["event"].dataType).alias("event"),
                                F.lit(True).alias("listed"))
    pairs = logged.union(listed).groupBy("playlist_id", "track_id").agg(F.max("event").alias("last"), F.max("listed").alias("listed"))
    status = (F.when(F.col("last").isNull(), "not_in_log")
              .when(F.col("last.is_add") & ~F.col("listed"), "missing_in_catalog")
              .when(~F.col("last.is_add") & F.col("listed"), "removed_in_log"))
    return (pairs.select("playlist_id", "track_id", status.alias("status"), F.col("last.added_at").alias("last_event_at"))
            .where("status is not null"))


def repair_event_energy(events: DataFrame, features: DataFrame) -> DataFrame:
    """All events, with an unknown energy (0) replaced by the track's, where the catalog has it."""
    known = features.where("energy is not null").select("track_id", F.col("energy").cast("float").alias("known_energy"))
    repaired = F.when(F.col("energy") == 0, F.coalesce("known_energy", "energy")).otherwise(F.col("energy"))
    return events.join(known, "track_id", "left").withColumn("energy", repaired).select(*schemas.EVENT_COLUMNS)


def playlist_membership_history(events: DataFrame) -> DataFrame:
    """One row per stay of a track in a playlist: when it joined and, unless it is still there, when it left.

    An add while the track is in, or a remove while it isn't, changes nothing; of both at one instant the add counts.
    """
    instants = events.groupBy("playlist_id", "track_id", "added_at").agg(F.max(F.col("action") == "add").alias("inside"))
    line = Window.partitionBy("playlist_id", "track_id").orderBy("added_at")
    turns = instants.withColumn("before", F.lag("inside", 1, False).over(line)).where("inside != before")
    stays = turns.withColumn("removed_at", F.lead("added_at").over(line)).where("inside")
    return stays.select("playlist_id", "track_id", "added_at", "removed_at")
