"""What an ingest means for playlists: the events it implies, and the response documents that it makes stale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import catalog as cq
from tracklake.operators import normalize as nz
from tracklake.sources.tables import Catalog


def membership_changes(docs: DataFrame, items: DataFrame, memberships: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Tracks that playlists gained or lost: their newest landed content against their stored ``memberships``.

    The newest content is that of the last file with a document of the playlist that
    lists items; an empty list empties the playlist, a document without one says
    nothing. Returns ``playlist_id, track_id, added_at, action``; a lost track's time is ``run_ts``.
    """
    newest = (docs.where((F.col("doc.id") != "") & F.col("doc.tracks.items").isNotNull())
              .groupBy(F.col("doc.id").alias("playlist_id")).agg(F.max("file_path").alias("file_path")))
    content = nz.normalize_playlist_tracks(items, run_ts).join(newest, ["playlist_id", "file_path"], "left_semi")
    stored = memberships.join(newest, "playlist_id", "left_semi")
    pairs = content.select("playlist_id", "track_id", "added_at", F.lit(False).alias("stored")).unionByName(
        stored.select("playlist_id", "track_id", F.lit(None).cast("timestamp").alias("added_at"), F.lit(True).alias("stored")))
    # A pair on both sides stays as it is, wherever the track moved.
    sides = pairs.groupBy("playlist_id", "track_id").agg(F.max("added_at").alias("added_at"), F.max("stored").alias("stored"))
    return sides.where(F.col("added_at").isNull() | ~F.col("stored")).select(
        "playlist_id", "track_id", F.coalesce("added_at", F.lit(run_ts)).alias("added_at"), F.when(F.col("stored"), "remove").otherwise("add").alias("action"))


def as_events(changes: DataFrame, cat: Catalog) -> DataFrame:
    """Event-log rows for membership changes, described by the catalog as it is after the ingest.

    The artist is the track's first; an unknown energy is 0. Changes of playlists or
    tracks that the catalog doesn't have, or of tracks without an artist, give no row.
    """
    touched = changes.select("track_id").distinct()
    artists = (cat.track_artists.join(touched, "track_id", "left_semi").groupBy("track_id")
               .agg(F.min(F.struct("artist_position", "artist_id"))["artist_id"].alias("artist_id")))
    tracks = cat.tracks.select(F.col("id").alias("track_id"), "popularity").join(touched, "track_id", "left_semi").join(artists, "track_id")
    energies = cat.audio_features.select("track_id", F.col("energy").cast("float").alias("energy"))
    tracks = tracks.join(energies, "track_id", "left").withColumn("energy", F.coalesce("energy", F.lit(0.0).cast("float")))
    known = changes.join(cat.playlists.select(F.col("id").alias("playlist_id")), "playlist_id", "left_semi")
    return known.join(tracks, "track_id").select(*schemas.EVENT_COLUMNS)


def _touched_tracks(rows: dict[str, DataFrame], cat: Catalog) -> DataFrame:
    """Tracks that changed themselves, by their features or by their album."""
    return (rows["tracks"].select(F.col("id").alias("track_id")).union(rows["audio_features"].select("track_id"))
            .union(cat.tracks.join(rows["albums"].select(F.col("id").alias("album_id")), "album_id", "left_semi").select("id")).distinct())


def touched_playlists(rows: dict[str, DataFrame], cat: Catalog) -> DataFrame:
    """Ids of the playlists whose response documents could differ after an ingest.

    ``rows`` are the rows that the ingest added or changed, by table; only their keys are read. Changed albums are
    traced to their tracks, and changed tracks and features to the playlists that hold them.
    """
    holding = cat.playlist_tracks.join(_touched_tracks(rows, cat), "track_id", "left_semi").select("playlist_id")
    return rows["playlists"].select(F.col("id").alias("playlist_id")).union(rows["playlist_tracks"].select("playlist_id")).union(holding).distinct()


def touched_artists(rows: dict[str, DataFrame], cat: Catalog) -> DataFrame:
    """Ids of the artists whose summary documents could differ after an ingest, newly listed tracks included."""
    tracks = _touched_tracks(rows, cat).union(rows["playlist_tracks"].select("track_id")).distinct()
    credited = cat.track_artists.join(tracks, "track_id", "left_semi").select("artist_id")
    return rows["artists"].select(F.col("id").alias("artist_id")).union(rows["track_artists"].select("artist_id")).union(credited).distinct()


def changed_responses(before: Catalog, after: Catalog, playlist_ids: DataFrame, energy_min: float) -> DataFrame:
    """The new response documents of those playlists whose document is new or differs in any value.

    Besides the document's fields there are ``change`` (new or changed) and ``total_before``.
    """
    def responses(cat: Catalog) -> DataFrame:
        wanted = cat.replace(playlists=cat.playlists.join(playlist_ids.toDF("id"), "id", "left_semi"),
                             playlist_tracks=cat.playlist_tracks.join(playlist_ids, "playlist_id", "left_semi"))
        return cq.playlist_response(wanted, energy_min)

    new = responses(after)
    old = responses(before).select(F.col("playlist.id").alias("id"), F.struct(*new.columns).alias("old"))
    joined = new.join(old, F.col("playlist.id") == F.col("id"), "left")
    same = F.struct(*new.columns).eqNullSafe(F.col("old"))
    return joined.where(~same).select(*new.columns, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
                                      F.col("old.total").alias("total_before"))
