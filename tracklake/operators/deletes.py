"""Deletes with the catalog's referential actions.

Deleting playlists removes their memberships; deleting tracks removes their
memberships, audio features and artist links; deleting albums keeps their
tracks and nulls the album reference. Each is a set of anti-joins (and one
left join) against the ids to delete, returning a new catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources.tables import Catalog


def _ids(ids: DataFrame, name: str) -> DataFrame:
    return ids.select(F.col(ids.columns[0]).alias(name)).distinct()


def delete_playlists(cat: Catalog, ids: DataFrame) -> Catalog:
    """Remove playlists and, by cascade, their memberships."""
    return cat.replace(
        playlists=cat.playlists.join(_ids(ids, "id"), "id", "left_anti"),
        playlist_tracks=cat.playlist_tracks.join(_ids(ids, "playlist_id"), "playlist_id", "left_anti"))


def delete_tracks(cat: Catalog, ids: DataFrame) -> Catalog:
    """Remove tracks and, by cascade, their memberships, features and artist links."""
    by_track = _ids(ids, "track_id")
    return cat.replace(
        tracks=cat.tracks.join(_ids(ids, "id"), "id", "left_anti"),
        playlist_tracks=cat.playlist_tracks.join(by_track, "track_id", "left_anti"),
        audio_features=cat.audio_features.join(by_track, "track_id", "left_anti"),
        track_artists=cat.track_artists.join(by_track, "track_id", "left_anti"))


def delete_albums(cat: Catalog, ids: DataFrame) -> Catalog:
    """Remove albums; their tracks stay, with ``album_id`` set to null."""
    gone = _ids(ids, "album_id").withColumn("_deleted", F.lit(True))
    tracks = cat.tracks.join(gone, "album_id", "left").withColumn(
        "album_id", F.when(F.col("_deleted").isNull(), F.col("album_id")))
    return cat.replace(
        albums=cat.albums.join(_ids(ids, "id"), "id", "left_anti"),
        tracks=tracks.select(*cat.tracks.columns))
