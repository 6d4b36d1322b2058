"""Catalog maintenance jobs: integrity reports, deletes and snapshot publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import deletes, log_repair, quality
from tracklake.session import new_work_dir
from tracklake.sources import snapshot
from tracklake.sources.tables import Catalog, read_catalog, read_events, table_path


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary and unique key values held by more than one row."""
    return quality.check_unique_keys(read_catalog(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose references point at missing parents."""
    return quality.check_foreign_keys(read_catalog(spark, root))


def event_catalog_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Event ids the catalog does not know, with event counts."""
    return quality.event_catalog_orphans(read_events(spark, root), read_catalog(spark, root))


def reconcile_playlist_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Playlist tracks on which the event log and the catalog disagree."""
    return log_repair.reconcile_playlist_tracks(read_events(spark, root), read_catalog(spark, root).playlist_tracks)


def playlist_membership_history(spark: SparkSession, root: str) -> DataFrame:
    """When each track joined and left each playlist, from the event log."""
    return log_repair.playlist_membership_history(read_events(spark, root))


def _current(spark: SparkSession, root: str, store: str | None) -> tuple[Catalog, dict[str, snapshot.StoredTable]]:
    """The catalog to change and where it is: the store's newest version, or the tables in ``root``."""
    if store is None:
        return read_catalog(spark, root), {name: snapshot.StoredTable({None: table_path(root, name)}) for name in schemas.CATALOG_TABLES}
    return snapshot.read_version(spark, store), snapshot.stored_tables(spark, store)


def _publish_changes(spark: SparkSession, stored: dict[str, snapshot.StoredTable], after: Catalog, changed: tuple[str, ...],
                     store: str | None, job: str) -> Catalog:
    """Publish ``after`` as a new version; unchanged tables stay where they are."""
    store = store or new_work_dir(spark, job)
    tables = stored | {name: after.as_dict()[name] for name in changed}
    version = snapshot.publish(spark, store, tables, parts={name: table.parts for name, table in stored.items()})
    return snapshot.read_version(spark, store, version)


def delete_playlists_cascade(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Delete every playlist without an owner, with its memberships; return the memberships left."""
    cat, paths = _current(spark, root, store)
    doomed = cat.playlists.where(F.col("owner").isNull()).select("id")
    after = _publish_changes(spark, paths, deletes.delete_playlists(cat, doomed),
                             ("playlists", "playlist_tracks"), store, "delete-playlists")
    return after.playlist_tracks


def delete_tracks_cascade(spark: SparkSession, root: str, store: str | None = None,
                          max_duration_ms: int = 1_800_000) -> DataFrame:
    """Delete every track longer than 30 minutes, with its dependants; return the memberships left."""
    cat, paths = _current(spark, root, store)
    doomed = cat.tracks.where(F.col("duration_ms") > max_duration_ms).select("id")
    after = _publish_changes(spark, paths, deletes.delete_tracks(cat, doomed),
                             ("tracks", "playlist_tracks", "audio_features", "track_artists"), store,
                             "delete-tracks")
    return after.playlist_tracks


def delete_albums_set_null(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Delete every album without a release date; return the tracks with references nulled."""
    cat, paths = _current(spark, root, store)
    doomed = cat.albums.where(F.col("release_date").isNull()).select("id")
    after = _publish_changes(spark, paths, deletes.delete_albums(cat, doomed),
                             ("albums", "tracks"), store, "delete-albums")
    return after.tracks


def publish_catalog_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store all seven tables as a new version, read the newest version back, count its rows."""
    cat = read_catalog(spark, root)
    store = store or new_work_dir(spark, "catalog")
    snapshot.publish(spark, store, cat.as_dict(), parts=snapshot.parts_for(cat))
    return table_counts(snapshot.read_version(spark, store))


def table_counts(cat: Catalog) -> DataFrame:
    """One row per catalog table with its row count."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in cat.as_dict().items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
