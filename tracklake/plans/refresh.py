"""Bring what depends on the catalog up to date after an ingest, touching only what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import playlist_changes, rollup
from tracklake.plans.defaults import ENERGY_MIN, INGEST_RUN_TS
from tracklake.plans.ingest import ingest, land, merge_runs
from tracklake.session import materialize, new_work_dir
from tracklake.sources import event_store, snapshot, state_store
from tracklake.sources.export import export_json
from tracklake.sources.tables import Catalog, read_catalog, read_table


def _merge(spark: SparkSession, root: str, run_ts: dt.datetime):
    """The landed files, the catalog before them, and the merge of the two."""
    landed = land(spark, read_table(spark, root, "playlist_docs"), read_table(spark, root, "feature_docs"), new_work_dir(spark, "landing"))
    before = read_catalog(spark, root)
    return landed, before, merge_runs(before, landed, run_ts)


def derive_playlist_events(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS, store: str | None = None,
                           states: str | None = None) -> DataFrame:
    """The events that the landed playlists imply: what each gained and lost against the stored catalog.

    They are appended to the event store and added to the daily artist rollup; ``store`` and
    ``states`` name these two, new ones by default.
    """
    landed, before, merged = _merge(spark, root, run_ts)
    after = Catalog(**{name: merged.table(name) for name in schemas.CATALOG_TABLES})
    changes = materialize(playlist_changes.membership_changes(landed.docs, landed.items, before.playlist_tracks, run_ts), "membership-changes")
    events = materialize(playlist_changes.as_events(changes, after), "playlist-events")
    event_store.append_events(events, store or new_work_dir(spark, "event-store"))
    states = states or new_work_dir(spark, "artist-daily-states")
    state_store.write_batch(spark, rollup.artist_daily_states(events), states, state_store.next_batch(spark, states))
    return events


def refresh_playlist_responses(spark: SparkSession, root: str, energy_min: float = ENERGY_MIN, run_ts: dt.datetime = INGEST_RUN_TS,
                               out: str | None = None) -> DataFrame:
    """Write the response documents that the landed files change, as JSON lines, and name their playlists.

    In a full export of the old catalog, these documents replace those of the same playlists.
    """
    _, before, merged = _merge(spark, root, run_ts)
    after = Catalog(**{name: merged.table(name) for name in schemas.CATALOG_TABLES})
    playlists = materialize(playlist_changes.touched_playlists(merged.rows, after), "touched-playlists")
    changed = materialize(playlist_changes.changed_responses(before, after, playlists, energy_min), "changed-responses")
    export_json(changed.drop("change", "total_before"), out or new_work_dir(spark, "playlist-responses"))
    return changed.select(F.col("playlist.id").alias("playlist_id"), "change", "total_before", "total")


def catalog_change_feed(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS, store: str | None = None,
                        rows_per_part: int = snapshot.ROWS_PER_PART) -> DataFrame:
    """Ingest the landed files on top of the stored catalog and return which rows that added or changed.

    The rows are published beside the new version, which keeps the stored parts in which nothing changed.
    """
    store, start = store or new_work_dir(spark, "catalog"), read_catalog(spark, root)
    snapshot.publish(spark, store, start.as_dict(), parts=snapshot.parts_for(start, rows_per_part))
    return ingest(spark, start, read_table(spark, root, "playlist_docs"), read_table(spark, root, "feature_docs"), store, run_ts, "quarantine").changes
