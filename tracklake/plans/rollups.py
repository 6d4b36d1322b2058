"""Event store and daily rollup jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import log_repair, playlist_rollup, rollup
from tracklake.plans.defaults import LAST_DATE, REPORT_AS_OF, SCAN_SINCE
from tracklake.session import new_work_dir
from tracklake.sources import event_store, state_store
from tracklake.sources.tables import read_events, read_table


def append_events(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the whole event log to a month-partitioned store and read the store back."""
    store = store or new_work_dir(spark, "event-store")
    event_store.append_events(read_events(spark, root), store)
    return event_store.read_store(spark, store).select(*schemas.EVENT_COLUMNS, "month")


def scan_events_since(spark: SparkSession, root: str, since: dt.datetime = SCAN_SINCE,
                      store: str | None = None) -> DataFrame:
    """The stored events from ``since`` on; without a ``store``, the log is landed in a new one first."""
    if store is None:
        store = new_work_dir(spark, "event-store")
        event_store.append_events(read_events(spark, root), store)
    return event_store.scan_events_since(spark, store, since)


def _states_store(spark: SparkSession, root: str, store: str | None) -> str:
    """The given store as it is, or a new one with the states of the whole log."""
    if store is None:
        store = new_work_dir(spark, "artist-daily-states")
        state_store.write_batch(spark, rollup.artist_daily_states(read_events(spark, root)), store, 0)
    return store


def artist_daily_states(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored rollup states; without a ``store``, those of the whole log are stored first."""
    store = _states_store(spark, root, store)
    return state_store.read_states(spark, store).select(*rollup.STATE_COLUMNS)


def artist_daily_report(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                        days: int = 7, limit: int = 50, store: str | None = None) -> DataFrame:
    """Merged rollup for the last eight dates, read from stored states with month pruning."""
    store = _states_store(spark, root, store)
    return rollup.artist_daily_report(state_store.read_states(spark, store), as_of, days, limit)


def artist_daily_exact_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily per-artist rollup with exact distinct counts."""
    return rollup.exact_daily_rollup(read_events(spark, root))


def compact_artist_daily_states(spark: SparkSession, store: str) -> DataFrame:
    """Compact the committed partial states of ``store`` into a new version and read it."""
    state_store.compact(spark, store)
    return state_store.read_states(spark, store).select(*rollup.STATE_COLUMNS)


def repair_event_energy(spark: SparkSession, root: str, store: str | None = None, states: str | None = None) -> DataFrame:
    """Fill in unknown energies from the catalog's features; returns the repaired log.

    The log goes to a new event store and its daily artist states to a new state
    store; ``store`` and ``states`` name folders for them that don't exist yet.
    """
    store = store or new_work_dir(spark, "repaired-events")
    event_store.append_events(log_repair.repair_event_energy(read_events(spark, root), read_table(spark, root, "audio_features")), store)
    repaired = event_store.read_store(spark, store).select(*schemas.EVENT_COLUMNS)
    state_store.write_batch(spark, rollup.artist_daily_states(repaired), states or new_work_dir(spark, "repaired-states"), 0)
    return repaired


def playlist_energy_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Monthly energy distribution of every playlist, answered from stored daily states.

    Without a ``store``, the states of the whole log are stored first. Later events are added
    with ``state_store.write_batch`` and need no earlier ones.
    """
    if store is None:
        store = new_work_dir(spark, "playlist-energy-states")
        state_store.write_batch(spark, playlist_rollup.playlist_energy_states(read_events(spark, root)), store, 0, state_store.PLAYLIST_ENERGY)
    states = state_store.read_states(spark, store, state_store.PLAYLIST_ENERGY).drop("month")
    monthly = playlist_rollup.merge_playlist_energy(states, F.trunc("date", "month").alias("month"), "playlist_id")
    return playlist_rollup.read_playlist_energy(monthly)


def artist_track_gains(spark: SparkSession, root: str, last: dt.date = LAST_DATE, days: int = 30, store: str | None = None) -> DataFrame:
    """Which artists are rising: tracks that playlists added in the last ``days`` dates but not in those before, and the reverse.

    Answered from stored daily states; without a ``store``, those of the whole log are stored first.
    """
    if store is None:
        store = new_work_dir(spark, "artist-track-states")
        state_store.write_batch(spark, playlist_rollup.artist_track_states(read_events(spark, root)), store, 0, state_store.ARTIST_TRACKS)
    return playlist_rollup.artist_track_gains(state_store.read_states(spark, store, state_store.ARTIST_TRACKS), last, days)
