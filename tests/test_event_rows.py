"""The event store, streams and approximate reports return the rows that the log implies."""

import datetime as dt

from tests.compare import assert_rows_match
from tracklake import schemas
from tracklake.operators import events, rollup
from tracklake.sources import event_store
from tracklake.sources.tables import read_events
from tracklake.streaming.event_stream import read_stream_store, start_event_stream
from tracklake.streaming.rollup_stream import current_rollup, start_rollup_stream

UTC = dt.timezone.utc


def _log(spark):
    """Made-up events around a month's end, one of them twice."""
    at = [dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC), dt.datetime(2024, 2, 9, 12, tzinfo=UTC)]
    rows = [("p", "t", "a", at[0], "add", 1, 0.5), ("p", "t", "a", at[1], "remove", 1, 0.5), ("q", "u", "b", at[2], "add", 2, 0.0)]
    return spark.createDataFrame([*rows, rows[2]], schemas.TRACK_EVENTS)


def test_store_keeps_every_row_by_month(spark, scratch):
    log = _log(spark)
    event_store.append_events(log, scratch)
    event_store.append_events(log.limit(1), scratch)
    stored = event_store.read_store(spark, scratch)
    assert_rows_match(stored.drop("month").collect(), log.union(log.limit(1)).collect())
    assert sorted((row.month, row.playlist_id) for row in stored.collect()) == [(202401, "p"), (202401, "p"), (202402, "p"), (202402, "q"), (202402, "q")]
    since = event_store.scan_events_since(spark, scratch, dt.datetime(2024, 2, 1, tzinfo=UTC))
    assert_rows_match(since.collect(), log.where("action = 'remove' or playlist_id = 'q'").collect())


def test_streams_survive_a_restart(spark, scratch):
    log, later = _log(spark), _log(spark).limit(1)
    log.coalesce(1).write.parquet(f"{scratch}/in/0")

    def run():
        start_event_stream(spark, f"{scratch}/in/*", f"{scratch}/store", f"{scratch}/c1").awaitTermination()
        start_rollup_stream(spark, f"{scratch}/in/*", f"{scratch}/states", f"{scratch}/c2").awaitTermination()
        return read_stream_store(spark, f"{scratch}/store").drop("month").collect(), current_rollup(spark, f"{scratch}/states").collect()

    for _ in range(2):  # the second run finds nothing new
        stored, current = run()
        assert_rows_match(stored, log.collect())
        assert_rows_match(current, rollup.exact_daily_rollup(log).collect())
    later.coalesce(1).write.parquet(f"{scratch}/in/1")
    stored, current = run()
    assert_rows_match(stored, log.union(later).collect())
    assert_rows_match(current, rollup.exact_daily_rollup(log.union(later)).collect())


def test_approximate_reports_stay_near_the_exact_ones(spark, sf001):
    log, as_of = read_events(spark, sf001), "2024-03-10T00:00:00Z"
    exact = {row.artist_id: row for row in events.top_artists(log, as_of, 30, None).collect()}
    for row in events.top_artists(log, as_of, 30, 10, approx=True).collect():
        own = exact[row.artist_id]
        assert abs(row.unique_tracks_added - own.unique_tracks_added) <= 0.05 * own.unique_tracks_added and row.total_additions == own.total_additions
    exact, close = (events.playlist_energy_distribution(log, approx=approx).orderBy("rank").collect() for approx in (False, True))
    assert [(row.playlist_id, row.total_tracks) for row in exact] == [(row.playlist_id, row.total_tracks) for row in close]
    for one, other in zip(exact, close):
        assert len(other.top_artists_by_frequency) == len(one.top_artists_by_frequency)
        assert other.energy_quartiles == sorted(other.energy_quartiles)
