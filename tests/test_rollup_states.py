"""Answers from stored daily states against the event log itself."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_match
from tracklake.operators import playlist_rollup, rollup
from tracklake.plans import rollups
from tracklake.sources import state_store
from tracklake.sources.tables import read_events


@pytest.fixture(scope="module")
def additions(spark, sf001):
    return read_events(spark, sf001).where("action = 'add'").toPandas()


def _in_batches(spark, events, states, store, kind):
    """Store the states of three uneven parts of the log, one after another."""
    for batch, share in enumerate(("0, 1, 2, 3, 4", "5", "6, 7, 8, 9")):
        part = events.where(f"pmod(hash(playlist_id, track_id, added_at), 10) in ({share})")
        state_store.write_batch(spark, states(part), store, batch, kind)


def test_playlist_energies_from_states(spark, sf001, scratch, additions):
    _in_batches(spark, read_events(spark, sf001), playlist_rollup.playlist_energy_states, scratch, state_store.PLAYLIST_ENERGY)
    energies, artists = defaultdict(list), defaultdict(Counter)
    for row in additions[additions.energy > 0].itertuples():
        key = row.added_at.date().replace(day=1), row.playlist_id
        energies[key].append(float(row.energy))
        artists[key][row.artist_id] += 1
    got = {(row.month, row.playlist_id): row for row in rollups.playlist_energy_rollup(spark, sf001, scratch).collect()}
    assert set(got) == set(energies)
    for key, values in energies.items():
        row, n, counts = got[key], len(values), artists[key]
        assert row.total_tracks == n and row.avg_energy == pytest.approx(sum(values) / n)
        for p, value in zip((0.25, 0.5, 0.9), row.energy_quartiles):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert value in values and max(below - p * n, p * n - upto) <= max(1, 0.02 * n)
        top = row.top_artists_by_frequency
        assert len(set(top)) == len(top) == min(5, len(counts))
        assert all(counts[artist] >= sorted(counts.values())[-len(top)] - 0.01 * n for artist in top)


def test_artist_gains_from_states(spark, sf001, scratch, additions):
    _in_batches(spark, read_events(spark, sf001), playlist_rollup.artist_track_states, scratch, state_store.ARTIST_TRACKS)
    now, before = defaultdict(set), defaultdict(set)
    for row in additions.itertuples():
        date = row.added_at.date()
        if date >= dt.date(2024, 3, 2):
            now[row.artist_id].add(row.track_id)
        elif date >= dt.date(2024, 2, 1):
            before[row.artist_id].add(row.track_id)
    expected = {(a, len(now[a]), len(before[a]), len(now[a] - before[a]), len(before[a] - now[a])) for a in {*now, *before}}
    got = rollups.artist_track_gains(spark, sf001, store=scratch)
    assert set(map(tuple, got.collect())) == expected
    assert rollups.artist_track_gains(spark, sf001, dt.date(2020, 1, 1), store=scratch).count() == 0


def test_a_late_event_rewrites_one_month(spark, sf001, scratch):
    events = read_events(spark, sf001)
    totals = lambda: {row.month: row.n for row in state_store.read_states(spark, scratch).groupBy("month").agg(F.sum("total_additions").alias("n")).collect()}
    state_store.write_batch(spark, rollup.artist_daily_states(events), scratch, 0)
    before = totals()
    assert state_store.compact(spark, scratch) == [202401, 202402, 202403] and totals() == before
    late = events.where("action = 'add' and month(added_at) = 2").limit(1)
    state_store.write_batch(spark, rollup.artist_daily_states(late), scratch, 1)
    assert state_store.compact(spark, scratch, least_batches=2) == []
    old = set(state_store.read_states(spark, scratch).where("month != 202402").inputFiles())
    assert state_store.compact(spark, scratch) == [202402] and totals() == before | {202402: before[202402] + 1}
    assert {path for path in state_store.read_states(spark, scratch).inputFiles() if "month=202402" not in path} == {path for path in old if "month=202402" not in path}
    rows = state_store.read_states(spark, scratch)
    assert rows.count() == rows.select("date", "artist_id").distinct().count()
    # A replayed batch counts once, compacted or not.
    state_store.write_batch(spark, rollup.artist_daily_states(late), scratch, 2)
    state_store.write_batch(spark, rollup.artist_daily_states(late), scratch, 2)
    assert totals() == before | {202402: before[202402] + 2}


def test_merged_states_equal_those_of_the_whole_log(spark, sf001, scratch):
    events = read_events(spark, sf001)
    _in_batches(spark, events, rollup.artist_daily_states, scratch, state_store.ARTIST_DAILY)
    merged = rollup.rollup_from_states(state_store.read_states(spark, scratch)).drop("unique_tracks")
    assert_rows_match(merged.collect(), rollup.exact_daily_rollup(events).select(*merged.columns).collect())
