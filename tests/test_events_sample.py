"""Event reports on four hand-made events (made up for the test), with hand-worked answers."""

import datetime as dt

import pytest

from tracklake import schemas
from tracklake.operators import events, rollup

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 3, tzinfo=UTC)


@pytest.fixture
def sample(spark):
    rows = [("playlist1", "track1", "artist1", dt.datetime(2024, 1, 1, 10, tzinfo=UTC), "add", 85, 0.8),
            ("playlist1", "track2", "artist2", dt.datetime(2024, 1, 1, 11, tzinfo=UTC), "add", 92, 0.7),
            ("playlist2", "track1", "artist1", dt.datetime(2024, 1, 2, 12, tzinfo=UTC), "add", 85, 0.8),
            ("playlist2", "track3", "artist3", dt.datetime(2024, 1, 2, 13, tzinfo=UTC), "add", 78, 0.9)]
    return spark.createDataFrame(rows, schemas.TRACK_EVENTS)


def test_top_artists(sample):
    got = [(r.artist_id, r.unique_tracks_added, r.avg_popularity, r.total_additions)
           for r in events.top_artists(sample, AS_OF, 30, 10).orderBy("rank").collect()]
    assert got == [("artist2", 1, 92.0, 1), ("artist1", 1, 85.0, 2), ("artist3", 1, 78.0, 1)]


def test_energy_distribution(sample):
    assert events.playlist_energy_distribution(sample).count() == 0
    got = events.playlist_energy_distribution(sample, min_tracks=1).orderBy("rank").collect()
    assert [r.playlist_id for r in got] == ["playlist2", "playlist1"]
    assert got[0].avg_energy == pytest.approx(0.85, abs=1e-6)
    assert got[0].energy_quartiles == pytest.approx([0.825, 0.85, 0.89], abs=1e-6)
    assert got[1].energy_quartiles == pytest.approx([0.725, 0.75, 0.79], abs=1e-6)


def test_daily_top_artists(sample):
    got = events.daily_top_artists(sample, AS_OF, 7, 5).orderBy("date", "daily_rank").collect()
    assert [(str(r.date), r.artist_id) for r in got] == [
        ("2024-01-01", "artist2"), ("2024-01-01", "artist1"), ("2024-01-02", "artist1"), ("2024-01-02", "artist3")]


def test_energy_trend(sample):
    got = events.energy_trend(sample, AS_OF, 30).orderBy("date").collect()
    assert [r.daily_avg_energy for r in got] == pytest.approx([0.75, 0.85], abs=1e-6)
    assert [r.energy_7day_moving_avg for r in got] == pytest.approx([0.75, 0.80], abs=1e-6)
    assert got[0].energy_day_change is None
    assert got[1].energy_day_change == pytest.approx(0.10, abs=1e-6)


def test_rollup_merges_across_splits(sample):
    whole = rollup.rollup_from_states(rollup.artist_daily_states(sample))
    cut = dt.datetime(2024, 1, 2, tzinfo=UTC)
    halves = rollup.artist_daily_states(sample.where(sample.added_at < cut)).unionByName(
        rollup.artist_daily_states(sample.where(sample.added_at >= cut)))
    split = rollup.rollup_from_states(halves)
    assert sorted(whole.collect()) == sorted(split.collect())
    report = rollup.artist_daily_report(rollup.artist_daily_states(sample), AS_OF, 7, 50).collect()
    assert len(report) == 4 and all(r.unique_tracks == 1 and r.total_additions == 1 for r in report)
