"""What depends on the catalog after an ingest: change feed, derived events, response documents, stored parts."""

import datetime as dt
import json

import pytest

from tests.conftest import data_dir
from tests.test_ingest_sequential import KEYS, RUN_TS, _expected, _rows
from tracklake import schemas
from tracklake.operators import playlist_changes
from tracklake.plans import ingest, refresh
from tracklake.sources import event_store, landing, snapshot, state_store
from tracklake.sources.tables import Catalog, read_catalog


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.001"


def _files(spark, bodies):
    return spark.createDataFrame([(name, json.dumps(body)) for name, body in bodies.items()], schemas.LANDED_FILES)


def test_change_feed_names_every_changed_row(spark, root, scratch):
    after, expected = _expected(root), {}
    for name, key in KEYS.items():
        before = {tuple(row[k] for k in key): row for row in _rows(root, name)}
        for k, row in after[name].items():
            k = k if isinstance(k, tuple) else (k,)
            differing = sorted(c for c, v in row.items() if c not in ("created_at", "updated_at") and k in before and before[k][c] != v)
            if k not in before or differing:
                expected[name, "/".join(k)] = ("changed" if k in before else "new", differing)
    feed = refresh.catalog_change_feed(spark, root, RUN_TS, scratch).collect()
    assert {(row.table_name, row.record_key): (row.change, row.changed_columns) for row in feed} == expected and len(feed) == len(expected)


def test_membership_changes(spark):
    # Made-up playlists: p gains, loses and moves tracks; e is emptied; s says nothing; o is only described by an older file.
    item = lambda track, at="2024-01-02T03:04:05Z": {"added_at": at, "track": {"id": track}}
    files = _files(spark, {
        "a": {"id": "p", "tracks": {"items": [item("old")]}},
        "b": {"playlists": [{"id": "p", "tracks": {"items": [item("moved"), item("kept"), item("new", None)]}}, {"id": "e", "tracks": {"items": []}}, {"id": "s"},
                            {"id": "", "tracks": {"items": [item("kept")]}}]},
        "c": {"id": "p", "tracks": {}}})
    docs, _ = landing.parse_playlist_files(files)
    stored = spark.createDataFrame([("p", "kept"), ("p", "moved"), ("p", "gone"), ("e", "x"), ("s", "y"), ("o", "z")], "playlist_id string, track_id string")
    run_ts = dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc)
    changes = playlist_changes.membership_changes(docs, landing.explode_items(docs), stored, run_ts)
    assert sorted((r.playlist_id, r.track_id, r.action) for r in changes.collect()) == [("e", "x", "remove"), ("p", "gone", "remove"), ("p", "new", "add")]

    now = "timestamp'2024-04-08 00:00:00'"
    one = lambda columns: spark.range(1).selectExpr(*columns)
    cat = Catalog(
        artists=one([]), albums=one([]), playlists=one(["'p' id"]).union(one(["'e' id"])), playlist_tracks=one([]),
        tracks=one(["'new' id", "7 popularity"]).union(one(["'x'", "9"])).union(one(["'gone'", "1"])),
        track_artists=spark.createDataFrame([("new", "b", 1), ("new", "c", 0), ("new", "a", 1), ("x", "d", 3), ("x", "c", 3)], schemas.TRACK_ARTISTS),
        audio_features=one(["'x' track_id", "cast(0.25 as decimal(4,3)) energy"]))
    events = playlist_changes.as_events(changes, cat).selectExpr("playlist_id", "track_id", "artist_id", f"added_at = {now} at_run", "action", "popularity", "energy")
    assert sorted(map(tuple, events.collect())) == [("e", "x", "c", True, "remove", 9, 0.25), ("p", "new", "c", True, "add", 7, 0.0)]


def test_derived_events_reach_the_log_and_the_rollup(spark, root, scratch):
    events = refresh.derive_playlist_events(spark, root, RUN_TS, f"{scratch}/events", f"{scratch}/states")
    stored = event_store.read_store(spark, f"{scratch}/events")
    assert stored.count() == events.count() > 0 and "month" in stored.columns
    added = state_store.read_states(spark, f"{scratch}/states").agg({"total_additions": "sum"}).first()[0]
    assert added == events.where("action = 'add'").count()


def test_a_changed_album_reaches_playlists_that_no_file_mentions(spark, root):
    cat = read_catalog(spark, root)
    listed = cat.playlist_tracks.join(cat.tracks.selectExpr("id track_id", "album_id"), "track_id").where("album_id is not null")
    album = listed.first().album_id
    rows = {name: df.limit(0) for name, df in cat.as_dict().items()} | {"albums": cat.albums.where(f"id = '{album}'")}
    touched = {row.playlist_id for row in playlist_changes.touched_playlists(rows, cat).collect()}
    assert touched == {row.playlist_id for row in listed.where(f"album_id = '{album}'").collect()} != set()


def test_a_feature_file_rewrites_parts_of_one_table(spark, root, scratch):
    cat = read_catalog(spark, root)
    snapshot.publish(spark, scratch, cat.as_dict(), parts=snapshot.parts_for(cat, 10))
    before = snapshot.stored_tables(spark, scratch)
    track = cat.audio_features.where("energy is not null").first().track_id
    files = _files(spark, {"features": [{"id": track, "energy": 0.111}]})
    result = ingest.ingest(spark, cat, files.limit(0), files, scratch, RUN_TS)
    after = snapshot.stored_tables(spark, scratch)
    assert {name for name in after if after[name] != before[name]} == {"audio_features"}
    paths = [set(tables["audio_features"].paths.values()) for tables in (before, after)]
    assert len(paths[0]) == len(paths[1]) > 3 and len(paths[0] - paths[1]) == 1
    assert [tuple(row) for row in result.changes.collect()] == [("audio_features", track, "changed", ["energy"])]
    assert result.catalog.audio_features.count() == cat.audio_features.count()
    # A lookup of one id opens the files of one part.
    found = snapshot.read_rows(spark, scratch, "audio_features", [track])
    assert float(found.first().energy) == 0.111 and found.count() == 1
    assert len(found.inputFiles()) == 1 < len(result.catalog.audio_features.inputFiles())


def test_values_too_large_are_refused_and_the_rest_loads(spark, root, scratch):
    cat = read_catalog(spark, root)
    good, bad = [row.track_id for row in cat.audio_features.limit(2).collect()]
    # An invented file in which one energy is far out of range, and one object repeats a key.
    body = f'{{"audio_features": [{{"id": "{bad}", "energy": 1e11}}, {{"id": "x", "id": "{good}", "tempo": 99.5}}]}}'
    files = spark.createDataFrame([("f", body)], schemas.LANDED_FILES)
    result = ingest.ingest(spark, cat, files.limit(0), files, scratch, RUN_TS, "quarantine")
    assert [(r.record_key, r.reasons) for r in result.rejects.collect()] == [(bad, ["energy_range"])]
    assert float(result.catalog.audio_features.where(f"track_id = '{good}'").first().tempo) == 99.5
