"""Reports on landed records, worked out by hand. All files are made up for the tests."""

import json

import pytest

from tracklake import schemas
from tracklake.operators import normalize as nz
from tracklake.plans import ingest
from tracklake.sources import landing


@pytest.fixture(scope="module")
def landed(spark):
    track = lambda **own: {"track": {"id": "t", "name": "n", "duration_ms": 5, "artists": [], "album": None} | own}
    playlists = {
        "a": {"playlists": [{"id": "p", "name": " 　"}, {"id": "p", "name": "P", "owner": {"id": "o" * 256}, "tracks": {"items": [
            track(), track(popularity=101), track(id="u", name=None, duration_ms=None), track(id="v", duration_ms=0),
            track(id="w", artists=[{"id": "x", "name": "", "followers": {"total": 1}}, {"id": "y", "name": "Y", "followers": {"total": -1}}],
                  album={"id": "l", "name": "L" * 501, "album_type": "EP"}), {"track": None}]}}]},
        "b": {"id": "", "name": "no id", "tracks": {"items": [track(popularity="101.0")]}}}
    features = {"f": [{"id": "t", "energy": 1.5, "tempo": 0}, {"id": "t"}, {"id": "t", "mode": "x"}, None, {"energy": 1}, {"id": "z", "key": 12, "valence": 1.0004}]}
    files = lambda bodies: spark.createDataFrame([(name, json.dumps(body)) for name, body in bodies.items()], schemas.LANDED_FILES)
    return ingest.land(spark, files(playlists), files(features))


def test_missing_fields(landed):
    found = {(row.file_path, row.table_name, row.record_key): (row.missing, row.message) for row in nz.missing_fields(landed.items, landed.docs).collect()}
    assert found == {
        ("a", "playlists", "p#0"): (["name"], "Validation failed: Required field missing: name"),
        ("a", "tracks", "u"): (["name", "duration_ms"], "Validation failed: Required field missing: name, duration_ms"),
        ("a", "artists", "x"): (["name"], "Validation failed: Required field missing: name")}


def test_broken_rules(landed):
    found = {tuple(row) for row in nz.constraint_violations(landed.items, landed.docs, landed.records).collect()}
    assert found == {
        ("a", "playlists", "p", "owner_length"), ("a", "tracks", "v", "duration_range"), ("a", "artists", "y", "followers_range"),
        ("a", "albums", "l", "name_length"), ("a", "albums", "l", "album_type_enum"), ("b", "tracks", "t", "popularity_range"),
        ("f", "audio_features", "t", "energy_range"), ("f", "audio_features", "t", "tempo_range"), ("f", "audio_features", "z", "key_range"),
        ("f", "audio_features", "z", "valence_range")}


def test_submitted_counts(landed):
    assert {row.table_name: row.submitted for row in ingest.submitted_counts(landed).collect()} == {
        "artists": 1, "albums": 1, "tracks": 4, "playlists": 1, "playlist_tracks": 5, "audio_features": 3}
