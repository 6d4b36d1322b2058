"""Catalog documents, reports, deletes and exports on a small catalog worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tracklake import schemas
from tracklake.operators import deletes, quality
from tracklake.sources import snapshot
from tracklake.sources.tables import Catalog

NOW = dt.datetime(2024, 1, 1)
DAY = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def cat(spark):
    d = Decimal
    rows = {
        "artists": [("A", "Ann", 50, 5, NOW, NOW), ("B", "Bo", 20, 0, NOW, NOW), ("C", "Cy", 1, 1, NOW, NOW)],
        "albums": [("L1", "One", DAY, "album", NOW, NOW), ("L2", "Two", None, "single", NOW, NOW)],
        "tracks": [("t1", "eb", 100, False, 50, "L1", NOW, NOW), ("t2", "Éa", 200, True, 50, "L1", NOW, NOW), ("t3", "x", 300, False, 90, "L2", NOW, NOW),
                   ("t4", "no album", 400, False, 99, None, NOW, NOW), ("t5", "unlisted", 500, False, 95, "L1", NOW, NOW)],
        "track_artists": [("t1", "B", 1), ("t1", "A", 0), ("t2", "A", 0), ("t3", "B", 0), ("t4", "A", 0), ("t5", "A", 0)],
        "audio_features": [("t1", d("0.500"), d("0.900"), d("100.000"), 1, 0, d("0.100"), NOW, NOW), ("t2", None, d("0.400"), None, None, None, None, NOW, NOW)],
        "playlists": [("p", "P", None, "s", NOW, NOW), ("q", "Q", "o", None, NOW, NOW)],
        "playlist_tracks": [("p", track, NOW, None, place, NOW) for place, track in enumerate(["t1", "t2", "t3", "t4"])],
    }
    return Catalog(**{name: spark.createDataFrame(rows[name], schemas.CATALOG[name]) for name in schemas.CATALOG_TABLES})


def _ids(frame, column="track_id"):
    return sorted(row[column] for row in frame.select(column).collect())


def test_deletes(spark, cat):
    chosen = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id string")
    left = deletes.delete_playlists(cat, chosen("p", "p", "missing"))
    assert _ids(left.playlists, "id") == ["q"] and left.playlist_tracks.count() == 0 and left.tracks.count() == 5
    left = deletes.delete_tracks(cat, chosen("t1"))
    assert _ids(left.tracks, "id") == ["t2", "t3", "t4", "t5"] and _ids(left.playlist_tracks) == ["t2", "t3", "t4"]
    assert _ids(left.audio_features) == ["t2"] and _ids(left.track_artists) == ["t2", "t3", "t4", "t5"] and left.albums.count() == 2
    left = deletes.delete_albums(cat, chosen("L1"))
    assert _ids(left.albums, "id") == ["L2"]
    assert {row.id: row.album_id for row in left.tracks.collect()} == {"t1": None, "t2": None, "t3": "L2", "t4": None, "t5": None}


def test_keys_held_twice(cat):
    broken = cat.replace(artists=cat.artists.union(cat.artists.where("id = 'A'")), track_artists=cat.track_artists.union(cat.track_artists.where("track_id = 't3'")),
                         playlist_tracks=cat.playlist_tracks.union(cat.playlist_tracks.where("track_id = 't2'").withColumn("position", cat.playlist_tracks.position + 5)))
    assert quality.check_unique_keys(cat).count() == 0
    assert sorted(map(tuple, quality.check_unique_keys(broken).collect())) == [
        ("artists", "id", "A", 2), ("playlist_tracks", "playlist_id,track_id", "p/t2", 2), ("track_artists", "track_id,artist_id", "t3/B", 2)]


@pytest.mark.parametrize("parts", [1, 3])
def test_each_table_reads_back_equal(cat, spark, scratch, parts):
    empty = cat.replace(albums=cat.albums.limit(0))
    for tables in (cat, empty):
        snapshot.publish(spark, scratch, tables.as_dict(), parts=dict.fromkeys(schemas.CATALOG_TABLES, parts))
        back = snapshot.read_version(spark, scratch).as_dict()
        for name, frame in tables.as_dict().items():
            assert back[name].schema == frame.schema and sorted(map(str, back[name].collect())) == sorted(map(str, frame.collect())), name
