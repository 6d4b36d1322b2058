"""The set-based ingest equals a file-by-file application of the same rules."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_match
from tests.conftest import data_dir
from tests.sequential_ingest import ingest as sequential_ingest
from tracklake.plans import ingest

RUN_TS = dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc)
KEYS = {
    "artists": ("id",), "albums": ("id",), "tracks": ("id",), "playlists": ("id",),
    "audio_features": ("track_id",), "playlist_tracks": ("playlist_id", "track_id"),
    "track_artists": ("track_id", "artist_id"),
}
JOBS = {
    "artists": ingest.upsert_artists, "albums": ingest.upsert_albums, "tracks": ingest.upsert_tracks,
    "playlists": ingest.upsert_playlists, "audio_features": ingest.upsert_audio_features,
    "playlist_tracks": ingest.upsert_playlist_tracks, "track_artists": ingest.upsert_track_artists,
}


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _expected(root):
    catalog = {}
    for name, key in KEYS.items():
        catalog[name] = {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]:
                         {c: v for c, v in r.items() if c not in key} for r in _rows(root, name)}
    files = [(r["file_path"], r["body"]) for r in _rows(root, "playlist_docs")]
    features = [(r["file_path"], r["body"]) for r in _rows(root, "feature_docs")]
    return sequential_ingest(catalog, files, features, RUN_TS)


ROOTS = [r for r in ("sf0.001", "sf0.01", "odd") if os.path.isdir(f"{data_dir()}/{r}")]


@pytest.fixture(scope="module", params=ROOTS)
def case(request):
    root = f"{data_dir()}/{request.param}"
    return root, _expected(root)


@pytest.mark.parametrize("table", sorted(KEYS))
def test_upsert_matches_sequential_runs(spark, case, table):
    root, expected = case
    df = JOBS[table](spark, root, RUN_TS)
    key = KEYS[table]
    columns = df.columns
    want = []
    for k, row in expected[table].items():
        full = dict(zip(key, k if len(key) > 1 else (k,)), **row)
        want.append(tuple(full[c] for c in columns))
    assert_rows_match([tuple(r) for r in df.collect()], want, tol=0)
