"""The nightly run over landed files, interrupted and repeated; playlist histories and related artists."""

import datetime as dt
import re
from pathlib import Path

import pytest

from tests.conftest import data_dir
from tracklake import schemas
from tracklake.operators import log_repair
from tracklake.plans import ingest, nightly, refresh, rollups
from tracklake.sources import snapshot, state_store
from tracklake.sources.tables import read_events, read_table, table_path


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.001"


def test_a_stopped_run_is_taken_up_again(spark, root, scratch, monkeypatch):
    write = state_store.write_batch

    def stop_at_the_end(spark, states, store, batch_id, *kind):
        if batch_id == 1:
            raise RuntimeError("stopped")
        write(spark, states, store, batch_id, *kind)

    monkeypatch.setattr(state_store, "write_batch", stop_at_the_end)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.nightly_refresh(spark, root, scratch)
    monkeypatch.setattr(state_store, "write_batch", write)
    first = {row.output: row.row_count for row in nightly.nightly_refresh(spark, root, scratch).collect()}
    assert {row.output: row.row_count for row in nightly.nightly_refresh(spark, root, scratch).collect()} == first
    tables = {row.table_name: row.row_count for row in ingest.ingest_catalog(spark, root).collect()}
    assert {name: first[name] for name in tables} == tables
    derived = refresh.derive_playlist_events(spark, root)
    assert first["events"] == read_events(spark, root).count() + derived.count()
    daily = rollups.artist_daily_states(spark, root).select("date", "artist_id").union(
        derived.where("action = 'add'").selectExpr("date(added_at)", "artist_id")).distinct().count()
    assert (first["artist_daily"], first["playlist_responses"], first["artist_summaries"]) == (daily, tables["playlists"], tables["artists"])


def test_later_files_refresh_the_documents_they_concern(spark, root, scratch):
    start = {name: snapshot.StoredTable({None: table_path(root, name)}) for name in schemas.CATALOG_TABLES}
    playlists, features = read_table(spark, root, "playlist_docs"), read_table(spark, root, "feature_docs")
    for half in (True, False):  # half of the playlist files first, then everything
        some = playlists.where("pmod(hash(file_path), 2) = 0") if half else playlists
        nightly.run_nightly(spark, scratch, start, read_events(spark, root), some, features.limit(0) if half else features)
    cat = snapshot.read_version(spark, f"{scratch}/catalog")
    assert list(Path(scratch).glob("playlist_responses/*/*.json.gz")) and not list(Path(scratch).glob("*/batch=*/*.json"))
    for name, docs in (("playlist_responses", nightly.cq.playlist_response(cat, 0.5)), ("artist_summaries", nightly.cq.artist_summary(cat, 5))):
        docs.write.option("ignoreNullFields", "false").json(f"{scratch}/expected/{name}")
        expected = {row.value for row in spark.read.text(f"{scratch}/expected/{name}").collect()}
        assert {row.document for row in nightly.read_documents(spark, scratch, name).collect()} == expected


def test_membership_history(spark):
    # Made-up days on which one track is added to and removed from a playlist.
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [("p", "t", 1, "remove"), ("p", "t", 2, "add"), ("p", "t", 3, "add"), ("p", "t", 4, "remove"), ("p", "t", 4, "remove"), ("p", "t", 5, "remove"),
            ("p", "t", 6, "add"), ("p", "t", 7, "remove"), ("p", "t", 7, "add"), ("q", "t", 2, "add"), ("q", "t", 2, "add"), ("r", "t", 1, "remove")]
    log = spark.createDataFrame([(p, t, "a", at(day), action, 1, 0.5) for p, t, day, action in reversed(rows)], schemas.TRACK_EVENTS)
    stays = sorted((row.playlist_id, row.added_at.day, row.removed_at and row.removed_at.day) for row in log_repair.playlist_membership_history(log).collect())
    assert stays == [("p", 2, 4), ("p", 6, None), ("q", 2, None)]
