"""Log repair on hand-worked rows, and lookups and documents by id."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from tracklake import schemas
from tracklake.operators.log_repair import reconcile_playlist_tracks, repair_event_energy
from tracklake.plans import ingest
from tracklake.sources.tables import read_catalog

NOW = dt.datetime(2024, 1, 1)
LATER = dt.datetime(2024, 1, 2)


def _events(spark, rows):
    return spark.createDataFrame([("p", track, "a", at, action, 1, energy) for track, at, action, energy in rows], schemas.TRACK_EVENTS)


def test_disagreements(spark):
    events = _events(spark, [("new", NOW, "add", 0.5), ("new", NOW, "remove", 0.5), ("gone", NOW, "add", 0.5), ("gone", LATER, "remove", 0.5),
                             ("both", NOW, "add", 0.5), ("neither", NOW, "remove", 0.5)])
    listed = spark.createDataFrame([("p", track) for track in ("gone", "both", "unlogged")], "playlist_id string, track_id string")
    got = {(r.track_id, r.status, r.last_event_at) for r in reconcile_playlist_tracks(events, listed).collect()}
    assert got == {("new", "missing_in_catalog", NOW), ("gone", "removed_in_log", LATER), ("unlogged", "not_in_log", None)}


def test_unknown_energies(spark):
    events = _events(spark, [("t", NOW, "add", 0.0), ("t", NOW, "add", 0.0), ("t", NOW, "add", 0.25), ("u", NOW, "remove", 0.0), ("v", NOW, "add", 0.0)])
    features = spark.createDataFrame([("t", Decimal("0.500")), ("u", None)], "track_id string, energy decimal(4,3)")
    got = repair_event_energy(events, features)
    assert got.columns == list(schemas.EVENT_COLUMNS)
    assert Counter((r.track_id, r.energy) for r in got.collect()) == {("t", 0.5): 2, ("t", 0.25): 1, ("u", 0.0): 1, ("v", 0.0): 1}


def test_failed_ingest_leaves_the_catalog(spark, sf001):
    got = {r.table_name: (r.row_count, r.failed) for r in ingest.ingest_unless_rejected(spark, sf001).collect()}
    assert got == {name: (rows.count(), True) for name, rows in read_catalog(spark, sf001).as_dict().items()}
