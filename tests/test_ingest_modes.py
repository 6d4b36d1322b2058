"""Ingest modes: fail publishes nothing; quarantine publishes; a repeated run applies nothing."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_match
from tests.conftest import data_dir
from tracklake import schemas
from tracklake.plans import ingest
from tracklake.sources import snapshot
from tracklake.sources.tables import read_catalog, read_table


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.001"


def _files(spark, root):
    return read_table(spark, root, "playlist_docs"), read_table(spark, root, "feature_docs")


def test_fail_mode_publishes_nothing(spark, root, tmp_path):
    store = str(tmp_path / "catalog")
    playlists, features = _files(spark, root)
    with pytest.raises(ingest.IngestRejected):
        ingest.ingest(spark, read_catalog(spark, root), playlists, features, store, on_error="fail")
    with pytest.raises(Exception):
        snapshot.read_version(spark, store)


def test_quarantine_then_repeat_changes_nothing(spark, root, tmp_path):
    store = str(tmp_path / "catalog")
    playlists, features = _files(spark, root)
    first = ingest.ingest(spark, read_catalog(spark, root), playlists, features, store, on_error="quarantine")
    assert first.version is not None
    assert first.rejects.count() > 0
    tables = {name: [tuple(r) for r in df.collect()] for name, df in first.catalog.as_dict().items()}
    again = ingest.ingest(spark, read_catalog(spark, root), playlists, features, store, on_error="quarantine")
    assert again.version is None
    latest = snapshot.read_version(spark, store)
    for name, df in latest.as_dict().items():
        assert_rows_match([tuple(r) for r in df.collect()], tables[name], tol=0)
    # Every key of the starting catalog survives: the ingest never deletes.
    start = read_catalog(spark, root)
    assert start.artists.join(latest.artists, "id", "left_anti").count() == 0
    assert start.playlist_tracks.join(latest.playlist_tracks, ["playlist_id", "track_id"], "left_anti").count() == 0


def test_files_landed_in_one_large_part_are_parsed_by_many_tasks(spark, tmp_path):
    # Playlists with long random names, made up for this test.
    draw = random.Random(5)
    bodies = [(f"f{k:02}", json.dumps({"id": f"p{k}", "name": draw.randbytes(100_000).hex()})) for k in range(40)]
    spark.createDataFrame(bodies, schemas.LANDED_FILES).coalesce(1).write.parquet(f"{tmp_path}/landed")
    landed = ingest.land(spark, spark.read.parquet(f"{tmp_path}/landed"), spark.createDataFrame([], schemas.LANDED_FILES), f"{tmp_path}/work")
    assert landed.docs.select(F.input_file_name()).distinct().count() > 1
    assert sorted(row.id for row in landed.docs.select("doc.id").collect()) == sorted(f"p{k}" for k in range(40))
