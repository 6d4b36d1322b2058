"""The nightly run: landed files into the catalog, and from there into all that depends on it.

A store has the folders ``catalog``, ``events``, ``states``, ``playlist_responses`` and
``artist_summaries``. Each catalog version is a numbered batch in the others, which a
repeated attempt replaces. The batch of rollup states comes last, so a version without
one is taken up again after a stop, and nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import catalog as cq
from tracklake.operators import playlist_changes, rollup
from tracklake.plans import ingest
from tracklake.plans.defaults import ENERGY_MIN, INGEST_RUN_TS, TOP_N
from tracklake.plans.maintenance import table_counts
from tracklake.session import materialize, new_work_dir
from tracklake.sources import event_store, landing, snapshot, state_store
from tracklake.sources.tables import Catalog, read_events, read_table, table_path

DOCUMENT_KEYS = {"playlist_responses": "playlist.id", "artist_summaries": "artist.id"}


def _changed_keys(changes: DataFrame) -> dict[str, DataFrame]:
    """The keys of the changed rows, by table, from the report beside a catalog version."""
    part = lambda place: F.split_part("record_key", F.lit("/"), F.lit(place))
    return {name: changes.where(F.col("table_name") == name).select(*[part(place).alias(key) for place, key in enumerate(keys, 1)])
            for name, keys in schemas.KEYS.items()}


def _write_documents(rows: dict[str, DataFrame] | None, cat: Catalog, store: str, batch: int, energy_min: float, n: int) -> None:
    """Write the documents that changed ``rows`` concern, or all of them for the first batch, as compressed JSON lines."""
    playlists, artists = cat, cat
    if rows is not None:
        wanted = materialize(playlist_changes.touched_playlists(rows, cat), "touched-playlists")
        playlists = cat.replace(playlists=cat.playlists.join(wanted.toDF("id"), "id", "left_semi"), playlist_tracks=cat.playlist_tracks.join(wanted, "playlist_id", "left_semi"))
        wanted = materialize(playlist_changes.touched_artists(rows, cat), "touched-artists")
        artists = cat.replace(artists=cat.artists.join(wanted.toDF("id"), "id", "left_semi"), track_artists=cat.track_artists.join(wanted, "artist_id", "left_semi"))
    for name, docs in (("playlist_responses", cq.playlist_response(playlists, energy_min)), ("artist_summaries", cq.artist_summary(artists, n))):
        docs.write.mode("overwrite").option("ignoreNullFields", "false").option("compression", "gzip").json(f"{store}/{name}/batch={batch}")


def read_documents(spark: SparkSession, store: str, name: str) -> DataFrame:
    """``id, document`` for every playlist or artist: its newest document, as JSON text."""
    lines = spark.read.text(f"{store}/{name}").withColumn("id", F.get_json_object("value", f"$.{DOCUMENT_KEYS[name]}"))
    return lines.groupBy("id").agg(F.max_by("value", "batch").alias("document"))


def run_nightly(spark: SparkSession, store: str, start: dict[str, snapshot.StoredTable], events: DataFrame, playlist_files: DataFrame, feature_files: DataFrame,
                run_ts: dt.datetime = INGEST_RUN_TS, energy_min: float = ENERGY_MIN, n: int = TOP_N) -> None:
    """Take newly landed files in and bring everything up to date.

    ``start`` and ``events`` are the catalog and event log that a new store begins with; later runs ignore them.
    Without new files nothing changes.
    """
    catalog, log, states = f"{store}/catalog", f"{store}/events", f"{store}/states"
    done = state_store.committed_batches(spark, states)
    if not done:
        if ingest.stored_version(spark, catalog) is None:
            snapshot.publish(spark, catalog, start)
        event_store.write_batch(events, log, 0)
        state_store.write_batch(spark, rollup.artist_daily_states(events), states, 0)
        done = [0]
    ingest.ingest(spark, snapshot.read_version(spark, catalog), playlist_files, feature_files, catalog, run_ts, "quarantine")
    versions = sorted(row.version for row in snapshot.versions(spark, catalog).select("version").distinct().collect())
    for batch, (before, version) in enumerate(zip(versions, versions[1:]), 1):
        if batch in done:
            continue
        applied = ingest.files_of(spark, catalog, version)
        docs, _ = landing.parse_playlist_files(playlist_files.join(applied, "file_path", "left_semi"))
        docs, after = materialize(docs, "landed-documents"), snapshot.read_version(spark, catalog, version)
        changes = playlist_changes.membership_changes(docs, landing.explode_items(docs), snapshot.read_version(spark, catalog, before).playlist_tracks, run_ts)
        derived = materialize(playlist_changes.as_events(materialize(changes, "membership-changes"), after), "playlist-events")
        event_store.write_batch(derived, log, batch)
        rows = None if batch == 1 else _changed_keys(ingest.read_report(spark, catalog, version, "_changes"))
        _write_documents(rows, after, store, batch, energy_min, n)
        state_store.write_batch(spark, rollup.artist_daily_states(derived), states, batch)


def nightly_refresh(spark: SparkSession, root: str, store: str | None = None, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """One nightly run over the tables in ``root``; the number of rows in each output."""
    store = store or new_work_dir(spark, "nightly")
    start = {name: snapshot.StoredTable({None: table_path(root, name)}) for name in schemas.CATALOG_TABLES}
    run_nightly(spark, store, start, read_events(spark, root), read_table(spark, root, "playlist_docs"), read_table(spark, root, "feature_docs"), run_ts)
    count = lambda name, frame: frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
    counts = table_counts(snapshot.read_version(spark, f"{store}/catalog")).withColumnRenamed("table_name", "output")
    counts = counts.unionByName(count("events", event_store.read_batches(spark, f"{store}/events")))
    counts = counts.unionByName(count("artist_daily", state_store.read_states(spark, f"{store}/states").select("date", "artist_id").distinct()))
    for name in DOCUMENT_KEYS:
        counts = counts.unionByName(count(name, read_documents(spark, store, name)))
    return counts
