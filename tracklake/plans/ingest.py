"""The catalog ingest: landed playlist and feature files into a new catalog version.

Every landed playlist file is one run, applied in ascending path order (a
re-delivered file under a later path runs again); then every feature file is
one run in the same order. All runs are applied in one set-based job (see
``tracklake.operators.merge``): parse once, persist the parsed documents in
the shared folder, normalize, check rules, merge, and publish the seven
tables together as one version. Only rows that the runs add or change are merged
and only the parts of tables that hold them are written anew.

``on_error='fail'`` publishes nothing when any record is refused;
``'quarantine'`` writes the refused records with their reasons beside the
published version and loads everything else. Files already applied by a
published version of the same store are skipped, so a restarted or repeated
job never applies a file twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tracklake import schemas
from tracklake.operators import merge as mg
from tracklake.operators import normalize as nz
from tracklake.plans.defaults import INGEST_RUN_TS
from tracklake.plans.maintenance import table_counts
from tracklake.session import materialize, new_work_dir, remove_work_dir, run_concurrently
from tracklake.sources import landing, snapshot
from tracklake.sources.tables import Catalog, read_catalog, read_table, table_path

REJECT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("record_key", T.StringType()), T.StructField("reject_count", T.LongType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])
APPLIED = T.StructType([T.StructField("version", T.StringType()), T.StructField("file_path", T.StringType())])


class IngestRejected(RuntimeError):
    """Raised in fail mode when any landed record is refused."""


@dataclass(frozen=True)
class Landing:
    """Parsed landing files: playlist documents and items, feature records, file rejects."""

    docs: DataFrame
    items: DataFrame
    records: DataFrame
    file_rejects: DataFrame


def land(spark: SparkSession, playlist_files: DataFrame, feature_files: DataFrame,
         work: str | None = None) -> Landing:
    """Parse both landing tables; with ``work``, persist the parse there once."""
    if work is not None:
        # Landed rows may come in few large Parquet files, each of which one task would parse and every later step read.
        playlist_files, feature_files = (files.repartition("file_path", "body") for files in (playlist_files, feature_files))
    playlists = landing.parse_playlist_bodies(playlist_files)
    features = landing.parse_feature_bodies(feature_files)
    if work is not None:
        # The parsed files feed every normalizer; writing them once to the
        # shared folder cuts the lineage so each body is parsed a single time.
        playlists.write.parquet(f"{work}/playlist_files")
        features.write.parquet(f"{work}/feature_files")
        playlists = spark.read.parquet(f"{work}/playlist_files")
        features = spark.read.parquet(f"{work}/feature_files")
    docs, playlist_rejects = landing.split_playlist_bodies(playlists)
    records, feature_rejects = landing.split_feature_bodies(features)
    return Landing(docs, landing.explode_items(docs), records, playlist_rejects.unionByName(feature_rejects))


def _run(df: DataFrame) -> DataFrame:
    return df.withColumn(mg.RUN, F.col("file_path"))


def _with_rules(df: DataFrame, rules) -> DataFrame:
    """Add the constraint rules' reasons to rows that passed normalization, which count as ``submitted``."""
    passed = F.size("reasons") == 0
    return df.withColumns({"submitted": passed, "reasons": F.when(passed, rules(df)).otherwise(F.col("reasons"))})


def _materialize_all(frames: dict[str, DataFrame], work: str | None) -> dict[str, DataFrame]:
    """Write each frame once, concurrently: accepted rows, rejects and first-run tables all read the written copy."""
    return run_concurrently({name: (lambda name=name, df=df: materialize(df, name, work)) for name, df in frames.items()})


def _accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons", "submitted")


def _no_reason() -> F.Column:
    return F.array().cast("array<string>")


# The tables whose landed records must be checked before those of a table can be.
PARENTS = {"artists": (), "albums": (), "tracks": ("albums",), "playlists": (), "playlist_tracks": ("albums", "tracks", "playlists"),
           "track_artists": ("albums", "tracks", "artists"), "audio_features": ("albums", "tracks")}


@dataclass(frozen=True)
class Merged:
    """The rows that the runs add or change in each table (see ``merge.upsert``), every record reject, and the checked records."""

    current: Catalog
    rows: dict[str, DataFrame]
    rejects: DataFrame
    checked: dict[str, DataFrame]

    def table(self, name: str) -> DataFrame:
        """The whole table after the merge."""
        return mg.with_rows(self.current.as_dict()[name], self.rows[name], list(schemas.KEYS[name]))


def merge_runs(cat: Catalog, land_: Landing, run_ts: dt.datetime, tables: tuple[str, ...] = schemas.CATALOG_TABLES,
               work: str | None = None) -> Merged:
    """Apply every landed run to ``tables`` of ``cat``; records of other tables are only checked where those depend on them."""
    items, docs = land_.items, land_.docs
    needed = {*tables, *(parent for name in tables for parent in PARENTS[name])}
    only = lambda frames: {name: make() for name, (table, make) in frames.items() if table in needed}
    # Phase 1: records checked on their own.
    checked = _materialize_all(only({
        "artists": ("artists", lambda: _with_rules(_run(nz.check_artists(items)).withColumnRenamed("artist_id", "id"), nz.artist_rules)),
        "albums": ("albums", lambda: _with_rules(_run(nz.check_albums(items)).withColumnRenamed("album_id", "id"), nz.album_rules)),
        "playlist_docs": ("playlists", lambda: nz.check_playlist_docs(docs)),
        "records": ("audio_features", lambda: nz.check_feature_records(land_.records)),
    }), work)

    def firsts(name: str) -> DataFrame:
        return mg.first_runs(getattr(cat, name).select("id"), _accepted(checked[name]), "id")

    # Phase 2: tracks need an album that exists by the track's run; playlist
    # documents fold per file before the rules.
    def tracks() -> DataFrame:
        rows = mg.exists_at_run(_run(nz.check_tracks(items)).withColumnRenamed("track_id", "id"), firsts("albums"), "album_id", "id", "_album_ok")
        album_missing = F.when(F.col("album_id").isNotNull() & ~F.col("_album_ok"), F.array(F.lit("missing album"))).otherwise(_no_reason())
        return _with_rules(rows, lambda df: F.concat(nz.track_rules(df), album_missing)).drop("_album_ok")

    def playlists() -> DataFrame:
        folded = nz.fold_playlist_docs(_accepted(checked["playlist_docs"])).withColumnRenamed("playlist_id", "id")
        return _with_rules(_run(folded).withColumn("reasons", _no_reason()), nz.playlist_rules)

    checked |= _materialize_all(only({"tracks": ("tracks", tracks), "playlists": ("playlists", playlists)}), work)

    # Phase 3: memberships need both parents by their run; links need both
    # ends; audio features, applied after every playlist run, a known track.
    def members() -> DataFrame:
        rows = mg.exists_at_run(_run(nz.normalize_playlist_tracks(items, run_ts)), firsts("playlists"), "playlist_id", "id", "_pl_ok")
        rows = mg.exists_at_run(rows, firsts("tracks"), "track_id", "id", "_tr_ok")
        return _with_rules(rows.withColumn("reasons", _no_reason()), lambda df: F.filter(F.array(
            F.when(~F.col("_pl_ok"), F.lit("missing playlist")),
            F.when(~F.col("_tr_ok"), F.lit("missing track"))), lambda r: r.isNotNull())).drop("_pl_ok", "_tr_ok")

    def links() -> DataFrame:
        rows = mg.exists_at_run(_run(nz.extract_track_artists(items)), firsts("tracks"), "track_id", "id", "_tr_ok")
        rows = mg.exists_at_run(rows, firsts("artists"), "artist_id", "id", "_ar_ok")
        return rows.where(F.col("_tr_ok") & F.col("_ar_ok")).withColumn("reasons", _no_reason())

    def features() -> DataFrame:
        # The rules hold for the values that are stored, so rounding comes first.
        folded = _run(nz.round_features(nz.fold_accepted_features(_accepted(checked["records"]))))
        known = firsts("tracks").select(F.col("id").alias("track_id"), F.lit(True).alias("_known"))
        unknown = F.when(F.col("_known").isNull(), F.array(F.lit("missing track"))).otherwise(_no_reason())
        return _with_rules(folded.join(known, "track_id", "left").withColumn("reasons", _no_reason()),
                           lambda df: F.concat(nz.feature_rules(df), unknown)).drop("_known")

    checked |= _materialize_all(only({"playlist_tracks": ("playlist_tracks", members), "track_artists": ("track_artists", links),
                                      "audio_features": ("audio_features", features)}), work)

    def upsert(name: str, always: list[str], when_present: list[str]) -> DataFrame:
        rows = _accepted(checked[name])
        if name == "audio_features":
            rows = _run(nz.to_feature_row(rows.drop(mg.RUN)))
        return mg.upsert(getattr(cat, name), rows, list(schemas.KEYS[name]), always, when_present, run_ts)

    rows = _materialize_all({name: make() for name, make in {
        "artists": lambda: upsert("artists", ["name", "popularity", "followers"], []),
        "albums": lambda: upsert("albums", ["name", "album_type"], ["release_date"]),
        "tracks": lambda: upsert("tracks", ["name", "duration_ms", "explicit", "popularity"], ["album_id"]),
        "playlists": lambda: upsert("playlists", ["name"], ["owner", "snapshot"]),
        "audio_features": lambda: upsert("audio_features", [], ["danceability", "energy", "tempo", "key_signature", "mode", "valence"]),
        "playlist_tracks": lambda: mg.replace_rows(cat.playlist_tracks, _accepted(checked["playlist_tracks"]), ["playlist_id", "track_id"],
                                                   ["added_at", "added_by", "position"], run_ts),
        "track_artists": lambda: mg.replace_rows(cat.track_artists, _accepted(checked["track_artists"]), ["track_id", "artist_id"], ["artist_position"]),
    }.items() if name in tables}, work)
    keys = {"playlist_docs": ("playlists", "playlist_id"), "records": ("audio_features", "track_id"), "audio_features": ("audio_features", "track_id"),
            "playlist_tracks": ("playlist_tracks", None)}
    every = None
    for name, frame in checked.items():
        table, key = keys.get(name, (name, "id"))
        if name != "track_artists":  # a link without both ends is left out silently
            found = nz.rejects_of(frame, table, F.col(key) if key else F.concat_ws("/", "playlist_id", "track_id"))
            every = found if every is None else every.unionByName(found)
    return Merged(cat, rows, every, checked)


def changed_rows(merged: Merged) -> DataFrame:
    """The catalog rows that are new or differ in any value besides their stamps: ``table_name, record_key, change, changed_columns``."""
    every = None
    for name, rows in merged.rows.items():
        found = rows.where(F.col(mg.CHANGE).isNotNull()).select(
            F.lit(name).alias("table_name"), F.concat_ws("/", *schemas.KEYS[name]).alias("record_key"), mg.CHANGE, mg.CHANGED_COLUMNS)
        every = found if every is None else every.unionByName(found)
    return every


def all_rejects(land_: Landing, merged: Merged) -> DataFrame:
    """Every refused file or record, one row per (file, table, record key)."""
    files = land_.file_rejects.select("file_path", "table_name", "record_key",
                                      F.array("reason").alias("reasons"))
    every = files.unionByName(merged.rejects)
    return every.groupBy("file_path", "table_name", "record_key").agg(
        F.count(F.lit(1)).alias("reject_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"))


def submitted_counts(land_: Landing, merged: Merged | None = None) -> DataFrame:
    """Rows submitted per table, summed over runs, repeats counted; after a merge of all tables, from the records it has checked."""
    if merged is None:
        parts = {"artists": nz.normalize_artists(land_.items), "albums": nz.normalize_albums(land_.items), "tracks": nz.normalize_tracks(land_.items)}
    else:
        parts = {name: merged.checked[name].where("submitted") for name in ("artists", "albums", "tracks")}
    parts |= {
        "playlists": nz.accepted_playlist_docs(land_.docs),
        "playlist_tracks": nz.membership_items(land_.items),
        "audio_features": nz.accepted_feature_records(land_.records),
    }
    frames = [df.agg(F.count(F.lit(1)).alias("submitted")).select(F.lit(name).alias("table_name"), "submitted")
              for name, df in parts.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _applied_files(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        applied = spark.read.schema(APPLIED).parquet(f"{store}/_applied")
        done = snapshot.versions(spark, store).select("version").distinct()
    except AnalysisException:
        return None
    return applied.join(done, "version", "left_semi").select("file_path").distinct()


def stored_version(spark: SparkSession, store: str) -> dict[str, snapshot.StoredTable] | None:
    """Where the newest version's tables are; None for a store without one."""
    try:
        return snapshot.stored_tables(spark, store)
    except (AnalysisException, FileNotFoundError):
        return None


@dataclass(frozen=True)
class IngestResult:
    """The version and its catalog, and what is kept beside it: rejects, submitted counts and changed rows."""

    version: str | None
    catalog: Catalog
    rejects: DataFrame
    stats: DataFrame
    changes: DataFrame


REPORTS = {
    "_rejects": REJECT_SCHEMA,
    "_stats": T.StructType([T.StructField("table_name", T.StringType()), T.StructField("submitted", T.LongType())]),
    "_changes": T.StructType([T.StructField("table_name", T.StringType()), T.StructField("record_key", T.StringType()),
                              T.StructField(mg.CHANGE, T.StringType()), T.StructField(mg.CHANGED_COLUMNS, T.ArrayType(T.StringType()))]),
}


def read_report(spark: SparkSession, store: str, version: str, name: str) -> DataFrame:
    """One of the ``REPORTS`` that an ingest kept beside its version."""
    return spark.read.schema(REPORTS[name]).parquet(f"{store}/{version}/{name}")


def files_of(spark: SparkSession, store: str, version: str) -> DataFrame:
    """The ``file_path`` of every landed file that an ingest applied for ``version``."""
    return spark.read.schema(APPLIED).parquet(f"{store}/_applied").where(F.col("version") == version).select("file_path").distinct()


def ingest(spark: SparkSession, start: Catalog, playlist_files: DataFrame, feature_files: DataFrame,
           store: str, run_ts: dt.datetime = INGEST_RUN_TS, on_error: str = "fail") -> IngestResult:
    """Apply landed files to the newest version in ``store`` (or ``start``) and publish.

    Returns the published version id (None when no file was new), the catalog
    read back from it, the rejects, the submitted counts and the changed rows.
    A table keeps the parts in which no row changed.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    store = store.rstrip("/")
    applied = _applied_files(spark, store)
    if applied is not None:
        playlist_files = playlist_files.join(applied, "file_path", "left_anti")
        feature_files = feature_files.join(applied, "file_path", "left_anti")
    files, stored = playlist_files.select("file_path").unionByName(feature_files.select("file_path")), stored_version(spark, store)
    base = start if stored is None else snapshot.read_version(spark, store)
    if files.isEmpty():
        return IngestResult(None, base, *[spark.createDataFrame([], schema) for schema in REPORTS.values()])
    version = snapshot.new_version_id()
    work = f"{store}/_work/{version}"
    try:
        land_ = land(spark, playlist_files, feature_files, work)
        merged = merge_runs(base, land_, run_ts, work=work)
        rejects = all_rejects(land_, merged)
        if on_error == "fail" and (refused := rejects.first()):
            raise IngestRejected(f"{refused.file_path}: {refused.table_name} {refused.record_key}: {', '.join(refused.reasons)}; nothing was published")
        reports = dict(zip(REPORTS, (rejects, submitted_counts(land_, merged), changed_rows(merged))))
        writes = {name: (lambda name=name, df=df: df.write.parquet(f"{store}/{version}/{name}")) for name, df in reports.items()}
        if stored is None:
            writes["tables"] = lambda: snapshot.write_tables(spark, store, version, {name: merged.table(name) for name in schemas.CATALOG_TABLES}, snapshot.parts_for(base))
        else:
            writes["tables"] = lambda: snapshot.write_rows(spark, store, version, stored, merged.rows)
        tables = run_concurrently(writes)["tables"]
        files.select(F.lit(version).alias("version"), "file_path").write.mode("append").parquet(f"{store}/_applied")
        snapshot.log_version(spark, store, version, tables)
    finally:
        remove_work_dir(spark, work)
    return IngestResult(version, snapshot.read_version(spark, store, version),
                        *[read_report(spark, store, version, name) for name in REPORTS])


# -- jobs over a folder of tables ------------------------------------------------

def _files(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _landing(spark: SparkSession, root: str) -> Landing:
    """Parse the landing tables once into the shared folder for the job's many branches."""
    return land(spark, _files(spark, root, "playlist_docs"), _files(spark, root, "feature_docs"),
                new_work_dir(spark, "landing"))


def ingest_catalog(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS,
                   store: str | None = None) -> DataFrame:
    """Ingest every landed file in quarantine mode; row counts of the published tables."""
    store = store or new_work_dir(spark, "catalog")
    result = ingest(spark, read_catalog(spark, root), _files(spark, root, "playlist_docs"),
                    _files(spark, root, "feature_docs"), store, run_ts, "quarantine")
    return table_counts(result.catalog)


def ingest_unless_rejected(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """Ingest in fail mode on top of a published catalog: its row counts afterwards, and whether the run failed."""
    store = new_work_dir(spark, "catalog")
    start = read_catalog(spark, root)
    snapshot.publish(spark, store, {name: table_path(root, name) for name in schemas.CATALOG_TABLES}, snapshot.new_version_id())
    try:
        ingest(spark, start, _files(spark, root, "playlist_docs"), _files(spark, root, "feature_docs"), store, run_ts, "fail")
        failed = False
    except IngestRejected:
        failed = True
    return table_counts(snapshot.read_version(spark, store)).withColumn("failed", F.lit(failed))


def ingest_rejects(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """The quarantine of a full ingest: every refused file or record with its reasons."""
    land_ = _landing(spark, root)
    return all_rejects(land_, merge_runs(read_catalog(spark, root), land_, run_ts))


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows the ingest submits per table, counting repeats."""
    return submitted_counts(_landing(spark, root))


def _upserted(spark: SparkSession, root: str, run_ts: dt.datetime, table: str) -> DataFrame:
    return merge_runs(read_catalog(spark, root), _landing(spark, root), run_ts, (table,)).table(table)


def upsert_artists(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """The artists table after merging every landed playlist file."""
    return _upserted(spark, root, run_ts, "artists")


def upsert_albums(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """The albums table after merging every landed playlist file."""
    return _upserted(spark, root, run_ts, "albums")


def upsert_tracks(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """The tracks table after merging every landed playlist file."""
    return _upserted(spark, root, run_ts, "tracks")


def upsert_playlists(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """The playlists table after merging every landed playlist file."""
    return _upserted(spark, root, run_ts, "playlists")


def upsert_playlist_tracks(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """The memberships after merging every landed playlist file."""
    return _upserted(spark, root, run_ts, "playlist_tracks")


def upsert_audio_features(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """The audio features after every playlist file, then every feature file."""
    return _upserted(spark, root, run_ts, "audio_features")


def upsert_track_artists(spark: SparkSession, root: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """The track-to-artist bridge after merging every landed playlist file."""
    return _upserted(spark, root, run_ts, "track_artists")


# -- parsing and normalization views -------------------------------------------------

def read_playlist_docs(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed playlist document."""
    docs, _ = landing.parse_playlist_files(_files(spark, root, "playlist_docs"))
    return landing.playlist_doc_rows(docs)


def read_feature_docs(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed audio-feature record."""
    records, _ = landing.parse_feature_files(_files(spark, root, "feature_docs"))
    return landing.feature_record_rows(records)


def _items(spark: SparkSession, root: str) -> DataFrame:
    docs, _ = landing.parse_playlist_files(_files(spark, root, "playlist_docs"))
    return landing.explode_items(docs)


def explode_playlist_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per playlist item with its index."""
    return landing.explode_item_rows(_items(spark, root))


def normalize_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists each landed file submits, first record per id, validated and defaulted."""
    return nz.normalize_artists(_items(spark, root))


def normalize_albums(spark: SparkSession, root: str) -> DataFrame:
    """Albums each landed file submits, first record per id, release dates parsed."""
    return nz.normalize_albums(_items(spark, root))


def normalize_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks each landed file submits, first record per id, validated and defaulted."""
    return nz.normalize_tracks(_items(spark, root))


def normalize_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlists each landed file submits, repeated documents folded."""
    docs, _ = landing.parse_playlist_files(_files(spark, root, "playlist_docs"))
    return nz.normalize_playlists(docs)


def normalize_playlist_tracks(spark: SparkSession, root: str,
                              run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """Memberships each landed file submits, the last item per playlist and track winning."""
    return nz.normalize_playlist_tracks(_items(spark, root), run_ts)


def normalize_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Decimal-typed feature rows per landed file and track."""
    records, _ = landing.parse_feature_files(_files(spark, root, "feature_docs"))
    return nz.normalize_audio_features(records)


def extract_track_artists(spark: SparkSession, root: str) -> DataFrame:
    """The track-to-artist links each landed file implies."""
    return nz.extract_track_artists(_items(spark, root))


def validate_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Records of the landed playlist files missing a required field, with the message."""
    land_ = _landing(spark, root)
    return nz.missing_fields(land_.items, land_.docs)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every check-rule violation in the normalized landed records."""
    land_ = _landing(spark, root)
    return nz.constraint_violations(land_.items, land_.docs, land_.records)
