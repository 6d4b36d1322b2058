"""Normalization of landed playlist items and feature records into catalog rows.

One landed file is one ingest *run*. Within a run:

* artists, albums and tracks keep their **first** record per id in document
  order (playlist, item, then the track's artists before its album's, then
  array index); only that record is validated;
* playlists and audio features fold repeated records per id by taking each
  column's **last** non-null value;
* memberships keep the **last** item per (playlist, track) as a whole row.

Winners are picked with ``min_by`` / ``max``-of-struct aggregations keyed by
(file, id), which combine map-side, rather than by sorting windows. Every
normalizer returns the accepted rows; ``*_rejects`` companions list refused
records with their reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.numbers import to_integral
from tracklake.functions.text import code_points, is_blank, trim_unicode
from tracklake.functions.time import parse_event_time, parse_release_date

REQUIRED = {
    "artists": ("id", "name"),
    "albums": ("id", "name"),
    "tracks": ("id", "name", "duration_ms"),
    "playlists": ("id", "name"),
}
MESSAGE = "Validation failed: Required field missing: "
ALBUM_TYPES = ("album", "single", "compilation")
MAX_NAME = 500
MAX_SHORT_TEXT = 255
MAX_DURATION_MS = 4_294_967_295
LARGEST_FEATURE = 1e9


def _present(col: Column) -> Column:
    return col.isNotNull()


def _id(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def last_non_null(value: Column, order: Column) -> Column:
    """Aggregate: the value with the greatest ``order`` among rows where it is not null."""
    return F.max(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))["v"]


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the names of the failed checks (a check is a column true when it fails)."""
    return F.filter(F.array(*[F.when(failed, F.lit(name)) for failed, name in checks]),
                    lambda r: r.isNotNull())


# -- candidates ---------------------------------------------------------------

def _artist_candidates(items: DataFrame) -> DataFrame:
    tagged = lambda source: (lambda a, i: F.struct(F.lit(source).alias("src"), i.alias("idx"),
                                                   a.alias("a")))
    empty = F.array().cast("array<struct<id:string,name:string,popularity:string,"
                           "followers:struct<total:string>>>")
    entries = F.concat(F.transform(F.coalesce(F.col("track.artists"), empty), tagged(0)),
                       F.transform(F.coalesce(F.col("track.album.artists"), empty), tagged(1)))
    return (items.where(F.col("track").isNotNull())
            .select("file_path", "playlist_index", "item_index", F.explode(entries).alias("e"))
            .where(F.col("e.a").isNotNull() & (F.col("e.a.id") != F.lit("")))
            .select("file_path", F.col("e.a.id").alias("artist_id"),
                    F.struct("playlist_index", "item_index", F.col("e.src").alias("src"),
                             F.col("e.idx").alias("idx")).alias("order"),
                    F.col("e.a").alias("a")))


def first_artists(items: DataFrame) -> DataFrame:
    """The first-seen artist record per (file, artist id), before validation."""
    return (_artist_candidates(items).groupBy("file_path", "artist_id")
            .agg(F.min_by("a", "order").alias("a")))


def first_albums(items: DataFrame) -> DataFrame:
    """The first-seen album record per (file, album id), id-less tracks included."""
    albums = items.where(F.col("track.album").isNotNull() & (F.col("track.album.id") != F.lit("")))
    return (albums.groupBy("file_path", F.col("track.album.id").alias("album_id"))
            .agg(F.min_by(F.col("track.album"), F.struct("playlist_index", "item_index")).alias("a")))


def first_tracks(items: DataFrame) -> DataFrame:
    """The first-seen track record per (file, track id), id-less playlists included."""
    tracks = items.where(F.col("track").isNotNull() & (F.col("track.id") != F.lit("")))
    return (tracks.groupBy("file_path", F.col("track.id").alias("track_id"))
            .agg(F.min_by("track", F.struct("playlist_index", "item_index")).alias("t")))


def playlist_documents(docs: DataFrame) -> DataFrame:
    """Documents that name a playlist (non-empty id); others are skipped silently."""
    return docs.where(F.col("doc.id") != F.lit("")).select(
        "file_path", "playlist_index", F.col("doc.id").alias("playlist_id"), F.col("doc.name").alias("raw_name"),
        F.col("doc.owner.id").alias("raw_owner"), F.col("doc.snapshot_id").alias("snapshot"))


# -- required fields ------------------------------------------------------------

def _missing(fields: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(missing, F.lit(name)) for name, missing in fields]),
                    lambda m: m.isNotNull())


def _blank_or_null(col: Column) -> Column:
    return col.isNull() | is_blank(col)


def missing_fields(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Records missing a required field, with the validation message.

    Checked: first-seen artist, album and track records, and every playlist
    document with an id. Null, absent and blank text are missing; 0 and false
    are present.
    """
    artists = first_artists(items).select(
        "file_path", F.lit("artists").alias("table_name"), F.col("artist_id").alias("record_key"),
        _missing([("name", _blank_or_null(F.col("a.name")))]).alias("missing"))
    albums = first_albums(items).select(
        "file_path", F.lit("albums").alias("table_name"), F.col("album_id").alias("record_key"),
        _missing([("name", _blank_or_null(F.col("a.name")))]).alias("missing"))
    tracks = first_tracks(items).select(
        "file_path", F.lit("tracks").alias("table_name"), F.col("track_id").alias("record_key"),
        _missing([("name", _blank_or_null(F.col("t.name"))),
                  ("duration_ms", _blank_or_null(F.col("t.duration_ms")))]).alias("missing"))
    playlists = playlist_documents(docs).select(
        "file_path", F.lit("playlists").alias("table_name"),
        F.concat_ws("#", "playlist_id", F.col("playlist_index").cast("string")).alias("record_key"),
        _missing([("name", _blank_or_null(F.col("raw_name")))]).alias("missing"))
    found = artists.unionByName(albums).unionByName(tracks).unionByName(playlists)
    return (found.where(F.size("missing") > 0)
            .withColumn("message", F.concat(F.lit(MESSAGE), F.array_join("missing", ", "))))


# -- normalizers -----------------------------------------------------------------

def check_artists(items: DataFrame) -> DataFrame:
    """First-seen artist records with the normalized values and the reasons, if any,
    that the record is refused."""
    first = first_artists(items)
    popularity = to_integral(F.col("a.popularity"), "int")
    followers = to_integral(F.col("a.followers.total"), "bigint")
    return first.select(
        "file_path", "artist_id", trim_unicode(F.col("a.name")).alias("name"),
        F.coalesce(popularity, F.lit(0)).alias("popularity"),
        F.coalesce(followers, F.lit(0).cast("bigint")).alias("followers"),
        _reasons((_blank_or_null(F.col("a.name")), "missing name"),
                 (_present(F.col("a.popularity")) & popularity.isNull(), "popularity not an integer"),
                 (_present(F.col("a.followers.total")) & followers.isNull(), "followers not an integer"))
        .alias("reasons"))


def normalize_artists(items: DataFrame) -> DataFrame:
    """Artists each file submits: first record per id, trimmed, popularity and followers
    defaulting to 0. Columns: file_path, artist_id, name, popularity, followers."""
    return check_artists(items).where(F.size("reasons") == 0).drop("reasons")


def check_albums(items: DataFrame) -> DataFrame:
    first = first_albums(items)
    release_date, invalid_date = parse_release_date(F.col("a.release_date"))
    album_type = F.lower(trim_unicode(F.col("a.album_type")))
    return first.select(
        "file_path", "album_id", trim_unicode(F.col("a.name")).alias("name"),
        release_date.alias("release_date"),
        F.when(F.coalesce(album_type, F.lit("")) == F.lit(""), F.lit("album")).otherwise(album_type)
        .alias("album_type"),
        _reasons((_blank_or_null(F.col("a.name")), "missing name"),
                 (invalid_date, "invalid release_date")).alias("reasons"))


def normalize_albums(items: DataFrame) -> DataFrame:
    """Albums each file submits: first record per id, release dates parsed, type lower-cased."""
    return check_albums(items).where(F.size("reasons") == 0).drop("reasons")


def check_tracks(items: DataFrame) -> DataFrame:
    first = first_tracks(items)
    duration = to_integral(F.col("t.duration_ms"), "bigint")
    popularity = to_integral(F.col("t.popularity"), "int")
    return first.select(
        "file_path", "track_id", trim_unicode(F.col("t.name")).alias("name"),
        duration.alias("duration_ms"),
        F.coalesce(F.col("t.explicit").try_cast("boolean"), F.lit(False)).alias("explicit"),
        F.coalesce(popularity, F.lit(0)).alias("popularity"),
        _id(F.col("t.album.id")).alias("album_id"),
        _reasons((_blank_or_null(F.col("t.name")), "missing name"),
                 (_blank_or_null(F.col("t.duration_ms")), "missing duration_ms"),
                 (~_blank_or_null(F.col("t.duration_ms")) & duration.isNull(), "duration_ms not an integer"),
                 (_present(F.col("t.popularity")) & popularity.isNull(), "popularity not an integer"))
        .alias("reasons"))


def normalize_tracks(items: DataFrame) -> DataFrame:
    """Tracks each file submits: first record per id, trimmed, explicit defaulting to
    false and popularity to 0, with the album id lifted."""
    return check_tracks(items).where(F.size("reasons") == 0).drop("reasons")


def check_playlist_docs(docs: DataFrame) -> DataFrame:
    return playlist_documents(docs).select(
        "file_path", "playlist_index", "playlist_id", trim_unicode(F.col("raw_name")).alias("name"),
        _id(F.col("raw_owner")).alias("owner"), "snapshot",
        _reasons((_blank_or_null(F.col("raw_name")), "missing name")).alias("reasons"))


def accepted_playlist_docs(docs: DataFrame) -> DataFrame:
    return check_playlist_docs(docs).where(F.size("reasons") == 0).drop("reasons")


def normalize_playlists(docs: DataFrame) -> DataFrame:
    """Playlists each file submits: accepted documents of one id folded by the last
    non-null value of each column."""
    return fold_playlist_docs(accepted_playlist_docs(docs))


def fold_playlist_docs(accepted: DataFrame) -> DataFrame:
    order = F.col("playlist_index")
    return accepted.groupBy("file_path", "playlist_id").agg(
        last_non_null(F.col("name"), order).alias("name"),
        last_non_null(F.col("owner"), order).alias("owner"),
        last_non_null(F.col("snapshot"), order).alias("snapshot"))


def membership_items(items: DataFrame) -> DataFrame:
    """Items that name both a playlist and a track."""
    return items.where((F.col("playlist_id") != F.lit("")) & (F.col("track.id") != F.lit("")))


def normalize_playlist_tracks(items: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Memberships per (file, playlist, track): the last item wins as a whole row.

    ``position`` is the item's index, so skipped items leave gaps; unparseable
    or missing ``added_at`` becomes ``run_ts``.
    """
    rows = membership_items(items).select(
        "file_path", "playlist_id", F.col("track.id").alias("track_id"),
        F.struct("playlist_index", "item_index").alias("order"),
        F.struct(parse_event_time(F.col("added_at_raw"), run_ts).alias("added_at"),
                 _id(F.col("added_by_id")).alias("added_by"),
                 F.col("item_index").alias("position")).alias("m"))
    return (rows.groupBy("file_path", "playlist_id", "track_id").agg(F.max_by("m", "order").alias("m"))
            .select("file_path", "playlist_id", "track_id", "m.added_at", "m.added_by", "m.position"))


def extract_track_artists(items: DataFrame) -> DataFrame:
    """The track-to-artist links of each file's first-seen track records, with the
    smallest array index at which each artist appears."""
    links = first_tracks(items).select("file_path", "track_id",
                                       F.posexplode(F.col("t.artists")).alias("pos", "a"))
    return (links.where(F.col("a").isNotNull() & (F.col("a.id") != F.lit("")))
            .groupBy("file_path", "track_id", F.col("a.id").alias("artist_id"))
            .agg(F.min("pos").alias("artist_position")))


_FEATURE_VALUES = ("danceability", "energy", "valence", "tempo", "key", "mode")


def check_feature_records(records: DataFrame) -> DataFrame:
    unread = [(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull(), f"{c} not a number")
              for c in _FEATURE_VALUES]
    return records.where(F.col("track_id").isNotNull()).withColumn(
        "reasons", _reasons(*unread, (F.round(F.col("tempo"), 3) > F.lit(999.999), "tempo too large")))


def accepted_feature_records(records: DataFrame) -> DataFrame:
    return check_feature_records(records).where(F.size("reasons") == 0).drop("reasons")


def fold_feature_records(records: DataFrame) -> DataFrame:
    """Accepted records folded per (file, track): last non-null value per column, unrounded."""
    return fold_accepted_features(accepted_feature_records(records))


def fold_accepted_features(accepted: DataFrame) -> DataFrame:
    order = F.col("entry_index")
    return accepted.groupBy("file_path", "track_id").agg(
        *[last_non_null(F.col(c), order).alias(c) for c in _FEATURE_VALUES])


def round_features(folded: DataFrame) -> DataFrame:
    """Ratios and tempo rounded to 3 decimals, half up. Values too large for that stay out of every range."""
    def rounded(c: str) -> Column:
        value = F.col(c)
        fits = F.when(value > LARGEST_FEATURE, LARGEST_FEATURE).when(value < -LARGEST_FEATURE, -LARGEST_FEATURE).otherwise(value)
        return F.round(fits.cast("decimal(20,10)"), 3)
    return folded.withColumns({c: rounded(c) for c in ("danceability", "energy", "valence", "tempo")})


def to_feature_row(folded: DataFrame) -> DataFrame:
    """Decimal-typed feature row: ratios to 3 decimals and tempo to 3, half up."""
    ratio = lambda c: F.col(c).try_cast("decimal(4,3)").alias(c)
    return round_features(folded).select(
        "file_path", "track_id", ratio("danceability"), ratio("energy"), ratio("valence"),
        F.col("tempo").try_cast("decimal(6,3)").alias("tempo"), F.col("key").alias("key_signature"), "mode")


def normalize_audio_features(records: DataFrame) -> DataFrame:
    """Feature rows per (file, track): decimal-typed, last non-null value per column."""
    return to_feature_row(fold_feature_records(records))


# -- constraint rules -------------------------------------------------------------

def _outside(col: Column, low, high) -> Column:
    return F.coalesce(~col.between(F.lit(low), F.lit(high)), F.lit(False))


def _longer(col: Column, limit: int) -> Column:
    return F.coalesce(code_points(trim_unicode(col)) > F.lit(limit), F.lit(False))


def artist_rules(df: DataFrame) -> Column:
    return _reasons((_outside(F.col("popularity"), 0, 100), "popularity_range"),
                    (F.coalesce(F.col("followers") < 0, F.lit(False)), "followers_range"),
                    (_longer(F.col("name"), MAX_NAME), "name_length"))


def album_rules(df: DataFrame) -> Column:
    return _reasons((_longer(F.col("name"), MAX_NAME), "name_length"),
                    (F.coalesce(~F.col("album_type").isin(*ALBUM_TYPES), F.lit(False)), "album_type_enum"))


def track_rules(df: DataFrame) -> Column:
    return _reasons((_longer(F.col("name"), MAX_NAME), "name_length"),
                    (_outside(F.col("duration_ms"), 1, MAX_DURATION_MS), "duration_range"),
                    (_outside(F.col("popularity"), 0, 100), "popularity_range"))


def playlist_rules(df: DataFrame) -> Column:
    return _reasons((_longer(F.col("name"), MAX_NAME), "name_length"),
                    (_longer(F.col("owner"), MAX_SHORT_TEXT), "owner_length"),
                    (_longer(F.col("snapshot"), MAX_SHORT_TEXT), "snapshot_length"))


def feature_rules(df: DataFrame) -> Column:
    tempo = F.col("tempo")
    return _reasons((_outside(F.col("danceability"), 0, 1), "danceability_range"),
                    (_outside(F.col("energy"), 0, 1), "energy_range"),
                    (_outside(F.col("valence"), 0, 1), "valence_range"),
                    (F.coalesce((tempo <= 0) | (tempo >= F.lit(999.9995)), F.lit(False)), "tempo_range"),
                    (_outside(F.col("key"), -1, 11), "key_range"),
                    (F.coalesce(~F.col("mode").isin(0, 1), F.lit(False)), "mode_enum"))


def rejects_of(checked: DataFrame, table: str, key: Column) -> DataFrame:
    """Rows of a checked frame with at least one reason, as reject rows."""
    return checked.where(F.size("reasons") > 0).select(
        "file_path", F.lit(table).alias("table_name"), key.alias("record_key"), "reasons")


def normalize_rejects(items: DataFrame, docs: DataFrame, records: DataFrame) -> DataFrame:
    """Records refused while normalizing: missing fields, unconvertible values, bad dates."""
    return (rejects_of(check_artists(items), "artists", F.col("artist_id"))
            .unionByName(rejects_of(check_albums(items), "albums", F.col("album_id")))
            .unionByName(rejects_of(check_tracks(items), "tracks", F.col("track_id")))
            .unionByName(rejects_of(check_playlist_docs(docs), "playlists", F.col("playlist_id")))
            .unionByName(rejects_of(check_feature_records(records), "audio_features", F.col("track_id"))))


def constraint_violations(items: DataFrame, docs: DataFrame, records: DataFrame) -> DataFrame:
    """Every (file, table, record, rule) broken by the normalized rows."""
    def broken(df: DataFrame, table: str, key: str, rules) -> DataFrame:
        return df.select("file_path", F.lit(table).alias("table_name"), F.col(key).alias("record_key"),
                         F.explode(rules(df)).alias("rule"))
    return (broken(normalize_artists(items), "artists", "artist_id", artist_rules)
            .unionByName(broken(normalize_albums(items), "albums", "album_id", album_rules))
            .unionByName(broken(normalize_tracks(items), "tracks", "track_id", track_rules))
            .unionByName(broken(normalize_playlists(docs), "playlists", "playlist_id", playlist_rules))
            .unionByName(broken(fold_feature_records(records), "audio_features", "track_id", feature_rules)))
