"""Landed JSON files: playlist documents, playlist items and audio-feature records.

Landed files arrive as rows ``(file_path, body)``, so parsing is spread over
files by the scan itself instead of one task per multi-line JSON file. Bodies
are parsed with explicit schemas that read every numeric or boolean leaf as
text; conversions and their failures are handled by the normalizers. A nested
value of an unexpected type reads as null and leaves the rest of its file as it
is. Only a body that is not valid JSON, or whose root cannot hold documents, is
set aside, as a file reject instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas
from tracklake.functions.numbers import to_fraction, to_integral

def _root_char(body: Column) -> Column:
    """First non-blank character of the body: '{' for an object root, '[' for an array."""
    return F.regexp_extract(body, r"^[\s\uFEFF]*(\S)", 1)


def _typed(value: Column, kind: T.DataType) -> Column:
    """The value with its variants as text; a variant that holds anything else is null."""
    if isinstance(kind, T.VariantType):
        return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda entry: _typed(entry, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[field.name], field.dataType).alias(field.name) for field in kind.fields]))
    return value


def _json(body: Column, schema: T.DataType) -> tuple[Column, Column]:
    """The body read with ``schema``, and whether it is one whole valid JSON value. Misfit values are null."""
    clean = F.regexp_replace(body, r"^[\s\uFEFF]+", "")
    # Text after the value fits into at most one of the two wrappings.
    parsed = F.try_parse_json(F.concat(F.lit('{"body":'), clean, F.lit("}")))
    whole = parsed.isNotNull() & F.try_parse_json(F.concat(F.lit("["), clean, F.lit("]"))).isNotNull()
    return _typed(F.try_variant_get(parsed, "$.body", schema.simpleString()), schema), whole


def _accept_repeated_keys(files: DataFrame) -> None:
    """Let JSON objects repeat a key, the last value counting, as JSON readers commonly do. A session setting."""
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _text_id(col: Column) -> Column:
    """An id as given, or null when absent, null or empty."""
    return F.when(col != F.lit(""), col)


def _file_reject(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("file_path", F.lit("file").alias("table_name"),
                     F.lit(None).cast("string").alias("record_key"), reason.alias("reason"))


def parse_playlist_bodies(files: DataFrame) -> DataFrame:
    """Parse each playlist file once: ``(file_path, usable, reason, j)``."""
    _accept_repeated_keys(files)
    value, whole = _json(F.col("body"), schemas.JSON_PLAYLIST_ROOT)
    parsed = files.select("file_path", _root_char(F.col("body")).alias("_root"),
                          value.alias("j"), whole.alias("_whole"))
    usable = (F.col("_root") == F.lit("{")) & F.col("_whole")
    reason = (F.when(usable, F.lit(None).cast("string"))
              .when(F.col("_root") == F.lit("{"), F.lit("invalid JSON"))
              .otherwise(F.lit("root is not an object")))
    return parsed.select("file_path", usable.alias("usable"), reason.alias("reason"), "j")


def split_playlist_bodies(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents of the usable files, and the unusable files as rejects.

    A root object holding a ``playlists`` array contributes each object element
    (null elements keep their index); any other root object is one document at
    index 0.
    """
    rejects = _file_reject(parsed.where(~F.col("usable")), F.col("reason"))
    single = F.struct(*[F.col(f"j.{f.name}").alias(f.name) for f in schemas.JSON_PLAYLIST.fields])
    documents = F.when(F.col("j.playlists").isNotNull(), F.col("j.playlists")).otherwise(F.array(single))
    docs = (parsed.where(F.col("usable"))
            .select("file_path", F.posexplode(documents).alias("playlist_index", "doc"))
            .where(F.col("doc").isNotNull()))
    return docs, rejects


def parse_playlist_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents of every playlist file, and the files that could not be used."""
    return split_playlist_bodies(parse_playlist_bodies(files))


def playlist_doc_rows(docs: DataFrame) -> DataFrame:
    """One flat row per document, as parsed: ids and names exactly as given."""
    return docs.select(
        "file_path", "playlist_index", F.col("doc.id").alias("playlist_id"), F.col("doc.name").alias("name"),
        F.col("doc.owner.id").alias("owner_id"), "doc.snapshot_id",
        F.coalesce(F.size("doc.tracks.items"), F.lit(0)).alias("item_count"))


def explode_items(docs: DataFrame) -> DataFrame:
    """One row per element of each document's ``tracks.items``, null elements included.

    Keeps the nested track for the normalizers; ``explode_item_rows`` is the
    flat public form.
    """
    return docs.select(
        "file_path", "playlist_index", F.col("doc.id").alias("playlist_id"),
        F.posexplode("doc.tracks.items").alias("item_index", "item"),
    ).select("file_path", "playlist_index", "item_index", "playlist_id",
             F.col("item.track").alias("track"), F.col("item.added_at").alias("added_at_raw"),
             F.col("item.added_by.id").alias("added_by_id"))


def explode_item_rows(items: DataFrame) -> DataFrame:
    return items.select("file_path", "playlist_index", "item_index", "playlist_id",
                        F.col("track.id").alias("track_id"), "added_at_raw", "added_by_id")


_FEATURE_FIELDS = ("id", "danceability", "energy", "valence", "tempo", "key", "mode")


def parse_feature_bodies(files: DataFrame) -> DataFrame:
    """Parse each feature file once: ``(file_path, usable, reason, entries)``."""
    _accept_repeated_keys(files)
    root = _root_char(F.col("body"))
    wrapped, whole = _json(F.col("body"), schemas.JSON_FEATURE_WRAPPED)
    bare, _ = _json(F.col("body"), schemas.JSON_FEATURE_ARRAY)
    parsed = files.select("file_path", root.alias("_root"), whole.alias("_whole"),
                          F.when(root == F.lit("{"), wrapped["audio_features"]).when(root == F.lit("["), bare).alias("read"))
    entries = F.when(F.col("_whole"), F.col("read"))
    usable = entries.isNotNull()
    reason = (F.when(usable, F.lit(None).cast("string"))
              .when(F.col("_root").isin("{", "["), F.lit("invalid JSON or root"))
              .otherwise(F.lit("root is not an object or array")))
    return parsed.select("file_path", usable.alias("usable"), reason.alias("reason"), entries.alias("entries"))


def split_feature_bodies(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feature records of the usable files, and the unusable files as rejects.

    Records keep their array index and the raw text of each field next to its
    converted value, so that a value present in the JSON but not convertible
    can be told apart from an absent one.
    """
    rejects = _file_reject(parsed.where(~F.col("usable")), F.col("reason"))
    records = (parsed.where(F.col("usable"))
               .select("file_path", F.posexplode("entries").alias("entry_index", "r"))
               .where(F.col("r").isNotNull()))
    raw = [F.col(f"r.{name}").alias(f"raw_{name}") for name in _FEATURE_FIELDS]
    return records.select(
        "file_path", "entry_index", _text_id(F.col("r.id")).alias("track_id"),
        *[to_fraction(F.col(f"r.{c}")).alias(c) for c in ("danceability", "energy", "valence", "tempo")],
        to_integral(F.col("r.key"), "int").alias("key"), to_integral(F.col("r.mode"), "int").alias("mode"),
        *raw), rejects


def parse_feature_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audio-feature records of every feature file, and the unusable files."""
    return split_feature_bodies(parse_feature_bodies(files))


def feature_record_rows(records: DataFrame) -> DataFrame:
    return records.select("file_path", "entry_index", "track_id", "danceability", "energy", "valence",
                          "tempo", "key", "mode")
