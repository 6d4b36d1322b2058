"""Integrity reports: key uniqueness, foreign keys, event ids unknown to the catalog.

Each report is a set-based pass: duplicates are found by aggregation and
orphans by anti-joins, so the work is spread over the key space and an empty
result means the rule holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources.tables import Catalog

# (table, key columns) for every primary and unique key of the catalog.
UNIQUE_KEYS = (
    ("artists", ("id",)),
    ("albums", ("id",)),
    ("tracks", ("id",)),
    ("playlists", ("id",)),
    ("audio_features", ("track_id",)),
    ("playlist_tracks", ("playlist_id", "track_id")),
    ("playlist_tracks", ("playlist_id", "track_id", "position")),
    ("track_artists", ("track_id", "artist_id")),
)

# (name, child table, child key columns, reference column, parent table).
FOREIGN_KEYS = (
    ("tracks.album_id", "tracks", ("id",), "album_id", "albums"),
    ("playlist_tracks.playlist_id", "playlist_tracks", ("playlist_id", "track_id"), "playlist_id", "playlists"),
    ("playlist_tracks.track_id", "playlist_tracks", ("playlist_id", "track_id"), "track_id", "tracks"),
    ("audio_features.track_id", "audio_features", ("track_id",), "track_id", "tracks"),
    ("track_artists.track_id", "track_artists", ("track_id", "artist_id"), "track_id", "tracks"),
    ("track_artists.artist_id", "track_artists", ("track_id", "artist_id"), "artist_id", "artists"),
)


def _joined_key(columns) -> F.Column:
    return F.concat_ws("/", *[F.col(c).cast("string") for c in columns])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(df: DataFrame, table: str, keys) -> DataFrame:
    """Key values held by more than one row of ``df``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_name"),
                    _joined_key(keys).alias("key_value"), "occurrences"))


def check_unique_keys(cat: Catalog) -> DataFrame:
    """Every primary or unique key value that occurs more than once."""
    tables = cat.as_dict()
    return _union([duplicate_keys(tables[t], t, keys) for t, keys in UNIQUE_KEYS])


def orphans(child: DataFrame, parent_ids: DataFrame, fk_name: str, child_key, ref: str) -> DataFrame:
    """Child rows whose non-null reference is absent from ``parent_ids`` (one column ``id``)."""
    refs = child.where(F.col(ref).isNotNull())
    missing = refs.join(parent_ids.withColumnRenamed("id", ref), ref, "left_anti")
    return missing.select(F.lit(fk_name).alias("fk_name"), _joined_key(child_key).alias("child_key"),
                          F.col(ref).alias("missing_value"))


def check_foreign_keys(cat: Catalog) -> DataFrame:
    """Rows of the catalog whose references point at missing parents; null passes."""
    tables = cat.as_dict()
    return _union([orphans(tables[child], tables[parent].select("id"), name, key, ref)
                   for name, child, key, ref, parent in FOREIGN_KEYS])


def event_catalog_orphans(events: DataFrame, cat: Catalog) -> DataFrame:
    """Event ids unknown to the catalog, with the number of events carrying each.

    The log is read once: each event yields its three (kind, id) pairs, which
    are counted with map-side combining before one anti-join against the
    catalog's ids of each kind.
    """
    pairs = events.select(F.explode(F.array(
        F.struct(F.lit("playlist").alias("id_kind"), F.col("playlist_id").alias("missing_id")),
        F.struct(F.lit("track").alias("id_kind"), F.col("track_id").alias("missing_id")),
        F.struct(F.lit("artist").alias("id_kind"), F.col("artist_id").alias("missing_id")))).alias("p"))
    counts = pairs.groupBy("p.id_kind", "p.missing_id").agg(F.count(F.lit(1)).alias("event_count"))
    known = _union([cat.playlists.select(F.lit("playlist").alias("id_kind"), F.col("id").alias("missing_id")),
                    cat.tracks.select(F.lit("track").alias("id_kind"), F.col("id").alias("missing_id")),
                    cat.artists.select(F.lit("artist").alias("id_kind"), F.col("id").alias("missing_id"))])
    return counts.join(known, ["id_kind", "missing_id"], "left_anti")
