"""Read catalog tables and the event log from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from tracklake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    schema = schema or schemas.CATALOG.get(name) or {
        "track_events": schemas.TRACK_EVENTS,
        "playlist_docs": schemas.LANDED_FILES,
        "feature_docs": schemas.LANDED_FILES,
    }[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass(frozen=True)
class Catalog:
    """The seven catalog tables."""

    artists: DataFrame
    albums: DataFrame
    tracks: DataFrame
    track_artists: DataFrame
    audio_features: DataFrame
    playlists: DataFrame
    playlist_tracks: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **tables: DataFrame) -> "Catalog":
        merged = self.as_dict()
        merged.update(tables)
        return Catalog(**merged)


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(**{name: read_table(spark, root, name) for name in schemas.CATALOG_TABLES})


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_events")
