"""JSON-lines export of response documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_json(documents: DataFrame, path: str) -> None:
    """Write one JSON object per row, every field present even when null."""
    documents.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported documents back with their declared schema."""
    return spark.read.schema(schema).json(path)
