"""Versioned catalog snapshots on plain Parquet.

A table is stored in parts, dealt by a hash of its first key column and sorted by
key. Each publish writes parts under a new version folder and then appends one row
per part to the version log ``<root>/_versions``. The log append is the completion
marker: a version whose parts are still being written has no log rows, so readers,
which take the newest logged version, never see it. Parts without a changed row are
recorded by their existing path rather than copied, so a small change to a large
table writes little. Looking up a few ids reads only their parts. Earlier versions
are never touched. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas
from tracklake.operators.merge import with_rows
from tracklake.session import run_concurrently
from tracklake.sources.tables import Catalog

LOG = "_versions"
# ``part`` is null for a path that holds a whole table, and so is ``path`` for a table without rows.
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("published_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("part", T.IntegerType()), T.StructField("parts", T.IntegerType()),
])
ROWS_PER_PART = 1_000_000
MOST_PARTS = 20_000


@dataclass(frozen=True)
class StoredTable:
    """Where a table's rows are: a path for each part that has any, or one path under None for a table not dealt into parts."""

    paths: dict[int | None, str]
    parts: int = 1


def new_version_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"v{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def parts_for(catalog: Catalog, rows_per_part: int = ROWS_PER_PART) -> dict[str, int]:
    """How many parts each table needs for about ``rows_per_part`` rows in each."""
    counts = run_concurrently({name: df.count for name, df in catalog.as_dict().items()})
    return {name: min(MOST_PARTS, 1 + n // rows_per_part) for name, n in counts.items()}


def _part(name: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(schemas.KEYS[name][0]), F.lit(parts)).cast("int")


def _write_parts(spark: SparkSession, name: str, rows: DataFrame, parts: int, folder: str) -> dict[int | None, str]:
    """Write rows by part, each sorted by key; returns the path of each part that has rows."""
    if parts == 1:
        rows.select(*schemas.CATALOG[name].fieldNames()).sortWithinPartitions(*schemas.KEYS[name]).write.mode("errorifexists").parquet(folder)
        return {0: folder}
    dealt = rows.select(*schemas.CATALOG[name].fieldNames(), _part(name, parts).alias("_part"))
    (dealt.repartition("_part").sortWithinPartitions("_part", *schemas.KEYS[name])
     .write.mode("errorifexists").partitionBy("_part").parquet(folder))
    written = spark.read.schema(schemas.CATALOG[name]).parquet(folder)
    if "_part" not in written.columns:
        return {}
    return {row._part: f"{folder}/_part={row._part}" for row in written.select("_part").distinct().collect()}


def write_tables(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame | StoredTable | str],
                 parts: dict[str, int] | None = None) -> dict[str, StoredTable]:
    """Write the tables that are DataFrames under a version folder; ``log_version`` then makes them visible."""
    stored = {name: StoredTable({None: table}) if isinstance(table, str) else table for name, table in tables.items()}

    def writer(name: str, number: int):
        return lambda: StoredTable(_write_parts(spark, name, tables[name], number, f"{root.rstrip('/')}/{version}/{name}"), number)

    return stored | run_concurrently({name: writer(name, (parts or {}).get(name, 1)) for name, table in stored.items() if isinstance(table, DataFrame)})


def write_rows(spark: SparkSession, root: str, version: str, base: dict[str, StoredTable], rows: dict[str, DataFrame]) -> dict[str, StoredTable]:
    """As ``write_tables``, for ``base`` with added and changed ``rows``: only parts that hold such a row are written.

    Tables without any keep all their paths.
    """
    def writer(name: str):
        def write() -> StoredTable:
            table, keys = base[name], list(schemas.KEYS[name])
            if table.parts == 1:
                touched = [] if rows[name].isEmpty() else list(table.paths)
            else:
                touched = [row.part for row in rows[name].select(_part(name, table.parts).alias("part")).distinct().collect()]
            if not touched and (table.parts > 1 or table.paths):
                return table
            before = _read(spark, name, StoredTable({part: path for part, path in table.paths.items() if part in touched}))
            written = _write_parts(spark, name, with_rows(before, rows[name], keys), table.parts, f"{root.rstrip('/')}/{version}/{name}")
            return StoredTable({part: path for part, path in table.paths.items() if part not in touched} | written, table.parts)
        return write

    return base | run_concurrently({name: writer(name) for name in rows})


def log_version(spark: SparkSession, root: str, version: str, tables: dict[str, StoredTable]) -> None:
    """Append a complete version to the log, which makes it the newest one."""
    missing = set(schemas.CATALOG_TABLES) - set(tables)
    if missing:
        raise ValueError(f"a version needs all catalog tables; missing {sorted(missing)}")
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(version, now, name, path, part, table.parts)
            for name, table in tables.items() for part, path in (table.paths or {None: None}).items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{LOG}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame | StoredTable | str],
            version: str | None = None, parts: dict[str, int] | None = None) -> str:
    """Publish a complete catalog version; values are DataFrames to write, stored tables or paths of whole ones."""
    version = version or new_version_id()
    log_version(spark, root, version, write_tables(spark, root, version, tables, parts))
    return version


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The version log: one row per version, table and part."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{LOG}")


def stored_tables(spark: SparkSession, root: str, version: str | None = None) -> dict[str, StoredTable]:
    """Where the tables of ``version``, or of the newest complete version, are."""
    log = versions(spark, root)
    if version is None:
        version = log.agg(F.max("version")).first()[0]
        if version is None:
            raise FileNotFoundError(f"no published catalog version under {root}")
    tables: dict[str, StoredTable] = {}
    for row in log.where(F.col("version") == version).select("table_name", "path", "part", "parts").collect():
        table = tables.setdefault(row.table_name, StoredTable({}, row.parts))
        if row.path is not None:
            table.paths[row.part] = row.path
    if set(tables) != set(schemas.CATALOG_TABLES):
        raise FileNotFoundError(f"catalog version {version} is incomplete")
    return tables


def _read(spark: SparkSession, name: str, table: StoredTable) -> DataFrame:
    if not table.paths:
        return spark.createDataFrame([], schemas.CATALOG[name])
    return spark.read.schema(schemas.CATALOG[name]).parquet(*table.paths.values())


def read_version(spark: SparkSession, root: str, version: str | None = None) -> Catalog:
    """The catalog of ``version``, or of the newest complete version."""
    return Catalog(**{name: _read(spark, name, table) for name, table in stored_tables(spark, root, version).items()})


def read_rows(spark: SparkSession, root: str, name: str, ids: list[str], version: str | None = None) -> DataFrame:
    """The rows of one table whose first key column is among ``ids``, read from the parts that can hold them."""
    table, key = stored_tables(spark, root, version)[name], schemas.KEYS[name][0]
    if table.parts > 1:
        wanted = spark.createDataFrame([(each,) for each in ids], f"{key} string").select(_part(name, table.parts).alias("part")).distinct()
        held = {row.part for row in wanted.collect()}
        table = StoredTable({part: path for part, path in table.paths.items() if part in held}, table.parts)
    return _read(spark, name, table).where(F.col(key).isin(ids))
