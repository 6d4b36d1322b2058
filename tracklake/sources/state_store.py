"""Storage of daily rollup states that merge.

Partial states land per batch under ``<store>/batches/batch_id=N/month=M``; a batch
counts only once the commit log ``<store>/_commits`` names it, with its months, which
is appended after its files are in place. Rewriting a batch id replaces that batch's
files, so a replayed micro-batch is not counted twice.

Compaction merges the batches of a month into one row per key. Months are chosen by how
many new batches they have, so a late event rewrites its own month and no other. The
manifest ``<store>/_compactions`` lists, for each version, where every compacted month
is and which batches it holds; the batches stay.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas
from tracklake.operators import playlist_rollup, rollup
from tracklake.sources.snapshot import new_version_id

MONTH = T.StructField("month", T.IntegerType())
COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()), MONTH])
COMPACTIONS = T.StructType([T.StructField("version", T.StringType()), MONTH, T.StructField("path", T.StringType()),
                            T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class States:
    """A kind of state rows: their schema, with a ``date``, the columns that name a row, and how several rows of one name merge."""

    schema: T.StructType
    keys: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame]


ARTIST_DAILY = States(schemas.ARTIST_DAILY_STATES, ("date", "artist_id"), lambda states: rollup.merge_states(states))
PLAYLIST_ENERGY = States(schemas.PLAYLIST_ENERGY_STATES, ("date", "playlist_id"), playlist_rollup.merge_playlist_energy)
ARTIST_TRACKS = States(schemas.ARTIST_TRACK_STATES, ("date", "artist_id"), playlist_rollup.merge_artist_tracks)


@dataclass
class _Month:
    """Where a month's compacted states are, and the batches that they hold."""

    path: str | None = None
    folded: set[int] = field(default_factory=set)


def _write(spark: SparkSession, states: DataFrame, kind: States, folder: str) -> list[int]:
    """Write states by month, in ranges of their keys so that several tasks share a large month; returns the months."""
    rows = rollup.with_month(states.select(*kind.schema.fieldNames())).repartitionByRange("month", *kind.keys)
    rows.write.mode("overwrite").partitionBy("month").parquet(folder)
    written = spark.read.schema(kind.schema).parquet(folder)
    return [row.month for row in written.select("month").distinct().collect()] if "month" in written.columns else []


def write_batch(spark: SparkSession, states: DataFrame, store: str, batch_id: int, kind: States = ARTIST_DAILY) -> None:
    """Write one batch's states (replacing an earlier attempt) and commit it."""
    months = _write(spark, states, kind, f"{store.rstrip('/')}/batches/batch_id={batch_id}")
    attempt = new_version_id()
    rows = [(int(batch_id), attempt, month) for month in months or [None]]
    spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/_commits")


def _committed(spark: SparkSession, store: str) -> dict[int, list[int]]:
    """The months of each committed batch, as its last attempt wrote them."""
    try:
        rows = spark.read.schema(COMMITS).parquet(f"{store.rstrip('/')}/_commits").collect()
    except AnalysisException:
        return {}
    last = {}
    for row in rows:
        last[row.batch_id] = max(last.get(row.batch_id, ""), row.attempt)
    months: dict[int, list[int]] = {batch: [] for batch in last}
    for row in rows:
        if row.attempt == last[row.batch_id] and row.month is not None:
            months[row.batch_id].append(row.month)
    return months


def committed_batches(spark: SparkSession, store: str) -> list[int]:
    return sorted(_committed(spark, store))


def next_batch(spark: SparkSession, store: str) -> int:
    """An id for a batch after all committed ones."""
    return max(committed_batches(spark, store), default=-1) + 1


def _compacted(spark: SparkSession, store: str) -> dict[int, _Month]:
    """The newest manifest."""
    try:
        log = spark.read.schema(COMPACTIONS).parquet(f"{store.rstrip('/')}/_compactions")
    except AnalysisException:
        return {}
    months: dict[int, _Month] = defaultdict(_Month)
    latest = log.agg(F.max("version")).first()[0]
    for row in log.where(F.col("version") == latest).collect():
        months[row.month].path = row.path
        months[row.month].folded.add(row.batch_id)
    return dict(months)


def _pending(committed: dict[int, list[int]], compacted: dict[int, _Month]) -> dict[int, list[int]]:
    """For each month, the batches that its compacted states don't hold."""
    months: dict[int, list[int]] = defaultdict(list)
    for batch, held in committed.items():
        for month in held:
            if month not in compacted or batch not in compacted[month].folded:
                months[month].append(batch)
    return dict(months)


def _read(spark: SparkSession, store: str, kind: States, compacted: dict[int, _Month], pending: dict[int, list[int]]) -> DataFrame:
    """The compacted months and the pending parts of batches, with the ``month`` partition column."""
    store, stored, found = store.rstrip("/"), T.StructType([*kind.schema.fields, MONTH]), []
    for name, base, paths in (("version", "compacted", [month.path for month in compacted.values()]),
                              ("batch_id", "batches", [f"{store}/batches/batch_id={batch}/month={month}" for month, batches in pending.items() for batch in batches])):
        if paths:
            schema = T.StructType([*stored.fields, T.StructField(name, T.StringType())])
            found.append(spark.read.schema(schema).option("basePath", f"{store}/{base}").parquet(*paths).select(*stored.fieldNames()))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], stored)


def read_states(spark: SparkSession, store: str, kind: States = ARTIST_DAILY) -> DataFrame:
    """Every committed state: compacted months, plus what batches added to a month after that."""
    compacted = _compacted(spark, store)
    return _read(spark, store, kind, compacted, _pending(_committed(spark, store), compacted))


def compact(spark: SparkSession, store: str, kind: States = ARTIST_DAILY, least_batches: int = 1) -> list[int]:
    """Merge the states of every month with at least ``least_batches`` new batches into one row per key; returns these months.

    The batches are listed once: one committed meanwhile is in neither the
    version nor its manifest, and counts as a later batch.
    """
    store, compacted = store.rstrip("/"), _compacted(spark, store)
    due = {month: batches for month, batches in _pending(_committed(spark, store), compacted).items() if len(batches) >= least_batches}
    if not due:
        return []
    version = new_version_id()
    states = _read(spark, store, kind, {month: compacted[month] for month in due if month in compacted}, due)
    _write(spark, kind.merge(states), kind, f"{store}/compacted/version={version}")
    for month, batches in due.items():
        folded = compacted[month].folded if month in compacted else set()
        compacted[month] = _Month(f"{store}/compacted/version={version}/month={month}", folded | set(batches))
    rows = [(version, month, each.path, int(batch)) for month, each in compacted.items() for batch in each.folded]
    spark.createDataFrame(rows, COMPACTIONS).coalesce(1).write.mode("append").parquet(f"{store}/_compactions")
    return sorted(due)
