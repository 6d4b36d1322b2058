"""Set-based upserts that apply many ingest runs at once.

Runs are applied in ascending run key (the landed file path); the current
table is run key ``""``, before every run. Applying runs one after another is
equivalent to a per-key aggregation, because every rule only looks at one key:

* a column *always supplied* ends as the last run's value; one *supplied only
  when non-null* ends as the last non-null value, else the current one;
* some run changed the row exactly when, for some column, the current value
  and the values the runs supplied are not all equal: the sequence of states
  is constant only if every supplied value equals the starting one. So
  ``min != max`` over the supplied values, or ``min`` differing from the
  current value, decides ``updated_at`` with no ordering at all;
* a child row of run ``r`` refers to an existing parent when the parent's first
  run (``""`` when it already exists) is at most ``r``.

All of these are aggregations that combine map-side, so a key present in a third
of all files costs no more than any other. What comes out are only the rows that a
merge adds or changes; the rest of a table is never rewritten for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.normalize import last_non_null

RUN = "run"
BASE_RUN = ""


CHANGE = "change"
CHANGED_COLUMNS = "changed_columns"


def _changed(base: Column, lo: Column, hi: Column) -> Column:
    return lo.isNotNull() & ((lo != hi) | ~base.eqNullSafe(lo))


def _against_current(folded: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """The folded updates with the current row's other columns as ``_old``, null for a new key."""
    return folded.join(current.select(*keys, F.struct(*[c for c in current.columns if c not in keys]).alias("_old")), keys, "left")


def _changes(new: dict[str, Column]) -> list[Column]:
    """``change`` and ``changed_columns`` of a row whose values become ``new``; both null and empty without a net effect."""
    differing = F.filter(F.array(*[F.when(~value.eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c, value in sorted(new.items())]),
                         lambda name: name.isNotNull())
    inserted = F.col("_old").isNull()
    return [F.when(inserted, "new").when(F.size(differing) > 0, "changed").alias(CHANGE),
            F.when(inserted, F.array().cast("array<string>")).otherwise(differing).alias(CHANGED_COLUMNS)]


def upsert(current: DataFrame, updates: DataFrame, keys: list[str], always: list[str],
           when_present: list[str], run_ts: dt.datetime) -> DataFrame:
    """The rows that accepted ``updates`` (keys, ``run``, values) add to ``current`` or change in it.

    New keys are inserted with ``created_at = updated_at = run_ts``. Existing
    keys take ``always`` columns from the last run and ``when_present`` columns
    from the last run that supplied a non-null value; ``updated_at`` becomes
    ``run_ts`` only if some run changed a value. Besides the columns of ``current``
    there are ``change`` (new, changed, or null where the runs cancel out) and
    ``changed_columns``.
    """
    run = F.col(RUN)
    aggs = []
    for c in always + when_present:
        last = F.max_by(c, RUN) if c in always else last_non_null(F.col(c), run)
        aggs += [last.alias(f"_last_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    joined = _against_current(updates.groupBy(*keys).agg(*aggs), current, keys)
    inserted, changed = F.col("_old").isNull(), F.lit(False)
    new = {c: F.col(f"_last_{c}") for c in always} | {c: F.coalesce(f"_last_{c}", f"_old.{c}") for c in when_present}
    for c in new:
        changed = changed | _changed(F.col(f"_old.{c}"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}"))
    stamp = F.lit(run_ts)
    return joined.where(inserted | changed).select(
        *keys, *[value.alias(c) for c, value in new.items()], F.when(inserted, stamp).otherwise(F.col("_old.created_at")).alias("created_at"),
        stamp.alias("updated_at"), *_changes(new)).select(*current.columns, CHANGE, CHANGED_COLUMNS)


def replace_rows(current: DataFrame, updates: DataFrame, keys: list[str], values: list[str],
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """As ``upsert``, but the last run's row replaces every value, nulls included.

    With ``run_ts``, a ``created_at`` column is kept for existing keys and set
    for new ones.
    """
    joined = _against_current(updates.groupBy(*keys).agg(F.max_by(F.struct(*values), RUN).alias("_new")), current, keys)
    new = {c: F.col(f"_new.{c}") for c in values}
    created = [] if run_ts is None else [F.when(F.col("_old").isNull(), F.lit(run_ts)).otherwise(F.col("_old.created_at")).alias("created_at")]
    rows = joined.select(*keys, *[value.alias(c) for c, value in new.items()], *created, *_changes(new))
    return rows.where(F.col(CHANGE).isNotNull()).select(*current.columns, CHANGE, CHANGED_COLUMNS)


def with_rows(current: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the rows that a merge adds or changes in place of those with the same keys."""
    return current.join(rows.select(*keys), keys, "left_anti").select(*current.columns).unionByName(rows.select(*current.columns))


def first_runs(current_keys: DataFrame, accepted: DataFrame, key: str) -> DataFrame:
    """The first run at which each key exists: ``""`` for current keys, else the
    smallest run that inserted it. Columns: ``key``, ``first_run``."""
    present = current_keys.select(F.col(key), F.lit(BASE_RUN).alias("first_run"))
    added = accepted.select(F.col(key), F.col(RUN).alias("first_run"))
    return present.unionByName(added).groupBy(key).agg(F.min("first_run").alias("first_run"))


def exists_at_run(rows: DataFrame, firsts: DataFrame, ref: str, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the parent named by ``ref`` exists at the row's run."""
    parents = firsts.select(F.col(key).alias(ref), F.col("first_run").alias(f"_first_{flag}"))
    return (rows.join(parents, ref, "left")
            .withColumn(flag, F.coalesce(F.col(f"_first_{flag}") <= F.col(RUN), F.lit(False)))
            .drop(f"_first_{flag}"))
