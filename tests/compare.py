"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tracklake.operators.sql import reference_sql

TABLES = ("artists", "albums", "tracks", "track_artists", "audio_features", "playlists",
          "playlist_tracks", "playlist_docs", "feature_docs", "track_events")


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _sort_key(row):
    return tuple((v is None, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual, expected, tol=1e-9):
    actual = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert _close(a, e, tol), f"row {a} != {e}"


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_matches_reference(df, root: str, name: str, tol=1e-9):
    expected, columns = duck_rows(root, reference_sql(name))
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    assert_rows_match([tuple(r) for r in df.collect()], expected, tol)
