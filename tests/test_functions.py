"""Scalar helpers against hand-worked values, including odd inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tracklake.functions import (parse_event_time, parse_release_date, round_half_even, to_integral,
                                 trim_unicode)

RUN_TS = dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_unicode_space(spark):
    got = _one(spark, ["  a b ", "\t\nx ", "\u3000y\ufeff", " \t ", None], trim_unicode)
    assert got == ["a b", "x", "y", "", None]


def test_integral_text(spark):
    got = _one(spark, ["85", "85.0", "233713.0", "1e3", "85.5", "85.00000000001", "abc", "", None],
               lambda c: to_integral(c, "int"))
    assert got == [85, 85, 233713, 1000, None, None, None, None, None]


def test_event_time_parsing(spark):
    values = ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00.987Z", "2024-01-01T10:00:00+02:00",
              "2024-01-01 10:00:00", "2024-01-01T10:00:00", "1706666557251", "not-a-date", "", None,
              "2024-13-45T99:00:00Z", "T10:00:00"]
    got = _one(spark, values, lambda c: parse_event_time(c, RUN_TS))
    got = [g.replace(tzinfo=None) if g.tzinfo is None else g.astimezone(dt.timezone.utc).replace(tzinfo=None)
           for g in got]
    run = RUN_TS.replace(tzinfo=None)
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 8),
                   dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 31, 2, 2, 37),
                   run, run, run, run, run]


def test_event_times_with_named_zones_and_long_digits(spark):
    values = ["2024-01-01T10:00:00 UTC", "2024-01-01T10:00:00 Europe/Paris", "2024-01-01T10:00:00[Europe/Paris]",
              "2024-01-01T10:00:00+01:00[Europe/Paris]", "2024-01-01 10:00 +02:00", "0001706666557251", "9" * 30]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_event_time(F.col("v"), RUN_TS))).collect()]
    ten = int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    assert got == [ten, ten - 3600, ten - 3600, ten - 3600, ten - 7200, 1706666557, int(RUN_TS.timestamp())]


def test_release_dates_are_not_trimmed(spark):
    df = spark.createDataFrame([(" 2012 ",), ("   ",)], "v string")
    assert [tuple(r) for r in df.select(*parse_release_date(F.col("v"))).collect()] == [(None, True), (None, True)]


def test_release_dates(spark):
    values = ["2012-10-05", "2012-10", "2012", "", None, "0000", "2012-02-30", "unknown", "2012-1-5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    date, invalid = parse_release_date(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(date, invalid).collect()]
    assert got == [(dt.date(2012, 10, 5), False), (dt.date(2012, 10, 1), False), (dt.date(2012, 1, 1), False),
                   (None, False), (None, False), (None, True), (None, True), (None, True), (None, True)]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (52.5,), (1.005,)], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"))).collect()]
    assert got == [0.12, 0.14, 52.5, 1.0]
    assert Decimal("0.12") == Decimal(str(got[0]))
