"""Date and time helpers. All of them give the same result in any session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# ISO-8601 date and time, 'T' or space separated, optional seconds and fraction; then the zone, if any.
_DATE_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?\s*(\S*)$"
# A region in brackets only repeats an offset that stands before it.
_REGION = r"^(?:(.+)\[[^\]]*\]|\[([^\]]+)\])$"
_MOST_MILLIS = 9_000_000_000_000_000
_DATE_PREFIX = r"^\d{4}(-\d{2}(-\d{2})?)?$"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_key(date: Column) -> Column:
    """yyyyMM as an integer, for example 202402."""
    return F.year(date) * 100 + F.month(date)


def parse_event_time(raw: Column, fallback: dt.datetime) -> Column:
    """Parse an item timestamp to a UTC instant truncated to whole seconds.

    ISO-8601 date and time with an offset or named zone is converted to UTC, and
    without one is read as UTC. Text of only digits is epoch milliseconds.
    Null, empty or unparseable text gives ``fallback``.
    """
    text = F.trim(raw)
    part = lambda place: F.regexp_extract(text, _DATE_TIME, place)
    seconds, zone = F.when(part(3) == "", F.lit(":00")).otherwise(part(3)), F.regexp_replace(part(4), _REGION, "$1$2")
    iso = F.when(text.rlike(_DATE_TIME), F.concat(part(1), F.lit("T"), part(2), seconds,
                                                  F.when(zone == "", F.lit("Z")).otherwise(zone)).try_cast("timestamp"))
    number = F.when(text.rlike(r"^\d+$"), text.try_cast("bigint"))
    millis = F.when(number < F.lit(_MOST_MILLIS), F.timestamp_millis(number))
    parsed = F.coalesce(iso, millis)
    return F.coalesce(F.date_trunc("second", parsed), F.lit(fallback))


def parse_release_date(raw: Column) -> tuple[Column, Column]:
    """Parse a release date given to day, month or year precision.

    Returns ``(date, invalid)``. ``YYYY-MM`` is the first of the month and ``YYYY``
    the first of January. Null or empty text gives a null date; impossible dates,
    year 0000 and any other text are invalid.
    """
    text = raw
    padded = (F.when(F.length(text) == 4, F.concat(text, F.lit("-01-01")))
              .when(F.length(text) == 7, F.concat(text, F.lit("-01")))
              .otherwise(text))
    date = F.when(text.rlike(_DATE_PREFIX) & (F.substring(text, 1, 4) != F.lit("0000")),
                  padded.try_cast("date"))
    invalid = raw.isNotNull() & (text != F.lit("")) & date.isNull()
    return date, invalid


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves to even, on the scaled value."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
