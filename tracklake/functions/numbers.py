"""Conversions of JSON leaves that were read as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN = r"^\s*[+-]?\d+(?:\.0*)?\s*$"
_POWER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)[eE][+-]?\d+\s*$"


def to_integral(col: Column, dtype: str = "bigint") -> Column:
    """Text spelling an integral number ("85", "85.0", "1e3") as an integer, else null."""
    power = col.try_cast("double")
    return (F.when(col.rlike(_PLAIN), F.split_part(col, F.lit("."), F.lit(1)).try_cast(dtype))
            .when(col.rlike(_POWER) & (power == F.rint(power)), power.try_cast(dtype)))


def to_fraction(col: Column) -> Column:
    """Text spelling a finite number as a double, else null."""
    value = F.trim(col).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
