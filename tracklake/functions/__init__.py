"""Column-expression helpers built only from built-in Spark SQL functions."""

from tracklake.functions.text import code_points, is_blank, trim_unicode
from tracklake.functions.numbers import to_fraction, to_integral
from tracklake.functions.time import (month_key, parse_event_time, parse_release_date,
                                      round_half_even, utc_date)

__all__ = ["code_points", "is_blank", "trim_unicode", "to_fraction", "to_integral", "month_key",
           "parse_event_time", "parse_release_date", "round_half_even", "utc_date"]
