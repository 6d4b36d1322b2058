"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a name: ASCII white space, every Unicode
# separator (no-break and ideographic spaces included) and the byte-order mark.
_EDGE_SPACE = r"^[\s\p{Z}\uFEFF]+|[\s\p{Z}\uFEFF]+$"


def trim_unicode(col: Column) -> Column:
    """Trim Unicode white space from both ends; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when the text is null or empty after trimming."""
    return F.coalesce(trim_unicode(col) == F.lit(""), F.lit(True))


def code_points(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)
