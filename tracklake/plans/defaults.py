"""Default parameters of the jobs.

The event reports look back from a fixed reporting instant rather than the wall
clock, so that a report over a given log is reproducible; ingest stamps every
row it writes with one run timestamp for the same reason.
"""

import datetime as dt

UTC = dt.timezone.utc
REPORT_AS_OF = dt.datetime(2024, 3, 10, tzinfo=UTC)
SCAN_SINCE = dt.datetime(2024, 2, 9, tzinfo=UTC)
LAST_DATE = dt.date(2024, 3, 31)
INGEST_RUN_TS = dt.datetime(2024, 4, 8, tzinfo=UTC)
ENERGY_MIN = 0.5
TOP_N = 5
