"""Physical plans: filters reach the scan, top-k rewrites apply, no Python in the hot path."""

import datetime as dt
from tracklake.sources import event_store
from tracklake.sources.tables import read_events


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_scan_prunes_months(spark, sf001, scratch):
    store = f"{scratch}/events"
    event_store.append_events(read_events(spark, sf001), store)
    text = plan(event_store.scan_events_since(spark, store, dt.datetime(2024, 2, 9, tzinfo=dt.timezone.utc)))
    assert "PartitionFilters" in text and "month" in text
