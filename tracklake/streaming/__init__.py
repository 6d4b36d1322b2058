"""Structured Streaming jobs: the event store, the daily rollup and the catalog ingest."""
