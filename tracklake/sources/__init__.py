"""Readers and writers: catalog tables, landed JSON, the event store, snapshots and JSON export."""
