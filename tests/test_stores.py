"""Jobs that are given a store read it as it is, and compaction counts each batch once."""

from tracklake.operators import rollup
from tracklake.plans import maintenance, rollups
from tracklake.sources import snapshot, state_store
from tracklake.sources.tables import read_catalog, read_events


def test_scans_and_reports_leave_a_given_store_alone(spark, sf001, scratch):
    rollups.append_events(spark, sf001, f"{scratch}/events")
    counts = {rollups.scan_events_since(spark, sf001, store=f"{scratch}/events").count() for _ in range(2)}
    assert len(counts) == 1
    some = read_events(spark, sf001).limit(500)
    state_store.write_batch(spark, rollup.artist_daily_states(some), f"{scratch}/states", 0)
    before = state_store.read_states(spark, f"{scratch}/states").agg({"total_additions": "sum"}).first()
    rollups.artist_daily_report(spark, sf001, store=f"{scratch}/states").count()
    assert state_store.read_states(spark, f"{scratch}/states").agg({"total_additions": "sum"}).first() == before


def test_a_batch_committed_during_compaction_counts_once(spark, sf001, scratch, monkeypatch):
    states = rollup.artist_daily_states(read_events(spark, sf001).limit(500)).cache()
    total = states.agg({"total_additions": "sum"}).first()[0]
    state_store.write_batch(spark, states, scratch, 0)
    merge = rollup.merge_states

    def commit_then_merge(frame):
        state_store.write_batch(spark, states, scratch, 1)
        return merge(frame)

    monkeypatch.setattr(rollup, "merge_states", commit_then_merge)
    state_store.compact(spark, scratch)
    assert state_store.read_states(spark, scratch).agg({"total_additions": "sum"}).first()[0] == 2 * total


def test_deletes_start_from_the_stores_newest_version(spark, sf001, scratch):
    catalog = read_catalog(spark, sf001)
    kept = catalog.playlist_tracks.limit(10)
    snapshot.publish(spark, scratch, catalog.replace(playlist_tracks=kept).as_dict())
    assert maintenance.delete_playlists_cascade(spark, sf001, scratch).count() <= 10
