"""Landed files with oddly shaped values (made up for these tests) keep all that can be read."""

from pyspark.sql import functions as F

from tracklake.sources import landing


def _files(spark, *bodies):
    return spark.createDataFrame([(f"f{i}", body) for i, body in enumerate(bodies)], "file_path string, body string")


def test_misfit_values_are_null_and_the_rest_stays(spark):
    files = _files(
        spark,
        '{"id":"p","name":5,"owner":"bob","tracks":{"items":[{"track":{"id":"t","artists":["x",{"id":"a","followers":5}]}},'
        '"odd",{"track":{"id":123}}]}}',
        '{"playlists":[null,{"id":7,"tracks":{"items":4}},{"id":"q","name":"say \\"id\\": 5"}]}')
    docs, rejects = landing.parse_playlist_files(files)
    rows = sorted(landing.playlist_doc_rows(docs).collect())
    assert [tuple(r) for r in rows] == [
        ("f0", 0, "p", None, None, None, 3), ("f1", 1, None, None, None, None, 0), ("f1", 2, "q", 'say "id": 5', None, None, 0)]
    items = sorted(landing.explode_item_rows(landing.explode_items(docs)).collect())
    assert [(r.item_index, r.track_id) for r in items] == [(0, "t"), (1, None), (2, None)]
    assert rejects.count() == 0


def test_ids_and_names_are_text_and_a_repeated_key_keeps_its_last_value(spark):
    files = _files(spark, '{"id":{"x":1},"name":["n"],"tracks":{"items":[{"track":{"id":{"y":2}},"added_by":{"id":true}}]}}', '{"id":"a","name":"n","id":"b"}')
    docs, rejects = landing.parse_playlist_files(files)
    assert sorted((r.file_path, r.playlist_id, r.name) for r in landing.playlist_doc_rows(docs).collect()) == [("f0", None, None), ("f1", "b", "n")]
    assert [(r.track_id, r.added_by_id) for r in landing.explode_item_rows(landing.explode_items(docs)).collect()] == [(None, None)]
    assert rejects.count() == 0


def test_only_invalid_json_and_unusable_roots_are_rejected(spark):
    files = _files(spark, '{"id":"a"} xyz', "{'id':'a'}", '{"id":"a"', '[1]', '﻿ {"id":"ok"} ', '{"id":"a"}{}')
    docs, rejects = landing.parse_playlist_files(files)
    assert [r.file_path for r in docs.collect()] == ["f4"]
    assert {r.file_path: r.reason for r in rejects.collect()} == {
        "f0": "invalid JSON", "f1": "invalid JSON", "f2": "invalid JSON", "f3": "root is not an object", "f5": "invalid JSON"}


def test_feature_records_keep_their_index_and_text_ids(spark):
    files = _files(spark, '[null,{"id":12,"energy":0.5},{"id":"t","energy":"0.25","key":3.0,"mode":1.5}]', '{"audio_features":[{"id":"u"}]}', '{"x":1}')
    records, rejects = landing.parse_feature_files(files)
    rows = sorted(landing.feature_record_rows(records).select("file_path", "entry_index", "track_id", "energy", "key", "mode").collect(), key=lambda r: r[:2])
    assert [tuple(r) for r in rows] == [("f0", 1, None, 0.5, None, None), ("f0", 2, "t", 0.25, 3, None), ("f1", 0, "u", None, None, None)]
    assert [r.file_path for r in rejects.where(F.col("file_path").isNotNull()).collect()] == ["f2"]
