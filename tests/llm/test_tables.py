"""URL rules and neighbours against plain computations."""

import numpy as np
from pyspark.sql import functions as F

from tracklake.llm.neighbours import CentroidGraph, _unit, nearest_neighbours, probe_bounds
from tracklake.llm.url_rules import judge_urls


def test_url_rules(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/es/", "block"), ("a.org", "block")], "rule string, verdict string")
    urls = ["https://X.Example.ORG/es/1?q", "http://org/", "http://org", "http://notorg/", "ftp://b.a.org#x", "no url", None, "http://example.org/ES/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {row.page_id: tuple(row)[1:] for row in judge_urls(pages, rules).collect()}
    assert got == {0: ("x.example.org", "/es/1", "example.org/es/", "block"), 1: ("org", "/", "org/", "allow"), 2: ("org", "", None, "allow"),
                   3: ("notorg", "/", None, "allow"), 4: ("b.a.org", "", "a.org", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("example.org", "/ES/", "org/", "allow")}


def test_neighbours_recall_and_ties(spark):
    rows = np.random.default_rng(2).normal(size=(1500, 16)).round(3)
    rows[100:200] = rows[100]  # a hundred equal vectors
    vectors = [(i, row.tolist()) for i, row in enumerate(rows)] + [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = {}
    for row in nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_size=50).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(got) == set(range(0, 1500, 50)) and all(len(near) == 5 for near in got.values())
    rows = rows.astype(np.float32).astype(float)
    unit, hits = rows / np.linalg.norm(rows, axis=1, keepdims=True), 0
    for query, near in got.items():
        cosines = unit @ unit[query]
        cosines[query] = -2
        hits += sum(score >= np.sort(cosines)[-5] - 1e-12 for _, score in near)
        assert all(abs(cosines[i] - score) < 1e-12 for i, score in near)
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[100]] == [101, 102, 103, 104, 105] and [i for i, _ in got[150]] == [100, 101, 102, 103, 104]


def test_neighbours_recall_with_many_lists(spark):
    rows = np.random.default_rng(4).normal(size=(6000, 48)).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_size=4).collect()
    unit, hits = rows / np.linalg.norm(rows, axis=1, keepdims=True), 0
    for row in found:
        hits += row.score >= np.sort(unit @ unit[row.query_id])[-6] - 1e-12
    assert len(found) == 5 * 120 and hits >= 0.9 * len(found)


def test_clustered_vectors_are_found_in_few_lists(spark):
    random = np.random.default_rng(6)
    rows = (random.normal(size=(60, 32))[random.integers(0, 60, 8000)] + 0.25 * random.normal(size=(8000, 32))).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_size=50).collect()
    unit, hits = rows / np.linalg.norm(rows, axis=1, keepdims=True), 0
    for row in found:
        hits += row.score >= np.sort(unit @ unit[row.query_id])[-6] - 1e-12
    assert len(found) == 5 * 160 and hits >= 0.9 * len(found)
    graph = CentroidGraph.fit(_unit(rows), 50)
    most, ratio = probe_bounds(table.selectExpr("embedding vector"), _unit(rows[::50]), graph, 5, 4, 0.05, 0.96)
    read = len(graph.probed(_unit(rows[::50]), int(most), ratio)[0])
    assert read < 0.2 * 160 * len(graph.centroids)
