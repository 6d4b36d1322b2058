"""Approximate nearest neighbours by cosine over balanced posting lists.

Vectors are stored in the lists of their nearest centroids: the nearest one, and
for vectors near a boundary also others that are almost as near. Clusters are
split until all hold about as many vectors. Centroids are searched over an in-memory
graph that links each to its closest ones, to place a vector as well as to choose the
lists that a query reads: the nearest ones, up to a ratio of the nearest's distance. How
many it takes depends on the table's size and shape, so it is measured: a sample of
queries is compared with every vector, and the lists that hold their true neighbours
set the bounds for all queries.

Equal vectors are indexed once, with the few smallest ids that a result can hold,
so one very common vector neither fills a list nor a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.session import materialize

LEAST_LISTS = 8
_DEGREE = 24
_CLOSE = 1e-6  # distances below this are rounding


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class CentroidGraph:
    """Unit ``centroids`` and, for each, the places of its closest others in ``links``."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, per_list: float, seed: int = 7) -> "CentroidGraph":
        """Split the sample (unit rows) until no cluster has over ``per_list`` rows."""
        random, waiting, centroids = np.random.default_rng(seed), [sample], []
        while waiting:
            rows = waiting.pop()
            if len(rows) <= max(1.0, per_list):
                centre = rows.mean(axis=0)
                centroids.append(centre / max(np.linalg.norm(centre), 1e-12))
                continue
            parts = int(min(16, max(2, np.ceil(len(rows) / per_list))))
            centres = rows[random.choice(len(rows), parts, replace=False)]
            for _ in range(8):
                near = (rows @ centres.T).argmax(axis=1)
                centres = np.stack([rows[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(parts)])
                centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
            near = (rows @ centres.T).argmax(axis=1)
            if (near == near[0]).all():
                near = np.arange(len(rows)) % parts  # rows that no centre tells apart
            waiting += [rows[near == k] for k in range(parts) if (near == k).any()]
        centroids = np.stack(centroids).astype(np.float32)
        links = [np.argsort(-(centroids[at:at + 1024] @ centroids.T), axis=1)[:, 1:_DEGREE + 1] for at in range(0, len(centroids), 1024)]
        return cls(centroids, np.concatenate(links))

    def search(self, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """For unit rows, about the ``count`` nearest centroids and their distances (1 - cosine), nearest first."""
        total, width = len(self.centroids), min(len(self.centroids), max(count, 32))
        entries = np.linspace(0, total - 1, min(total, max(2 * width, 64))).astype(int)
        if len(entries) >= total:
            entries = np.arange(total)
        scores = rows @ self.centroids[entries].T
        order = np.argsort(-scores, axis=1)[:, :width]
        beam, scores, open_ = entries[order], np.take_along_axis(scores, order, 1), np.full(order.shape, len(entries) < total)
        while open_.any():
            # Follow the links of each row's best open centroids, then keep the best of old and new.
            next_ = np.argsort(np.where(open_, -scores, np.inf), axis=1)[:, :8]
            live = np.take_along_axis(open_, next_, 1)
            np.put_along_axis(open_, next_, False, 1)
            found = self.links[np.take_along_axis(beam, next_, 1)]
            found = np.where(live[:, :, None], found, beam[:, :1, None]).reshape(len(rows), -1)
            new = np.einsum("rd,rnd->rn", rows, self.centroids[found])
            beam, scores = np.concatenate([beam, found], 1), np.concatenate([scores, new], 1)
            open_ = np.concatenate([open_, np.ones(found.shape, bool)], 1)
            order = np.argsort(beam, axis=1, kind="stable")  # the first of equal ones is the one seen earlier
            beam, scores, open_ = (np.take_along_axis(part, order, 1) for part in (beam, scores, open_))
            scores[:, 1:][beam[:, 1:] == beam[:, :-1]] = -np.inf
            order = np.argsort(-scores, axis=1)[:, :width]
            beam, scores, open_ = (np.take_along_axis(part, order, 1) for part in (beam, scores, open_))
            open_ &= np.isfinite(scores)
        return beam[:, :count], 1 - scores[:, :count]

    def probed(self, rows: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list) for the lists that queries read: up to ``most``, with distances within ``1 + ratio`` of the nearest's.

        The few nearest ones are always read, so that small lists don't leave a query short of neighbours.
        """
        near, far = self.search(rows, max(most, LEAST_LISTS))
        row, place = np.nonzero((far <= np.maximum(far[:, :1], _CLOSE) * (1 + ratio) + _CLOSE) | (np.arange(far.shape[1]) < LEAST_LISTS))
        return row, near[row, place]

    def lists(self, rows: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list) for up to ``most`` lists whose distance is within ``1 + ratio`` of the nearest's."""
        parts = []
        for at in range(0, len(rows), 256):
            near, far = self.search(rows[at:at + 256], most)
            row, place = np.nonzero(far <= far[:, :1] * (1 + ratio) + 1e-6)
            parts.append((row + at, near[row, place]))
        return tuple(np.concatenate(side) for side in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, int))


def probe_bounds(distinct: DataFrame, queries: np.ndarray, graph: CentroidGraph, k: int, copies: int, boundary: float,
                 recall: float) -> tuple[float, float]:
    """How many lists, and up to which ratio of distances, queries must read to find ``recall`` of their true neighbours.

    The unit rows ``queries`` are compared with all vectors of ``distinct``.
    """
    def nearest(batches):
        best, rows = np.full((len(queries), k), -np.inf, np.float32), np.zeros((len(queries), k, queries.shape[1]), np.float32)
        for batch in batches:
            if batch.num_rows:
                new = _unit(_matrix(batch.column(0)))
                scores = queries @ new.T
                scores[scores > 1 - _CLOSE] = -np.inf  # the query itself
                place = np.argsort(-scores, axis=1)[:, :k]
                best, rows = np.concatenate([best, np.take_along_axis(scores, place, 1)], 1), np.concatenate([rows, new[place]], 1)
                place = np.argsort(-best, axis=1)[:, :k]
                best, rows = np.take_along_axis(best, place, 1), np.take_along_axis(rows, place[:, :, None], 1)
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[query, place]), pa.array(list(rows[query, place]), pa.list_(pa.float32()))],
                                         ["query", "score", "vector"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    found = (distinct.select("vector").mapInArrow(nearest, "query long, score float, vector array<float>")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "vector").toArrow())
    if not found.num_rows:
        return 1, 0.0
    query, far = found.column("query").to_numpy(), np.sort(1 - queries @ graph.centroids.T, axis=1)
    row, place = graph.lists(_matrix(found.column("vector")), copies, boundary)
    nearest_list = np.full(len(query), np.inf, np.float32)
    np.minimum.at(nearest_list, row, 1 - np.einsum("ij,ij->i", queries[query[row]], graph.centroids[place]))
    most = [np.searchsorted(far[q], own + _CLOSE, "right") for q, own in zip(query, nearest_list)]
    ratio = nearest_list / np.maximum(far[query, 0], _CLOSE) - 1
    # Half of the neighbours that may be missed are left to each bound.
    return tuple(float(np.quantile(needs, (1 + recall) / 2, method="higher")) for needs in (most, ratio))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, list_size: int | None = None, sample_size: int = 65_536,
                       copies: int = 4, boundary: float = 0.05,
                       recall: float = 0.96, trial_queries: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on the columns of ``vectors``. Scores are cosines in double
    precision; ties go to the smaller id. Null and zero vectors, those with
    null or non-finite parts and those of another length than most take no part.
    Centroids are fitted on at most ``sample_size`` vectors; every vector is
    indexed, in up to ``copies`` lists. Lists hold about ``list_size`` vectors, by
    default more in larger tables, so that a query is sent to fewer of them. A query
    reads as many of the nearest lists as ``trial_queries`` of the queries need to find
    ``recall`` of their neighbours: few where vectors lie in clusters, most where they don't.
    Rows that repeat an id count once.
    """
    clean = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"), is_query.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)).where(clean))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == length.n)

    # One row for each different vector, with the ids that can reach a result: one more than k, as a query skips itself.
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = materialize(rows.select("vector", "id").withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= k + 1)
                           .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "distinct-vectors")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector")).limit(sample_size).select("vector").toArrow() if total > sample_size else distinct.select("vector").toArrow()
    list_size = list_size or max(256, int(2 * total**0.5))
    graph = CentroidGraph.fit(_unit(_matrix(sample.column(0))), list_size * sample.num_rows / total)
    shared = vectors.sparkSession.sparkContext.broadcast(graph)  # bounded by the sample

    def assign(find: str, most: int, ratio: float, step: int):
        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, step):
                    part = batch.slice(at, step)
                    row, place = getattr(shared.value, find)(_unit(_matrix(part.column("vector"))), most, ratio)
                    yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), *part.take(pa.array(row)).columns], ["list", *part.schema.names])
        return run

    postings = distinct.mapInArrow(assign("lists", copies, boundary, 8192), "list long, vector array<float>, ids array<long>")
    asking = rows.where("asks").groupBy("vector").agg(F.min("id").alias("query"))
    trial, probes, ratio = asking.orderBy(F.xxhash64("vector")).limit(trial_queries).select("vector").toArrow(), 1, 0.0
    if trial.num_rows:
        probes, ratio = probe_bounds(distinct, _unit(_matrix(trial.column(0))), graph, k, copies, boundary, recall)
    # Few queries at a time, as each is repeated for every list it reads.
    asked = asking.mapInArrow(assign("probed", int(probes), ratio, max(1, min(256, 65_536 // int(probes)))), "list long, vector array<float>, query long")
    # Lists are read in blocks of bounded size; the sizes' table has a row for each list.
    blocks = F.ceil(F.col("n") / (8 * list_size)).cast("long")
    postings = materialize(postings, "posting-lists")
    sizes = postings.groupBy("list").agg(F.count("*").alias("n"))
    postings = postings.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("ids"), blocks)).drop("n")
    asked = asked.join(sizes, "list").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("n")

    def score(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and stored.num_rows:
            wanted, near = _matrix(queries.column("vector")).astype(np.float64), _matrix(stored.column("vector")).astype(np.float64)
            wanted_size, near_size = np.sqrt((wanted**2).sum(axis=1)), np.sqrt((near**2).sum(axis=1))
            ids, names = stored.column("ids").to_pylist(), queries.column("query").to_pylist()
            keep = min(k + 1, len(near))
            for at in range(0, len(wanted), 512):
                rough = (wanted[at:at + 512] / wanted_size[at:at + 512, None]) @ (near / near_size[:, None]).T
                least = np.partition(rough, -keep, axis=1)[:, -keep]
                row, place = np.nonzero(rough >= least[:, None] - 1e-9)
                exact = np.einsum("ij,ij->i", wanted[row + at], near[place]) / (wanted_size[row + at] * near_size[place])
                for r, p, value in zip((row + at).tolist(), place.tolist(), exact.tolist()):
                    out += [(names[r], i, value) for i in ids[p]]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = asked.groupBy("list", "block").cogroup(postings.groupBy("list", "block")).applyInArrow(score, "query long, id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = (found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
           .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near")))
    members = rows.where("asks").select("id", "vector").dropDuplicates(["id"]).join(asking, "vector").join(top, "query")
    others = members.select(F.col("id").alias("query_id"), F.slice(F.filter("near", lambda x: x.id != F.col("id")), 1, k).alias("near"))
    return others.select("query_id", F.posexplode("near").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score"))
