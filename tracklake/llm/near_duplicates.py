"""Exact Jaccard join of word-shingle sets, size-aware, with the classes that its links form.

Equal sets are joined by fingerprint and one of each goes on. Most sets can then be
ruled out: a set with a partner shares a known number of its shingles with others,
so the shingles of all sets are counted by hash range, first over the part of each set
with the smallest hashes, then over whole sets of those still in question.

What is left is joined by size. A small set lists the pairs of shingles in its prefix,
which are rare keys; a large set reads the inverted lists of its single shingles. The
boundary is where the estimated work is least. Sets that meet under a key form
families, and within a family links are followed from set to set over inverted lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.components import connected_components
from tracklake.llm.side_table import Range, listed_rows, without_listed, write_sorted
from tracklake.llm.words import gram_codes, mix, room, split_words
from tracklake.llm.worker_memory import leaves_no_memory
from tracklake.session import materialize

SENT = 250_000  # shingles that a task packs at a time
ENTRIES = 400_000  # shingles in a hash range
FAMILY = 10_000
READ = 1_000_000  # entries of inverted lists that are read at once
_MANY = np.int64(-(2**63))


def _needed(sizes, percent: int):
    """The smallest overlap with which a set of this size can have a partner."""
    return -(-sizes * percent // 100)


def _extra(sizes):
    """Shared shingles beyond the first that the first filter looks for."""
    return sizes // 20 + 1


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of rows: the first row, all rows' distinct shingles in ascending order, and their bounds."""
    for words in split_words(texts):
        sizes = np.diff(words.bounds)
        codes = gram_codes(words.codes, size)
        starts = np.flatnonzero(room(words, size)[:len(codes)])
        codes, owners = [codes[starts]], [words.owners()[starts]]
        for short in range(1, size):
            rows = np.flatnonzero(sizes == short)
            if len(rows):
                codes.append(mix(gram_codes(words.codes, short)[words.bounds[rows]] ^ np.uint64(short)))
                owners.append(rows)
        codes, owners = np.concatenate(codes), np.concatenate(owners)
        order = np.lexsort((codes, owners))
        codes, owners = codes[order], owners[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
        codes, owners = codes[new], owners[new]
        yield words.first, codes, np.searchsorted(owners, np.arange(len(sizes) + 1))


def _describe(rows: DataFrame, size: int) -> DataFrame:
    """``id, n, first, second``: each set's size and its fingerprint of 128 bits."""
    def run(batches):
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.int64)
            for first, codes, bounds in shingle_sets(batch.column(1), size):
                last = first + len(bounds) - 1
                out[0, first:last] = np.diff(bounds)
                for place, values in ((1, mix(codes ^ np.uint64(0x51ED))), (2, mix(codes + np.uint64(0xA3C59)))):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                    out[place, first:last] = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out)], ["id", "n", "first", "second"])

    return rows.mapInArrow(leaves_no_memory(run), "id long, n long, first long, second long")


def _summed(ids: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct id with the sum of its hits."""
    order = np.argsort(ids, kind="stable")
    ids, hits = ids[order], hits[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)])
    return ids[starts], np.add.reduceat(hits, starts) if len(ids) else hits


def _shared(rows: DataFrame, size: int, percent: int, files: tuple[Range, ...], whole: bool, buckets: int) -> DataFrame:
    """``id`` of the sets that share enough shingles with others to have a partner.

    ``files`` lists the ids to leave out (first filter) or to look at (second, over
    ``whole`` sets). Tasks send each shingle once, packed by hash range; one that
    several of their own sets hold is credited to those at once. Each hash range then
    sends its counts on packed by id range, where they are summed.
    """
    def send(batches):
        codes_kept, ids_kept, waiting = [], [], 0

        def flush():
            codes, ids = np.concatenate(codes_kept), np.concatenate(ids_kept)
            order = np.argsort(codes, kind="stable")
            codes, ids = codes[order], ids[order]
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            times = np.diff(np.append(starts, len(codes)))
            credited, n = np.unique(ids[np.repeat(times > 1, times)], return_counts=True)
            codes, ids = codes[starts], np.where(times > 1, _MANY, ids[starts])
            bucket = ((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(used, codes[0] % np.uint64(buckets)).astype(np.int64)),
                pa.array([codes[edges[b]:edges[b + 1]].tobytes() for b in used] + [None], pa.binary()),
                pa.array([ids[edges[b]:edges[b + 1]].tobytes() for b in used] + [np.concatenate([credited, n]).tobytes()], pa.binary()),
            ], ["bucket", "codes", "ids"])

        for batch in batches:
            chosen = listed_rows(batch.column(0), files, whole)
            batch = batch.take(pa.array(chosen))
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for first, codes, bounds in shingle_sets(batch.column(1), size):
                sizes = np.diff(bounds)
                kept = sizes if whole else np.minimum(sizes, sizes - _needed(sizes, percent) + _extra(sizes))
                place = np.arange(len(codes)) - np.repeat(bounds[:-1], sizes) < np.repeat(kept, sizes)
                codes_kept.append(codes[place])
                ids_kept.append(np.repeat(names[first:first + len(sizes)], kept))
                waiting += int(kept.sum())
                if waiting >= SENT:
                    yield from flush()
                    codes_kept, ids_kept, waiting = [], [], 0
        if waiting:
            yield from flush()

    def count(table: pa.Table) -> pa.Table:
        packs = list(zip(table["codes"].to_pylist(), table["ids"].to_pylist()))
        sent = [(c, i) for c, i in packs if c is not None]
        codes = np.frombuffer(b"".join(c for c, _ in sent), np.uint64)
        ids = np.frombuffer(b"".join(i for _, i in sent), np.int64)
        order = np.argsort(codes, kind="stable")
        codes, ids = codes[order], ids[order]
        same = np.append(codes[1:] == codes[:-1], False)
        # Those marked as held by many were credited where they were found.
        found = ids[(same | np.append(False, same[:-1])) & (ids != _MANY)]
        credited = [np.frombuffer(i, np.int64).reshape(2, -1) for c, i in packs if c is None]
        ids, hits = _summed(np.concatenate([found, *(each[0] for each in credited)]),
                            np.concatenate([np.ones(len(found), np.int64), *(each[1] for each in credited)]))
        part = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ids, hits, edges = ids[order], hits[order], np.searchsorted(part[order], np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(edges))
        return pa.table({"part": pa.array(used, pa.int64()), "ids": pa.array([ids[edges[k]:edges[k + 1]].tobytes() for k in used], pa.binary()),
                         "hits": pa.array([hits[edges[k]:edges[k + 1]].tobytes() for k in used], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        ids, hits = _summed(*(np.frombuffer(b"".join(table[name].to_pylist()), np.int64) for name in ("ids", "hits")))
        return pa.table({"id": ids, "hits": hits})

    counted = rows.mapInArrow(leaves_no_memory(send), "bucket long, codes binary, ids binary").groupBy("bucket").applyInArrow(count, "part long, ids binary, hits binary")
    return counted.groupBy("part").applyInArrow(total, "id long, hits long")


def _boundary(sizes: dict[int, int], percent: int, entry_cost: float = 4.0) -> int:
    """The largest size that lists pairs of shingles, chosen for the least estimated work."""
    def work(limit: int) -> float:
        total = 0.0
        for n, count in sizes.items():
            prefix = n - _needed(n, percent) + 1
            total += count * ((prefix + 1) * prefix / 2 if n <= limit else 0)
            total += count * (prefix * entry_cost if n >= limit * percent / 100 else 0)
        return total

    return min((0, 8, 12, 16, 24, 32, 48, 64), key=work)


def _sets(rows: DataFrame, size: int, files: tuple[Range, ...]) -> DataFrame:
    def run(batches):
        for batch in batches:
            batch = batch.take(pa.array(listed_rows(batch.column(0), files, True)))
            for first, codes, bounds in shingle_sets(batch.column(1), size):
                each = [codes[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(each)), pa.array(np.diff(bounds)), pa.array(each, pa.binary())], ["id", "n", "codes"])

    return rows.mapInArrow(leaves_no_memory(run), "id long, n long, codes binary")


def _keys(sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """``key, id``: two sets that may be linked have a key in common."""
    def run(batches):
        for batch in batches:
            for name, n, data in zip(*(column.to_pylist() for column in batch.columns)):
                codes, prefix, keys = np.frombuffer(data, np.uint64), n - _needed(n, percent) + 1, []
                if n <= limit:
                    one, two = np.triu_indices(min(n, prefix + 1), 1)
                    keys.append(mix(codes[one] ^ mix(codes[two])))
                if 100 * n >= limit * percent:
                    keys.append(codes[:prefix])
                keys = np.concatenate(keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), name, np.int64))], ["key", "id"])

    return sets.mapInArrow(leaves_no_memory(run), "key long, id long")


def linked_within(ids: np.ndarray, codes: np.ndarray, edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id and the smallest id of its component, for the sets of one family.

    Set ``k`` is ``codes[edges[k]:edges[k + 1]]``. Follows links from set to set. A set's
    overlaps with all sets not reached yet come from one pass over its shingles' inverted
    lists, which are cut down as sets are reached.
    """
    sizes = np.diff(edges)
    order = np.argsort(codes)
    ordered = codes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    del ordered
    begins = np.append(np.flatnonzero(new), len(codes))
    lists = np.empty(len(codes), np.int32)  # the inverted list of each shingle
    lists[order] = np.cumsum(new, dtype=np.int32) - 1
    owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    del order, new
    waiting, listed, reached, components = np.ones(len(sizes), bool), len(sizes), [], []
    for start in np.argsort(ids, kind="stable").tolist():
        if not waiting[start]:
            continue
        waiting[start], queue = False, [start]
        while queue:
            at = queue.pop()
            reached.append(at)
            components.append(start)
            left = int(waiting.sum())
            if left * 2 < listed:
                kept = waiting[owners]
                begins = np.append(0, np.cumsum(kept))[begins]
                owners, listed = owners[kept], left
            own = lists[edges[at]:edges[at + 1]]
            low, times = begins[own], begins[own + 1] - begins[own]
            common, entries = np.zeros(len(sizes), np.int64), np.cumsum(times)
            # A few lists at a time: a long text's shingles, each in thousands of copies, have many entries together.
            cuts = [0, *(np.flatnonzero(np.diff(entries // READ)) + 1).tolist(), len(own)]
            for first, last in zip(cuts, cuts[1:]):
                some = times[first:last]
                place = np.arange(some.sum()) + np.repeat(low[first:last] - np.cumsum(some) + some, some)
                common += np.bincount(owners[place], minlength=len(sizes))
            found = np.flatnonzero(waiting & (100 * common >= percent * (sizes[at] + sizes - common)))
            waiting[found] = False
            queue += found.tolist()
    return ids[reached], ids[components]


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``id, component, whole``: what links inside each family lead to.

    A family of over ``FAMILY`` sets is compared in all pairs of its blocks, so its rows
    (``whole`` is false) are links that still have to be followed from block to block.
    """
    many = families.groupBy("component").agg(F.ceil(F.count("*") / FAMILY).cast("long").alias("blocks"))
    placed = (families.join(many, "component").join(sets, "id")
              .withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("blocks") == 1).alias("whole"), "id", "codes"))

    def run(table: pa.Table) -> pa.Table:
        data = table["codes"].combine_chunks().cast(pa.large_binary())
        edges = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1] // 8
        codes = np.frombuffer(data.buffers()[2], np.uint64, edges[-1] - edges[0], 8 * edges[0])
        found, components = linked_within(table["id"].to_numpy(), codes, edges - edges[0], percent)
        return pa.table({"id": found, "component": components, "whole": np.full(len(found), table["whole"][0].as_py())})

    return placed.groupBy("component", "low", "high").applyInArrow(run, "id long, component long, whole boolean")


def near_duplicate_classes(docs: DataFrame, size: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns ``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are split at ASCII white space, A-Z in lower case. Two documents link
    when their sets of ``size``-word shingles overlap in ``percent`` per cent of
    their union; the component is the smallest id that links reach. A text of
    fewer words is one shingle; null and wordless texts have none and link with
    nothing. Rows that repeat an id keep their own
    sets. Ids are whole numbers of 0 or more; a null id joins the class of an
    equal set, if there is one, and has a null component otherwise.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = materialize(_describe(rows, size), "shingle-sets")
    equal = described.where("n > 0 and id is not null").groupBy("n", "first", "second").agg(F.min("id").alias("set_id"))
    members = materialize(described.join(equal, ["n", "first", "second"], "left").select("id", "n", "set_id"), "equal-sets")
    copies = tuple(write_sorted(members.where("id is not null and (set_id is null or id != set_id)").select("id"), "id", "copies"))
    total = members.agg(F.sum("n")).first()[0] or 0
    rows = rows.where("id is not null")
    sizes = members.where("id = set_id").select("id", "n").dropDuplicates(["id"])

    hits = _shared(rows, size, percent, copies, False, ceil(total / 3 / ENTRIES) + 1)
    partner = F.ceil(F.col("n") * percent / 100)
    maybe = hits.join(sizes, "id").where(F.col("hits") >= F.floor(partner / 20) + 1).select("id")
    maybe = tuple(write_sorted(maybe, "id", "sets-in-question"))
    hits = _shared(rows, size, percent, maybe, True, ceil(total / ENTRIES) + 1)
    left = materialize(hits.join(sizes, "id").where(F.col("hits") >= partner).select("id", "n"), "sets-left")
    sets = materialize(_sets(rows, size, tuple(write_sorted(left.select("id"), "id", "sets-left"))), "sets")

    counts = {row.n: row["count"] for row in left.groupBy("n").count().collect()}
    keys = materialize(_keys(sets, percent, _boundary(counts, percent)), "set-keys")
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last").select("key", "hub")
    families = connected_components(keys.join(hubs, "key").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), "families")
    links = materialize(_links(sets, families, percent), "set-links")
    classes, split = links.where("whole").select("id", "component"), links.where("not whole")
    if not split.isEmpty():
        classes = classes.union(connected_components(split.select(F.col("id").alias("a"), F.col("component").alias("b")), "near-duplicates"))
    joined = members.join(classes.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
    return joined.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "set_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 75, text_column: str = "text") -> DataFrame:
    """``docs`` with all its columns and, of each class of near duplicates, the row that comes first.

    Rows are told apart by their place, so ids may be null or repeat: of repeated rows one stays, and
    different texts under one id are judged each for itself. Rows without words all stay.
    """
    number = "row number of keep_one_of_each"
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicate_classes(rows, size, percent, number, text_column)
    return without_listed(rows, classes.where("doc_id != component_id").select("doc_id"), number, "duplicates").select(*[F.col(f"`{name}`") for name in docs.columns])
