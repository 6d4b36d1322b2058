"""Remove long passages that an earlier document already has, over a sharded full-text index.

Every window of consecutive words is assigned to its anchor, the smallest hash among
its short word grams, so equal windows meet at one anchor wherever they stand. Anchors
found in one document only can't hold a repeat. The passages at the others are sent
to the anchor's shard, each different one once, and indexed there; a backward search of
the passages then gives, for every window, the first document that has it. At anchors
that very many documents share, only windows that repeat are sent, so the differing
text around a common passage doesn't pile up in one shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.passage_index import PassageIndex
from tracklake.llm.side_table import Range, side_table, write_sorted
from tracklake.llm.words import Words, gram_codes, mix, room, split_words
from tracklake.session import materialize

GRAM = 12
CROWDED = 256
SHARD_WORDS = 2_000_000
LONGEST = 400
_LAST = 2**63 - 1


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window that fits its row, and the window's anchor."""
    gram = min(GRAM, window)
    least, width, span = gram_codes(words.codes, gram), 1, window - gram + 1
    while width * 2 <= span:
        least = np.minimum(least[:len(least) - width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    starts = np.flatnonzero(room(words, window)[:len(least)])
    return starts, least[starts]


def _extent(codes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """For each code, the smallest and largest id that has it, and how many times it was given."""
    order = np.argsort(codes, kind="stable")
    codes, ids = codes[order], ids[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
    low, high = (np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)) if len(codes) else (ids, ids)
    return pa.RecordBatch.from_arrays([pa.array(codes[starts].view(np.int64)), pa.array(low), pa.array(high),
                                       pa.array(np.diff(np.append(starts, len(codes))))], ["code", "low", "high", "n"])


def _repeated(parts: DataFrame) -> DataFrame:
    """The codes that at least two different ids have."""
    return parts.groupBy("code").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).where("low < high").select("code", "n")


def _crowded_windows(words: Words, starts: np.ndarray, anchors: np.ndarray, files: tuple[Range, ...], window: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows have a repeated anchor, which of them a crowded one, and the codes of the latter's words."""
    table = side_table(files)
    place = table.find("code", anchors.view(np.int64))
    crowded = place >= 0
    crowded[crowded] = table.take("n", place[crowded]) > most
    return place >= 0, crowded, gram_codes(words.codes, window)[starts[crowded]]


def remove_repeated_passages(docs: DataFrame, window: int = 50, crowded: int = CROWDED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every row of ``docs``.

    Words are what ASCII white space separates, unchanged. A word goes if a
    window of ``window`` words around it is also in a document with a smaller
    id; windows are judged on the input. Kept words are joined by one space.
    Null texts have no words. ``crowded`` is the number of places from which an
    anchor counts as common; it changes the work, not the result. Rows that repeat an id don't count as earlier
    than each other, and a null id comes after all others.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.select("id", F.xxhash64("id", "text").alias("key"), "text")
    identify = lambda batch: batch.column(0).fill_null(_LAST).to_numpy(zero_copy_only=False)

    def anchors(batches):
        for batch in batches:
            ids, codes, owners = identify(batch), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for words in split_words(batch.column(2), fold_case=False):
                starts, found = _anchors(words, window)
                owner = np.searchsorted(words.bounds, starts, "right") - 1
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                codes.append(found[new])
                owners.append(ids[words.first + owner[new]])
            yield _extent(np.concatenate(codes), np.concatenate(owners))

    extent = "code long, low long, high long, n long"
    known = tuple(write_sorted(_repeated(rows.mapInArrow(anchors, extent)), "code", "anchors"))

    def windows(batches):
        for batch in batches:
            ids, codes, owners = identify(batch), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for words in split_words(batch.column(2), fold_case=False):
                starts, found = _anchors(words, window)
                _, many, grams = _crowded_windows(words, starts, found, known, window, crowded)
                codes.append(grams)
                owners.append(ids[words.first + np.searchsorted(words.bounds, starts[many], "right") - 1])
            yield _extent(np.concatenate(codes), np.concatenate(owners))

    common = tuple(write_sorted(_repeated(rows.mapInArrow(windows, extent)), "code", "common-windows"))

    def passages(batches):
        """Runs of windows with one repeated anchor; only a batch's first copy of a passage carries its words."""
        for batch in batches:
            ids, seen = identify(batch), set()
            for words in split_words(batch.column(2), fold_case=False):
                starts, found = _anchors(words, window)
                kept, many, grams = _crowded_windows(words, starts, found, known, window, crowded)
                kept[np.flatnonzero(many)] = side_table(common).find("code", grams.view(np.int64)) >= 0
                starts, found = starts[kept], found[kept]
                if not len(starts):
                    continue
                new = np.append(True, (found[1:] != found[:-1]) | (starts[1:] != starts[:-1] + 1))
                begins = np.flatnonzero(new)
                new[np.flatnonzero((np.arange(len(new)) - np.repeat(begins, np.diff(np.append(begins, len(new))))) % LONGEST == 0)] = True
                begins = np.flatnonzero(new)
                first, size = starts[begins], np.diff(np.append(begins, len(starts))) + window - 1
                owner = words.first + np.searchsorted(words.bounds, first, "right") - 1
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.codes + np.uint64(99)), dtype=np.uint64)])
                head, tail = gram_codes(words.codes, window)[first], gram_codes(words.codes, window)[first + size - window]
                digest = mix(mix(head ^ mix(tail)) + (sums[first + size] - sums[first]) + size.astype(np.uint64)).view(np.int64)
                data = []
                for name, at, length in zip(digest.tolist(), first.tolist(), size.tolist()):
                    data.append(None if name in seen else words.codes[at:at + length].tobytes())
                    seen.add(name)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found[begins].view(np.int64)), pa.array(digest), pa.array(ids[owner]), batch.column(1).take(pa.array(owner)),
                    pa.array(first - words.bounds[owner - words.first]), pa.array(size), pa.array(data, pa.binary()),
                ], ["anchor", "digest", "id", "key", "start", "size", "codes"])

    found = materialize(rows.mapInArrow(passages, "anchor long, digest long, id long, key long, start long, size long, codes binary"), "passages")
    distinct = found.groupBy("anchor", "digest").agg(F.min("id").alias("id"), F.first("codes", ignorenulls=True).alias("codes"))
    size = found.where("codes is not null").agg(F.sum("size")).first()[0] or 0
    shards = int(size // SHARD_WORDS + 1)

    def search(table: pa.Table) -> pa.Table:
        texts = [np.frombuffer(data, np.uint64) for data in table["codes"].to_pylist()]
        sizes = np.array([len(text) for text in texts])
        symbols = np.unique(np.concatenate(texts), return_inverse=True)[1] + 1
        ends = np.cumsum(sizes)
        text = np.insert(symbols, ends, 0)
        index = PassageIndex(text, np.repeat(table["id"].to_numpy(), sizes + 1), window)
        least = index.least_values(np.split(symbols, ends[:-1]))
        return pa.table({"digest": table["digest"], "least": pa.array([values.tobytes() for values in least], pa.binary())})

    earliest = distinct.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(search, "digest long, least binary")

    def removals(batches):
        """Runs of words that lie in windows of an earlier document."""
        for batch in batches:
            ids, starts, out = batch.column("id").to_pylist(), batch.column("start").to_pylist(), []
            for row, (name, start, data) in enumerate(zip(ids, starts, batch.column("least").to_pylist())):
                early = np.concatenate([[0], np.frombuffer(data, np.int64) < name, [0]]).astype(np.int8)
                change = np.diff(early)
                for begin, end in zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist()):
                    out.append((row, start + begin, start + end + window - 1))
            row, begin, end = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row, pa.int64())), batch.column("id").take(pa.array(row, pa.int64())),
                                              pa.array(begin, pa.int64()), pa.array(end, pa.int64())], ["key", "id", "begin", "end"])

    removed = found.select("digest", "id", "key", "start").join(earliest, "digest").mapInArrow(removals, "key long, id long, begin long, end long")
    cuts = tuple(write_sorted(removed, "key", "repeated-passages"))

    def cut(batches):
        for batch in batches:
            ids, table, out = identify(batch), side_table(cuts), []
            row, place = table.matches("key", batch.column(1).to_numpy())
            own = table.take("id", place) == ids[row]
            row, place = row[own], place[own]
            begin, end = table.take("begin", place), table.take("end", place)
            for words in split_words(batch.column(2), fold_case=False):
                low, high = np.searchsorted(row, [words.first, words.last])
                base = words.bounds[row[low:high] - words.first]
                change = np.zeros(len(words.codes) + 1, np.int64)
                np.add.at(change, base + begin[low:high], 1)
                np.add.at(change, base + end[low:high], -1)
                kept = np.cumsum(change[:-1]) == 0
                before = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
                starts, ends = words.starts[kept], words.ends[kept]
                # Each kept word takes along the separator after it, made a space, but a row's last one doesn't.
                data, follows = words.data.copy(), np.ones(len(starts), bool)
                follows[before[1:][before[1:] > before[:-1]] - 1] = False
                data[ends[follows]] = 0x20
                edge = np.zeros(len(data) + 2, np.int8)
                edge[starts] += 1
                np.add.at(edge, ends + follows, -1)
                text = data[np.cumsum(edge[:len(data)], dtype=np.int8) > 0].tobytes()
                lengths = np.concatenate([[0], np.cumsum(ends - starts + follows)])[before].tolist()
                sizes = np.diff(words.bounds)
                for r, (total, rest) in enumerate(zip(sizes.tolist(), np.diff(before).tolist())):
                    kept_text = text[lengths[r]:lengths[r + 1]]
                    out.append((total, total - rest, hashlib.sha256(kept_text).hexdigest(), kept_text.decode()))
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return rows.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
