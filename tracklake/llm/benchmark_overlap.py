"""Find benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words, and each window into
short shingles. A document that contains a window contains all of its shingles, so
it's enough to join on one: the rarest in the corpus. Where it occurs, the window's
place in the document follows from the shingle's offset; it must lie within the
document, and its words are then compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.side_table import SideTable, matches, side_table, write_sorted
from tracklake.llm.words import PUNCTUATION, Words, gram_codes, room, split_words

SHINGLE = 3
_BITS = 24


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item, words array<long>, shingles array<long>`` for every window; shorter items are one window."""
    def cut(batches):
        for batch in batches:
            names, rows, words_out, shingles_out = batch.column(0), [], [], []
            for words in split_words(batch.column(1), PUNCTUATION):
                for row in range(words.last - words.first):
                    codes = words.codes[words.bounds[row]:words.bounds[row + 1]]
                    width = min(size, len(codes))
                    for start in range(len(codes) - width + 1 if width else 0):
                        window = codes[start:start + width]
                        rows.append(words.first + row)
                        words_out.append(window.view(np.int64))
                        shingles_out.append(gram_codes(window, min(SHINGLE, width)).view(np.int64))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(rows, pa.int64())), pa.array(words_out, pa.list_(pa.int64())),
                                              pa.array(shingles_out, pa.list_(pa.int64()))], ["item", "words", "shingles"])

    return items.mapInArrow(cut, "item string, words array<long>, shingles array<long>")


def _shingle_places(words: Words, table: SideTable, widths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word where a shingle begins, place in the table) for every listed shingle in a block."""
    listed, marks = table.column("shingle"), _marks(table)
    places, entries = [], []
    for width in widths:
        codes = gram_codes(words.codes, width)
        # A bitmap over the hashes' first bits spares most of the searches.
        maybe = np.flatnonzero(marks[codes >> np.uint64(64 - _BITS)] & room(words, width)[:len(codes)])
        probe, entry = matches(listed, codes[maybe].view(np.int64))
        places.append(maybe[probe])
        entries.append(entry)
    return np.concatenate(places), np.concatenate(entries)


def _marks(table: SideTable) -> np.ndarray:
    if not hasattr(table, "marks"):
        table.marks = np.zeros(1 << _BITS, bool)
        table.marks[table.column("shingle").view(np.uint64) >> np.uint64(64 - _BITS)] = True
    return table.marks


def _judge(docs: DataFrame, items: DataFrame, window: int, text_column: str, item_column: str,
           item_text_column: str) -> Callable[[pa.Array], pa.RecordBatch]:
    """What tasks apply to a column of texts: ``n_words, n_hit, n_items, items_sha256, contaminated`` for each."""
    rows = docs.select(F.col(text_column).alias("text"))
    windows = _item_windows(items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")), window)
    shingles = windows.select("words", F.posexplode("shingles").alias("offset", "shingle"))
    width = F.least(F.lit(SHINGLE), F.size("words"))
    widths = sorted(row[0] for row in shingles.select(width).distinct().collect()) or [SHINGLE]
    known = tuple(write_sorted(shingles.select("shingle").distinct(), "shingle", "benchmark-shingles"))

    def count(batches):
        for batch in batches:
            table, found = side_table(known), []
            if len(table):
                for words in split_words(batch.column(0), PUNCTUATION):
                    found.append(table.column("shingle")[_shingle_places(words, table, widths)[1]])
            codes, times = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(times)], ["shingle", "n"])

    counts = rows.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = Window.partitionBy("words").orderBy(F.col("n").asc_nulls_first(), "shingle", "offset")
    prefixes = (shingles.distinct().join(counts, "shingle", "left").withColumn("place", F.row_number().over(rarest))
                .where("place = 1 and n is not null").select("words", "shingle", "offset"))  # an absent shingle rules its window out
    entries = prefixes.join(windows.select("words", "item").distinct(), "words").select("shingle", F.col("offset").cast("long"), "words", "item")
    joined = tuple(write_sorted(entries, "shingle", "benchmark-windows"))

    def judge(texts: pa.Array) -> pa.RecordBatch:
        table, total = side_table(joined), len(texts)
        n_words, n_hit = np.zeros(total, np.int64), np.zeros(total, np.int64)
        items_found: dict[int, list[str]] = {}
        for words in split_words(texts, PUNCTUATION):
            sizes = np.diff(words.bounds)
            n_words[words.first:words.last] = sizes
            if not len(table) or not len(words.codes):
                continue
            place, entry = _shingle_places(words, table, widths)
            lists = table.table.column("words").chunk(0)
            begins = lists.offsets.to_numpy()
            length, start = np.diff(begins)[entry], place - table.column("offset")[entry]
            owner = np.searchsorted(words.bounds, place, "right") - 1
            fits = (start >= words.bounds[owner]) & (start + length <= words.bounds[owner + 1])
            entry, length, start, owner = entry[fits], length[fits], start[fits], owner[fits]
            flat, same = lists.values.to_numpy().view(np.uint64), np.ones(len(entry), bool)
            for k in range(window):
                there = np.flatnonzero(same & (k < length))
                same[there] = words.codes[start[there] + k] == flat[begins[entry[there]] + k]
            entry, length, start, owner = entry[same], length[same], start[same], owner[same]
            change = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            hits = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
            n_hit[words.first:words.last] = np.diff(hits[words.bounds])
            names = table.table.column("item")
            pairs = np.unique(np.stack([owner, entry]), axis=1) if len(entry) else np.zeros((2, 0), np.int64)
            for row, name in zip((pairs[0] + words.first).tolist(), names.take(pa.array(pairs[1])).to_pylist()):
                items_found.setdefault(row, []).append(name)
        found = [sorted({name for name in items_found.get(row, ()) if name is not None}) for row in range(total)]
        return pa.RecordBatch.from_arrays([
            pa.array(n_words), pa.array(n_hit), pa.array([len(names) for names in found], pa.int64()),
            pa.array([hashlib.sha256(",".join(names).encode()).hexdigest() for names in found], pa.string()), pa.array(n_hit > 0),
        ], ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return judge


def find_benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                           text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. ``n_hit`` counts a document's words inside any occurrence of an item's
    window of ``window`` words (all words, if it has fewer); ``n_items`` the
    items concerned, whose ids, sorted as text and comma-joined, are hashed.
    Null and wordless texts have no words, on either side.
    """
    judge = _judge(docs, items, window, text_column, item_column, item_text_column)

    def search(batches):
        for batch in batches:
            found = judge(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["doc_id", *found.schema.names])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(search, f"doc_id {rows.schema['id'].dataType.simpleString()}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def drop_benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text", item_column: str = "item_id",
                           item_text_column: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the rows that ``find_benchmark_overlap`` calls contaminated.

    Each row is judged by its own text, also where ids are null or repeat.
    """
    judge = _judge(docs, items, window, text_column, item_column, item_text_column)

    def clean(batches):
        for batch in batches:
            yield batch.filter(pc.invert(judge(batch.column(text_column)).column("contaminated")))

    return docs.mapInArrow(clean, docs.schema)
