"""Group the spelling variants of a corpus's words: each rare word points to a far more frequent one that is a letter away.

Words that differ by one letter agree in their first or in their second half, so they
meet under one of a few keys. Words of a key, and of neighbouring keys to fill a block,
become rows of letter counts; the matrix product of a block with itself gives all their
squared distances. One letter more, less or changed moves the counts by two at most; the
few pairs that close, of equal or adjacent length, are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.coded_words import coded_words
from tracklake.session import materialize

SEPARATORS = r"[^A-Za-z\x{C0}-\x{FF}]+"
CROWDED = 1024  # words of one key that are compared at once
BLOCK_ROWS = 512
CELLS = 4_000_000
_NEAR = "word string, n_near long, best struct<fewer:long,form:string>"


def count_words(docs: DataFrame, least_letters: int, text_column: str = "text") -> DataFrame:
    """``word, n`` for the runs of Latin letters in all texts, A-Z in lower case, with at least ``least_letters`` letters."""
    def count(batches):
        for batch in batches:
            for found in coded_words(batch.column(0), SEPARATORS):
                times = np.bincount(found.codes, minlength=len(found.words))
                long = (times > 0) & (pc.utf8_length(found.words).to_numpy(zero_copy_only=False) >= least_letters)
                yield pa.RecordBatch.from_arrays([found.words.filter(pa.array(long)).cast(pa.string()), pa.array(times[long])], ["word", "n"])

    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _keyed(words: DataFrame, least_letters: int) -> DataFrame:
    """``key, one, other, piece, shorter, front, word, n``: each word under its halves' keys, for partners of its length and one less or more.

    Words under a crowded key are dealt into pieces, and each two pieces meet under a key of their own.
    """
    size = F.length("word")

    def keys(shorter):
        half = F.floor(shorter / 2).cast("int")
        part = lambda front, text: F.struct(F.xxhash64(shorter, F.lit(front), text).alias("key"), shorter.cast("int").alias("shorter"), F.lit(front).alias("front"))
        return [part(True, F.substring("word", 1, half)), part(False, F.right("word", shorter - half))]

    keyed = words.select("word", "n", F.explode(F.array(*keys(size), *keys(size - 1))).alias("under")).select("under.*", "word", "n")
    keyed = keyed.where(F.col("shorter") >= least_letters)
    crowded = keyed.groupBy("key").agg(F.ceil(F.count("*") / CROWDED).cast("int").alias("pieces")).where("pieces > 1")
    dealt = keyed.join(crowded, "key", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    dealt = dealt.withColumn("piece", F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    return dealt.select("key", F.least("piece", "with").alias("one"), F.greatest("piece", "with").alias("other"), "piece", "shorter", "front", "word", "n")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Consecutive rows that hold whole groups (equal key, one and other), with each row's group."""
    rest = None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([batch]) if batch is not None else None
        if rest is not None:
            rows = rest if rows is None else pa.concat_tables([rest, rows])
        if rows is None or not len(rows):
            continue
        key, one, other = (rows.column(name).to_numpy() for name in ("key", "one", "other"))
        begins = np.append(0, 1 + np.flatnonzero((key[1:] != key[:-1]) | (one[1:] != one[:-1]) | (other[1:] != other[:-1])))
        group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(rows))))
        ends = np.append(begins[1:], len(rows)) if batch is None else begins[1:]  # the last group may go on
        at = 0
        while at < (ends[-1] if len(ends) else 0):
            end = int(ends[max(np.searchsorted(ends, at + BLOCK_ROWS, "right") - 1, np.searchsorted(ends, at, "right"))])
            yield rows.slice(at, end - at), group[at:end]
            at = end
        rest = rows.slice(at)


def near_pairs(words: list[bytes], sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of words one edit apart, the shorter one first, and how many letters they share at the front.

    ``words`` have one byte for each letter; ``allowed`` says which pairs (row before column) may be near.
    """
    width = int(sizes.max()) + 1
    letters = np.zeros((len(words), width), np.uint8)
    letters[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    held = np.flatnonzero(np.bincount(letters.ravel(), minlength=256)[1:]) + 1
    counts = np.stack([(letters == letter).sum(axis=1) for letter in held], axis=1).astype(np.float32)
    squares = (counts ** 2).sum(axis=1)
    distances = squares[:, None] + squares - 2 * (counts @ counts.T)
    left, right = np.nonzero((distances <= 2) & allowed)
    left, right = np.where(sizes[left] <= sizes[right], left, right), np.where(sizes[left] <= sizes[right], right, left)
    shared, kept = np.zeros(len(left), np.int64), np.zeros(len(left), bool)
    step = max(1, CELLS // width)
    for at in range(0, len(left), step):
        short, long = letters[left[at:at + step]], letters[right[at:at + step]]
        differ = short != long
        front = differ.argmax(axis=1)
        shifted = (short[:, :-1] != long[:, 1:]) & (np.arange(width - 1) >= front[:, None])
        same = sizes[left[at:at + step]] == sizes[right[at:at + step]]
        shared[at:at + step], kept[at:at + step] = front, np.where(same, differ.sum(axis=1) == 1, ~shifted.any(axis=1))
    return left[kept], right[kept], shared[kept]


def _best_neighbours(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
    """For each word of a block with near words: how many there are, and the most frequent of them."""
    names = rows.column("word").to_pylist()
    words = [name.encode("latin-1") for name in names]
    shorter, piece, one, other, n = (rows.column(name).to_numpy() for name in ("shorter", "piece", "one", "other", "n"))
    front, sizes = rows.column("front").to_numpy(zero_copy_only=False).astype(bool), np.fromiter(map(len, words), np.int64, len(words))
    allowed = np.triu(group[:, None] == group, 1) & ((sizes == shorter)[:, None] | (sizes == shorter))
    allowed &= (one == other)[:, None] | (piece[:, None] != piece)  # within a piece its own group compares them
    left, right, shared = near_pairs(words, sizes, allowed)
    # Words may agree in both halves' keys; the place of the edit says which half counts.
    mine = (shared >= shorter[left] // 2) == front[left]
    left, right = left[mine], right[mine]
    word, near = np.append(left, right), np.append(right, left)
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    begins = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    best = pa.StructArray.from_arrays([pa.array(-n[near[begins]]), pa.array([names[k] for k in near[begins]], pa.string())], ["fewer", "form"])
    return pa.RecordBatch.from_arrays([pa.array([names[k] for k in word[begins]], pa.string()),
                                       pa.array(np.diff(np.append(begins, len(word)))), best], ["word", "n_near", "best"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: follow forms to their end. Each round doubles the steps taken."""
    links = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = materialize(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5, text_column: str = "text") -> DataFrame:
    """Every word of the corpus with the word that it is a variant of.

    Words are runs of Latin letters, A-Z in lower case, with at least ``least_letters`` letters and ``least_count``
    occurrences. Two are near when one letter more, less or changed turns one into the other. A word's ``form`` is its
    most frequent near word, of several the first in code-point order, if that occurs at least ``times`` as often.

    Returns ``word, form, root, n, n_near, form_n``: ``root`` is found by following forms, or the word itself. Null and
    empty texts have no words; repeated rows count as often as they are there.
    """
    words = materialize(count_words(docs, least_letters, text_column).where(F.col("n") >= least_count), "words")

    def compare(batches):
        for rows, group in _blocks(batches):
            yield _best_neighbours(rows, group)

    near = (_keyed(words, least_letters).repartition("key", "one", "other").sortWithinPartitions("key", "one", "other")
            .mapInArrow(compare, _NEAR))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<fewer:long,form:string>").alias("best"))
    found = (alone.unionByName(near.withColumn("n", F.lit(None).cast("long"))).groupBy("word")
             .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    kept = -F.col("best.fewer") >= times * F.col("n")
    found = materialize(found.select("word", F.when(kept, F.col("best.form")).alias("form"), "n", "n_near", F.when(kept, -F.col("best.fewer")).alias("form_n")), "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
