"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector over hashed three-byte letter grams.
Training clusters the vectors of all of a language's texts into a few centroids;
a text gets the language of the centroid with the largest cosine, and is rejected
when even that one is further away than for nearly all labelled texts of its length,
each compared with the centroids of the other texts. Long texts lie much closer than short ones.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.words import blocks, text_bytes
from tracklake.session import materialize

DIMENSIONS = 4096
UNDETERMINED = "und"
LENGTHS = 32
STEPS = 10_000  # in which cosines from 0 to 1 are counted
SCALE = 1 << 15  # vectors are stored and added up as whole numbers, so that sums don't depend on the order of rows
WEIGHT = np.dtype([("gram", "<u2"), ("weight", "<u2")])
PIECE = 512  # dimensions of a sum that are added up together
_LETTER = regex.compile(r"\p{L}").search
# Letters in lower case, all bytes of non-ASCII characters as they are, anything else a space.
_FOLDED = np.array([b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256)], np.uint32)


def gram_counts(texts: pa.Array):
    """For each block of rows: the first row and the counts of its hashed letter grams (rows x dimensions)."""
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets, most_rows=256):
        letters = _FOLDED[data[offsets[first]:offsets[last]]]
        rows, sizes = last - first, np.diff(offsets[first:last + 1])
        if len(letters) < 3:
            yield first, np.zeros((rows, DIMENSIONS), np.float32)
            continue
        codes = ((letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        owners = np.repeat(np.arange(rows), sizes)
        inside = owners[:-2] == owners[2:]
        inside &= (letters[:-2] != 32) | (letters[1:-1] != 32)
        counts = np.bincount((owners[:-2] * DIMENSIONS + codes)[inside], minlength=rows * DIMENSIONS)
        yield first, counts.reshape(rows, DIMENSIONS).astype(np.float32)


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * rarity
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def _centroids(sums: np.ndarray) -> np.ndarray:
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _own_nearest(cosines: np.ndarray, owners: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """For each row, the nearest of the centroids that its language owns."""
    return np.where(owners == languages[:, None], cosines, -1).argmax(axis=1)


def _packed(vectors: np.ndarray) -> pa.Array:
    """The non-zero weights of each row, as bytes."""
    whole = np.rint(vectors * SCALE).astype(np.uint16)
    rows, grams = np.nonzero(whole)
    weights = np.empty(len(grams), WEIGHT)
    weights["gram"], weights["weight"] = grams, whole[rows, grams]
    ends = np.searchsorted(rows, np.arange(len(vectors) + 1)) * WEIGHT.itemsize
    return pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(weights)])


def _unpacked(packed: pa.Array, most_rows: int = 256):
    """For blocks of rows: the first row and the vectors, times ``SCALE``."""
    for first in range(0, len(packed), most_rows):
        rows = packed.slice(first, most_rows)
        sizes = pc.binary_length(rows).to_numpy() // WEIGHT.itemsize
        weights = np.frombuffer(b"".join(rows.to_pylist()), WEIGHT)
        vectors = np.zeros((len(rows), DIMENSIONS), np.float32)
        vectors[np.repeat(np.arange(len(rows)), sizes), weights["gram"]] = weights["weight"]
        yield first, vectors


def _cluster_sums(vectors: DataFrame, owners: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each centroid, the sum of the ``vectors`` of its language that lie nearest to it."""
    def partial(batches):
        sums = np.zeros(centroids.shape)
        for batch in batches:
            own = batch.column("language").to_numpy()
            for first, block in _unpacked(batch.column("vector")):
                nearest = _own_nearest(block @ centroids.T / SCALE, owners, own[first:first + len(block)])
                found = np.unique(nearest)
                sums[found] += (found[:, None] == nearest).astype(np.float32) @ block
        pieces = sums.astype(np.int64).reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([pieces[k].tobytes() for k in used], pa.binary())], ["piece", "total"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(PIECE, np.int64)
        for data in table.column("total"):
            total += np.frombuffer(data.as_buffer(), np.int64)
        return pa.table({"piece": table.column("piece").slice(0, 1), "total": pa.array([total.tobytes()], pa.binary())})

    sums = np.zeros((centroids.size // PIECE, PIECE))
    for row in vectors.mapInArrow(partial, "piece long, total binary").groupBy("piece").applyInArrow(add, "piece long, total binary").collect():
        sums[row.piece] = np.frombuffer(row.total, np.int64)
    return sums.reshape(centroids.shape) / SCALE


def _length_class(grams: np.ndarray) -> np.ndarray:
    """Lengths in powers of two, up to ``LENGTHS`` - 1."""
    return np.log2(1 + grams).astype(int).clip(0, LENGTHS - 1)


def _limits(counts: np.ndarray, share: float = 0.005, margin: float = 0.8, enough: int = 50) -> np.ndarray:
    """For each length class, the cosine below which a text is far from all languages.

    ``counts`` has the number of texts of each length class and step of the cosine. The limit
    is a little less than the lowest ``share`` of the texts have. Where a class has
    too few texts, those of the next shorter classes are added; where even these
    aren't enough, the limit is lowered in proportion, down to 0 for texts shorter than all.
    """
    limits = np.zeros(LENGTHS)
    for length in range(LENGTHS):
        first = length
        while first > 0 and counts[first:length + 1].sum() < enough:
            first -= 1
        near = counts[first:length + 1].sum(axis=0).cumsum()
        if near[-1]:
            lowest = np.searchsorted(near, int(share * (near[-1] - 1)), side="right")
            limits[length] = margin * lowest / STEPS * min(1.0, near[-1] / enough)
    return limits


@dataclass
class LanguageModel:
    """``centroids`` (one row each) with their ``languages``; texts below their length's ``limits`` are far from all."""

    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray
    limits: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centroid of each text, its cosine, and the text's length class."""
        best, scores, lengths = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for first, counts in gram_counts(texts):
            cosines = _vectors(counts, self.rarity) @ self.centroids.T
            best[first:first + len(counts)] = cosines.argmax(axis=1)
            scores[first:first + len(counts)] = np.clip(cosines.max(axis=1), 0, 1)
            lengths[first:first + len(counts)] = _length_class(counts.sum(axis=1))
        return best, scores, lengths

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language and cosine of each text and whether it is rejected; ``und`` and 0 for null and texts without letters."""
        best, scores, lengths = self.nearest(texts)
        lettered = np.array([bool(text and _LETTER(text)) for text in texts.to_pylist()], bool)
        names = [self.languages[k] if has else UNDETERMINED for k, has in zip(best.tolist(), lettered.tolist())]
        return names, np.where(lettered, scores, 0.0), ~lettered | (np.array(names, object) == UNDETERMINED) | (scores < self.limits[lengths])


def fit_languages(docs: DataFrame, splits: int = 2, rounds: int = 5, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from all labelled documents; rows without text or language are left out.

    Each language starts with the centroid of all its texts. ``splits`` times every centroid is
    split in two, and the texts are dealt to the nearest ones anew, in up to ``rounds`` passes over them
    while that brings them nearer. A last pass counts how far texts of each length lie. Only
    sums and counts reach the driver.
    """
    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).where("text is not null and language is not null")

    def frequencies(batches):
        total, found = 0, np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for _, counts in gram_counts(batch.column(0)):
                total, found = total + len(counts), found + (counts > 0).sum(axis=0)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], total))], ["gram", "n"])

    seen = rows.select("text").mapInArrow(frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    seen = {row.gram: row.n for row in seen}
    total = seen.pop(-1, 0)
    rarity = np.full(DIMENSIONS, np.log(1 + total), np.float32)
    if seen:
        rarity[list(seen)] = np.log((1 + total) / np.array(list(seen.values())))

    names = sorted(row.language for row in rows.select("language").distinct().collect())
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((1, DIMENSIONS), np.float32), rarity, np.zeros(LENGTHS))

    def weigh(batches):
        for batch in batches:
            own = pc.index_in(batch.column(1), pa.array(names, pa.string()))
            lettered = np.array([bool(_LETTER(text)) for text in batch.column(0).to_pylist()], bool)
            for first, counts in gram_counts(batch.column(0)):
                length = pa.array(_length_class(counts.sum(axis=1)), pa.int32(), mask=~lettered[first:first + len(counts)])
                yield pa.RecordBatch.from_arrays([own.slice(first, len(counts)), length, _packed(_vectors(counts, rarity))], ["language", "length", "vector"])

    # Written once for all passes: counting grams costs much more than reading them.
    vectors = materialize(rows.mapInArrow(weigh, "language int, length int, vector binary"), "language-vectors")
    owners, chance = np.arange(len(names)), np.random.default_rng(7)
    sums = _cluster_sums(vectors, owners, np.zeros((len(names), DIMENSIONS), np.float32))
    for _ in range(splits):
        # Two centroids on either side of each; texts go to the one on their side.
        aside = 0.1 * chance.choice([-1.0, 1.0], DIMENSIONS)
        sums, owners, reached = np.stack([sums * (1 - aside), sums * (1 + aside)], axis=1).reshape(-1, DIMENSIONS), np.repeat(owners, 2), 0.0
        for _ in range(rounds):
            before = _centroids(sums)
            sums = _cluster_sums(vectors, owners, before)
            # The length of a sum is the sum of its texts' cosines with the new centroid.
            last, reached = reached, np.linalg.norm(sums, axis=1).sum()
            if reached <= 1.001 * last:
                break
    model = LanguageModel([names[k] for k in owners], _centroids(sums), rarity, np.zeros(LENGTHS))
    lengths = np.linalg.norm(sums, axis=1)

    def distances(batches):
        seen = np.zeros(LENGTHS * (STEPS + 1), np.int64)
        for batch in batches:
            own, classes = batch.column("language").to_numpy(), batch.column("length").to_numpy()
            for first, block in _unpacked(batch.column("vector")):
                block, each = block / SCALE, np.arange(len(block))
                cosines = (block @ model.centroids.T).astype(np.float64)
                mine = _own_nearest(block @ before.T, owners, own[first:first + len(block)])
                # The cosine with the sum of a text's cluster without the text itself; 0 if it is alone there.
                along = cosines[each, mine] * lengths[mine]
                rest = lengths[mine] ** 2 - 2 * along + 1
                cosines[each, mine] = np.where(rest > 0.5, (along - 1) / np.sqrt(np.maximum(rest, 0.5)), 0)
                steps = (cosines.max(axis=1).clip(0, 1) * STEPS).astype(np.int64)
                np.add.at(seen, classes[first:first + len(block)] * (STEPS + 1) + steps, 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["cell", "n"])

    seen = np.zeros(LENGTHS * (STEPS + 1), np.int64)
    for row in vectors.where("length is not null").mapInArrow(distances, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        seen[row.cell] = row.n
    return replace(model, limits=_limits(seen.reshape(LENGTHS, -1)))


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns ``doc_id, lang_pred, score, rejected`` for every row, judged by the whole text alone.

    Null texts and texts without a letter get ``und``, score 0, and are rejected.
    Equal cosines go to the language that sorts first.
    """
    def predict(batches):
        for batch in batches:
            names, scores, rejected = model.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(rejected, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the rows that ``identify_languages`` rejects."""
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(~model.predict(batch.column(text_column))[2]))

    return docs.mapInArrow(run, docs.schema)


def fold(id_column: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
