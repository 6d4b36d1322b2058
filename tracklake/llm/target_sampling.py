"""Draw documents that look like a target collection, by importance resampling over hashed word runs.

A document's features are its runs of one and two words, hashed into buckets. A
bucket's gain says how much more often it is met in the target than in the corpus,
and a document's weight is its features' mean gain. Adding random noise from the
Gumbel distribution to the weights and taking the highest sums draws documents in
proportion to their weights, without putting any back.

Runs are pairs of places in an Arrow dictionary of the block's words; only distinct
ones are hashed. Gains are a table of a fixed number of buckets, so they are sent to
every task; of the documents only one narrow row each is shuffled, for the ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.checksums import joined_crc32
from tracklake.llm.coded_words import CodedWords, coded_words
from tracklake.operators.events import rank_rows
from tracklake.session import materialize

BUCKETS = 10_000
LONGEST = 2
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = 0xE96CCF45  # the CRC-32 of one space


def run_buckets(words: CodedWords, buckets: int = BUCKETS, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run up to ``longest``: the runs' first words in ascending order, and their buckets."""
    first, codes, sums = np.arange(len(words.codes)), words.codes.astype(np.int64), words.sums
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    for size in range(1, longest + 1):
        if size > 1:
            room = first + size <= ends[first]
            first, codes = first[room], codes[room]
            pairs = pa.array(codes * len(words.words) + words.codes[first + size - 1]).dictionary_encode()
            before, last = np.divmod(pairs.dictionary.to_numpy(), max(1, len(words.words)))
            sums = joined_crc32(joined_crc32(sums[before], _SPACE, 1), words.sums[last], words.sizes[last])
            codes = pairs.indices.to_numpy().astype(np.int64)
        yield first, (sums % np.uint32(buckets)).astype(np.int64)[codes]


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket: ``bucket, n``. Empty buckets have no row."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in coded_words(batch.column(0), SEPARATORS):
                for _, found in run_buckets(words, buckets):
                    total += np.bincount(found, minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's log ratio of its smoothed shares in the target and the corpus, in thousandths, rounded down."""
    def counts(rows: DataFrame) -> np.ndarray:
        total = np.zeros(buckets)
        for row in bucket_counts(rows, text_column, buckets).collect():  # one row a bucket at most
            total[row.bucket] = row.n
        return total

    corpus, wanted = counts(docs), counts(target)
    ratio = (wanted + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row; the weight is 0 without features."""
    def weigh(batches):
        for batch in batches:
            for words in coded_words(batch.column(1), SEPARATORS):
                number = np.diff(words.bounds)
                total, features = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
                for first, found in run_buckets(words, len(gains)):
                    cuts = np.searchsorted(first, words.bounds)
                    total += np.diff(np.append(0, np.cumsum(gains[found]))[cuts])
                    features += np.diff(cuts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(number)), pa.array(number), pa.array(features),
                                                  pa.array(total // np.maximum(features, 1))], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(weigh, f"doc_id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` per cent of the documents with at least ``least_words`` words, the likelier the more like ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row: ``rank`` counts the drawn ones from 1
    and is null for the others. The noise depends on seed and id alone, so a repeated run draws the same
    documents. Null and empty texts have no features and are never drawn; repeated rows are drawn one by
    one; rows with a null id share one noise. An empty corpus gives no rows, an empty target equal chances
    for equal frequencies.
    """
    weights = weigh_documents(docs, bucket_gains(docs, target, text_column), id_column, text_column)
    key = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(key, 16, 10).cast("long") + 0.5) / 4294967296
    scored = materialize(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))), "target-weights")
    large = F.col("n_words") >= least_words
    drawn = scored.where(large).count() * percent // 100
    ranked = rank_rows(scored.withColumn("_large", large), [F.desc("_large"), F.desc("score"), F.asc("doc_id")], "place", kind="long")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("_large") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
