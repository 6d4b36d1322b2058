"""A trie of words, pairs and triples in memory-mapped Elias-Fano files, and the scores it gives to texts.

The first level is a sorted list of words with their counts. A pair is a context word and
its successor, as one number; pairs are spread over shard files by hash, so no frequent word
ends up in one task. The third level lies in the same files: a monotone pointer leads from
each pair to its successors, which are stored relative to their context, so that the whole
level ascends, and searched within their pair's stretch. Every entry has a smoothed
log-probability in one byte. Tasks map the files instead of loading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.array_file import ArrayFile, finish_file
from tracklake.llm.elias_fano import EliasFano
from tracklake.llm.side_table import Range, open_output, side_table, write_sorted
from tracklake.llm.words import Words, mix, split_words
from tracklake.session import materialize, new_work_dir

END = np.uint64(0)
SHARD_TOKENS = 1_000_000
SENT_TOKENS = 2_000_000  # tokens that a task packs at a time
LOOKED_UP = 500_000
STEPS = 25  # a byte holds log10 probabilities down to -10.2 in steps of 1/25


def _tokens(words: Words) -> np.ndarray:
    """The rows' word codes, each row's followed by the end token."""
    return np.insert(words.codes, words.bounds[1:], END)


def _gathered(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows with about ``LOOKED_UP`` tokens: the first and last row, each row's number of tokens, and all tokens.

    Each lookup goes through all shards that hold one of its pairs, so many tokens share one.
    """
    kept, waiting, first, last = [], 0, 0, 0
    for words in split_words(texts):
        kept.append((np.diff(words.bounds) + 1, _tokens(words)))
        waiting, last = waiting + len(kept[-1][1]), words.last
        if waiting >= LOOKED_UP:
            yield first, last, *(np.concatenate(part) for part in zip(*kept))
            kept, waiting, first = [], 0, last
    if kept:
        yield first, last, *(np.concatenate(part) for part in zip(*kept))


def _byte(share: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * np.log10(share)), 0, 255).astype(np.uint8)


def _share(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (codes / -STEPS)


class Shard:
    """The pairs of one file and the successors of each."""

    def __init__(self, path: str):
        file = ArrayFile(path)
        self.pairs, self.begins, self.successors = (
            EliasFano(*file.about[name], *(file.array(f"{name}_{part}") for part in ("low", "high", "ones", "zeros"))) for name in ("pairs", "begins", "successors"))
        self.codes, self.rests, self.successor_codes = file.array("codes"), file.array("rests"), file.array("successor_codes")

    @staticmethod
    def write(uri: str, pairs: np.ndarray, codes: np.ndarray, rests: np.ndarray, context: np.ndarray, successor: np.ndarray,
              successor_codes: np.ndarray, words: int) -> None:
        """``context`` has the place of each successor's pair, ascending, and ``successor`` words in ascending order within one."""
        first = np.searchsorted(context, np.arange(len(pairs) + 1))
        # Each stretch goes on where the one before it ended.
        used = np.flatnonzero(np.diff(first))
        ends = np.cumsum(successor[first[used + 1] - 1] + 1)
        base = np.repeat(np.append(0, ends[:-1]) if len(ends) else ends, np.diff(first)[used])
        levels = {"pairs": (pairs, words**2), "begins": (first + np.arange(len(first)), len(context) + len(first)),
                  "successors": (base + successor, int(ends[-1]) if len(ends) else 1)}
        arrays, about = {"codes": codes, "rests": rests, "successor_codes": successor_codes}, {}
        for name, (values, universe) in levels.items():
            coded = EliasFano.encode(values, universe)
            arrays |= {f"{name}_{part}": values for part, values in coded.arrays().items()}
            about[name] = [coded.size, coded.low_bits]
        finish_file(open_output(uri), 0, arrays, **about)

    def after(self, place: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The share of each word after the pair at ``place``, 0 where the pair never had it."""
        out, low, end = np.zeros(len(place)), self.begins.take(place) - place, self.begins.take(place + 1) - place - 1
        if not self.successors.size:
            return out
        wanted, inner = words.copy(), np.flatnonzero(low > 0)
        wanted[inner] += self.successors.take(low[inner] - 1) + 1
        # A word above all of its pair's successors may meet a later pair's value, or lie beyond the last one.
        there = np.flatnonzero((low < end) & (wanted <= self.successors.take(np.array([self.successors.size - 1]))))
        at = self.successors.find(wanted[there])
        own = (at >= low[there]) & (at < end[there])
        out[there[own]] = _share(self.successor_codes[at[own]])
        return out


@lru_cache(maxsize=4096)
def _shard_file(path: str) -> Shard:
    return Shard(path)


def _shard(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) % np.uint64(max(1, shards))).astype(np.int64)


@dataclass(frozen=True)
class WordModel:
    """``vocabulary`` and ``shards`` are files; ``tokens`` and ``words`` the training text's numbers of each."""

    vocabulary: tuple[Range, ...]
    shards: tuple[str, ...]
    tokens: int
    words: int
    weight: float
    pair_weight: float

    def places(self, codes: np.ndarray) -> np.ndarray:
        """The vocabulary place of each code, -1 for unknown words."""
        distinct, back = np.unique(codes.view(np.int64), return_inverse=True)
        return side_table(self.vocabulary).find("code", distinct)[back]

    def counts(self, places: np.ndarray) -> np.ndarray:
        """How often the training text has the words at these places."""
        out, known = np.zeros(len(places), np.int64), places >= 0
        out[known] = side_table(self.vocabulary).take("n", places[known])
        return out

    def pairs(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its place, the one before it, both as a pair (-1 with an unknown word), and the pair before that.

        A text's first word follows the end token; it has no pair before it (-1).
        """
        places, end = self.places(tokens), self.places(np.array([END]))
        before = np.concatenate([end, places[:-1]])
        pairs = np.where((before >= 0) & (places >= 0), before * self.words + places, -1)
        return places, before, pairs, np.where(before == end, -1, np.append(-1, pairs[:-1]))

    def log_probabilities(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its training count, and log10 of its probability alone and after the two before."""
        places, before, pairs, context = self.pairs(tokens)
        counts = self.counts(places)
        alone = (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        distinct, back = np.unique(pairs, return_inverse=True)
        place, share, rest = np.full(len(distinct), -1, np.int64), np.zeros(len(distinct)), np.ones(len(distinct))
        longer, shard = np.zeros(len(tokens)), np.where(distinct >= 0, _shard(distinct, len(self.shards)), -1)
        of_context = np.where(context >= 0, np.append(-1, back[:-1]), -1)  # the context is the pair of the token before
        token_shard = np.where((of_context >= 0) & (places >= 0), shard[of_context], -1)
        order, rank = np.argsort(shard, kind="stable"), np.empty(len(distinct), np.int64)
        rank[order] = np.arange(len(distinct))
        # By shard and then by context, as neighbours in a file are found faster one after the other.
        token_order = np.argsort(np.where(token_shard >= 0, rank[of_context], -1))
        edges, token_edges = (np.searchsorted(each, np.arange(len(self.shards) + 1)) for each in (shard[order], token_shard[token_order]))
        for k, path in enumerate(self.shards):
            own = order[edges[k]:edges[k + 1]]
            if not len(own) or not path:
                continue
            file = _shard_file(path)
            place[own] = at = file.pairs.find(distinct[own])
            known = at >= 0
            share[own[known]], rest[own[known]] = _share(file.codes[at[known]]), _share(file.rests[at[known]])
            own = token_order[token_edges[k]:token_edges[k + 1]]
            own = own[place[of_context[own]] >= 0]
            longer[own] = file.after(place[of_context[own]], places[own])
        by_one = share[back] + self.weight / (self.counts(before) + self.weight) * alone
        return counts, np.log10(alone), np.log10(longer + np.where(of_context >= 0, rest[of_context], 1) * by_one)


def _packed(values: np.ndarray) -> bytes:
    """The values byte by byte: first all their lowest bytes, then the next ones. In order, they compress well like this."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(parts: list[bytes], kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(size, -1).T).view(kind).ravel() for part in parts])


def _counted(*columns: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The distinct rows of the columns in ascending order, and how many times each is there."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    begins = np.flatnonzero(new)
    n = np.diff(np.append(begins, len(order))) if times is None else np.add.reduceat(times[order].astype(np.int64), begins) if len(begins) else times
    return *(column[begins] for column in columns), n


def fit_word_model(docs: DataFrame, weight: float = 50.0, pair_weight: float = 20.0, text_column: str = "text") -> WordModel:
    """Count words, pairs and triples of neighbouring words in all rows of ``docs`` and write the model.

    Words are what ASCII white space separates, A-Z in lower case; every text,
    also a null or empty one, ends with an end token. A word's probability after another is its count there over
    the other's, with ``weight`` further occurrences shared out by the single words' probabilities; after two
    words, ``pair_weight`` occurrences are shared out by the probabilities after the last one.
    """
    texts, spark = docs.select(F.col(text_column).alias("text")), docs.sparkSession

    def count(batches):
        for batch in batches:
            parts = [np.unique(_tokens(words), return_counts=True) for words in split_words(batch.column(0))]
            codes, back = np.unique(np.concatenate([codes for codes, _ in parts] or [np.zeros(0, np.uint64)]), return_inverse=True)
            times = np.bincount(back, np.concatenate([n for _, n in parts] or [np.zeros(0)]), len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(times)], ["code", "n"])

    counted = materialize(texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "vocabulary")
    total = counted.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    model = WordModel(tuple(write_sorted(counted, "code", "vocabulary")), (), total.tokens or 0, total.words, weight, pair_weight)
    shards, folder = model.tokens // SHARD_TOKENS + 1, new_work_dir(spark, "word-trie")

    def send(batches):
        """Pairs, and triples with their first two words' pair, go to that pair's shard."""
        kept, waiting = [], 0

        def flush():
            pairs, context, successor = (np.concatenate(part) for part in zip(*kept))
            pairs, times = _counted(pairs)
            context, successor, triples = _counted(context, successor)
            sides = [(pairs, [pairs, times.astype(np.uint32)]), (context, [context, successor.astype(np.uint32), triples.astype(np.uint32)])]
            orders = [np.argsort(_shard(key, shards), kind="stable") for key, _ in sides]
            edges = [np.searchsorted(_shard(key, shards)[order], np.arange(shards + 1)) for (key, _), order in zip(sides, orders)]
            used = np.flatnonzero(np.diff(edges[0]) + np.diff(edges[1]))
            packs = [pa.array([_packed(column[order[edge[s]:edge[s + 1]]]) for s in used], pa.binary())
                     for (_, columns), order, edge in zip(sides, orders, edges) for column in columns]
            yield pa.RecordBatch.from_arrays([pa.array(used), *packs], ["shard", "pairs", "times", "context", "successor", "triples"])

        for batch in batches:
            for words in split_words(batch.column(0)):
                places, _, pairs, context = model.pairs(_tokens(words))
                longer = context >= 0
                kept.append((pairs, context[longer], places[longer]))
                waiting += len(pairs)
                if waiting >= SENT_TOKENS:
                    yield from flush()
                    kept, waiting = [], 0
        if kept:
            yield from flush()

    def build(table: pa.Table) -> pa.Table:
        column = lambda name, kind: _unpacked(table[name].to_pylist(), kind)
        pairs, times = _counted(column("pairs", np.int64), times=column("times", np.uint32))
        context, successor, triples = _counted(column("context", np.int64), column("successor", np.uint32), times=column("triples", np.uint32))
        place, path = np.searchsorted(pairs, context), f"{folder}/{uuid.uuid4().hex}"
        codes = _byte(times / (model.counts(pairs // model.words) + weight))
        Shard.write(path, pairs, codes, _byte(pair_weight / (times + pair_weight)), place, successor.astype(np.int64),
                    _byte(triples / (times[place] + pair_weight)), model.words)
        return pa.table({"shard": table["shard"][:1], "path": [path]})

    sent = texts.mapInArrow(send, "shard long, pairs binary, times binary, context binary, successor binary, triples binary")
    paths = {row.shard: row.path for row in sent.groupBy("shard").applyInArrow(build, "shard long, path string").collect()}
    return WordModel(model.vocabulary, tuple(paths.get(s, "") for s in range(shards)), model.tokens, model.words, weight, pair_weight)


def score_texts(docs: DataFrame, model: WordModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``base_score`` is log10 of the whole text's probability by single words, ``score``
    by the model. Null and empty texts have one token, the end.
    """
    def score(batches):
        for batch in batches:
            n_tokens, n_known = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            base, full = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for first, last, sizes, tokens in _gathered(batch.column(1)):
                rows, starts = slice(first, last), np.cumsum(sizes) - sizes
                counts, alone, after = model.log_probabilities(tokens)
                n_tokens[rows], n_known[rows] = sizes, np.add.reduceat((counts > 0).astype(np.int64), starts)
                base[rows], full[rows] = np.add.reduceat(alone, starts), np.add.reduceat(after, starts)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_tokens, n_known, np.full(batch.num_rows, model.tokens), base, full))],
                                             ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
