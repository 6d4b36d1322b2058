"""Byte-level BPE encoding and decoding from a file of ranks.

Words that aren't cached yet are encoded together: grouped by length into padded
matrices of token ids, in which every row merges its leftmost pair of lowest
rank each round. Merged pairs are found in an open-addressing hash table, and as
each row loses one column a round, the matrix closes up by one column.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text_pieces import PieceCache, in_groups
from tracklake.llm.worker_memory import leaves_no_memory

# The split pattern published with this kind of rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
WIDEST = 1024
CELLS = 1_000_000
GROUP = 1_000_000  # characters encoded together
CACHED_PARTS = 200_000


class PairTable:
    """The id that two adjacent tokens merge into, by open addressing over 64-bit pair keys."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks]
        keys = np.array([key for key, _ in pairs], np.int64)
        values = np.array([value for _, value in pairs], np.int32)
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several for one slot the last stays
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, ``NONE`` where a pair doesn't merge or one side is padding (negative)."""
        shape, keys = left.shape, (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        out = out.reshape(shape)
        out[(left < 0) | (right < 0)] = NONE
        return out


class BytePairs:
    """Encoder and decoder for the ranks of one vocabulary."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.pairs = PairTable(self.ranks)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.cache = PieceCache(self._encode_parts, CACHED_PARTS)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; nothing for null and empty texts."""
        return [ids for group in in_groups(texts, GROUP) for ids in self.cache.encode_texts(group)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids from ``encode`` stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        split = [self.split(part) for part in parts]
        new = list(set().union(*split))
        known = dict(zip(new, self.encode_pieces([piece.encode() for piece in new]))).__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that the split pattern has cut already."""
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i], lengths[i] = rank.to_bytes(4, "little"), 0
            elif len(piece) > WIDEST:
                out[i], lengths[i] = self._merge_long(piece), 0
        width = 2
        while width <= WIDEST:
            bucket = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            rows = max(1, CELLS // width)
            for at in range(0, len(bucket), rows):
                chosen = bucket[at:at + rows].tolist()
                for i, ids in zip(chosen, self._merge_rows([pieces[i] for i in chosen], width)):
                    out[i] = ids
            width *= 2
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.where(np.arange(width) < lengths[:, None], self.single[raw], -1).astype(np.int32)
        ranks, rows, done = self.pairs.merged(ids[:, :-1], ids[:, 1:]), np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NONE)
            over = lowest == NONE
            if over.any():
                kept = ids[over]
                sizes = (kept >= 0).sum(axis=1).tolist()
                flat, step = kept.astype("<u4").tobytes(), 4 * kept.shape[1]
                for k, (row, size) in enumerate(zip(rows[over].tolist(), sizes)):
                    done[row] = flat[k * step:k * step + 4 * size]
                ids, ranks, rows, best, lowest = ids[~over], ranks[~over], rows[~over], best[~over], lowest[~over]
                if not len(rows):
                    break
            each, columns = np.arange(len(rows)), ids.shape[1]
            ids[each, best] = lowest
            keep = np.ones(ids.shape, bool)
            keep[each, best + 1] = False
            ids = ids[keep].reshape(len(rows), columns - 1)
            keep = keep[:, 1:]  # the merged pair's rank goes; its neighbours' are looked up again
            ranks = ranks[keep].reshape(len(rows), columns - 2)
            for pair in (best - 1, best):
                there = np.flatnonzero((pair >= 0) & (pair < columns - 2))
                at = pair[there]
                ranks[there, at] = self.pairs.merged(ids[there, at], ids[there, at + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, with a heap, so that time stays near its length."""
        get, ranks = self.tokens.__getitem__, self.ranks
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def pair(i: int) -> tuple[int, int, int, int] | None:
            j = after[i]
            rank = ranks.get(get(ids[i]) + get(ids[j])) if j < len(ids) else None
            return None if rank is None else (rank, i, ids[i], ids[j])

        heap = [found for i in range(len(ids)) if (found := pair(i))]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (found := pair(k)):
                    heapq.heappush(heap, found)
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder for a rank file, built once in each task."""
    return BytePairs(path)


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, ids, is_exact``.

    ``ids`` are little-endian unsigned 32-bit integers; ``is_exact`` says that
    they decode to the text. One row for each input row, repeated ones too;
    null and empty texts have no ids. ``ranks_path`` must exist on every machine.
    """
    def encode(batches):
        for batch in batches:
            coder, at = byte_pairs(ranks_path), 0
            for group in in_groups(batch.column(1).to_pylist(), GROUP):
                ids = coder.cache.encode_texts(group)
                exact = [coder.decode(each) == (text or "").encode() for text, each in zip(group, ids)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), pa.array([len(each) // 4 for each in ids], pa.int64()),
                                                  pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())], ["doc_id", "n_tokens", "ids", "is_exact"])
                at += len(group)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(leaves_no_memory(encode, byte_pairs), f"doc_id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids binary, is_exact boolean")


def encoding_digests(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and describe both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256, is_exact``; the last says
    whether the decoded bytes are the text's. Null counts as empty; repeated rows
    give repeated results.
    """
    def digest(batches):
        for batch in batches:
            coder, texts, rows = byte_pairs(ranks_path), batch.column(1).to_pylist(), []
            for group in in_groups(texts, GROUP):
                for text, ids in zip(group, coder.cache.encode_texts(group)):
                    decoded = coder.decode(ids)
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                                 decoded == (text or "").encode()))
            columns = [pa.array(column) for column in zip(*rows)] if rows else [pa.array([], kind) for kind in (pa.int64(), pa.string(), pa.string(), pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "is_exact"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(leaves_no_memory(digest, byte_pairs), f"doc_id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string, is_exact boolean")
