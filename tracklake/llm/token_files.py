"""Token ids of a corpus as binary shard files with constant-time access by document key.

A shard file holds the raw ids of its documents back to back, in ascending order
of their keys, then the arrays that find them::

    ids       unsigned 16- or 32-bit little-endian integers, as the vocabulary needs
    keys      int64 per document, ascending
    has_key   uint8 per document, 0 for a null key (those come first)
    starts    int64 per document and one more, in ids from the file's begin
    levels, bits          the minimal perfect hash over the distinct keys
    fingerprints, places  per slot: 32 bits of the key, and its first document
    footer    JSON that names the arrays, then its length in 8 bytes

Documents reach their shard by one range shuffle on the key. Tasks write ids as
they encode them, so memory doesn't grow with a shard.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.array_file import ArrayFile, finish_file
from tracklake.llm.key_index import KeyIndex, fingerprints
from tracklake.llm.side_table import open_output
from tracklake.llm.text_pieces import PieceCache, encode_joined, in_groups
from tracklake.session import new_work_dir

SPACE = "\u0120"  # how tokenizers files of this kind write a space


@lru_cache(maxsize=2)
def library_encoder(path: str) -> tuple[PieceCache, int]:
    """A cached encoder over a tokenizers file whose pre-tokenizer is byte-level, and its bytes per id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4

    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[number for token, number in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def encode(lines: list[str]) -> list[np.ndarray]:
        return [np.array(each.ids, f"<u{width}") for each in tokenizer.encode_batch_fast(lines, add_special_tokens=False)]

    return PieceCache(lambda parts: encode_joined(parts, encode, spaced)), width


class ShardWriter:
    """Writes one shard file; documents must come in ascending order of their keys."""

    def __init__(self, uri: str, width: int):
        self.out, self.width, self.size = open_output(uri), width, 0
        self.keys: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.known: list[np.ndarray] = []

    def add(self, keys: pa.Array, ids: list[bytes]) -> None:
        self.known.append(keys.is_valid().to_numpy(zero_copy_only=False))
        self.keys.append(keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        self.lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)) // self.width)
        self.size += self.out.write(b"".join(ids))

    def close(self) -> int:
        """Write the index; returns the number of ids."""
        keys, known = np.concatenate(self.keys), np.concatenate(self.known)
        starts = np.concatenate([[0], np.cumsum(np.concatenate(self.lengths))])
        places = np.flatnonzero(known & np.append(True, (keys[1:] != keys[:-1]) | ~known[:-1]))
        distinct = keys[places].view(np.uint64)
        index = KeyIndex.build(distinct)
        slots = index.slots(distinct)
        by_slot = np.empty(len(places), np.int64)
        by_slot[slots] = places
        marks = np.empty(len(places), np.uint32)
        marks[slots] = fingerprints(distinct)
        arrays = {"keys": keys, "has_key": known.astype(np.uint8), "starts": starts, "levels": index.sizes,
                  "bits": index.bits, "fingerprints": marks, "places": by_slot}
        finish_file(self.out, self.size, arrays, width=self.width)
        return int(starts[-1])


class Shard(ArrayFile):
    """A shard file opened for keyed access; only the parts asked for are read."""

    def __init__(self, uri: str):
        super().__init__(uri)
        self.width = self.about["width"]
        self.index = KeyIndex(self.array("levels"), self.array("bits"))
        self.starts, self.marks, self.places = self.array("starts"), self.array("fingerprints"), self.array("places")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document in the shard, -1 where it has none."""
        keys = keys.astype(np.int64).view(np.uint64)
        slots = self.index.slots(keys)
        found = slots >= 0
        found[found] = self.marks[slots[found]] == fingerprints(keys[found])
        return np.where(found, self.places[np.where(found, slots, 0)] if len(self.places) else -1, -1)

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at a place."""
        start, end = self.starts[place:place + 2].tolist()
        return np.frombuffer(self.read(start * self.width, (end - start) * self.width), f"<u{self.width}")


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and write shard files; returns ``path, n_tokens, start`` for each, in key order.

    Ids are those of the tokenizers library without special tokens, followed by
    ``end_id``; null and empty texts have only that. Repeated keys keep their
    rows, side by side; null keys come first. ``start`` is the number of ids in
    all earlier shards. The list has one row for each file.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "token-files")

    def write(batches):
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            encoder, width = library_encoder(tokenizer_path)
            if writer is None:
                path, first = f"{folder}/{uuid.uuid4().hex}.tokens", batch.column(0)[0].as_py()
                writer = ShardWriter(path, width)
            end, at = end_id.to_bytes(width, "little"), 0
            for group in in_groups(batch.column(1).to_pylist()):
                writer.add(batch.column(0)[at:at + len(group)], [ids + end for ids in encoder.encode_texts(group)])
                at += len(group)
        if writer is not None:
            yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.int64()), "path": [path], "n_tokens": [writer.close()]})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    written = (rows.repartitionByRange("id").sortWithinPartitions("id")
               .mapInArrow(write, "first long, path string, n_tokens long").collect())
    written.sort(key=lambda row: (row.first is not None, row.first))
    starts = np.concatenate([[0], np.cumsum([row.n_tokens for row in written])]).tolist()
    return spark.createDataFrame([(row.path, row.n_tokens, start) for row, start in zip(written, starts)],
                                 "path string, n_tokens long, start long")


def read_documents(shards: DataFrame) -> DataFrame:
    """Read every document back through its shard's key index.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the ids before the document
    in the whole corpus, its own number of ids, and their checksum as
    little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(path)
                keys, known = shard.array("keys"), shard.array("has_key") == 1
                places = np.arange(len(keys))
                found = shard.find(keys[known])
                # A repeated key leads to its first document; the others follow it.
                again = places[known] - found
                if (found < 0).any() or (keys[found] != keys[known]).any():
                    raise ValueError(f"{path}: the key index doesn't match the keys")
                places[known] = found + again
                for at in range(0, len(keys), 10_000):
                    part = places[at:at + 10_000]
                    sums = [zlib.crc32(shard.ids(place).astype("<u4").tobytes()) for place in part.tolist()]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[at:at + 10_000], mask=~known[at:at + 10_000]), pa.array(shard.starts[part] + start),
                        pa.array(shard.starts[part + 1] - shard.starts[part]), pa.array(sums, pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = max(1, shards.count())
    return shards.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
