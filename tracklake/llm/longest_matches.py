"""Byte-level BPE by longest matches: exact merges in time linear in a piece's length.

A sequence of tokens is what merging gives exactly when each two neighbours stay apart
when they are merged alone. So a piece is walked from its front with the longest token
that matches there and can stand after the last one; where none can, the last one gives
way to a shorter one. A place that failed once is never reached again. An Aho-Corasick
automaton finds the longest match at every place in one pass over the piece. Most
pieces need no way back, so the longest matches from front to end are tried first.

Text in Latin letters is cut into pieces by the published split pattern, any other by the
tokenizers library itself, as the two may know letters of different Unicode versions.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.byte_pairs import SPLIT_PATTERN
from tracklake.llm.text_pieces import PieceCache, encode_joined, in_groups

CACHED_PARTS = 800_000
LATIN_END = "\u0250"
GROUP = 1_000_000  # characters encoded together


def written_bytes() -> dict[str, int]:
    """The character that stands for each byte in tokenizers files of this kind: visible ones for themselves."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


class LongestMatches:
    """Encoder and decoder for a tokenizers file with a byte-level BPE model."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            about = json.load(file)
        self.split, self.split_latin = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str, regex.compile(SPLIT_PATTERN).findall
        vocabulary, merges = about["model"]["vocab"], about["model"]["merges"]
        added = {token["content"]: token["id"] for token in about["added_tokens"]}
        size = 1 + max([*vocabulary.values(), *added.values()])
        # When each token was made, and from which two. Single bytes are there from the start.
        self.made, self.left, self.right = [-1] * size, list(range(size)), list(range(size))
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            token, pair = vocabulary[first + second], (vocabulary[first], vocabulary[second])
            if self.made[token] >= 0 or max(self.made[part] for part in pair) >= rank:
                raise ValueError(f"{path}: merges must make each token once, after its parts")
            self.made[token], self.merged[pair] = rank, rank
            self.left[token], self.right[token] = pair
        self.fits = lru_cache(maxsize=1 << 20)(self._fits)
        self._index(vocabulary)
        code = written_bytes()
        self.written = str.maketrans({byte: char for char, byte in code.items()})
        texts = {number: bytes(code[c] for c in token) for token, number in vocabulary.items()}
        texts |= {number: content.encode() for content, number in added.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split if added else None
        self.special_ids = {content: np.uint32(number).tobytes() for content, number in added.items()}
        # Decoding copies each token's bytes from one string, where an offset table says that it stands.
        self.offsets = np.cumsum([0] + [len(texts.get(number, b"")) for number in range(size)])
        self.data = np.frombuffer(b"".join(texts.get(number, b"") for number in range(size)), np.uint8)
        self.spaced = np.zeros(size, bool)
        self.spaced[[number for number, text in texts.items() if text.startswith(b" ")]] = True
        self.cache = PieceCache(lambda parts: encode_joined(parts, self._encode_lines, self.spaced), CACHED_PARTS)

    def _index(self, vocabulary: dict[str, int]) -> None:
        """Automata over the tokens and their reverse, and for each token the next shorter one at the same place."""
        self.whole, self.shorter = {}, [-1] * len(self.made)
        self.ahead, self.behind = ahocorasick.Automaton(), ahocorasick.Automaton()
        for token, number in sorted(vocabulary.items(), key=lambda item: self.made[item[1]]):
            # Some tokens never come out of merging, as their bytes merge in another way first.
            if self.made[number] < 0 or self._fits(self.left[number], self.right[number], made_by=self.made[number]):
                self.whole[token] = number
                self.ahead.add_word(token, number)
                self.behind.add_word(token[::-1], number)
        for token, number in self.whole.items():
            self.shorter[number] = next((self.whole[token[:end]] for end in range(len(token) - 1, 0, -1) if token[:end] in self.whole), -1)
        self.sizes = [0] * len(self.made)
        for token, number in self.whole.items():
            self.sizes[number] = len(token)
        self.ahead.make_automaton()
        self.behind.make_automaton()

    def _fits(self, first: int, second: int, made_by: int = -1) -> bool:
        """Whether two tokens stay apart when their bytes are merged; ``made_by`` is a merge of the two to leave out.

        Follows the tokens at the seam back through time. Any pair that stood there
        together must not have had a merge that was due before either changed.
        """
        until = len(self.merged)
        while True:
            rank = self.merged.get((first, second), until)
            if rank < until and rank != made_by:
                return False
            if self.made[first] > self.made[second]:
                until, first = self.made[first], self.right[first]
            elif self.made[second] >= 0:  # of equal merges the one further left comes first
                until, second = self.made[second] + 1, self.left[second]
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of a piece, written with one character for each byte."""
        if piece in self.whole:
            return [self.whole[piece]]
        size, sizes, shorter, fits = len(piece), self.sizes, self.shorter, self.fits
        tokens = [token for _, token in self.ahead.iter_long(piece)]
        if sum([sizes[token] for token in tokens]) == size and all(map(fits, tokens, tokens[1:])):
            return tokens
        longest, dead = np.full(size, -1, np.int32) if size > 1000 else [-1] * size, bytearray(size + 1)
        for end, token in self.behind.iter(piece[::-1]):  # at each place the longest comes first
            if longest[size - 1 - end] < 0:
                longest[size - 1 - end] = token
        tokens = []
        place, token = 0, int(longest[0])
        while place < size:
            while token >= 0 and (dead[place + sizes[token]] or (tokens and not fits(tokens[-1], token))):
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                place += sizes[token]
                token = int(longest[place]) if place < size else -1
            elif tokens:
                dead[place] = 1
                token = tokens.pop()
                place -= sizes[token]
                token = shorter[token]
            else:
                raise ValueError("the vocabulary lacks a token for some byte")
        return tokens

    def _pieces(self, line: str) -> list[str]:
        """The line's pieces, with one character for each byte."""
        if max(line, default="") < LATIN_END:
            return [piece.encode().decode("latin-1").translate(self.written) for piece in self.split_latin(line)]
        return [piece for piece, _ in self.split(line)]

    def _encode_lines(self, lines: list[str]) -> list[np.ndarray]:
        return [np.array([token for piece in self._pieces(line) for token in self.encode_piece(piece)], np.uint32) for line in lines]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; nothing for null and empty texts.

        Added tokens that a text spells out get their own ids, as in the tokenizers library.
        """
        out = self.cache.encode_texts(texts)
        for place, text in enumerate(texts):
            if self.special and text and any(content in text for content in self.special_ids):
                parts = self.special(text)  # every second one is an added token
                ids = self.cache.encode_texts(parts[::2])
                out[place] = b"".join(ids[k // 2] if k % 2 == 0 else self.special_ids[part] for k, part in enumerate(parts))
        return out

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that aren't UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4")
        starts, sizes = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        before = np.cumsum(sizes) - sizes
        return self.data[np.repeat(starts - before, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def longest_matches(path: str) -> LongestMatches:
    """The encoder for a tokenizers file, built once in each worker process."""
    return LongestMatches(path)


def match_digests(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and describe both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256, is_exact``; the last says whether the
    decoded text is the given one. Null counts as empty; repeated rows give repeated results.
    ``tokenizer_path`` must exist on every machine.
    """
    def digest(batches):
        for batch in batches:
            coder, at = longest_matches(tokenizer_path), 0
            for group in in_groups(batch.column(1).to_pylist(), GROUP):
                ids = coder.encode(group)
                decoded = [coder.decode(each) for each in ids]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(group)), pa.array([len(each) // 4 for each in ids], pa.int64()),
                    pa.array([hashlib.sha256(each).hexdigest() for each in ids]), pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded]),
                    pa.array([text == (given or "") for text, given in zip(decoded, group)]),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "is_exact"])
                at += len(group)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(digest, f"doc_id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string, is_exact boolean")
