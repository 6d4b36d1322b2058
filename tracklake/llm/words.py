"""Vectorised word splitting and hashing of Arrow text columns.

Texts are split on the bytes of their UTF-8 form and every word gets a 64-bit
hash, all with numpy over blocks of half a megabyte, so no Python object is
made per word and the arrays beside a block stay small. Separators are ASCII, which makes splitting on bytes equal to
splitting on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def byte_codes(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte, 0 for separators; A-Z share the codes of a-z when folding."""
    source = np.arange(256)
    if fold_case:
        source[65:91] += 32
    codes = mix((source + 1).astype(np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[list(separators)] = 0
    return codes


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """The words of rows ``first`` to ``last`` (exclusive) of a column.

    ``data`` holds the rows' bytes; word ``k`` is ``data[starts[k]:ends[k]]`` with
    hash ``codes[k]``, and row ``first + r`` has words ``bounds[r]`` to ``bounds[r + 1]``.
    """

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The row of each word, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES, most_rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` bytes; a longer text is a block of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, rows, first + most_rows)
        yield first, last
        first = last


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True) -> Iterator[Words]:
    """The words of a text column, block by block, in row order. Rows without words have none."""
    data, offsets = text_bytes(texts)
    table = byte_codes(separators, fold_case)
    for first, last in blocks(offsets):
        part = data[offsets[first]:offsets[last]]
        begins = (offsets[first:last + 1] - offsets[first]).astype(np.int64)
        size = 1 << max(BLOCK_BYTES, len(part)).bit_length()
        up, down = _powers(size)
        values = table[part]
        edge = np.zeros(len(part) + 1, np.int8)
        inside = (values != 0).view(np.int8)
        edge[:-1] = inside
        edge[1:] -= inside
        # edge is 1 where a word begins and -1 after its end; rows that touch need both at their seam.
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        seams = begins[1:-1]
        seams = seams[(seams > 0) & (seams < len(part))]
        seams = np.unique(seams[(inside[seams] & inside[seams - 1]) == 1]) if len(seams) else seams
        if len(seams):
            starts, ends = np.sort(np.append(starts, seams)), np.sort(np.append(ends, seams))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values * up[:len(part)], out=sums[1:])
        codes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(first, last, part, starts, ends, codes, np.searchsorted(starts, begins))


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive codes; one entry for each start that leaves room."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    out, done, power, width, factor = None, 0, codes, 1, _GRAM_BASE
    while True:
        if size & width:  # a run of the bits so far, followed by a run of this width
            out = power if out is None else out[:len(codes) - done - width + 1] * np.uint64(factor) + power[done:]
            done += width
        if done == size:
            return mix(out)
        power = power[:-width] * np.uint64(factor) + power[width:]
        width, factor = width * 2, factor * factor % 2**64


def room(words: Words, size: int) -> np.ndarray:
    """Whether a run of ``size`` words that starts at each word ends in the same row."""
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return np.arange(len(words.codes)) + size <= last
