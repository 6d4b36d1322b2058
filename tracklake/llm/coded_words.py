"""The words of Arrow text columns as places in a dictionary, split and encoded by Arrow's own kernels."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.llm.words import blocks, text_bytes

BLOCK_BYTES = 2_000_000


@dataclass
class CodedWords:
    """The words of rows ``first`` to ``last`` (exclusive) of a column.

    Word ``k`` is ``words[codes[k]]``, and row ``first + r`` has words ``bounds[r]`` to
    ``bounds[r + 1]``. ``words`` may hold entries that no code names.
    """

    first: int
    last: int
    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sums(self) -> np.ndarray:
        """The CRC-32 of each entry of ``words``, as UTF-8."""
        return np.fromiter(map(zlib.crc32, self.words.cast(pa.binary()).to_pylist()), np.uint32, len(self.words))

    @cached_property
    def sizes(self) -> np.ndarray:
        """The bytes in each entry of ``words``."""
        return pc.binary_length(self.words).to_numpy(zero_copy_only=False).astype(np.int64)

    def owners(self) -> np.ndarray:
        """The row of each word, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


def coded_words(texts: pa.Array, separators: str) -> Iterator[CodedWords]:
    """The words between matches of the pattern ``separators``, A-Z in lower case, block by block in row order.

    Null and empty texts have no words. A text longer than a block is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for first, last in blocks(text_bytes(texts)[1], BLOCK_BYTES):
        parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts.slice(first, last - first), "")), separators)
        bounds = parts.offsets.to_numpy().astype(np.int64)
        coded = pc.list_flatten(parts).dictionary_encode()
        codes, bounds = coded.indices.to_numpy(), bounds - bounds[0]
        empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
        if empty >= 0:  # before a separator at the front and after one at the end
            kept = codes != empty
            codes, bounds = codes[kept], np.append(0, np.cumsum(kept))[bounds]
        yield CodedWords(first, last, coded.dictionary, codes, bounds)
