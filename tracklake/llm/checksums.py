"""CRC-32 sums of joined byte strings from the sums of their parts, for whole arrays at once."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np


@lru_cache(maxsize=32)
def _tables(power: int) -> np.ndarray:
    """What ``2**power`` zero bytes after a string do to its sum: a value for each of the sum's four bytes."""
    if power:
        half = _tables(power - 1)
        return _shifted(half, half)
    zero = zlib.crc32(b"\0")
    return np.array([[zlib.crc32(b"\0", byte << 8 * place) ^ zero for byte in range(256)] for place in range(4)], np.uint32)


def _shifted(sums: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return tables[0][sums & 255] ^ tables[1][sums >> 8 & 255] ^ tables[2][sums >> 16 & 255] ^ tables[3][sums >> 24]


def joined_crc32(first: np.ndarray, second: np.ndarray | int, length: np.ndarray | int) -> np.ndarray:
    """The sums of ``a + b`` from those of ``a`` and ``b`` (unsigned 32-bit) and the bytes in each ``b``."""
    out, left, power = first.copy(), np.broadcast_to(length, first.shape).copy(), 0
    while left.any():
        odd = np.flatnonzero(left & 1)
        out[odd] = _shifted(out[odd], _tables(power))
        left >>= 1
        power += 1
    return out ^ np.asarray(second, np.uint32)
