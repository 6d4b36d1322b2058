"""Elias-Fano coding of ascending integers, with vectorised search on the coded form.

The low bits of every value are packed; the high ones are a bit array with a one for
each value and a zero after each group of equal high parts. That takes about two bits
more per value than the low part.
"""

from __future__ import annotations

import numpy as np

_BYTES, _TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
# Where a byte has its n-th one, counted from 0, at n * 256 + byte; 0 where it has fewer.
_IN_BYTE = np.array([([bit for bit in range(8) if byte >> bit & 1][n:] or [0])[0] for n in range(8) for byte in range(256)], np.int64)


def _nth_one(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Where each word has its ``n``-th one, counted from 0."""
    n = n.astype(np.uint64)
    sums = words - (words >> np.uint64(1) & np.uint64(0x5555555555555555))
    sums = (sums & np.uint64(0x3333333333333333)) + (sums >> np.uint64(2) & np.uint64(0x3333333333333333))
    sums = (sums + (sums >> np.uint64(4)) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _BYTES  # each byte: the ones up to its end
    shift = np.bitwise_count((n * _BYTES | _TOPS) - sums & _TOPS) * np.uint64(8)  # the bytes that end before the one sought
    left = n - (sums << np.uint64(8) >> shift & np.uint64(255)) & np.uint64(7)
    return shift.astype(np.int64) + _IN_BYTE[(left << np.uint64(8) | words >> shift & np.uint64(255)).astype(np.int64)]


class EliasFano:
    """Coded distinct ascending values below 2**63; ``find`` gives places in the sequence, ``take`` values."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray | None = None, zeros: np.ndarray | None = None):
        self.size, self.low_bits, self.low, self.high, self.ones, self.zeros = size, low_bits, low, high, ones, zeros
        if ones is None:  # how many ones and zeros come before each word of the high bits
            count = np.bitwise_count(high).astype(np.int64)
            self.ones, self.zeros = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(64 - count))

    def arrays(self) -> dict[str, np.ndarray]:
        """What a file has to keep besides ``size`` and ``low_bits``, so that nothing is computed when it is mapped."""
        return {"low": self.low, "high": self.high, "ones": self.ones, "zeros": self.zeros}

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> "EliasFano":
        size = len(values)
        low_bits = max(0, (universe // max(size, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        spots = np.arange(size, dtype=np.int64) + (values >> np.uint64(low_bits)).astype(np.int64)
        length = size + (universe >> low_bits) + 2
        bits = np.zeros(-(-length // 64) * 64, np.uint8)
        bits[spots] = 1
        low = np.zeros(size * low_bits // 64 + 2, np.uint64)
        if low_bits:
            part, at = values & np.uint64((1 << low_bits) - 1), np.arange(size, dtype=np.int64) * low_bits
            shift = (at & 63).astype(np.uint64)
            np.bitwise_or.at(low, at >> 6, part << shift)
            over = np.flatnonzero(shift + np.uint64(low_bits) > 64)
            np.bitwise_or.at(low, (at[over] >> 6) + 1, part[over] >> (np.uint64(64) - shift[over]))
        return cls(size, low_bits, low, np.packbits(bits, bitorder="little").view(np.uint64))

    def _lows(self, places: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(places), np.uint64)
        at = places * self.low_bits
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        after = np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return (self.low[word] >> shift | after) & np.uint64((1 << self.low_bits) - 1)

    def _spots(self, number: np.ndarray, ones: bool) -> np.ndarray:
        """Where the high bits have their ``number``-th one or zero, counted from 1."""
        word = np.maximum(np.searchsorted(self.ones if ones else self.zeros, number, "left") - 1, 0)
        left = number - (self.ones if ones else self.zeros)[word]
        return word * 64 + _nth_one(self.high[word] if ones else ~self.high[word], left - 1)

    def _before(self, groups: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part than each group's: the ones before the group-th zero."""
        return np.where(groups > 0, self._spots(groups, False) - (groups - 1), 0)

    def take(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        high = self._spots(places + 1, True) - places
        return high << self.low_bits | self._lows(places).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 where the sequence doesn't have it."""
        if not self.size:
            return np.full(len(values), -1, np.int64)
        groups = values >> self.low_bits
        wanted = values.astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)
        low, end = self._before(groups), self._before(groups + 1)
        high = end.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            less = self._lows(middle) < wanted[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        found = low < end
        found[found] = self._lows(low[found]) == wanted[found]
        return np.where(found, low, -1)
