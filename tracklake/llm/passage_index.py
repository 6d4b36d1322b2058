"""A compressed full-text index over word sequences: wavelet matrix and backward search.

The suffixes are sorted by their first ``length`` symbols only, which is enough
to search for patterns up to that length. All operations work on arrays of
patterns at once.
"""

from __future__ import annotations

import numpy as np


class BitRank:
    """Packed bits that count the ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class PassageIndex:
    """Finds all places of word sequences in ``text``, an array of symbols from 1; 0 separates passages.

    ``values`` has a number for each place of the text; a search also gives the least
    one among the places found.
    """

    def __init__(self, text: np.ndarray, values: np.ndarray, length: int):
        self.length, size = length, len(text)
        ranks = {1: text.astype(np.int64)}
        while 2 * max(ranks) <= length:
            width = max(ranks)
            ranks[2 * width] = np.unique(self._joined(ranks[width], width), return_inverse=True)[1]
        order_key, class_key = self._prefixes(ranks, length), self._prefixes(ranks, length - 1)
        order = np.argsort(order_key, kind="stable")
        last = text[order - 1]
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Bounds of the runs that agree in one symbol less than a whole pattern: dropping a pattern's last symbol leads there.
        self.begin, self.end = self._runs(class_key[order])
        run = np.flatnonzero(np.append(True, np.diff(order_key[order]) != 0))
        self.least = np.repeat(np.minimum.reduceat(values[order], run), np.diff(np.append(run, size)))
        self.levels, self.zeros = [], []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit & 1).astype(np.uint8)
            self.levels.append(BitRank(ones))
            self.zeros.append(int(size - ones.sum()))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.first = np.zeros(len(self.counts), np.int64)
        begins = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
        self.first[last[begins]] = begins

    @staticmethod
    def _joined(ranks: np.ndarray, shift: int) -> np.ndarray:
        """Ranks of twice the sequences: each with the one ``shift`` places on."""
        follow = np.zeros_like(ranks)
        follow[:len(ranks) - shift] = ranks[shift:] + 1
        return ranks * (int(ranks.max()) + 2) + follow

    def _prefixes(self, ranks: dict[int, np.ndarray], length: int) -> np.ndarray:
        width = max(width for width in ranks if width <= length)
        return self._joined(ranks[width], length - width) if length > width else ranks[width]

    @staticmethod
    def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(begins, len(keys)))
        return np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of patterns with one more symbol in front."""
        both = np.concatenate([low, high])
        twice = np.concatenate([symbols, symbols])
        for bit, level, zeros in zip(reversed(range(len(self.levels))), self.levels, self.zeros):
            ones = level.ones(both)
            both = np.where(twice >> bit & 1, zeros + ones, both - ones)
        both = both + (self.counts[:-1] - self.first[:len(self.counts) - 1])[twice]
        return both[:len(low)], both[len(low):]

    def least_values(self, passages: list[np.ndarray]) -> list[np.ndarray]:
        """For every window of ``length`` symbols of each passage, the least value of the places where it occurs.

        A window that occurs nowhere gives the largest integer, as do those to its
        left that can only be found anew, so stream passages that are indexed.
        """
        sizes = np.array([len(each) for each in passages], np.int64)
        order = np.argsort(-sizes, kind="stable")
        ends = np.cumsum(sizes)
        flat = np.concatenate(passages) if passages else np.zeros(0, np.int64)
        windows = np.maximum(sizes - self.length + 1, 0)
        starts = np.cumsum(windows) - windows
        out = np.full(int(windows.sum()), np.iinfo(np.int64).max)
        low, high = np.zeros(len(order), np.int64), np.full(len(order), len(self.begin), np.int64)
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes[order], -step, "left"))  # passages of over ``step`` symbols
            rows = order[:live]
            low, high = low[:live], high[:live]
            if step >= self.length:
                known = low < high
                at = np.where(known, low, 0)
                low, high = np.where(known, self.begin[at], 0), np.where(known, self.end[at], 0)
            low, high = self.extend(flat[ends[rows] - 1 - step], low, high)
            if step >= self.length - 1:
                known = low < high
                place = starts[rows] + sizes[rows] - 1 - step
                out[place[known]] = self.least[low[known]]
        return np.split(out, np.cumsum(windows)[:-1]) if passages else []
