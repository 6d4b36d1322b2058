"""A minimal perfect hash over 64-bit keys, built and queried with numpy.

Each level is a bit array in which a key takes the bit it hashes to if no other
key wants it; the rest try the next level. A key's slot is the number of set bits
before its own, so ``n`` keys fill slots 0 to ``n - 1`` with about three bits each.
A key that wasn't in the set may still find a slot: compare a stored fingerprint.
"""

from __future__ import annotations

import numpy as np

from tracklake.llm.words import mix


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = mix(np.array([level + 1], np.uint64))[0]
    return (mix(keys ^ salt) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 further bits of each key."""
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


class KeyIndex:
    """``sizes`` are the levels' lengths in bits, ``bits`` their packed bits one after another."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> "KeyIndex":
        """Index distinct keys (unsigned 64-bit)."""
        sizes, levels, level = [], [], 0
        while len(keys):
            size = -(-len(keys) * 3 // 2 // 8) * 8 + 8
            at = _positions(keys, level, size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone))
            keys, level = keys[~alone[at]], level + 1
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint8))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where no level has it."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = _positions(keys[left], level, size) + self.starts[level]
            byte, bit = self.bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> (np.uint8(7) - bit)) & 1 == 1
            earlier = np.bitwise_count(byte >> (np.uint8(8) - bit).clip(0, 7) * (bit > 0)) * (bit > 0)
            out[left[hit]] = (self.before[at >> 3] + earlier)[hit]
            left = left[~hit]
            if not len(left):
                break
        return out
