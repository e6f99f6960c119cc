"""A minimal perfect hash over 128-bit keys, built and probed with whole arrays.

Level by level, each key not yet placed hashes to one bit of a bitmap; keys alone on
their bit are placed there, the others go on to the next level.  A key's slot is the
number of set bits before its own, so n keys fill slots 0 to n - 1 and a probe reads
a few bits whatever the number of keys.
"""

from __future__ import annotations

import numpy as np

_SPREAD = 2  # bits for each key that a level still has to place


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each row of ``keys``, two unsigned 64-bit columns."""
    with np.errstate(over="ignore"):
        x = keys[:, 0] + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) & 0xFFFFFFFFFFFFFFFF)
        for column in (keys[:, 1], np.uint64(0)):
            x = (x ^ column ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            x ^= x >> np.uint64(31)
    return x


class PerfectHash:
    """``levels`` holds one boolean bitmap for each level, ``before`` the set bits ahead of each bit."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before, total = [], 0
        for bits in levels:
            self.before.append(total + np.cumsum(bits) - bits)
            total += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must differ from each other."""
        levels = []
        while len(keys):
            size = max(8, _SPREAD * len(keys))
            at = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for keys that were not in the build."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = (mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[left[hit]] = before[at[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> bytes:
        head = np.array([len(self.levels), *map(len, self.levels)], "<u4").tobytes()
        return head + b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, "<u4", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<u4", n, 4), 4 * (n + 1), []
        for size in sizes.tolist():
            width = -(-size // 8)
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, width, at), count=size).astype(bool))
            at += width
        return cls(levels)
