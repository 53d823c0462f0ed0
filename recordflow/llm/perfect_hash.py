"""Minimal perfect hashing: n known keys get the numbers 0 to n-1, from about 4 bits a key."""

from __future__ import annotations

import numpy as np

ROOM, LEVELS = 2, 64


def mixed(keys: np.ndarray, level: int = 0) -> np.ndarray:
    """Well spread unsigned 64-bit hashes of integers, different ones for each level."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers for keys, by levels of bits.

    On each level, keys that have a slot to themselves mark it, and the others move on to the
    next level.  The number of a key is the number of marked slots before its own.
    """

    def __init__(self, sizes: list[int], marks: np.ndarray):
        self.sizes, self.marks = sizes, marks
        self.before = np.cumsum(marks, dtype=np.int32) - marks

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct integer keys."""
        sizes, levels = [], []
        while len(keys):
            if len(sizes) == LEVELS:
                raise ValueError("keys must be distinct")
            sizes.append(ROOM * len(keys))
            slots = (mixed(keys, len(sizes)) % np.uint64(sizes[-1])).astype(np.int64)
            levels.append(np.bincount(slots, minlength=sizes[-1]) == 1)
            keys = keys[~levels[-1][slots]]
        return cls(sizes, np.concatenate([np.zeros(0, dtype=bool), *levels]))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of keys; -1, or that of another key, for unknown ones."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes, 1):
            slots = start + (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.marks[slots]
            found[open_[hit]] = self.before[slots[hit]]
            open_, start = open_[~hit], start + size
        return found

    def to_bytes(self) -> bytes:
        head = np.array([len(self.sizes), *self.sizes], dtype="<i8").tobytes()
        return head + np.packbits(self.marks).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, "<i8", 1)[0])
        sizes = np.frombuffer(data, "<i8", n, 8).tolist()
        bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=8 * (n + 1)), count=sum(sizes))
        return cls(sizes, bits.astype(bool))
