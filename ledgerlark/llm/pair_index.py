"""A minimal perfect hash: numbers n distinct keys from 0 to n - 1 in a few bytes each.

Keys are hashed into a level with more slots than keys. Those alone in their slot stay; the
others go on to the next, smaller level. A key's number is how many slots are taken before its own.
"""

from __future__ import annotations

import numpy as np


def spread(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
    """A slot for every key, different for each level."""
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(slots)).astype(np.int64)


class PairIndex:
    """``numbers`` gives each key its place; ``keys`` holds the keys in that order, so that strangers are recognised."""

    def __init__(self, keys: np.ndarray):
        taken, self.slots, rest = [], [], keys
        while len(rest):
            size = 2 * len(rest) + 1
            slot = spread(rest, len(self.slots), size)
            alone = np.bincount(slot, minlength=size) == 1
            taken.append(alone)
            self.slots.append(size)
            rest = rest[~alone[slot]]
        flags = np.concatenate([*taken, [False]])
        self.rank = np.where(flags, np.cumsum(flags) - 1, -1).astype(np.int32)
        self.keys = np.full(len(keys), -1, dtype=np.int64)
        self.keys[self._places(keys)] = keys

    def _places(self, keys: np.ndarray) -> np.ndarray:
        found, start = np.full(len(keys), -1, dtype=np.int64), 0
        for level, size in enumerate(self.slots):
            open_keys = np.flatnonzero(found < 0)
            found[open_keys] = self.rank[start + spread(keys[open_keys], level, size)]
            start += size
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for keys that the index wasn't built from."""
        found = self._places(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
