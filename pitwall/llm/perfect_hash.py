"""A minimal perfect hash: every known key has a slot of its own, and no slot stays empty."""

from __future__ import annotations

import numpy as np


def distinct_keys(keys: np.ndarray) -> np.ndarray:
    """The distinct rows of an array of 128-bit keys, given as two unsigned 64-bit columns."""
    ordered = keys[np.lexsort((keys[:, 1], keys[:, 0]))]
    new = np.ones(len(ordered), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    return ordered[new]


class SlotTable:
    """Slots 0 to n - 1 for n distinct 128-bit keys.

    At each level the keys left are dealt to twice as many places. Keys alone on
    their place stay there; the others go on to the next level. A key's slot is
    the number of taken places before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = keys, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[places]]
        self.keys = np.empty_like(keys)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] + np.uint64(2 * level + 1) * keys[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.levels):
            places = self._places(keys[open_], level, len(alone))
            here = alone[places]
            slots[open_[here]] = ranks[places[here]]
            open_ = open_[~here]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; -1 for keys that are not in the table."""
        slots = self._slots(keys)
        if len(self.keys):
            slots[(self.keys[slots] != keys).any(axis=1)] = -1
        return slots
