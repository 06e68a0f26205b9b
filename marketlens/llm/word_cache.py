"""Token ids of words met before, kept by a Python worker between batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ranges ``start .. start + length``."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class WordCache:
    """Ids by 64-bit word name, in a table with one place for each name's low bits.

    A new word takes the place of an older one with the same low bits, and all
    are forgotten beyond ``pool_limit`` ids, so memory is bounded.
    """

    def __init__(self, slots: int = 1 << 21, pool_limit: int = 1 << 23) -> None:
        self.slots, self.pool_limit = slots, pool_limit
        self._clear()

    def _clear(self) -> None:
        # a free place holds a name that belongs to another one
        self.names = ~np.arange(self.slots, dtype=np.uint64)
        self.starts = np.zeros(self.slots, np.int32)
        self.counts = np.zeros(self.slots, np.int32)
        self.pool = np.zeros(0, np.int32)

    def encode(
        self, names: np.ndarray, encode_words: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all named words in order, and the number of ids of each.

        ``encode_words`` gets, for words not yet known, a position in ``names``
        each, and returns their ids and numbers of ids.
        """
        if len(self.pool) > self.pool_limit:
            self._clear()
        place = (names & np.uint64(self.slots - 1)).astype(np.int64)
        starts, counts = self.starts[place].astype(np.int64), self.counts[place].astype(np.int64)
        missing = np.flatnonzero(self.names[place] != names)
        if len(missing):
            new, first, which = np.unique(names[missing], return_index=True, return_inverse=True)
            ids, new_counts = encode_words(missing[first])
            new_starts = len(self.pool) + np.cumsum(new_counts) - new_counts
            self.pool = np.concatenate([self.pool, ids.astype(np.int32)])
            starts[missing], counts[missing] = new_starts[which], new_counts[which]
            taken, winner = np.unique(place[missing[first]], return_index=True)
            self.names[taken] = new[winner]
            self.starts[taken] = new_starts[winner]
            self.counts[taken] = new_counts[winner]
        return self.pool[ranges(starts, counts)], counts
