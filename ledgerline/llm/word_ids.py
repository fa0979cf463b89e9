"""Token ids of texts from the ids of their pieces, each piece worked out once.

Tokenizers that never join text across certain bounds give the same ids for a
text and for its pieces between these bounds in turn. The Python worker keeps the
ids of pieces, in bounded memory and across tasks, but not the pieces: these are
told apart by 64-bit keys. Two different pieces get the same ids by chance about
once in 10 trillion new pieces.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start[i], start[i]+1, ... (size[i] of them) for each i, in turn."""
    total = np.cumsum(size)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - total + size, size)


def piece_keys(pieces: list) -> np.ndarray:
    """A 64-bit key of each piece."""
    return np.fromiter(map(hash, pieces), np.int64, len(pieces)).view(np.uint64)


class WordIds:
    """Ids of pieces by an encoding function for many new pieces at once.

    A piece has one slot, given by its key. A newer piece takes the slot over, so a
    frequent piece that lost it is only encoded again.
    """

    #: Pieces kept at most (a power of two), and how many ids are kept before starting anew.
    SLOTS, MOST_IDS = 1 << 21, 8_000_000

    def __init__(self, encode: Callable[[list], list]) -> None:
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.key = ~np.arange(self.SLOTS, dtype=np.uint64)  # no key that belongs in the slot
        self.start, self.size = np.zeros(self.SLOTS, np.int32), np.zeros(self.SLOTS, np.int32)
        self.ids, self.used = np.empty(0, np.int32), 0

    def _learn(self, keys: np.ndarray, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of these pieces, all different, start, and how many each has."""
        found = self.encode(pieces)
        size = np.fromiter(map(len, found), np.int32, len(found))
        ends = self.used + np.cumsum(size, dtype=np.int64)
        if ends[-1] > len(self.ids):
            known = self.ids[: self.used]
            self.ids = np.empty(2 * int(ends[-1]), np.int32)  # takes memory only as far as it is filled
            self.ids[: self.used] = known
        self.ids[self.used : ends[-1]] = [x for f in found for x in f]
        self.used = int(ends[-1])
        slot = keys & np.uint64(self.SLOTS - 1)
        self.key[slot], self.start[slot], self.size[slot] = keys, ends - size, size
        return ends - size, size

    def of(self, keys: np.ndarray, pieces: Callable[[np.ndarray], list]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and how many each piece has; pieces gives those at some places, for new ones."""
        if self.used > self.MOST_IDS:
            self._clear()
        slot = keys & np.uint64(self.SLOTS - 1)
        start, size = self.start[slot], self.size[slot]
        new = np.flatnonzero(self.key[slot] != keys)
        if len(new):
            fresh, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            starts, sizes = self._learn(fresh, pieces(new[first]))
            start[new], size[new] = starts[which], sizes[which]
        return self.ids[spans(start, size)], size
