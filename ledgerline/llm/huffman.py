"""Canonical, length-limited Huffman codes, written and read many symbols at a time."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.word_ids import spans


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Bits of each symbol's code, at most ``most``; 0 for symbols that never occur.

    Package-merge: the cheapest pairs of each level join the symbols of the
    next, and a symbol's length is how often it is among the cheapest at the
    end.
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    lengths = np.zeros(len(counts), np.int64)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    if len(symbols) > 1 << most:
        raise ValueError(f"{len(symbols)} symbols need more than {most} bits")
    weight = counts[symbols].astype(np.float64)
    row, levels = weight, []
    for _ in range(most):
        order = np.argsort(row, kind="stable")
        levels.append(order < len(symbols))  # in order of weight: a symbol itself, or a package
        row = row[order]
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        row = np.concatenate([weight, packages])
    take, depth = 2 * len(symbols) - 2, np.zeros(len(symbols), np.int64)
    for own in reversed(levels):
        n = int(own[:take].sum())
        depth[:n] += 1
        take = 2 * (take - n)
    lengths[symbols] = depth
    return lengths


class Code:
    """The canonical code of the given lengths: by length, then by symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.length = lengths.astype(np.uint8)
        self.most = max(int(lengths.max(initial=0)), 1)
        symbols = np.lexsort([np.arange(len(lengths)), lengths])
        symbols = symbols[lengths[symbols] > 0]
        room = np.int64(1) << (self.most - lengths[symbols])
        first = np.cumsum(room) - room
        self.code = np.zeros(len(lengths), np.uint64)
        self.code[symbols] = (first >> (self.most - lengths[symbols])).astype(np.uint64)
        # What the next bits stand for: the symbol, and the length of its code in the lowest 5 bits.
        self.table = np.zeros(1 << self.most, np.int64)
        self.table[: int(room.sum())] = np.repeat(symbols << 5 | lengths[symbols], room)

    def write(self, symbols: np.ndarray, counts: np.ndarray, block: int) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The bits of consecutive lists of symbols, each list from a new byte on.

        Returns the bytes, the byte at which each list starts (and the end),
        and the bit, counted from its list's start, at which each block of
        ``block`` symbols starts, for all lists in turn.
        """
        size = self.length[symbols].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        last = np.cumsum(counts)
        start = ends[last - counts]
        n_bytes = (ends[last] - start + 7) // 8
        at_byte = np.concatenate([[0], np.cumsum(n_bytes)])
        bit = ends[:-1] + np.repeat(at_byte[:-1] * 8 - start, counts)
        # A code touches at most two words of 32 bits; bits of different codes never meet, so sums join them.
        word, shift = bit >> 5, (64 - size - (bit & 31)).astype(np.uint64)
        placed = self.code[symbols] << shift
        n_words = int(at_byte[-1]) // 4 + 2
        total = np.zeros(n_words + 1, np.uint64)
        if len(word):
            new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            total[word[new]] += np.add.reduceat(placed >> np.uint64(32), new)
            total[word[new] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), new)
        blocks = (counts + block - 1) // block
        first = spans(np.zeros(len(counts), np.int64), blocks) * block + np.repeat(last - counts, blocks)
        return total.astype(">u4").tobytes()[: int(at_byte[-1])], at_byte, ends[first] - np.repeat(start, blocks)

    def read(self, data: bytes, bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Symbols of blocks that start at the given bits of data and hold so many symbols; all blocks advance together."""
        padded = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        ahead = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]  # 32 bits from each byte on
        order = np.argsort(-counts, kind="stable")
        at, left = bits[order].astype(np.int64), counts[order]
        goes = np.concatenate([[0], np.cumsum(counts)])[:-1][order]
        out = np.empty(int(counts.sum()), np.int32)
        drop, mask = 32 - self.most, (1 << self.most) - 1
        live = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), "left")  # blocks with more than k symbols
        for k, n in enumerate(live.tolist()):
            own = at[:n]
            found = self.table[(ahead[own >> 3] >> (drop - (own & 7))) & mask]
            out[goes[:n] + k] = found >> 5
            own += found & 31
        return out
