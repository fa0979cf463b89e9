"""Words of whole texts as numpy arrays of positions and fingerprints.

A slice of texts is laid out as one buffer of UTF-8 bytes, with a line break
after each text. All functions work on such a buffer without a Python loop
over words, so their cost is a few nanoseconds a byte and their memory is
bounded by the slice, except that a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together until they have this many bytes.
SLICE_BYTES = 1 << 19

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\v\f\r"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Row offset and UTF-8 texts of consecutive rows; a null is an empty text."""
    texts = batch.column(column).cast(pa.binary())
    sizes = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]), dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield at, [t or b"" for t in texts.slice(at, end - at).to_pylist()]
        at = end


def byte_table(members: bytes) -> np.ndarray:
    """True at each byte value that is in members."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand.

    What a single very long text needs beyond ``KEPT`` is let go after use.
    """

    KEPT = 2 * SLICE_BYTES

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def take(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = self.up, self.down
        while len(up) < n:
            step_up, step_down = (np.uint64(pow(x, len(up), 1 << 64)) for x in (self.base, self.inverse))
            up, down = np.concatenate([up, up * step_up]), np.concatenate([down, down * step_down])
            if len(up) <= self.KEPT:
                self.up, self.down = up, down
        return up[:n], down[:n]


_BYTES, _WORDS = Powers(0xD1342543DE82EF95), Powers(0xAF251AF3B0F025B5)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BLANK = byte_table(BLANKS)


class Words:
    """The words of a slice of texts.

    start, end: byte offsets in data. text: number of the text of each word.
    first: index of the first word of each text, with the total at the end.
    """

    def __init__(self, texts: list[bytes], blank: np.ndarray = _BLANK) -> None:
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(blank[self.data], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.text_end = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.concatenate([[0], np.searchsorted(self.start, self.text_end)])
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self._summed: tuple[np.ndarray | None, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self.start)

    def fingerprints(self, fold: np.ndarray | None = None, first: int | None = None, after: int = 0) -> np.ndarray:
        """64-bit fingerprint of each word's bytes.

        fold maps each byte value to another beforehand. first: only so many
        bytes of each word (longer than some words; mask those). after: so
        many bytes beyond its end as well.
        """
        end = self.end + after if first is None else np.minimum(self.start + first, len(self.data))
        return self.prints_between(self.start, end, fold)

    def prints_between(self, start: np.ndarray, end: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
        """64-bit fingerprint of the bytes from each start to its end."""
        sums, down = self._sums(fold)
        return mix((sums[end] - sums[start]) * down[start])

    def _sums(self, fold: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        up, down = _BYTES.take(len(self.data) + 1)
        if self._summed is None or self._summed[0] is not fold:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((_BYTE_VALUES if fold is None else _BYTE_VALUES[fold])[self.data] * up[:-1], out=sums[1:])
            self._summed = (fold, sums)
        return self._summed[1], down

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes of data in each text."""
        total = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(np.concatenate([[0], total[self.text_end]]))


def window_fingerprints(words: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of each run of width consecutive words, text bounds ignored."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    up, down = _WORDS.take(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(words) - width + 1])


def whole_windows(words: Words, width: int) -> np.ndarray:
    """Indexes of the words at which a window of width words of one text starts."""
    n = max(0, len(words) - width + 1)
    return np.flatnonzero(words.text[:n] == words.text[width - 1 :][:n])
