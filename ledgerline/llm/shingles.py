"""Multisets of word shingles, and which documents share them."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.words import Words, whole_windows, window_fingerprints

#: Bits of a shingle's fingerprint that are kept beside the number of its text.
KEPT_BITS = np.uint64(44)


def shingle_counts(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of text, shingle, count) of each distinct shingle, in this order.

    A shingle is ``width`` consecutive words. A text with fewer words is one
    shingle itself; a text without words has none.
    """
    words = Words(texts)
    prints = words.fingerprints()
    at = whole_windows(words, width)
    owners, found = [words.text[at]], [window_fingerprints(prints, width)[at]]
    for n in range(1, width):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            owners.append(short)
            found.append(window_fingerprints(prints, n)[words.first[short]])
    keys = np.sort((np.concatenate(owners).astype(np.uint64) << KEPT_BITS) | (np.concatenate(found) >> (np.uint64(64) - KEPT_BITS)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    start = np.flatnonzero(new)
    keys = keys[start]
    return (keys >> KEPT_BITS).astype(np.int64), keys & ((np.uint64(1) << KEPT_BITS) - np.uint64(1)), np.diff(np.append(start, len(new)))


def multiset_similarity(left: list[bytes], right: list[bytes], width: int) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of left[i] and right[i]: shared copies over all copies."""
    (t1, s1, n1), (t2, s2, n2) = shingle_counts(left, width), shingle_counts(right, width)
    key = lambda t, s: (t.astype(np.uint64) << KEPT_BITS) | s
    _, i, j = np.intersect1d(key(t1, s1), key(t2, s2), assume_unique=True, return_indices=True)
    shared = np.bincount(t1[i], np.minimum(n1[i], n2[j]), len(left))
    total = np.bincount(t1, n1, len(left)) + np.bincount(t2, n2, len(left)) - shared
    return np.divide(shared, total, out=np.zeros(len(left)), where=total > 0)
