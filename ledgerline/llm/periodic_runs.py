"""Stretches of a text that repeat one sequence of words over and over, and the text without the repetitions.

A run is a stretch of words with a period: words so far apart are equal. It is at
least two periods and ``SHORTEST`` words long, has no smaller period, and no word
beside it continues it.

Runs are maximal pairs: two places from which the same words follow, with
different words before and after. The suffixes of a text are sorted, and the tree
of their common beginnings is walked from the longest to the shorter ones. Each node
keeps its places in order, with the class of words to their left. When two nodes are
joined, a pair with different words on the left is maximal, and if the distance is
not larger than the common beginning, it is a run. A run's two places have none of
their node between them, so only neighbours are compared: a text of n words takes
time in proportion to n times a power of log n, also if it is one word repeated.

Beginnings of less than half of SHORTEST words give no run, so texts that repeat
none of that length are left as they are.

Words are separated by white space. Null and empty texts have no words and no runs.
Rows are independent, also those with equal or null ids. No rows give no rows. Other
columns are ignored.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.words import Words, text_slices, whole_windows, window_fingerprints

SHORTEST = 12


def sort_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and each suffix's place in that order.

    The last number must occur once. Suffixes are sorted by 1, 2, 4, ... numbers,
    each time only those that are still equal.
    """
    order = np.argsort(ids, kind="stable")
    slots, key = np.arange(len(ids)), ids[order]
    rank, step = np.zeros(len(ids), np.int64), 1
    while len(slots):
        new = np.ones(len(slots) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        first = np.flatnonzero(new[:-1])
        rank[order[slots]] = np.repeat(slots[first], np.diff(np.append(first, len(slots))))
        slots = slots[~(new[:-1] & new[1:])]
        at = order[slots]
        key = rank[at] * len(ids) + rank[at + step] if len(at) else at
        by_key = np.argsort(key, kind="stable")
        order[slots], key = at[by_key], key[by_key]
        step *= 2
    return order, rank


def common_beginnings(ids: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each suffix in order, how many numbers it shares with the one before."""
    values, before = ids.tolist(), np.full(len(ids), -1)
    before[order[1:]] = order[:-1]
    shared, n = [], 0
    for i, j in enumerate(before.tolist()):
        if j < 0:
            n = 0
        else:
            while values[i + n] == values[j + n]:
                n += 1
        shared.append(n)
        n = max(n - 1, 0)
    found = np.zeros(len(ids), np.int64)
    found[rank] = shared
    return found


def maximal_pairs(ids: np.ndarray, shortest: int) -> dict[tuple[int, int], int]:
    """Period of each run in ids, by its start and length. The last number must occur once."""
    order, rank = sort_suffixes(ids)
    shared = common_beginnings(ids, order, rank)
    left = [-1, *ids[:-1].tolist()]
    runs: dict[tuple[int, int], int] = {}

    def join(a: tuple[list[int], int | None], b: tuple[list[int], int | None], depth: int) -> tuple[list[int], int | None]:
        """Both nodes in one: (places in order, the word left of all of them or None if they differ)."""
        (many, word), (few, other) = (a, b) if len(a[0]) >= len(b[0]) else (b, a)
        if word is None or word != other:
            for i in few:
                k = bisect(many, i)
                for j in many[max(k - 1, 0) : k + 1]:
                    period = abs(i - j)
                    if period <= depth and period + depth >= shortest and left[i] != left[j]:
                        run = (min(i, j), period + depth)
                        runs[run] = min(period, runs.get(run, period))
        for i in few:
            insort(many, i)
        return many, word if word == other else None

    least = -(-shortest // 2)
    inside = np.append(shared >= least, False)
    for a, b in np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist():
        open_nodes: list[tuple[int, tuple]] = []
        for start, depth in zip(order[a : b + 1].tolist(), [*shared[a + 1 : b + 1].tolist(), 0], strict=True):
            node = ([start], left[start])
            while open_nodes and open_nodes[-1][0] >= depth:
                above, parts = open_nodes.pop()
                node = join(parts, node, above)
            open_nodes.append((depth, node))
    return runs


def _repeating(words: Words, prints: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the texts that hold some run of width words twice."""
    at = whole_windows(words, width)
    text = words.text[at].astype(np.uint64)
    keys = np.sort((text << np.uint64(40)) | (window_fingerprints(prints, width)[at] >> np.uint64(24)))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


def find_runs(texts: list[bytes], shortest: int = SHORTEST) -> dict[int, list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text that has any, by start and period."""
    words = Words(texts)
    prints, found = words.fingerprints(), {}
    for k in _repeating(words, prints, -(-shortest // 2)).tolist():
        _, ids = np.unique(prints[words.first[k] : words.first[k + 1]], return_inverse=True)
        runs = maximal_pairs(np.append(ids, len(ids)), shortest)
        if runs:
            found[k] = sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda run: (run[0], run[2]))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """words without those that lie in a run after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, runs, collapsed) of each row of documents (doc_id, text).

    runs are structs (start, length, period) in words, by start and period; collapsed
    is the text with each run cut to its first period, its words joined by blanks.
    """
    run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch):
                found = find_runs(texts, shortest)
                collapsed = [b" ".join(collapse(text.split(), found[k]) if k in found else text.split()) for k, text in enumerate(texts)]
                runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found.get(k, ())] for k in range(len(texts))]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, len(texts)),
                    "runs": pa.array(runs, pa.list_(run)),
                    "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
                })

    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(rows, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
