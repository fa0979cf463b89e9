"""Passages that occur more than once in a corpus, found by windows of doubling length.

A passage is repeated if a window of 35 words is. Short windows are searched
first, and only those found twice are extended to about twice the length:

* 9 words: in each window of 35 words, the 9 words with the least fingerprint
  are its anchor. Equal windows have equal anchors, so counting anchors, some 7
  for 100 words, is enough;
* 18 words: a repeated anchor is extended to either side;
* 35 words: only windows whose anchor survived are compared, and only these are
  shuffled with their places.

What is known of the shorter lengths is sent to the tasks as a filter of fixed
size. It may let windows through, but never holds back a repeated one.

Windows are compared by 64-bit fingerprints. All windows are judged on the
texts as given, and every word in a repeated one is removed, so of several
copies none stays. Null, empty and short texts lose nothing. Rows are
independent: equal rows are copies of each other, and rows with null ids count
too. No documents give no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.key_filter import key_filter, may_contain
from ledgerline.llm.words import Words, mix, text_slices, whole_windows, window_fingerprints
from ledgerline.session import materialize

WINDOW = 35


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """pick (minimum or maximum) of each run of width values, in steps that double."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Levels:
    """Windows of a slice of texts at the three lengths."""

    def __init__(self, texts: list[bytes], window: int) -> None:
        self.words = Words(texts)
        self.prints = self.words.fingerprints()
        self.window, self.short = window, -(-window // 4)
        self.middle = min(2 * self.short, window)
        self.starts = whole_windows(self.words, window)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Word at which each anchor starts, and its fingerprint."""
        if not len(self.starts):
            return self.starts, np.zeros(0, np.uint64)
        runs = window_fingerprints(self.prints, self.short)
        order, width = mix(runs), self.window - self.short + 1
        least = np.zeros(len(runs) - width + 1, np.uint64)
        least[self.starts] = _sliding(np.minimum, order, width)[self.starts]
        edge = np.zeros(width - 1, np.uint64)
        at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == order)
        return at, runs[at]

    def extended(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor and side: the anchor, whether it grows to the left, and the fingerprint."""
        runs = window_fingerprints(self.prints, self.middle)
        right, left = anchors, anchors - (self.middle - self.short)
        text, n = self.words.text, len(self.prints)
        ok_right = (right + self.middle <= n) & (text[np.minimum(right + self.middle, n) - 1] == text[anchors])
        ok_left = (left >= 0) & (text[np.maximum(left, 0)] == text[anchors])
        found = np.concatenate([runs[right[ok_right]], runs[left[ok_left]]])
        return np.concatenate([anchors[ok_right], anchors[ok_left]]), np.repeat([False, True], [ok_right.sum(), ok_left.sum()]), found

    def around(self, anchors: np.ndarray, to_left: np.ndarray) -> np.ndarray:
        """Starts of the full windows that hold one of these extended anchors."""
        low = anchors - np.where(to_left, self.window - self.short, self.window - self.middle)
        high = anchors - np.where(to_left, self.middle - self.short, 0)
        edges = np.zeros(len(self.prints) + 1, np.int64)
        np.add.at(edges, np.maximum(low, 0), 1)
        np.add.at(edges, np.maximum(high + 1, 0), -1)
        return self.starts[np.cumsum(edges)[self.starts] > 0]


def _twice(documents: DataFrame, find: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """Filter of the fingerprints that find gives twice or more over all texts."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch):
                found, n = np.unique(find(texts), return_counts=True)
                yield pa.record_batch({"run": pa.array(found.view(np.int64)), "many": pa.array(n > 1)})

    found = documents.select("text").mapInArrow(hashes, "run bigint, many boolean")
    return key_filter(found.groupBy("run").agg(F.count("run").alias("n"), F.max("many").alias("many")).where("n > 1 or many"), "run")


def remove_repeated(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per row: kept is the text's other words, joined by blanks."""
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def short(texts: list[bytes]) -> np.ndarray:
        return Levels(texts, window).anchors()[1]

    anchors = _twice(documents, short)

    def surviving(levels: Levels) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, runs = levels.anchors()
        return levels.extended(at[may_contain(anchors, runs.view(np.int64))])

    middles = _twice(documents, lambda texts: surviving(Levels(texts, window))[2])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch):
                levels = Levels(texts, window)
                anchor, to_left, runs = surviving(levels)
                keep = may_contain(middles, runs.view(np.int64))
                starts = levels.around(anchor[keep], to_left[keep])
                text = levels.words.text[starts]
                full = window_fingerprints(levels.prints, window)[starts] if len(starts) else np.zeros(0, np.uint64)
                yield pa.record_batch({
                    "run": pa.array(full.view(np.int64)),
                    "row": batch.column("row").take(pa.array(at + text)),
                    "at": pa.array(starts - levels.words.first[text], pa.int32()),
                })

    found = documents.mapInArrow(candidates, "run bigint, row bigint, at int")
    again = found.groupBy("run").agg(F.count("run").alias("n")).where("n > 1").select("run")
    places = materialize(found.join(again, "run", "left_semi").groupBy("row").agg(F.collect_set("at").alias("places")))
    touched = key_filter(places, "row")

    def pick(inside: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_contain(touched, batch.column("row").to_numpy()) == inside))

        return rows

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch):
                kept, n_words, n_removed = [], [], []
                for text, places in zip(texts, batch.column("places").slice(at, len(texts)), strict=True):
                    words = text.split()
                    n_words.append(len(words))
                    if places.is_valid:
                        edges = np.zeros(len(words) + 1, np.int64)
                        starts = places.values.to_numpy()
                        edges[starts] += 1
                        edges[starts + window] -= 1
                        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, len(texts)),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                })

    schema = documents.schema
    changed = documents.mapInArrow(pick(True), schema).join(places, "row", "left")
    same = documents.mapInArrow(pick(False), schema).withColumn("places", F.lit(None).cast("array<int>"))
    result = f"doc_id {schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string"
    columns = ["doc_id", "text", "places"]
    return changed.select(columns).mapInArrow(remove, result).union(same.select(columns).mapInArrow(remove, result))
