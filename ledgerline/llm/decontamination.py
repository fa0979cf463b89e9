"""Benchmark items in documents, even with other numbers, names or units.

Case is folded, and words are read in three ways: as they stand, so that copies
in capitals or small letters are found; typed, where a number, a name (a
capitalised word inside a sentence) and a unit after a number each become a
placeholder; and typed with every capitalised word as a name, since names also
begin sentences. The last is used for runs of eight words only. At least half of a
run's words must be no placeholders, so numbers alone never match others. Documents and items that share a run of eight words read in
the same way are joined on its fingerprint. Along
each alignment, wherever the item repeats a value, the document must repeat its
own value. Different values of the item may have become the same one.

An item is found in a document if such alignments cover at least half of the
item's words. Items of fewer than eight words count as one run. Null or
wordless texts and rows with a null id match nothing. Repeated rows change
nothing; items with the same text are all reported. No documents or no items
give no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.key_filter import key_filter, may_contain
from ledgerline.llm.words import BLANKS, Words, byte_table, text_slices, whole_windows, window_fingerprints
from ledgerline.session import materialize

RUN = 8
COVERED = 0.5

#: The reading of words in which every capitalised one is a name.
ALL_NAMES = 2

#: Units of measure and money that may stand after a number.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers
mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
ml l litre litres liter liters gallon gallons cup cups
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degree degrees
""".split()

_NOT_WORD = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_DIGIT, _UPPER, _BLANK = byte_table(b"0123456789"), byte_table(bytes(range(65, 91))), byte_table(BLANKS)
_ENDS_SENTENCE = byte_table(b".!?:\n\"")
_UNIT_PRINTS = np.sort(Words([" ".join(UNITS).encode()], _NOT_WORD).fingerprints())


def typed_words(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, their fingerprints but for case, with placeholders, and with every capitalised word as a name."""
    words = Words(texts, _NOT_WORD)
    written = Words([t.decode().casefold().encode() for t in texts], _NOT_WORD).fingerprints()  # folding parts or joins no words
    if not len(words):
        return words, written, written, written
    data = words.data
    typed = written.copy()
    number = _DIGIT[data[words.start]]
    unit = np.zeros(len(words), bool)
    unit[1:] = number[:-1] & np.isin(written[1:], _UNIT_PRINTS) & (words.text[1:] == words.text[:-1])
    solid = np.maximum.accumulate(np.where(~_BLANK[data] | (data == 10), np.arange(len(data)), 0))
    before = data[solid[np.maximum(words.start - 1, 0)]]
    capital = _UPPER[data[words.start]]
    typed[capital & ~_ENDS_SENTENCE[before] & (words.start > 0)] = _NAME
    typed[number], typed[unit] = _NUMBER, _UNIT
    return words, written, typed, np.where(capital & ~unit, _NAME, typed)


def _runs(widths: list[int], wanted: np.ndarray | None, id_column: str):
    """Rows (id, n_words, at, width, reading, run, slots) for each run of words; wanted leaves out runs that surely match nothing."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch):
                words, *readings = typed_words(texts)
                written = readings[0]
                for (reading, prints), width in product(enumerate(readings), widths):
                    if reading == ALL_NAMES and width < RUN:
                        continue
                    at = whole_windows(words, width)
                    if wanted is None:  # an item shorter than RUN is one run
                        at = at[(words.counts[words.text[at]] == width) | (width == RUN)]
                    run = window_fingerprints(prints, width)[at].view(np.int64) if len(at) else np.zeros(0, np.int64)
                    if wanted is not None:
                        keep = may_contain(wanted, run)
                        at, run = at[keep], run[keep]
                    spots = at[:, None] + np.arange(width)
                    has = prints[spots] <= _UNIT if len(at) else np.zeros((0, width), bool)
                    keep = 2 * has.sum(1) <= width
                    at, run, spots, has = at[keep], run[keep], spots[keep], has[keep]
                    text = words.text[at]
                    yield pa.record_batch({
                        "id": batch.column(id_column).cast(pa.int64()).take(pa.array(first + text)),
                        "n_words": pa.array(words.counts[text]),
                        "at": pa.array(at - words.first[text]),
                        "width": pa.array(np.full(len(at), width)),
                        "reading": pa.array(np.full(len(at), reading)),
                        "run": pa.array(run),
                        "slots": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], has.sum(1).cumsum()]), pa.int32()), pa.array(written[spots[has]].view(np.int64))),
                    })

    return runs


_RUN_ROW = "id bigint, n_words bigint, at bigint, width bigint, reading bigint, run bigint, slots array<bigint>"


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered) for each benchmark item found in a document; covered is a share of its words."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    item_runs = materialize(items.mapInArrow(_runs(list(range(1, RUN + 1)), None, "item_id"), _RUN_ROW))
    widths = sorted(r["width"] for r in item_runs.select("width").distinct().collect())  # RUN values at most
    wanted = key_filter(item_runs, "run")
    found = documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(_runs(widths, wanted, "doc_id"), _RUN_ROW)
    theirs = item_runs.withColumnsRenamed({"id": "item_id", "n_words": "item_words", "at": "item_at", "slots": "item_slots"})
    joined = found.select("id", "at", "width", "reading", "run", "slots").join(theirs, ["run", "width", "reading"])
    lines = joined.groupBy("id", "item_id", "item_words", "reading", (F.col("at") - F.col("item_at")).alias("line")).agg(
        F.array_sort(F.collect_set(F.struct("item_at", "width"))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs"),
    )
    one_value_each = F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")
    words = F.flatten(F.transform("runs", lambda r: F.sequence(r["item_at"], r["item_at"] + r["width"] - 1)))
    covered = lines.where(one_value_each).select("id", "item_id", "item_words", F.array_distinct(words).alias("words"))
    covered = covered.groupBy("id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_set("words")))).alias("n"), F.max("item_words").alias("item_words"))
    share = F.col("n") / F.col("item_words")
    return covered.where(share >= COVERED).select(F.col("id").alias("doc_id"), "item_id", F.least(share, F.lit(1.0)).alias("covered"))
