"""Near duplicates by the weighted Jaccard similarity of five-word shingles.

A shingle's weight is how often the text repeats it. Each text gets a
BagMinHash signature: two signatures agree in a place with a chance equal to
the texts' similarity. Texts whose signatures agree in a whole band are
candidates, and a candidate pair is linked only after its shingles have been
compared.

Exact copies (the same words) are merged first. Within a band, members are
compared with the one that shares most bands with others, which is mostly the
text that the others were copied from. Only where that leaves several groups,
they are compared with 64 times as many members each turn. A text's parity
sketch tells how many copies of shingles two texts do not share at least: pairs that
cannot be similar enough are left out before any text is read, and no others.

Results: a document is in one class with all that it is linked to, directly or
through others; the class is named by its smallest id. Null and empty texts
and texts without words are in a class of their own each. A text of one to four
words is one shingle. Rows that share an id count as one document. Rows with a
null id get a null class. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.key_filter import key_filter, may_contain
from ledgerline.llm.shingles import multiset_similarity, shingle_counts
from ledgerline.llm.word_ids import spans
from ledgerline.llm.words import Words, mix, text_slices, window_fingerprints
from ledgerline.session import materialize

WIDTH = 5
SIMILARITY = 0.8

#: 24 bands of 4 places: a pair at similarity 0.8 shares no band with a chance of 0.000003.
BANDS, ROWS = 24, 4
PLACES = BANDS * ROWS

#: Candidates are compared if their signatures agree in this share of places at
#: least; at similarity 0.8, fewer agree with a chance below one in 10 million.
LIKELY = 0.55

#: Tasks over which the pairs of one text are spread at least.
SPREAD = 256

#: How many times more members of a band the others are compared with at each turn.
GROWTH = 64

#: 64-bit parts of a parity sketch.
SKETCH = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag_min_hash(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, places: int = PLACES) -> np.ndarray:
    """Signatures of multisets: an array of n_texts x places, infinite for empty ones.

    Each shingle has Poisson processes over its levels (copies) 1, 2, 3-4, 5-8
    and so on, whose rates are the number of levels they cover. A point has a
    time, a place and a level; it counts if the shingle has that many copies.
    A place keeps its earliest time. A process ends at the time by which all
    places of its text are taken.
    """
    kept = np.full(n_texts * places, np.inf)
    parts = [np.arange(len(count))]
    low = [np.zeros(len(count), np.int64)]
    level = 1
    while len(more := np.flatnonzero(count > level)):
        parts.append(more)
        low.append(np.full(len(more), level))
        level *= 2
    part, low = np.concatenate(parts), np.concatenate(low)
    rate = np.maximum(low, 1)
    seed, copies, text = mix(shingle[part] + low.astype(np.uint64) * _STEP), count[part], owner[part]
    time = np.zeros(len(part))
    while len(time):
        seed = seed + _STEP
        drawn = mix(seed)
        time = time - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate
        again = mix(drawn ^ _STEP)
        place = (again & np.uint64(0xFFFFFFFF)).astype(np.int64) % places
        counts = low + ((again >> np.uint64(32)).astype(np.int64) * rate >> 32) < copies
        np.minimum.at(kept, (text * places + place)[counts], time[counts])
        live = time < kept.reshape(n_texts, places).max(1)[text]
        seed, time, rate, low, copies, text = (x[live] for x in (seed, time, rate, low, copies, text))
    return kept.reshape(n_texts, places)


def each_copy(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multisets as sets: (owner, element) of each copy of a shingle, the same element for the same copy in all texts."""
    copy = spans(np.zeros(len(count), np.int64), count).astype(np.uint64)
    return np.repeat(owner, count), mix(np.repeat(shingle, count) + copy * _STEP)


def parity_sketch(owner: np.ndarray, shingle: np.ndarray, n_texts: int) -> np.ndarray:
    """n_texts x SKETCH bit fields: each distinct shingle of a text flips one bit.

    Shared shingles flip the same bits, so two sketches differ in no more bits
    than there are shingles that only one of the texts has.
    """
    bit = mix(shingle + _STEP) % np.uint64(64 * SKETCH)
    sketch = np.zeros(n_texts * SKETCH, np.uint64)
    np.bitwise_xor.at(sketch, owner * SKETCH + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return sketch.reshape(n_texts, SKETCH)


def _can_link() -> Column:
    """False if the sketches and sizes of a pair (sketch, size, sketch_b, size_b) rule out the similarity."""
    apart = reduce(add, (F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH)))
    return apart * (1 + SIMILARITY) <= (F.col("size") + F.col("size_b")) * (1 - SIMILARITY) + 1e-6


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch):
            words = Words(texts)
            prints = words.fingerprints()
            same = np.zeros((len(texts), 2), np.int64)  # two fingerprints of the whole sequence of words
            for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                if b > a:
                    same[k] = window_fingerprints(prints[a:b], b - a).view(np.int64)[0], window_fingerprints(mix(prints[a:b]), b - a).view(np.int64)[0]
            owner, shingle, count = shingle_counts(texts, WIDTH)
            times = bag_min_hash(owner, shingle, count, len(texts))
            marks = (mix(times.view(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(at, len(texts)).cast(pa.int64()),
                "same_1": pa.array(same[:, 0]),
                "same_2": pa.array(same[:, 1]),
                "marks": pa.ListArray.from_arrays(pa.array(np.arange(0, marks.size + 1, PLACES), pa.int32()), pa.array(marks.ravel())),
                "sketch": pa.ListArray.from_arrays(pa.array(np.arange(0, len(texts) * SKETCH + 1, SKETCH), pa.int32()), pa.array(parity_sketch(*each_copy(owner, shingle, count), len(texts)).view(np.int64).ravel())),
                "n_words": pa.array(words.counts),
            })


def _linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough; a pair's b may be the same for very many."""
    pairs = materialize(pairs.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(SPREAD))))
    if pairs.isEmpty():
        return pairs.select("a", "b")
    needed = key_filter(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            yield batch.filter(pa.array(may_contain(needed, batch.column("doc_id").to_numpy())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch, "text_a"):
                rows = batch.slice(at, len(texts))
                others = [t or b"" for t in rows.column("text_b").cast(pa.binary()).to_pylist()]
                good = pa.array(multiset_similarity(texts, others, WIDTH) >= SIMILARITY)
                yield rows.select(["a", "b"]).filter(good)

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pick, "doc_id bigint, text string")
    second = pairs.select("b", "part").distinct().join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    both = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").join(second, ["b", "part"])
    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint"))


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands that hold texts of several groups (node, component), each with its own group."""
    own = members.join(groups.withColumnsRenamed({"node": "doc", "component": "own"}), "doc", "left").withColumn("own", F.coalesce("own", "doc"))
    mixed = own.groupBy("band").agg(F.min("own").alias("x"), F.max("own").alias("y")).where("x <> y").select("band")
    return materialize(own.join(mixed, "band", "left_semi"))


def _band_members(unique: DataFrame) -> DataFrame:
    """(band, doc, n, centre) of each text in each band that it shares: the band has n texts, of which centre shares most."""
    bands = F.array(*[F.xxhash64(F.lit(k), F.slice("marks", k * ROWS + 1, ROWS)) for k in range(BANDS)])
    members = unique.select("doc", F.explode(bands).alias("band"))
    members = materialize(members.join(members.groupBy("band").agg(F.count("doc").alias("n")).where("n > 1"), "band"))
    centres = members.join(members.groupBy("doc").agg(F.sum("n").alias("shared")), "doc")
    centres = centres.groupBy("band").agg(F.max(F.struct("shared", (-F.col("doc")).alias("last"))).alias("best"))
    return members.join(centres.select("band", (-F.col("best.last")).alias("centre")), "band")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) of each row of documents (doc_id, text).

    n_links is how many different texts this one was compared with and found similar to.
    """
    signed = documents.select("doc_id", "text").mapInArrow(_signatures, "doc_id bigint, same_1 bigint, same_2 bigint, marks array<int>, sketch array<bigint>, n_words bigint")
    signed = materialize(signed)
    known = signed.where("doc_id is not null and n_words > 0")
    size = F.greatest(F.first("n_words") - (WIDTH - 1), F.lit(1)).alias("size")
    first = F.min_by(F.struct("marks", "sketch"), "doc_id").alias("first")
    unique = materialize(known.groupBy("same_1", "same_2").agg(F.min("doc_id").alias("doc"), first, size).select("same_1", "same_2", "doc", "first.*", "size"))
    members = materialize(_band_members(unique))
    signs = unique.select("doc", "marks", "sketch", "size")

    links, groups, centres = None, None, 1
    while True:
        if groups is None:
            own = members.withColumn("own", F.col("doc"))
            chosen, possible = F.col("doc") == F.col("centre"), F.lit(True)
        else:
            own = _mixed(members.where(F.col("n") > max(2, centres // GROWTH)), groups)
            if own.isEmpty():
                break
            # Few are left: with their sketches at hand, most pairs end within the join.
            signs = materialize(signs.join(own.select("doc").distinct(), "doc", "left_semi"))
            own, possible = own.join(signs.drop("marks"), "doc"), _can_link()
            # Beside the centre, about as many others as this turn allows, in the end all.
            chosen = (F.col("doc") == F.col("centre")) | (F.pmod(F.xxhash64("doc"), F.ceil(F.col("n") / centres)) == 0)
        centre = own.where(chosen).drop("n", "centre").withColumnsRenamed({c: f"{c}_b" for c in ("doc", "own", "sketch", "size")})
        pairs = own.join(centre, "band").where((F.col("own") != F.col("own_b")) & possible)
        pairs = pairs.select(F.greatest("doc", "doc_b").alias("a"), F.least("doc", "doc_b").alias("b")).distinct()
        alike = F.aggregate(F.zip_with("marks", "marks_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
        both = pairs.join(signs.withColumnRenamed("doc", "a"), "a").join(signs.withColumnsRenamed({"doc": "b"} | {c: f"{c}_b" for c in ("marks", "sketch", "size")}), "b")
        found = _linked(both.where(_can_link() & (alike >= LIKELY * PLACES)).select("a", "b"), documents)
        centres *= GROWTH
        if links is None or not found.isEmpty():
            links = found if links is None else materialize(links.union(found).distinct())
            groups = materialize(connected_components(links))

    degree = links.select(F.explode(F.array("a", "b")).alias("doc")).groupBy("doc").agg(F.count("doc").alias("n_links"))
    classes = unique.join(groups.withColumnRenamed("node", "doc"), "doc", "left").join(degree, "doc", "left")
    classes = classes.select("same_1", "same_2", F.coalesce("component", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return signed.select("doc_id", "same_1", "same_2", (F.col("n_words") > 0).alias("some")).join(classes, ["same_1", "same_2"], "left").select(
        "doc_id",
        F.when(F.col("some") & F.col("doc_id").isNotNull(), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
