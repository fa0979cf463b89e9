"""Toxicity scores that see through disguised spelling.

``1d10t``, ``i d i o t`` and ``idiiiot`` are read as a noisy channel's output:
a Viterbi search over the letters that each written character may stand for
finds the likeliest intended word under a character language model, and the
restored words are scored together with the text as it stands. In a run of single
characters (``a m o r o n``, ``i.d.i.o.t``) the search also finds where words begin.

The language model is counted over every document. The classifier (logistic
regression on word beginnings and whole words) is fitted on at most
``max_labelled`` labelled documents, taken by the hash of their id.

Null texts count as empty; a text without any known sign gets the base rate
of the training rows. A document with several label rows counts once for each.
Null ids are scored but never used for training. No documents give no rows;
without labels of both classes every score is the share of toxic rows (0
without labels). Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import BLANKS, Words, byte_table, text_slices
from ledgerline.session import materialize

#: Letters that a character of disguised spelling may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
_SIGNS = "".join(STANDS_FOR).encode()
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))

#: Symbols of the language model: a to z, any byte beyond ASCII, and all else.
SYMBOLS, BEYOND, BREAK = 28, 26, 27
ORDER = 4

#: Lengths in bytes of the word beginnings that serve as signs.
BEGINNINGS = (3, 4, 5, 6, 8, 10)

#: Letters in which a word among spaced-out ones is looked for.
LONGEST = 24

#: Documents with this score or more are rejected.
REJECTED_FROM = 0.7

#: Log-chances that a letter was written as another character, and that one was repeated.
SUBSTITUTED, REPEATED = -2.0, -1.5

_CLASS = np.full(256, BREAK, np.int64)
_CLASS[128:] = BEYOND
_CLASS[list(_LETTERS)] = np.tile(np.arange(26), 2)

_NOT_WORD = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_FOLD[_NOT_WORD] = 32

_IS_LETTER, _IS_SIGN, _IS_BLANK = byte_table(_LETTERS), byte_table(_SIGNS), byte_table(BLANKS)
_IS_DIGIT = byte_table(b"0123456789")
_SPACES_OUT = byte_table(BLANKS + b".-_")


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch):
            symbols = _CLASS[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
            codes = np.convolve(symbols, SYMBOLS ** np.arange(ORDER))[ORDER - 1 : len(symbols)]
            total += np.bincount(codes, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch({"run": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after the three before it, from all texts.

    Returns an array of 28**4 values: its size does not depend on the corpus.
    """
    counts = documents.select("text").mapInArrow(_count_runs, "run int, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    n = np.zeros(SYMBOLS**ORDER)
    n[rows["run"].to_numpy(np.int64)] = rows["n"]
    n = n.reshape((SYMBOLS,) * ORDER)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for k in range(1, ORDER + 1):  # each order leans on the one below where its counts are few
        counted = n.sum(axis=tuple(range(ORDER - k)))
        chance = (counted + 5 * chance) / (counted.sum(-1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32).ravel()


def restore(written: str, model: np.ndarray) -> str:
    """The likeliest word or words that someone disguised as written, by Viterbi search.

    Each character stands for itself or for a letter of STANDS_FOR; a
    character equal to the one before it may be a mere repetition. A blank
    parts two words or only two letters of one.
    """
    width = SYMBOLS ** (ORDER - 1)
    paths = {width - 1: (0.0, None)}  # the last three symbols, at first breaks; text as (text before, character)
    before = ""
    for c in written.lower():
        if c == " ":
            parted: dict[int, tuple[float, tuple | None]] = {}
            for state, (score, text) in paths.items():
                run = state * SYMBOLS + BREAK
                for to, s, t in ((state, score, text), (run % width, score + float(model[run]), (text, " "))):
                    if to not in parted or s > parted[to][0]:
                        parted[to] = (s, t)
            paths = parted
            continue
        options = [(x, SUBSTITUTED) for x in STANDS_FOR.get(c, "")] or [(c, 0.0)]
        found: dict[int, tuple[float, tuple | None]] = {}
        for state, (score, text) in paths.items():
            steps = [(state, score + REPEATED, text)] if c == before else []
            for x, cost in options:
                symbol = int(_CLASS[min(ord(x), 255)])
                run = state * SYMBOLS + symbol
                steps.append((run % width, score + cost + float(model[run]), (text, x)))
            for to, s, t in steps:
                if to not in found or s > found[to][0]:
                    found[to] = (s, t)
        paths, before = found, c
    last = max(paths, key=lambda state: paths[state][0] + float(model[state * SYMBOLS + BREAK]))
    text, found = paths[last][1], []
    while text:
        text, x = text
        found.append(x)
    return "".join(reversed(found))


def restore_spaced(written: str, model: np.ndarray) -> str:
    """The likeliest words of single characters with blanks between them.

    "a" and "I" are easily taken for the first letter of the next word. So where
    a word starts with one of them, the word that starts after it is added.
    """
    words = restore(written, model).split()
    letters, at, added = "".join(words), 0, []
    for word in words:
        rest = letters[at + 1 : at + 1 + LONGEST]
        if word[0] in "ai" and rest:
            added += restore(" ".join(rest), model).split()[:1]
        at += len(word)
    return " ".join(words + added)


def disguised(texts: list[bytes]) -> list[tuple[int, str]]:
    """(number of text, written form) of all words that may be disguised.

    These are words with a sign before a letter or a digit after one, words
    with a letter three times in a row, and runs of three or more single
    characters with blanks, dots, hyphens or underscores between them. Such a
    run is given with one blank between its characters.
    """
    words = Words(texts)
    data, n = words.data, len(words.data)
    if not len(words):
        return []
    letter, sign = _IS_LETTER[data], _IS_SIGN[data]
    odd = np.zeros(n, bool)
    odd[:-1] = (sign[:-1] & letter[1:]) | (letter[:-1] & _IS_DIGIT[data[1:]])
    odd[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    total = np.concatenate([[0], np.cumsum(odd)])
    picked = np.flatnonzero(total[words.end] > total[words.start])
    raw = data.tobytes()
    found = [(int(words.text[k]), raw[words.start[k] : words.end[k]].decode(errors="replace")) for k in picked]

    parts = Words(texts, _SPACES_OUT)
    single = np.zeros(len(parts) + 2, bool)
    single[1:-1] = (parts.end - parts.start == 1) & (letter | sign)[parts.start]
    edges = np.flatnonzero(single[1:] != single[:-1])
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        for of in np.unique(parts.text[a:b]) if b - a >= 3 else ():
            own = np.arange(a, b)[parts.text[a:b] == of]
            if len(own) >= 3:
                found.append((int(of), " ".join(data[parts.start[own]].tobytes().decode())))
    return [(k, w.strip(".,;:!?\"'()[]{}*#%&<>-_")) for k, w in found]


class Signs:
    """Finds the signs (word beginnings and whole words) of texts, disguised ones included."""

    #: Restored spellings kept at once by a Python worker.
    MOST = 100_000

    def __init__(self, model: np.ndarray) -> None:
        self.model, self.known = model, {}

    def _restored(self, written: str) -> bytes:
        if written not in self.known:
            if len(self.known) >= self.MOST:
                self.known.clear()
            self.known[written] = (restore_spaced if " " in written else restore)(written, self.model).encode()
        return self.known[written]

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(number of text, fingerprint) of each sign, each once a text."""
        hidden = disguised(texts)
        words = Words(texts + [self._restored(w) for _, w in hidden], _NOT_WORD)
        owner = np.concatenate([np.arange(len(texts)), np.array([k for k, _ in hidden], np.int64)])[words.text]
        size = words.end - words.start
        found = [words.fingerprints(_FOLD, after=1)]
        owners = [owner]
        for n in BEGINNINGS:
            long = size >= n
            found.append(words.fingerprints(_FOLD, first=n)[long])
            owners.append(owner[long])
        return np.concatenate(owners), np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    """Character model, fingerprints of signs in ascending order, their weights, and the base score."""

    characters: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    base: float

    def matches(self, signs: Signs, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(number of text, index of sign) for the known signs of texts, each pair once."""
        owner, found = signs.of(texts)
        if not len(self.signs):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        likely = np.zeros(1 << 16, bool)
        likely[self.signs >> np.uint64(48)] = True
        keep = likely[found >> np.uint64(48)]
        owner, found = owner[keep], found[keep]
        at = np.minimum(np.searchsorted(self.signs, found), len(self.signs) - 1)
        same = self.signs[at] == found
        pairs = np.unique(owner[same] * len(self.signs) + at[same])
        return pairs // len(self.signs), pairs % len(self.signs)

    def scores(self, signs: Signs, texts: list[bytes]) -> np.ndarray:
        owner, at = self.matches(signs, texts)
        return 1 / (1 + np.exp(-self.base - np.bincount(owner, self.weights[at], len(texts))))


def _logistic(owner: np.ndarray, sign: np.ndarray, toxic: np.ndarray, n_signs: int, steps: int = 400, shrink: float = 1e-3):
    """Weights and base of a logistic regression on which signs each row has, by gradient steps with momentum."""
    weights, base = np.zeros(n_signs), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    speed, speed_base = np.zeros(n_signs), 0.0
    rows = np.maximum(np.bincount(sign, minlength=n_signs), 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-base - np.bincount(owner, weights[sign], len(toxic))))
        error = chance - toxic
        speed = 0.9 * speed - 0.3 * (np.bincount(sign, error[owner], n_signs) / rows + shrink * weights)
        speed_base = 0.9 * speed_base - 0.3 * error.mean()
        weights, base = weights + speed, base + speed_base
    return weights, base


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_signs: int = 4_096) -> ToxicityModel:
    """Fit on documents (doc_id, text) with labels (doc_id, toxic)."""
    characters = character_model(documents)
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    rows = materialize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = Signs(characters)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy().astype(np.int64)
            for at, texts in text_slices(batch):
                owner, found = signs.of(texts)
                order = np.lexsort([owner, found])
                owner, found = owner[order], found[order]
                once = np.ones(len(found), bool)
                once[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                owner, found = owner[once], found[once]
                sign, of = np.unique(found, return_inverse=True)
                yield pa.record_batch({"sign": pa.array(sign.view(np.int64)), "rows": pa.array(np.bincount(of, minlength=len(sign))), "toxic": pa.array(np.bincount(of, toxic[at + owner], len(sign)).astype(np.int64))})

    totals = rows.agg(F.count("toxic").alias("rows"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = totals["toxic"] / max(totals["rows"], 1)
    none = np.zeros(0, np.uint64)
    if share in (0, 1):
        return ToxicityModel(characters, none, np.zeros(0), -30.0 if share == 0 else 30.0)
    counted = rows.mapInArrow(count, "sign bigint, rows bigint, toxic bigint").groupBy("sign").agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic"))
    excess = F.col("toxic") - F.col("rows") * share
    best = counted.where("toxic >= 2 or rows >= 20").orderBy((excess * excess / (F.col("rows") * share * (1 - share))).desc(), "sign").limit(max_signs)
    signs = np.sort(best.toPandas()["sign"].to_numpy(np.int64).view(np.uint64))
    model = ToxicityModel(characters, signs, np.zeros(len(signs)), 0.0)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Signs(characters)
        for batch in batches:
            for at, texts in text_slices(batch):
                owner, sign = model.matches(own, texts)
                parts = np.searchsorted(owner, np.arange(len(texts) + 1))
                yield pa.record_batch({"toxic": batch.column("toxic").slice(at, len(texts)), "signs": pa.ListArray.from_arrays(pa.array(parts, pa.int32()), pa.array(sign, pa.int32()))})

    found = rows.mapInArrow(match, "toxic int, signs array<int>").toPandas()
    owner = np.repeat(np.arange(len(found)), found["signs"].map(len))
    sign = np.concatenate([np.zeros(0, np.int64), *found["signs"]]).astype(np.int64)
    weights, base = _logistic(owner, sign, found["toxic"].to_numpy(float), len(signs))
    return ToxicityModel(characters, signs, weights, base)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document; the score is the chance of the toxic label."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = Signs(model.characters)
        for batch in batches:
            for at, texts in text_slices(batch):
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, len(texts)), "score": pa.array(model.scores(signs, texts))})

    documents = documents.select("doc_id", "text")
    return documents.mapInArrow(score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def keep_accepted(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows, with all their columns, whose text scores below REJECTED_FROM; texts without words stay."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = Signs(model.characters)
        for batch in batches:
            for at, texts in text_slices(batch):
                blank = np.array([not t.strip() for t in texts])
                yield batch.slice(at, len(texts)).filter(pa.array(blank | (model.scores(signs, texts) < REJECTED_FROM)))

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
