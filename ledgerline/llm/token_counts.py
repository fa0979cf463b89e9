"""Number of tokens of each text under a unigram vocabulary, without the tokens.

An Aho-Corasick automaton lists the pieces that end at each character; dynamic
programming keeps the best score and the number of pieces up to there. Ties go
to the longer last piece, and neighbouring unknown characters are one token, as
in the tokenizers library's Unigram model with blanks written as ``▁`` before
each word.

Null and empty texts have no tokens. Rows are independent: repeated rows and
null ids are kept. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.word_ids import WordIds, piece_keys
from ledgerline.llm.words import text_slices

BLANK = "▁"

#: An unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(model: bytes) -> tuple[tuple[str, float], ...]:
    """The pieces of a SentencePiece model file with log-probabilities by Zipf's law from their order."""
    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    return tuple((p, -log(k * log(1.78 * len(pieces)))) for k, p in enumerate(pieces, 1))


class TokenCounter:
    def __init__(self, vocabulary: tuple[tuple[str, float], ...]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known = WordIds(lambda new: [[self.count(BLANK + w)] for w in new])

    def count(self, text: str) -> int:
        """Tokens of the best way to cut text into pieces."""
        n = len(text)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, piece in self.automaton.iter(text):
            ends[last + 1].append(piece)
        scores, tokens, open_end = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best, ways, single = None, sorted(ends[end], reverse=True), False
            for size, score in ways:  # the longest first: only a better score replaces it
                total = scores[end - size] + score
                single |= size == 1
                if best is None or total > best:
                    best, tokens[end] = total, tokens[end - size] + 1
            if not single and (best is None or scores[end - 1] + self.unknown > best):
                best, tokens[end] = scores[end - 1] + self.unknown, tokens[end - 1] + (not open_end[end - 1])
                open_end[end] = True
            scores[end] = best
        return tokens[n]

    def counts(self, texts: list[str]) -> np.ndarray:
        words, owner = [], []
        for k, text in enumerate(texts):
            if text:
                own = text.replace(BLANK, " ").removeprefix(" ").split(" ")
                words += own
                owner += [k] * len(own)
        found, _ = self.known.of(piece_keys(words), lambda new: [words[k] for k in new])
        return np.bincount(owner, found, len(texts)).astype(np.int64) if words else np.zeros(len(texts), np.int64)


@lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> TokenCounter:
    """One counter a Python worker, so that what it has worked out serves later tasks."""
    return TokenCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: tuple[tuple[str, float], ...]) -> DataFrame:
    """(doc_id, n_tokens) of each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            for at, texts in text_slices(batch):
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, len(texts)), "n_tokens": pa.array(counter.counts([t.decode(errors="replace") for t in texts]))})

    documents = documents.select("doc_id", "text")
    return documents.mapInArrow(count, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens bigint")
