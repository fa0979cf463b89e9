"""Quality rules: word and repetition counts, and how well a text compresses.

Repetitive text compresses far better than prose, random characters hardly at
all. A text passes if its zstandard ratio (compressed over plain bytes) lies in
the band for its length, and if at most a quarter of its bytes are in chunks
(4,096 bytes, the last one shorter) that lie outside the band for their length.
Texts and chunks under 100 bytes are not judged by ratio, since the frame of the
compressed data outweighs them.

Null and empty texts have no words and fail. Rows are independent: repeated
rows and null ids are kept. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerline.llm.words import Words, byte_table, mix, text_slices, whole_windows, window_fingerprints

#: Shortest length in bytes, least and greatest ratio. From 150 bytes on, the greatest lies
#: between the ratios of prose and of words of random letters and digits.
BANDS = (
    (0, 0.0, float("inf")),
    (100, 0.35, 1.10),
    (150, 0.35, 0.94),
    (200, 0.35, 0.88),
    (300, 0.35, 0.82),
    (400, 0.30, 0.77),
    (600, 0.30, 0.73),
    (1_200, 0.30, 0.68),
    (1_600, 0.25, 0.66),
    (4_096, 0.25, 0.62),
    (8_000, 0.20, 0.60),
)

CHUNK, ODD_BYTES = 4_096, 0.25
LEVEL = 3

MIN_WORDS, MAX_REPEATED = 50, 0.5

_SYMBOLS, _BREAK, _SPACE = byte_table(b"#*$%&|<>"), byte_table(b"\n"), byte_table(b" \t\n\v\f\r")
_FIRST_BYTE = np.arange(256) & 0xC0 != 0x80


def _in_band(text: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    _, low, high = next(band for band in reversed(BANDS) if len(text) >= band[0])
    return low <= len(compressor.compress(text)) / max(len(text), 1) <= high


def compression_ok(text: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether the whole text and its chunks lie in their bands."""
    if not _in_band(text, compressor):
        return False
    chunks = [text[k : k + CHUNK] for k in range(0, len(text), CHUNK)] if len(text) > CHUNK else []
    return sum(len(c) for c in chunks if not _in_band(c, compressor)) <= ODD_BYTES * len(text)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True at each key that occurs twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    words = Words(texts)
    own = lambda prints, text: mix(prints + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # equal only within a text

    lines = Words(texts, _BREAK)
    solid = np.concatenate([[0], np.cumsum(~_SPACE[lines.data])])
    some = solid[lines.end] > solid[lines.start]
    distinct = np.unique(own(lines.fingerprints()[some], lines.text[some]), return_index=True)[1]
    n_lines, n_distinct = (np.bincount(t, minlength=len(texts)) for t in (lines.text[some], lines.text[some][distinct]))

    at = whole_windows(words, 3)
    starts = np.zeros(len(words) + 2, bool)
    starts[at[_repeated(own(window_fingerprints(words.fingerprints(), 3)[at], words.text[at]))]] = True
    covered = starts[: len(words)].copy()
    covered[1:] |= starts[: max(len(words) - 1, 0)]
    covered[2:] |= starts[: max(len(words) - 2, 0)]
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(_FIRST_BYTE[words.data] & ~_SPACE[words.data]),
        "n_symbols": words.per_text(_SYMBOLS[words.data]),
        "n_dup_lines": n_lines - n_distinct,
        "n_repeat_words": np.bincount(words.text[covered], minlength=len(texts)),
    }


def judge_quality(documents: DataFrame) -> DataFrame:
    """(doc_id, the counts of text_counts, base_failed, kept) of each text.

    base_failed: under 50 words, or over half of them in runs of three words that the text repeats.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            for at, texts in text_slices(batch):
                counts = text_counts(texts)
                failed = (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])
                kept = [not f and compression_ok(t, compressor) for f, t in zip(failed, texts, strict=True)]
                columns = {k: pa.array(v, pa.int64()) for k, v in counts.items()}
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, len(texts)), **columns, "base_failed": pa.array(failed), "kept": pa.array(kept)})

    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(judge, f"doc_id {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean")
