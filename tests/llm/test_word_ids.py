"""The store of token ids that Python workers keep for words they have met."""

import tracemalloc

import numpy as np
import pytest

pytest.importorskip("pyarrow")

from ledgerline.llm.token_files import pieces
from ledgerline.llm.word_ids import WordIds, piece_keys
from ledgerline.llm.words import Words


def letters(new):
    return [list(w) for w in new]


def test_ids_are_right_when_words_share_slots_and_the_store_starts_anew(monkeypatch):
    monkeypatch.setattr(WordIds, "SLOTS", 8)
    monkeypatch.setattr(WordIds, "MOST_IDS", 300)
    known, rng = WordIds(letters), np.random.default_rng(1)
    for _ in range(30):
        words = [bytes(rng.integers(97, 100, rng.integers(0, 5)).tolist()) for _ in range(200)]
        ids, size = known.of(piece_keys(words), lambda new, words=words: [words[k] for k in new])
        assert ids.tolist() == [x for w in words for x in w]
        assert size.tolist() == [len(w) for w in words]


def test_the_store_keeps_ids_but_not_the_words():
    known = WordIds(lambda new: [[1]] * len(new))
    tracemalloc.start()
    for part in range(10):
        words = [b"%0300d" % (part * 20_000 + k) for k in range(20_000)]
        known.of(piece_keys(words), lambda new, words=words: [words[k] for k in new])
    del words
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 10_000_000  # the words have 60 MB


def test_a_mark_after_a_letter_is_a_piece_of_its_own():
    words = Words([b"One, two. 3.5 4. a.. .", b"", b"\xc3\xa9. end.", b","])
    start, end, counts = pieces(words)
    data = words.data.tobytes()
    found = [data[a:b] for a, b in zip(start, end, strict=True)]
    assert found == [b"One", b",", b"two", b".", b"3.5", b"4.", b"a..", b".", b"\xc3\xa9.", b"end", b".", b","]
    assert counts.tolist() == [8, 0, 3, 1]
