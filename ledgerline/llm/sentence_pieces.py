"""Encoding and decoding with a merge-type (BPE) SentencePiece model.

Instead of merging pairs one by one, the encoder walks through the text. At
each place it takes the longest piece that an Aho-Corasick automaton finds,
provided that it can stand next to the piece before it: merging the text of
both again must give these two. If no piece fits, the place is marked as
failed, the last piece is given back and the next shorter one is tried. No
place is left twice, so even texts without any blank take linear time.

Ids equal those of the sentencepiece library without begin or end ids.
Characters that no piece holds become byte pieces. Null and empty texts have no
ids and decode to an empty text. Rows are independent: repeated rows and null
ids are kept. Other columns are ignored.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.word_ids import WordIds, piece_keys
from ledgerline.llm.words import text_slices

BLANK = "▁"

# Each byte that is not part of a character becomes one replacement character.
codecs.register_error("each_byte_replaced", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encoder and decoder for the bytes of a model file."""

    #: Pairs of pieces whose check is kept.
    MOST_PAIRS = 500_000

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.piece = {library.id_to_piece(i): i for i in plain}
        self.score = {p: library.get_score(i) for p, i in self.piece.items()}
        self.text = {i: p for p, i in self.piece.items()}
        self.size = [len(self.text.get(i, "")) for i in ids]
        self.shorter = [0] * len(ids)  # the longest piece that a piece starts with, or 0
        for p, i in self.piece.items():
            self.shorter[i] = next((self.piece[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.piece), 0)
        self.byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fallback = library.is_byte(self.byte[0])
        self.automaton = ahocorasick.Automaton()
        for p in self.piece:
            self.automaton.add_word(p, self.piece[p])
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.known = WordIds(lambda new: [self.walk(p) for p in new])

        # Text can be cut before a blank, unless a piece goes on after one, and around line breaks if they stand alone.
        self.whole = any(BLANK in p.lstrip(BLANK) for p in self.piece)
        self.lines = not any("\n" in p for p in self.piece if len(p) > 1)

        self.bytes = []
        for i in ids:
            if library.is_byte(i):
                self.bytes.append(bytes([int(library.id_to_piece(i)[3:5], 16)]))
            elif library.is_control(i):
                self.bytes.append(b"")
            else:
                self.bytes.append((" ⁇ " if library.is_unknown(i) else library.id_to_piece(i).replace(BLANK, " ")).encode())
        self.decimal = [str(i) for i in ids]

    def merge(self, text: str) -> list[str]:
        """Join the neighbours that make the best piece, the leftmost first, until none do."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces gives these two; left is 0 at the start."""
        if len(self.pairs) >= self.MOST_PAIRS:
            self.pairs.clear()
        pair = [self.text[i] for i in (left, right) if i]
        known = self.pairs[left * len(self.size) + right] = self.merge("".join(pair)) == pair
        return known

    def walk(self, text: str) -> list[int]:
        """Ids of a piece of normalised text."""
        n, size, shorter, pairs, base = len(text), self.size, self.shorter, self.pairs, len(self.size)
        longest = [0] * (n + 1)  # the longest piece that starts at each character
        for end, piece in self.automaton.iter(text):
            longest[end - size[piece] + 1] = piece
        failed = bytearray(n + 1)
        taken: list[int] = []  # pieces; a character that no piece holds is the negative of its place, less one
        at, last, piece = 0, 0, longest[0]
        while at < n:
            while piece:
                to = at + size[piece]
                if not failed[to]:
                    fits = pairs.get(last * base + piece)
                    if fits or fits is None and self._fit(last, piece):
                        break
                piece = shorter[piece]
            if piece:
                taken.append(piece)
                at, last, piece = to, piece, longest[to]
            elif not longest[at] and not failed[at + 1]:
                taken.append(-at - 1)
                at, last, piece = at + 1, 0, longest[at + 1]
            else:
                failed[at] = 1
                given_back = taken.pop()
                at -= size[given_back] if given_back > 0 else 1
                piece = shorter[given_back] if given_back > 0 else 0
                last = max(taken[-1], 0) if taken else 0
        return taken if min(taken, default=0) >= 0 else self._with_unknown(text, taken)

    def _with_unknown(self, text: str, taken: list[int]) -> list[int]:
        ids: list[int] = []
        for piece in taken:
            if piece > 0:
                ids.append(piece)
            elif self.fallback:
                ids += [self.byte[b] for b in text[-piece - 1].encode(errors="replace")]
            elif ids[-1:] != [self.library.unk_id()]:
                ids.append(self.library.unk_id())
        return ids

    def cut(self, text: str) -> list[str]:
        """Pieces of normalised text, some of them empty, that no token crosses."""
        if self.whole:
            return [text]
        if self.lines:
            text = text.replace("\n", " \n ")  # normalised text has no spaces of its own
        if BLANK * 2 in text:
            return [w for part in text.split(" ") for w in re.findall(f"{BLANK}*[^{BLANK}]+|{BLANK}+", part)]
        return text.replace(BLANK, f" {BLANK}").split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces, counts = [], []
        for text in texts:
            own = self.cut(self.library.normalize(text)) if text else []
            pieces += own
            counts.append(len(own))
        ids, size = self.known.of(piece_keys(pieces), lambda new: [pieces[k] for k in new])
        ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum(counts)]
        return np.split(ids, ends[:-1])

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode(errors="each_byte_replaced")
        return text[1:] if ids and self.text.get(ids[0], "")[:1] == BLANK else text


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec a Python worker, so that what it has worked out serves later tasks."""
    return PieceCodec(model)


def encode_texts(documents: DataFrame, model: bytes, keep_ids: bool = True) -> DataFrame:
    """(doc_id, ids, n_tokens, ids_sha256, decoded_sha256) of each text, for the bytes of a model file.

    ids_sha256 is of the decimal ids joined by commas, decoded_sha256 of the
    UTF-8 bytes of the text decoded from them. Without keep_ids, ids is null.
    """
    from hashlib import sha256

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at, texts in text_slices(batch):
                found = codec.encode([t.decode(errors="replace") for t in texts])
                lists = [f.tolist() for f in found]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, len(texts)),
                    "ids": pa.array(lists if keep_ids else [None] * len(texts), pa.list_(pa.int32())),
                    "n_tokens": pa.array([len(x) for x in lists], pa.int64()),
                    "ids_sha256": pa.array([sha256(",".join(map(codec.decimal.__getitem__, x)).encode()).hexdigest() for x in lists]),
                    "decoded_sha256": pa.array([sha256(codec.decode(x).encode()).hexdigest() for x in lists]),
                })

    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
