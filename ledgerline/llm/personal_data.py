"""Personal data in texts: email and IP addresses, card and phone numbers.

Fixed patterns give the base spans. A character tagger, trained on spans of the
documents themselves and on variants of them (phones without ``+``, emails with
blanks around ``@``), adds spans that the patterns miss. All personal data of
these kinds holds a digit or ``@``, so the tagger reads the windows with one.
Windows overlap by half; where they do, their scores are blended, and one
search decodes each stretch of windows as a whole.

An added span must not touch a base span and must hold what its kind needs
(digits, check sum). Positions are in code points, ends exclusive. Null and
empty texts have no spans. Rows are independent: repeated rows and null ids are
kept as they are. Without any base span in the documents no tagger is trained
and nothing is added. Other columns are ignored by ``find_personal_data``
and kept by ``redact``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tagger import Tagger
from ledgerline.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MARK = re.compile(rb"[0-9@]")

Span = tuple[int, int, int]  # number of the kind, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _valid(kind: int, found: str) -> bool:
    if kind == 0:
        return True
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    digits = _NOT_DIGIT.sub("", found)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Leftmost emails; each ``@`` is looked at once, however long the text around it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            done = m.end()
            yield 0, start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start; leftmost and apart within a kind."""
    spans = list(_emails(text))
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return spans


def _classes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.uint8)


def _window_starts(chars: np.ndarray) -> np.ndarray:
    """Starts of the windows, half a window apart, that hold a digit or @."""
    marks = np.flatnonzero(((chars >= 48) & (chars <= 57)) | (chars == 64))
    half = WINDOW // 2
    return half * np.unique(np.concatenate([marks // half, np.maximum(marks // half - 1, 0)]))


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with a digit or @ and their tags: 0 outside, 2k+1 for a span's first character, 2k+2 for the rest."""
    for batch in batches:
        for _, texts in text_slices(batch):
            windows, tags = [], []
            for raw in texts:
                if not _MARK.search(raw):
                    continue
                text = raw.decode(errors="replace")
                chars = np.pad(_classes(text), (0, WINDOW), constant_values=32)
                own = np.zeros(len(chars), np.uint8)
                for kind, start, end in base_spans(text):
                    own[start:end] = 2 * kind + 2
                    own[start] = 2 * kind + 1
                for at in _window_starts(chars):
                    windows.append(chars[at : at + WINDOW].tobytes())
                    tags.append(own[at : at + WINDOW].tobytes())
            yield pa.record_batch({"chars": pa.array(windows, pa.binary()), "tags": pa.array(tags, pa.binary())})


def _variants(chars: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copies in which phones lose their plus sign and emails have a blank on either side of @."""
    chars, tags = chars.copy(), tags.copy()
    for own, tag in zip(chars, tags, strict=True):
        for at in np.flatnonzero((own[:-1] == 43) & (tag[:-1] == 7)):
            own[at], tag[at], tag[at + 1] = 32, 0, 7
        for at in np.flatnonzero((own[2:-2] == 64) & (tag[2:-2] == 2))[:1] + 2:
            own[at + 2 :], tag[at + 2 :] = own[at:-2].copy(), tag[at:-2].copy()
            own[at : at + 3], tag[at : at + 3] = (32, 64, 32), 2
    return chars, tags


def fit_tagger(documents: DataFrame, max_windows: int = 3_000) -> Tagger | None:
    """Train on at most max_windows different windows of the documents, taken by their hash."""
    found = documents.select("text").mapInArrow(_training_windows, "chars binary, tags binary").distinct()
    rows = found.orderBy(F.xxhash64("chars"), "chars", "tags").limit(max_windows).toPandas()
    if not len(rows):
        return None
    chars, tags = (np.frombuffer(b"".join(rows[c]), np.uint8).reshape(-1, WINDOW) for c in ("chars", "tags"))
    if not tags.any():
        return None
    more_chars, more_tags = _variants(chars, tags)
    return Tagger(2 * len(KINDS) + 1).fit(np.concatenate([chars, more_chars]), np.concatenate([tags, more_tags]).astype(np.int64))


def _tagged(tagger: Tagger, texts: dict[int, str]) -> Iterator[tuple[int, Span]]:
    """(key of text, span) for all spans that the tagger sees."""
    windows, stretches = [], []  # a stretch: key, first character, first window, number of windows
    for key, text in texts.items():
        chars = np.pad(_classes(text), (0, WINDOW), constant_values=32)
        starts = _window_starts(chars[: len(text)])
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > WINDOW // 2) + 1):
            if len(run):
                stretches.append((key, int(run[0]), len(windows), len(run)))
                windows += [chars[at : at + WINDOW] for at in run]
    if not windows:
        return
    scores = np.concatenate([tagger.scores(np.stack(windows[k : k + 4096])) for k in range(0, len(windows), 4096)])
    half = WINDOW // 2
    trust = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])[:, None] + 1.0
    stretches.sort(key=lambda s: s[3])
    while stretches:  # stretches of like length are decoded together
        n = 1
        while n < len(stretches) and (n + 1) * stretches[n][3] < 20_000 and stretches[n][3] <= 2 * stretches[0][3]:
            n += 1
        group, stretches = stretches[:n], stretches[n:]
        length = (group[-1][3] + 1) * half
        sums, weights = np.zeros((n, length, scores.shape[2])), np.zeros((n, length, 1))
        for row, (_, _, first, count) in enumerate(group):
            for k in range(count):
                sums[row, k * half : k * half + WINDOW] += scores[first + k] * trust
                weights[row, k * half : k * half + WINDOW] += trust
        sums[..., 0] += weights[..., 0] == 0
        tags = tagger.decode(sums / np.maximum(weights, 1))
        for (key, start, _, count), row in zip(group, tags, strict=True):
            row = row[: (count + 1) * half]
            kind = (row.astype(int) + 1) // 2
            edges = np.flatnonzero(np.diff(kind, prepend=0, append=0) | np.append(row % 2 == 1, False))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if kind[a]:
                    yield key, (int(kind[a]) - 1, start + int(a), min(start + int(b), len(texts[key])))


def _plausible(kind: int, found: str) -> bool:
    if kind == 0:
        close = found.replace(" ", "")
        return list(_emails(close)) == [(0, 0, len(close))]
    return kind > 1 and not re.search(r"[^0-9 ().+/-]", found) and _valid(kind, found)


def all_spans(texts: list[bytes], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """(base spans, added spans) of each text."""
    marked = {k: t.decode(errors="replace") for k, t in enumerate(texts) if _MARK.search(t)}
    spans: list[tuple[list[Span], list[Span]]] = [([], []) for _ in texts]
    for k, text in marked.items():
        spans[k][0].extend(base_spans(text))
    for k, (kind, start, end) in _tagged(tagger, marked) if tagger else ():
        found = marked[k][start:end]
        start, end = start + len(found) - len(found.lstrip()), start + len(found.rstrip())
        if start < end and _plausible(kind, marked[k][start:end]):
            spans[k][1].append((kind, start, end))
    for base, added in spans:
        if added and base:
            taken = sorted((s, e) for _, s, e in base)
            ends = np.maximum.accumulate([e for _, e in taken])
            before = np.searchsorted([s for s, _ in taken], [e for _, _, e in added])
            added[:] = [x for x, n in zip(added, before, strict=True) if not n or ends[n - 1] <= x[1]]
    return spans


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, base, added) per row: arrays of (kind, start, end), base by kind as in KINDS, then start."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch):
                found = all_spans(texts, tagger)
                as_rows = lambda k: [[{"kind": KINDS[n], "start": a, "end": b} for n, a, b in sorted(x[k])] for x in found]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, len(texts)), "base": pa.array(as_rows(0), kind), "added": pa.array(as_rows(1), kind)})

    documents = documents.select("doc_id", "text")
    row = "array<struct<kind:string,start:bigint,end:bigint>>"
    return documents.mapInArrow(find, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, base {row}, added {row}")


def redact(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The same rows and columns; in text, each span is replaced by its kind, as ``<EMAIL>``."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for at, texts in text_slices(batch):
                clean = []
                for raw, (base, added) in zip(texts, all_spans(texts, tagger), strict=True):
                    if not base and not added:
                        clean.append(raw)
                        continue
                    text, parts, done = raw.decode(errors="replace"), [], 0
                    for start, end, kind in sorted((s, e, k) for k, s, e in base + added):
                        if start >= done:
                            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
                        done = max(done, end)
                    clean.append("".join([*parts, text[done:]]).encode())
                rows = batch.slice(at, len(texts))
                gone = rows.column(place).is_null().to_pylist()
                column = pa.array([None if g else c for g, c in zip(gone, clean, strict=True)], pa.binary()).cast(batch.schema.field(place).type)
                yield rows.set_column(place, batch.schema.field(place), column)

    return documents.mapInArrow(replace, documents.schema)
