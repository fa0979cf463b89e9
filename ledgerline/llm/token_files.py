"""Token ids of a corpus as Huffman-coded files, in ascending document order.

A folder written here has three Parquet tables. ``tokens`` has one row per
document: its id, how many ids it has, its bits, and the bit at which each block
of 1,024 ids starts, so that blocks can be read on their own. ``code`` has the
length of each id's canonical code, made from the counts of all documents, and
``parts`` the number of ids before each of the files, so that every document
knows its place in the whole sequence of ids.

The tokenizer must drop white space, never join text across it, and part
letters from a full stop or comma after them. Each document
ends with an end id. Null and empty texts have only that. Null document ids come
first; rows that share an id are kept, ordered by their ids' bytes. No documents
give empty tables. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.huffman import Code, code_lengths
from ledgerline.llm.word_ids import WordIds, spans
from ledgerline.llm.words import Words, byte_table, text_slices
from ledgerline.session import run_dir

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BLOCK = 1024

#: Longest code in bits, unless more ids occur than such codes can tell apart.
LONGEST = 16


_MARK, _LETTER = byte_table(b".,"), byte_table(bytes([*range(65, 91), *range(97, 123)]))


def pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each piece starts and ends in the words' data, and how many pieces each text has.

    A piece is a word. A full stop or comma that ends a word after a letter is a
    token of its own, so it is a piece and the word is looked up without it.
    """
    marked = _MARK[words.data[words.end - 1]] & (words.end - words.start > 1) & _LETTER[words.data[words.end - 2]]
    bounds = np.concatenate([[0], np.cumsum(marked)])
    at = np.arange(len(words)) + bounds[:-1]
    start = np.zeros(len(words) + bounds[-1], np.int64)
    end = np.zeros_like(start)
    start[at], end[at] = words.start, words.end - marked
    start[at[marked] + 1], end[at[marked] + 1] = words.end[marked] - 1, words.end[marked]
    return start, end, np.diff(words.first + bounds[words.first])


#: Words of these letters alone can go straight to a tokenizer's model.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """What the tokenizer's model is given for each letter, for str.translate.

    Empty if the tokenizer may cut a run of letters, or changes a letter by its neighbours.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None or any(_LETTERS.search(t.content) and t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values()):
        return {}
    read = lambda text: [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]
    letters = [c for c in map(chr, range(256)) if _LETTERS.fullmatch(c)]
    forms = {ord(c): "".join(read(c)) for c in letters}
    runs = ("".join(letters), "".join(reversed(letters)))
    return forms if all(read(run) == [run.translate(forms)] for run in runs) else {}


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> WordIds:
    """Ids of words, kept by each Python worker across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are parallel already
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    forms, model = letter_forms(library), library.model

    def encode(new: list[bytes]) -> list[list[int]]:
        words = [w.decode(errors="replace") for w in new]
        found = [[t.id for t in model.tokenize(w.translate(forms))] if forms and _LETTERS.fullmatch(w) else None for w in words]
        others = iter(library.encode_batch_fast([w for w, ids in zip(words, found, strict=True) if ids is None], add_special_tokens=False))
        return [next(others).ids if ids is None else ids for ids in found]

    return WordIds(encode)


def tokenize(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids): little-endian 32-bit ids of each text and the end id, for a tokenizer's JSON text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _words(tokenizer)
        for batch in batches:
            for at, texts in text_slices(batch):
                words = Words(texts)
                start, end, counts = pieces(words)
                data = words.data.tobytes()
                ids, size = known.of(words.prints_between(start, end), lambda new: [data[a:b] for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)])
                ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum(counts)]
                ids = np.insert(ids, ends, end_id).astype("<i4")
                ends = 4 * np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                column = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, len(texts)), "ids": column})

    documents = documents.select("doc_id", "text")
    return documents.mapInArrow(encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids binary")


def _id_lists(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, all ids in turn and the number of each row's, for some rows at a time."""
    for at, rows in text_slices(batch, "ids", most=8 << 20):
        yield at, np.frombuffer(b"".join(rows), "<i4"), np.fromiter((len(r) // 4 for r in rows), np.int64, len(rows))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for _, ids, _ in _id_lists(batch):
            own = np.bincount(ids, minlength=len(total))
            own[: len(total)] += total
            total = own
    seen = np.flatnonzero(total)
    yield pa.record_batch({"id": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})


def write_token_files(tokens: DataFrame, folder: str) -> None:
    """Write the ids of all documents (doc_id, ids) to a new folder."""
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(_count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # a row for each id of the vocabulary at most
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    by_id[counts["id"]] = counts["n"]
    lengths = code_lengths(by_id, max(LONGEST, int(np.ceil(np.log2(max(len(counts), 1))))))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist(), strict=True)), "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = Code(lengths), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, ids, n in _id_lists(batch):
                data, start, bits = code.write(ids, n, BLOCK)
                blocks = np.concatenate([[0], np.cumsum((n + BLOCK - 1) // BLOCK)])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, len(n)),
                    "part": pa.array(np.full(len(n), part), pa.int32()),
                    "start": pa.array(before + np.cumsum(n) - n),
                    "n_tokens": pa.array(n),
                    "blocks": pa.ListArray.from_arrays(pa.array(blocks, pa.int32()), pa.array(bits, pa.int64())),
                    "data": pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(start.astype(np.int32)), pa.py_buffer(data)]),
                })
                before += int(n.sum())

    kind = tokens.schema["doc_id"].dataType.simpleString()
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, f"doc_id {kind}, part int, start bigint, n_tokens bigint, blocks array<bigint>, data binary").write.parquet(f"{folder}/tokens")
    sizes = sorted(spark.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens")).collect())  # a row for each file
    before = np.cumsum([0, *(n for _, n in sizes)])
    spark.createDataFrame([(p, int(b)) for (p, _), b in zip(sizes, before)], "part int, before bigint").coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of each document: start counts the ids of all documents before it."""
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["id"]] = code["bits"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for at, rows in text_slices(batch, "data", most=4 << 20):
                n = batch.column("n_tokens").slice(at, len(rows)).to_numpy()
                blocks = batch.column("blocks").slice(at, len(rows))
                count = (n + BLOCK - 1) // BLOCK
                first = np.cumsum([0, *map(len, rows)])[:-1]
                left = np.repeat(n, count) - BLOCK * spans(np.zeros(len(n), np.int64), count)
                ids = code.read(b"".join(rows), blocks.flatten().to_numpy() + 8 * np.repeat(first, count), np.minimum(left, BLOCK))
                ends = 4 * np.concatenate([[0], np.cumsum(n)])
                own = batch.slice(at, len(rows)).select(["doc_id", "start"])
                yield own.append_column("ids", pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype("<i4"))]))

    tokens = spark.read.parquet(f"{folder}/tokens").join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
    tokens = tokens.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "blocks", "data")
    return tokens.mapInArrow(unpack, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, start bigint, ids binary")


def token_files(documents: DataFrame, tokenizer: str, end_id: int) -> str:
    """Tokenize documents and write their files; returns the new folder, under the shared checkpoint folder."""
    folder = run_dir(documents.sparkSession, "token-files")
    tokenize(documents, tokenizer, end_id).write.option("compression", "zstd").parquet(f"{folder}/plain")
    write_token_files(documents.sparkSession.read.parquet(f"{folder}/plain"), folder)
    return folder
