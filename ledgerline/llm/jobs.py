"""Ready-made jobs over a folder of tables: each takes (spark, folder).

The folder holds ``documents.parquet`` (doc_id, text, ...), ``labels.parquet``
(doc_id, toxic, ...), ``benchmark.parquet`` (item_id, text) and ``pages.parquet``
(page_id, url, html). Every job reads all rows and whole texts. Tokenizer files lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import licenses, personal_data, token_counts, token_files, toxicity
from ledgerline.llm.decontamination import benchmark_matches
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.repeated_passages import remove_repeated
from ledgerline.llm.sentence_pieces import encode_texts
from ledgerline.llm.web_archives import archive_pages
from ledgerline.session import bound_batches

#: Files of public tokenizers that the jobs use.
PIECE_MODEL, WORD_TOKENIZER = "piece_bpe_32k.model", "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return bound_batches(spark).read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, from labels of the documents that are not held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~toxicity.held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECTED_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they cover."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and digest of the pattern matches, and all spans with those the tagger adds."""
    documents = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.fit_tagger(documents))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    rank = lambda s: F.array_position(F.array(*map(F.lit, personal_data.KINDS)), s["kind"])
    ordered = F.transform(F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.transform("base", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(F.concat_ws(",", base).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", ordered).alias("spans"),
    )


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names; the driver reads it and sends it to the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sentence_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document: their number, and digests of the ids and of the text decoded from them."""
    found = encode_texts(_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL), keep_ids=False)
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as Huffman-coded files, read them back, and give each document's place and check sum."""
    written = token_files.token_files(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER).decode(), end_id=1)
    return token_files.read_token_files(spark, written).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document under a unigram vocabulary."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), token_counts.ranked_vocabulary(tokenizer_file(PIECE_MODEL)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's words, symbols and repetitions, and whether it is good enough to keep."""
    return judge_quality(_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages found elsewhere, and a digest of the rest."""
    return remove_repeated(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.find_licenses(_table(spark, folder, "documents"), licenses.template_table(spark))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back, and tell how each page was stored."""
    return archive_pages(_table(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
