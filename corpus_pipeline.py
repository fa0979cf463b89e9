"""From raw documents to token ids, in five stages.

Toxic documents go, of each group of near duplicates one stays, documents that
hold benchmark items go, personal data is replaced by its kind, and the rest is
encoded with a SentencePiece model. ``run`` writes the result of each stage to
the shared checkpoint folder and reads it for the next, so a lost executor costs
no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import jobs, personal_data, toxicity
from ledgerline.llm.decontamination import benchmark_matches
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.sentence_pieces import encode_texts
from ledgerline.session import bound_batches, materialize, run_dir

#: Column that tells apart different texts under one id.
ROW_KEY = "_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels, doesn't reject. Null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    return toxicity.keep_accepted(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest id; of rows with the same id and text, one.

    Different texts under one id are judged each for itself, and go before copies whose id is their own.
    Rows with a null id are compared with each other only for equal texts.
    """
    text = F.xxhash64("text")
    shared = materialize(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("x"), F.max(text).alias("y")).where("x <> y").select("doc_id"))
    if shared.isEmpty():
        keyed = docs.withColumn(ROW_KEY, F.col("doc_id").cast("bigint"))
    else:
        above = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)  # beyond usual ids
        marked = docs.join(shared.withColumn(ROW_KEY, F.lit(True)), "doc_id", "left")
        keyed = marked.withColumn(ROW_KEY, F.when(F.col(ROW_KEY), above).otherwise(F.col("doc_id").cast("bigint")))
    classes = near_duplicates(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return keyed.join(copies, ROW_KEY, "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Each text is judged for itself, whatever other rows share its id."""
    keyed = docs.withColumn(ROW_KEY, F.xxhash64("text"))
    leaks = benchmark_matches(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))
    return keyed.join(leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct(), ROW_KEY, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars, where there is one, follows the text."""
    redacted = personal_data.redact(docs, personal_data.fit_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    length = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens, ids_sha256, decoded_sha256) of each document."""
    return encode_texts(docs, jobs.tokenizer_file(jobs.PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = bound_batches(spark).read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
