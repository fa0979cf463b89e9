"""Continuous intake: clean upload rows and hand entries as they arrive and
append them to the sales store.

Each micro-batch is appended to the store as one load tagged with the
query's checkpoint and batch id. A batch that is replayed after a failure
finds its tag already committed and is not appended again, so the store
receives every row exactly once. The cleaned rows are also kept, keyed, in
an append-only log for reporting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.intake import (
    clean_rows_flagged,
    manual_sales,
    rejected_manual_entries,
    upload_outcomes,
)
from ledgerline.schema import SALES_COLUMNS
from ledgerline.session import materialize
from ledgerline.sources.store import SalesStore
from ledgerline.streaming.sink import run_until_caught_up


def _appender(store: SalesStore, root: str, name: str, keyed: Callable[[DataFrame], dict[str, DataFrame]]):
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = keyed(batch)
        rows = parts["rows"].persist()
        try:
            tag = f"{root}/{name}#{batch_id}"
            if store.committed_tags().where(F.col("tag") == tag).isEmpty():
                store.append(rows.select(*SALES_COLUMNS), tag=tag)
            for part, df in parts.items():
                out = rows if part == "rows" else df
                out.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
                    f"{root}/{part}"
                )
        finally:
            rows.unpersist()

    return write


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("_batch", T.LongType(), True)])


def _latest(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key from the newest batch that wrote it."""
    values = [c for c in df.columns if c not in key and c != "_batch"]
    return df.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v")).select(*key, "_v.*")


def stream_upload_rows(
    rows_stream: DataFrame,
    files: DataFrame,
    aliases: DataFrame,
    store: SalesStore,
    root: str,
) -> DataFrame:
    """Clean arriving upload rows of loadable files and append them to ``store``.

    ``files`` and ``aliases`` are static lookups. Returns every row appended
    so far with its file_id and row_no.
    """
    spark = rows_stream.sparkSession
    outcomes = materialize(upload_outcomes(files, aliases))
    cleaned = clean_rows_flagged(rows_stream, outcomes).drop("imputed_date", "zeroed_measures")
    sink = _appender(store, root, "upload-rows", lambda b: {"rows": b})
    run_until_caught_up(cleaned, sink, f"{root}/checkpoint", output_mode="append")
    written = spark.read.schema(_with_batch(cleaned.schema)).parquet(f"{root}/rows")
    return _latest(written, ["file_id", "row_no"])


def stream_manual_entries(entries_stream: DataFrame, store: SalesStore, root: str) -> tuple[DataFrame, DataFrame]:
    """Append accepted hand entries to ``store`` as they are submitted.

    Returns (accepted rows keyed by entry_id, rejected entries) so far.
    Order ids depend only on the submit minute, so entries of one minute
    share an id across micro-batches.
    """
    spark = entries_stream.sparkSession
    sink = _appender(
        store,
        root,
        "manual-entries",
        lambda b: {"rows": manual_sales(b), "rejected": rejected_manual_entries(b)},
    )
    run_until_caught_up(entries_stream, sink, f"{root}/checkpoint", output_mode="append")
    accepted_schema = _with_batch(manual_sales(entries_stream).schema)
    rejected_schema = _with_batch(rejected_manual_entries(entries_stream).schema)
    accepted = spark.read.schema(accepted_schema).parquet(f"{root}/rows")
    rejected = spark.read.schema(rejected_schema).parquet(f"{root}/rejected")
    return _latest(accepted, ["entry_id"]), _latest(rejected, ["entry_id"])
