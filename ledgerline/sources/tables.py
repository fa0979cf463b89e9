"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import SALES_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sales fact table, read with the fixed store schema."""
    return spark.read.schema(SALES_SCHEMA).parquet(f"{folder.rstrip('/')}/order_lines.parquet")
