from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerline.schema import SALES_SCHEMA


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    elif not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    return session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerline-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def sales_frame(spark: SparkSession, csv_text: str):
    """Rows typed into the store schema from CSV text; empty cells are null."""
    import io

    import pandas as pd

    pdf = pd.read_csv(io.StringIO(csv_text), dtype=str, keep_default_na=False)
    rows = []
    for rec in pdf.to_dict("records"):
        out = []
        for f in SALES_SCHEMA.fields:
            v = rec.get(f.name, "")
            if v == "":
                out.append(None)
            elif f.name == "order_date":
                out.append(pd.Timestamp(v).to_pydatetime())
            elif f.name in ("quantity", "unit_price", "total_price"):
                out.append(float(v))
            else:
                out.append(v)
        rows.append(tuple(out))
    return spark.createDataFrame(rows, SALES_SCHEMA)
