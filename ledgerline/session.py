"""Session settings the library relies on, and where it may write scratch data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs switch on. Every timestamp here is zone-less and parsed
# or built without the session time zone, so the zone is left as it is.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Most bytes of rows that a task hands to its Python worker at once.
ARROW_BATCH = "2m"


def bound_batches(spark: SparkSession) -> SparkSession:
    """Hand rows to Python workers in small batches; returns the same session.

    Both sides hold a batch, so Spark's usual 64 MB take several hundred MB of an
    executor that runs many tasks over long texts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job here expects; returns the same session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir``; a machine-local temporary folder is
    never used, since executors on other hosts could not see it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Later reads use the written copy, so a retried task never recomputes the
    inputs, and a small table used twice (counted, then joined) is built once.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
