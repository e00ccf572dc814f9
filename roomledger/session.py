"""Session settings for running the jobs, and the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at run time, which matters for the
# hot hotel and visitor that hold a large share of the bookings.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roomledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and snapshots.

    Reads ``spark.checkpoint.dir`` from the session and makes it the
    SparkContext checkpoint folder.  Jobs that cut lineage or write
    intermediate tables use it; it must be a path every executor can reach.
    When the session names none, a folder inside the SQL warehouse (the
    shared location tables are written to) is used instead, unless executors
    on other machines could not reach it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = warehouse.rstrip("/") + "/_roomledger_checkpoints"
    if not current:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for a job's outputs."""
    import uuid
    return f"{checkpoint_folder(spark).rstrip('/')}/outputs/{name}-{uuid.uuid4().hex}"


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand at most ``rows`` rows at a time to Python.

    Both the executor's JVM and its Python workers hold whole batches, which
    takes much memory where rows carry long texts.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the reloaded copy."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df):
    """Write ``df`` below the checkpoint folder and return a reader of the written rows.

    For loops: the planner multiplies its size estimates with every join, and a
    checkpoint keeps them, so that they grow from round to round; files are
    simply as large as they are.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
