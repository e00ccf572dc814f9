"""Size check before broadcasting a join side.

A side is broadcast only after its bytes have been summed and found small;
otherwise the join is left to the planner (sort-merge or shuffled hash join,
re-planned by adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default bound for broadcasting a dimension or a list of search terms.
BROADCAST_MAX_BYTES = 64 << 20
ROW_OVERHEAD = 16


def size_in_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take, summed by the executors."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) + 8
             if kind in ("string", "binary") or "<" in kind else F.lit(8) for name, kind in df.dtypes]
    row = sum(sizes, F.lit(ROW_OVERHEAD))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it takes at most ``max_bytes``."""
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df


def spread(df: DataFrame) -> DataFrame:
    """Give per-row heavy work every core when the input arrives in fewer splits.

    A large input is read in many splits and is returned unchanged, so this
    adds no shuffle at scale; a small one (a file of one or two Parquet row
    groups) would otherwise be processed by one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def join_left_spread(rows: DataFrame, table: DataFrame, key: str, unmatched: Column, own: str) -> DataFrame:
    """``rows`` left-joined with ``table`` on ``key``, where nothing in ``table`` fits the ``unmatched`` rows.

    Such rows share one key, null or a marker, and would all meet in one task;
    their numbers in the column ``own`` spread them over all tasks.
    """
    apart = F.when(unmatched, F.col(own)).otherwise(F.col(key))
    return (rows.withColumn("_apart", apart)
            .join(table.withColumn("_apart", F.col(key)), [key, "_apart"], "left").drop("_apart"))
