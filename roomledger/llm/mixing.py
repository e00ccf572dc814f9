"""Mixing of text sources to target weights.

Each source is to give a share of the mix; a source that is too small for its
share is repeated, up to a limit, and what it cannot give falls to the others.
Documents are repeated as often as the source's rate says: the whole part of
the rate for certain, and once more with the probability of its fraction,
decided by a hash of the document, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.operators.sizing import broadcast_if_small
from roomledger.session import cut_lineage

WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17

WORD = r"[^\x20\x09-\x0D]+"


def words_in(text: str | Column) -> Column:
    """Number of words of a text; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row for each source.

    Sources in order of their code points, null last, take ``weights`` in turn.
    They share ``mix_share`` times all sizes by weight; none gets more than
    ``max_repeats`` times its size, and the excess is shared by weight among
    the rest.  So every source gets the same amount for each unit of weight,
    or its limit where that is less.
    """
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full_at = F.col("limit") / F.col("weight")  # the amount for a unit of weight at which the source is at its limit
    before = Window.orderBy("full_at", "turn").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("full_at", "turn").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    return (sizes.withColumn("turn", in_turn)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", full_at)
            # What a unit of weight gets if exactly the sources before this one are at their limits.
            .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(mix_share))
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "turn", "level"))).over(every)["level"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")))


def with_copies(docs: DataFrame, names: Sequence[str], weights: Sequence[float] = WEIGHTS,
                mix_share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``names`` of ``docs`` and ``mix``: size, source_size, target and the number of copies the mix takes.

    Repeated rows get the same number of copies each, since the document's id
    and text decide.
    """
    sized = docs.select(*names, F.struct(F.col("source").alias("source"), words_in("text").alias("size"),
                                         F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")).alias("mix"))
    sizes = docs.groupBy("source").agg(F.sum(words_in("text")).alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, mix_share, max_repeats).select(F.struct("*").alias("to")))
    rate = F.when(F.col("to.source_size") > 0, F.col("to.target") / F.col("to.source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned("mix.draw", 11) / F.lit(float(1 << 53))
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).alias("copies")
    return sized.join(broadcast_if_small(targets), F.col("mix.source").eqNullSafe(F.col("to.source"))).select(
        *names, F.struct("mix.size", "to.source_size", "to.target", copies).alias("mix"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE,
        max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it, with the same columns."""
    kept = F.struct("*").alias("row")
    rows = docs.select("doc_id", "text", "source", kept)
    return with_copies(rows, ["row"], weights, mix_share, max_repeats, seed).where("mix.copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "mix.copies"))).select("row.*")


def mixing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of the folder the mix takes, with sizes and targets."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return with_copies(docs, ["doc_id"]).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
