"""Texts that contain search terms, found by pieces of three characters.

Testing every term on every text grows with both.  Instead each text is listed
under all its pieces of three characters, and each term under one: the piece
that the fewest texts have.  An equality join brings them together and the
term itself is then tested.  Only terms without such a piece, blank ones
among them, are tested on every text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.sizing import broadcast_if_small

PIECE = 3


def _pieces(texts: Column) -> Column:
    """All different pieces of an array of texts; shorter texts have none."""
    of_one = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t) - PIECE + 1, F.lit(1))), lambda i: F.substring(t, i, F.lit(PIECE)))
    every = F.flatten(F.transform(F.filter(texts, lambda t: F.length(t) >= PIECE), of_one))
    return F.array_distinct(every)


def matching(rows: DataFrame, texts: list[str], terms: DataFrame, parts: Column, fits: Column) -> DataFrame:
    """``rows`` with the columns of ``terms`` for each pair that ``fits``.

    ``terms`` holds each ``term`` once; ``parts`` is an array of texts that one of
    the columns ``texts`` has to contain for the term to fit.
    """
    terms = terms.withColumn("pieces", _pieces(parts))
    listed = rows.withColumn("piece", F.explode(_pieces(F.array(*texts))))
    asked = terms.select("term", F.explode("pieces").alias("piece"))
    counts = listed.join(broadcast_if_small(asked.select("piece").distinct()), "piece").groupBy("piece").agg(F.count("*").alias("n"))
    # A piece that no text has leaves no count: then nothing contains the term.
    rarest = asked.join(broadcast_if_small(counts), "piece", "left").groupBy("term").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))["piece"].alias("piece"))
    found = listed.join(broadcast_if_small(terms.join(rarest, "term")), "piece").where(fits)
    tested = rows.join(broadcast_if_small(terms.where(F.size("pieces") == 0)), fits)
    columns = [*rows.columns, *(c for c in terms.columns if c != "pieces")]
    return found.select(columns).unionByName(tested.select(columns))


def like_any(texts: list[str], pattern: Column) -> Column:
    return reduce(lambda a, b: a | b, (F.like(F.col(t), pattern) for t in texts))
