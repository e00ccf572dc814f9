"""How many rows each of many keyword searches finds.

Testing every search on every row grows with both.  Instead each different
value of a column is looked at once: those of its substrings that are searched
tokens are found by an equality join.  Joined back, they give every row its
tokens.  A search is then tested only on the rows of its rarest token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.sizing import broadcast_if_small
from roomledger.session import store

# In every row; stands for the tokens of a search without any.
ALWAYS = -1


def _substrings(text: Column, lengths: list[int]) -> Column:
    """All substrings of ``text`` of the given lengths; null has none."""
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(text))
    return F.flatten(F.transform(fitting, lambda n: F.transform(
        F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n))))


def count_matches(rows: DataFrame, texts: dict[str, Column], groups: list[list[str]], searches: DataFrame) -> DataFrame:
    """``tokens, matches`` for each different ``tokens`` of ``searches`` that finds any of ``rows``.

    A search finds a row when each of its tokens, none of them null, empty or
    repeated, is part of one of ``texts``, which are given by the column they
    come from.  Columns of one of the ``groups`` are looked up together; groups
    with the most different values come first.
    """
    searches = store(searches.select("tokens").distinct().withColumn("search", F.monotonically_increasing_id()))
    tokens = store(searches.select(F.explode("tokens").alias("token")).distinct().withColumn("id", F.monotonically_increasing_id()))
    lengths = [r[0] for r in tokens.select(F.length("token")).distinct().collect()]
    known = broadcast_if_small(tokens)

    rows, shares = rows.select(*[c for group in groups for c in group]), []
    for number, group in enumerate(groups):
        values = store(rows.select(group).distinct())
        # As elements of an array the texts are made once, not for each of their substrings.
        parts = F.array_distinct(F.flatten(F.transform(F.array(*[texts[c] for c in group]), lambda text: _substrings(text, lengths))))
        found = store(values.select(*group, F.explode(parts).alias("token")).join(known, "token").groupBy(group).agg(
            F.collect_list("id").alias(f"found{number}")))
        shares.append(found.select(F.explode(f"found{number}").alias("id"), F.lit(1 / max(values.count(), 1)).alias("share")))
        side = broadcast_if_small(found.withColumnsRenamed({c: f"_{c}" for c in group}))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
        rows = rows.join(side, same, "left").drop(*group, *[f"_{c}" for c in group])

    # How common a token is decides only where a search is tested, so the share of values will do.
    share = shares[0]
    for more in shares[1:]:
        share = share.unionByName(more)
    share = share.groupBy("id").agg(F.sum("share").alias("share"))
    asked = searches.select("search", F.explode_outer("tokens").alias("token")).join(tokens, "token", "left").join(share, "id", "left").select(
        "search", F.coalesce("id", F.lit(ALWAYS)).alias("id"), F.coalesce("share", F.lit(0.0)).alias("share"))
    asked = asked.groupBy("search").agg(F.collect_list("id").alias("ids"), F.min(F.struct("share", "id"))["id"].alias("rarest"))

    every = F.array(F.array(F.lit(ALWAYS).cast("long")), *[F.col(f"found{n}") for n in range(len(groups))])
    having = rows.select(F.array_distinct(F.flatten(F.array_compact(every))).alias("having"))
    fits = (F.size("ids") == 1) | F.forall("ids", lambda i: F.array_contains("having", i))
    matches = having.select("having", F.explode("having").alias("rarest")).join(broadcast_if_small(store(asked)), "rarest").where(
        fits).groupBy("search").agg(F.count(F.lit(1)).alias("matches"))
    return searches.join(matches, "search").select("tokens", "matches")
