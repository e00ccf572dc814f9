"""Connected components of a link table, as joins and sums that spread over the cluster.

Every round replaces links by shorter ones: first each node passes its least
neighbour on to its larger neighbours, then to its smaller ones.  The links
end as stars around the least node of each component.  A node may have any
number of links: the least neighbour is a pre-aggregated minimum, and the
join that hands it out can be split where one node holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.session import cut_lineage


def _pass_on_least(links: DataFrame) -> DataFrame:
    """``node, other, least``: each link with the least of the node and all its neighbours."""
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return links.join(least, "node")


def _round(links: DataFrame) -> DataFrame:
    both_ways = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    outward = _pass_on_least(both_ways).where("other > node").select(
        F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    inward = _pass_on_least(outward)
    return inward.select(F.explode(F.array(
        F.struct("node", F.col("least").alias("other")),
        F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("link")
    ).select("link.*").where("node > other").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``links`` whose component has another node.

    ``component`` is the least node reachable, itself included.  Links run both
    ways; nulls, repeated links and links of a node to itself count for nothing.
    The least node itself is not listed.  Each round is kept in the shared
    checkpoint folder.
    """
    links = cut_lineage(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
                        .where(f"{left} <> {right}").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        state, links = now, cut_lineage(_round(links))
