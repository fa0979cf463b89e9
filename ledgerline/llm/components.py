"""Connected components of a graph of links that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def _is_settled(links: DataFrame) -> bool:
    """True if each node either has one link to a smaller node or has only links from larger ones."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least")).where("down > 1 or (down = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (a, b); a component is named by its smallest node.

    Alternates two steps until every node is linked to its component's
    smallest and to no other: each node's larger neighbours, then its smaller
    ones, are linked to the smallest node it knows. The number of turns grows
    with the logarithm of the longest chain, and a node with very many links is
    split over tasks by the join.
    """

    def to_smallest(pairs: DataFrame) -> DataFrame:
        """pairs (u, v): link v to the smallest node among u and its neighbours."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        return pairs.join(least, "u").select("u", "v", "least")

    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not _is_settled(links):
        both = links.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))
        down = to_smallest(both).where("v > u and v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = to_smallest(down).select(F.explode(F.array("u", "v")).alias("a"), F.col("least").alias("b"))
        links = materialize(small.where("a <> b").distinct())
    return links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
