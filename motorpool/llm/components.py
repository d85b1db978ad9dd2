"""Connected components of a graph too large for one machine.

Each round first links every node's larger neighbours to the smallest one it knows, then
does the same among smaller neighbours.  Links shrink to stars around the smallest node of
each component after a number of rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node that is not the smallest of its component.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links do not matter,
    and links with a null end are ignored.  A node missing from the result is its own
    component's smallest node.
    """
    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        stars = cut_lineage(_among_smaller(_to_larger(stars)))


def _to_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(low.select("a", F.col("low").alias("b"))).distinct()
