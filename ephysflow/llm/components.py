"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephysflow.llm.text import stored


def downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of nodes, a and b.  Returns node and component,
    one row for each node but the smallest of its component.

    Each round hangs the larger neighbours of every node below its smallest
    neighbour, then the smaller ones likewise, until every component is a star.
    Rounds grow with the logarithm of the longest chain.  Minima are taken
    before the shuffle, so a node with very many links stays cheap.
    """
    links, before = stored(downward(links), "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = downward(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(downward(small.union(low)), "links")
        now = links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
