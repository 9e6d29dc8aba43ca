"""Connected components of a graph given as links, in joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest of its neighbours ``b`` and itself."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def _content(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number of
    rounds grows with the logarithm of the longest path.  A node with very many
    links is aggregated before the shuffle and split by the skew join, never
    gathered.  Each round is written to the checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, _content(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = large.join(_smallest(large), "a")
        links = (small.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("root").alias("b")), F.struct("a", F.col("root").alias("b")))))
                 .select("col.*").where("a <> b").distinct().checkpoint())
        before, now = now, _content(links)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
