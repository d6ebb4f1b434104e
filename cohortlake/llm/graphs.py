"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For every node of the links (``a``, ``b``) the smallest node of its component: ``node, root``.

    Every round hands each node's neighbours to the smallest among them, first those above the node,
    then those below, until only stars are left.  The number of rounds grows with the logarithm of
    the longest path, and no neighbourhood is gathered in one task.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        larger = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct(F.col("b"), F.col("m")), F.struct(F.col("a").alias("b"), F.col("m")))).alias("x"))
        after = stored(smaller.select(F.col("x.b").alias("a"), F.col("x.m").alias("b")).where("a != b").distinct(), "links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
