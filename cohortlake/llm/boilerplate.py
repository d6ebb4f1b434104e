"""Removing lines that many sites share, such as licence notes, menus and disclaimers.

A HyperLogLog sketch for each distinct line, merged by aggregation, estimates on how many sites the
line stands.  Sketches decide the clear cases; lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import identity, read, stored

#: Sketches of 2**12 registers err by 1.6 % (one standard deviation).
SKETCH_SIZE = 12
#: Lines whose estimate is within this share of the threshold are counted exactly.
NEAR = 0.25


def _lines(docs: DataFrame) -> DataFrame:
    """The non-blank lines: hashes of row (k1, k2) and line (h1, h2), position and site."""
    k1, k2 = identity(F.col("doc_id"), F.col("text"))
    site = F.coalesce(F.col("source"), F.lit(""))
    lines = docs.select("doc_id", k1.alias("k1"), k2.alias("k2"), site.alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    h1, h2 = identity(F.trim("line"))
    return lines.where(F.trim("line") != "").select("doc_id", "k1", "k2", "at", "site", h1.alias("h1"), h2.alias("h2"))


def shared_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Lines standing on ``min_sites`` sites or more: their hashes and their first place in the corpus."""
    lines = _lines(docs)
    spread = (
        lines.groupBy("h1", "h2")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_SIZE)).alias("sites"),
            F.min(F.struct("doc_id", "at", "k1", "k2")).alias("first"),
        )
        .where(F.col("sites") >= min_sites * (1 - NEAR))
    )
    spread = stored(spread, "line-spread")
    near = F.col("sites") <= min_sites * (1 + NEAR)
    exact = (
        lines.join(spread.where(near).select("h1", "h2"), ["h1", "h2"], "left_semi")
        .select("h1", "h2", "site")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    clear = spread.where(~near)
    return clear.select("h1", "h2", "first").union(spread.join(exact, ["h1", "h2"], "left_semi").select("h1", "h2", "first"))


def remove_shared_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Drop lines found on ``min_sites`` sites or more everywhere but at their first place.

    Returns ``doc_id, text, n_lines, n_removed`` for every row.  Lines are compared without
    surrounding blanks; blank lines always stay.  The first place is the one with the smallest
    ``doc_id``, so no line is lost from the corpus.  A null source is a site of its own, a null text
    stays null and has no lines, and repeated rows are treated alike.
    """
    repeated = _lines(docs).join(shared_lines(docs, min_sites), ["h1", "h2"])
    place = F.struct("doc_id", "at", "k1", "k2")
    removed = (
        repeated.where(~place.eqNullSafe(F.col("first"))).groupBy("k1", "k2").agg(F.collect_set("at").alias("removed"))
    )
    k1, k2 = identity(F.col("doc_id"), F.col("text"))
    rows = docs.select("doc_id", "text", k1.alias("k1"), k2.alias("k2")).join(removed, ["k1", "k2"], "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, at: ~F.array_contains("removed", at))
    return rows.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return remove_shared_lines(read(spark, root, "documents"), min_sites=5)
