"""Contiguous shards of nearly equal bytes.

Documents are dealt out by ranges of ``doc_id``.  The byte totals of the partitions, summed up in
order, say where in the whole corpus each partition begins; a running sum inside the partition then
places every document, and equal byte targets cut the corpus into shards.  Only ids, sizes and
checksums move, never texts, and no step needs more than one partition's rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.tables import read, shuffle_partitions, stored


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in one of ``shards`` contiguous shards, in the order of ``doc_id``.

    Returns ``doc_id, size, text_crc32, shard, slot``.  A document's size is its UTF-8 bytes plus
    one, and it goes to the shard in whose byte range it begins, so shards differ from the target by
    less than one document.  ``slot`` numbers a shard's documents from 0 without gaps.

    A null text counts as empty and a null id comes first.  Rows sharing an id follow one another,
    ordered by checksum and size; a document longer than a shard may leave the next ones empty.  An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    key = ["doc_id", "text_crc32", "size"]
    ranged = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), *key)
    # Stored, because a second evaluation could draw other range bounds.
    ordered = stored(ranged.withColumn("part", F.spark_partition_id()), "shard-order")

    # One row for each partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"),
    )

    inside = Window.partitionBy("part").orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("bytes_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = (
        ordered.join(F.broadcast(starts), "part")
        .withColumn("shard", F.least(F.floor(begin * F.lit(shards) / F.col("total")), F.lit(shards - 1)).cast("int"))
        .withColumn("index", F.col("rows_before") + F.count("*").over(inside))
    )
    first = placed.groupBy("shard").agg(F.min("index").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("index") - F.col("first")).alias("slot")
    )


def with_shard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the shard of each row as ``shard``, without moving the texts; a column of that name is replaced.

    Contiguous shards are told apart by the first id of each.  Where rows that share an id reach over
    several shards, each row is dealt to one of them by its place in the table, in the right proportions.
    """
    placed = shard_by_bytes(docs, shards)
    cuts = placed.groupBy("shard").agg(F.min("doc_id").alias("id")).where("shard > 0").orderBy("shard").collect()
    shard = F.lit(0)
    for cut in cuts:
        shard = F.when(F.col("doc_id") >= F.lit(cut["id"]), F.lit(cut["shard"])).otherwise(shard)
    # Only ids at the cuts can stand in several shards, so this has at most two rows for each shard.
    parts = placed.where(F.col("doc_id").isin([c["id"] for c in cuts])).groupBy("doc_id", "shard").agg(F.count("*").alias("n"))
    by_id: dict = {}
    for row in parts.orderBy("doc_id", "shard").collect():
        by_id.setdefault(row["doc_id"], []).append((row["shard"], row["n"]))
    for doc_id, found in by_id.items():
        if len(found) > 1:
            left = total = sum(n for _, n in found)
            at = F.pmod(F.xxhash64("shard"), F.lit(total))
            own = F.lit(found[0][0])
            for number, n in reversed(found):
                left -= n
                own = F.when((at >= left) & (at < left + n), F.lit(number)).otherwise(own)
            shard = F.when(F.col("doc_id") == F.lit(doc_id), own).otherwise(shard)
    return docs.withColumn("shard", F.monotonically_increasing_id()).withColumn("shard", shard)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with size, checksum and position in the shard."""
    placed = shard_by_bytes(read(spark, root, "documents"), 16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
