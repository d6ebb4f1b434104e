"""Formatting chat logs for training, after collapsing cumulative snapshots.

Chat systems often log a conversation again after each turn, so the log holds every beginning of
it.  A rolling hash over the turns identifies each beginning; conversations that are a beginning of
a longer one are dropped by an anti-join, and equal ones are kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.tables import identity, read


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no longer conversation begins with: ``conv_id, n_turns, copies``.

    ``copies`` counts the conversations with just these turns, of which the smallest ``conv_id``
    stays.  Turns are compared by role and text, where null differs from the empty text, in the
    order of ``turn`` (nulls first, ties by content); a repeated row counts once.
    """
    one, two = identity(F.col("role"), F.col("text"))
    rows = turns.select("conv_id", "turn", one.alias("h1"), two.alias("h2")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    prefixes = (
        rows.withColumn("length", F.row_number().over(order))
        .withColumn("p1", F.bit_xor(F.xxhash64("length", "h1", "h2")).over(rolling))
        .withColumn("p2", F.bit_xor(F.xxhash64("h2", "h1", "length")).over(rolling))
        .withColumn("n_turns", F.count("*").over(whole))
        .select("conv_id", "length", "p1", "p2", "n_turns")
    )
    key = ["length", "p1", "p2"]
    # Conversations are merged first, so a log repeated many times meets the anti-join as one row.
    complete = (
        prefixes.where("length = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    )
    beginnings = prefixes.where("length < n_turns").select(*key).distinct()
    return complete.join(beginnings, key, "left_anti").select("conv_id", F.col("length").alias("n_turns"), "copies")


def render(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """Write each conversation of ``kept`` as one training text, added as ``text``.

    Each turn becomes ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  Such
    markers inside a turn are broken up, so a turn can't pretend to be several.  A null role is
    written as ``unknown`` and a null text as empty.
    """
    ids = kept.select(F.col("conv_id").alias("kept_id"))
    rows = turns.select("conv_id", "turn", "role", "text").join(ids, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")

    def written(turn):
        safe = [F.replace(F.coalesce(turn[c], F.lit(other)), F.lit("<|"), F.lit("< |")) for c, other in (("role", "unknown"), ("text", ""))]
        return F.concat(F.lit("<|im_start|>"), safe[0], F.lit("\n"), safe[1], F.lit("<|im_end|>"))

    texts = rows.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    texts = texts.select(F.col("conv_id").alias("text_id"), F.array_join(F.transform("turns", written), "\n").alias("text"))
    return kept.join(texts, F.col("conv_id").eqNullSafe(F.col("text_id"))).drop("text_id")


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    turns = read(spark, root, "conversations")
    return render(turns, maximal_conversations(turns))
