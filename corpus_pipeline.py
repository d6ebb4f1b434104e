"""Preparing a training corpus from raw documents, one stage after the other.

Each stage takes the session, the documents that the stage before kept, and the folder of the other
tables, and returns the documents that go on, with all their columns; the last adds their shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import decontamination, language, mixing, near_duplicates, sharding
from cohortlake.llm.tables import read, stored

#: Texts whose best language is less certain than this are rejected.
LEAST_CERTAIN = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """The rows as one column beside their text, so added columns can't clash with theirs."""
    return docs.select(F.struct("*").alias("row"), "text")


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("wanted")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["wanted"]), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages learned from ``lang``; texts without letters go."""
    model = language.train(docs, max_documents=20_000, max_entries=50_000)
    found = language.identify(_packed(docs), model)
    wanted = (F.col("language.code") != language.UNKNOWN) & (F.col("language.score") >= LEAST_CERTAIN)
    return found.where(wanted).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _with_ids(docs, near_duplicates.near_duplicates(docs, words=5, percent=80).where("kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = decontamination.find_passages(_packed(docs), read(spark, sf_dir, "benchmark"), 13)
    return found.where(~decontamination.is_contaminated()).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mostly good, some poor and no toxic text; documents are repeated where their kind is too rare."""
    return mixing.mixed_documents(docs, read(spark, sf_dir, "labels"))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``shard``, one of 16 of nearly equal bytes."""
    return sharding.with_shard(docs, 16)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
