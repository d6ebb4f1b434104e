"""The whole preparation of a corpus on a small made-up one with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from cohortlake.llm import sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(draw: random.Random, lang: str, words: int) -> str:
    vocabulary = [f"{a}{b}{lang}" for a in ("ka", "lo", "mi") for b in ("ra", "su", "te", "vo")]
    return " ".join(draw.choice(vocabulary) + str(draw.randint(0, 30)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, invented(draw, "xy" if i % 3 else "zw", 80), "aa" if i % 3 else "bb", f"s{i % 4}", None) for i in range(120)]
    item = invented(draw, "xy", 60)
    docs += [
        (200, docs[5][1], "aa", "s", None),  # a copy of document 5
        (201, None, "aa", None, None),
        (202, "", None, "s", None),
        (203, "123 !!!", "aa", "s", 7),
        (204, item, "aa", "s", None),  # a benchmark item
        (205, invented(draw, "xy", 30_000), None, None, None),
    ]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b", item), ("n", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60)] + [(61, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_all_stages(spark, corpus):
    result = corpus_pipeline.run(spark, corpus)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    ids = {r["doc_id"] for r in result.select("doc_id").collect()}
    assert ids == {*range(120), 205}


def test_every_stage_takes_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0


def test_copies_of_a_document_are_spread_over_shards(spark):
    rows = [(7, "same invented text")] * 3600 + [(i, "other invented text") for i in range(8, 408)]
    sizes = Counter(r["shard"] for r in sharding.with_shard(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect())
    assert len(sizes) == 8 and all(400 < n < 600 for n in sizes.values())
