"""Collocations, fill-in-the-middle texts and token files, against plain computations on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlake.llm import collocations, middles, token_files
from cohortlake.llm.tables import share_of_rows
from support import data_dir, plan_text

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n long, place long, size int, key string, part int, h string, phrase string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# All texts are invented.
TEXTS = [
    None,
    "",
    " ",
    "one",
    "  Two  words\t\n and\x0b more \n",
    "a<P>b marker inside",
    "ends with < and <S",
    "é ü 中文 \U0001f600\U0001f600   x　y it's 12 34's <|endoftext|> end",
    "x" * 50_000,
    " ".join(f"word{i % 977} w{i}" for i in range(60_000)),
    "\n\n\n" * 1000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, 1, 2, 3, "k", 4, "h", "p") for i, t in enumerate([*TEXTS, *TEXTS[3:9]])]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", *rows[0][2:])], SCHEMA)


def texts_of(docs) -> list[tuple]:
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


# --- fill in the middle ---

def rearranged(doc_id: int | None, text: str, percent: int, suffix_first: int) -> tuple:
    units = re.findall(middles.UNIT, text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_version_and_can_be_undone(docs):
    rows = middles.fill_in_middle(docs, seed=42, percent=90, percent_suffix_first=50)
    rows = rows.withColumn("back", middles.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == docs.count() and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r["n"], r["form"], r["output"]) == rearranged(r["doc_id"], r["text"], 90, 50)
        assert r["back"] == r["text"]
    assert middles.fill_in_middle(docs.where("false"), 1, 50, 50).count() == 0


def test_middles_of_a_table(spark):
    root = data_dir("sf0.001")
    got = {r["doc_id"]: tuple(r)[1:] for r in middles.middles_of_documents(spark, root).collect()}
    texts = texts_of(spark.read.parquet(f"{root}/documents.parquet"))
    assert len(got) == len(texts)
    for doc_id, text in texts:
        n, form, output = rearranged(doc_id, text, 50, 80)
        parts = re.split("<[PSM]>", output)[1:] if form != "plain" else []
        sizes = {"plain": (None, None), "psm": (0, 2), "spm": (1, 2)}[form]
        sizes = tuple(None if i is None else len(parts[i]) for i in sizes)
        assert got[doc_id] == (n, form, *sizes, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


# --- token files ---

def test_encoder_equals_the_library(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 100)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    draw = random.Random(1)
    alphabet = ["a", "B", "é", "ß", "中", " ", "　", "\u0085", " ", " ", " ", "\t", "\n", "'s", "'", "1", ",", "\U0001f600", "<|endoftext|>"]
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 40))) for _ in range(500)]
    for _ in range(2):
        for data, offsets in token_files.blocks(pa.array(texts), 1000):
            ids, bounds = encoder.encode(data, offsets)
            for a, b, low, high in zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:]):
                text = data[a:b].tobytes().decode()
                assert ids[low:high].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_give_the_ids_back(spark, docs, tmp_path):
    folder = str(tmp_path / "ids")
    token_files.write_token_ids(docs, folder, TOKENIZER, end=2)
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    expected = sorted((-1 if i is None else i, [*library.encode(t, add_special_tokens=False).ids, 2]) for i, t in texts_of(docs))
    rows = token_files.read_token_ids(spark, folder).orderBy("place").collect()
    assert [-1 if r["doc_id"] is None else r["doc_id"] for r in rows] == [i for i, _ in expected]
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids"]) for r in rows) == expected

    counted = token_files.read_token_ids(spark, folder).select("doc_id", "place", F.size("ids").alias("n_tokens"), token_files.checksum("ids").alias("crc"), "ids")
    start = 0
    for r in token_files.with_start(counted).orderBy("start").collect():
        assert r["start"] == start and r["crc"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]

    found = token_files.read_token_ids(spark, folder, [4, 9])
    assert sorted(r["doc_id"] for r in found.collect()) == [4, 4, 9] and "PushedFilters: [In(doc_id, [4,9])]" in plan_text(found)
    files = [pa.orc.ORCFile(p) for p in (tmp_path / "ids").glob("*.orc")]
    assert files and all(f.row_index_stride == 1000 for f in files)
    token_files.write_token_ids(docs.where("false"), str(tmp_path / "none"), TOKENIZER, end=2)


# --- collocations ---

def plain_collocations(docs: list[tuple], min_count: int, covered: int, top: int) -> list[tuple]:
    found, totals = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        counts = found.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= covered * a for q, b in phrases.items()):
                continue
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15])
def test_collocations_match_a_plain_count(spark, monkeypatch, bits):
    """Also when the bitmaps are so small that they let most phrases through."""
    monkeypatch.setattr(collocations, "BITS", bits)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    draw = random.Random(7)
    words = ["The", "new", "york", "é", "stock", "exchange", "of", *(f"w{i}" for i in range(40))]
    texts = []
    for _ in range(300):
        text = ""
        for _ in range(draw.randint(0, 30)):
            text += draw.choice(["New  York", "new york stock exchange", "of\tthe", *words]) + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b"])
        texts.append((text, draw.choice(["en", "en", "de", None])))
    texts += [(None, "en"), ("", "xx"), (" ,. ", "yy"), *[texts[0]] * 50]
    table = spark.createDataFrame([(i, *t, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, size string").repartition(7)
    got = sorted(map(tuple, collocations.collocations(table, min_count=5, covered=50, top=40).collect()))
    assert got == plain_collocations(texts, 5, 50, 40) and len(got) > 15
    assert collocations.collocations(table.where("false"), 5, 50, 40).count() == 0


def test_scores_are_exact_for_large_counts(spark):
    a, left, right = 99_999_999_999_999, 999_999_999_999_999, 123_456_789_012_345
    got = spark.range(1).select(collocations.cut_score(F.lit(a), F.lit(left), F.lit(right))).first()[0]
    assert got == 1_000_000 * a * a // (left * right)


def test_tiny_shares_still_draw_rows(spark):
    rows = spark.range(4_000_000, numPartitions=8).select(F.col("id").cast("string").alias("text"))
    drawn = sum(share_of_rows(rows.withColumn("text", F.concat("text", F.lit(f"-{i}"))), "text", 5e-7).count() for i in range(10))
    assert 5 <= drawn <= 40
    assert share_of_rows(rows, "text", 1.5).count() == 4_000_000
