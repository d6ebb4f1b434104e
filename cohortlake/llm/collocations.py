"""Phrases whose words belong together, mined from a sample and then counted over the whole corpus.

A phrase can only be frequent if every part of it is.  The frequent words and pairs of a sample are
taken as a guess of the frequent ones.  One pass over the corpus counts what the guess allows, which
includes the phrases just outside it: all words, pairs of guessed words, and triples of guessed pairs.
If some of those turn out frequent, the guess was too small, and another pass counts the phrases that
this opens up, until no new ones are left.  These passes tell phrases apart by hashes alone; a last
one counts the frequent ones by their words.  The result is exact, whatever the sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.tables import read, stored
from cohortlake.llm.words import LOWER, SYMBOLS, Spans, blocks, mix, runs

#: Part of the documents that the first guess comes from, 1 in this many.
SAMPLED = 4
#: Size of a bitmap of hashed phrases sent to every task.  More bits only save work, since a phrase
#: let through by mistake is counted exactly and found rare.
BITS = 1 << 26
#: Text counted at once, in bytes and in rows; bounds a worker's memory.
BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1000
#: Phrases that a task adds up before it hands their counts on.
GATHERED = 1_000_000
#: Bits of the hashes that tell phrases apart until the last pass; two of them are the phrase's size.
KEY_BITS = np.uint64((1 << 48) - 4)
#: Ranges that a language's phrases are first ranked in, so no task has to order all of them.
RANGES = 64

_BETWEEN_WORDS = np.zeros(256, bool)
_BETWEEN_WORDS[[0x20, 0x09]] = True
_BETWEEN_PIECES = np.zeros(256, bool)
_BETWEEN_PIECES[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORDS = ~(_BETWEEN_WORDS | _BETWEEN_PIECES)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Block:
    """The phrases of one to three words in consecutive texts of a language.

    ``keys[size]`` has a hash for the phrase that begins with each word, whose last two bits are the
    size, and ``whole[size]`` tells which of them lie within one piece of text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salt: np.ndarray):
        self.data = data
        self.starts, self.ends = runs(_IN_WORDS[data], offsets)
        hashes = Spans(SYMBOLS[data]).hashes(self.starts, self.ends) ^ salt
        piece = np.cumsum(_BETWEEN_PIECES[data])[self.starts] + np.searchsorted(offsets, self.starts, "right")
        near = piece[:-1] == piece[1:]
        pairs = mix(hashes[:-1] * _STEP + hashes[1:])
        triples = mix(pairs[:-1] * _STEP + hashes[2:]) if len(pairs) else pairs
        self.keys = [None, *(h & KEY_BITS | np.uint64(size) for size, h in enumerate((hashes, pairs, triples), 1))]
        self.whole = [None, np.ones(len(hashes), bool), near, near[:-1] & near[1:]]

    def spell(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin with the words ``first``, joined by one blank each."""
        words = first[:, None] + np.arange(size)
        lengths = (self.ends - self.starts + 1)[words]  # with a blank after each word
        flat = lengths.ravel()
        after = np.cumsum(flat)
        at = np.arange(flat.sum()) + np.repeat(self.starts[words].ravel() - after + flat, flat)
        out = LOWER[self.data[np.minimum(at, len(self.data) - 1)]]
        out[after - 1] = 0x20
        # The blank after the last word of each phrase is left out.
        out = np.delete(out, after[size - 1 :: size] - 1)
        offsets = np.append(0, np.cumsum(lengths.sum(axis=1) - 1)).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Block]]:
    for part in (batch.slice(row, BLOCK_ROWS) for batch in batches for row in range(0, batch.num_rows, BLOCK_ROWS)):
        langs = part.column("lang")
        for lang in pc.unique(langs).to_pylist():
            salt = mix(np.array([zlib.crc32(lang.encode())], np.uint64))
            for data, offsets in blocks(part.column("text").filter(pc.equal(langs, lang)), BLOCK_BYTES):
                yield lang, _Block(data, offsets, salt)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _added_up(keys: list[np.ndarray]) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(keys), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])


def _count(docs: DataFrame, guesses: list[np.ndarray]) -> DataFrame:
    """How often phrases stand in ``docs``, by their hash: ``key, n``.

    Counts the pairs of words and triples of pairs that the last of the ``guesses`` has together and
    none before had, and in the first pass all words.  Without a guess it counts all words and pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(guesses)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *earlier, guess = shared.value or [None]
        gathered: list[np.ndarray] = []
        for _, block in _blocks(batches):
            if not earlier:
                gathered.append(block.keys[1])
            if guess is None:
                gathered.append(block.keys[2][block.whole[2]])
            else:
                for size in (2, 3):
                    wanted = block.whole[size].copy()
                    for bits in (guess, *earlier):
                        known = _has(bits, block.keys[size - 1])
                        both = known[:-1] & known[1:]
                        wanted &= both if bits is guess else ~both
                    gathered.append(block.keys[size][wanted])
            if sum(map(len, gathered)) > GATHERED:
                yield _added_up(gathered)
                gathered = []
        if gathered:
            yield _added_up(gathered)

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _spell(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """How often the phrases of a bitmap stand in ``docs``: ``lang, size, phrase, n``, and all words as size 0."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            yield pa.RecordBatch.from_pydict({"lang": [lang], "size": pa.array([0], pa.int32()), "phrase": [""], "n": [len(block.starts)]})
            for size in (1, 2, 3):
                at = np.flatnonzero(block.whole[size] & _has(shared.value, block.keys[size]))
                _, first, n = np.unique(block.keys[size][at], return_index=True, return_counts=True)
                columns = [pa.repeat(lang, len(n)), pa.repeat(pa.scalar(size, pa.int32()), len(n)), block.spell(at[first], size), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])

    found = docs.mapInArrow(count, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for each ``key``; at most ``BITS`` bits reach the driver."""
    at = F.col("key").bitwiseAND(BITS - 1) + 1
    bits = keys.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for row in bits.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        begin = (row["bucket"] - 1) * len(part)
        bitmap[begin : begin + len(part)] = part[: len(bitmap) - begin]
    return bitmap


def frequent_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """All phrases of one to three words that a language has ``min_count`` times or more.

    Returns ``lang, size, phrase, n``, and a row of size 0 with the number of words of each language.
    ``docs`` has ``text`` and ``lang``, neither of them null.
    """
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    guesses = [_bitmap(_count(sample, []).where(F.col("n") >= max(1, min_count // SAMPLED)))]
    found: DataFrame | None = None
    while True:
        counted = stored(_count(docs, guesses).where(F.col("n") >= min_count).select("key"), "frequent-phrases")
        found = counted if found is None else found.union(counted)
        # Triples open up nothing further.
        true = _bitmap(found.where(F.col("key").bitwiseAND(3) < 3))
        if not (true & ~guesses[-1]).any():
            break
        guesses.append(true)
    return stored(_spell(docs, _bitmap(found)).where((F.col("n") >= min_count) | (F.col("size") == 0)), "phrase-counts")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact for counts of up to 15 digits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def collocations(docs: DataFrame, min_count: int, covered: int, top: int) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that stands ``a`` times (``min_count`` or more) is cut where its parts, standing ``l``
    and ``r`` times, explain it best, and scored by :func:`cut_score`.  Pairs that lie in a triple
    with at least ``covered`` percent of their count are left out.  ``n`` counts the words of the
    language.  Equal scores go by ``a``, then by the phrase.

    Words are parted by blanks and tabs, and phrases don't reach over punctuation or line breaks.
    A null text counts as empty and a null ``lang`` as ``und``.  Repeated rows count each time.  An
    empty table gives no rows.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = frequent_phrases(rows, min_count)
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")

    def part(size: Column) -> Column:
        """The first words of a phrase, or its last ones if ``size`` is negative."""
        return F.call_function("substring_index", F.col("phrase"), F.lit(" "), size)

    triples = phrases.where("size = 3")
    within = triples.select("lang", F.explode(F.array(part(F.lit(2)), part(F.lit(-2)))).alias("phrase"), F.col("a").alias("longer"))
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.col("k")).alias("left"), part(F.col("k") - F.col("size")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    weakest = F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranges = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANGES))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(ranges)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, among those that stand ten times or more."""
    return collocations(read(spark, root, "documents"), min_count=10, covered=50, top=2000)
