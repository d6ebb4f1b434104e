"""Language identification by words first, backing off to shorter and shorter character n-grams.

A word seen in training scores its log frequency in each language.  An unseen word is scored by its
longest character n-grams that training has seen, from four characters down to one.  The languages'
scores add up over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import read, share_of_rows
from cohortlake.llm.words import Spans, blocks, mix, runs

LONGEST_GRAM = 4
UNKNOWN = "und"

_LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass
class LanguageModel:
    """Log frequencies by language; entry 0 of ``keys`` and ``logs`` is for words, n for n-grams of n characters."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]

    def look_up(self, kind: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the log frequencies of those."""
        keys = self.keys[kind]
        if not len(keys):
            return np.zeros(len(hashes), bool), self.logs[kind]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, self.logs[kind][at[known]]


def _words(texts: pa.Array) -> Iterator[tuple[Spans, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of lower-cased texts: their characters' span hashes, word starts and ends, text offsets."""
    for data, offsets in blocks(pc.utf8_lower(texts.cast(pa.large_string()))):
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        leads = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
        chars = leads[offsets]
        starts, ends = runs(_LETTER[codes], chars)
        yield Spans(mix(codes.astype(np.uint64) + np.uint64(1))), starts, ends, chars


def _grams(size: int, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of every n-gram inside the words, and the word it belongs to."""
    counts = np.maximum(ends - starts - size + 1, 0)
    word = np.repeat(np.arange(len(starts)), counts)
    return starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts), word


def train(docs: DataFrame, max_documents: int, max_entries: int) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows that have both.

    About ``max_documents`` rows are read, chosen by a hash of the text, and the ``max_entries`` most
    frequent words and n-grams of each length are kept, which bounds the model however large the
    table is.  Those seen only once in a single language tell little and are left out.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    chosen = share_of_rows(labelled, "text", max_documents / max(1, labelled.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                for spans, starts, ends, _ in _words(batch.column("text").filter(pc.equal(langs, lang))):
                    for kind in range(LONGEST_GRAM + 1):
                        first, last = starts, ends
                        if kind:
                            first, _ = _grams(kind, starts, ends)
                            last = first + kind
                        keys, counts = np.unique(spans.hashes(first, last), return_counts=True)
                        yield pa.RecordBatch.from_pydict(
                            {"lang": pa.repeat(lang, len(keys)), "kind": pa.repeat(kind, len(keys)), "key": keys.view(np.int64), "n": counts}
                        )

    counts = chosen.mapInArrow(count, "lang string, kind long, key long, n long").groupBy("kind", "key", "lang").agg(F.sum("n").alias("n"))
    tables = counts.groupBy("kind", "key").agg(F.collect_list(F.struct("lang", "n")).alias("by"), F.sum("n").alias("n"))
    tables = tables.where("n > 1").persist()
    # As Arrow tables, since rows of Python objects would take the driver several times the memory.
    found = [tables.where(F.col("kind") == k).orderBy(F.desc("n"), "key").limit(max_entries).select("key", "by.lang", "by.n").toArrow() for k in range(LONGEST_GRAM + 1)]
    tables.unpersist()

    languages = sorted({lang for table in found for lang in pc.unique(pc.list_flatten(table["lang"])).to_pylist()})
    keys, logs = [], []
    for table in found:
        key = table["key"].to_numpy().view(np.uint64)
        row = np.repeat(np.arange(len(key)), pc.list_value_length(table["lang"]).to_numpy())
        lang = pc.list_flatten(table["lang"])
        counts = np.zeros((len(key), len(languages)))
        counts[row, pc.index_in(lang, pa.array(languages, lang.type)).to_numpy()] = pc.list_flatten(table["n"]).to_numpy()
        order = np.argsort(key)
        keys.append(key[order])
        logs.append(np.log((counts[order] + 0.1) / (counts.sum(axis=0) + 1)))
    return LanguageModel(languages, keys, logs)


def _score_words(model: LanguageModel, spans: Spans, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(starts), len(model.languages)))
    known, logs = model.look_up(0, spans.hashes(starts, ends))
    scores[known] = logs
    left = np.flatnonzero(~known)
    for size in range(LONGEST_GRAM, 0, -1):
        first, word = _grams(size, starts[left], ends[left])
        known, logs = model.look_up(size, spans.hashes(first, first + size))
        counts = np.bincount(word[known], minlength=len(left))
        seen = counts > 0
        for j in range(scores.shape[1]):
            sums = np.bincount(word[known], logs[:, j], len(left))
            scores[left[seen], j] = sums[seen] / counts[seen]
        left = left[~seen]
    return scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, a struct of ``code`` and ``score``, to every row from its whole ``text``.

    ``score`` is the probability of the best language among those learned, all equally likely
    beforehand.  A text that is null or has no letter gets ``und`` and 0; so does every text if
    nothing was learned.  A column named ``language`` is replaced.  Repeated rows get the same language,
    and an empty table gives no rows.  Equal scores go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model, codes, scores = shared.value, [], []
        for spans, starts, ends, chars in _words(texts):
            rows = len(chars) - 1
            text = np.searchsorted(chars, starts, "right") - 1
            words = np.bincount(text, minlength=rows)
            if model.languages:
                by_word = _score_words(model, spans, starts, ends)
                totals = np.stack([np.bincount(text, by_word[:, j], rows) for j in range(by_word.shape[1])], axis=1)
                best = totals.argmax(axis=1)
                chance = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                words[:] = 0
            codes += [model.languages[best[i]] if words[i] else UNKNOWN for i in range(rows)]
            scores += [float(chance[i]) if words[i] else 0.0 for i in range(rows)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(scores, pa.float64())], ["code", "score"])

    # Marked so that a filter on the result doesn't make Spark evaluate it twice.
    language = F.arrow_udf(predict, "struct<code string, score double>").asNondeterministic()
    return docs.withColumn("language", language("text"))


def held_out(parts: int, part: int):
    """Rows kept out of training: those whose id hashes to ``part`` of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from about 20,000 labelled documents of three quarters of the ids."""
    docs = read(spark, root, "documents")
    model = train(docs.where(~held_out(4, 2)), max_documents=20_000, max_entries=50_000)
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("language.code").alias("lang_pred"), F.col("language.score").alias("score"))
