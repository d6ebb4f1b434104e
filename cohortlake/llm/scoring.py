"""Scoring documents with a self-attention language model, beside a unigram baseline.

Word counts come from the whole training corpus: the most frequent words are sent to every task, and
the others meet their counts in a join.  Subword counts follow from the word counts.  Each text is
split into subwords once; learning and scoring both read the stored ids.  The attention model learns
from every window of the training corpus, in the tasks that read it.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from cohortlake.llm.attention import CLASSES, WINDOW, Attention, class_log_probabilities, company, group_by_company, keep_memory, refine, train
from cohortlake.llm.language import held_out
from cohortlake.llm.tables import identity, read, stored
from cohortlake.llm.words import BLOCK_BYTES, LOWER, SPACED, SYMBOLS, Spans, blocks, row_blocks, runs

#: Words whose counts every task holds.
FREQUENT = 200_000
#: Subwords that the attention model tells apart; the others count as "other" to it.
SUBWORDS = 1000
#: Windows of text that its training begins with; all others follow.
FIRST_WINDOWS = 40_000
#: Parts of the training text after which the tasks' weights are averaged.
ROUNDS = 4
#: Subwords of its class that a subword's own followers are smoothed with.
SMOOTHING = 5.0
#: Chance that the model takes a word whole instead of spelling it.
WHOLE_WORDS = 0.4
_CACHED = 400_000
#: Bytes of text scored at once; scoring needs about 300 bytes of memory for each.
_SCORED_BYTES = 1 << 18
#: Subwords of the texts whose windows are stored as one row.
_CUT_IDS = 100_000


def _words(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of lower-cased texts: bytes, word hashes, word starts and ends, and each text's first word."""
    for data, offsets in blocks(texts, size):
        starts, ends = runs(SPACED[data], offsets)
        yield LOWER[data], Spans(SYMBOLS[data]).hashes(starts, ends), starts, ends, np.searchsorted(starts, offsets)


class Subwords:
    """Splits words into the ids of a public tokenizer, remembering recent ones."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.bounds, self.pool = np.zeros(1, np.int64), np.empty(0, np.int32)

    def split(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has."""
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _CACHED:
            self._forget()
        new = [i for i, key in enumerate(keys.tolist()) if key not in self.known]
        if new:
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            self.known.update(zip(keys[new].tolist(), range(len(self.known), len(self.known) + len(new))))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in found]))
            self.pool = np.append(self.pool, np.fromiter(itertools.chain.from_iterable(found), np.int32))
        if not len(keys):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        at = np.fromiter(map(self.known.__getitem__, keys.tolist()), np.int64, len(keys))[which]
        lengths = self.bounds[at + 1] - self.bounds[at]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return self.pool[np.repeat(self.bounds[at], lengths) + within], lengths


@dataclass
class LanguageModel:
    """Everything a task needs to score texts."""

    #: Vocabulary id -> id in the attention model.
    small: np.ndarray
    #: Log probability of a vocabulary id among those that share its small id.
    inner: np.ndarray
    #: Row for what follows each small id: itself inside a word, the last row after a word's end.
    row: np.ndarray
    #: Log probability of a small id within its class, by row.
    within: np.ndarray
    classes: np.ndarray
    attention: Attention | None
    keys: np.ndarray
    counts: np.ndarray
    #: Of all training words and ends of texts, each distinct one counted once more.
    total: float
    ends: float
    #: Vocabulary ids that end a word or a part of it that punctuation ends.
    final: np.ndarray
    #: Log probabilities that a word goes on after such an id, or is over.
    goes_on: float = 0.0
    over: float = 0.0

    @property
    def end(self) -> int:
        return len(self.row) - 1


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word with its hash and count: ``key, word, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, hashes, starts, ends, _ in _words(batch.column(0)):
                keys, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(words, pa.binary()), pa.array(counts)], ["key", "word", "n"])

    rows = docs.select("text").mapInArrow(count, "key long, word binary, n long")
    return rows.groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _count_pairs(words: DataFrame, definition: Broadcast) -> DataFrame:
    """How often each vocabulary id follows another inside words, or begins one (``before`` is -1)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(definition.value)
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            found = [np.array(x.ids, np.int64) for x in subwords.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
            lengths = np.array([len(x) for x in found])
            ids = np.concatenate([*found, np.empty(0, np.int64)])
            before = np.append(-1, ids[:-1])[: len(ids)]
            before[(np.cumsum(lengths) - lengths)[lengths > 0]] = -1
            pairs, which = np.unique((before + 1) << 32 | ids, return_inverse=True)
            counts = np.bincount(which, np.repeat(n, lengths), len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((pairs >> 32) - 1), pa.array(pairs & 0xFFFFFFFF), pa.array(counts)], ["before", "id", "n"])

    return words.select("word", "n").mapInArrow(count, "before long, id long, n long").groupBy("before", "id").agg(F.sum("n").alias("n"))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each text, with its part of ``values``."""
    at = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values that :func:`_packed` put into a column, and where each text's begin."""
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return values.view(kind), (at - at[0]) // np.dtype(kind).itemsize


def _split(rows: DataFrame, definition: Broadcast, size: int) -> DataFrame:
    """Add each text's vocabulary ids, below ``size``, and how many of them each word has: ``ids, lengths``."""
    names = rows.columns

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(definition.value)
        for batch in batches:
            row = 0
            for data, hashes, starts, ends, firsts in _words(batch.column("text"), _SCORED_BYTES):
                ids, lengths = subwords.split(data, hashes, starts, ends)
                part = batch.slice(row, len(firsts) - 1)
                row += part.num_rows
                bounds = np.append(0, np.cumsum(lengths))[firsts]
                added = [_packed(ids.astype(np.min_scalar_type(size)), bounds), _packed(lengths.astype(np.int32), firsts)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*names, "ids", "lengths"])

    return rows.mapInArrow(split, StructType([*rows.schema, StructField("ids", BinaryType()), StructField("lengths", BinaryType())]))


def _windows(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All split texts as windows of small ids: ``part, n, ids``, where ``ids`` has the ``n`` windows of some texts.

    Each subword, and the end of each text, is foretold in a window.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.small.astype(np.int16), model.end))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, end), part = shared.value, 0
        for batch in batches:
            every, offsets = _joined(batch.column(0), np.min_scalar_type(len(table)))
            for low, high in row_blocks(offsets, _CUT_IDS):
                bounds = offsets[low : high + 1] - offsets[low]
                small = np.append(table[every[offsets[low] : offsets[high]]], np.int16(end))
                lengths = np.diff(bounds) + 1
                counts = -(-lengths // WINDOW)
                text = np.repeat(np.arange(len(lengths)), counts)
                begin = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
                # The last window of a long text begins earlier, so it's full.
                begin = np.minimum(begin, np.maximum(lengths[text] - WINDOW, 0))
                at = begin[:, None] + np.arange(-1, WINDOW)
                inside = (at >= 0) & (at < lengths[text][:, None] - 1)
                out = small[np.where(inside, bounds[text][:, None] + at, len(small) - 1)]
                part = (part + 1) % ROUNDS
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([len(out)]), pa.array([out.tobytes()], pa.binary())], ["part", "n", "ids"])

    return docs.select("ids").mapInArrow(cut, "part long, n long, ids binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for ids in batch.column("ids"):
            yield np.frombuffer(ids.as_buffer(), np.int16).reshape(-1, WINDOW + 1)


def _sample(windows: DataFrame) -> np.ndarray:
    """About ``FIRST_WINDOWS`` windows, evenly from all texts."""
    every = max(1, -(-(windows.agg(F.sum("n")).first()[0] or 0) // FIRST_WINDOWS))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = 0
        for rows in _unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array([rows[skip::every].tobytes()], pa.binary())], ["ids"])
            skip = (skip - len(rows)) % every

    found = windows.select("ids").mapInArrow(choose, "ids binary").toArrow().column("ids")
    return np.frombuffer(b"".join(found.to_pylist()), np.int16).reshape(-1, WINDOW + 1)


def _company(windows: DataFrame, ids: int) -> np.ndarray:
    """The counts of :func:`company` over all windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.zeros((ids, ids), np.int64)
        for rows in _unpacked(batches):
            near += company(rows, ids)
        one, two = np.nonzero(near)
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(near[one, two])], ["one", "two", "n"])

    found = windows.select("ids").mapInArrow(count, "one long, two long, n long").groupBy("one", "two").agg(F.sum("n").alias("n")).toArrow()
    near = np.zeros((ids, ids), np.int64)
    near[found.column("one").to_numpy(), found.column("two").to_numpy()] = found.column("n").to_numpy()
    return near


def _learn(windows: DataFrame, start: Attention, classes: np.ndarray) -> Attention:
    """Refine a model with every window.

    In each round the tasks learn from their shares of a part of the windows, beginning with the
    same weights, and the mean of what they reach, by windows, begins the next round.
    """
    names, shapes = list(start.weights), [w.shape for w in start.weights.values()]
    cuts = np.cumsum([w.size for w in start.weights.values()])[:-1]
    model = start
    for part in range(ROUNDS):
        shared = windows.sparkSession.sparkContext.broadcast((model, classes))

        def learn(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared, rate: float = 0.002 * (1 - part / ROUNDS)) -> Iterator[pa.RecordBatch]:
            (own, classes), n = shared.value, 0
            keep_memory()
            for rows in _unpacked(batches):
                own, n = refine(own, rows, classes, rate), n + len(rows)
            if n:
                flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(float) * n
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([flat.tobytes()], pa.binary())], ["n", "sums"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, sums = 0, 0.0
            for batch in batches:
                n += sum(batch.column("n").to_pylist())
                sums = sums + sum(np.frombuffer(x) for x in batch.column("sums").to_pylist())
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums.tobytes()], pa.binary())], ["n", "sums"])

        learned = windows.where(F.col("part") == part).select("ids").mapInArrow(learn, "n long, sums binary")
        found = learned.repartition(8).mapInArrow(add, "n long, sums binary").collect()
        if found:
            mean = sum(np.frombuffer(r["sums"]) for r in found) / sum(r["n"] for r in found)
            model = Attention({name: w.reshape(shape).astype(np.float32) for name, shape, w in zip(names, shapes, np.split(mean, cuts))})
    return model


def _frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and counts of the most frequent words, at most ``FREQUENT``.

    Counts are put into narrow classes first, and only words of the highest classes leave their
    tasks; a plain sort with a limit would have each task send that many words to the driver.
    """
    level = F.floor(F.log2("n") * 16)
    levels = words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    fits = np.cumsum([r["words"] for r in levels]) <= FREQUENT
    least = min((r["level"] for r, fit in zip(levels, fits) if fit), default=None)
    found = words.where(level >= F.lit(least)).select("key", "n").toArrow()
    keys, counts = found.column("key").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def fit(docs: DataFrame, words: DataFrame, total: int, ends: int, definition: Broadcast, vocabulary: dict[str, int]) -> LanguageModel:
    """Learn from split ``docs`` and their word counts.

    ``total`` counts all words and ``ends`` of texts, and each distinct one once more.

    ``definition`` is a tokenizer with word ends, and ``vocabulary`` its ids.
    """
    size = max(vocabulary.values()) + 1
    final = np.zeros(size, bool)
    final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    pairs = stored(_count_pairs(words, definition), "subword-pairs")
    counts = np.zeros(size)
    found = pairs.groupBy("id").agg(F.sum("n").alias("n")).toArrow()  # at most the vocabulary
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    # Small ids: frequent subwords, then other ones inside words, other ones at their ends, and the end of a text.
    top = np.argsort(-counts, kind="stable")[:SUBWORDS]
    small = np.where(final, SUBWORDS + 1, SUBWORDS).astype(np.int32)
    inner = np.zeros(size)
    for kind in (False, True):
        rest = (final == kind) & ~np.isin(np.arange(size), top)
        inner[rest] = np.log((counts[rest] + 1) / (counts[rest] + 1).sum())
    small[top], inner[top] = np.arange(len(top)), 0.0
    end = SUBWORDS + 2
    row = np.arange(end + 1)
    row[: len(top)][final[top]] = end
    row[SUBWORDS + 1] = end

    keys, known = _frequent_words(words)
    model = LanguageModel(small, inner, row, np.zeros(0), np.zeros(end + 1, int), None, keys, known, float(total), float(ends), final)
    inside = pairs.where("before >= 0").groupBy("before").agg(F.sum("n").alias("n")).toArrow()
    followed = inside.column("n").to_numpy()[final[inside.column("before").to_numpy()]].sum()
    share = (followed + 1) / (counts[final].sum() + 2)
    model.goes_on, model.over = math.log(share), math.log1p(-share)

    windows = stored(_windows(docs, model), "training-windows", compression="zstd")
    model.classes = group_by_company(_company(windows, end + 1))
    # The end of a text has a class of its own, so only the attention model foretells it.
    model.classes[model.classes == CLASSES - 1] = 0
    model.classes[end] = CLASSES - 1
    model.attention = _learn(windows, train(_sample(windows), model.classes, end + 1), model.classes)

    table = np.zeros((end + 1, end + 1))
    mapping = docs.sparkSession.createDataFrame([(-1, end), *((i, int(x)) for i, x in enumerate(small))], "id long, small int")
    before = mapping.withColumnsRenamed({"id": "before", "small": "small_before"})
    found = pairs.join(F.broadcast(before), "before").join(F.broadcast(mapping), "id").groupBy("small_before", "small").agg(F.sum("n").alias("n")).toArrow()
    np.add.at(table, (row[found.column("small_before").to_numpy()], found.column("small").to_numpy()), found.column("n").to_numpy())
    members = np.eye(CLASSES)[model.classes]
    total = table.sum(axis=0) + 0.5
    alone = total / (total @ members)[model.classes]
    model.within = np.log((table + SMOOTHING * alone) / ((table @ members)[:, model.classes] + SMOOTHING)).astype(np.float32)
    return model


_SCORED = "k1 long, k2 long, n_words long, known long, logs double, rare array<struct<key: bigint, spelled: double>>, score double"


def _score(rows: DataFrame, shared: Broadcast) -> DataFrame:
    """Score split rows with ``doc_id, k1, k2``; words that the model doesn't hold are listed in ``rare``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        keep_memory()
        for batch in batches:
            row = 0
            for _, hashes, starts, ends, firsts in _words(batch.column("text"), _SCORED_BYTES):
                part = batch.slice(row, len(firsts) - 1)
                row += part.num_rows
                ids, bounds = _joined(part.column("ids"), np.min_scalar_type(len(model.small)))
                lengths, _ = _joined(part.column("lengths"), np.int32)
                found = _score_block(model, ids, bounds, (hashes, firsts, lengths, ends - starts))
                columns = [part.column(name) for name in ("doc_id", "k1", "k2")] + found
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "k1", "k2", "n_words", "known", "logs", "rare", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "k1", "k2", "text", "ids", "lengths").mapInArrow(score, f"doc_id {kind}, {_SCORED}")


def _score_block(model: LanguageModel, ids: np.ndarray, bounds: np.ndarray, words: tuple) -> list[pa.Array]:
    hashes, firsts, lengths, sizes = words
    end = model.end
    # Whether the word goes on is told after each id that could be its last.
    last = np.zeros(len(ids) + 1, bool)
    last[np.cumsum(lengths) - 1] = True
    inner = model.inner[ids] + np.where(last[:-1], model.over, np.where(model.final[ids], model.goes_on, 0.0))
    # Each text gets its end as one more subword.
    small = np.insert(model.small[ids], bounds[1:], end)
    inner = np.insert(inner, bounds[1:], 0.0)
    bounds = bounds + np.arange(len(bounds))
    before = np.append(end, small[:-1])[: len(small)]
    before[bounds[:-1]] = end
    logs = class_log_probabilities(model.attention, small, bounds, end, model.classes)
    logs = logs + inner + np.where(small == end, 0.0, model.within[model.row[before], small])
    if len(model.keys):
        at = np.minimum(np.searchsorted(model.keys, hashes), len(model.keys) - 1)
        known = model.keys[at] == hashes
        base = np.where(known, np.log10(model.counts[at] + 1.0), 0.0)
    else:
        known, base = np.zeros(len(hashes), bool), np.zeros(len(hashes))
    # A word comes from the frequencies of whole words or from its subwords; rare words get the former later.
    sums = np.append(0.0, np.cumsum(logs, dtype=float))
    begin = np.cumsum(lengths) - lengths + np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    spelled = sums[begin + lengths] - sums[begin] + np.log(1 - WHOLE_WORDS)
    # Words of odd white space have no subwords; each of their bytes is one of 256.
    spelled = np.where(lengths > 0, spelled, np.log(1 - WHOLE_WORDS) - sizes * np.log(256))
    whole = np.where(known, np.log(WHOLE_WORDS) + base * np.log(10) - np.log(model.total), -np.inf)
    sums = np.append(0.0, np.cumsum(np.logaddexp(spelled, whole)))
    over = np.logaddexp(logs[bounds[1:] - 1] + np.log(1 - WHOLE_WORDS), np.log(WHOLE_WORDS * (model.ends + 1) / model.total))
    scores = (sums[firsts[1:]] - sums[firsts[:-1]] + over) / np.log(10)

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[firsts])

    rare = pa.StructArray.from_arrays([pa.array(hashes[~known].view(np.int64)), pa.array(spelled[~known])], ["key", "spelled"])
    starts = np.append(0, np.cumsum(~known))[firsts].astype(np.int32)
    return [pa.array(np.diff(firsts)), pa.array(by_text(known)), pa.array(by_text(base)), pa.ListArray.from_arrays(pa.array(starts), rare), pa.array(scores)]


def score_documents(docs: DataFrame, learn: Column, tokenizer: str) -> DataFrame:
    """Score every whole text with a model learned from the rows where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are lower-cased
    words and one end for each text; ``base_score`` adds up log10 of their smoothed shares of the
    training tokens, and ``score`` is log10 of the text's probability under the attention model.  A
    null text counts as empty.  Repeated rows are scored alike, and an empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        text = file.read()
    vocabulary = Tokenizer.from_str(text).get_vocab()
    definition = docs.sparkSession.sparkContext.broadcast(text)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    k1, k2 = identity(F.col("doc_id"), F.col("text"))
    rows = stored(_split(rows.withColumns({"k1": k1, "k2": k2}), definition, max(vocabulary.values()) + 1), "subwords", compression="zstd")
    training = rows.where("learn")
    words = stored(count_words(training), "word-counts")
    ends = training.count()
    sums = words.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    total, distinct = (sums["n"] or 0) + ends, sums["distinct"] + (ends > 0)
    whole = (sums["n"] or 0) + sums["distinct"] + ends + 1
    model = docs.sparkSession.sparkContext.broadcast(fit(training, words, whole, ends, definition, vocabulary))

    scored = stored(_score(rows, model), "scores")
    # Counts of rare words; a text that stands in several rows is looked up once.
    rare = scored.dropDuplicates(["k1", "k2"]).select("k1", "k2", F.inline("rare"))
    # How much likelier each word gets, as a logarithm, when it can also be taken whole.
    gain = F.log(F.col("n") + 1) + F.lit(math.log(WHOLE_WORDS / whole)) - F.col("spelled")
    gain = F.greatest(gain, F.lit(0.0)) + F.log1p(F.exp(-F.abs(gain)))
    sums = [F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.sum(gain / math.log(10)).alias("more_score")]
    found = rare.join(words.select("key", "n"), "key").groupBy("k1", "k2").agg(*sums)
    tokens = F.col("n_words") + 1
    return scored.join(found, ["k1", "k2"], "left").select(
        "doc_id",
        tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + F.log10(F.lit(float(ends + 1))) - tokens * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    scores = score_documents(read(spark, root, "documents"), ~held_out(7, 2), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), *scores.columns[1:])
