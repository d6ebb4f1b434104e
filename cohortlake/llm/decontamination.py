"""Finding benchmark passages in training documents with a suffix automaton.

The words of all test items form one generalised suffix automaton.  Reading a document word by word,
it always knows the longest run of words ending there that also stands in an item, so every copied
window is found in one pass, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import read
from cohortlake.llm.words import ALPHANUMERIC, documents

#: Words of items in one automaton.  Larger benchmarks are matched in several passes, so what is
#: broadcast at once stays below about 100 MB.
WORDS_PER_PASS = 200_000

_FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"
_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])

_FILTER_BITS = 20


def _pairs(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint64(3) + words[1:]


class Automaton:
    """All runs of words in the items, and which runs are windows of which items.

    An item's windows are its runs of ``size`` words, or the whole item if it is shorter.
    """

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], size: int):
        items = [(name, words) for name, words in items if len(words)]
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.empty(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: State -> {window length: items}.
        self.windows: dict[int, dict[int, set[str]]] = {}
        self.shortest = min((min(size, len(w)) for _, w in items), default=size)
        ids = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, words in ids:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for name, words in ids:
            window = min(size, len(words))
            for end, state, length in self.walk(words):
                if length >= window and end >= window - 1:
                    while self.length[self.link[state]] >= window:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(window, set()).add(name)
        #: The nearest state with a window among a state and its suffixes, or 0.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]
        self.pairs = np.unique(np.concatenate([_pairs(w) for _, w in items])) if items else np.empty(0, np.uint64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.pairs >> np.uint64(64 - _FILTER_BITS)] = True

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _suffix(self, before: int, word: int) -> int:
        """The state of the run ``before`` + ``word``, split off from a longer run's state if need be."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        split = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = split
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = split
            before = self.link[before]
        return split

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._suffix(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._suffix(last, word)
        return new

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """For each word its position, and the state and length of the longest known run that ends there."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length

    def _stretches(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Stretches that could hold a window: every two neighbouring words are neighbours in an item too."""
        if self.shortest == 1:
            yield 0, words
            return
        pairs = _pairs(words)
        known = self.maybe[pairs >> np.uint64(64 - _FILTER_BITS)]
        at = np.flatnonzero(known)
        known[at] = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs[at]), len(self.pairs) - 1)] == pairs[at]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known.view(np.int8), [0]))))
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if last - first + 1 >= self.shortest:
                yield first, words[first : last + 1]

    def find(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """The word spans (first, last) of all windows in a document, and the items they belong to."""
        spans, items = [], set()
        if not len(self.vocabulary) or not len(words):
            return spans, items
        for start, stretch in self._stretches(words):
            ids = np.minimum(np.searchsorted(self.vocabulary, stretch), len(self.vocabulary) - 1)
            ids[self.vocabulary[ids] != stretch] = -1
            for at, state, length in self.walk(ids.tolist()):
                longest, state = 0, self.nearest[state]
                while state:
                    for window, names in self.windows[state].items():
                        if window <= length:
                            items |= names
                            longest = max(longest, window)
                    state = self.nearest[self.link[state]]
                if longest:
                    spans.append((start + at - longest + 1, start + at))
        return spans, items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and adjoining ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _passes(items: DataFrame) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items' words, ``WORDS_PER_PASS`` at a time (one longer item makes a pass of its own)."""
    block, size = [], 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").toLocalIterator():
        words = next(documents(pa.array([row["text"]], pa.string()), ALPHANUMERIC))
        if block and size + len(words) > WORDS_PER_PASS:
            yield block
            block, size = [], 0
        block.append((row["id"], words))
        size += len(words)
    yield block


def _matcher(shared: Broadcast):
    """A column function that adds the passages of one automaton to those found ``before``."""

    def match(texts: pa.Array, *before: pa.Array) -> pa.Array:
        earlier = before[0].to_pylist() if before else [None] * len(texts)
        rows = []
        for words, known in zip(documents(texts, ALPHANUMERIC), earlier):
            spans, names = shared.value.find(words)
            if known:
                spans += [(s["first"], s["last"]) for s in known["spans"]]
                names = names | set(known["items"])
            spans = [{"first": a, "last": b} for a, b in merged(spans)]
            rows.append({"n_words": len(words), "spans": spans, "items": sorted(names)})
        return pa.array(rows, _FOUND_ARROW)

    # Marked so that a filter on the result doesn't make Spark evaluate it twice.
    return F.arrow_udf(match, _FOUND).asNondeterministic()


def find_passages(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add ``found`` to every document: its number of words, the copied word spans and their items.

    A span is copied if it is covered by runs of ``window`` words that stand in the text of an item;
    an item with fewer words counts as a whole.  Words are runs of ASCII letters, digits and
    characters outside ASCII, with A-Z lower-cased.  A null text has no words, and an item without
    words or an empty table of items matches nothing.  Items sharing an ``item_id`` count as one.  A column named ``found`` is replaced.
    """
    found: Column | None = None
    for block in _passes(items):
        match = _matcher(docs.sparkSession.sparkContext.broadcast(Automaton(block, window)))
        found = match("text") if found is None else match("text", found)
    return docs.withColumn("found", found)


def words_found() -> Column:
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated() -> Column:
    """Whether copied spans make up a twentieth of the words or more."""
    return (words_found() > 0) & (words_found() * 20 >= F.col("found.n_words"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, by windows of 13 words."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return find_passages(docs, read(spark, root, "benchmark"), 13).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        words_found().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
