"""Token ids of a corpus in ORC files that are read in parallel and searched by document.

Documents are dealt out by ranges of ``doc_id``, encoded where they then lie, and written in order.
ORC keeps the ids in stripes with integer run-length encoding.  Readers share out the stripes, and
row indexes and Bloom filters on ``doc_id`` let a search for some documents skip most of them.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlake.llm.tables import read, shuffle_partitions
from cohortlake.llm.words import Spans, blocks, mix
from cohortlake.session import new_run_folder

#: Pieces of text whose ids a worker remembers, at about 50 bytes each.
REMEMBERED = 1_000_000
#: Bytes of text encoded at once.
BLOCK_BYTES = 1 << 21
ORC_OPTIONS = {
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


def _ends_solid(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space.

    True for ASCII characters above the blank and for those of two bytes but U+0080 to U+00BF;
    longer ones may be white space, so they count as such.
    """
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
    return ((last > 0x20) & (last < 0x80)) | ((last >= 0x80) & (before >= 0xC3) & (before < 0xE0))


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + lengths[i]`` of all i in a row."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of text only once.

    Such tokenizers always part a text between a character and white space that follows it.  Texts
    are cut there before blanks; pieces met before, told apart by 64-bit hashes, take their ids from
    memory.  New ones are encoded together, and the bytes that each id stands for tell whose it is.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # such strings in a document are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        # Vocabulary entries write each byte as one character.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        joins = (data[starts] == 0x20) & _ends_solid(data, ends)
        order = np.argsort(~joins, kind="stable")
        keys, starts, ends = keys[order], starts[order], ends[order]
        n, raw = int(joins.sum()), data.tobytes()
        together = data[_gather(starts[:n], ends[:n] - starts[:n])].tobytes()
        texts = [together, *(raw[a:b] for a, b in zip(starts[n:].tolist(), ends[n:].tolist()))]
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.int32) for f in found])
        # Every piece ends where an id ends.
        reached = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(ends - starts)) + 1
        lengths = np.diff(reached, prepend=0)
        keys = np.append(self.keys, keys)
        starts = np.append(self.starts, len(self.ids) + reached - lengths)
        lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, ids)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.lengths = keys[order], starts[order], lengths[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive texts, and where each text's ids begin (one more at the end)."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = data == 0x20
        at = np.flatnonzero(cut[1:]) + 1
        cut[at] = _ends_solid(data, at)
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(Spans(_SYMBOLS[data]).hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(data, keys[new], starts[first[new]], ends[first[new]])
        place = np.searchsorted(self.keys, keys)[which]
        lengths = self.lengths[place]
        bounds = np.append(0, np.cumsum(lengths))
        return self.ids[_gather(self.starts[place], lengths)], bounds[np.searchsorted(starts, offsets)]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """Kept between the tasks of a worker, with what it remembers."""
    return Encoder(definition)


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str, end: int) -> None:
    """Write the token ids of every whole ``text``, followed by the id ``end``, to a new folder.

    The files hold ``doc_id, place, ids`` in the order of ``doc_id`` (nulls first, repeated ids by a
    hash of the text), where ``place`` grows along the corpus.  ``tokenizer`` is the path of a
    byte-level tokenizer's file.  A null text counts as empty and has just the end; a string like
    ``<|endoftext|>`` in a text is encoded as ordinary text.  An empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            row = 0
            for data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end)
                bounds = (bounds + np.arange(len(bounds))).astype(np.int32)
                part = batch.slice(row, len(bounds) - 1)
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("place"), pa.ListArray.from_arrays(bounds, ids)], ["doc_id", "place", "ids"])

    order = ["doc_id", "tie"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = rows.select("doc_id", "text", F.monotonically_increasing_id().alias("place")).mapInArrow(encode, f"doc_id {kind}, place long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(folder)


def read_token_ids(spark: SparkSession, folder: str, doc_ids: list | None = None) -> DataFrame:
    """The rows written by :func:`write_token_ids`, or those of some documents.

    The search for documents is left to the files' indexes and Bloom filters, which skip the
    stripes and row groups that hold none of them.
    """
    rows = spark.read.orc(folder)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def _checksum(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    bounds = ids.offsets.to_numpy().tolist()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def checksum(ids: Column | str) -> Column:
    """The unsigned crc32 of an array of ids, each as a little-endian unsigned 32-bit integer."""
    return F.arrow_udf(_checksum, "long")(ids)


def with_start(rows: DataFrame) -> DataFrame:
    """Replace ``place`` by ``start``, the number of ids in the corpus before each row.

    ``rows`` has ``place`` and ``n_tokens``.  Totals of the written partitions are summed up in order,
    and sums inside them do the rest, so only narrow rows move and none passes through one task.
    """
    rows = rows.withColumn("part", F.shiftright("place", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written partition.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return rows.join(F.broadcast(before), "part").withColumn("start", start).drop("part", "place", "before")


def token_ids_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids written to ORC files: where each begins, how many it has, and their checksum."""
    folder, _ = new_run_folder(spark, "token-ids")
    write_token_ids(read(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end=2)
    rows = read_token_ids(spark, folder)
    rows = rows.select("doc_id", "place", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
    return with_start(rows).select("doc_id", "start", "n_tokens", "ids_crc32")
