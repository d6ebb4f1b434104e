"""Merkle-tree fingerprints of documents, which tell equality and locate edits.

A text is cut into paragraphs, which are its lines, these are gathered into sections, and the root
hashes the sections.  Long lines are cut into several paragraphs, and so are lines near the start of
a text, as a short text has few.  Cuts depend only on the characters just before them, so an edit
changes the branches it touches, and it is located as closely late in a text as in its middle.

A fingerprint reads ``root|section:paragraph,paragraph|section:...``; each hash is written in hex,
and a paragraph's eight digits are followed by its length in bytes, in hex too.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import read, shuffle_partitions
from cohortlake.llm.words import mix

#: Bytes that decide about a cut.
CONTEXT = 8
#: Lines are cut into pieces of about this part of the text before them ...
PIECE_SHARE = 12
#: ... but of no more words than this on average.
PIECE_WORDS = 128
#: Paragraphs in a section, on average.
SECTION = 4


def _cuts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where paragraphs end, and which of these ends close a section too."""
    n = len(data)
    # A paragraph keeps the line breaks that follow it; further cuts stand before blanks and letters beyond ASCII.
    line = (data[:-1] == 0x0A) & (data[1:] != 0x0A)
    blank = ((data <= 0x20) & (data != 0x0A) & (data != 0x0D) | (data >= 0xC0))[1:]
    at = np.flatnonzero(line | blank) + 1
    context = np.zeros(len(at), np.uint64)
    for back in range(1, CONTEXT + 1):
        context = context * np.uint64(257) + data[np.maximum(at - back, 0)]
    context = mix(context + np.uint64(1))
    spacing = np.log2(np.clip(at / (6 * PIECE_SHARE), 1, PIECE_WORDS)).astype(np.uint64)
    ends = line[at - 1] | (context & ((np.uint64(1) << spacing) - np.uint64(1)) == 0)
    section = (context >> np.uint64(40)) % np.uint64(SECTION) == 0
    ends, closes = np.append(at[ends], n), np.append(section[ends], True)
    # Repetitive or unspaced text may have no cut for long; there, even steps serve.
    starts = np.append(0, ends[:-1])
    long = np.flatnonzero(ends - starts > 64 + np.minimum(starts // 4, 24 * PIECE_WORDS))
    if len(long):
        extra = [np.arange(a + (step := 64 + min(a // 4, 6 * PIECE_WORDS)), b, step) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
        ends, closes = np.concatenate([ends, *extra]), np.concatenate([closes, *(np.arange(1, len(x) + 1) % SECTION == 0 for x in extra)])
        order = np.argsort(ends, kind="stable")
        ends, closes = ends[order], closes[order]
    return ends, closes


def fingerprint(text: str) -> str:
    data = text.encode("utf-8", "surrogatepass")
    ends, closes = _cuts(np.frombuffer(data, np.uint8)) if data else (np.zeros(1, int), np.ones(1, bool))
    root, section, written, leaves, start = hashlib.blake2b(digest_size=16), hashlib.blake2b(digest_size=16), [], [], 0
    for end, closing in zip(ends.tolist(), closes.tolist()):
        digest = hashlib.blake2b(data[start:end], digest_size=16).digest()
        section.update(digest)
        leaves.append(f"{digest[:4].hex()}{end - start:x}")
        start = end
        if closing:
            root.update(section.digest())
            written.append(f"{section.hexdigest()[:8]}:{','.join(leaves)}")
            section, leaves = hashlib.blake2b(digest_size=16), []
    return "|".join([root.hexdigest(), *written])


def _branches(print_: str) -> list[tuple[str, list[str]]]:
    """The sections of a fingerprint with their paragraphs."""
    return [(s[:8], s[9:].split(",")) for s in print_.split("|")[1:]]


def likeness(one: str, two: str) -> float:
    """The share of the longer text, in bytes, that stands in paragraphs both fingerprints have; 1 only for equal roots."""
    if one[:32] == two[:32]:
        return 1.0
    a, b = (Counter(leaf for _, leaves in _branches(x) for leaf in leaves) for x in (one, two))
    size = lambda leaves: sum(int(leaf[8:], 16) * n for leaf, n in leaves.items())
    return min(size(a & b) / max(size(a), size(b), 1), 0.9999)


def edited_spans(old: str, new: str) -> list[tuple[int, int]]:
    """The byte ranges of the new text that its old fingerprint doesn't have, found from the differing branches."""
    if old[:32] == new[:32]:
        return []
    sections = {s for s, _ in _branches(old)}
    leaves = {leaf for _, leaves in _branches(old) for leaf in leaves}
    spans, at = [], 0
    for section, paragraphs in _branches(new):
        for leaf in paragraphs:
            end = at + int(leaf[8:], 16)
            if section not in sections and leaf not in leaves:
                if spans and spans[-1][1] == at:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((at, end))
            at = end
    return spans


def with_next(docs: DataFrame) -> DataFrame:
    """Rows in the order of ``doc_id``, each partition followed by the row that comes next.

    Adds ``range``, the part of the order a row belongs to, and ``guest``, true for the copy of the
    following range's first row that ends a range.  The last range ends with the first row of all.
    Texts are shuffled once.  The driver gets one id for each range.
    """
    ranges = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = rows.agg(F.percentile_approx("key", shares, max(10_000, 20 * ranges)).alias("b")).first()["b"] or []
    bounds = np.unique(np.array(bounds, np.int64))

    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), "right"), pa.int32())

    range_of = F.arrow_udf(place, "int")
    firsts = {r["range"]: r["first"] for r in rows.select(range_of("key").alias("range"), "key").groupBy("range").agg(F.min("key").alias("first")).collect()}
    filled = sorted(firsts)
    before = {firsts[r]: filled[i - 1] for i, r in enumerate(filled)}

    def places(keys: pa.Array) -> pa.Array:
        own = place(keys).to_pylist()
        return pa.array([[r, before[k]] if k in before else [r] for k, r in zip(keys.to_pylist(), own)], pa.list_(pa.int32()))

    dealt = rows.select("doc_id", "key", "text", F.posexplode(F.arrow_udf(places, "array<int>")("key")).alias("guest", "range"))
    order = ["range", "guest", "key", F.xxhash64("text")]
    return dealt.repartitionById(ranges, F.col("range")).sortWithinPartitions(*order).select("doc_id", "text", "range", "guest")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited form, and compare it with the next; only one row is held back."""
    held = None
    for batch in batches:
        out = []
        for doc_id, text, range_, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "guest"))):
            if held and held[2] == range_ and not held[3]:
                out.append(_edited(held[0], held[1], held[4], text, mark := fingerprint(text)))
            else:
                mark = None if guest else fingerprint(text)
            held = (doc_id, text, range_, guest, mark)
        yield pa.RecordBatch.from_pylist(out, _RESULT)


_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def _edited(doc_id: int, text: str, mark: str, following: str, next_mark: str) -> dict:
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + following[:quarter]
    edited_mark = fingerprint(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": mark,
        "edited_fingerprint": edited_mark,
        "near_edited": likeness(mark, edited_mark),
        "near_next": likeness(mark, next_mark),
    }


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter is replaced by the start of the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``, where the last two say how like the text is to its edited form and to the next
    document.  The next document is the one with the next larger ``doc_id``, and the first one after
    the last.  A null text counts as empty and a null id comes first; rows sharing an id follow one
    another in the order of a hash of their texts.
    """
    return with_next(docs).mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, compared with an edited copy and with the next document."""
    return compare_with_edits(read(spark, root, "documents"))
