"""Finding near-duplicate documents with circulant MinHash.

Two permutations give all coordinates of a signature: the first scatters a document's shingles over
a circle, the second ranks the places of the circle, and coordinate k ranks them after a shift by k.
Documents that agree on a band of coordinates become candidates, whose Jaccard similarity is then
computed from their whole sets of shingles.

Texts with equal sets are merged into one class first.  Classes that share a band are compared with
its most central members, which joins nearly all of a large group of copies.  Whatever shares a band
but is still apart then meets block by block, where sketches of the sets rule out nearly all pairs
before any text is read, so no link is lost and no group is paired with itself as rows.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.graphs import components
from cohortlake.llm.tables import identity, read, stored
from cohortlake.llm.words import SPACED, documents, mix, shingles

#: At a similarity of 0.8, two documents share no band with a chance of 5 in 100 million.
BANDS, BAND_ROWS = 32, 4
COORDINATES = BANDS * BAND_ROWS
_CIRCLE_BITS = 20
#: Shares of equal coordinates below this are more than five standard deviations from a similarity of 0.8.
PROMISING = 0.6
#: Classes of each band that all others in the band are compared with.
CENTRAL = 4
#: Bits that say of how many shingles hashed to each place whether it is an odd number.
PARITIES = 1024
#: Classes of a band that are compared with as many others at once.
BLOCK = 1024

_SKETCH = "struct<size: bigint, class: binary, signature: binary, parity: binary, bands: array<bigint>>"
_SKETCH_ARROW = pa.struct(
    [("size", pa.int64()), ("class", pa.binary()), ("signature", pa.binary()), ("parity", pa.binary()), ("bands", pa.list_(pa.int64()))]
)


@cache
def _shifted_ranks() -> np.ndarray:
    """Row i holds the ranks of ``COORDINATES`` neighbouring places from i on, as a view of one permutation."""
    ranks = np.random.default_rng(20).permutation(1 << _CIRCLE_BITS).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES]]), COORDINATES)


def signature(runs: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a set of shingle hashes."""
    places = (mix(runs ^ np.uint64(0x5BD1E995)) >> np.uint64(64 - _CIRCLE_BITS)).astype(np.int64)
    ranks = _shifted_ranks()
    least = ranks[places[:1024]].min(axis=0)
    for at in range(1024, len(places), 1024):
        np.minimum(least, ranks[places[at : at + 1024]].min(axis=0), out=least)
    return least


def parity(runs: np.ndarray) -> np.ndarray:
    """Bits of a set that differ from another set's in at most as many places as the sets have different members."""
    places = (mix(runs ^ np.uint64(0x2545F491)) % np.uint64(PARITIES)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=PARITIES) & 1).astype(bool))


def _may_link(differing: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``sizes`` members in all can share ``percent`` of their union if so many parities differ."""
    return differing.astype(np.int64) * (100 + percent) <= sizes * (100 - percent)


def _sketcher(words: int):
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, classes, signatures, parities, bands = [], [], [], [], []
        for text in documents(texts, SPACED):
            runs = shingles(text, words)
            sizes.append(len(runs))
            if not len(runs):
                classes.append(None), signatures.append(None), parities.append(None), bands.append([])
                continue
            least = signature(runs)
            keys = np.arange(BANDS, dtype=np.uint64)
            for column in least.reshape(BANDS, BAND_ROWS).T:
                keys = mix(keys * np.uint64(31) + column.astype(np.uint64))
            classes.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest())
            signatures.append(least.astype(np.uint8).tobytes())
            parities.append(parity(runs).tobytes())
            bands.append(keys.view(np.int64))
        columns = zip((sizes, classes, signatures, parities, bands), _SKETCH_ARROW)
        return pa.StructArray.from_arrays([pa.array(x, field.type) for x, field in columns], fields=list(_SKETCH_ARROW))

    return F.arrow_udf(sketch, _SKETCH).asNondeterministic()


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _promising(percent: int):
    """Whether the signatures and parities of two sets leave it open that they are linked."""

    def promising(one: pa.Array, two: pa.Array) -> pa.Array:
        same = [_matrix(x.field("signature"), np.uint8) for x in (one, two)]
        odd = [_matrix(x.field("parity"), np.uint64) for x in (one, two)]
        sizes = sum(x.field("size").to_numpy(zero_copy_only=False) for x in (one, two))
        differing = np.bitwise_count(odd[0] ^ odd[1]).sum(axis=1)
        return pa.array(((same[0] == same[1]).mean(axis=1) >= PROMISING) & _may_link(differing, sizes, percent))

    return F.arrow_udf(promising, "boolean").asNondeterministic()


def _verifier(words: int, percent: int):
    """Whether the shingle sets of two texts overlap by ``percent`` of their union."""

    def similar(one: pa.Array, two: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(documents(one, SPACED), documents(two, SPACED)):
            a, b = shingles(a, words), shingles(b, words)
            shared = len(a) + len(b) - len(np.union1d(a, b))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean").asNondeterministic()


def _checked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches look alike, with ``linked`` from their whole texts."""
    sketch = F.struct("size", "signature", "parity")
    one, two = ([F.col("class").alias(x), sketch.alias(f"sketch_{x}")] for x in "ab")
    marked = pairs.join(texts.select(*one), "a").join(texts.select(*two), "b")
    marked = marked.where(_promising(percent)("sketch_a", "sketch_b")).select("a", "b")
    one, two = ([F.col("class").alias(x), F.col("text").alias(f"text_{x}")] for x in "ab")
    both = marked.join(texts.select(*one), "a").join(texts.select(*two), "b")
    return both.select("a", "b", _verifier(words, percent)("text_a", "text_b").alias("linked"))


def _pairs(members: DataFrame) -> DataFrame:
    """Each class with the most central classes of its bands, as distinct pairs (a, b) with a < b.

    The class that shares bands with the most others is nearest to the middle of its group, and what
    is linked with any class there is nearly always linked with one of these.
    """
    centrality = members.groupBy("class").agg(F.sum("n").alias("near"))
    order = Window.partitionBy("band").orderBy(F.desc("near"), "class")
    central = members.join(centrality, "class").withColumn("place", F.row_number().over(order)).where(F.col("place") <= CENTRAL)
    pairs = members.select("band", "class").join(central.select("band", F.col("class").alias("other")), "band").where("class != other")
    return pairs.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()


def _apart(percent: int):
    """For two blocks of classes, the pairs from different components that may be linked."""

    def apart(one: pa.Array, two: pa.Array) -> pa.Array:
        sides, ends = [], []
        for column in (one, two):
            rows = column.flatten()
            matrices = _matrix(rows.field("parity"), np.uint64), _matrix(rows.field("root"), np.uint64)
            sides.append((*matrices, rows.field("size").to_numpy(zero_copy_only=False)))
            ends.append(np.cumsum([0, *column.value_lengths().to_pylist()]))
        found, counts = [np.empty((2, 0), np.int64)], [0]
        for i in range(len(one)):
            a, b = ends[0][i : i + 2], slice(*ends[1][i : i + 2])
            counts.append(0)
            for start in range(a[0], a[1], 16):
                some = slice(start, min(start + 16, a[1]))
                parities, roots, sizes = ((x[some, None], y[None, b]) for x, y in zip(*sides))
                open_ = _may_link(np.bitwise_count(np.bitwise_xor(*parities)).sum(axis=2), np.add(*sizes), percent)
                pairs = np.nonzero(open_ & np.not_equal(*roots).any(axis=2))
                found.append(np.stack(pairs) + [[start], [b.start]])
                counts[-1] += len(pairs[0])
        both = [x.flatten().field("class").take(pa.array(at)) for x, at in zip((one, two), np.concatenate(found, axis=1))]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(both, ["a", "b"]))

    return F.arrow_udf(apart, "array<struct<a: binary, b: binary>>").asNondeterministic()


def _pairs_apart(members: DataFrame, texts: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a band and may be linked, but are in different components so far.

    All classes of a band outside its largest component are compared with the whole band, in blocks.
    """
    root = F.coalesce("root", "class")
    rows = members.select("band", "class").join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("root", root)
    sizes = rows.groupBy("band", "root").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band").agg(F.sum("n").alias("n"), F.max_by("root", "n").alias("main"), F.count("*").alias("roots")).where("roots > 1")
    rows = rows.join(split.drop("roots"), "band").join(texts.select("class", "size", "parity"), "class")
    block = F.pmod(F.xxhash64("class"), F.ceil(F.col("n") / BLOCK))
    together = F.collect_list(F.struct("class", "root", "size", "parity"))
    whole = rows.groupBy("band", block.alias("block")).agg(together.alias("two"))
    rest = rows.where("root != main").groupBy("band", block.alias("block")).agg(together.alias("one"))
    pairs = rest.select("band", "one").join(whole.select("band", "two"), "band").select(F.explode(_apart(percent)("one", "two")).alias("pair"))
    return pairs.select(F.least("pair.a", "pair.b").alias("a"), F.greatest("pair.a", "pair.b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Group documents that are linked by a chain of near copies.

    Two documents are linked if their sets of ``words``-word shingles share ``percent`` of their
    union or more.  Returns ``doc_id, n_shingles, component_id, kept`` for every row, where the
    component is named by its smallest ``doc_id`` and that document is the one to keep.

    A text with fewer words is one shingle.  A null text, or one without words, has no shingles and
    is linked with nothing.  Rows sharing an id are compared by their own texts and are all kept if
    that id names the component; a null id is never kept, unless nothing else is in its component.
    """
    k1, k2 = identity(F.col("doc_id"), F.col("text"))
    sketches = docs.select("doc_id", k1.alias("k1"), k2.alias("k2"), _sketcher(words)("text").alias("s"))
    sketches = stored(sketches.select("doc_id", "k1", "k2", "s.*"), "near-sketches")

    classes = sketches.where("size > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.max("bands").alias("bands"))
    bands = classes.select("class", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band"), "near-members")

    # One text for each class that shares a band.
    rows = sketches.join(members.select("class").distinct(), "class", "left_semi")
    rows = rows.groupBy("class").agg(F.min(F.struct("k1", "k2")).alias("k"), *(F.min(x).alias(x) for x in ("size", "signature", "parity")))
    k1, k2 = identity(F.col("doc_id"), F.col("text"))
    whole = docs.select(k1.alias("k1"), k2.alias("k2"), "text")
    texts = whole.join(rows.select("*", "k.*").drop("k"), ["k1", "k2"]).dropDuplicates(["class"]).drop("k1", "k2")
    texts = stored(texts, "near-texts")

    links = stored(_checked(_pairs(members), texts, words, percent).where("linked").select("a", "b"), "near-links")
    found = stored(components(links), "near-components")
    more = _checked(_pairs_apart(members, texts, found, percent), texts, words, percent).where("linked").select("a", "b")
    found = stored(components(links.union(more)), "near-components")

    named = classes.select("class", "first_id").join(found.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("root", F.coalesce("root", "class"))
    roots = named.where("root != class").select("root").distinct()
    groups = named.join(roots, "root", "left_semi").groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(groups, "root", "left").select("class", F.coalesce("component_id", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read(spark, root, "documents"), words=4, percent=80)
