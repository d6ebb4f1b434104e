"""Mixing documents so that each domain gets its target share of the tokens.

A classifier learned from a table of labels says how likely each document belongs to each domain.
Every document then gets a rate, how often it should be used, such that the expected tokens of each
domain meet their targets.  The rates solve a least-squares problem with nonnegative unknowns by
projected gradient steps over sums that one aggregation of the corpus gives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import read, share_of_rows, stored

FEATURES = 1 << 16
#: Documents whose probabilities agree when rounded to this part of one get the same rate.
GRID = 32
MOST_STEPS = 60


def _words(text: str = "text") -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], max_labelled: int) -> DataFrame:
    """The number of words and the probability of each domain for every row: ``doc_id, n_tokens, p``.

    ``labelled`` has ``text`` and ``domain``, one of ``domains``; about ``max_labelled`` of its rows
    are learned from, chosen by a hash of the text.  ``p`` is an array in the order of ``domains``.
    Domains without labelled rows have probability 0, and without any labels all are equally likely.
    """
    label = reduce(lambda out, i: F.when(F.col("domain") == domains[i], float(i)).otherwise(out), range(len(domains)), F.lit(None).cast("double"))
    labelled = labelled.select("text", label.alias("label")).where("label IS NOT NULL")
    labelled = share_of_rows(labelled, "text", max_labelled / max(1, labelled.count()))
    features = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    sample = features.transform(labelled.select("label", _words().alias("words"))).select("label", "features").persist()
    present = sorted(int(r["label"]) for r in sample.select("label").distinct().collect())
    rows = docs.select("doc_id", _words().alias("words"))
    if len(present) < 2:
        p = F.array(*(F.lit(float(i in present) if present else 1 / len(domains)) for i in range(len(domains))))
        return rows.select("doc_id", F.size("words").cast("long").alias("n_tokens"), p.alias("p"))
    model = LogisticRegression(maxIter=40, regParam=0.002, standardization=False, family="multinomial").fit(sample)
    sample.unpersist()
    p = vector_to_array("probability")
    padded = F.array(*(F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)) for i in range(len(domains))))
    scored = model.transform(features.transform(rows))
    return scored.select("doc_id", F.size("words").cast("long").alias("n_tokens"), padded.alias("p"))


def mixing_rates(posteriors: DataFrame, weights: list[float], least: float = 0.0, most: float = float("inf")) -> DataFrame:
    """Add ``rate``, how often to use each document, to the rows of :func:`domain_posteriors`.

    The expected tokens of domain j, the sum of rate * n_tokens * p[j], meet ``weights[j]`` of the
    corpus's tokens as nearly as rates from ``least`` to ``most`` can.  If ``least`` is above 0, so that
    no document can be left out, they meet that part of all tokens used, however many those are.
    Rates start at 1, so what needs no change keeps it.  A table without tokens keeps a rate of 1.
    """
    k = len(weights)
    weights = [w / sum(weights) for w in weights]
    cell = F.transform("p", lambda x: F.round(x * GRID).cast("int"))
    rows = stored(posteriors.withColumn("cell", cell), "mixing-posteriors")
    # At most as many rows as there are rounded probabilities, whatever the size of the corpus.
    sums = [F.sum(F.col("n_tokens") * F.get("p", F.lit(j))) for j in range(k)]
    cells = rows.groupBy("cell").agg(F.sum("n_tokens").alias("n"), F.array(*sums).alias("tokens")).where("n > 0")
    # What a rate of 1 adds to each domain: its tokens, or those above its part of the tokens used.
    above = F.array(*(F.col("tokens")[j] - (F.col("n") * weights[j] if least > 0 else 0) for j in range(k)))
    cells = stored(cells.withColumn("adds", above).coalesce(1), "mixing-cells")
    size = cells.agg(F.sum("n"), *(F.sum(F.col("tokens")[j]) for j in range(k))).first()
    total, sizes = size[0] or 0, [max(s or 0.0, 1.0) for s in size[1:]]
    wanted = [0.0 if least > 0 else w * total for w in weights]

    def along(step: Column) -> Column:
        """How far a step over the domains moves the rate of a cell."""
        return F.aggregate(F.zip_with("adds", step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b) / F.col("n")

    def rate(steps: list[list[float]]) -> Column:
        """The rate after these steps, each projected onto the allowed rates."""
        if not steps:
            return F.lit(1.0)
        taken = F.array(*(F.array(*map(F.lit, step)) for step in steps))
        return F.aggregate(taken, F.lit(1.0), lambda r, step: F.least(F.lit(most), F.greatest(F.lit(least), r - along(step))))

    def added(by: Column) -> list[float]:
        return list(cells.select(by.alias("by"), "adds").agg(*(F.sum(F.col("by") * F.col("adds")[j]) for j in range(k))).first())

    steps: list[list[float]] = []
    while total and len(steps) < MOST_STEPS:
        r = rate(steps)
        gaps = [a - w for a, w in zip(added(r), wanted)]
        # Each domain's gap counts against its own size, or rare domains would hardly matter.
        slope = [g / s for g, s in zip(gaps, sizes)]
        move = -along(F.array(*map(F.lit, slope)))
        free = ((r > least) | (move > 0)) & ((r < most) | (move < 0))
        change = added(F.when(free, move).otherwise(0.0))
        gain, bend = -sum(c * s for c, s in zip(change, slope)), sum(c * c / s for c, s in zip(change, sizes))
        # What the best step in this direction still gains; next to nothing at the optimum.
        if bend <= 0 or gain * gain / bend < 1e-9 * total:
            break
        steps.append([gain / bend * s for s in slope])
    rates = cells.select("cell", rate(steps).alias("rate"))
    return rows.join(F.broadcast(rates), "cell", "left").select("doc_id", "n_tokens", "p", F.coalesce("rate", F.lit(1.0)).alias("rate"))


#: Domains told apart by the labels, and the share of tokens each should have.
DOMAINS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}


#: Documents that are toxic with at least this probability are left out of a mixed corpus.
TOXIC = 0.5
#: Most copies of a document in a mixed corpus; only matters where hardly any text is surely good.
MOST_COPIES = 100.0


def _posteriors(docs: DataFrame, rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The probabilities of ``DOMAINS`` for ``rows``, learned from the labelled ones of ``docs``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id")
    return domain_posteriors(rows, labelled, list(DOMAINS), max_labelled=20_000)


def domain_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates that mix ``DOMAINS``, learned from a table of ``doc_id``, ``quality`` and ``toxic``."""
    return mixing_rates(_posteriors(docs, docs, labels), list(DOMAINS.values()))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without toxic ones, repeated until good and poor text have their shares of the tokens.

    Every other document stays at least once and at most ``MOST_COPIES`` times.  It counts as good and
    as poor in the proportion of its probabilities.  A hash of ``doc_id`` decides whether the fraction
    of a rate gives one more copy.  Null and empty texts stay once, repeated rows are treated alike, and
    an empty table gives no rows.
    """
    # The whole row takes the place of its id, so rows need no join to get their rates.
    found = _posteriors(docs, docs.select(F.struct("*").alias("doc_id"), "text"), labels)
    good, poor, toxic = (F.col("p")[i] for i in range(3))
    sides = F.array(good / (good + poor), poor / (good + poor))
    rates = mixing_rates(found.where(toxic < TOXIC).withColumn("p", sides), [DOMAINS["good"], DOMAINS["poor"]], 1.0, MOST_COPIES)
    rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(1.0)
    more = F.pmod(F.xxhash64("doc_id.doc_id"), F.lit(1_000_000)) < (rate - F.floor(rate)) * 1_000_000
    copies = F.sequence(F.lit(1), (F.floor(rate) + more.cast("int")).cast("int"))
    return rates.select("doc_id", F.explode(copies)).select("doc_id.*")


def document_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text get their shares of the tokens."""
    rates = domain_rates(read(spark, root, "documents"), read(spark, root, "labels"))
    return rates.select("doc_id", "n_tokens", *(F.col("p")[i].alias(f"p_{name}") for i, name in enumerate(DOMAINS)), "rate")
