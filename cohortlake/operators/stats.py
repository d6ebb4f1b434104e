"""Order statistics, distinct counts and sampling per group.

Exact quantiles never sort a whole group in one task.  A mergeable sketch
(``percentile_approx``) first brackets each wanted rank per group; exact
counts then say how many values lie below the bracket, and only the values
inside it, collapsed to (value, count), are ranked.  If the sketch's bracket
ever misses the wanted rank, that group falls back to ranking all its
distinct values, so the answer is exact in every case.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys], F.lit(True))


def _rank_of(p: Fraction, n: Column) -> Column:
    """1-based rank ceil(p * n), in integer arithmetic."""
    return ((n * F.lit(p.numerator) + F.lit(p.denominator - 1)) / F.lit(p.denominator)).cast("bigint")


def exact_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Mapping[str, Fraction | str],
    *,
    count_col: str = "n",
    accuracy: int = 100_000,
    margin: int = 10,
) -> DataFrame:
    """Per group: the number of non-NULL values and, for each name in ``probs``,
    the value at 1-based rank ceil(p * n) in ascending order."""
    group = list(group)
    ps = {name: Fraction(p) for name, p in probs.items()}
    rows = rows.where(F.col(value).isNotNull()).select(*group, value)
    delta = Fraction(margin, accuracy)
    brackets = []
    for p in ps.values():
        brackets += [float(max(p - delta, Fraction(0))), float(min(p + delta, Fraction(1)))]

    sketch = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx(value, brackets, accuracy).alias("__b")
    )
    wanted = sketch.select(
        *group,
        "__n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("q"),
                        F.col("__b")[2 * i].alias("lo"),
                        F.col("__b")[2 * i + 1].alias("hi"),
                        _rank_of(p, F.col("__n")).alias("target"),
                    )
                    for i, (name, p) in enumerate(ps.items())
                ]
            )
        ).alias("__w"),
    ).select(*group, "__n", "__w.*")

    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    c, w = counts.alias("c"), wanted.alias("w")
    joined = c.join(w, _null_safe_on(c, w, group)).select(
        *[F.col(f"w.{g}").alias(g) for g in group], F.col(f"c.{value}").alias(value), "__c", "q", "lo", "hi", "target"
    )
    inside = (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    check = joined.groupBy(*group, "q").agg(
        F.coalesce(F.sum(F.when(F.col(value) < F.col("lo"), F.col("__c"))), F.lit(0)).alias("__below"),
        F.coalesce(F.sum(F.when(inside, F.col("__c"))), F.lit(0)).alias("__inside"),
        F.first("target").alias("__target"),
    ).withColumn(
        "__ok", (F.col("__below") < F.col("__target")) & (F.col("__target") <= F.col("__below") + F.col("__inside"))
    )
    j, k = joined.alias("j"), check.alias("k")
    cand = j.join(k, _null_safe_on(j, k, group) & (F.col("j.q") == F.col("k.q"))).select(
        *[F.col(f"j.{g}").alias(g) for g in group],
        F.col("j.q").alias("q"),
        F.col(f"j.{value}").alias(value),
        "__c",
        "target",
        F.when(F.col("__ok"), F.col("__below")).otherwise(F.lit(0)).alias("__offset"),
        F.col("__ok"),
        F.col("lo"),
        F.col("hi"),
    ).where(~F.col("__ok") | ((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))))
    order = Window.partitionBy(*group, "q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = cand.withColumn("__upto", F.col("__offset") + F.sum("__c").over(order))
    picked = ranked.where(
        (F.col("__upto") >= F.col("target")) & (F.col("__upto") - F.col("__c") < F.col("target"))
    )
    result = picked.groupBy(*group).agg(*[F.max(F.when(F.col("q") == name, F.col(value))).alias(name) for name in ps])
    n = sketch.select(*group, F.col("__n").alias(count_col))
    r, m = result.alias("r"), n.alias("m")
    return m.join(r, _null_safe_on(m, r, group), "left").select(
        *[F.col(f"m.{g}").alias(g) for g in group], F.col(count_col), *[F.col(f"r.{name}") for name in ps]
    )


def approx_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    *,
    count_col: str = "n",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: count and values whose rank is within ``n / accuracy`` of ceil(p * n)."""
    rows = rows.where(F.col(value).isNotNull())
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias(count_col),
        F.percentile_approx(value, list(probs.values()), accuracy).alias("__q"),
    )
    return agg.select(*group, count_col, *[F.col("__q")[i].alias(name) for i, name in enumerate(probs)])


def distinct_counts(
    rows: DataFrame, group: Sequence[str], value: str, subsets: Mapping[str, Column | None], *, rsd: float | None = None
) -> DataFrame:
    """Distinct non-NULL ``value`` per group, overall (None) or among rows matching a predicate.

    ``rsd`` switches to HyperLogLog++ sketches with that relative standard
    deviation; sketches merge map-side and keep a fixed size per group.
    """
    aggs = []
    for name, pred in subsets.items():
        v = F.col(value) if pred is None else F.when(pred, F.col(value))
        aggs.append((F.count_distinct(v) if rsd is None else F.approx_count_distinct(v, rsd)).alias(name))
    return rows.groupBy(*group).agg(*aggs)


def bernoulli_sample(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``rows`` come straight from files.  The draw is a hash of the seed and the
    row's file name and place in it, so the same files give the same rows on any
    number of cores.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return rows.where(F.pmod(draw, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000)))
