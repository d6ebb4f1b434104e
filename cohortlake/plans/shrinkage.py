"""Ranking small groups fairly: shares drawn towards the national one as far as chance would explain them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.plans import employment as emp
from cohortlake.session import shared_folder
from cohortlake.sources.files import read_table

#: Limits of the weight that the national share gets, in links.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1e6


def _log_gamma(x: Column) -> Column:
    """The logarithm of the gamma function, by Stirling's series from eight steps higher."""
    z = x + 8
    below = x
    for i in range(1, 8):
        below = below * (x + i)
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series - F.log(below)


def _digamma(x: Column) -> Column:
    """The derivative of :func:`_log_gamma`."""
    z = x + 8
    total = F.log(z) - 1 / (2 * z) - 1 / (12 * z * z) + 1 / (120 * z * z * z * z) - 1 / (252 * z * z * z * z * z * z)
    for i in range(8):
        total = total - 1 / (x + i)
    return total


def fitted_weight(counts: DataFrame, share: float) -> float:
    """The weight m under which the counts ``k`` of ``n`` are likeliest, with ``groups`` pairs of each.

    Each pair's true share is taken to follow a beta distribution with parameters ``m * share`` and
    ``m * (1 - share)``.  A first grid finds the best range, and finer ones find where the likelihood
    stops rising in it.  Sums are exact decimals, so the result doesn't depend on the order of rows.
    """

    def summed(weights: list[float], slope: bool) -> list[float]:
        k, n, m = F.col("k"), F.col("n"), F.col("m")
        f = _digamma if slope else _log_gamma
        parts = [(m * share, k, share), (m * (1 - share), n - k, 1 - share), (m, n, -1.0)]
        total = sum(((f(a + more) - f(a)) * (factor if slope else math.copysign(1, factor)) for a, more, factor in parts), F.lit(0.0))
        rows = counts.select("k", "n", "groups", F.posexplode(F.array(*map(F.lit, weights))).alias("at", "m"))
        sums = rows.groupBy("at").agg(F.sum((F.col("groups") * total).cast("decimal(38,14)")).alias("total")).collect()
        return [float(total) for _, total in sorted(map(tuple, sums))]

    steps = 60
    ratio = MOST_WEIGHT / LEAST_WEIGHT
    grid = [LEAST_WEIGHT * ratio ** (i / steps) for i in range(steps + 1)]
    likelihoods = summed(grid, slope=False)
    best = likelihoods.index(max(likelihoods))
    low, high = grid[max(0, best - 1)], grid[min(steps, best + 1)]
    while high > low * (1 + 1e-12):
        grid = [low + (high - low) * i / steps for i in range(steps)] + [high]
        rising = [s > 0 for s in summed(grid, slope=True)]
        last = max((i for i, up in enumerate(rising) if up), default=-1)
        before = low, high
        low, high = grid[max(0, last)], grid[min(steps, last + 1)]
        if before == (low, high):
            break
    return low


def share_ranking_shrunk(spark: SparkSession, root: str) -> DataFrame:
    """State and occupation pairs by their 2024 cohort share, small ones drawn towards the national share.

    Links delivered more than once count once.  ``share_shrunk`` adds as many links with the national
    share to each pair as fits the spread of all pairs best.
    """
    shared_folder(spark)
    links = read_table(spark, root, emp.LINKS).where(F.col("ano") == F.lit(emp.PERIOD)).select(*emp.LINK_COLUMNS).distinct()
    pairs = links.groupBy("sigla_uf", "cbo_2002").agg(
        F.count_if(emp.in_cohort("tipo_deficiencia")).alias("cohort_links"), F.count("*").alias("all_links")
    ).checkpoint()
    total = pairs.agg(F.sum("cohort_links").alias("k"), F.sum("all_links").alias("n")).first()
    share = total["k"] / total["n"] if total["n"] else 0.0
    if 0 < share < 1:
        weight = fitted_weight(pairs.groupBy(F.col("cohort_links").alias("k"), F.col("all_links").alias("n")).agg(F.count("*").alias("groups")), share)
        shrunk = (F.col("cohort_links") + weight * share) / (F.col("all_links") + weight)
    else:
        shrunk = F.lit(share)
    ranked = pairs.withColumns({"share": F.col("cohort_links") / F.col("all_links"), "share_shrunk": shrunk})
    return ranked.orderBy(F.desc("share_shrunk"), F.asc_nulls_last("sigla_uf"), F.asc_nulls_last("cbo_2002"))
