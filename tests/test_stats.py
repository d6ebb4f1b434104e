"""Order statistics, distinct counts and sampling against brute force on rows built here."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import stats
from cohortlake.plans import statistics
from support import data_dir


def _rows(seed: int = 7, n: int = 4000):
    rnd = random.Random(seed)
    groups = ["hot"] * 6 + ["a", "b", None]  # one group holds two thirds of the rows
    out = []
    for _ in range(n):
        g = rnd.choice(groups)
        v = None if rnd.random() < 0.05 else Decimal(rnd.choice([rnd.randint(0, 50), rnd.randint(0, 10**6)])) / 100
        out.append((g, v))
    out += [("single", Decimal("3.50")), ("ties", Decimal("1")), ("ties", Decimal("1")), ("ties", Decimal("2"))]
    return out


def _brute(rows, probs):
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(v)
    res = {}
    for g, vs in by.items():
        vs.sort()
        n = len(vs)
        res[g] = (n, *[vs[math.ceil(p * n) - 1] for p in probs.values()])
    return res


@pytest.mark.parametrize("accuracy,margin", [(100_000, 10), (20, 1), (1, 0)])
def test_exact_quantiles_match_brute_force(spark, accuracy, margin):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    probs = {"p10": Fraction(1, 10), "med": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    got = stats.exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy, margin=margin).collect()
    assert {r.g: (r.n, r.p10, r.med, r.p90, r.top) for r in got} == _brute(rows, probs)


def test_exact_quantiles_of_parsed_pay(spark):
    df = statistics.exact_pay_quantiles(spark, data_dir("sf0.001"))
    assert df.columns == ["sigla_uf", "n", "mediana", "p90"]
    assert dict(df.dtypes)["mediana"] == "decimal(24,7)"


def test_approx_quantiles_within_rank_tolerance(spark):
    rows = _rows(11, 6000)
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    got = stats.approx_quantiles(df, ["g"], "v", {"med": 0.5, "p90": 0.9}).collect()
    values = {}
    for g, v in rows:
        if v is not None:
            values.setdefault(g, []).append(v)
    for r in got:
        vs = sorted(values[r.g])
        n = len(vs)
        for p, x in ((0.5, r.med), (0.9, r.p90)):
            target = math.ceil(p * n)
            lo = sum(1 for y in vs if y < x) + 1
            hi = sum(1 for y in vs if y <= x)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_counts(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), str(rnd.randint(0, 3000)) if rnd.random() > 0.02 else None,
             rnd.random() < 0.1) for _ in range(20000)]
    df = spark.createDataFrame(rows, "g string, c string, f boolean")
    subsets = {"all": None, "flagged": F.col("f")}
    exact = {r.g: (r.all, r.flagged) for r in stats.distinct_counts(df, ["g"], "c", subsets).collect()}
    approx = {r.g: (r.all, r.flagged) for r in stats.distinct_counts(df, ["g"], "c", subsets, rsd=0.01).collect()}
    for g, vals in exact.items():
        brute_all = len({c for gg, c, f in rows if gg == g and c is not None})
        brute_flag = len({c for gg, c, f in rows if gg == g and c is not None and f})
        assert vals == (brute_all, brute_flag)
        for e, a in zip(vals, approx[g]):
            assert abs(a - e) <= 0.05 * e


def test_sample_is_reproducible_subset(spark):
    root = data_dir("sf0.001")
    a = statistics.sample_links_by_state(spark, root)
    b = statistics.sample_links_by_state(spark, root)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    links = spark.read.parquet(f"{root}/vinculos.parquet")
    assert a.exceptAll(links).count() == 0
    n = links.count()
    assert abs(len(ra) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
