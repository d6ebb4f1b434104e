"""Predictions on later years, planted patterns, and the ranking of small groups."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from support import data_dir

from cohortlake.operators.effects import fit_additive_model, letter_code, numeric_code
from cohortlake.plans import predictions, shrinkage


def gain(rows: list[tuple[int, int, float]]) -> float:
    """By how much predictions for (rows, outcomes, probability) beat the outcomes' own share, in log loss."""
    n, y = sum(r[0] for r in rows), sum(r[1] for r in rows)
    constant = -y * math.log(y / n) - (n - y) * math.log(1 - y / n)
    return 1 + sum(y * math.log(p) + (n - y) * math.log(1 - p) for n, y, p in rows) / constant


def test_codes(spark):
    rows = spark.createDataFrame([("SP", " 7"), ("sp ", "07"), ("S", "x"), ("ÀB", "123"), (None, None)], "uf string, code string")
    got = [tuple(r) for r in rows.select(letter_code("uf"), numeric_code("code", 2)).collect()]
    assert got == [(484, 8), (484, 8), (0, 0), (0, 0), (0, 0)]


def test_effects_find_planted_odds(spark):
    """Two columns double and triple the odds of an invented outcome; the effects tell them apart."""
    rows = []
    for a, b, n in ((0, 0, 4000), (0, 1, 1000), (1, 0, 1000), (1, 1, 4000)):
        odds = 0.1 * 2**a * 3**b
        rows += [(a, b, i < n * odds / (1 + odds)) for i in range(n)]
    table = spark.createDataFrame(rows, "a int, b int, y boolean")
    model, again = (fit_additive_model(table.repartition(parts), F.col("y"), {"a": 2, "b": 2}, prior=0.01) for parts in (5, 3))
    assert all((model.effects[c] == again.effects[c]).all() for c in "ab")
    odds = {c: math.exp(e[1] - e[0]) for c, e in model.effects.items()}
    assert odds["a"] == pytest.approx(2, rel=0.05) and odds["b"] == pytest.approx(3, rel=0.05)
    assert fit_additive_model(table.where("false"), F.col("y"), {"a": 2}, prior=1).base == 0


def test_retention_beats_the_share_and_ignores_the_future(spark, tmp_path):
    root = data_dir("sf0.01")
    contracts = spark.read.parquet(root + "/contratos.parquet")
    found = predictions.retention_risk(spark, root)
    assert found.columns == ["data_base", "id_vinculo", "prob_desligamento"]
    got = {(r[0], r[1]): r[2] for r in found.collect()}
    assert all(0 < p < 1 for p in got.values())
    ended = {r[0]: r[1] for r in contracts.select("id_vinculo", F.coalesce(F.col("data_desligamento") <= "2024-12-31", F.lit(False))).collect()}
    assert gain([(1, int(ended[i]), p) for (day, i), p in got.items() if day == date(2023, 12, 31)]) > 0.03
    # Ends after 2023 move to other days after 2023; its predictions stay as they are.
    end = F.col("data_desligamento")
    contracts.withColumn("data_desligamento", F.when(end > "2023-12-31", F.date_add("data_desligamento", 400)).otherwise(end)).write.parquet(f"{tmp_path}/contratos.parquet")
    moved = {(r[0], r[1]): r[2] for r in predictions.retention_risk(spark, str(tmp_path)).collect()}
    for (day, i), p in got.items():
        assert day != date(2023, 12, 31) or moved[day, i] == p


def test_inclusion_finds_a_planted_pattern(spark, tmp_path):
    """In the altered links every fifth one of occupation area 5 with education 7 is put into the cohort."""
    links = spark.read.parquet(data_dir("sf0.01") + "/vinculos.parquet")
    planted = F.col("cbo_2002").startswith("5") & (F.col("grau_instrucao_apos_2005") == "7") & (F.pmod(F.xxhash64(*links.columns), F.lit(5)) == 0)
    for name, value in (("tipo_deficiencia", "4"), ("indicador_portador_deficiencia", "1")):
        links = links.withColumn(name, F.when(planted, value).otherwise(F.col(name)))
    links.write.parquet(f"{tmp_path}/vinculos.parquet")
    found = predictions.inclusion_model(spark, str(tmp_path))
    rows = found.collect()
    assert gain([(r["links"], r["cohort_links"], r["prob_inclusao"]) for r in rows]) > 0.02
    inside = [r["prob_inclusao"] for r in rows if r["area"] == 6 and r["instrucao"] == 8]
    outside = [r["prob_inclusao"] for r in rows if r["area"] != 6 and r["instrucao"] != 8]
    assert sum(inside) / len(inside) > 3 * sum(outside) / len(outside)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows))


def test_weight_is_the_likeliest(spark):
    """Invented pairs whose shares differ more than chance allows."""
    counts = Counter({(0, 5): 40, (1, 10): 20, (9, 10): 6, (30, 100): 5, (80, 100): 4, (0, 50): 3})
    share = sum(k * w for (k, _), w in counts.items()) / sum(n * w for (_, n), w in counts.items())

    def likelihood(m: float) -> float:
        g, a, b = math.lgamma, m * share, m * (1 - share)
        return sum(w * (g(k + a) - g(a) + g(n - k + b) - g(b) - g(n + m) + g(m)) for (k, n), w in counts.items())

    table = spark.createDataFrame([(k, n, w) for (k, n), w in counts.items()], "k long, n long, groups long")
    found = shrinkage.fitted_weight(table, share)
    best = max((1 + i / 1000 for i in range(20_000)), key=likelihood)
    assert found == pytest.approx(best, abs=0.002)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_small_groups_are_drawn_in(spark, folder):
    rows = shrinkage.share_ranking_shrunk(spark, data_dir(folder)).collect()
    share = sum(r["cohort_links"] for r in rows) / sum(r["all_links"] for r in rows)
    shrunk = [r["share_shrunk"] for r in rows]
    assert shrunk == sorted(shrunk, reverse=True)
    assert all(min(r["share"], share) - 1e-12 <= r["share_shrunk"] <= max(r["share"], share) + 1e-12 for r in rows)
