"""The parts of the pay gap against a dense least-squares fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import data_dir

from cohortlake.operators.decomposition import explained_difference
from cohortlake.plans import employment, pay_gap, published


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parts_equal_a_dense_fit(spark, folder):
    root = data_dir(folder)
    found = {r["fator"]: r["diferenca"] for r in pay_gap.adjusted_pay_gap(spark, root).collect()}
    assert list(found) == [*pay_gap.FACTORS, "nao_explicada", "total"]
    links = published.parse_amounts(spark, root).where("ano = '2024' AND salario_medio_bruto > 0")
    rows = links.select(F.col("salario_medio_bruto").cast("double"), employment.in_cohort("tipo_deficiencia"), *pay_gap.FACTORS).collect()
    y, member = np.log([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert found["total"] == pytest.approx(y[member].mean() - y[~member].mean(), abs=1e-9)
    assert sum(v for k, v in found.items() if k != "total") == pytest.approx(found["total"], abs=1e-9)
    columns = [member.astype(float)]
    for i in range(len(pay_gap.FACTORS)):
        values = [r[2 + i] for r in rows]
        columns += [np.array([v == text for v in values], float) for text in set(values)]
    table = np.stack(columns, axis=1)
    fit = np.linalg.lstsq(table.T @ table, table.T @ y, rcond=1e-11)[0]
    # Members' effect is determined if leaving its column out lowers the rank.
    if np.linalg.matrix_rank(table[:, 1:]) < np.linalg.matrix_rank(table):
        assert found["nao_explicada"] == pytest.approx(fit[0], abs=1e-7)


def test_planted_gap(spark):
    """Invented rows: members earn 20 % less in like jobs and hold worse jobs more often."""
    rows = [(job, m, math.log((3000 if job else 1500) * (0.8 if m else 1))) for job, m, n in (("x=1", False, 30), (None, False, 10), ("x=1", True, 4), (None, True, 12)) for _ in range(n)]
    table = spark.createDataFrame(rows, "job string, m boolean, v double")
    parts = explained_difference(table, F.col("v"), F.col("m"), ["job"])
    assert parts["member"] == pytest.approx(math.log(0.8)) and parts["job"] == pytest.approx(math.log(2) * (4 / 16 - 30 / 40))
    assert explained_difference(table.where("m"), F.col("v"), F.col("m"), ["job"]) == {"job": None, "member": None, "total": None}
    assert set(explained_difference(table.where("false"), F.col("v"), F.col("m"), ["job"]).values()) == {None}
