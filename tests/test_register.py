"""Jobs on the contract register, against SQL and on rows worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest
from support import assert_same_rows, data_dir

from cohortlake.plans import register

JOBS = [
    (register.workforce_by_month, register.WORKFORCE_BY_MONTH_SQL),
    (register.retention_curve, register.RETENTION_CURVE_SQL),
    (register.reemployment_after_exit, register.REEMPLOYMENT_AFTER_EXIT_SQL),
    (register.tenure_metrics, register.TENURE_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_same_as_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.fixture
def made_up(spark, tmp_path):
    """Four invented contracts of one worker, one of another, and two with unusable dates."""
    schema = "id_vinculo long, id_trabalhador long, sigla_uf string, cbo_2002 string, tipo_deficiencia string, indicador_portador_deficiencia string, data_admissao date, data_desligamento date"
    rows = [
        (1, 1, "SP", "0", "4", "1", date(2023, 1, 10), date(2023, 1, 20)),
        (2, 1, "SP", "0", "4", "1", date(2023, 1, 25), date(2023, 3, 31)),
        (3, 1, "SP", "0", "1", "1", date(2023, 3, 31), date(2023, 4, 10)),
        (4, 1, "SP", "0", "4", "1", date(2024, 12, 1), None),
        (5, 2, "SP", "0", "4", "1", date(2023, 1, 1), date(2023, 1, 11)),
        (6, 2, "SP", "0", "4", "1", date(2023, 5, 1), date(2023, 1, 1)),
        (7, 2, "SP", "0", "4", "1", None, date(2023, 1, 1)),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/contratos.parquet")
    return str(tmp_path)


def test_months_by_hand(spark, made_up):
    got = {r["mes"]: tuple(r)[2:] for r in register.workforce_by_month(spark, made_up).collect()}
    assert len(got) == 24
    assert got[date(2023, 1, 1)] == (3, 2, 1) and got[date(2023, 2, 1)] == (0, 0, 1)
    assert got[date(2023, 3, 1)] == (0, 1, 0) and got[date(2024, 12, 1)] == (1, 0, 1)


def test_retention_by_hand(spark, made_up):
    got = {tuple(r)[:4]: r["retencao"] for r in register.retention_curve(spark, made_up).collect()}
    assert got == {("tea", 10, 4, 2): 0.5, ("tea", 65, 1, 1): 0.0, ("outros", 10, 1, 1): 0.0}


def test_returns_by_hand(spark, made_up):
    # Contract 1 is followed after 5 days; at the end of 2 the worker holds 3; worker 2 doesn't return.
    assert [tuple(r) for r in register.reemployment_after_exit(spark, made_up).collect()] == [(2023, "SP", 3, 1, 1, 1, 5.0)]


def test_tenure_by_hand(spark, made_up):
    assert [tuple(r) for r in register.tenure_metrics(spark, made_up).collect()] == [("SP", "0", 4, 3, 85 / 3, 30.0)]
