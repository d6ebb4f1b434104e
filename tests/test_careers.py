"""Spells of employment and job changes, against SQL and on contracts worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest
from support import assert_same_rows, data_dir

from cohortlake.plans import careers

JOBS = [
    (careers.employment_spells, careers.EMPLOYMENT_SPELLS_SQL),
    (careers.occupation_transitions, careers.OCCUPATION_TRANSITIONS_SQL),
]
SCHEMA = "id_vinculo long, id_trabalhador long, cbo_2002 string, tipo_deficiencia string, indicador_portador_deficiencia string, data_admissao date, data_desligamento date"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_same_as_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.fixture
def made_up(spark, tmp_path):
    """Invented contracts: overlapping, adjoining and nested ones, an open one, and unusable ones."""
    rows = [
        (1, 1, "10101", "4", "1", date(2023, 1, 1), date(2023, 3, 31)),
        (2, 1, "222222", "1", "1", date(2023, 1, 10), date(2023, 1, 20)),  # inside the first
        (3, 1, "333333", "4", "1", date(2023, 4, 1), date(2023, 4, 30)),  # the day after it
        (4, 1, None, "4", "1", date(2023, 5, 2), date(2023, 5, 2)),  # one free day later
        (5, 1, "222222", "0", "0", date(2024, 12, 1), None),
        (6, 1, "222222", "0", "0", date(2024, 12, 1), date(2024, 12, 5)),
        (7, 2, "333333", "4", "1", date(2024, 1, 1), date(2025, 1, 31)),  # ends after the register's last day
        (8, 3, "333333", "4", "1", date(2025, 1, 1), None),
        (9, None, "333333", "4", "1", date(2023, 1, 1), None),
        (10, 1, "333333", "4", "1", date(2023, 1, 1), date(2022, 1, 1)),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/contratos.parquet")
    return str(tmp_path)


def test_spells_by_hand(spark, made_up):
    assert sorted(map(tuple, careers.employment_spells(spark, made_up).collect())) == [
        (1, date(2023, 1, 1), date(2023, 4, 30), 3, True, 120, 1),
        (1, date(2023, 5, 2), date(2023, 5, 2), 1, True, 1, 578),
        (1, date(2024, 12, 1), None, 2, False, 31, None),
        (2, date(2024, 1, 1), date(2025, 1, 31), 1, True, 397, None),
    ]


def test_transitions_by_hand(spark, made_up):
    assert {tuple(r) for r in careers.occupation_transitions(spark, made_up).collect()} == {
        ("010101", True, "333333", 1, 1.0, 1.0),
        ("333333", True, None, 1, 1.0, 2.0),
        (None, True, "222222", 1, 1.0, 579.0),
    }
