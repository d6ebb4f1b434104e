"""Turnover and label history against SQL, and turnover on rows worked out by hand."""

from __future__ import annotations

import pytest
from support import assert_same_rows, data_dir

from cohortlake.plans import employment as emp
from cohortlake.plans import turnover


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_as_sql(spark, folder):
    assert_same_rows(turnover.turnover_metrics(spark, data_dir(folder)), data_dir(folder), turnover.TURNOVER_SQL)
    assert_same_rows(turnover.autism_proxy_check(spark, data_dir(folder)), data_dir(folder), turnover.AUTISM_PROXY_SQL)
    assert_same_rows(turnover.occupation_label_history(spark, data_dir(folder)), data_dir(folder), turnover.OCCUPATION_LABEL_HISTORY_SQL)


def test_turnover_by_hand(spark, tmp_path):
    # Made-up links: two ended, one active, one unknown, and one outside the cohort.
    row = {c: "1" for c in emp.LINK_COLUMNS} | {"ano": "2024", "sigla_uf": "SP", "cbo_2002": "0", "tipo_deficiencia": "4"}
    rows = [row | {"vinculo_ativo_3112": x} for x in ("0", "0", "1", None)] + [row | {"tipo_deficiencia": "1"}]
    spark.createDataFrame([tuple(r[c] for c in emp.LINK_COLUMNS) for r in rows], emp.LINK_COLUMNS).write.parquet(f"{tmp_path}/vinculos.parquet")
    for name in ("ocupacoes", "dicionario"):
        spark.range(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in turnover.turnover_metrics(spark, str(tmp_path)).collect()] == [("2024", "SP", "0", 4, 2, 1, 2 / 3)]


def test_names_of_autism_by_hand(spark, tmp_path):
    # Made-up spellings: five name autism, two name something else, one has no letter.
    names = ["TEA/leve", "AUTISMO", "aut\u00edstico", "Auti\u0301stico", "tipo TE\u0301A", "teatro", "pautista", "12", None]
    rows = [tuple({c: "1" for c in emp.LINK_COLUMNS}.values()) + (n,) for n in names]
    links = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*emp.LINK_COLUMNS, "typed"]))
    links.withColumn("nome_deficiencia", links["typed"]).drop("typed").write.parquet(f"{tmp_path}/vinculos.parquet")
    for name in ("ocupacoes", "dicionario"):
        spark.range(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in turnover.autism_proxy_check(spark, str(tmp_path)).collect()] == [("1", "1", "1", 9, 7, 5)]
