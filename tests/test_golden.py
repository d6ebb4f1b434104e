"""A hand-worked fixture: 11 links, 4 occupation entries, 7 codebook entries.

Every expected value below was worked out by hand from the layer rules; each
link exercises one rule (noted beside it).  All rows are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import reports
from cohortlake.plans import employment as emp

OCCUPATIONS = [
    ("1", "411005", "File documents", "Office", "A"),
    ("2", "411005", "Serve customers", "Office", "A"),
    ("1", "521110", "Serve customers", "Sales", "B"),
    ("1", "010105", "Plan operations", "Command", "C"),
]
CODEBOOK = [
    ("0", "all", "links", "tipo_deficiencia", "No disability"),
    ("4", "all", "links", "tipo_deficiencia", "Intellectual"),
    ("1", "all", "links", "tipo_deficiencia", "Physical"),
    ("1", "old", "other", "tipo_deficiencia", "Physical (old)"),
    ("4", "all", "links", "grau_instrucao_apos_2005", "Primary"),
    ("7", "all", "links", "grau_instrucao_apos_2005", "Secondary"),
    ("4", "all", "links", "faixa_etaria", "25-29"),
]
# (ano, uf, cbo, education, disability code, flag, pay, active)
LINKS = [
    ("2024", "SP", "411005", "7", "4", "1", "1641.94", "1"),  # occupation fan-out
    ("2024", "SP", "521110", "7", "4", "1", "200000", "0"),  # inactive still counts; shared label merges
    ("2024", "SP", "521110", "7", "1", "1", "3000.00", "1"),  # codebook fan-out
    ("2024", "SP", "010105", "4", "0", "0", "5000.00", "1"),  # cell without cohort is dropped
    ("2024", "RJ", "521110", "4", "4", "1", "1.641,94", "1"),  # comma amount shrinks 100 times
    ("2024", "RJ", "521110", "4", "4", "0", "1500", "1"),  # code matches, flag does not
    ("2024", "RJ", "10105", "99", "4", "1", "1500.5", "1"),  # lost leading zero: NULL labels
    ("2024", "BA", "010105", "7", "4", "1", None, "1"),  # counted, but no pay
    ("2024", "BA", "010105", "7", None, "1", "900.00", "1"),  # NULL code: denominator only
    ("2023", "SP", "521110", "7", "4", "1", "9999.99", "1"),  # other year
    ("2024", "AM", "521110", "7", "0", "0", "1200.00", "1"),  # whole state disappears
]


@pytest.fixture(scope="module")
def inputs(spark):
    schema = ", ".join(f"{c} string" for c in emp.LINK_COLUMNS)
    rows = []
    for ano, uf, cbo, edu, code, flag, pay, active in LINKS:
        values = {c: None for c in emp.LINK_COLUMNS}
        values.update(
            ano=ano, sigla_uf=uf, cbo_2002=cbo, grau_instrucao_apos_2005=edu, tipo_deficiencia=code,
            indicador_portador_deficiencia=flag, valor_remuneracao_media=pay, vinculo_ativo_3112=active,
            tipo_vinculo="CLT", valor_remuneracao_media_sm="1.16",
        )
        rows.append(tuple(values[c] for c in emp.LINK_COLUMNS))
    links = spark.createDataFrame(rows, schema)
    occ = spark.createDataFrame(OCCUPATIONS, ", ".join(f"{c} string" for c in emp.OCCUPATION_COLUMNS))
    cb = spark.createDataFrame(CODEBOOK, ", ".join(f"{c} string" for c in emp.CODEBOOK_COLUMNS))
    return links, occ, cb


@pytest.fixture(scope="module")
def cells(inputs):
    return emp.kpi_cells(emp.enrich_links(*inputs))


def test_enriched_rows_and_types(inputs):
    enriched = emp.enrich_links(*inputs)
    assert enriched.columns == emp.ENRICHED_COLUMNS
    assert enriched.count() == 13
    assert enriched.where(F.col("ano") == "2024").count() == 12
    types = dict(enriched.dtypes)
    assert types["salario_medio_bruto"] == "decimal(24,7)"
    assert {r.tipo_vinculo for r in enriched.collect()} == {"clt"}
    assert {r.salario_medio_sm for r in enriched.collect()} == {Decimal("1.16")}


def test_kpi_cells(cells):
    assert dict(cells.dtypes) == {
        "ano": "string", "sigla_uf": "string", "ocupacao_descricao": "string", "instrucao_descricao": "string",
        "total_vinculos_pcd_tea": "bigint", "total_vinculos_geral": "bigint",
        "proporcao_pcd_tea_no_total": "double", "media_salarial_pcd_tea": "decimal(28,11)",
    }
    got = {(r.sigla_uf, r.ocupacao_descricao, r.instrucao_descricao): tuple(r)[4:] for r in cells.collect()}
    assert got == {
        ("RJ", None, None): (1, 1, 1.0, Decimal("150.05")),
        ("SP", "File documents", "Secondary"): (1, 1, 1.0, Decimal("1641.94")),
        ("BA", "Plan operations", "Secondary"): (1, 2, 0.5, None),
        ("RJ", "Serve customers", "Primary"): (1, 2, 0.5, Decimal("16.4194")),
        ("SP", "Serve customers", "Secondary"): (2, 4, 0.5, Decimal("1820.97")),
    }


def test_cell_order(cells):
    ordered = [r.proporcao_pcd_tea_no_total for r in emp.order_cells(cells).collect()]
    assert ordered == sorted(ordered, reverse=True)


def _summary(cells):
    n = emp.CELL_NAMES
    return reports.summarize(cells, ["sigla_uf"], cohort=n.cohort, total=n.total, mean=n.mean)


def test_state_summary_and_ranking(cells):
    ranking = reports.rank_by_share(_summary(cells)).collect()
    assert [r.sigla_uf for r in ranking] == ["RJ", "SP", "BA"]
    assert [r.total_tea for r in ranking] == [2, 3, 1]
    assert [round(r.proporcao, 2) for r in ranking] == [66.67, 60.0, 50.0]
    summary = {r.sigla_uf: r for r in _summary(cells).collect()}
    assert summary["RJ"].media_salarial_tea == Decimal("83.2347")
    assert summary["SP"].media_salarial_tea == Decimal("1731.455")
    assert summary["BA"].media_salarial_tea is None
    assert "AM" not in summary


def test_headline(cells):
    row = reports.headline_text(reports.headline(_summary(cells))).collect()
    assert len(row) == 1
    h = row[0]
    assert (h.total_tea, h.total_geral, h.proporcao_geral) == (6, 10, 0.6)
    assert h.media_salarial_tea == Decimal("907.34485")
    assert (h.proporcao_texto, h.total_tea_texto, h.media_salarial_texto) == ("60.00%", "6", "907.34")


def test_headline_of_nothing(spark, cells):
    empty = _summary(cells.limit(0))
    rows = reports.headline(empty).collect()
    assert len(rows) == 1
    assert (rows[0].total_tea, rows[0].total_geral, rows[0].proporcao_geral, rows[0].media_salarial_tea) == (
        0, 0, 0.0, None)


def test_top_cells_and_chart(cells):
    labels = ["ocupacao_descricao", "instrucao_descricao"]
    top = reports.top_cells(cells, count="total_vinculos_pcd_tea", labels=labels, k=2)
    assert [tuple(r) for r in top.collect()] == [("Serve customers", "Secondary", 2), ("File documents", "Secondary", 1)]
    chart = reports.chart_order(top, count="total_vinculos_pcd_tea", labels=labels).collect()
    assert [(r.posicao, r.ocupacao_descricao) for r in chart] == [(1, "File documents"), (2, "Serve customers")]


def test_keep_empty_law(inputs, cells):
    full = emp.kpi_cells(emp.enrich_links(*inputs), keep_empty=True)
    kept = full.where(F.col("total_vinculos_pcd_tea") > 0)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, cells.collect()), key=str)
    sp_empty = full.where((F.col("sigla_uf") == "SP") & (F.col("total_vinculos_pcd_tea") == 0)).collect()
    assert [(r.proporcao_pcd_tea_no_total, r.media_salarial_pcd_tea) for r in sp_empty] == [(0.0, None)]


def test_other_code_law(inputs, cells):
    enriched = emp.enrich_links(*inputs)
    same = emp.kpi_cells(enriched, cohort=emp.in_cohort(code_value="4"))
    assert sorted(map(tuple, same.collect()), key=str) == sorted(map(tuple, cells.collect()), key=str)
    physical = emp.kpi_cells(enriched, cohort=emp.in_cohort(code_value="1")).collect()
    assert [(r.sigla_uf, r.total_vinculos_pcd_tea, r.total_vinculos_geral) for r in physical] == [("SP", 2, 4)]
