"""No withheld pay can be worked out from what is shown, and nothing is withheld needlessly."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from support import data_dir

from cohortlake.plans import disclosure, variants

NEEDED = 3


def breaks_a_rule(cells: dict, hidden_cells: set, hidden_states: set, country_hidden: bool) -> bool:
    """``cells`` maps (state, cell) to the people behind its pay; those without any have no pay."""
    total = defaultdict(int)
    withheld = defaultdict(int)
    for key, people in cells.items():
        total[key[0]] += people
        withheld[key[0]] += people if key in hidden_cells else 0
    paid = {state for state, people in total.items() if people}
    few = lambda people: 0 < people < NEEDED
    return (
        any(few(people) for key, people in cells.items() if key not in hidden_cells)
        or any(few(total[s]) or few(withheld[s]) for s in paid - hidden_states)
        or not country_hidden and (few(sum(total.values())) or few(sum(withheld[s] for s in hidden_states)))
    )


@pytest.mark.parametrize("seed", range(4))
def test_rules_hold_and_nothing_more_can_be_shown(spark, seed):
    draw = random.Random(seed)
    # Many small invented countries, each solved by itself.
    for _ in range(12):
        states = [None, "A", "B", "C"][: draw.randint(1, 4)]
        cells = {(s, str(c)): draw.choice([0, 1, 1, 2, 3, 5] if draw.random() < 0.7 else [0, 0, 1]) for s in states for c in range(draw.randint(1, 4))}
        table = spark.createDataFrame([(s, c, "x", n) for (s, c), n in cells.items()], "sigla_uf string, cbo_2002 string, grau_instrucao_apos_2005 string, pessoas long")
        rows = disclosure.withhold(table).collect()
        hidden = {(r["sigla_uf"], r["cbo_2002"]) for r in rows if r["oculto"]}
        hidden_states = {r["sigla_uf"] for r in rows if r["uf_oculta"]}
        country = rows[0]["pais_oculto"]
        assert len(rows) == len(cells) and not any(cells[c] == 0 for c in hidden)
        assert not breaks_a_rule(cells, hidden, hidden_states, country), cells
        for c in hidden:
            assert breaks_a_rule(cells, hidden - {c}, hidden_states, country), (cells, c)
        for s in hidden_states:
            assert breaks_a_rule(cells, hidden, hidden_states - {s}, country), (cells, s)
        assert not country or breaks_a_rule(cells, hidden, hidden_states, False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_figures_are_those_of_the_plain_cells(spark, folder):
    root = data_dir(folder)
    result = disclosure.safe_kpi_cells(spark, root)
    assert [t for _, t in result.dtypes] == ["string"] * 4 + ["bigint"] * 2 + ["double", "decimal(28,11)", "boolean"]
    rows = result.collect()
    plain = {tuple(r)[:3]: tuple(r)[3:] for r in variants.cohort_kpis_by_code(spark, root).collect()}
    cells = {tuple(r)[1:4]: r for r in rows if r["nivel"] == "celula"}
    assert cells.keys() == plain.keys()
    for key, r in cells.items():
        assert (r["cohort_links"], r["all_links"], r["share"]) == plain[key][:3]
        assert r["mean_pay"] == (None if r["oculto"] else plain[key][3])
        assert not r["oculto"] or plain[key][3] is not None
    states = {r["sigla_uf"]: tuple(r)[4:8] for r in rows if r["nivel"] == "uf" and not r["oculto"]}
    full = {r["sigla_uf"]: r for r in variants.pay_gap_by_state(spark, root).collect()}
    assert states and states.keys() <= full.keys()
    assert [r["cohort_links"] for r in rows if r["nivel"] == "pais"] == [sum(r["cohort_links"] for r in cells.values())]


def test_no_links_give_no_rows(spark, tmp_path):
    spark.read.parquet(data_dir("sf0.001") + "/vinculos.parquet").where("false").write.parquet(f"{tmp_path}/vinculos.parquet")
    assert disclosure.safe_kpi_cells(spark, str(tmp_path)).count() == 0
