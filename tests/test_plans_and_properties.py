"""Physical plans of the main jobs, and properties of the operators on rows built here."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlake.functions.cohort import exact_mean
from cohortlake.operators import quality as q
from cohortlake.operators.kpis import cohort_kpis_at_levels
from cohortlake.plans import employment as emp
from cohortlake.plans import published, variants
from cohortlake.sources.tables import Lake
from support import data_dir, plan_text


def test_kpi_plan_pushes_year_filter_and_prunes_columns(spark):
    cells = published.cells_2024(spark, data_dir("sf0.001"))
    plan = plan_text(cells)
    scan = next(block for block in plan.split("\n\n") if "vinculos.parquet" in block and "Scan parquet" in block)
    assert "EqualTo(ano,2024)" in scan
    assert "nome_deficiencia" not in scan and "subsetor_ibge" not in scan
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 3
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_kpi_plan_over_stored_layer_prunes_year_partitions(spark):
    lake = Lake.fresh(spark, "plan")
    enriched = emp.enrich_links(*emp.read_inputs(spark, data_dir("sf0.001")))
    enriched = enriched.withColumn(emp.YEAR_PARTITION, emp.year_partition())
    lake.publish(enriched, "silver", "enriched_links", comment="c", partition_by=[emp.YEAR_PARTITION])
    plan = plan_text(emp.kpi_cells(lake.read("silver", "enriched_links")))
    assert re.search(r"PartitionFilters: \[isnotnull\(particao_ano#\d+\), \(particao_ano#\d+ = 2024\)", plan)


def test_lookups_never_lose_a_link(spark):
    links, occupations, codebook = emp.read_inputs(spark, data_dir("odd"))
    n = links.count()
    assert emp.lookup_occupation(links, occupations).count() >= n
    unique_occ = occupations.dropDuplicates(["cbo_2002"])
    assert emp.lookup_occupation(links, unique_occ).count() == n
    unique_cb = codebook.dropDuplicates(["nome_coluna", "chave"])
    assert emp.decode_disability(links, unique_cb).count() == n
    assert emp.decode_education(links, unique_cb).count() == n


def test_cells_do_not_depend_on_partitioning(spark):
    links, occupations, codebook = emp.read_inputs(spark, data_dir("sf0.001"))
    a = emp.kpi_cells(emp.enrich_links(links, occupations, codebook))
    b = emp.kpi_cells(emp.enrich_links(links.repartition(13), occupations.repartition(3), codebook))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.where((F.col("total_vinculos_pcd_tea") <= 0)
                   | (F.col("total_vinculos_pcd_tea") > F.col("total_vinculos_geral"))).count() == 0


def test_count_earlier_matches_brute_force(spark):
    rnd = random.Random(5)
    t0 = datetime(2025, 1, 1)
    usage = [("c", rnd.choice(["k1", "k2", "k3"]), t0 + timedelta(days=rnd.randint(0, 9)), rnd.randint(1, 5))
             for _ in range(60)]
    entries = [("c", rnd.choice(["k1", "k2", "k4"]), t0 + timedelta(days=rnd.randint(0, 10)), f"v{i}")
               for i in range(30)]
    entries += entries[:3]  # repeated entry rows stay repeated
    u = spark.createDataFrame(usage, "coluna string, chave string, recebido_em timestamp, linhas long")
    e = spark.createDataFrame(entries, "coluna string, chave string, recebido_em timestamp, valor string")
    got = sorted(tuple(r) for r in q.count_earlier(e, u, keys=["coluna", "chave"], time_col="recebido_em",
                                                   out="n").collect())
    want = sorted((c, k, t, v, sum(n for cc, kk, tt, n in usage if (cc, kk) == (c, k) and tt < t))
                  for c, k, t, v in entries)
    assert got == want


def test_latest_per_key_prefers_latest_then_greatest_non_null(spark):
    t1, t2 = datetime(2025, 1, 1), datetime(2025, 2, 1)
    rows = [("k", t1, "z"), ("k", t2, None), ("k", t2, "a"), ("j", t1, None), (None, t1, "n")]
    df = spark.createDataFrame(rows, "key string, at timestamp, label string")
    got = {r.key: (r.at, r.label) for r in q.latest_per_key(df, ["key"], ["at", "label"]).collect()}
    assert got == {"k": (t2, "a"), "j": (t1, None), None: (t1, "n")}


def test_label_variants_group_by_normal_form(spark):
    # Made-up labels: composed and decomposed accents, case and surrounding blanks.
    composed, decomposed = "Estatut\u00e1rio", "Estatuta\u0301rio"
    df = spark.createDataFrame([(composed,), (composed,), (decomposed,), (" ESTATUT\u00c1RIO ",), ("Other",), (None,)],
                               "t string")
    got = {(r.forma_normal, r.variante): r.linhas for r in q.label_variants([("s.t", df, "t")]).collect()}
    assert got == {("estatut\u00e1rio", composed): 2, ("estatut\u00e1rio", decomposed): 1,
                   ("estatut\u00e1rio", " ESTATUT\u00c1RIO "): 1}


def test_exact_mean_equals_avg_including_ties(spark):
    rnd = random.Random(9)
    rows = []
    for g in range(400):
        size = rnd.choice([1, 2, 32, 64, 5])  # 32 and 64 rows put many means exactly half-way at the 12th place
        scale = rnd.choice([10**3, 10**9, 10**15])
        rows += [(g, Decimal(rnd.randint(-scale, scale)).scaleb(-7)) for _ in range(size)]
    rows += [(1000, None), (1001, Decimal("0.0000001")), (1001, None)]
    df = spark.createDataFrame(rows, "g int, v decimal(24,7)")
    agg = df.groupBy("g").agg(F.avg("v").alias("a"), F.sum("v").alias("s"), F.count("v").alias("c"))
    out = agg.select("a", exact_mean("s", "c", scale_in=7, precision_out=28, scale_out=11).alias("m"))
    assert dict(out.dtypes)["m"] == "decimal(28,11)"
    assert out.where(~F.col("a").eqNullSafe(F.col("m"))).count() == 0


def test_pre_aggregated_cells_equal_cells_of_enriched_rows(spark):
    inputs = emp.read_inputs(spark, data_dir("odd"))
    for kwargs in ({}, {"keep_empty": True}, {"period": None}):
        direct = emp.kpi_cells(emp.enrich_links(*inputs), **kwargs)
        pre = emp.kpi_cells_from_links(*inputs, **kwargs)
        assert direct.dtypes == pre.dtypes
        assert direct.exceptAll(pre).count() == 0 and pre.exceptAll(direct).count() == 0


def test_levels_operator_matches_code_level_grouping_sets(spark):
    root = data_dir("sf0.001")
    enriched = emp.enrich_links(*emp.read_inputs(spark, root)).where(F.col("ano") == "2024")
    dims = ["sigla_uf", "ocupacao_descricao", "instrucao_descricao"]
    levels = [("cell", dims), ("state", ["sigla_uf"]), ("national", [])]
    direct = cohort_kpis_at_levels(enriched, levels, dims, emp.in_cohort(), "salario_medio_bruto",
                                   names=variants.STATE_NAMES)
    job = variants.cohort_grouping_sets(spark, root)
    assert direct.dtypes == job.dtypes
    assert direct.exceptAll(job).count() == 0 and job.exceptAll(direct).count() == 0


def test_arrival_times_are_utc_instants_in_any_session_zone(spark):
    from cohortlake.functions.times import utc_instants, utc_timestamp

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.sql("SELECT TIMESTAMP_NTZ '2025-06-30 23:59:59' AS t")
        got = utc_instants(df).select((F.col("t") == utc_timestamp("2025-06-30 23:59:59")).alias("same"))
        assert dict(utc_instants(df).dtypes)["t"] == "timestamp"
        assert got.first().same is True
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_hash_shuffle_of_the_kpi_plan_is_fed_by_a_partial_aggregate(spark):
    plan = plan_text(published.cells_2024(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n")[0].splitlines()
    details = {int(m.group(1)): block for block in plan.split("\n\n")
               for m in [re.match(r"\((\d+)\) Exchange", block)] if m}
    hashed = [n for n, block in details.items() if "hashpartitioning" in block]
    assert hashed
    for i, line in enumerate(tree):
        m = re.search(r"Exchange \((\d+)\)", line)
        if m and int(m.group(1)) in hashed:
            assert "HashAggregate" in tree[i + 1], tree[i:i + 2]
