"""Stored tables and incremental loads on small deliveries built here (all rows made up)."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortlake.functions.times import utc_instants
from cohortlake.plans import employment as emp
from cohortlake.plans import pipeline
from cohortlake.sources.tables import Lake, table_comment, table_property, writing
from cohortlake.streaming import monitors
from cohortlake.streaming.ingest import ingest

LINK_SCHEMA = ", ".join(f"{c} string" for c in emp.LINK_COLUMNS) + ", arquivo string, recebido_em timestamp"
OCC_SCHEMA = ", ".join(f"{c} string" for c in emp.OCCUPATION_COLUMNS) + ", recebido_em timestamp, entrega string"
CB_SCHEMA = ", ".join(f"{c} string" for c in emp.CODEBOOK_COLUMNS) + ", recebido_em timestamp, entrega string"


def link(ano, uf, cbo, code, flag, pay, arquivo, day):
    v = {c: None for c in emp.LINK_COLUMNS}
    v.update(ano=ano, sigla_uf=uf, cbo_2002=cbo, tipo_deficiencia=code, indicador_portador_deficiencia=flag,
             valor_remuneracao_media=pay, grau_instrucao_apos_2005="7", tipo_vinculo="CLT")
    return (*[v[c] for c in emp.LINK_COLUMNS], arquivo, datetime(2025, 1, day))


def land(spark, rows, schema, folder, by):
    spark.createDataFrame(rows, schema).write.mode("append").partitionBy(by).parquet(folder)


@pytest.fixture()
def lake(spark):
    return Lake.fresh(spark, "test")


def test_publish_replaces_contents_and_keeps_tags(spark, lake):
    df1 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    table = lake.publish(df1, "gold", "t", comment="Test table.")
    lake.publish(df1.where("k = 'a'"), "gold", "t", comment="Test table.")
    assert [tuple(r) for r in lake.read("gold", "t").collect()] == [("a", 1)]
    assert table_property(spark, table, "quality") == "gold"
    assert table_comment(spark, table) == "Test table."


def test_partition_refresh_leaves_other_partitions(spark, lake):
    df = spark.createDataFrame([("2023", 1), ("2024", 2), (None, 3)], "ano string, v bigint")
    lake.publish(df, "gold", "p", comment="c", partition_by=["ano"])
    path = lake.path("gold", "p").replace("file:", "")
    before = sorted(os.listdir(os.path.join(path, "ano=2023")))
    lake.publish(spark.createDataFrame([("2024", 9)], "ano string, v bigint"), "gold", "p", comment="c",
                 partition_by=["ano"], only_partitions_present=True)
    assert sorted(os.listdir(os.path.join(path, "ano=2023"))) == before
    got = sorted((r.ano, r.v) for r in lake.read("gold", "p").collect() if r.ano)
    assert got == [("2023", 1), ("2024", 9)]
    assert [r.v for r in lake.read("gold", "p").where(F.col("ano").isNull()).collect()] == [3]


def test_partitions_are_written_without_sorting(spark, lake):
    df = spark.range(100).selectExpr("id", "CAST(id % 3 AS STRING) AS part")
    table = lake.create("gold", "unsorted", df.schema, comment="c", partition_by=["part"])
    df.createOrReplaceTempView("rows_to_write")
    with writing(spark, "static"):
        plan = spark.sql(f"EXPLAIN INSERT OVERWRITE {table} SELECT * FROM rows_to_write").first()[0]
    assert "Sort" not in plan
    lake.publish(df, "gold", "unsorted", comment="c", partition_by=["part"])
    assert sorted(r.id for r in lake.read("gold", "unsorted").collect()) == list(range(100))


def test_times_without_zone_are_utc_instants(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-30 02:30:00' AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Berlin"):  # where this hour doesn't exist
            spark.conf.set("spark.sql.session.timeZone", name)
            found = utc_instants(df)
            assert found.selectExpr("unix_seconds(t)").first()[0] == 1743301800
            assert ("concat" in found._jdf.queryExecution().analyzed().toString()) == (name != "UTC")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ingest_appends_only_new_deliveries(spark, lake, tmp_path):
    folder = str(tmp_path / "links")
    first = [link("2024", "SP", "1", "4", "1", "10", "f1", 1)] * 2 + [link("2023", "RJ", "2", "0", "0", "5", "f1", 1)]
    land(spark, first, LINK_SCHEMA, folder, "arquivo")
    load = ingest(lake, folder, name="links", columns=emp.LINK_COLUMNS)
    table = load.table
    assert (spark.table(table).count(), load.rows) == (3, 3)
    assert ingest(lake, folder, name="links", columns=emp.LINK_COLUMNS).rows == 0
    assert lake.read("bronze", "links").count() == 3
    land(spark, [link("2022", None, None, None, None, None, "f2", 2)], LINK_SCHEMA, folder, "arquivo")
    again = Lake(spark, lake.root, prefix=lake.prefix)  # a later run over the same lake
    assert ingest(again, folder, name="links", columns=emp.LINK_COLUMNS).rows == 1
    stored = again.read("bronze", "links")
    assert stored.columns == emp.LINK_COLUMNS
    assert stored.count() == 4
    assert table_property(spark, table, "quality") == "bronze"


def test_ingest_fails_on_missing_column(spark, lake, tmp_path):
    folder = str(tmp_path / "bad")
    rows = [link("2024", "SP", "1", "4", "1", "10", "f1", 1)]
    spark.createDataFrame(rows, LINK_SCHEMA).drop("sexo").write.partitionBy("arquivo").parquet(folder)
    with pytest.raises(ValueError, match="sexo"):
        ingest(lake, folder, name="links", columns=emp.LINK_COLUMNS)


def test_refresh_relabels_older_links_with_late_entries(spark, lake, tmp_path):
    landing = pipeline.Landing(str(tmp_path / "l"), str(tmp_path / "o"), str(tmp_path / "c"))
    land(spark, [link("2024", "SP", "111111", "4", "1", "100", "f1", 1)], LINK_SCHEMA, landing.links, "arquivo")
    land(spark, [("01", "222222", "Other", "Area", "2", datetime(2025, 1, 1), "e1")], OCC_SCHEMA,
         landing.occupations, "entrega")
    land(spark, [("4", "x", "t", "tipo_deficiencia", "Intellectual", datetime(2025, 1, 1), "e1")], CB_SCHEMA,
         landing.codebook, "entrega")
    cells = pipeline.refresh(lake, landing).collect()
    assert [(r.ocupacao_descricao, r.total_vinculos_pcd_tea) for r in cells] == [(None, 1)]
    land(spark, [("01", "111111", "Late label", "Area", "1", datetime(2025, 2, 1), "e2")], OCC_SCHEMA,
         landing.occupations, "entrega")
    cells = pipeline.refresh(lake, landing).collect()
    assert [(r.ocupacao_descricao, r.total_vinculos_pcd_tea) for r in cells] == [("Late label", 1)]
    gold = lake.path("gold", "kpi_cells").replace("file:", "")
    files = sorted(os.listdir(gold))
    idle = pipeline.refresh(lake, landing).collect()
    assert idle == cells
    assert sorted(os.listdir(gold)) == files
    assert table_property(spark, lake.table("silver", "enriched_links"), "quality") == "silver"


def test_running_counts_and_monitor(spark, lake, tmp_path):
    folder = str(tmp_path / "links")
    rows1 = [link("2024", "SP", "1", "4", "1", "10", "f1", 1), link("2024", "SP", "1", "0", "0", "abc", "f1", 1),
             link("24", None, "1", "4", "1", None, "f1", 1)]
    land(spark, rows1, LINK_SCHEMA, folder, "arquivo")
    counts = pipeline.running_cohort_counts(lake, folder).collect()
    assert {(r.ano, r.sigla_uf): (r.cohort_links, r.all_links) for r in counts} == {("2024", "SP"): (1, 2),
                                                                                   ("24", None): (1, 1)}
    land(spark, [link("2024", "SP", "1", "4", "1", "10", "f2", 2)], LINK_SCHEMA, folder, "arquivo")
    counts = pipeline.running_cohort_counts(lake, folder).collect()
    assert {(r.ano, r.sigla_uf): (r.cohort_links, r.all_links, r.share) for r in counts} == {
        ("2024", "SP"): (2, 3, 2 / 3), ("24", None): (1, 1, 1.0)}
    monitor = {r.arquivo: tuple(r)[2:] for r in pipeline.monitor_deliveries(lake, folder).collect()}
    assert monitor == {"f1": (3, 1, 2, 2), "f2": (1, 0, 0, 1)}


def test_micro_batches_are_bounded_by_bytes(spark, lake, tmp_path, monkeypatch):
    folder = str(tmp_path / "links")
    spark.createDataFrame([], LINK_SCHEMA).write.parquet(folder)
    assert pipeline.running_cohort_counts(lake, str(tmp_path / "none")).count() == 0
    assert pipeline.monitor_deliveries(lake, str(tmp_path / "none")).count() == 0
    rows = [link("2024", "SP", "1", "4", "1", "10", f"f{i}", 1) for i in range(6)]
    spark.createDataFrame(rows, LINK_SCHEMA).repartition(3).write.mode("append").parquet(folder)

    def batches(layer, name):
        return sum(x.isdigit() for x in os.listdir(os.path.join(lake.progress(layer, name).replace("file:", ""), "commits")))

    assert pipeline.monitor_deliveries(lake, folder).count() == 6
    assert batches("silver", "delivery_monitor_partials") == 1
    monkeypatch.setattr(monitors, "BATCH_BYTES", 1)
    assert [r.all_links for r in pipeline.running_cohort_counts(lake, folder).collect()] == [6]
    assert batches("gold", "running_cohort_counts") > 2


def test_incremental_refresh_equals_full_recompute(spark, lake):
    rows = [link("2023", "SP", "1", "4", "1", "10", "f1", 1), link("2024", "SP", "2", "4", "1", "20", "f1", 1)]
    links = spark.createDataFrame(rows, LINK_SCHEMA)
    occ = spark.createDataFrame([("01", "1", "A", "x", "1", datetime(2025, 1, 1), "e")], OCC_SCHEMA).drop("entrega")
    cb = spark.createDataFrame([], CB_SCHEMA).drop("entrega")
    pipeline.incremental_refresh(lake, "first", links, occ, cb)
    path = lake.path("gold", pipeline.CELLS_BY_YEAR).replace("file:", "")
    files_2023 = sorted(os.listdir(os.path.join(path, "particao_ano=2023")))
    new_occ = spark.createDataFrame([("01", "2", "B", "y", "2", datetime(2025, 2, 1), "e")], OCC_SCHEMA).drop("entrega")
    out = pipeline.incremental_refresh(lake, "second", links.limit(0), new_occ, cb)
    assert sorted(os.listdir(os.path.join(path, "particao_ano=2023"))) == files_2023
    got = {(r.ano, r.ocupacao_descricao) for r in out.collect()}
    assert got == {("2023", "A"), ("2024", "B")}
    full = emp.kpi_cells(emp.enrich_links(links, occ.unionByName(new_occ), cb), period=None)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    again = pipeline.incremental_refresh(lake, "first", links, occ, cb)  # a retried delivery
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_incremental_refresh_reads_only_the_links_of_its_delivery(spark, lake):
    occ, cb = (spark.createDataFrame([], x).drop("entrega") for x in (OCC_SCHEMA, CB_SCHEMA))
    first, second = (spark.createDataFrame([link("2024", "SP", "1", "4", "1", pay, "f1", 1)], LINK_SCHEMA) for pay in ("10", "30"))
    pipeline.incremental_refresh(lake, "first", first, occ, cb)
    stored = os.path.join(lake.path("bronze", "merged_links").replace("file:", ""), "entrega=first", "particao_ano=2024")
    for name in os.listdir(stored):
        if name.endswith(".parquet"):  # the test's own file, made unreadable on purpose
            with open(os.path.join(stored, name), "wb") as file:
                file.write(b"unreadable")
    out = pipeline.incremental_refresh(lake, "second", second, occ, cb)
    full = emp.kpi_cells(emp.enrich_links(first.unionByName(second), occ, cb), period=None)
    assert out.collect() == full.collect()


def test_incremental_refresh_makes_up_for_a_stopped_one(spark, lake, monkeypatch):
    links = spark.createDataFrame([link(y, "SP", "1", "4", "1", "10", "f1", 1) for y in ("2023", "", None, " 2024")], LINK_SCHEMA)
    occ, cb = (spark.createDataFrame([], x).drop("entrega") for x in (OCC_SCHEMA, CB_SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(emp, "kpi_cells_from_links", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.incremental_refresh(lake, "first", links, occ, cb)
    out = pipeline.incremental_refresh(lake, "second", links.limit(0), occ, cb).collect()
    assert {r.ano: r.total_vinculos_pcd_tea for r in out} == {"2023": 1, "": 1, None: 1, " 2024": 1}


def test_incremental_refresh_makes_up_for_a_stopped_retry(spark, lake, monkeypatch):
    links = spark.createDataFrame([link("2024", "SP", "1", "4", "1", "10", "f1", 1)], LINK_SCHEMA)
    occ, cb = (spark.createDataFrame([], x).drop("entrega") for x in (OCC_SCHEMA, CB_SCHEMA))
    pipeline.incremental_refresh(lake, "first", links, occ, cb)
    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "code_sums", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.incremental_refresh(lake, "first", links.unionByName(links), occ, cb)
    out = pipeline.incremental_refresh(lake, "second", links.limit(0), occ, cb).collect()
    assert [r.total_vinculos_pcd_tea for r in out] == [2]


def test_ingest_fails_on_a_later_file_without_a_column(spark, lake, tmp_path):
    folder = str(tmp_path / "later")
    rows = [link("2024", "SP", "1", "4", "1", "10", "f1", 1)]
    land(spark, rows, LINK_SCHEMA, folder, "arquivo")
    assert ingest(lake, folder, name="links", columns=emp.LINK_COLUMNS).rows == 1
    spark.createDataFrame(rows, LINK_SCHEMA).drop("sexo").withColumn("arquivo", F.lit("f2")).write.mode("append").partitionBy("arquivo").parquet(folder)
    with pytest.raises(Exception, match="sexo"):
        ingest(lake, folder, name="links", columns=emp.LINK_COLUMNS)
    assert lake.read("bronze", "links").count() == 1


def test_ingest_replayed_batch_is_not_doubled(spark, lake, tmp_path):
    folder = str(tmp_path / "links")
    for i in range(3):
        land(spark, [link("2024", "SP", str(i), "4", "1", "10", f"f{i}", i + 1)] * (i + 1), LINK_SCHEMA, folder,
             "arquivo")
    ingest(lake, folder, name="links", columns=emp.LINK_COLUMNS, max_files_per_trigger=1)
    assert lake.read("bronze", "links").count() == 6
    commits = os.path.join(lake.progress("bronze", "links").replace("file:", ""), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the run died before recording the last batch
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ingest(lake, folder, name="links", columns=emp.LINK_COLUMNS, max_files_per_trigger=1)
    assert lake.read("bronze", "links").count() == 6


def test_stored_table_registers_again_over_its_files(spark, lake):
    df = spark.createDataFrame([("2023", 1), ("2024", 2), (None, 3)], "ano string, v bigint")
    table = lake.publish(df, "gold", "kept", comment="Kept.", partition_by=["ano"])
    spark.sql(f"DROP TABLE {table}")  # a new session starts with an empty catalog; the files remain
    assert not lake.exists("gold", "kept")
    lake.create("gold", "kept", df.schema, comment="Kept.", partition_by=["ano"])
    got = sorted((r.ano or "", r.v) for r in lake.read("gold", "kept").collect())
    assert got == [("", 3), ("2023", 1), ("2024", 2)]
    assert table_property(spark, table, "quality") == "gold"
