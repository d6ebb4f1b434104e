"""Loads take files of any age, and a refresh that was stopped is made up for by the next."""

from __future__ import annotations

import os
import time

from cohortlake.plans import employment as emp
from cohortlake.plans import pipeline
from cohortlake.sources.tables import Lake


def _deliver(spark, folder, state, days_old=0):
    # Made-up links for this test.
    row = {c: "1" for c in emp.LINK_COLUMNS} | {"ano": "2024", "sigla_uf": state, "tipo_deficiencia": "4"}
    spark.createDataFrame([tuple(row[c] for c in emp.LINK_COLUMNS)], emp.LINK_COLUMNS).coalesce(1).write.mode("append").parquet(folder)
    if days_old:
        then = time.time() - days_old * 86_400
        newest = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getmtime)
        os.utime(newest, (then, then))


def _links(cells):
    return sum(r["total_vinculos_pcd_tea"] for r in cells.collect())


def test_old_files_stopped_runs_and_other_periods(spark, tmp_path):
    lake = Lake.fresh(spark, "recovery")
    landing = pipeline.Landing(*(str(tmp_path / x) for x in ("links", "occupations", "codebook")))
    _deliver(spark, landing.links, "SP")
    assert _links(pipeline.refresh(lake, landing)) == 1  # no dictionary has landed yet
    _deliver(spark, landing.links, "RJ", days_old=30)
    pipeline.load_raw(lake, landing)  # as if the run had stopped here
    assert _links(pipeline.refresh(lake, landing)) == 2
    assert _links(pipeline.refresh(lake, landing, period="2023")) == 0
