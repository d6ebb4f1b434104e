"""Point-in-time jobs: the KPI cells as a past refresh saw them, and what changed since.

Every delivered row carries its arrival time (``recebido_em``), so a refresh
at any past moment can be replayed by filtering the three inputs on it.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.times import utc_timestamp
from cohortlake.plans import employment as emp

CUTOFF = "2025-06-30 23:59:59"


def inputs_as_of(spark: SparkSession, root: str, cutoff: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three delivered tables restricted to rows received at or before ``cutoff``."""
    at = utc_timestamp(cutoff)
    return tuple(t.where(F.col("recebido_em") <= at) for t in emp.read_inputs(spark, root))


def cells_as_of(spark: SparkSession, root: str, cutoff: str) -> DataFrame:
    return emp.kpi_cells_from_links(*inputs_as_of(spark, root, cutoff))


def cohort_kpis_as_of(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """The 2024 KPI cells a refresh at ``cutoff`` would have published."""
    return cells_as_of(spark, root, cutoff)


def restatement(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Cells whose counts or mean changed between two versions, or that exist in only one.

    Keys match with NULL equal to NULL (a full outer join on null-safe
    equality); ``estado`` is 'novo', 'removido' or 'alterado'.
    """
    n = emp.CELL_NAMES
    a = before.select(*keys, F.col(n.cohort).alias("antes_tea"), F.col(n.total).alias("antes_geral"),
                      F.col(n.mean).alias("antes_media"), F.lit(True).alias("__a"))
    b = after.select(*[F.col(k).alias(f"__b_{k}") for k in keys], F.col(n.cohort).alias("depois_tea"),
                     F.col(n.total).alias("depois_geral"), F.col(n.mean).alias("depois_media"), F.lit(True).alias("__b"))
    on = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"__b_{k}")) for k in keys])
    joined = a.join(b, on, "full")
    changed = (
        F.col("__a").isNull()
        | F.col("__b").isNull()
        | ~F.col("antes_tea").eqNullSafe(F.col("depois_tea"))
        | ~F.col("antes_geral").eqNullSafe(F.col("depois_geral"))
        | ~F.col("antes_media").eqNullSafe(F.col("depois_media"))
    )
    estado = F.when(F.col("__a").isNull(), F.lit("novo")).when(F.col("__b").isNull(), F.lit("removido")).otherwise(
        F.lit("alterado")
    )
    return joined.where(changed).select(
        *[F.when(F.col("__a").isNull(), F.col(f"__b_{k}")).otherwise(F.col(k)).alias(k) for k in keys],
        "antes_tea", "antes_geral", "antes_media", "depois_tea", "depois_geral", "depois_media",
        estado.alias("estado"),
    )


def kpi_restatement(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """2024 cells whose published values changed between a refresh at ``cutoff`` and now."""
    now = emp.kpi_cells_from_links(*emp.read_inputs(spark, root))
    return restatement(cells_as_of(spark, root, cutoff), now, emp.CELL_DIMENSIONS)


# --- the same results in SQL -------------------------------------------------------------------------

def sql_as_of(sql: str, cutoff: str) -> str:
    """``sql`` over the three tables restricted to rows received by ``cutoff``."""
    names = (emp.LINKS, emp.OCCUPATIONS, emp.CODEBOOK)
    ctes = ", ".join(f"{t}_asof AS (SELECT * FROM {t} WHERE recebido_em <= TIMESTAMP '{cutoff}')" for t in names)
    for t in names:
        sql = re.sub(rf"\b{t}\b", f"{t}_asof", sql)
    return f"WITH {ctes} {sql}"


COHORT_KPIS_AS_OF_SQL = sql_as_of(emp.COHORT_KPI_CELLS_SQL, CUTOFF)

_K = emp.CELL_DIMENSIONS
KPI_RESTATEMENT_SQL = f"""
WITH a AS ({COHORT_KPIS_AS_OF_SQL}), b AS ({emp.COHORT_KPI_CELLS_SQL})
SELECT {', '.join(f'CASE WHEN a.total_vinculos_geral IS NULL THEN b.{k} ELSE a.{k} END AS {k}' for k in _K)},
       a.total_vinculos_pcd_tea AS antes_tea, a.total_vinculos_geral AS antes_geral,
       a.media_salarial_pcd_tea AS antes_media,
       b.total_vinculos_pcd_tea AS depois_tea, b.total_vinculos_geral AS depois_geral,
       b.media_salarial_pcd_tea AS depois_media,
       CASE WHEN a.total_vinculos_geral IS NULL THEN 'novo' WHEN b.total_vinculos_geral IS NULL THEN 'removido'
            ELSE 'alterado' END AS estado
FROM a FULL OUTER JOIN b ON {' AND '.join(f'a.{k} IS NOT DISTINCT FROM b.{k}' for k in _K)}
WHERE a.total_vinculos_geral IS NULL OR b.total_vinculos_geral IS NULL
   OR a.total_vinculos_pcd_tea <> b.total_vinculos_pcd_tea OR a.total_vinculos_geral <> b.total_vinculos_geral
   OR a.media_salarial_pcd_tea IS DISTINCT FROM b.media_salarial_pcd_tea
"""
