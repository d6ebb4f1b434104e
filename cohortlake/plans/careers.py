"""Workers' paths through formal work: unbroken spells of employment and the next job after an exit.

Both jobs read the dated register ``contratos`` and first reduce each worker's contracts to one row per
day, so the windows that put them in order are bounded by calendar days, whatever one worker holds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.plans import employment as emp
from cohortlake.plans.register import LAST_DAY, read_register

#: Stands for the end of open contracts while days are compared.
_NEVER = date(9999, 12, 31)


def employment_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each worker's unbroken times in formal work, with the days out of work that follow.

    Contracts that share a day or follow each other without a free day belong to one spell.  A spell
    with an open contract has no last day (``fim``), and its ``dias`` count up to the register's last day.
    """
    last_day = F.lit(LAST_DAY).cast("date")
    contracts = read_register(spark, root).where(F.col("id_trabalhador").isNotNull() & (F.col("data_admissao") <= last_day))
    days = contracts.groupBy("id_trabalhador", "data_admissao").agg(
        F.max(F.coalesce("data_desligamento", F.lit(_NEVER))).alias("ate"),
        F.count("*").alias("contratos"),
        F.bool_or(emp.in_cohort("tipo_deficiencia")).alias("tea"),
    )
    worker = Window.partitionBy("id_trabalhador")
    by_day = worker.orderBy("data_admissao")
    covered = F.max("ate").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.date_diff("data_admissao", covered) > 1, F.lit(True))
    numbered = days.withColumn("novo", begins.cast("int")).withColumn("periodo", F.sum("novo").over(by_day))
    spells = numbered.groupBy("id_trabalhador", "periodo").agg(
        F.min("data_admissao").alias("inicio"),
        F.max("ate").alias("ate"),
        F.sum("contratos").alias("contratos"),
        F.bool_or("tea").alias("tea"),
    )
    end = F.when(F.col("ate") < _NEVER, F.col("ate"))
    following = F.lead("inicio").over(worker.orderBy("inicio"))
    return spells.select(
        "id_trabalhador",
        "inicio",
        end.alias("fim"),
        "contratos",
        "tea",
        (F.date_diff(F.coalesce(end, last_day), "inicio") + 1).cast("long").alias("dias"),
        (F.date_diff(following, end) - 1).cast("long").alias("dias_fora"),
    )


def occupation_transitions(spark: SparkSession, root: str) -> DataFrame:
    """The next occupation after cohort contracts end, with the share of all exits and the mean wait in days.

    The next job is the worker's contract that begins first after the exit day, in the cohort or not;
    of several that begin that day it is the one with the smallest id.
    """
    code = F.col("cbo_2002")
    code = F.when(F.length(code) < 6, F.lpad(code, 6, "0")).otherwise(code)
    contracts = read_register(spark, root).where("id_trabalhador IS NOT NULL").withColumn("codigo", code)
    starts = contracts.groupBy("id_trabalhador", F.unix_date("data_admissao").alias("dia")).agg(
        F.min(F.struct("id_vinculo", F.col("codigo").alias("cbo"), F.unix_date("data_admissao").alias("dia"))).alias("proximo")
    )
    leaves = emp.in_cohort("tipo_deficiencia") & (F.col("data_desligamento") <= F.lit(LAST_DAY).cast("date"))
    exits = contracts.where(leaves).groupBy(
        "id_trabalhador", F.unix_date("data_desligamento").alias("dia"), F.col("codigo").alias("cbo_origem")
    ).agg(F.count("*").alias("saidas"))
    # Latest days first, so the last job met before an exit is the next one after it.
    later = Window.partitionBy("id_trabalhador").orderBy(-F.col("dia")).rangeBetween(Window.unboundedPreceding, -1)
    rows = starts.unionByName(exits, allowMissingColumns=True)
    followed = rows.withColumn("seguinte", F.last("proximo", ignorenulls=True).over(later)).where("saidas IS NOT NULL")
    pairs = followed.groupBy(
        "cbo_origem", F.col("seguinte").isNotNull().alias("tem_proximo"), F.col("seguinte.cbo").alias("cbo_destino")
    ).agg(
        F.sum("saidas").alias("saidas"),
        (F.sum(F.col("saidas") * (F.col("seguinte.dia") - F.col("dia"))) / F.sum("saidas")).alias("dias_medios"),
    )
    of_origin = F.sum("saidas").over(Window.partitionBy("cbo_origem"))
    return pairs.select("cbo_origem", "tem_proximo", "cbo_destino", "saidas", (F.col("saidas") / of_origin).alias("participacao"), "dias_medios")


# --- the same results in SQL -------------------------------------------------------------------------

_USABLE = "id_trabalhador IS NOT NULL AND data_admissao IS NOT NULL AND (data_desligamento IS NULL OR data_desligamento >= data_admissao)"
_COHORT = "coalesce(tipo_deficiencia = '4' AND indicador_portador_deficiencia = '1', FALSE)"

EMPLOYMENT_SPELLS_SQL = f"""
WITH c AS (SELECT id_trabalhador AS w, data_admissao AS a, coalesce(data_desligamento, DATE '9999-12-31') AS b, {_COHORT} AS tea
           FROM contratos WHERE {_USABLE} AND data_admissao <= DATE '{LAST_DAY}'),
s AS (SELECT DISTINCT w, a AS inicio FROM c
      WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o.w = c.w AND o.a < c.a AND o.b >= c.a - 1)),
n AS (SELECT *, lead(inicio) OVER (PARTITION BY w ORDER BY inicio) AS proximo FROM s),
g AS (SELECT n.w, inicio, proximo, nullif(max(b), DATE '9999-12-31') AS fim, count(*) AS contratos, bool_or(tea) AS tea
      FROM n JOIN c ON c.w = n.w AND a >= inicio AND (proximo IS NULL OR a < proximo) GROUP BY ALL)
SELECT w AS id_trabalhador, inicio, fim, contratos, tea,
       coalesce(fim, DATE '{LAST_DAY}') - inicio + 1 AS dias, proximo - fim - 1 AS dias_fora
FROM g
"""

OCCUPATION_TRANSITIONS_SQL = f"""
WITH c AS (SELECT *, CASE WHEN length(cbo_2002) < 6 THEN lpad(cbo_2002, 6, '0') ELSE cbo_2002 END AS cbo FROM contratos WHERE {_USABLE}),
e AS (SELECT e.id_vinculo, any_value(e.cbo) AS cbo_origem, any_value(e.data_desligamento) AS saida,
             min({{'dia': p.data_admissao, 'id': p.id_vinculo, 'cbo': p.cbo}}) FILTER (p.id_vinculo IS NOT NULL) AS p
      FROM c e LEFT JOIN c p ON p.id_trabalhador = e.id_trabalhador AND p.data_admissao > e.data_desligamento
      WHERE coalesce(e.tipo_deficiencia = '4' AND e.indicador_portador_deficiencia = '1', FALSE) AND e.data_desligamento <= DATE '{LAST_DAY}'
      GROUP BY e.id_vinculo),
t AS (SELECT cbo_origem, p IS NOT NULL AS tem_proximo, p.cbo AS cbo_destino, count(*) AS saidas, avg(p.dia - saida) AS dias_medios FROM e GROUP BY ALL)
SELECT cbo_origem, tem_proximo, cbo_destino, saidas, saidas / sum(saidas) OVER (PARTITION BY cbo_origem) AS participacao, dias_medios FROM t
"""
