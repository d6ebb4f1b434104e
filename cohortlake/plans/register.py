"""The dated register of employment contracts: movements, retention, returns to work and time in the job.

Every job first adds up contracts by calendar day, so what is left for a window is bounded by the
days, states and workers of the register, also where one of them holds most contracts.  A contract is
left out if it has no admission date or ends before it begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.functions.cohort import count_if
from cohortlake.plans import employment as emp

#: Last day that the register covers.
LAST_DAY = "2024-12-31"
#: Days within which a new contract counts as a return to work.
RETURN_DAYS = 365


def read_register(spark: SparkSession, root: str) -> DataFrame:
    """The contracts with usable dates."""
    begin, end = F.col("data_admissao"), F.col("data_desligamento")
    return spark.read.parquet(f"{root}/contratos.parquet").where(begin.isNotNull() & (end.isNull() | (end >= begin)))


def _last_day() -> Column:
    return F.lit(LAST_DAY).cast("date")


def _begun(contracts: DataFrame) -> DataFrame:
    return contracts.where(F.col("data_admissao") <= _last_day())


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)


def workforce_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per state and month: cohort contracts begun, ended, and standing at the month's end.

    Months without movement are listed too, from the state's first admission to the last month covered.
    """
    contracts = _begun(read_register(spark, root)).where(emp.in_cohort("tipo_deficiencia"))
    moves = F.array(
        F.struct(F.col("data_admissao").alias("dia"), F.lit(1).alias("admissoes"), F.lit(0).alias("desligamentos")),
        F.struct(F.col("data_desligamento").alias("dia"), F.lit(0).alias("admissoes"), F.lit(1).alias("desligamentos")),
    )
    months = contracts.select("sigla_uf", F.explode(moves).alias("m")).where(F.col("m.dia") <= _last_day())
    months = months.groupBy("sigla_uf", F.trunc("m.dia", "month").alias("mes")).agg(
        F.sum("m.admissoes").alias("admissoes"), F.sum("m.desligamentos").alias("desligamentos")
    )
    # Each month also fills the gap to the next one, so no calendar has to be joined.
    by_month = Window.partitionBy("sigla_uf").orderBy("mes")
    following = F.coalesce(F.lead("mes").over(by_month), F.add_months(F.trunc(_last_day(), "month"), 1))
    standing = F.sum(F.col("admissoes") - F.col("desligamentos")).over(by_month)
    filled = months.withColumns({"seguinte": following, "ativos": standing}).select(
        "*", F.posexplode(F.sequence("mes", F.add_months("seguinte", -1), F.expr("interval 1 month"))).alias("atraso", "mes_cheio")
    )
    moved = F.col("atraso") == 0
    return filled.select(
        "sigla_uf",
        F.col("mes_cheio").alias("mes"),
        *(F.when(moved, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in ("admissoes", "desligamentos")),
        "ativos",
    )


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of contracts that last longer than each number of days, for the cohort and for all others.

    Contracts still open count as long as they were seen, then leave the reckoning (Kaplan-Meier).
    """
    ended = F.coalesce(F.col("data_desligamento") <= _last_day(), F.lit(False))
    until = F.when(ended, F.col("data_desligamento")).otherwise(_last_day())
    durations = _begun(read_register(spark, root)).groupBy(
        F.when(emp.in_cohort("tipo_deficiencia"), "tea").otherwise("outros").alias("grupo"),
        F.date_diff(until, "data_admissao").alias("dias"),
    ).agg(F.count("*").alias("contratos"), count_if(ended).alias("encerrados"))
    longest_first = Window.partitionBy("grupo").orderBy(F.desc("dias"))
    shortest_first = Window.partitionBy("grupo").orderBy("dias")
    curve = durations.withColumn("em_risco", F.sum("contratos").over(longest_first)).where("encerrados > 0")
    stay = F.lit(1.0) - F.col("encerrados") / F.col("em_risco")
    return curve.select("grupo", "dias", "em_risco", "encerrados", F.product(stay).over(shortest_first).alias("retencao"))


def reemployment_after_exit(spark: SparkSession, root: str) -> DataFrame:
    """Per year and state of ended cohort contracts: workers with another job, back within a year, or neither.

    A worker holds another job after an exit if more of the worker's contracts have begun than ended
    by that day.  So running totals by worker and day answer it, without joining contracts in pairs.
    """
    contracts = read_register(spark, root).where("id_trabalhador IS NOT NULL")
    leaves = emp.in_cohort("tipo_deficiencia") & (F.year("data_desligamento") < F.year(_last_day()))
    moves = F.array(
        F.struct(F.unix_date("data_admissao").alias("dia"), F.lit(1).alias("inicios"), F.lit(0).alias("fins"), F.lit(0).alias("saidas")),
        F.struct(F.unix_date("data_desligamento").alias("dia"), F.lit(0).alias("inicios"), F.lit(1).alias("fins"), F.when(leaves, 1).otherwise(0).alias("saidas")),
    )
    days = contracts.select("id_trabalhador", "sigla_uf", F.explode(moves).alias("m")).where("m.dia IS NOT NULL")
    days = days.select("id_trabalhador", "sigla_uf", "m.*").groupBy("id_trabalhador", "dia", "sigla_uf").agg(
        _sum("inicios"), _sum("fins"), _sum("saidas")
    )
    worker = Window.partitionBy("id_trabalhador")
    until_today = worker.orderBy("dia").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = worker.orderBy(-F.col("dia")).rangeBetween(Window.unboundedPreceding, -1)
    exits = days.select(
        "*",
        F.sum(F.col("inicios") - F.col("fins")).over(until_today).alias("em_curso"),
        (F.min(F.when(F.col("inicios") > 0, F.col("dia"))).over(later) - F.col("dia")).alias("espera"),
    ).where("saidas > 0")
    employed = F.col("em_curso") > 0
    back = ~employed & F.coalesce(F.col("espera") <= RETURN_DAYS, F.lit(False))

    def exits_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("saidas")).otherwise(0))

    return exits.groupBy(F.year(F.date_from_unix_date("dia")).alias("ano"), "sigla_uf").agg(
        _sum("saidas"),
        exits_where(employed).alias("ja_empregados"),
        exits_where(back).alias("recontratados"),
        exits_where(~employed & ~back).alias("sem_retorno"),
        F.try_divide(F.sum(F.when(back, F.col("saidas") * F.col("espera"))), exits_where(back)).alias("dias_ate_retorno"),
    )


def tenure_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per state and occupation code: cohort contracts and their mean days in the job.

    Ended contracts, and open ones up to the last day covered, have means of their own, since open
    contracts would go on for longer.
    """
    ended = F.coalesce(F.col("data_desligamento") <= _last_day(), F.lit(False))
    until = F.when(ended, F.col("data_desligamento")).otherwise(_last_day())
    days = F.date_diff(until, "data_admissao")
    return _begun(read_register(spark, root)).where(emp.in_cohort("tipo_deficiencia")).groupBy("sigla_uf", "cbo_2002").agg(
        F.count("*").alias("contratos"),
        count_if(ended).alias("encerrados"),
        F.avg(F.when(ended, days)).alias("dias_encerrados"),
        F.avg(F.when(~ended, days)).alias("dias_abertos"),
    )


# --- the same results in SQL -------------------------------------------------------------------------

_USABLE = "data_admissao IS NOT NULL AND (data_desligamento IS NULL OR data_desligamento >= data_admissao)"
_COHORT = "coalesce(tipo_deficiencia = '4' AND indicador_portador_deficiencia = '1', FALSE)"
_BEGUN = f"{_USABLE} AND data_admissao <= DATE '{LAST_DAY}'"

WORKFORCE_BY_MONTH_SQL = f"""
WITH c AS (SELECT * FROM contratos WHERE {_BEGUN} AND {_COHORT}),
m AS (SELECT sigla_uf, CAST(unnest(generate_series(date_trunc('month', min(data_admissao)), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS mes
      FROM c GROUP BY sigla_uf)
SELECT m.sigla_uf, mes,
       count(*) FILTER (date_trunc('month', data_admissao) = mes) AS admissoes,
       count(*) FILTER (date_trunc('month', data_desligamento) = mes) AS desligamentos,
       count(*) FILTER (data_admissao <= last_day(mes) AND (data_desligamento IS NULL OR data_desligamento > last_day(mes))) AS ativos
FROM m JOIN c ON c.sigla_uf IS NOT DISTINCT FROM m.sigla_uf GROUP BY m.sigla_uf, mes
"""

RETENTION_CURVE_SQL = f"""
WITH c AS (SELECT CASE WHEN {_COHORT} THEN 'tea' ELSE 'outros' END AS grupo,
                  coalesce(data_desligamento <= DATE '{LAST_DAY}', FALSE) AS fim,
                  CAST(least(coalesce(data_desligamento, DATE '{LAST_DAY}'), DATE '{LAST_DAY}') - data_admissao AS INTEGER) AS dias
           FROM contratos WHERE {_BEGUN}),
d AS (SELECT grupo, dias, count(*) AS n, count(*) FILTER (fim) AS encerrados FROM c GROUP BY grupo, dias),
r AS (SELECT grupo, dias, CAST(sum(n) OVER (PARTITION BY grupo ORDER BY dias DESC) AS BIGINT) AS em_risco, encerrados FROM d)
SELECT grupo, dias, em_risco, encerrados,
       product(1 - encerrados / em_risco) OVER (PARTITION BY grupo ORDER BY dias) AS retencao
FROM r WHERE encerrados > 0
"""

REEMPLOYMENT_AFTER_EXIT_SQL = f"""
WITH c AS (SELECT * FROM contratos WHERE id_trabalhador IS NOT NULL AND {_USABLE}),
s AS (SELECT e.id_vinculo, any_value(e.sigla_uf) AS sigla_uf, any_value(e.data_desligamento) AS saida,
             coalesce(bool_or(o.data_admissao <= e.data_desligamento
                              AND (o.data_desligamento IS NULL OR o.data_desligamento > e.data_desligamento)), FALSE) AS ja,
             min(o.data_admissao - e.data_desligamento) FILTER (o.data_admissao > e.data_desligamento) AS espera
      FROM c e LEFT JOIN c o ON o.id_trabalhador = e.id_trabalhador AND o.id_vinculo <> e.id_vinculo
      WHERE coalesce(e.tipo_deficiencia = '4' AND e.indicador_portador_deficiencia = '1', FALSE)
        AND e.data_desligamento <= DATE '2023-12-31'
      GROUP BY e.id_vinculo)
SELECT CAST(year(saida) AS INTEGER) AS ano, sigla_uf, count(*) AS saidas, count(*) FILTER (ja) AS ja_empregados,
       count(*) FILTER (NOT ja AND espera <= {RETURN_DAYS}) AS recontratados,
       count(*) FILTER (NOT ja AND (espera IS NULL OR espera > {RETURN_DAYS})) AS sem_retorno,
       avg(espera) FILTER (NOT ja AND espera <= {RETURN_DAYS}) AS dias_ate_retorno
FROM s GROUP BY ano, sigla_uf
"""

TENURE_METRICS_SQL = f"""
WITH c AS (SELECT *, coalesce(data_desligamento <= DATE '{LAST_DAY}', FALSE) AS fim,
                  least(coalesce(data_desligamento, DATE '{LAST_DAY}'), DATE '{LAST_DAY}') - data_admissao AS dias
           FROM contratos WHERE {_BEGUN} AND {_COHORT})
SELECT sigla_uf, cbo_2002, count(*) AS contratos, count(*) FILTER (fim) AS encerrados,
       avg(dias) FILTER (fim) AS dias_encerrados, avg(dias) FILTER (NOT fim) AS dias_abertos
FROM c GROUP BY sigla_uf, cbo_2002
"""
