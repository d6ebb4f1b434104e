"""Predictions for the cohort: which standing contracts will end soon, and which jobs include the cohort.

Both models learn from the past only and are judged on the time after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.effects import fit_additive_model, letter_code, numeric_code
from cohortlake.plans import employment as emp
from cohortlake.plans.register import read_register
from cohortlake.sources.files import read_table

#: Year ends for which the risk of standing contracts is predicted.
BASE_YEARS = (2023, 2024)
#: Earlier year ends that each of them learns from.
PAST_YEARS = 5

#: Number of codes of each column that the models use.
_JOB_SIZES = {"uf": 677, "area": 11, "instrucao": 101, "idade": 101, "sexo": 11}


def _occupation_group(digits: int) -> Column:
    """The first digits of an occupation code, with lost leading zeros put back: 1 for its broad area, 3 for its subgroup."""
    return numeric_code(F.substring(F.lpad(F.trim("cbo_2002"), 6, "0"), 1, digits), digits)


def _job_columns() -> dict[str, Column]:
    """Codes that links and contracts share."""
    return {
        "uf": letter_code("sigla_uf"),
        "area": _occupation_group(1),
        "instrucao": numeric_code("grau_instrucao_apos_2005", 2),
        "idade": numeric_code("faixa_etaria", 2),
        "sexo": numeric_code("sexo", 1),
    }


def _year_end(year: int) -> Column:
    return F.lit(date(year, 12, 31))


def retention_risk(spark: SparkSession, root: str) -> DataFrame:
    """For every contract standing at the end of 2023 and of 2024, the probability that it ends within a year.

    A year end's model learns from the contracts that stood at the five year ends before it, and from
    which of them had ended a year later.  So it uses only what was known on that day.
    """
    begin, end = F.col("data_admissao"), F.col("data_desligamento")
    sizes = {**_JOB_SIZES, "deficiencia": 11, "indicador": 11, "tempo": 20}
    codes = {**_job_columns(), "deficiencia": numeric_code("tipo_deficiencia", 1), "indicador": numeric_code("indicador_portador_deficiencia", 1)}
    contracts = read_register(spark, root).select("id_vinculo", "data_admissao", "data_desligamento", *(c.alias(name) for name, c in codes.items()))

    def standing(years: list[int]) -> DataFrame:
        days = F.explode(F.array(*map(_year_end, years)))
        rows = contracts.select("*", days.alias("data_base")).where((begin <= F.col("data_base")) & (end.isNull() | (end > F.col("data_base"))))
        return rows.withColumn("tempo", F.floor(F.log2(F.date_diff("data_base", begin) + 1)).cast("int"))

    found = None
    for year in BASE_YEARS:
        ended = F.coalesce(end <= F.add_months("data_base", 12), F.lit(False))
        model = fit_additive_model(standing([year - i for i in range(1, PAST_YEARS + 1)]), ended, sizes, prior=50)
        part = standing([year]).select("data_base", "id_vinculo", model.probability().alias("prob_desligamento"))
        found = part if found is None else found.unionByName(part)
    return found


def inclusion_model(spark: SparkSession, root: str) -> DataFrame:
    """For each kind of job held in 2024, the probability that a link belongs to the cohort, learned from earlier years.

    Kinds are told apart by state, occupation area and subgroup, education, age band, sex, subsector and
    pay band, all as numbers of :mod:`cohortlake.operators.effects`.  ``links`` and ``cohort_links`` are the
    delivered 2024 links; far fewer cohort links than ``links * prob_inclusao`` show where people of the
    cohort are left out of jobs that they hold elsewhere.
    """
    links = read_table(spark, root, emp.LINKS)
    codes = {**_job_columns(), "subgrupo": _occupation_group(3), "subsetor": numeric_code("subsetor_ibge", 2), "faixa_salarial": numeric_code("faixa_remuneracao_media_sm", 2)}
    sizes = {**_JOB_SIZES, "subgrupo": 1001, "subsetor": 101, "faixa_salarial": 101}
    cohort = emp.in_cohort("tipo_deficiencia")
    rows = links.select("ano", cohort.alias("tea"), *(c.alias(name) for name, c in codes.items()))
    earlier = rows.where(F.col("ano").rlike(r"^[0-9]{4}\z") & (F.col("ano") < emp.PERIOD))
    model = fit_additive_model(earlier, F.col("tea"), sizes, prior=2000)
    kinds = rows.where(F.col("ano") == emp.PERIOD).groupBy(*sizes).agg(F.count("*").alias("links"), F.count_if("tea").alias("cohort_links"))
    return kinds.withColumn("prob_inclusao", model.probability())
