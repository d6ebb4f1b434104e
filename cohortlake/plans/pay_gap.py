"""The cohort's pay gap, split into what its jobs explain and what remains between like jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.amounts import parse_amount
from cohortlake.operators.decomposition import explained_difference
from cohortlake.plans import employment as emp
from cohortlake.sources.files import read_table

FACTORS = ["sigla_uf", "cbo_2002", "grau_instrucao_apos_2005", "faixa_etaria", "sexo"]


def adjusted_pay_gap(spark: SparkSession, root: str) -> DataFrame:
    """How much state, occupation, schooling, age and sex add to the cohort's 2024 gap in log pay.

    ``nao_explicada`` is the gap that remains between otherwise like jobs, and ``total`` the whole gap,
    which the other rows add up to.  A gap of -0.1 means pay about 10 % lower.  Only links with pay count.
    """
    pay = parse_amount("valor_remuneracao_media")
    links = read_table(spark, root, emp.LINKS).where((F.col("ano") == F.lit(emp.PERIOD)) & (pay > 0))
    parts = explained_difference(links, F.ln(pay.cast("double")), emp.in_cohort("tipo_deficiencia"), FACTORS)
    names = {"member": "nao_explicada"}
    return spark.createDataFrame([(names.get(k, k), v) for k, v in parts.items()], "fator string, diferenca double")
