"""Pay distribution, occupation diversity and sampling jobs, each taking ``(spark, root)``.

They read delivered links directly (every row, repeats counted, no
dictionary), so they measure links, not dictionary matches.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.amounts import parse_amount
from cohortlake.operators import stats
from cohortlake.plans import employment as emp

QUANTILES = {"mediana": Fraction(1, 2), "p90": Fraction(9, 10)}


def _cohort_pay_2024(spark: SparkSession, root: str) -> DataFrame:
    links, _, _ = emp.read_inputs(spark, root)
    rows = links.where((F.col("ano") == F.lit(emp.PERIOD)) & emp.cohort_filter("tipo_deficiencia"))
    return rows.select("sigla_uf", parse_amount("valor_remuneracao_media").alias("pay"))


def exact_pay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per state: cohort 2024 pays counted, exact median and 90th percentile (rank ceil(p n))."""
    return stats.exact_quantiles(_cohort_pay_2024(spark, root), ["sigla_uf"], "pay", QUANTILES)


def approx_pay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per state: cohort 2024 pays counted, median and 90th percentile from a sketch (rank error below 0.01% of n)."""
    return stats.approx_quantiles(
        _cohort_pay_2024(spark, root), ["sigla_uf"], "pay", {"mediana": 0.5, "p90": 0.9}, accuracy=10_000
    )


def _occupations(spark: SparkSession, root: str, rsd: float | None) -> DataFrame:
    links, _, _ = emp.read_inputs(spark, root)
    rows = links.where(F.col("ano") == F.lit(emp.PERIOD))
    return stats.distinct_counts(
        rows, ["sigla_uf"], "cbo_2002", {"ocupacoes": None, "ocupacoes_tea": emp.in_cohort("tipo_deficiencia")}, rsd=rsd
    )


def distinct_occupations(spark: SparkSession, root: str) -> DataFrame:
    """Per state: distinct occupation codes of all 2024 links and of cohort links."""
    return _occupations(spark, root, None)


def approx_distinct_occupations(spark: SparkSession, root: str) -> DataFrame:
    """Same as :func:`distinct_occupations` from HyperLogLog++ sketches (1% relative standard deviation)."""
    return _occupations(spark, root, 0.01)


def sample_links_by_state(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About one percent of delivered links, each kept independently, as a reproducible working extract."""
    links, _, _ = emp.read_inputs(spark, root)
    return stats.bernoulli_sample(links.select(*emp.LINK_COLUMNS, *emp.ARRIVAL_COLUMNS), fraction, seed)


# --- the same results in SQL -------------------------------------------------------------------------

EXACT_PAY_QUANTILES_SQL = f"""
WITH p AS (
  SELECT sigla_uf, salario_medio_bruto AS pay FROM ({emp.PARSED_LINKS_SQL}) x
  WHERE ano = '2024' AND tipo_deficiencia = '4' AND indicador_portador_deficiencia = '1'
    AND salario_medio_bruto IS NOT NULL),
r AS (SELECT sigla_uf, pay, row_number() OVER (PARTITION BY sigla_uf ORDER BY pay) AS k,
             count(*) OVER (PARTITION BY sigla_uf) AS n FROM p)
SELECT sigla_uf, CAST(max(n) AS BIGINT) AS n,
       max(CASE WHEN k = (n + 1) // 2 THEN pay END) AS mediana,
       max(CASE WHEN k = (9 * n + 9) // 10 THEN pay END) AS p90
FROM r GROUP BY sigla_uf
"""

DISTINCT_OCCUPATIONS_SQL = """
SELECT sigla_uf, CAST(count(DISTINCT cbo_2002) AS BIGINT) AS ocupacoes,
       CAST(count(DISTINCT CASE WHEN tipo_deficiencia = '4' AND indicador_portador_deficiencia = '1'
                                THEN cbo_2002 END) AS BIGINT) AS ocupacoes_tea
FROM vinculos WHERE ano = '2024' GROUP BY sigla_uf
"""
