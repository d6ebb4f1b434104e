"""Pay texts read at the scale their writers meant, beside the amounts that get published.

The fixed cleaning rule divides every pay text by 100, whatever its decimals.  Each link also states
its pay in minimum wages, which tells how many of the text's digits are decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.amounts import parse_amount
from cohortlake.functions.cohort import ratio
from cohortlake.plans import employment as emp
from cohortlake.session import new_run_folder
from cohortlake.sources.files import read_table

#: The monthly minimum wage of 2024.
MINIMUM_WAGE = 1412

_AMOUNT = r"^\s*[.,]*[0-9][0-9.,]*\s*\z"


def meant_amount(pay: str, wages: str, minimum_wage: int = MINIMUM_WAGE) -> Column:
    """The digits of ``pay`` with 0, 1 or 2 decimals, whichever is closest in ratio to its minimum wages.

    In ``wages``, a mark before the last one or two digits is the decimal mark.  NULL if a text is
    missing or not a number, if either is 0, or if even the closest is over twice or under half of what
    the wages say.  Numbers of more than 17 digits (``pay``) or 14 (``wages``, with two decimals) are NULL.
    """

    def digits(text: Column, size: int) -> Column:
        return F.regexp_replace(text, "[^0-9]", "").try_cast(f"decimal({size},0)")

    valid = F.col(pay).rlike(_AMOUNT) & F.col(wages).rlike(_AMOUNT)
    decimals = F.length(F.regexp_extract(wages, r"[.,]([0-9]{1,2})\s*\z", 1))
    padded = F.concat(F.col(wages), F.substring(F.lit("00"), F.lit(1), 2 - decimals))
    # Everything in whole cents, so no comparison is rounded.
    n, stated = digits(F.col(pay), 17), (digits(padded, 14) * F.lit(minimum_wage)).cast("decimal(18,0)")
    square = stated * stated
    # Of two amounts, the larger is closer in ratio if their product is at most the square of the target.
    scale = F.when(n * n * 1000 <= square, 100).when(n * n * 10 <= square, 10).otherwise(1)
    cents = (n * scale).cast("decimal(20,0)")
    close = (n > 0) & (cents <= stated * 2) & (cents * 2 >= stated)
    return F.when(valid & close, (cents / 100).cast("decimal(20,2)"))


def links_with_meant_pay(links: DataFrame) -> DataFrame:
    """The link columns with ``salario_publicado`` and ``salario_pretendido``, the published and the meant pay."""
    return links.select(
        *emp.LINK_COLUMNS,
        parse_amount("valor_remuneracao_media").alias("salario_publicado"),
        meant_amount("valor_remuneracao_media", "valor_remuneracao_media_sm").alias("salario_pretendido"),
    )


def pay_as_meant(spark: SparkSession, root: str) -> DataFrame:
    """Mean pay of 2024 per state, of the cohort and of all others, as published and as meant.

    Every link is first written with both amounts to a table below the shared folder, where single
    corrections can be looked up.  ``lidos`` counts links whose meant amount could be told, and
    ``corrigidos`` those among them that are published with another amount or none.
    """
    folder, _ = new_run_folder(spark, "pay-as-meant")
    links = links_with_meant_pay(read_table(spark, root, emp.LINKS).where(F.col("ano") == F.lit(emp.PERIOD)))
    links.write.parquet(folder)
    published, meant = F.col("salario_publicado"), F.col("salario_pretendido")
    group = F.when(emp.in_cohort("tipo_deficiencia"), "tea").otherwise("outros")
    return spark.read.schema(links.schema).parquet(folder).groupBy("sigla_uf", group.alias("grupo")).agg(
        F.count("*").alias("vinculos"),
        F.count(meant).alias("lidos"),
        F.count_if(meant.isNotNull() & ~meant.eqNullSafe(published)).alias("corrigidos"),
        ratio(F.sum(published), F.count(published)).alias("media_publicada"),
        ratio(F.sum(meant), F.count(meant)).alias("media_corrigida"),
    )


# --- the same result in SQL --------------------------------------------------------------------------

PAY_AS_MEANT_SQL = rf"""
WITH texts AS (
  SELECT *, regexp_matches(valor_remuneracao_media, '^\s*[.,]*[0-9][0-9.,]*\s*$')
            AND regexp_matches(valor_remuneracao_media_sm, '^\s*[.,]*[0-9][0-9.,]*\s*$') AS valid,
         regexp_replace(valor_remuneracao_media, '[^0-9]', '', 'g') AS digits,
         regexp_replace(regexp_replace(trim(valor_remuneracao_media_sm), '[.,]([0-9]{{1,2}})$', 'd\1'), '[.,]', '', 'g') AS wages
  FROM ({emp.PARSED_LINKS_SQL}) l WHERE ano = '2024'),
numbers AS (
  SELECT *, CASE WHEN valid THEN TRY_CAST(digits AS DECIMAL(20,2)) END AS amount,
         CASE WHEN valid THEN {MINIMUM_WAGE} * TRY_CAST(replace(wages, 'd', '.') AS DOUBLE) END AS stated
  FROM texts),
closest AS (
  SELECT *, CASE WHEN amount > 0 AND stated > 0 THEN list_sort([
           {{'far': abs(ln(amount / stated)), 'x': CAST(amount AS DECIMAL(20,2))}},
           {{'far': abs(ln(amount / 10 / stated)), 'x': CAST(amount / 10 AS DECIMAL(20,2))}},
           {{'far': abs(ln(amount / 100 / stated)), 'x': CAST(amount / 100 AS DECIMAL(20,2))}}])[1] END AS best
  FROM numbers),
links AS (
  SELECT *, CASE WHEN best.x <= 2 * stated AND 2 * best.x >= stated THEN best.x END AS meant FROM closest)
SELECT sigla_uf,
       CASE WHEN tipo_deficiencia = '4' AND indicador_portador_deficiencia = '1' THEN 'tea' ELSE 'outros' END AS grupo,
       count(*) AS vinculos, count(meant) AS lidos,
       count(*) FILTER (meant IS NOT NULL AND meant IS DISTINCT FROM salario_medio_bruto) AS corrigidos,
       CAST(sum(salario_medio_bruto) AS DOUBLE) / count(salario_medio_bruto) AS media_publicada,
       CAST(sum(meant) AS DOUBLE) / count(meant) AS media_corrigida
FROM links GROUP BY ALL
"""
