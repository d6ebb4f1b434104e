"""Turnover of cohort links, how well their code stands for autism, and the history of occupation labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.cohort import count_if
from cohortlake.functions.text import unaccented
from cohortlake.plans import employment as emp


def turnover_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per year, state and occupation code: cohort links, and the share that had ended by 31 December.

    Links that don't say whether they were active are counted apart and left out of the share, which
    is NULL where no link says it.  Each delivered row counts once.
    """
    links, _, _ = emp.read_inputs(spark, root)
    active = F.col("vinculo_ativo_3112")
    cells = links.where(emp.in_cohort("tipo_deficiencia")).groupBy("ano", "sigla_uf", "cbo_2002").agg(
        F.count("*").alias("vinculos"),
        count_if(active == "0").alias("encerrados"),
        count_if(active == "1").alias("ativos"),
    )
    known = F.col("encerrados") + F.col("ativos")
    return cells.select(
        "ano", "sigla_uf", "cbo_2002", "vinculos", "encerrados",
        (F.col("vinculos") - known).alias("sem_informacao"),
        F.try_divide("encerrados", known).alias("taxa_encerramento"),
    )


def autism_proxy_check(spark: SparkSession, root: str) -> DataFrame:
    """Per year, disability code and flag: links, those with a typed disability name, and those naming autism.

    The name is matched without regard to case and accents: the word ``tea``, or one beginning with
    ``autis``.  Each distinct name is looked at once.
    """
    links, _, _ = emp.read_inputs(spark, root)
    key = ["ano", "tipo_deficiencia", "indicador_portador_deficiencia"]
    names = links.groupBy(*key, "nome_deficiencia").agg(F.count("*").alias("n"))
    names = names.withColumn("nome", unaccented("nome_deficiencia"))

    def links_where(pattern: str) -> Column:
        return F.sum(F.when(F.col("nome").rlike(pattern), F.col("n")).otherwise(0))

    return names.groupBy(*key).agg(
        F.sum("n").alias("vinculos"),
        links_where(r"\p{L}").alias("com_nome"),
        links_where(r"(^|\P{L})(autis|tea(\P{L}|$))").alias("mencionam_autismo"),
    )


def occupation_label_history(spark: SparkSession, root: str) -> DataFrame:
    """Every description an occupation's activity has carried, with its first and last arrival and its entries."""
    _, occupations, _ = emp.read_inputs(spark, root)
    return occupations.groupBy("cbo_2002", "atividade", "descricao_atividade").agg(
        F.min("recebido_em").alias("primeira_chegada"),
        F.max("recebido_em").alias("ultima_chegada"),
        F.count("*").alias("entregas"),
    )


# --- the same results in SQL -------------------------------------------------------------------------

TURNOVER_SQL = """
SELECT ano, sigla_uf, cbo_2002, count(*) AS vinculos,
       count(*) FILTER (vinculo_ativo_3112 = '0') AS encerrados,
       count(*) FILTER (vinculo_ativo_3112 IS NULL OR vinculo_ativo_3112 NOT IN ('0', '1')) AS sem_informacao,
       count(*) FILTER (vinculo_ativo_3112 = '0')
         / nullif(count(*) FILTER (vinculo_ativo_3112 IN ('0', '1')), 0) AS taxa_encerramento
FROM vinculos WHERE tipo_deficiencia = '4' AND indicador_portador_deficiencia = '1'
GROUP BY ano, sigla_uf, cbo_2002
"""

OCCUPATION_LABEL_HISTORY_SQL = """
SELECT cbo_2002, atividade, descricao_atividade, min(recebido_em) AS primeira_chegada,
       max(recebido_em) AS ultima_chegada, count(*) AS entregas
FROM ocupacoes GROUP BY cbo_2002, atividade, descricao_atividade
"""

AUTISM_PROXY_SQL = r"""
SELECT ano, tipo_deficiencia, indicador_portador_deficiencia, count(*) AS vinculos,
       count(*) FILTER (regexp_matches(nome_deficiencia, '\p{L}')) AS com_nome,
       count(*) FILTER (regexp_matches(lower(strip_accents(nome_deficiencia)), '(^|\P{L})(autis|tea(\P{L}|$))')) AS mencionam_autismo
FROM vinculos GROUP BY ano, tipo_deficiencia, indicador_portador_deficiencia
"""
