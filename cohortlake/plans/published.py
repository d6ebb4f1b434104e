"""Jobs of the published layers and their reports, each taking ``(spark, root)``.

``root`` is the folder holding the delivered tables as Parquet
(``vinculos.parquet``, ``ocupacoes.parquet``, ``dicionario.parquet``).  Jobs
whose purpose is a stored layer write it to a fresh lake below
``spark.checkpoint.dir`` and return the stored table; the others return a lazy
DataFrame for the caller to collect or write.

Each ``*_SQL`` constant states the same result in plain SQL over the three
tables registered as views; the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.operators import reports
from cohortlake.plans import employment as emp
from cohortlake.sources.tables import Lake

LINKS_TABLE, OCCUPATIONS_TABLE, CODEBOOK_TABLE = "links", "occupations", "codebook"
ENRICHED_TABLE, CELLS_TABLE = "enriched_links", "kpi_cells"
ENRICHED_COMMENT = "Employment links with pay read as decimals and occupation, disability and education labels."
CELLS_COMMENT = "Cohort links, all links, cohort share and cohort mean pay per year, state, occupation and education."
N = emp.CELL_NAMES


def cells_2024(spark: SparkSession, root: str) -> DataFrame:
    """The published 2024 KPI cells computed from the delivered tables (not stored)."""
    return emp.kpi_cells_from_links(*emp.read_inputs(spark, root))


def state_summary_of(cells: DataFrame) -> DataFrame:
    return reports.summarize(cells, ["sigla_uf"], cohort=N.cohort, total=N.total, mean=N.mean)


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every link with its two pay texts read as exact decimals by the fixed rule."""
    links, _, _ = emp.read_inputs(spark, root)
    return emp.parse_amounts(links)


def lookup_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Every link with its occupation's activity and broad-area labels, one row per match."""
    links, occupations, _ = emp.read_inputs(spark, root)
    return emp.lookup_occupation(links, occupations)


def decode_disability(spark: SparkSession, root: str) -> DataFrame:
    """Every link with the codebook label of its disability code, one row per match."""
    links, _, codebook = emp.read_inputs(spark, root)
    return emp.decode_disability(links, codebook)


def decode_education(spark: SparkSession, root: str) -> DataFrame:
    """Every link with the codebook label of its education code, one row per match."""
    links, _, codebook = emp.read_inputs(spark, root)
    return emp.decode_education(links, codebook)


def enrich_links(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the enriched links layer (silver, partitioned by year); return it."""
    lake = Lake.fresh(spark, "enrich")
    enriched = emp.enrich_links(*emp.read_inputs(spark, root))
    enriched = enriched.withColumn(emp.YEAR_PARTITION, emp.year_partition())
    lake.publish(enriched, "silver", ENRICHED_TABLE, comment=ENRICHED_COMMENT, partition_by=[emp.YEAR_PARTITION])
    return lake.read("silver", ENRICHED_TABLE).select(*emp.ENRICHED_COLUMNS)


def cohort_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the 2024 KPI cells (gold); return them by share, highest first."""
    lake = Lake.fresh(spark, "kpis")
    lake.publish(cells_2024(spark, root), "gold", CELLS_TABLE, comment=CELLS_COMMENT)
    return emp.order_cells(lake.read("gold", CELLS_TABLE))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per state: summed cohort and total links of its kept cells, unweighted mean of cell means."""
    return state_summary_of(cells_2024(spark, root))


def state_ranking(spark: SparkSession, root: str) -> DataFrame:
    """States by cohort percent of links, highest first."""
    return reports.rank_by_share(state_summary(spark, root))


def top_cells(spark: SparkSession, root: str) -> DataFrame:
    """The ten cells with the most cohort links (labels and count)."""
    return reports.top_cells(
        cells_2024(spark, root), count=N.cohort, labels=["ocupacao_descricao", "instrucao_descricao"], k=10
    )


def top_cells_chart(spark: SparkSession, root: str) -> DataFrame:
    """The ten top cells in chart order, fewest cohort links first, numbered from 1."""
    return reports.chart_order(
        top_cells(spark, root), count=N.cohort, labels=["ocupacao_descricao", "instrucao_descricao"]
    )


def national_headline(spark: SparkSession, root: str) -> DataFrame:
    """National cohort links, all links, share, and mean pay as a mean of state means."""
    return reports.headline(state_summary(spark, root))


def headline_text(spark: SparkSession, root: str) -> DataFrame:
    """The national headline plus its figures as report text."""
    return reports.headline_text(national_headline(spark, root))


# --- the same results in SQL -------------------------------------------------------------------------

STATE_SUMMARY_SQL = f"""
SELECT sigla_uf,
       CAST(sum(total_vinculos_pcd_tea) AS BIGINT) AS total_tea,
       CAST(sum(total_vinculos_geral) AS BIGINT) AS total_geral,
       {emp.sql_decimal_mean('media_salarial_pcd_tea', 11, 32)} AS media_salarial_tea
FROM ({emp.COHORT_KPI_CELLS_SQL}) c
GROUP BY sigla_uf
"""

STATE_RANKING_SQL = f"""
SELECT sigla_uf, CAST(total_tea AS DOUBLE) / CAST(total_geral AS DOUBLE) * 100 AS proporcao, total_tea
FROM ({STATE_SUMMARY_SQL}) s
ORDER BY proporcao DESC NULLS LAST, sigla_uf ASC NULLS LAST
"""

TOP_CELLS_SQL = f"""
SELECT ocupacao_descricao, instrucao_descricao, total_vinculos_pcd_tea
FROM ({emp.COHORT_KPI_CELLS_SQL}) c
ORDER BY total_vinculos_pcd_tea DESC, ocupacao_descricao ASC NULLS LAST, instrucao_descricao ASC NULLS LAST
LIMIT 10
"""

TOP_CELLS_CHART_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_vinculos_pcd_tea ASC, ocupacao_descricao ASC NULLS LAST,
                                     instrucao_descricao ASC NULLS LAST) AS INTEGER) AS posicao,
       ocupacao_descricao, instrucao_descricao, total_vinculos_pcd_tea
FROM ({TOP_CELLS_SQL}) t
ORDER BY posicao
"""

NATIONAL_HEADLINE_SQL = f"""
SELECT CAST(coalesce(sum(total_tea), 0) AS BIGINT) AS total_tea,
       CAST(coalesce(sum(total_geral), 0) AS BIGINT) AS total_geral,
       CASE WHEN coalesce(sum(total_geral), 0) = 0 THEN 0.0
            ELSE CAST(sum(total_tea) AS DOUBLE) / CAST(sum(total_geral) AS DOUBLE) END AS proporcao_geral,
       {emp.sql_decimal_mean('media_salarial_tea', 15, 36)} AS media_salarial_tea
FROM ({STATE_SUMMARY_SQL}) s
"""

HEADLINE_TEXT_SQL = f"""
SELECT *,
       format('{{:,.2f}}', proporcao_geral * 100) || '%' AS proporcao_texto,
       format('{{:,}}', total_tea) AS total_tea_texto,
       CASE WHEN media_salarial_tea IS NOT NULL
            THEN format('{{:,.2f}}', CAST(media_salarial_tea AS DOUBLE)) END AS media_salarial_texto
FROM ({NATIONAL_HEADLINE_SQL}) h
"""

COHORT_KPIS_SQL = emp.COHORT_KPI_CELLS_SQL + "ORDER BY proporcao_pcd_tea_no_total DESC"
