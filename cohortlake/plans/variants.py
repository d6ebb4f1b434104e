"""Variants of the published KPIs: other groupings, cohorts, years and weightings.

The published cells drop groups without cohort links, weigh every cell the
same in regional means and group by labels; these jobs show the same data
under other choices, so readers can see how much each choice moves the
figures.  Each takes ``(spark, root)`` like the published jobs; each
``*_SQL`` constant states the same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.functions.amounts import parse_amount
from cohortlake.functions.cohort import count_if, ratio, ratio_or_zero
from cohortlake.functions.text import normal_form
from cohortlake.operators import reports
from cohortlake.operators.kpis import KpiNames, cohort_kpis, level_name
from cohortlake.operators.lookups import decode
from cohortlake.plans import employment as emp
from cohortlake.plans.published import CELLS_COMMENT, cells_2024, state_summary_of
from cohortlake.sources.tables import Lake

N = emp.CELL_NAMES
STATE_NAMES = KpiNames(cohort="total_tea", total="total_geral", share="proporcao", mean="media_salarial_tea")
LABELS = ["ocupacao_descricao", "instrucao_descricao"]


def _enriched(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    return emp.enrich_links(*emp.read_inputs(spark, root), extra=extra)


def _links_2024(spark: SparkSession, root: str) -> DataFrame:
    links, _, _ = emp.read_inputs(spark, root)
    return links.where(F.col("ano") == F.lit(emp.PERIOD))


def _raw_cohort():
    return emp.in_cohort("tipo_deficiencia")


# --- cells under other rules ---------------------------------------------------------------------------

def cohort_kpis_keep_empty(spark: SparkSession, root: str) -> DataFrame:
    """2024 cells including those without cohort links (share 0.0, mean NULL)."""
    return emp.kpi_cells_from_links(*emp.read_inputs(spark, root), keep_empty=True)


def cohort_kpis_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every year present, stored partitioned by year; returns the stored cells."""
    lake = Lake.fresh(spark, "allyears")
    cells = emp.kpi_cells_from_links(*emp.read_inputs(spark, root), period=None)
    lake.publish(cells.withColumn(emp.YEAR_PARTITION, emp.year_partition()), "gold", "kpi_cells_by_year",
                 comment=CELLS_COMMENT, partition_by=[emp.YEAR_PARTITION])
    return lake.read("gold", "kpi_cells_by_year").select(*cells.columns)


def cohort_kpis_other_code(spark: SparkSession, root: str, code: str = "1") -> DataFrame:
    """2024 cells for another disability code as the cohort (default '1', physical)."""
    return emp.kpi_cells_from_links(*emp.read_inputs(spark, root), cohort_code=code)


def cohort_active_only(spark: SparkSession, root: str) -> DataFrame:
    """2024 cells over links active on 31 December only."""
    links, occupations, codebook = emp.read_inputs(spark, root)
    active = links.where(F.col("vinculo_ativo_3112") == F.lit("1"))
    return emp.kpi_cells_from_links(active, occupations, codebook)


def cohort_kpis_by_code(spark: SparkSession, root: str) -> DataFrame:
    """2024 cohort KPIs per state, occupation code and education code, one count per delivered link."""
    return cohort_kpis(
        _links_2024(spark, root),
        ["sigla_uf", "cbo_2002", "grau_instrucao_apos_2005"],
        _raw_cohort(),
        parse_amount("valor_remuneracao_media"),
    )


def cohort_by_broad_area(spark: SparkSession, root: str) -> DataFrame:
    """2024 cohort KPIs per occupation broad-area label."""
    return emp.kpis_from_links(*emp.read_inputs(spark, root), ["cbo_grande_area"],
                               occupation_labels=["cbo_grande_area"])


def cohort_by_contract_type(spark: SparkSession, root: str) -> DataFrame:
    """2024 cohort KPIs per lower-cased contract type (blanks and Unicode forms not merged)."""
    return emp.kpis_from_links(*emp.read_inputs(spark, root), ["tipo_vinculo"],
                               extra_keys={"tipo_vinculo": F.lower("tipo_vinculo")})


def cohort_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """2024 cohort KPIs per sex code."""
    return emp.kpis_from_links(*emp.read_inputs(spark, root), ["sexo"], extra_keys={"sexo": F.col("sexo")})


def cohort_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """2024 cohort KPIs per age-band label decoded from the codebook (repeated entries multiply)."""
    return emp.kpis_from_links(
        *emp.read_inputs(spark, root), ["faixa_etaria_descricao"], extra_keys={"faixa_etaria": F.col("faixa_etaria")},
        decode_extra={"faixa_etaria": "faixa_etaria_descricao"},
    )


def cohort_by_subsector(spark: SparkSession, root: str) -> DataFrame:
    """2024 cohort links, all links and share per state and economic subsector code."""
    return cohort_kpis(
        _links_2024(spark, root), ["sigla_uf", "subsetor_ibge"], _raw_cohort(), None, keep_empty=True
    )


def cohort_pay_band_mix(spark: SparkSession, root: str) -> DataFrame:
    """2024 cohort and all links per pay band, with each band's fraction of the year's totals.

    The fractions divide by the totals over all bands; the window has no
    partition but runs over the per-band rows, whose number is bounded by the
    band codes, not by the data.
    """
    bands = _links_2024(spark, root).groupBy("faixa_remuneracao_media_sm").agg(
        count_if(_raw_cohort()).alias("cohort_links"), F.count(F.lit(1)).alias("all_links")
    )
    whole = Window.partitionBy()
    return bands.select(
        "faixa_remuneracao_media_sm",
        "cohort_links",
        "all_links",
        ratio_or_zero("cohort_links", F.sum("cohort_links").over(whole)).alias("cohort_fraction"),
        ratio_or_zero("all_links", F.sum("all_links").over(whole)).alias("all_fraction"),
    )


def disability_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """2024 decoded rows per state and disability label, flagged count and share of the state."""
    links, _, codebook = emp.read_inputs(spark, root)
    links = links.where(F.col("ano") == F.lit(emp.PERIOD))
    flagged = F.col("indicador_portador_deficiencia") == F.lit("1")
    per_code = links.groupBy("sigla_uf", "tipo_deficiencia").agg(
        count_if(flagged).alias("__f"), F.count(F.lit(1)).alias("__n")
    )
    decoded = decode(per_code, codebook, column="tipo_deficiencia", output="deficiencia_descricao")
    mix = decoded.groupBy("sigla_uf", "tipo_deficiencia", "deficiencia_descricao").agg(
        F.sum("__f").alias("flagged"), F.sum("__n").alias("links")
    )
    state = Window.partitionBy("sigla_uf")
    return mix.withColumn("share_of_state", ratio("links", F.sum("links").over(state)))


# --- pay ------------------------------------------------------------------------------------------------

def _joined_2024(spark: SparkSession, root: str) -> DataFrame:
    links, occupations, codebook = emp.read_inputs(spark, root)
    return emp.fan_out(emp.code_level(links), occupations, codebook)


def _pay_gap(joined: DataFrame, dims: list[str], tea: str, others: str, *, cohort_only: bool) -> DataFrame:
    agg = joined.groupBy(*dims).agg(
        emp.summed_count(True).alias("__n"),
        emp.summed_mean(cohort=True).alias(tea),
        emp.summed_mean(cohort=False).alias(others),
    )
    if cohort_only:
        agg = agg.where(F.col("__n") > 0)
    return agg.select(*dims, tea, others, ratio(tea, others).alias("razao"))


def pay_gap_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Per 2024 cell with cohort links: cohort mean pay, others' mean pay and their ratio."""
    return _pay_gap(_joined_2024(spark, root), emp.CELL_DIMENSIONS, "media_salarial_pcd_tea",
                    "media_salarial_outros", cohort_only=True)


def pay_gap_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state, row-weighted 2024 mean pay of cohort and other links, and their ratio."""
    return _pay_gap(_joined_2024(spark, root), ["sigla_uf"], "media_tea", "media_outros", cohort_only=False)


def pay_sm_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Per 2024 cell with cohort links: cohort mean pay in minimum wages and in money."""
    agg = _joined_2024(spark, root).groupBy(*emp.CELL_DIMENSIONS).agg(
        emp.summed_count(True).alias("__n"),
        emp.summed_mean("salario_medio_sm").alias("media_sm_tea"),
        emp.summed_mean("salario_medio_bruto").alias("media_salarial_tea"),
    )
    return agg.where(F.col("__n") > 0).select(*emp.CELL_DIMENSIONS, "media_sm_tea", "media_salarial_tea")


# --- regional and national figures under other rules ---------------------------------------------------

def state_summary_full(spark: SparkSession, root: str) -> DataFrame:
    """Per state over all 2024 enriched rows: counts, share and row-weighted cohort mean pay."""
    return emp.kpis_from_links(*emp.read_inputs(spark, root), ["sigla_uf"], names=STATE_NAMES, keep_empty=True)


def state_summary_keep_empty(spark: SparkSession, root: str) -> DataFrame:
    """The published state summary over all 2024 cells, including cells without cohort links."""
    summary = state_summary_of(emp.kpi_cells_from_links(*emp.read_inputs(spark, root), keep_empty=True))
    return summary.withColumn("proporcao", ratio("total_tea", "total_geral"))


def state_summary_normalised(spark: SparkSession, root: str) -> DataFrame:
    """The published state summary with state codes trimmed and upper-cased before grouping.

    Compared with the published summary it shows how much the split state
    codes ('sp', 'SP ') move each state's figures.
    """
    links, occupations, codebook = emp.read_inputs(spark, root)
    links = links.withColumn("sigla_uf", F.upper(F.trim("sigla_uf")))
    return state_summary_of(emp.kpi_cells_from_links(links, occupations, codebook))


def cohort_kpis_normalised(spark: SparkSession, root: str) -> DataFrame:
    """2024 KPI cells with labels and state codes in normal form, so look-alike variants merge.

    Dictionary labels are put in normal form (NFC, blanks trimmed, lower case)
    before the joins - the dictionaries are small, so the one Python helper
    never touches the links - and state codes are trimmed and upper-cased.
    """
    links, occupations, codebook = emp.read_inputs(spark, root)
    links = links.withColumn("sigla_uf", F.upper(F.trim("sigla_uf")))
    occupations = occupations.withColumn("descricao_atividade", normal_form("descricao_atividade"))
    codebook = codebook.withColumn("valor", normal_form("valor"))
    return emp.kpi_cells_from_links(links, occupations, codebook)


def weighted_national_headline(spark: SparkSession, root: str) -> DataFrame:
    """National 2024 figures over every enriched row, cohort mean pay weighted by rows."""
    agg = _joined_2024(spark, root).agg(
        emp.summed_count(True).alias("total_tea"),
        emp.summed_count(None).alias("total_geral"),
        emp.summed_mean().alias("media_salarial_tea"),
    )
    return agg.select(
        "total_tea", "total_geral", ratio_or_zero("total_tea", "total_geral").alias("proporcao_geral"),
        "media_salarial_tea",
    )


def cohort_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """2024 cohort KPIs per cell, per state and national, in one aggregation."""
    dims = ["sigla_uf", *LABELS]
    levels = [("cell", dims), ("state", ["sigla_uf"]), ("national", [])]
    grouped = _joined_2024(spark, root).groupingSets([list(d) for _, d in levels], *dims).agg(
        emp.summed_count(True).alias("total_tea"),
        emp.summed_count(None).alias("total_geral"),
        emp.summed_mean().alias("media_salarial_tea"),
        F.grouping_id(*dims).alias("__gid"),
    )
    return grouped.select(
        level_name(levels, dims).alias("nivel"), *dims, "total_tea", "total_geral",
        ratio("total_tea", "total_geral").alias("proporcao"), "media_salarial_tea",
    )


def cohort_share_trend(spark: SparkSession, root: str, years: tuple[str, ...] = ("2022", "2023", "2024")) -> DataFrame:
    """Per state and year: cohort share and its change from the same state's previous year."""
    links, occupations, codebook = emp.read_inputs(spark, root)
    per_code = emp.code_level(links.where(F.col("ano").isin(*years)), period=None)
    counts = emp.fan_out(per_code, occupations, codebook).groupBy("sigla_uf", "ano").agg(
        emp.summed_count(True).alias("total_tea"), emp.summed_count(None).alias("total_geral")
    )
    shares = counts.withColumn("proporcao", ratio("total_tea", "total_geral"))
    prev = shares.select(
        F.col("sigla_uf").alias("p_uf"),
        (F.col("ano").cast("int") + 1).cast("string").alias("p_next"),
        F.col("proporcao").alias("p_share"),
    )
    joined = shares.join(
        prev, F.col("sigla_uf").eqNullSafe(F.col("p_uf")) & (F.col("ano") == F.col("p_next")), "left"
    )
    return joined.select(
        "sigla_uf", "ano", "total_tea", "total_geral", "proporcao",
        (F.col("proporcao") - F.col("p_share")).alias("variacao"),
    )


def headline_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The published headline rules (dropped cells, mean of state means) per year present."""
    cells = emp.kpi_cells_from_links(*emp.read_inputs(spark, root), period=None)
    states = reports.summarize(cells, ["ano", "sigla_uf"], cohort=N.cohort, total=N.total, mean=N.mean)
    years = states.groupBy("ano").agg(
        F.sum("total_tea").alias("total_tea"),
        F.sum("total_geral").alias("total_geral"),
        F.avg("media_salarial_tea").alias("media_salarial_tea"),
    )
    return years.select(
        "ano", "total_tea", "total_geral", ratio_or_zero("total_tea", "total_geral").alias("proporcao_geral"),
        "media_salarial_tea",
    )


# --- rankings --------------------------------------------------------------------------------------------

def top_occupations_regrouped(spark: SparkSession, root: str) -> DataFrame:
    """The ten occupation labels with most 2024 cohort links summed over states and education."""
    return reports.regroup_top(cells_2024(spark, root), by="ocupacao_descricao", count=N.cohort, k=10)


def top_cells_per_state(spark: SparkSession, root: str) -> DataFrame:
    """For each state, its three cells with the most cohort links."""
    return reports.top_per_group(cells_2024(spark, root), group=["sigla_uf"], count=N.cohort, labels=LABELS, k=3)


def cell_rank_within_state(spark: SparkSession, root: str) -> DataFrame:
    """Every 2024 cell with its rank by cohort share inside its state (ties share a rank)."""
    return reports.rank_within(cells_2024(spark, root), group=["sigla_uf"], by=N.share)


def cohort_members(spark: SparkSession, root: str) -> DataFrame:
    """The enriched 2024 rows in the cohort (all 16 columns, repeats kept)."""
    return _enriched(spark, root).where((F.col("ano") == F.lit(emp.PERIOD)) & emp.cohort_filter())


# --- the same results in SQL -------------------------------------------------------------------------

_E = emp.ENRICHED_LINKS_SQL
_P = emp.PARSED_LINKS_SQL
_C = emp.SQL_IN_COHORT
_RAW_C = "coalesce(tipo_deficiencia = '4' AND indicador_portador_deficiencia = '1', FALSE)"
_Y = "ano = '2024'"


def _mean(expr: str, where: str, scale: int = 7, precision: int = 28) -> str:
    return emp.sql_decimal_mean(expr, scale, precision, where=where)


COHORT_KPIS_KEEP_EMPTY_SQL = emp.sql_kpis(_E, emp.CELL_DIMENSIONS, where=_Y, keep_empty=True)
COHORT_KPIS_ALL_YEARS_SQL = emp.sql_kpis(_E, emp.CELL_DIMENSIONS)
COHORT_KPIS_OTHER_CODE_SQL = emp.sql_kpis(
    _E, emp.CELL_DIMENSIONS, where=_Y,
    cohort="coalesce(deficiencia_codigo = '1' AND indicador_portador_deficiencia = '1', FALSE)",
)
COHORT_ACTIVE_ONLY_SQL = emp.sql_kpis(_E, emp.CELL_DIMENSIONS, where=_Y + " AND vinculo_ativo_3112 = '1'")
COHORT_BY_BROAD_AREA_SQL = emp.sql_kpis(_E, ["cbo_grande_area"], where=_Y)
COHORT_BY_CONTRACT_TYPE_SQL = emp.sql_kpis(_E, ["tipo_vinculo"], where=_Y)
COHORT_BY_SEX_SQL = emp.sql_kpis(_E, ["sexo"], where=_Y)

COHORT_BY_AGE_BAND_SQL = emp.sql_kpis(
    f"""SELECT l.ano, l.salario_medio_bruto, l.tipo_deficiencia AS deficiencia_codigo,
               l.indicador_portador_deficiencia, f.valor AS faixa_etaria_descricao
        FROM ({_P}) l
        LEFT JOIN ocupacoes o ON l.cbo_2002 = o.cbo_2002
        LEFT JOIN dicionario d ON l.tipo_deficiencia = d.chave AND d.nome_coluna = 'tipo_deficiencia'
        LEFT JOIN dicionario e ON l.grau_instrucao_apos_2005 = e.chave AND e.nome_coluna = 'grau_instrucao_apos_2005'
        LEFT JOIN dicionario f ON l.faixa_etaria = f.chave AND f.nome_coluna = 'faixa_etaria'""",
    ["faixa_etaria_descricao"], where=_Y,
)

COHORT_KPIS_BY_CODE_SQL = f"""
SELECT sigla_uf, cbo_2002, grau_instrucao_apos_2005,
       CAST(count_if({_RAW_C}) AS BIGINT) AS cohort_links, CAST(count(*) AS BIGINT) AS all_links,
       CAST(count_if({_RAW_C}) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share,
       {_mean('salario_medio_bruto', _RAW_C)} AS mean_pay
FROM ({_P}) p WHERE {_Y}
GROUP BY sigla_uf, cbo_2002, grau_instrucao_apos_2005
HAVING count_if({_RAW_C}) > 0
"""

COHORT_BY_SUBSECTOR_SQL = f"""
SELECT sigla_uf, subsetor_ibge,
       CAST(count_if({_RAW_C}) AS BIGINT) AS cohort_links, CAST(count(*) AS BIGINT) AS all_links,
       CAST(count_if({_RAW_C}) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share
FROM vinculos WHERE {_Y}
GROUP BY sigla_uf, subsetor_ibge
"""

COHORT_PAY_BAND_MIX_SQL = f"""
WITH b AS (
  SELECT faixa_remuneracao_media_sm, CAST(count_if({_RAW_C}) AS BIGINT) AS cohort_links,
         CAST(count(*) AS BIGINT) AS all_links
  FROM vinculos WHERE {_Y} GROUP BY faixa_remuneracao_media_sm)
SELECT faixa_remuneracao_media_sm, cohort_links, all_links,
       CASE WHEN sum(cohort_links) OVER () = 0 THEN 0.0
            ELSE CAST(cohort_links AS DOUBLE) / CAST(sum(cohort_links) OVER () AS DOUBLE) END AS cohort_fraction,
       CASE WHEN sum(all_links) OVER () = 0 THEN 0.0
            ELSE CAST(all_links AS DOUBLE) / CAST(sum(all_links) OVER () AS DOUBLE) END AS all_fraction
FROM b
"""

DISABILITY_MIX_BY_STATE_SQL = f"""
WITH m AS (
  SELECT sigla_uf, tipo_deficiencia, deficiencia_descricao,
         CAST(count_if(indicador_portador_deficiencia = '1') AS BIGINT) AS flagged, CAST(count(*) AS BIGINT) AS links
  FROM ({emp.DECODE_DISABILITY_SQL}) d WHERE {_Y}
  GROUP BY sigla_uf, tipo_deficiencia, deficiencia_descricao)
SELECT *, CAST(links AS DOUBLE) / CAST(sum(links) OVER (PARTITION BY sigla_uf) AS DOUBLE) AS share_of_state
FROM m
"""


def _gap_sql(dims: list[str], tea: str, others: str, cohort_only: bool) -> str:
    d = ", ".join(dims)
    having = f"HAVING count_if({_C}) > 0" if cohort_only else ""
    return f"""
WITH g AS (
  SELECT {d}, {_mean('salario_medio_bruto', _C)} AS {tea}, {_mean('salario_medio_bruto', 'NOT ' + _C)} AS {others}
  FROM ({_E}) e WHERE {_Y} GROUP BY {d} {having})
SELECT {d}, {tea}, {others},
       CASE WHEN {others} = 0 THEN NULL ELSE CAST({tea} AS DOUBLE) / CAST({others} AS DOUBLE) END AS razao
FROM g
"""


PAY_GAP_BY_CELL_SQL = _gap_sql(emp.CELL_DIMENSIONS, "media_salarial_pcd_tea", "media_salarial_outros", True)
PAY_GAP_BY_STATE_SQL = _gap_sql(["sigla_uf"], "media_tea", "media_outros", False)

PAY_SM_BY_CELL_SQL = f"""
SELECT {', '.join(emp.CELL_DIMENSIONS)},
       {_mean('salario_medio_sm', _C)} AS media_sm_tea, {_mean('salario_medio_bruto', _C)} AS media_salarial_tea
FROM ({_E}) e WHERE {_Y}
GROUP BY {', '.join(emp.CELL_DIMENSIONS)}
HAVING count_if({_C}) > 0
"""

STATE_SUMMARY_FULL_SQL = emp.sql_kpis(_E, ["sigla_uf"], where=_Y, keep_empty=True, names=STATE_NAMES)

STATE_SUMMARY_KEEP_EMPTY_SQL = f"""
SELECT sigla_uf, CAST(sum(total_vinculos_pcd_tea) AS BIGINT) AS total_tea,
       CAST(sum(total_vinculos_geral) AS BIGINT) AS total_geral,
       {emp.sql_decimal_mean('media_salarial_pcd_tea', 11, 32)} AS media_salarial_tea,
       CAST(sum(total_vinculos_pcd_tea) AS DOUBLE) / CAST(sum(total_vinculos_geral) AS DOUBLE) AS proporcao
FROM ({COHORT_KPIS_KEEP_EMPTY_SQL}) c GROUP BY sigla_uf
"""

WEIGHTED_NATIONAL_HEADLINE_SQL = f"""
SELECT CAST(count_if({_C}) AS BIGINT) AS total_tea, CAST(count(*) AS BIGINT) AS total_geral,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count_if({_C}) AS DOUBLE) / CAST(count(*) AS DOUBLE) END
         AS proporcao_geral,
       {_mean('salario_medio_bruto', _C)} AS media_salarial_tea
FROM ({_E}) e WHERE {_Y}
"""

COHORT_GROUPING_SETS_SQL = f"""
SELECT CASE grouping(sigla_uf, ocupacao_descricao, instrucao_descricao)
         WHEN 0 THEN 'cell' WHEN 3 THEN 'state' ELSE 'national' END AS nivel,
       sigla_uf, ocupacao_descricao, instrucao_descricao,
       CAST(count_if({_C}) AS BIGINT) AS total_tea, CAST(count(*) AS BIGINT) AS total_geral,
       CAST(count_if({_C}) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS proporcao,
       {_mean('salario_medio_bruto', _C)} AS media_salarial_tea
FROM ({_E}) e WHERE {_Y}
GROUP BY GROUPING SETS ((sigla_uf, ocupacao_descricao, instrucao_descricao), (sigla_uf), ())
"""

COHORT_SHARE_TREND_SQL = f"""
WITH s AS (
  SELECT sigla_uf, ano, CAST(count_if({_C}) AS BIGINT) AS total_tea, CAST(count(*) AS BIGINT) AS total_geral,
         CAST(count_if({_C}) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS proporcao
  FROM ({_E}) e WHERE ano IN ('2022', '2023', '2024') GROUP BY sigla_uf, ano)
SELECT s.sigla_uf, s.ano, s.total_tea, s.total_geral, s.proporcao, s.proporcao - p.proporcao AS variacao
FROM s LEFT JOIN s p ON s.sigla_uf IS NOT DISTINCT FROM p.sigla_uf AND CAST(s.ano AS INTEGER) - 1 = CAST(p.ano AS INTEGER)
"""

HEADLINE_BY_YEAR_SQL = f"""
WITH st AS (
  SELECT ano, sigla_uf, sum(total_vinculos_pcd_tea) AS total_tea, sum(total_vinculos_geral) AS total_geral,
         {emp.sql_decimal_mean('media_salarial_pcd_tea', 11, 32)} AS media_salarial_tea
  FROM ({COHORT_KPIS_ALL_YEARS_SQL}) c GROUP BY ano, sigla_uf)
SELECT ano, CAST(sum(total_tea) AS BIGINT) AS total_tea, CAST(sum(total_geral) AS BIGINT) AS total_geral,
       CASE WHEN coalesce(sum(total_geral), 0) = 0 THEN 0.0
            ELSE CAST(sum(total_tea) AS DOUBLE) / CAST(sum(total_geral) AS DOUBLE) END AS proporcao_geral,
       {emp.sql_decimal_mean('media_salarial_tea', 15, 36)} AS media_salarial_tea
FROM st GROUP BY ano
"""

TOP_OCCUPATIONS_REGROUPED_SQL = f"""
SELECT ocupacao_descricao, CAST(sum(total_vinculos_pcd_tea) AS BIGINT) AS total_vinculos_pcd_tea
FROM ({emp.COHORT_KPI_CELLS_SQL}) c GROUP BY ocupacao_descricao
ORDER BY total_vinculos_pcd_tea DESC, ocupacao_descricao ASC NULLS LAST LIMIT 10
"""

TOP_CELLS_PER_STATE_SQL = f"""
SELECT * FROM (
  SELECT sigla_uf,
         CAST(row_number() OVER (PARTITION BY sigla_uf ORDER BY total_vinculos_pcd_tea DESC,
              ocupacao_descricao ASC NULLS LAST, instrucao_descricao ASC NULLS LAST) AS INTEGER) AS posicao,
         ocupacao_descricao, instrucao_descricao, total_vinculos_pcd_tea
  FROM ({emp.COHORT_KPI_CELLS_SQL}) c) r
WHERE posicao <= 3
"""

CELL_RANK_WITHIN_STATE_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY sigla_uf ORDER BY proporcao_pcd_tea_no_total DESC) AS INTEGER) AS posicao
FROM ({emp.COHORT_KPI_CELLS_SQL}) c
"""

COHORT_MEMBERS_SQL = f"SELECT * FROM ({_E}) e WHERE {_Y} AND deficiencia_codigo = '4' AND indicador_portador_deficiencia = '1'"

STATE_SUMMARY_NORMALISED_SQL = f"""
SELECT sigla_uf, CAST(sum(total_vinculos_pcd_tea) AS BIGINT) AS total_tea,
       CAST(sum(total_vinculos_geral) AS BIGINT) AS total_geral,
       {emp.sql_decimal_mean('media_salarial_pcd_tea', 11, 32)} AS media_salarial_tea
FROM ({emp.sql_kpis(_E.replace("l.sigla_uf,", "upper(trim(l.sigla_uf)) AS sigla_uf,"), emp.CELL_DIMENSIONS, where=_Y)}) c
GROUP BY sigla_uf
"""

COHORT_KPIS_NORMALISED_SQL = emp.sql_kpis(
    emp.ENRICHED_LINKS_SQL.replace("l.sigla_uf,", "upper(trim(l.sigla_uf)) AS sigla_uf,")
    .replace("o.descricao_atividade AS", "lower(trim(nfc_normalize(o.descricao_atividade))) AS")
    .replace("e.valor AS instrucao_descricao", "lower(trim(nfc_normalize(e.valor))) AS instrucao_descricao"),
    emp.CELL_DIMENSIONS, where=_Y,
)
