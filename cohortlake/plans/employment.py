"""The employment-cohort layers: raw links → enriched links → KPI cells.

Inputs are three tables delivered as text:

* ``vinculos``: one row per delivered employment link (the fact table);
* ``ocupacoes``: occupation dictionary, one row per (occupation, activity);
* ``dicionario``: long-format codebook, (column name, code) → label.

The enriched layer cleans pay and decodes the occupation, disability and
education codes; the KPI layer measures one cohort (disability code '4', the
intellectual-disability code used as a proxy for autism, with the
has-disability flag '1') per year, state, occupation label and education label.

Behaviour that looks surprising is kept on purpose because published figures
depend on it: a link matching several dictionary entries is counted once per
entry; groups are labels, so codes sharing a label merge and unmatched codes
merge under NULL; cells without a cohort row are dropped before any summary;
inactive contracts are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.amounts import parse_amount
from cohortlake.functions.cohort import code_cohort, exact_mean, ratio
from cohortlake.operators.kpis import KpiNames, cohort_kpis
from cohortlake.operators.lookups import decode, lookup
from cohortlake.sources.files import read_table

LINKS, OCCUPATIONS, CODEBOOK = "vinculos", "ocupacoes", "dicionario"

# The 17 named columns of a delivered link, in stored order.
LINK_COLUMNS = [
    "ano",
    "cbo_2002",
    "faixa_etaria",
    "faixa_remuneracao_media_sm",
    "grau_instrucao_apos_2005",
    "idade",
    "indicador_portador_deficiencia",
    "nome_deficiencia",
    "sexo",
    "sigla_uf",
    "subatividade_ibge",
    "subsetor_ibge",
    "tipo_deficiencia",
    "tipo_vinculo",
    "valor_remuneracao_media",
    "valor_remuneracao_media_sm",
    "vinculo_ativo_3112",
]
# Delivery metadata carried by raw links but not by the stored raw layer.
ARRIVAL_COLUMNS = ["arquivo", "recebido_em"]
OCCUPATION_COLUMNS = ["atividade", "cbo_2002", "descricao_atividade", "descricao_grande_area", "grande_area"]
CODEBOOK_COLUMNS = ["chave", "cobertura_temporal", "id_tabela", "nome_coluna", "valor"]

# Enriched links, in stored order.
ENRICHED_COLUMNS = [
    "ano",
    "sigla_uf",
    "salario_medio_bruto",
    "salario_medio_sm",
    "idade",
    "sexo",
    "ocupacao_codigo",
    "ocupacao_descricao",
    "cbo_grande_area",
    "deficiencia_codigo",
    "deficiencia_descricao",
    "instrucao_codigo",
    "instrucao_descricao",
    "indicador_portador_deficiencia",
    "vinculo_ativo_3112",
    "tipo_vinculo",
]

PAY_COLUMNS = {"salario_medio_bruto": "valor_remuneracao_media", "salario_medio_sm": "valor_remuneracao_media_sm"}

# Defaults of the published KPI cells.
PERIOD = "2024"
COHORT_CODE = "4"
COHORT_FLAG = "1"
CELL_DIMENSIONS = ["ano", "sigla_uf", "ocupacao_descricao", "instrucao_descricao"]
CELL_NAMES = KpiNames(
    cohort="total_vinculos_pcd_tea",
    total="total_vinculos_geral",
    share="proporcao_pcd_tea_no_total",
    mean="media_salarial_pcd_tea",
)


def read_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three delivered tables stored as Parquet under ``root``."""
    return (
        read_table(spark, root, LINKS),
        read_table(spark, root, OCCUPATIONS),
        read_table(spark, root, CODEBOOK),
    )


#: Column that stored layers are partitioned by.
YEAR_PARTITION = "particao_ano"


def year_partition(year: Column | str = "ano") -> Column:
    """A four-digit year as it is, and ``outros`` for every other text and NULL.

    Partitions can't tell an empty text from NULL, and each odd text would get files of its own, so
    stored layers keep ``ano`` as data and are partitioned by this.
    """
    year = F.col(year) if isinstance(year, str) else year
    return F.when(year.rlike(r"^[0-9]{4}\z"), year).otherwise(F.lit("outros"))


def in_cohort(code: str = "deficiencia_codigo", code_value: str = COHORT_CODE) -> Column:
    """Cohort predicate over enriched rows (use ``code='tipo_deficiencia'`` on raw links)."""
    return code_cohort(code, "indicador_portador_deficiencia", code_value=code_value, flag_value=COHORT_FLAG)


def cohort_filter(code: str = "deficiencia_codigo", code_value: str = COHORT_CODE) -> Column:
    """The cohort test for ``where``: plain equalities, which Parquet scans can use.

    In a filter a NULL comparison drops the row, exactly as :func:`in_cohort`
    counts it outside the cohort.
    """
    return (F.col(code) == F.lit(code_value)) & (F.col("indicador_portador_deficiencia") == F.lit(COHORT_FLAG))


def parse_amounts(links: DataFrame, *, strict: bool = False) -> DataFrame:
    """The 17 link columns plus both pay texts read as exact ``decimal(24,7)``."""
    return links.select(
        *LINK_COLUMNS,
        *[parse_amount(src, strict=strict, label=src).alias(dst) for dst, src in PAY_COLUMNS.items()],
    )


def lookup_occupation(links: DataFrame, occupations: DataFrame) -> DataFrame:
    """Links with the occupation's activity and broad-area labels, one row per dictionary match."""
    return lookup(
        links.select(*LINK_COLUMNS),
        occupations,
        on="cbo_2002",
        labels={"ocupacao_descricao": "descricao_atividade", "cbo_grande_area": "descricao_grande_area"},
    )


def decode_disability(links: DataFrame, codebook: DataFrame) -> DataFrame:
    """Links with the codebook label of their disability code, one row per codebook match."""
    return decode(links.select(*LINK_COLUMNS), codebook, column="tipo_deficiencia", output="deficiencia_descricao")


def decode_education(links: DataFrame, codebook: DataFrame) -> DataFrame:
    """Links with the codebook label of their education code, one row per codebook match."""
    return decode(
        links.select(*LINK_COLUMNS), codebook, column="grau_instrucao_apos_2005", output="instrucao_descricao"
    )


def enrich_links(
    links: DataFrame, occupations: DataFrame, codebook: DataFrame, *, extra: list[str] | None = None
) -> DataFrame:
    """The 16-column enriched links layer (``extra`` raw link columns are appended).

    Pay is cleaned with the fixed rule; occupation, disability and education
    codes are decoded with three left joins that keep every link and multiply
    rows for repeated dictionary keys.  The contract type is lower-cased.
    """
    extra = list(extra or [])
    parsed = links.select(
        *LINK_COLUMNS,
        *[c for c in extra if c not in LINK_COLUMNS],
        *[parse_amount(src).alias(dst) for dst, src in PAY_COLUMNS.items()],
    )
    joined = lookup(
        parsed,
        occupations,
        on="cbo_2002",
        labels={"ocupacao_descricao": "descricao_atividade", "cbo_grande_area": "descricao_grande_area"},
    )
    joined = decode(joined, codebook, column="tipo_deficiencia", output="deficiencia_descricao")
    joined = decode(joined, codebook, column="grau_instrucao_apos_2005", output="instrucao_descricao")
    return joined.select(
        "ano",
        "sigla_uf",
        "salario_medio_bruto",
        "salario_medio_sm",
        "idade",
        "sexo",
        F.col("cbo_2002").alias("ocupacao_codigo"),
        "ocupacao_descricao",
        "cbo_grande_area",
        F.col("tipo_deficiencia").alias("deficiencia_codigo"),
        "deficiencia_descricao",
        F.col("grau_instrucao_apos_2005").alias("instrucao_codigo"),
        "instrucao_descricao",
        "indicador_portador_deficiencia",
        "vinculo_ativo_3112",
        F.lower("tipo_vinculo").alias("tipo_vinculo"),
        *extra,
    )


def kpi_cells(
    enriched: DataFrame,
    *,
    period: str | None = PERIOD,
    cohort: Column | None = None,
    dims: list[str] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """KPI cells over enriched rows: counts, share and cohort mean pay per group.

    ``period=None`` keeps every year, grouped by its exact text.  The year test
    is a plain equality, so Spark pushes it into the Parquet scan (or prunes
    partitions of a year-partitioned table) before any join.
    """
    rows = enriched if period is None else enriched.where(F.col("ano") == F.lit(period))
    if period is not None and YEAR_PARTITION in enriched.columns:
        rows = rows.where(F.col(YEAR_PARTITION) == year_partition(F.lit(period)))
    return cohort_kpis(
        rows,
        dims or CELL_DIMENSIONS,
        cohort if cohort is not None else in_cohort(),
        "salario_medio_bruto",
        names=CELL_NAMES,
        keep_empty=keep_empty,
    )


# Link columns that decide a link's cell and its dictionary matches.
CODE_KEYS = ["ano", "sigla_uf", "cbo_2002", "tipo_deficiencia", "grau_instrucao_apos_2005"]
# Occupation labels an enriched row can carry, by output name.
OCCUPATION_LABELS = {"ocupacao_descricao": "descricao_atividade", "cbo_grande_area": "descricao_grande_area"}


def code_level(
    links: DataFrame,
    *,
    period: str | None = PERIOD,
    cohort_code: str = COHORT_CODE,
    extra_keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Links reduced to one row per code combination before any dictionary join.

    Keys are the year, state, the three joined codes, ``extra_keys`` and the
    cohort flag ``__c``; each row holds the link count ``__n`` and, for both
    pay columns, the sum and count of the parsed pay (``__s_<col>``,
    ``__k_<col>``).  A row is wholly in or out of the cohort, so cohort and
    other-row measures can both be finished after the joins.
    """
    rows = links if period is None else links.where(F.col("ano") == F.lit(period))
    keys = [F.col(k) for k in CODE_KEYS] + [c.alias(name) for name, c in (extra_keys or {}).items()]
    aggs = [F.count(F.lit(1)).alias("__n")]
    for out, src in PAY_COLUMNS.items():
        pay = parse_amount(src)
        aggs += [F.sum(pay).alias(f"__s_{out}"), F.count(pay).alias(f"__k_{out}")]
    cohort = in_cohort("tipo_deficiencia", code_value=cohort_code)
    return rows.groupBy(*keys, cohort.alias("__c")).agg(*aggs)


def add_up(per_code: DataFrame) -> DataFrame:
    """Rows of :func:`code_level` from several sets of links as they'd be of all these links at once."""
    measures = [c for c in per_code.columns if c == "__n" or c.startswith(("__s_", "__k_"))]
    keys = [c for c in per_code.columns if c not in measures]
    return per_code.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in measures))


def fan_out(
    per_code: DataFrame,
    occupations: DataFrame,
    codebook: DataFrame,
    *,
    occupation_labels: list[str] = ("ocupacao_descricao",),
    decode_extra: dict[str, str] | None = None,
) -> DataFrame:
    """Join code-level rows to the dictionaries exactly as :func:`enrich_links` joins links.

    Occupation labels (by output name), the disability match (its label is not
    kept, but its repeats multiply rows), the education label and any
    ``decode_extra`` (code column → output label) are added.
    """
    out = lookup(per_code, occupations, on="cbo_2002", labels={k: OCCUPATION_LABELS[k] for k in occupation_labels})
    out = decode(out, codebook, column="tipo_deficiencia", output="__d")
    out = decode(out, codebook, column="grau_instrucao_apos_2005", output="instrucao_descricao")
    for column, output in (decode_extra or {}).items():
        out = decode(out, codebook, column=column, output=output)
    return out.drop("__d")


def cohort_rows(cohort: bool = True) -> Column:
    return F.col("__c") if cohort else ~F.col("__c")


def summed_count(cohort: bool | None = True) -> Column:
    """Links of code-level rows: cohort (True), others (False) or all (None), 0 when none."""
    n = F.col("__n") if cohort is None else F.when(cohort_rows(cohort), F.col("__n"))
    return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")


def summed_mean(column: str = "salario_medio_bruto", cohort: bool = True) -> Column:
    """Exact mean of a pay column over cohort (or other) links, equal to ``avg`` over enriched rows."""
    total = F.sum(F.when(cohort_rows(cohort), F.col(f"__s_{column}")))
    count = F.coalesce(F.sum(F.when(cohort_rows(cohort), F.col(f"__k_{column}"))), F.lit(0))
    return exact_mean(total, count, scale_in=7, precision_out=28, scale_out=11)


def kpis_from_links(
    links: DataFrame,
    occupations: DataFrame,
    codebook: DataFrame,
    dims: list[str],
    *,
    period: str | None = PERIOD,
    cohort_code: str = COHORT_CODE,
    keep_empty: bool = False,
    names: KpiNames = CELL_NAMES,
    extra_keys: dict[str, Column] | None = None,
    occupation_labels: list[str] = ("ocupacao_descricao",),
    decode_extra: dict[str, str] | None = None,
    reduced: bool = False,
) -> DataFrame:
    """Cohort KPIs per ``dims`` over the enriched rows of ``links``, without building them.

    Equal to ``cohort_kpis`` over ``enrich_links`` (fan-out included): links
    are reduced to code level, only those rows meet the dictionaries, and the
    cohort mean is finished exactly from (sum, count).  ``reduced`` links are
    rows of :func:`code_level` already, for the wanted period and cohort.
    """
    per_code = add_up(links) if reduced else code_level(links, period=period, cohort_code=cohort_code, extra_keys=extra_keys)
    joined = fan_out(per_code, occupations, codebook, occupation_labels=occupation_labels,
                     decode_extra=decode_extra)
    cells = joined.groupBy(*dims).agg(
        summed_count(True).alias(names.cohort), summed_count(None).alias(names.total),
        summed_mean().alias(names.mean),
    )
    if not keep_empty:
        cells = cells.where(F.col(names.cohort) > 0)
    return cells.select(*dims, names.cohort, names.total, ratio(names.cohort, names.total).alias(names.share),
                        names.mean)


def kpi_cells_from_links(
    links: DataFrame,
    occupations: DataFrame,
    codebook: DataFrame,
    *,
    period: str | None = PERIOD,
    cohort_code: str = COHORT_CODE,
    keep_empty: bool = False,
    reduced: bool = False,
) -> DataFrame:
    """The KPI cells of ``kpi_cells(enrich_links(links, occupations, codebook))``, computed cheaper.

    Links are first reduced to one row per code combination (year, state,
    occupation, disability and education codes, cohort or not) holding the row
    count and pay sums and counts.  Only those rows meet the dictionaries, so
    the fan-out multiplies a few pre-aggregated rows instead of every link;
    sums over the fanned rows equal sums over fanned links, and the cohort mean
    is finished exactly from (sum, count), equal to ``avg``.  ``reduced`` links
    are such rows already.
    """
    return kpis_from_links(links, occupations, codebook, CELL_DIMENSIONS, period=period,
                           cohort_code=cohort_code, keep_empty=keep_empty, reduced=reduced)


def order_cells(cells: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Cells by share, highest first, then by their dimensions (NULL last)."""
    dims = dims or CELL_DIMENSIONS
    return cells.orderBy(F.desc_nulls_last(CELL_NAMES.share), *[F.asc_nulls_last(d) for d in dims])


# --- SQL statements of the same results, used to test the jobs -------------------------------------

# Exact decimal means in SQL engines whose decimal division yields doubles: the
# mean of integer units, rounded half up with integer arithmetic.
def sql_units(decimal_expr: str) -> str:
    """A decimal as an integer count of its last-place units (its text without the point)."""
    return f"CAST(replace(CAST({decimal_expr} AS VARCHAR), '.', '') AS HUGEINT)"


def sql_mean(units_sum: str, count: str, shift: int, precision: int, scale: int) -> str:
    """Mean of units (sum / count) moved ``shift`` places, rounded half up, as decimal(precision, scale)."""
    q = (
        f"(sign({units_sum}) * ((2 * abs({units_sum}) * CAST(1e{shift} AS HUGEINT) + ({count})) "
        f"// (2 * ({count}))))"
    )
    p = f"CAST(1e{scale} AS HUGEINT)"
    return (
        f"(CASE WHEN ({count}) = 0 THEN NULL ELSE CAST("
        f"(CASE WHEN {q} < 0 THEN '-' ELSE '' END) || CAST(abs({q}) // {p} AS VARCHAR) || '.' || "
        f"lpad(CAST(abs({q}) % {p} AS VARCHAR), {scale}, '0') AS DECIMAL({precision},{scale})) END)"
    )


def sql_decimal_mean(expr: str, scale_in: int, precision_out: int, *, where: str = "TRUE") -> str:
    """Exact ``avg`` of a decimal column, as Spark computes it (4 more places, half up)."""
    units = sql_units(expr)
    return sql_mean(
        f"sum(CASE WHEN {where} THEN {units} END)",
        f"count(CASE WHEN {where} THEN {expr} END)",
        4,
        precision_out,
        scale_in + 4,
    )


SQL_PAY_WELL_FORMED = r"regexp_full_match(translate({c}, ',.', '.'), '\s*[+-]?0*[0-9]{{1,16}}(\.[0-9]+)?\s*')"


def sql_pay(c: str) -> str:
    """The fixed pay rule in SQL: clean, read half up to 2 places, divide by 100 (exactly)."""
    wf = SQL_PAY_WELL_FORMED.format(c=c)
    return (
        f"(CASE WHEN {c} IS NOT NULL AND {wf} THEN CAST(CAST(trim(translate({c}, ',.', '.'), ' \t\n\r') "
        f"AS DECIMAL(18,2)) * 0.01 AS DECIMAL(24,7)) END)"
    )


PARSED_LINKS_SQL = f"""
SELECT {', '.join(LINK_COLUMNS)},
       {sql_pay('valor_remuneracao_media')} AS salario_medio_bruto,
       {sql_pay('valor_remuneracao_media_sm')} AS salario_medio_sm
FROM vinculos
"""

ENRICHED_LINKS_SQL = f"""
SELECT l.ano, l.sigla_uf, l.salario_medio_bruto, l.salario_medio_sm, l.idade, l.sexo,
       l.cbo_2002 AS ocupacao_codigo, o.descricao_atividade AS ocupacao_descricao,
       o.descricao_grande_area AS cbo_grande_area,
       l.tipo_deficiencia AS deficiencia_codigo, d.valor AS deficiencia_descricao,
       l.grau_instrucao_apos_2005 AS instrucao_codigo, e.valor AS instrucao_descricao,
       l.indicador_portador_deficiencia, l.vinculo_ativo_3112, lower(l.tipo_vinculo) AS tipo_vinculo
FROM ({PARSED_LINKS_SQL}) l
LEFT JOIN ocupacoes o ON l.cbo_2002 = o.cbo_2002
LEFT JOIN dicionario d ON l.tipo_deficiencia = d.chave AND d.nome_coluna = 'tipo_deficiencia'
LEFT JOIN dicionario e ON l.grau_instrucao_apos_2005 = e.chave AND e.nome_coluna = 'grau_instrucao_apos_2005'
"""

SQL_IN_COHORT = "coalesce(deficiencia_codigo = '4' AND indicador_portador_deficiencia = '1', FALSE)"


def sql_kpis(source: str, dims: list[str], *, where: str = "TRUE", keep_empty: bool = False,
             cohort: str = SQL_IN_COHORT, names: KpiNames = CELL_NAMES) -> str:
    """SQL of :func:`cohortlake.operators.kpis.cohort_kpis` over enriched rows."""
    dim_list = ", ".join(dims)
    having = "" if keep_empty else f"HAVING count_if({cohort}) > 0"
    return f"""
SELECT {dim_list},
       CAST(count_if({cohort}) AS BIGINT) AS {names.cohort},
       CAST(count(*) AS BIGINT) AS {names.total},
       CAST(count_if({cohort}) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS {names.share},
       {sql_decimal_mean('salario_medio_bruto', 7, 28, where=cohort)} AS {names.mean}
FROM ({source}) s
WHERE {where}
GROUP BY {dim_list}
{having}
"""


PARSE_AMOUNTS_SQL = PARSED_LINKS_SQL

LOOKUP_OCCUPATION_SQL = f"""
SELECT {', '.join('l.' + c for c in LINK_COLUMNS)},
       o.descricao_atividade AS ocupacao_descricao, o.descricao_grande_area AS cbo_grande_area
FROM vinculos l LEFT JOIN ocupacoes o ON l.cbo_2002 = o.cbo_2002
"""

DECODE_DISABILITY_SQL = f"""
SELECT {', '.join('l.' + c for c in LINK_COLUMNS)}, d.valor AS deficiencia_descricao
FROM vinculos l LEFT JOIN dicionario d ON l.tipo_deficiencia = d.chave AND d.nome_coluna = 'tipo_deficiencia'
"""

DECODE_EDUCATION_SQL = f"""
SELECT {', '.join('l.' + c for c in LINK_COLUMNS)}, d.valor AS instrucao_descricao
FROM vinculos l LEFT JOIN dicionario d
  ON l.grau_instrucao_apos_2005 = d.chave AND d.nome_coluna = 'grau_instrucao_apos_2005'
"""

ENRICH_LINKS_SQL = ENRICHED_LINKS_SQL

COHORT_KPI_CELLS_SQL = sql_kpis(ENRICHED_LINKS_SQL, CELL_DIMENSIONS, where="ano = '2024'")
