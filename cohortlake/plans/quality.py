"""Data-quality jobs over the delivered tables, each taking ``(spark, root)``.

They explain the published figures rather than change them: repeated and
re-sent links, labels that only look alike, dictionary keys that multiply
links, codes nothing decodes, pay texts the fixed rule misreads, and
deliveries that arrived after newer data.  Each ``*_SQL`` constant states the
same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.functions.times import utc_timestamp
from cohortlake.operators import quality as q
from cohortlake.operators.lookups import decode_many
from cohortlake.plans import employment as emp
from cohortlake.sources.tables import Lake

PAY_TEXTS = ["valor_remuneracao_media", "valor_remuneracao_media_sm"]
CODED_WITH_CODEBOOK = ["tipo_deficiencia", "grau_instrucao_apos_2005", "faixa_etaria", "faixa_remuneracao_media_sm", "sexo"]
DECODED_COLUMNS = [
    "tipo_deficiencia",
    "grau_instrucao_apos_2005",
    "faixa_etaria",
    "faixa_remuneracao_media_sm",
    "sexo",
    "indicador_portador_deficiencia",
    "vinculo_ativo_3112",
]
JOINED_CODES = ["cbo_2002", "tipo_deficiencia", "grau_instrucao_apos_2005"]
LINKS_TABLE_ID = "microdados_vinculos"
FOUR_DIGITS = r"^[0-9]{4}\z"


def dedupe_links(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per distinct 17-column link value with its copies and first arrival; return it."""
    links, _, _ = emp.read_inputs(spark, root)
    unique = q.collapse_copies(links, emp.LINK_COLUMNS, time_col="recebido_em")
    lake = Lake.fresh(spark, "dedupe")
    lake.publish(unique, "bronze", "links_unique", comment="Delivered links with repeated rows collapsed.")
    return lake.read("bronze", "links_unique")


def redelivered_links(spark: SparkSession, root: str) -> DataFrame:
    """Link values delivered in two or more files, with file count and first and last arrival."""
    links, _, _ = emp.read_inputs(spark, root)
    return q.redeliveries(links, emp.LINK_COLUMNS, file_col="arquivo", time_col="recebido_em")


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Labels differing only by case, surrounding blanks or Unicode form, per source column."""
    links, occupations, codebook = emp.read_inputs(spark, root)
    return q.label_variants(
        [
            ("ocupacoes.descricao_atividade", occupations, "descricao_atividade"),
            ("ocupacoes.descricao_grande_area", occupations, "descricao_grande_area"),
            ("dicionario.valor", codebook, "valor"),
            ("vinculos.tipo_vinculo", links, "tipo_vinculo"),
        ]
    )


def occupation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Occupation codes whose entries disagree on the broad area or its code's first digit."""
    _, occupations, _ = emp.read_inputs(spark, root)
    return q.code_prefix_conflicts(
        occupations, code="cbo_2002", area_label="descricao_grande_area", area_code="grande_area"
    )


OCCUPATION_ORDER = ["recebido_em", "descricao_atividade", "descricao_grande_area", "grande_area"]
OCCUPATION_KEYS = ["cbo_2002", "atividade"]


def current_occupations(occupations: DataFrame) -> DataFrame:
    """One entry per (occupation, activity): the latest arrival, ties by greatest descriptions."""
    cur = q.latest_per_key(occupations, OCCUPATION_KEYS, OCCUPATION_ORDER)
    return cur.select(*OCCUPATION_KEYS, "descricao_atividade", "descricao_grande_area", "grande_area", "recebido_em")


def upsert_occupations(spark: SparkSession, root: str, cutoff: str = "2025-06-30 23:59:59") -> DataFrame:
    """Merge occupation deliveries into a stored current dictionary; return it.

    Entries received by ``cutoff`` are merged first, the rest second, and the
    second delivery is merged again to show that a repeated merge changes
    nothing.  Each merge reads the current table, keeps the latest entry per
    key, cuts the lineage with a checkpoint and replaces the table.
    """
    _, occupations, _ = emp.read_inputs(spark, root)
    at = utc_timestamp(cutoff)
    deliveries = [
        occupations.where(F.col("recebido_em") <= at),
        occupations.where(F.col("recebido_em") > at),
    ]
    deliveries.append(deliveries[-1])
    lake = Lake.fresh(spark, "occupations")
    comment = "Current occupation dictionary: one entry per occupation and activity, latest arrival wins."
    current = current_occupations(occupations.limit(0))
    lake.create("silver", "occupations_current", current.schema, comment=comment)
    for delivery in deliveries:
        merged = q.merge_latest(lake.read("silver", "occupations_current"), delivery, OCCUPATION_KEYS, OCCUPATION_ORDER)
        lake.publish(current_occupations(merged).checkpoint(), "silver", "occupations_current", comment=comment)
    return lake.read("silver", "occupations_current")


def latest_codebook_of(codebook: DataFrame, table_id: str = LINKS_TABLE_ID) -> DataFrame:
    """One label per (column, code) of one table's code lists: latest arrival, ties by greatest label."""
    scoped = codebook.where(F.col("id_tabela") == F.lit(table_id))
    cur = q.latest_per_key(scoped, ["nome_coluna", "chave"], ["recebido_em", "valor", "cobertura_temporal"])
    return cur.select("nome_coluna", "chave", "valor", "cobertura_temporal", "recebido_em")


def latest_codebook(spark: SparkSession, root: str) -> DataFrame:
    """The unique current codebook of the links table."""
    _, _, codebook = emp.read_inputs(spark, root)
    return latest_codebook_of(codebook)


def decode_links_unique(spark: SparkSession, root: str) -> DataFrame:
    """Every link decoded on its seven coded columns with one current label per code (no fan-out)."""
    links, _, codebook = emp.read_inputs(spark, root)
    return decode_many(links.select(*emp.LINK_COLUMNS), latest_codebook_of(codebook), DECODED_COLUMNS)


def late_links(spark: SparkSession, root: str) -> DataFrame:
    """Per file and year, link rows that arrived after rows of a newer year."""
    links, _, _ = emp.read_inputs(spark, root)
    dated = links.where(F.col("ano").rlike(FOUR_DIGITS))
    newest = q.newest_before(dated, time_col="recebido_em", value_col="ano", out="ano_mais_novo")
    per_file = dated.groupBy("arquivo", "ano", "recebido_em").agg(F.count(F.lit(1)).alias("linhas"))
    late = per_file.join(newest, "recebido_em").where(F.col("ano_mais_novo") > F.col("ano"))
    return late.select("arquivo", "ano", "recebido_em", "ano_mais_novo", "linhas")


def _known_codes(occupations: DataFrame, codebook: DataFrame, columns: list[str]) -> DataFrame:
    occ = occupations.select(F.lit("cbo_2002").alias("coluna"), F.col("cbo_2002").alias("codigo"))
    cb = codebook.where(F.col("nome_coluna").isin(*columns)).select(
        F.col("nome_coluna").alias("coluna"), F.col("chave").alias("codigo")
    )
    return occ.unionByName(cb)


def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes used by links that no dictionary entry decodes, with rows and distinct years."""
    links, occupations, codebook = emp.read_inputs(spark, root)
    usage = q.code_usage(links, ["cbo_2002", *CODED_WITH_CODEBOOK], extra=["ano"])
    return q.unmatched_codes(usage, _known_codes(occupations, codebook, CODED_WITH_CODEBOOK))


def dictionary_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary keys with several entries and how many extra enriched rows they cause."""
    links, occupations, codebook = emp.read_inputs(spark, root)
    usage = q.code_usage(links, JOINED_CODES)
    occ = occupations.select(F.lit("cbo_2002").alias("coluna"), F.col("cbo_2002").alias("chave"))
    cb = codebook.where(F.col("nome_coluna").isin(*JOINED_CODES[1:])).select(
        F.col("nome_coluna").alias("coluna"), "chave"
    )
    return q.fanout_keys(occ, usage, name="ocupacoes").unionByName(q.fanout_keys(cb, usage, name="dicionario"))


def enrichment_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per year: delivered link rows, enriched rows and their ratio.

    Enriched rows are counted without building them: a link contributes the
    product of its matches in the three dictionaries (1 when unmatched), so the
    audit costs one aggregation however much the joins multiply rows.
    """
    links, occupations, codebook = emp.read_inputs(spark, root)

    def matches(entries: DataFrame, name: str) -> DataFrame:
        return entries.groupBy("__k").agg(F.count(F.lit(1)).alias(name))

    occ = matches(occupations.select(F.col("cbo_2002").alias("__k")), "__n_occ")
    dis = matches(
        codebook.where(F.col("nome_coluna") == "tipo_deficiencia").select(F.col("chave").alias("__k")), "__n_dis"
    )
    edu = matches(
        codebook.where(F.col("nome_coluna") == "grau_instrucao_apos_2005").select(F.col("chave").alias("__k")),
        "__n_edu",
    )
    rows = links.select("ano", "cbo_2002", "tipo_deficiencia", "grau_instrucao_apos_2005")
    for side, code, n in ((occ, "cbo_2002", "__n_occ"), (dis, "tipo_deficiencia", "__n_dis"),
                          (edu, "grau_instrucao_apos_2005", "__n_edu")):
        rows = rows.join(side, rows[code] == side["__k"], "left").drop("__k").fillna(1, [n])
    per_year = rows.groupBy("ano").agg(
        F.count(F.lit(1)).alias("vinculos_linhas"),
        F.sum(F.col("__n_occ") * F.col("__n_dis") * F.col("__n_edu")).cast("bigint").alias("enriquecidas_linhas"),
    )
    return per_year.withColumn("fator", F.col("enriquecidas_linhas") / F.col("vinculos_linhas"))


def amount_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per pay column and written format."""
    links, _, _ = emp.read_inputs(spark, root)
    return q.amount_format_profile(links, PAY_TEXTS)


def amount_validation(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every malformed pay text per column with its rows; ``strict`` raises when any exists."""
    links, _, _ = emp.read_inputs(spark, root)
    return q.check_amounts(links, PAY_TEXTS, strict=strict)


def quarantine_links(spark: SparkSession, root: str) -> DataFrame:
    """Store accepted links and quarantined ones (malformed pay, with the reason); return the quarantine.

    The two predicates are complementary and never NULL, so every delivered
    row lands in exactly one table.
    """
    links, _, _ = emp.read_inputs(spark, root)
    tagged = links.select(*emp.LINK_COLUMNS, *emp.ARRIVAL_COLUMNS, q.quarantine_reason(PAY_TEXTS).alias("motivo"))
    lake = Lake.fresh(spark, "quarantine")
    lake.publish(
        tagged.where(F.col("motivo").isNull()).select(*emp.LINK_COLUMNS),
        "bronze", "links", comment="Delivered links whose pay texts are readable.",
    )
    lake.publish(
        tagged.where(F.col("motivo").isNotNull()),
        "bronze", "links_quarantine", comment="Delivered links held back for malformed pay text, with the reason.",
    )
    return lake.read("bronze", "links_quarantine")


def late_dictionary_relabel(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary entries that arrived after links using their code, and how many earlier links they relabel."""
    links, occupations, codebook = emp.read_inputs(spark, root)
    usage = q.code_usage(links, JOINED_CODES, extra=["recebido_em"]).withColumnRenamed("codigo", "chave")
    entries = occupations.select(
        F.lit("ocupacoes").alias("fonte"), F.lit("cbo_2002").alias("coluna"), F.col("cbo_2002").alias("chave"),
        F.col("descricao_atividade").alias("valor"), "recebido_em",
    ).unionByName(
        codebook.where(F.col("nome_coluna").isin(*JOINED_CODES[1:])).select(
            F.lit("dicionario").alias("fonte"), F.col("nome_coluna").alias("coluna"), "chave", "valor", "recebido_em"
        )
    )
    counted = q.count_earlier(entries, usage, keys=["coluna", "chave"], time_col="recebido_em", out="links_anteriores")
    return counted.where(F.col("links_anteriores") > 0)


# --- the same results in SQL -------------------------------------------------------------------------

_L17 = ", ".join(emp.LINK_COLUMNS)

DEDUPE_LINKS_SQL = f"""
SELECT {_L17}, CAST(count(*) AS BIGINT) AS copias, min(recebido_em) AS primeiro_recebido
FROM vinculos GROUP BY {_L17}
"""

REDELIVERED_LINKS_SQL = f"""
SELECT {_L17}, CAST(count(DISTINCT arquivo) AS BIGINT) AS arquivos,
       min(recebido_em) AS primeiro_recebido, max(recebido_em) AS ultimo_recebido
FROM vinculos GROUP BY {_L17} HAVING count(DISTINCT arquivo) >= 2
"""

LABEL_VARIANTS_SQL = """
WITH t AS (
  SELECT 'ocupacoes.descricao_atividade' AS fonte, descricao_atividade AS variante FROM ocupacoes
  UNION ALL SELECT 'ocupacoes.descricao_grande_area', descricao_grande_area FROM ocupacoes
  UNION ALL SELECT 'dicionario.valor', valor FROM dicionario
  UNION ALL SELECT 'vinculos.tipo_vinculo', tipo_vinculo FROM vinculos),
c AS (
  SELECT fonte, lower(trim(nfc_normalize(variante))) AS forma_normal, variante, CAST(count(*) AS BIGINT) AS linhas
  FROM t WHERE variante IS NOT NULL GROUP BY fonte, variante)
SELECT fonte, forma_normal, variante, linhas FROM (
  SELECT *, count(*) OVER (PARTITION BY fonte, forma_normal) AS n FROM c) x
WHERE n >= 2
"""

OCCUPATION_CONFLICTS_SQL = """
SELECT cbo_2002, CAST(count(DISTINCT descricao_grande_area) AS BIGINT) AS areas,
       CAST(count(DISTINCT grande_area) AS BIGINT) AS codigos_area,
       CAST(count_if(NOT coalesce(grande_area = substr(cbo_2002, 1, 1), FALSE)) AS BIGINT) AS fora_do_prefixo
FROM ocupacoes GROUP BY cbo_2002
HAVING count(DISTINCT descricao_grande_area) > 1 OR count(DISTINCT grande_area) > 1
    OR count_if(NOT coalesce(grande_area = substr(cbo_2002, 1, 1), FALSE)) > 0
"""

UPSERT_OCCUPATIONS_SQL = """
SELECT cbo_2002, atividade, descricao_atividade, descricao_grande_area, grande_area, recebido_em FROM (
  SELECT *, row_number() OVER (PARTITION BY cbo_2002, atividade ORDER BY recebido_em DESC,
         descricao_atividade DESC NULLS LAST, descricao_grande_area DESC NULLS LAST, grande_area DESC NULLS LAST) AS r
  FROM ocupacoes) x
WHERE r = 1
"""

LATEST_CODEBOOK_SQL = f"""
SELECT nome_coluna, chave, valor, cobertura_temporal, recebido_em FROM (
  SELECT *, row_number() OVER (PARTITION BY nome_coluna, chave ORDER BY recebido_em DESC,
         valor DESC NULLS LAST, cobertura_temporal DESC NULLS LAST) AS r
  FROM dicionario WHERE id_tabela = '{LINKS_TABLE_ID}') x
WHERE r = 1
"""

DECODE_LINKS_UNIQUE_SQL = (
    f"WITH cb AS ({LATEST_CODEBOOK_SQL}) SELECT {', '.join('l.' + c for c in emp.LINK_COLUMNS)}, "
    + ", ".join(f"d{i}.valor AS {c}_descricao" for i, c in enumerate(DECODED_COLUMNS))
    + " FROM vinculos l "
    + " ".join(
        f"LEFT JOIN cb d{i} ON d{i}.nome_coluna = '{c}' AND l.{c} = d{i}.chave" for i, c in enumerate(DECODED_COLUMNS)
    )
)

LATE_LINKS_SQL = """
WITH f AS (SELECT * FROM vinculos WHERE regexp_full_match(ano, '[0-9]{4}')),
t AS (SELECT recebido_em, max(ano) AS m FROM f GROUP BY recebido_em),
nb AS (SELECT recebido_em, max(m) OVER (ORDER BY recebido_em ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS ano_mais_novo FROM t)
SELECT arquivo, ano, recebido_em, ano_mais_novo, CAST(count(*) AS BIGINT) AS linhas
FROM f JOIN nb USING (recebido_em)
WHERE ano_mais_novo > ano
GROUP BY arquivo, ano, recebido_em, ano_mais_novo
"""

_CODEBOOK_LIST = ", ".join(f"'{c}'" for c in CODED_WITH_CODEBOOK)

UNMATCHED_CODES_SQL = f"""
WITH u AS (
  UNPIVOT (SELECT ano, cbo_2002, {', '.join(CODED_WITH_CODEBOOK)} FROM vinculos)
  ON cbo_2002, {', '.join(CODED_WITH_CODEBOOK)} INTO NAME coluna VALUE codigo),
k AS (
  SELECT 'cbo_2002' AS coluna, cbo_2002 AS codigo FROM ocupacoes
  UNION SELECT nome_coluna, chave FROM dicionario WHERE nome_coluna IN ({_CODEBOOK_LIST}))
SELECT coluna, codigo, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT ano) AS BIGINT) AS anos
FROM u WHERE codigo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k WHERE k.coluna = u.coluna AND k.codigo = u.codigo)
GROUP BY coluna, codigo
"""

DICTIONARY_FANOUT_SQL = """
WITH e AS (
  SELECT 'ocupacoes' AS dicionario_nome, 'cbo_2002' AS coluna, cbo_2002 AS chave FROM ocupacoes
  UNION ALL SELECT 'dicionario', nome_coluna, chave FROM dicionario
  WHERE nome_coluna IN ('tipo_deficiencia', 'grau_instrucao_apos_2005')),
r AS (SELECT dicionario_nome, coluna, chave, count(*) AS entradas FROM e GROUP BY ALL HAVING count(*) > 1),
u AS (
  SELECT coluna, codigo, count(*) AS linhas FROM (
    UNPIVOT (SELECT cbo_2002, tipo_deficiencia, grau_instrucao_apos_2005 FROM vinculos)
    ON cbo_2002, tipo_deficiencia, grau_instrucao_apos_2005 INTO NAME coluna VALUE codigo) x
  GROUP BY coluna, codigo)
SELECT r.dicionario_nome, r.coluna, r.chave, CAST(r.entradas AS BIGINT) AS entradas,
       CAST(coalesce(u.linhas, 0) AS BIGINT) AS linhas,
       CAST(coalesce(u.linhas, 0) * (r.entradas - 1) AS BIGINT) AS linhas_extra
FROM r LEFT JOIN u ON r.coluna = u.coluna AND r.chave = u.codigo
"""

ENRICHMENT_ROW_AUDIT_SQL = f"""
WITH v AS (SELECT ano, count(*) AS n FROM vinculos GROUP BY ano),
e AS (SELECT ano, count(*) AS n FROM ({emp.ENRICHED_LINKS_SQL}) x GROUP BY ano)
SELECT v.ano, CAST(v.n AS BIGINT) AS vinculos_linhas, CAST(e.n AS BIGINT) AS enriquecidas_linhas,
       CAST(e.n AS DOUBLE) / CAST(v.n AS DOUBLE) AS fator
FROM v JOIN e ON v.ano IS NOT DISTINCT FROM e.ano
"""

_BODY = "regexp_replace(trim(valor), '^-', '')"

AMOUNT_FORMAT_PROFILE_SQL = f"""
WITH t AS (
  SELECT 'valor_remuneracao_media' AS coluna, valor_remuneracao_media AS valor FROM vinculos
  UNION ALL SELECT 'valor_remuneracao_media_sm', valor_remuneracao_media_sm FROM vinculos)
SELECT coluna,
       CASE WHEN valor IS NULL THEN 'nulo'
            WHEN {_BODY} = '' THEN 'vazio'
            WHEN regexp_full_match({_BODY}, '[0-9]+') THEN 'inteiro'
            WHEN regexp_full_match({_BODY}, '[0-9]+\\.[0-9]{{2}}') THEN 'ponto_2'
            WHEN regexp_full_match({_BODY}, '[0-9]+\\.[0-9]') THEN 'ponto_1'
            WHEN regexp_full_match({_BODY}, '[0-9]+,[0-9]{{2}}') THEN 'virgula_2'
            WHEN regexp_full_match({_BODY}, '[0-9]{{1,3}}(\\.[0-9]{{3}})+,[0-9]{{2}}') THEN 'milhar_virgula'
            WHEN regexp_full_match({_BODY}, '[0-9]{{1,3}}(,[0-9]{{3}})+\\.[0-9]{{2}}') THEN 'milhar_ponto'
            ELSE 'outro' END AS formato,
       CAST(count(*) AS BIGINT) AS linhas
FROM t GROUP BY ALL
"""


def _sql_malformed(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {emp.SQL_PAY_WELL_FORMED.format(c=c)})"


AMOUNT_VALIDATION_SQL = f"""
WITH t AS (
  SELECT 'valor_remuneracao_media' AS coluna, valor_remuneracao_media AS valor FROM vinculos
  UNION ALL SELECT 'valor_remuneracao_media_sm', valor_remuneracao_media_sm FROM vinculos)
SELECT coluna, valor, CAST(count(*) AS BIGINT) AS linhas FROM t WHERE {_sql_malformed('valor')} GROUP BY coluna, valor
"""

QUARANTINE_LINKS_SQL = f"""
SELECT * FROM (
  SELECT {_L17}, arquivo, recebido_em,
         CASE WHEN {_sql_malformed('valor_remuneracao_media')} AND {_sql_malformed('valor_remuneracao_media_sm')}
              THEN 'ambos'
              WHEN {_sql_malformed('valor_remuneracao_media')} THEN 'valor_remuneracao_media'
              WHEN {_sql_malformed('valor_remuneracao_media_sm')} THEN 'valor_remuneracao_media_sm' END AS motivo
  FROM vinculos) x
WHERE motivo IS NOT NULL
"""

LATE_DICTIONARY_RELABEL_SQL = """
WITH e AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT 'ocupacoes' AS fonte, 'cbo_2002' AS coluna, cbo_2002 AS chave, descricao_atividade AS valor, recebido_em
    FROM ocupacoes
    UNION ALL
    SELECT 'dicionario', nome_coluna, chave, valor, recebido_em FROM dicionario
    WHERE nome_coluna IN ('tipo_deficiencia', 'grau_instrucao_apos_2005')) y),
u AS (
  SELECT coluna, codigo, recebido_em, count(*) AS n FROM (
    UNPIVOT (SELECT recebido_em, cbo_2002, tipo_deficiencia, grau_instrucao_apos_2005 FROM vinculos)
    ON cbo_2002, tipo_deficiencia, grau_instrucao_apos_2005 INTO NAME coluna VALUE codigo) x
  GROUP BY ALL)
SELECT e.fonte, e.coluna, e.chave, e.valor, e.recebido_em, CAST(sum(u.n) AS BIGINT) AS links_anteriores
FROM e JOIN u ON u.coluna = e.coluna AND u.codigo = e.chave AND u.recebido_em < e.recebido_em
GROUP BY e.id, e.fonte, e.coluna, e.chave, e.valor, e.recebido_em
"""


def canonical_state(col: str = "sigla_uf"):
    """A state code in canonical form: blanks trimmed, upper case."""
    return F.upper(F.trim(F.col(col)))


def state_code_variants(spark: SparkSession, root: str) -> DataFrame:
    """State codes written in several ways (case, blanks), with rows per raw variant.

    Every regional report groups by the raw code, so each variant splits its
    state; this lists the splits and their sizes.
    """
    links, _, _ = emp.read_inputs(spark, root)
    raw = links.where(F.col("sigla_uf").isNotNull()).groupBy("sigla_uf").agg(F.count(F.lit(1)).alias("linhas"))
    forms = raw.select(canonical_state().alias("forma_normal"), F.col("sigla_uf").alias("variante"), "linhas")
    per_form = Window.partitionBy("forma_normal")
    return forms.withColumn("__n", F.count(F.lit(1)).over(per_form)).where(F.col("__n") >= 2).drop("__n")


STATE_CODE_VARIANTS_SQL = """
SELECT forma_normal, variante, linhas FROM (
  SELECT upper(trim(sigla_uf)) AS forma_normal, sigla_uf AS variante, CAST(count(*) AS BIGINT) AS linhas,
         count(*) OVER (PARTITION BY upper(trim(sigla_uf))) AS n
  FROM vinculos WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf) x
WHERE n >= 2
"""
