"""The stored layers and their refresh: raw (bronze) → enriched (silver) → KPI cells (gold).

A refresh loads whatever new deliveries landed (three incremental streaming
loads), then recomputes the enriched and KPI layers in full from the stored
raw tables.  Recomputing in full - rather than joining only new links against
the dictionaries - is what lets a dictionary entry that arrives late relabel
links loaded earlier.  The enriched layer is partitioned by year, so the KPI
query's year filter prunes every other year's files.

For the all-years KPI table, :func:`incremental_refresh` recomputes only the
years touched by new links or by dictionary entries whose codes those years
use, and replaces exactly those year partitions.  Counts and pay sums of each
delivery's links are stored by code, so links of earlier deliveries aren't read
again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlake.plans import employment as emp
from cohortlake.plans.published import CELLS_COMMENT, CELLS_TABLE, ENRICHED_COMMENT, ENRICHED_TABLE
from cohortlake.sources.tables import Lake
from cohortlake.streaming.ingest import ingest

RAW_TABLES = {
    "links": (emp.LINK_COLUMNS, "Delivered employment links, as received (17 named columns)."),
    "occupations": (emp.OCCUPATION_COLUMNS, "Occupation dictionary entries, as received."),
    "codebook": (emp.CODEBOOK_COLUMNS, "Codebook entries (column, code, label), as received."),
}
CELLS_BY_YEAR = "kpi_cells_by_year"
BUILT_FROM = "kpi_cells_built_from"


@dataclass(frozen=True)
class Landing:
    """Folders where deliveries of each raw table land as Parquet files."""

    links: str
    occupations: str
    codebook: str


def load_raw(lake: Lake, landing: Landing, *, max_files_per_trigger: int | None = None) -> int:
    """Append every not-yet-loaded delivery to the three raw tables; return the rows appended."""
    appended = 0
    for name, source in (("links", landing.links), ("occupations", landing.occupations),
                         ("codebook", landing.codebook)):
        columns, comment = RAW_TABLES[name]
        appended += ingest(lake, source, name=name, columns=columns, comment=comment,
                           max_files_per_trigger=max_files_per_trigger).rows
    return appended


def raw(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    return lake.read("bronze", "links"), lake.read("bronze", "occupations"), lake.read("bronze", "codebook")


def refresh(lake: Lake, landing: Landing, *, period: str = emp.PERIOD) -> DataFrame:
    """Load new deliveries, rebuild the enriched and KPI layers; return the stored KPI cells.

    The rows of the raw tables, which only grow, and the period are noted once
    the cells are stored.  A refresh that finds them unchanged leaves every table
    as it is; after an interrupted one they differ, and the layers are rebuilt.
    """
    load_raw(lake, landing)
    state = lake.spark.createDataFrame([(period, *(t.count() for t in raw(lake)))],
                                       "periodo string, vinculos long, ocupacoes long, dicionario long")
    if lake.exists("gold", BUILT_FROM) and lake.read("gold", BUILT_FROM).collect() == state.collect():
        return lake.read("gold", CELLS_TABLE)
    enriched = emp.enrich_links(*raw(lake)).withColumn(emp.YEAR_PARTITION, emp.year_partition())
    lake.publish(enriched, "silver", ENRICHED_TABLE, comment=ENRICHED_COMMENT, partition_by=[emp.YEAR_PARTITION])
    cells = emp.kpi_cells(lake.read("silver", ENRICHED_TABLE), period=period)
    lake.publish(cells, "gold", CELLS_TABLE, comment=CELLS_COMMENT)
    lake.publish(state, "gold", BUILT_FROM, comment="What the stored KPI cells were built from.")
    return lake.read("gold", CELLS_TABLE)


def publish_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the 2024 KPI cells to a new stored table, then refresh it from a fresh read of the inputs.

    The second write replaces the contents (never a union of both writes) and
    keeps the comment and quality tag set at creation.
    """
    lake = Lake.fresh(spark, "publish")
    for _ in range(2):
        cells = emp.kpi_cells_from_links(*emp.read_inputs(spark, root))
        lake.publish(cells, "gold", CELLS_TABLE, comment=CELLS_COMMENT)
    return lake.read("gold", CELLS_TABLE)


JOINED_CODES = ["cbo_2002", "tipo_deficiencia", "grau_instrucao_apos_2005"]
CODE_SUMS = "merged_code_sums"
MERGE_LOG = "merge_log"
#: Step of deliveries whose stored sums are in the cells.  Those merged without sums have another, so they get theirs.
MERGED = "somada"


def code_sums(links: DataFrame) -> DataFrame:
    """Counts and pay sums of stored links by year, state, joined codes and cohort."""
    per_code = emp.code_level(links, period=None, extra_keys={emp.YEAR_PARTITION: F.col(emp.YEAR_PARTITION)})
    return per_code.drop("__s_salario_medio_sm", "__k_salario_medio_sm")


def code_years(sums: DataFrame) -> DataFrame:
    """Distinct (column, code, year) of the codes links use in the three dictionary joins."""
    used = sums.unpivot([emp.YEAR_PARTITION], JOINED_CODES, "coluna", "chave")
    return used.where(F.col("chave").isNotNull()).select("coluna", "chave", emp.YEAR_PARTITION).distinct()


def changed_keys(new_occupations: DataFrame, new_codebook: DataFrame) -> DataFrame:
    """(column, code) keys that new dictionary entries can relabel."""
    occ = new_occupations.select(F.lit("cbo_2002").alias("coluna"), F.col("cbo_2002").alias("chave"))
    cb = new_codebook.where(F.col("nome_coluna").isin(*JOINED_CODES[1:])).select(
        F.col("nome_coluna").alias("coluna"), "chave"
    )
    return occ.unionByName(cb).distinct()


def affected_years(sums: DataFrame, deliveries: list[str], new_occupations: DataFrame, new_codebook: DataFrame) -> DataFrame:
    """Years of the links in ``deliveries``, and years using codes that new dictionary entries can relabel.

    ``sums`` has one row for each delivery, year and combination of codes, so its size is bounded by
    these, not by the links.
    """
    keys = changed_keys(new_occupations, new_codebook)
    relabelled = code_years(sums).join(keys, ["coluna", "chave"], "left_semi").select(emp.YEAR_PARTITION)
    return sums.where(F.col("entrega").isin(deliveries)).select(emp.YEAR_PARTITION).unionByName(relabelled).distinct()


def incremental_refresh(
    lake: Lake, delivery: str, new_links: DataFrame, new_occupations: DataFrame, new_codebook: DataFrame
) -> DataFrame:
    """Store a delivery and bring the all-years KPI cells up to date.

    The delivery replaces what was stored under its name, so a retry doubles nothing.  Only years
    whose links or labels can have changed are recomputed, in full from the stored sums of all
    deliveries; every other year's cells stay untouched.  A log tells which deliveries have reached
    the cells by their sums, so the next call also makes up for one that was stopped.  After each
    call the cells equal a full recompute.  The raw tables are apart from those of :func:`refresh`.
    """
    log = lake.create("bronze", MERGE_LOG, StructType([StructField("entrega", StringType()), StructField("etapa", StringType())]),
                      comment="Deliveries received, and deliveries whose links are in the KPI cells.")

    def note(deliveries: list[str], step: str) -> None:
        lake.spark.createDataFrame([(d, step) for d in deliveries], "entrega string, etapa string").write.insertInto(log)

    note([delivery], "recebida")
    steps = lake.read("bronze", MERGE_LOG)
    # A delivery received again after it was merged is unfinished too.
    merged, received = (F.count_if(F.col("etapa") == step) for step in (MERGED, "recebida"))
    unfinished = steps.groupBy("entrega").agg((merged < received).alias("falta")).where("falta")
    pending = sorted({delivery, *(r["entrega"] for r in unfinished.collect())})

    new_links = new_links.select(*emp.LINK_COLUMNS, emp.year_partition().alias(emp.YEAR_PARTITION))
    for name, df, parts in (("links", new_links, [emp.YEAR_PARTITION]), ("occupations", new_occupations, []), ("codebook", new_codebook, [])):
        columns, comment = RAW_TABLES[name]
        lake.replace_part(df.select(*columns, *parts), "bronze", f"merged_{name}", ("entrega", delivery), comment=comment, partition_by=parts)
    links, occupations, codebook = (lake.read("bronze", f"merged_{name}") for name in RAW_TABLES)
    for one in pending:
        lake.replace_part(code_sums(links.where(F.col("entrega") == one)), "bronze", CODE_SUMS, ("entrega", one),
                          comment="Counts and pay sums of stored links by the codes that decide their KPI cells.")
    sums = lake.read("bronze", CODE_SUMS)

    new = F.col("entrega").isin(pending)
    affected = affected_years(sums, pending, occupations.where(new), codebook.where(new))
    years = [r[0] for r in affected.collect()]  # at most one for each four-digit year
    touched = sums.where(F.col(emp.YEAR_PARTITION).isin(years)).drop("entrega", emp.YEAR_PARTITION)
    cells = emp.kpi_cells_from_links(touched, occupations, codebook, period=None, reduced=True)
    lake.publish(cells.withColumn(emp.YEAR_PARTITION, emp.year_partition()), "gold", CELLS_BY_YEAR, comment=CELLS_COMMENT,
                 partition_by=[emp.YEAR_PARTITION], only_partitions_present=True)
    note(pending, MERGED)
    return lake.read("gold", CELLS_BY_YEAR).select(*cells.columns)


def running_cohort_counts(lake: Lake, links_landing: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cohort and all links per year and state, kept current as link deliveries stream in; the stored result."""
    from cohortlake.streaming.monitors import running_counts

    running_counts(
        lake, links_landing, name="running_cohort_counts", group=["ano", "sigla_uf"],
        cohort=emp.in_cohort("tipo_deficiencia"), comment="Running cohort and total links per year and state.",
        max_files_per_trigger=max_files_per_trigger,
    )
    return lake.read("gold", "running_cohort_counts")


def monitor_deliveries(lake: Lake, links_landing: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per delivery file: rows, rows with a bad year, rows with missing or malformed pay, cohort rows."""
    from cohortlake.functions.amounts import amount_is_malformed
    from cohortlake.streaming.monitors import delivery_monitor

    pay = F.col("valor_remuneracao_media")
    measures = {
        "ano_invalido": ~F.coalesce(F.col("ano").rlike(r"^[0-9]{4}\z"), F.lit(False)),
        "pagamento_invalido": pay.isNull() | amount_is_malformed(pay),
        "coorte": emp.in_cohort("tipo_deficiencia"),
    }
    return delivery_monitor(
        lake, links_landing, name="delivery_monitor", file_col="arquivo", time_col="recebido_em",
        measures=measures, comment="Quality summary of each link delivery.",
        max_files_per_trigger=max_files_per_trigger,
    )


PUBLISH_REFRESH_SQL = emp.COHORT_KPI_CELLS_SQL
