"""KPI cells that can be published: nobody's pay can be read or worked out from them.

A mean over one or two people gives their pay away, and so does a total of which all other parts are
known.  Cells that rest on too few people are therefore withheld, and where those withheld in a state
would still be too few together, one more cell of that state is withheld with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.functions.amounts import parse_amount
from cohortlake.functions.cohort import exact_mean, ratio
from cohortlake.plans import employment as emp
from cohortlake.session import shared_folder
from cohortlake.sources.files import read_table

#: People that a published mean, and withheld ones together, must rest on.
LEAST_PEOPLE = 3
CELL = ["sigla_uf", "cbo_2002", "grau_instrucao_apos_2005"]


def pay_figures(links: DataFrame) -> DataFrame:
    """Per cell: cohort links, all links, the cohort's pay as sum and count, and the distinct people behind it.

    ``links`` are delivered links.  Repeats count in all figures but ``pessoas``, where rows equal in
    every link column are one link.  Links outside the cohort are added up before anything moves.
    """
    link = F.when(emp.in_cohort("tipo_deficiencia"), F.struct(*emp.LINK_COLUMNS))
    pay = parse_amount("valor_remuneracao_media")
    distinct = links.groupBy(*CELL, link.alias("link")).agg(F.count("*").alias("n"), F.sum(pay).alias("soma"), F.count(pay).alias("pagos"))
    cohort = F.col("link").isNotNull()
    return distinct.groupBy(*CELL).agg(
        F.coalesce(F.sum(F.when(cohort, F.col("n"))), F.lit(0)).alias("cohort_links"),
        F.sum("n").alias("all_links"),
        F.sum(F.when(cohort, F.col("soma"))).alias("soma"),
        F.coalesce(F.sum(F.when(cohort, F.col("pagos"))), F.lit(0)).alias("pagos"),
        F.count_if(cohort & (F.col("pagos") > 0)).alias("pessoas"),
    )


def _few(people: Column) -> Column:
    return (people > 0) & (people < LEAST_PEOPLE)


def withhold(cells: DataFrame) -> DataFrame:
    """Mark the cells, states and the country whose pay must be withheld: ``oculto``, ``uf_oculta``, ``pais_oculto``.

    ``cells`` has ``pessoas`` for each cell.  A state that rests on too few people is withheld with all
    its cells.  If all such states together are still too few to protect each other, the smallest other
    state is withheld too.  There, as in every other state, the smallest cell that could be shown is
    withheld where those withheld anyway are too few.  Nothing else is, so any further pay shown would
    give another away.

    The windows run over cells, states and their totals, whose number is bounded by the codes.
    """
    state = Window.partitionBy("sigla_uf")
    enough = F.col("pessoas") >= LEAST_PEOPLE
    cells = cells.withColumns({
        "na_uf": F.sum("pessoas").over(state),
        "poucas": F.sum(F.when(_few(F.col("pessoas")), F.col("pessoas")).otherwise(0)).over(state),
        "ordem": F.row_number().over(state.orderBy(F.desc(enough), "pessoas", *CELL[1:])),
    })
    everywhere = Window.partitionBy()
    by_size = Window.orderBy(F.desc(F.col("na_uf") >= LEAST_PEOPLE), "na_uf", "sigla_uf")
    states = cells.groupBy(F.col("sigla_uf").alias("uf")).agg(F.first("na_uf").alias("na_uf")).withColumnRenamed("uf", "sigla_uf")
    lone = F.sum(F.when(_few(F.col("na_uf")), F.col("na_uf")).otherwise(0)).over(everywhere)
    added = _few(lone) & (F.col("na_uf") >= LEAST_PEOPLE) & (F.row_number().over(by_size) == 1)
    states = states.select(
        F.col("sigla_uf").alias("uf"),
        (_few(F.col("na_uf")) | added).alias("uf_oculta"),
        # In the state added, people of the states too small to show help to hide its cells.
        F.when(added, lone).otherwise(0).alias("alheias"),
        _few(F.sum("na_uf").over(everywhere)).alias("pais_oculto"),
    )
    cells = cells.join(states, F.col("sigla_uf").eqNullSafe(F.col("uf")))
    covering = _few(F.col("poucas") + F.col("alheias")) & (F.col("ordem") == 1) & enough
    return cells.withColumn("oculto", _few(F.col("pessoas")) | covering)


def safe_kpi_cells(spark: SparkSession, root: str) -> DataFrame:
    """The 2024 KPI cells by code with state and national totals, without pay that would give someone's away."""
    links = read_table(spark, root, emp.LINKS).where(F.col("ano") == F.lit(emp.PERIOD))
    shared_folder(spark)
    # The rows of all three levels come from one small table.
    cells = withhold(pay_figures(links)).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("cohort_links", "all_links", "soma", "pagos")]
    states = cells.groupBy("sigla_uf").agg(*sums, F.first("uf_oculta").alias("oculto"))
    country = cells.agg(*sums, F.first("pais_oculto").alias("oculto")).where("all_links > 0")
    levels = None
    for name, rows in (("celula", cells), ("uf", states), ("pais", country)):
        codes = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in CELL]
        mean = exact_mean(F.col("soma").cast("decimal(34,7)"), F.col("pagos"), scale_in=7, precision_out=28, scale_out=11)
        part = rows.where((F.col("cohort_links") > 0) | F.lit(name == "pais")).select(
            F.lit(name).alias("nivel"), *codes, "cohort_links", "all_links", ratio("cohort_links", "all_links").alias("share"),
            F.when(~F.col("oculto"), mean).alias("mean_pay"), "oculto",
        )
        levels = part if levels is None else levels.unionByName(part)
    return levels
