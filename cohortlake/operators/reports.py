"""Reports built on top of KPI cells: regional summaries, headline, rankings.

All of these read the (small) table of KPI cells, never the fact rows, so they
stay cheap however large the fact table grows.  Rankings that need one order
per group use a window partitioned by the group; ``row_number() <= k`` filters
let Spark apply a partial per-group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.cohort import ratio, ratio_or_zero
from cohortlake.functions.text import grouped_number, percent_text


def summarize(
    cells: DataFrame,
    by: Sequence[str],
    *,
    cohort: str,
    total: str,
    mean: str,
    out_cohort: str = "total_tea",
    out_total: str = "total_geral",
    out_mean: str = "media_salarial_tea",
) -> DataFrame:
    """Per group: summed cohort and total counts, and the unweighted mean of cell means.

    Each cell weighs the same in the mean whatever its size, and NULL cell
    means are skipped; a decimal(p,s) mean becomes decimal(p+4,s+4).
    """
    return cells.groupBy(*by).agg(
        F.sum(cohort).alias(out_cohort),
        F.sum(total).alias(out_total),
        F.avg(mean).alias(out_mean),
    )


def headline(
    summary: DataFrame,
    *,
    cohort: str = "total_tea",
    total: str = "total_geral",
    mean: str = "media_salarial_tea",
    share: str = "proporcao_geral",
) -> DataFrame:
    """One row of national figures from a regional summary.

    Counts are summed (0 when there are no regions), the share is a ratio of
    sums (0.0 when the total is 0) and the mean is the unweighted mean of the
    regional means.  A global aggregate returns exactly one row even on empty
    input.
    """
    agg = summary.agg(
        F.coalesce(F.sum(cohort), F.lit(0)).cast("bigint").alias(cohort),
        F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias(total),
        F.avg(mean).alias(mean),
    )
    return agg.select(cohort, total, ratio_or_zero(cohort, total).alias(share), mean)


def headline_text(
    headline_row: DataFrame,
    *,
    share: str = "proporcao_geral",
    cohort: str = "total_tea",
    mean: str = "media_salarial_tea",
) -> DataFrame:
    """Add report strings: percent ('60.00%'), grouped count ('1,413'), money ('1,960.79')."""
    return headline_row.withColumns(
        {
            "proporcao_texto": percent_text(share, 2),
            "total_tea_texto": grouped_number(cohort, 0),
            "media_salarial_texto": grouped_number(mean, 2),
        }
    )


def rank_by_share(
    summary: DataFrame,
    *,
    key: str = "sigla_uf",
    cohort: str = "total_tea",
    total: str = "total_geral",
    percent: str = "proporcao",
    display_names: bool = False,
) -> DataFrame:
    """Regions by cohort percent of links, highest first (ties by key, NULL last).

    The percent divides before multiplying by 100.  ``display_names`` renames
    the columns for a report table.
    """
    out = summary.select(
        key, (ratio(cohort, total) * F.lit(100.0)).alias(percent), cohort
    ).orderBy(F.desc_nulls_last(percent), F.asc_nulls_last(key))
    if display_names:
        out = out.withColumnsRenamed({key: "UF", percent: "Proporção (%)", cohort: "Total TEA"})
    return out


def _order(count: str, labels: Sequence[str], *, ascending: bool) -> list[Column]:
    first = F.asc_nulls_last(count) if ascending else F.desc_nulls_last(count)
    return [first, *[F.asc_nulls_last(c) for c in labels]]


def top_cells(cells: DataFrame, *, count: str, labels: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` cells with the highest ``count``; ties by labels ascending, NULL last.

    Cells are not regrouped, so a label pair can repeat across regions.  Spark
    plans the sort-and-limit as a top-k per partition, with no full sort.
    """
    return cells.orderBy(*_order(count, labels, ascending=False)).limit(k).select(*labels, count)


def chart_order(top: DataFrame, *, count: str, labels: Sequence[str], position: str = "posicao") -> DataFrame:
    """Re-sort a top-k selection ascending (smallest first) and number the rows from 1.

    The window has no partition, which is fine because the input is a top-k
    result of at most ``k`` rows.
    """
    w = Window.orderBy(*_order(count, labels, ascending=True))
    return top.select(F.row_number().over(w).alias(position), *labels, count).orderBy(position)


def top_per_group(
    cells: DataFrame,
    *,
    group: Sequence[str],
    count: str,
    labels: Sequence[str],
    k: int = 3,
    position: str = "posicao",
) -> DataFrame:
    """For each group, the ``k`` cells with the highest ``count`` and their 1-based place."""
    w = Window.partitionBy(*group).orderBy(*_order(count, labels, ascending=False))
    ranked = cells.select(*group, F.row_number().over(w).alias(position), *labels, count)
    return ranked.where(F.col(position) <= k)


def rank_within(
    cells: DataFrame, *, group: Sequence[str], by: str, position: str = "posicao"
) -> DataFrame:
    """Every row with its competition rank (1 + rows strictly higher) by ``by`` inside its group."""
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(by))
    return cells.withColumn(position, F.rank().over(w))


def regroup_top(
    cells: DataFrame, *, by: str, count: str, k: int = 10
) -> DataFrame:
    """Sum ``count`` per ``by`` label over all cells and keep the ``k`` largest (ties by label, NULL last)."""
    summed = cells.groupBy(by).agg(F.sum(count).alias(count))
    return summed.orderBy(F.desc_nulls_last(count), F.asc_nulls_last(by)).limit(k)
