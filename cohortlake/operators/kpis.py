"""Cohort KPIs: per group, cohort rows, all rows, share and cohort mean.

One ``groupBy().agg()`` computes all four measures.  Spark plans it as a
partial aggregation on each map task followed by one shuffle on the group key,
so a skewed group (a state with a fifth of all rows) is already collapsed to
one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.cohort import count_if, mean_if, ratio


@dataclass(frozen=True)
class KpiNames:
    """Output column names of the four KPI measures."""

    cohort: str = "cohort_links"
    total: str = "all_links"
    share: str = "share"
    mean: str = "mean_pay"


def cohort_kpis(
    rows: DataFrame,
    dims: Sequence[str | Column],
    cohort: Column,
    measure: Column | str | None,
    *,
    names: KpiNames = KpiNames(),
    keep_empty: bool = False,
) -> DataFrame:
    """Count cohort and all rows per group, with share and cohort mean of ``measure``.

    NULL group values form their own group.  Groups without a cohort row are
    dropped unless ``keep_empty``; ``measure=None`` leaves out the mean.
    """
    aggs = [count_if(cohort).alias(names.cohort), F.count(F.lit(1)).alias(names.total)]
    if measure is not None:
        aggs.append(mean_if(cohort, measure).alias(names.mean))
    cells = rows.groupBy(*dims).agg(*aggs)
    if not keep_empty:
        cells = cells.where(F.col(names.cohort) > 0)
    cols = [F.col(c) for c in cells.columns if c not in (names.cohort, names.total, names.mean)]
    out = [*cols, F.col(names.cohort), F.col(names.total), ratio(names.cohort, names.total).alias(names.share)]
    if measure is not None:
        out.append(F.col(names.mean))
    return cells.select(*out)


def cohort_kpis_at_levels(
    rows: DataFrame,
    levels: Sequence[tuple[str, Sequence[str]]],
    all_dims: Sequence[str],
    cohort: Column,
    measure: Column | str,
    *,
    names: KpiNames = KpiNames(),
    level_col: str = "nivel",
) -> DataFrame:
    """KPIs for several groupings in one aggregation (SQL ``GROUPING SETS``).

    ``levels`` pairs a level name with the dimensions it groups by.  Columns not
    grouped at a level are NULL; ``level_col`` tells a rolled-up NULL from a
    real NULL value.  Every level is computed from the rows, not from a lower
    level, and groups without cohort rows are kept.
    """
    grouped = rows.groupingSets([list(dims) for _, dims in levels], *all_dims).agg(
        count_if(cohort).alias(names.cohort),
        F.count(F.lit(1)).alias(names.total),
        mean_if(cohort, measure).alias(names.mean),
        F.grouping_id(*all_dims).alias("__gid"),
    )
    return grouped.select(
        level_name(levels, all_dims).alias(level_col),
        *all_dims,
        F.col(names.cohort),
        F.col(names.total),
        ratio(names.cohort, names.total).alias(names.share),
        F.col(names.mean),
    )


def level_name(levels: Sequence[tuple[str, Sequence[str]]], all_dims: Sequence[str], gid: str = "__gid") -> Column:
    """The level name of a grouping-sets row from its ``grouping_id`` column ``gid``."""
    level = None
    for name, dims in levels:
        mask = sum(1 << (len(all_dims) - 1 - i) for i, d in enumerate(all_dims) if d not in dims)
        cond = F.col(gid) == F.lit(mask)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return level
