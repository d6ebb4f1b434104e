"""Data-quality operators for delivered records and their dictionaries.

Every operator aggregates before it shuffles: copies collapse map-side, codes
are counted per arrival time before being compared, and per-key ordering only
ever runs over those pre-aggregated rows, whose number is bounded by keys times
deliveries rather than by the fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.amounts import amount_format, amount_is_malformed
from cohortlake.functions.text import normal_form


def collapse_copies(
    rows: DataFrame, cols: Sequence[str], *, time_col: str, copies: str = "copias", first: str = "primeiro_recebido"
) -> DataFrame:
    """One row per distinct value of ``cols`` (NULL equal to NULL) with its number of copies and first arrival."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies), F.min(time_col).alias(first))


def redeliveries(
    rows: DataFrame,
    cols: Sequence[str],
    *,
    file_col: str,
    time_col: str,
    files: str = "arquivos",
    first: str = "primeiro_recebido",
    last: str = "ultimo_recebido",
) -> DataFrame:
    """Values of ``cols`` found in at least two distinct files, with file count and first/last arrival.

    Rows move once, dealt out by their values; counting per file and then per
    value needs no further shuffle.
    """
    per_file = rows.repartition(*cols).groupBy(*cols, file_col).agg(F.min(time_col).alias("__first"), F.max(time_col).alias("__last"))
    per_value = per_file.groupBy(*cols).agg(
        F.count(F.lit(1)).alias(files), F.min("__first").alias(first), F.max("__last").alias(last)
    )
    return per_value.where(F.col(files) >= 2)


def label_variants(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Raw label variants that share one normal form (NFC, trimmed, lower-cased) within a source.

    ``sources`` lists (name, DataFrame, column).  Texts are counted first, so
    the normal form is computed once per distinct text.
    """
    counted = None
    for name, df, col in sources:
        part = (
            df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("variante"))
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select(F.lit(name).alias("fonte"), "variante", "linhas")
        )
        counted = part if counted is None else counted.unionByName(part)
    normal = counted.withColumn("forma_normal", normal_form("variante"))
    per_form = Window.partitionBy("fonte", "forma_normal")
    return (
        normal.withColumn("__variants", F.count(F.lit(1)).over(per_form))
        .where(F.col("__variants") >= 2)
        .select("fonte", "forma_normal", "variante", "linhas")
    )


def code_prefix_conflicts(
    dictionary: DataFrame, *, code: str, area_label: str, area_code: str
) -> DataFrame:
    """Codes whose entries disagree on the area label or area code, or whose area code is not the code's first character."""
    outside = ~F.coalesce(F.col(area_code) == F.substring(F.col(code), 1, 1), F.lit(False))
    per_code = dictionary.groupBy(code).agg(
        F.count_distinct(area_label).alias("areas"),
        F.count_distinct(area_code).alias("codigos_area"),
        F.count(F.when(outside, F.lit(1))).alias("fora_do_prefixo"),
    )
    return per_code.where((F.col("areas") > 1) | (F.col("codigos_area") > 1) | (F.col("fora_do_prefixo") > 0))


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], rest: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by ``order`` (lexicographic, NULL lowest), carrying ``rest``.

    A ``max`` over a struct is an ordinary aggregate, so it combines map-side
    and a key with many versions never gathers its rows in one place.
    """
    winner = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("__w")
    return rows.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in [*order, *rest]])


def merge_latest(
    current: DataFrame, delivery: DataFrame, keys: Sequence[str], order: Sequence[str], rest: Sequence[str] = ()
) -> DataFrame:
    """Upsert a delivery into a current table: per key the latest row wins (idempotent, order-free)."""
    cols = [*keys, *order, *rest]
    return latest_per_key(current.select(*cols).unionByName(delivery.select(*cols)), keys, order, rest)


def code_usage(rows: DataFrame, columns: Sequence[str], *, extra: Sequence[str] = ()) -> DataFrame:
    """Long form (coluna, codigo, extra..., linhas): rows per non-NULL code of each column."""
    long = rows.unpivot(list(extra), list(columns), "coluna", "codigo").where(F.col("codigo").isNotNull())
    return long.groupBy("coluna", "codigo", *extra).agg(F.count(F.lit(1)).alias("linhas"))


def unmatched_codes(usage: DataFrame, known: DataFrame) -> DataFrame:
    """Codes in ``usage`` (coluna, codigo, ano, linhas) without an entry in ``known`` (coluna, codigo).

    Returns (coluna, codigo, linhas, anos) with anos the distinct non-NULL years.
    """
    known = known.select("coluna", "codigo").distinct()
    missing = usage.join(known, ["coluna", "codigo"], "left_anti")
    return missing.groupBy("coluna", "codigo").agg(
        F.sum("linhas").alias("linhas"), F.count_distinct("ano").alias("anos")
    )


def fanout_keys(entries: DataFrame, usage: DataFrame, *, name: str) -> DataFrame:
    """Dictionary keys with several entries and the extra rows they add to a left join.

    ``entries`` holds (coluna, chave) per dictionary row; ``usage`` holds
    (coluna, codigo, linhas) per fact code.
    """
    repeated = entries.groupBy("coluna", "chave").agg(F.count(F.lit(1)).alias("entradas")).where(F.col("entradas") > 1)
    used = usage.select("coluna", F.col("codigo").alias("chave"), "linhas")
    joined = repeated.join(used, ["coluna", "chave"], "left").fillna(0, ["linhas"])
    return joined.select(
        F.lit(name).alias("dicionario_nome"),
        "coluna",
        "chave",
        "entradas",
        F.col("linhas").cast("bigint").alias("linhas"),
        (F.col("linhas") * (F.col("entradas") - 1)).cast("bigint").alias("linhas_extra"),
    )


def amount_texts(rows: DataFrame, columns: Sequence[str], *, keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., coluna, valor) of the pay text columns."""
    return rows.unpivot(list(keep), list(columns), "coluna", "valor")


def amount_format_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, written format) of pay texts."""
    long = amount_texts(rows, columns)
    return long.groupBy("coluna", amount_format("valor").alias("formato")).agg(F.count(F.lit(1)).alias("linhas"))


def malformed_amounts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every malformed pay text per column, with its number of rows."""
    long = amount_texts(rows, columns).where(amount_is_malformed("valor"))
    return long.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("linhas"))


def check_amounts(rows: DataFrame, columns: Sequence[str], *, strict: bool = True, show: int = 5) -> DataFrame:
    """Malformed pay texts; with ``strict`` raise ``ValueError`` when there is any.

    Only the first ``show`` problems are brought to the driver for the message.
    """
    problems = malformed_amounts(rows, columns)
    if strict:
        sample = problems.orderBy(F.desc("linhas")).limit(show).collect()
        if sample:
            listed = ", ".join(f"{r['coluna']}={r['valor']!r} ({r['linhas']} rows)" for r in sample)
            raise ValueError(f"malformed pay texts: {listed}")
    return problems


def quarantine_reason(columns: Sequence[str], *, both: str = "ambos") -> Column:
    """Which pay column makes a row malformed: a column name, ``both`` or NULL (accepted)."""
    flags = [amount_is_malformed(c) for c in columns]
    reason = F.when(reduce(lambda a, b: a & b, flags), F.lit(both)) if len(flags) > 1 else None
    for c, flag in zip(columns, flags):
        reason = F.when(flag, F.lit(c)) if reason is None else reason.when(flag, F.lit(c))
    return reason


def newest_before(rows: DataFrame, *, time_col: str, value_col: str, out: str) -> DataFrame:
    """Per arrival time, the greatest ``value_col`` among rows that arrived strictly earlier.

    Rows are reduced to one per arrival time first; the running maximum then
    runs over arrival times (deliveries), not over rows.
    """
    per_time = rows.groupBy(time_col).agg(F.max(value_col).alias("__m"))
    earlier = Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_time.select(time_col, F.max("__m").over(earlier).alias(out))


def count_earlier(
    entries: DataFrame, usage: DataFrame, *, keys: Sequence[str], time_col: str, out: str
) -> DataFrame:
    """For each entry row, the sum of ``usage.linhas`` with equal keys and a strictly earlier time.

    Entries and per-time usage counts are put in one stream per key ordered by
    time (entries first on ties); a running sum read at each entry is the
    answer.  Every entry row is kept, repeats included.
    """
    entry_cols = [c for c in entries.columns]
    e = entries.withColumn("__linhas", F.lit(0).cast("bigint")).withColumn("__kind", F.lit(0))
    u = usage.select(*keys, time_col, F.col("linhas").cast("bigint").alias("__linhas"), F.lit(1).alias("__kind"))
    for c in entry_cols:
        if c not in u.columns:
            u = u.withColumn(c, F.lit(None).cast(entries.schema[c].dataType))
    both = e.unionByName(u)
    w = Window.partitionBy(*keys).orderBy(time_col, "__kind").rowsBetween(Window.unboundedPreceding, 0)
    summed = both.withColumn(out, F.sum("__linhas").over(w))
    return summed.where(F.col("__kind") == 0).select(*entry_cols, out)
