"""Dictionary lookups: add labels to fact rows by code.

Dictionaries (occupations, the long-format codebook) are small and do not grow
with the fact table.  Spark's size estimates choose a broadcast for them, so the
fact table is never shuffled and a hot code (one occupation may hold a tenth of
all links) costs nothing extra.  A dictionary that is too large for that meets a
shuffle join, where adaptive execution splits skewed partitions of the facts.

Matching is exact (case, blanks, leading zeros and Unicode form count) and NULL
matches nothing.  All joins are left joins, so no fact row is lost; repeated
dictionary keys multiply rows, which is the documented behaviour of the layer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(
    facts: DataFrame,
    dictionary: DataFrame,
    *,
    on: str,
    labels: Mapping[str, str],
    dictionary_key: str | None = None,
) -> DataFrame:
    """Left-join ``dictionary`` on ``facts[on] == dictionary[dictionary_key]``.

    ``labels`` maps output column name to dictionary column.  Every fact row is
    kept; a key with several entries gives one row per entry.
    """
    key = dictionary_key or on
    side = dictionary.select(
        F.col(key).alias("__lookup_key"), *[F.col(src).alias(dst) for dst, src in labels.items()]
    ).where(F.col("__lookup_key").isNotNull())
    return facts.join(side, facts[on] == side["__lookup_key"], "left").drop("__lookup_key")


def codebook_entries(
    codebook: DataFrame,
    column: str,
    *,
    scope_col: str = "nome_coluna",
    key_col: str = "chave",
    label_col: str = "valor",
    output: str = "label",
) -> DataFrame:
    """The (code, label) entries of one column's code list in a long codebook."""
    return codebook.where(F.col(scope_col) == F.lit(column)).select(
        F.col(key_col).alias("__lookup_key"), F.col(label_col).alias(output)
    )


def decode(
    facts: DataFrame,
    codebook: DataFrame,
    *,
    column: str,
    output: str,
    code: str | Column | None = None,
    scope_col: str = "nome_coluna",
    key_col: str = "chave",
    label_col: str = "valor",
) -> DataFrame:
    """Add the label of ``column``'s code from a long-format codebook.

    Only codebook rows whose ``scope_col`` equals ``column`` can match; the
    scope is applied to the codebook before the left join, which is the same
    as putting it in the join condition, so unmatched facts are kept.
    ``code`` overrides the fact column holding the code (default ``column``).
    """
    side = codebook_entries(
        codebook, column, scope_col=scope_col, key_col=key_col, label_col=label_col, output=output
    ).where(F.col("__lookup_key").isNotNull())
    fact_code = facts[code] if isinstance(code, str) else (code if code is not None else facts[column])
    return facts.join(side, fact_code == side["__lookup_key"], "left").drop("__lookup_key")


def decode_many(
    facts: DataFrame,
    codebook: DataFrame,
    columns: Sequence[str],
    *,
    suffix: str = "_descricao",
    **names: str,
) -> DataFrame:
    """Decode several coded columns, adding ``column + suffix`` for each."""
    out = facts
    for column in columns:
        out = decode(out, codebook, column=column, output=column + suffix, **names)
    return out
