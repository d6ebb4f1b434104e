"""Text helpers for labels and report strings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    # Spark SQL has no Unicode normalisation function; this Arrow-batched helper
    # only composes characters and is applied to distinct texts, not to rows.
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def nfc(text: Column | str) -> Column:
    """Unicode NFC (composed) form of a text."""
    return _nfc(_col(text))


@F.pandas_udf(StringType())
def _unaccented(texts: pd.Series) -> pd.Series:
    def plain(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))

    return texts.map(lambda t: None if t is None else plain(t))


def unaccented(text: Column | str) -> Column:
    """A text in lower case without accents, whatever its Unicode form; for distinct texts, like :func:`nfc`."""
    return F.lower(_unaccented(_col(text)))


def normal_form(text: Column | str) -> Column:
    """What a reader sees as "the same" label: NFC, blanks trimmed, lower-cased."""
    return F.lower(F.trim(nfc(text)))


def grouped_number(value: Column | str, places: int) -> Column:
    """Number as report text with ',' between thousands and ``places`` decimals.

    ``format_number`` rounds the double's exact binary value (2.675 gives
    '2.67'), as common report formatting does.
    """
    return F.format_number(_col(value).cast("double"), places)


def percent_text(fraction: Column | str, places: int = 2) -> Column:
    """A fraction as percent text, e.g. 0.6 gives '60.00%'."""
    return F.concat(grouped_number(_col(fraction) * F.lit(100.0), places), F.lit("%"))
