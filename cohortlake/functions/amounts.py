"""Pay texts to exact decimals.

Pay arrives as free text written in several conventions (``2400.50``, ``240050``,
``2.400,50``...).  The layer's cleaning rule is deliberately simple and fixed:
remove every ``.``, turn each ``,`` into ``.``, read the result rounded half up
to 2 places and divide by 100, so cents written without a separator come out in
money units.  Texts written with a decimal comma therefore shrink 100 times; the
format profile in :mod:`cohortlake.operators.quality` measures how often that
happens.

Everything here is a JVM-side ``Column`` expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type the cleaned text is read into (16 integer digits, 2 decimals).
READ_TYPE = "decimal(18,2)"

# Divisor of the fixed rule; a decimal literal keeps the quotient exact
# (decimal(18,2) / decimal(4,1) is decimal(24,7)).
CENTS_DIVISOR = Decimal("100.0")
AMOUNT_TYPE = "decimal(24,7)"

# A well-formed cleaned text: optional sign, at most 16 integer digits after leading zeros and an
# optional fraction, with blanks allowed around it.
WELL_FORMED_PATTERN = r"^\s*[+-]?0*[0-9]{1,16}(\.[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_amount_text(text: Column | str) -> Column:
    """Remove every '.' and turn each ',' into '.'.

    Two replacements work on bytes, where ``translate`` would look up each character.
    """
    return F.replace(F.replace(_col(text), F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def amount_is_malformed(text: Column | str) -> Column:
    """True when a non-NULL pay text cannot be read by the cleaning rule.

    Empty or all-blank texts, letters, several commas and 17 or more integer
    digits after leading zeros are malformed; NULL is not (it is simply missing).
    """
    cleaned = clean_amount_text(text)
    return _col(text).isNotNull() & ~cleaned.rlike(WELL_FORMED_PATTERN)


def parse_amount(
    text: Column | str,
    *,
    divisor: Decimal | int | None = CENTS_DIVISOR,
    strict: bool = False,
    label: str = "amount",
) -> Column:
    """Read a pay text with the fixed rule and return ``decimal(24,7)``.

    ``strict=False`` turns malformed text into NULL.  ``strict=True`` fails the
    Spark job at the first malformed value (``raise_error`` inside the
    expression, so the check costs no extra pass over the data).
    ``divisor=None`` skips the division and keeps ``decimal(18,2)``.
    """
    cleaned = F.trim(clean_amount_text(text))
    value = cleaned.try_cast(READ_TYPE)
    malformed = amount_is_malformed(text)
    if strict:
        value = F.when(
            malformed,
            F.raise_error(F.concat(F.lit(f"malformed {label} text: '"), _col(text), F.lit("'"))),
        ).otherwise(value)
    else:
        value = F.when(~malformed, value)
    if divisor is None:
        return value
    if divisor is CENTS_DIVISOR:
        # The product is as exact as the quotient, which Spark works out to 39 places before it rounds.
        return (value * F.lit(Decimal("0.01"))).cast(AMOUNT_TYPE)
    return value / F.lit(Decimal(divisor))


# Written formats of a pay text, tested in this order after trimming blanks and
# one leading '-'; the first match names the format.
AMOUNT_FORMATS = [
    ("inteiro", r"^[0-9]+\z"),
    ("ponto_2", r"^[0-9]+\.[0-9]{2}\z"),
    ("ponto_1", r"^[0-9]+\.[0-9]\z"),
    ("virgula_2", r"^[0-9]+,[0-9]{2}\z"),
    ("milhar_virgula", r"^[0-9]{1,3}(\.[0-9]{3})+,[0-9]{2}\z"),
    ("milhar_ponto", r"^[0-9]{1,3}(,[0-9]{3})+\.[0-9]{2}\z"),
]


def amount_format(text: Column | str) -> Column:
    """Classify a raw pay text by how it is written ('nulo', 'vazio', ... 'outro')."""
    raw = _col(text)
    body = F.regexp_replace(F.trim(raw), r"^-", "")
    expr = F.when(raw.isNull(), F.lit("nulo")).when(body == "", F.lit("vazio"))
    for name, pattern in AMOUNT_FORMATS:
        expr = expr.when(body.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("outro"))
