"""Cohort predicates and ratio helpers.

A cohort is any boolean ``Column``.  The employment jobs use the disability
code and the has-disability flag; NULL in either puts a row outside the cohort
(``coalesce(..., false)``), so counts never depend on three-valued logic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_cohort(code: Column | str, flag: Column | str, *, code_value: str = "4", flag_value: str = "1") -> Column:
    """Rows whose code equals ``code_value`` and whose flag equals ``flag_value``, exactly.

    Comparisons are on the raw text (no trim, no case folding); NULL is outside.
    """
    return F.coalesce((_col(code) == F.lit(code_value)) & (_col(flag) == F.lit(flag_value)), F.lit(False))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Like :func:`ratio` but 0.0 when the denominator is 0 (headline figures)."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def count_if(predicate: Column) -> Column:
    """Number of rows where ``predicate`` holds, as bigint (0 on no rows in a group)."""
    return F.count(F.when(predicate, F.lit(1)))


def mean_if(predicate: Column, value: Column | str) -> Column:
    """Mean of non-NULL ``value`` over rows where ``predicate`` holds; NULL when none.

    For a ``decimal(p,s)`` input Spark returns ``decimal(p+4,s+4)``, rounded half
    up, so money stays exact.
    """
    return F.avg(F.when(predicate, _col(value)))


def exact_mean(total: Column | str, count: Column | str, *, scale_in: int, precision_out: int, scale_out: int) -> Column:
    """``total / count`` rounded half up (away from zero) to ``scale_out`` places, exactly.

    ``total`` is a decimal sum with ``scale_in`` places and ``count`` a row
    count; the result equals Spark's ``avg`` over the rows the sum came from,
    so means can be finished from pre-aggregated (sum, count) pairs.  The
    quotient is found with integer steps (a decimal division whose rounding
    can only overshoot by one, then corrected by a product check), so no
    intermediate rounding reaches the result.  NULL when ``count`` is 0.
    """
    total, count = _col(total), _col(count)
    units = (total * F.lit(10**scale_in)).cast("decimal(38,0)")
    sign = F.when(units < 0, F.lit(-1)).otherwise(F.lit(1))
    numerator = (F.abs(units) * F.lit(2 * 10 ** (scale_out - scale_in)) + count).cast("decimal(38,0)")
    denominator = (count * F.lit(2)).cast("decimal(20,0)")
    guess = F.floor(numerator / denominator)
    quotient = guess - F.when(guess * denominator > numerator, F.lit(1)).otherwise(F.lit(0))
    # Place the decimal point by text: exact for any width the result type holds.
    digits = quotient.cast("string")
    digits = F.when(F.length(digits) > scale_out, digits).otherwise(F.lpad(digits, scale_out + 1, "0"))
    text = F.concat(
        F.when(sign < 0, F.lit("-")).otherwise(F.lit("")),
        digits.substr(F.lit(1), F.length(digits) - scale_out),
        F.lit("."),
        F.substring(digits, -scale_out, scale_out),
    )
    return F.when(count > 0, text.cast(f"decimal({precision_out},{scale_out})"))
