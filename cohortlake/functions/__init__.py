"""Column expressions: pay parsing, cohort predicates, ratios and report text."""

from cohortlake.functions.amounts import (
    amount_format,
    amount_is_malformed,
    clean_amount_text,
    parse_amount,
)
from cohortlake.functions.cohort import code_cohort, count_if, mean_if, ratio, ratio_or_zero
from cohortlake.functions.text import grouped_number, nfc, normal_form, percent_text

__all__ = [
    "amount_format",
    "amount_is_malformed",
    "clean_amount_text",
    "code_cohort",
    "count_if",
    "grouped_number",
    "mean_if",
    "nfc",
    "normal_form",
    "parse_amount",
    "percent_text",
    "ratio",
    "ratio_or_zero",
]
