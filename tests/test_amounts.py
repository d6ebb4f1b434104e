"""Pay texts: the fixed cleaning rule, malformed texts and written formats."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cohortlake.functions.amounts import amount_format, amount_is_malformed, parse_amount
from support import plan_text

CASES = [
    ("164194", Decimal("1641.94")),
    ("1641.94", Decimal("1641.94")),
    ("1.641,94", Decimal("16.4194")),
    ("1500.5", Decimal("150.05")),
    ("1500.0", Decimal("150")),
    ("1500", Decimal("15")),
    ("1,005", Decimal("0.0101")),
    ("1,641.94", Decimal("0.0164")),
    ("-12.50", Decimal("-12.5")),
    ("2.400,50", Decimal("24.005")),
    ("240050", Decimal("2400.5")),
    (" 1500 ", Decimal("15")),
    ("1234567890123456", Decimal("12345678901234.56")),
    ("00000000000000001", Decimal("0.01")),
    ("-000000000000000000012,5", Decimal("-0.125")),
    (None, None),
]
MALFORMED = ["", "   ", "abc", "NA", "n/d", "-", "R$", "1,2,3", "0,00,0", "12345678901234567"]


def test_parse_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.v for r in df.select(parse_amount("t").alias("v")).collect()]
    assert got == [v for _, v in CASES]
    assert dict(df.select(parse_amount("t").alias("v")).dtypes)["v"] == "decimal(24,7)"


def test_malformed_is_null_and_flagged(spark):
    df = spark.createDataFrame([(t,) for t in MALFORMED] + [(None,), ("12,50",)], "t string")
    rows = df.select(parse_amount("t").alias("v"), amount_is_malformed("t").alias("bad")).collect()
    assert [r.v for r in rows[: len(MALFORMED)]] == [None] * len(MALFORMED)
    assert [r.bad for r in rows] == [True] * len(MALFORMED) + [False, False]


def test_strict_raises(spark):
    good = spark.createDataFrame([("1500",), (None,)], "t string")
    assert [r.v for r in good.select(parse_amount("t", strict=True).alias("v")).collect()] == [Decimal("15"), None]
    bad = spark.createDataFrame([("1500",), ("abc",)], "t string")
    with pytest.raises(Exception, match="malformed"):
        bad.select(parse_amount("t", strict=True)).collect()


def test_divisor_none_keeps_read_value(spark):
    df = spark.createDataFrame([("2400,50",)], "t string")
    assert df.select(parse_amount("t", divisor=None).alias("v")).first().v == Decimal("2400.50")


@pytest.mark.parametrize(
    "text,fmt",
    [
        (None, "nulo"), ("", "vazio"), ("  ", "vazio"), ("2400", "inteiro"), ("-2400", "inteiro"),
        ("2400.50", "ponto_2"), ("2400.5", "ponto_1"), ("2400,50", "virgula_2"), ("2.400,50", "milhar_virgula"),
        ("2,400.50", "milhar_ponto"), ("1,2,3", "outro"), ("abc", "outro"), (" 2400.50 ", "ponto_2"),
    ],
)
def test_formats(spark, text, fmt):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(amount_format("t").alias("f")).first().f == fmt


def test_parse_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "t string").select(parse_amount("t"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pay_is_scaled_without_a_long_division(spark):
    df = spark.createDataFrame([("99999999999999,99",), ("-0,01",), ("7",)], "t string").select(parse_amount("t").alias("v"))
    assert [r.v for r in df.collect()] == [Decimal("999999999999.9999"), Decimal("-0.0001"), Decimal("0.07")]
    plan = plan_text(df)
    assert " / " not in plan and "translate(" not in plan
