"""Pay read as its writers meant it, against worked examples, fractions and SQL."""

from __future__ import annotations

import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from support import assert_same_rows, data_dir

from cohortlake.plans import meant_pay


def plain(pay: str | None, wages: str | None) -> Fraction | None:
    """The same reading, trying every place of the decimal mark."""
    if pay is None or wages is None or not all(re.fullmatch(r"\s*[0-9.,]*[0-9][0-9.,]*\s*", t) for t in (pay, wages)):
        return None
    whole, mark = re.fullmatch(r"(.*?)(?:[.,]([0-9]{1,2}))?", wages.strip()).groups()
    stated = 1412 * Fraction((re.sub("[.,]", "", whole) or "0") + "." + (mark or "0"))
    n = Fraction(re.sub("[^0-9]", "", pay))
    if not n or not stated:
        return None
    best = min((n, n / 10, n / 100), key=lambda x: (max(x / stated, stated / x), -x))
    return best if stated / 2 <= best <= 2 * stated else None


def test_examples_and_fractions(spark):
    """Worked examples, then invented texts."""
    examples = [
        ("2824", "2,00", "2824.00"), ("2.824,00", "2", "2824.00"), ("282400", "2.0", "2824.00"), ("28240", " 2,0 ", "2824.00"),
        ("1.412", "1", "1412.00"), ("0", "1", None), ("1412", "0,00", None), ("1412", None, None), (None, "1", None), ("", "1", None),
        ("-1412", "1", None), ("R$ 1412", "1", None), ("1412", "2,01", None), ("2824", "1", "2824.00"), ("706", "1", "706.00"),
        ("1.765.000,00", "1,250", "1765000.00"), ("000000000000000000001412", "1", "1412.00"), ("1412", ",5", "1412.00"), (".", "1", None),
        ("1412", "1.", "1412.00"), ("9" * 30, "1", None),
    ]
    draw = random.Random(1)
    texts = [e[:2] for e in examples]
    for _ in range(3000):
        pay, wages = draw.randint(0, 10 ** draw.randint(1, 8)), draw.randint(0, 10 ** draw.randint(1, 5))
        texts.append((draw.choice([f"{pay}", f"{pay / 100:.2f}", f"{pay:,}", f" {pay}"]), draw.choice([f"{wages / 100:.2f}", f"{wages / 10:.1f}".replace(".", ","), f"{wages}"])))
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, pay string, wages string")
    got = {r[0]: r[1] for r in table.select("i", meant_pay.meant_amount("pay", "wages")).collect()}
    assert [got[i] for i in range(len(examples))] == [e[2] and Decimal(e[2]) for e in examples]
    for i, text in enumerate(texts):
        assert (None if got[i] is None else Fraction(got[i])) == plain(*text), text


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_states_equal_sql(spark, folder):
    root = data_dir(folder)
    assert_same_rows(meant_pay.pay_as_meant(spark, root), root, meant_pay.PAY_AS_MEANT_SQL)
