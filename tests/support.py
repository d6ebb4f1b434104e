"""Test support: one local Spark session, the test tables and a SQL comparer."""

from __future__ import annotations

import contextlib
import io
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from cohortlake.session import RECOMMENDED_CONF

TABLES = ("vinculos", "ocupacoes", "dicionario", "contratos")


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    b = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    session = b.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="cohortlake-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``root`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 12)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _same(x, y) -> bool:
    # Rounding can part two floats that differ in their last bit.
    return x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, abs_tol=2e-12))


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(df, root: str, sql: str, *, ordered: bool = False) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset (or list) of rows."""
    cols, expected = sql_rows(root, sql)
    assert df.columns == cols
    got = rows_of(df)
    if not ordered:
        got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(map(_same, g, e)), (g, e)


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``DataFrame.explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
