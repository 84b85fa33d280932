"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from spokehouse.session import build_session

SOURCE_TABLES = ["brands", "categories", "products", "stores", "staffs", "customers",
                 "gift_cards", "gift_card_usages", "customer_services", "store_orders",
                 "order_items", "stocks"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="spokehouse-tests-")
    session = build_session("local[8]", "spokehouse-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=_key)


def sql_rows(folder: str, sql: str, columns):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted_rows([r[i] for i in idx] for r in got)


def sorted_rows(rows):
    return sorted((tuple(map(_norm, row)) for row in rows), key=_key)


def assert_same(spark_rows, sql_rows_, float_tol=1e-6):
    assert len(spark_rows) == len(sql_rows_), (len(spark_rows), len(sql_rows_))
    for a, b in zip(spark_rows, sql_rows_):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert abs(float(x) - float(y)) <= float_tol * max(1.0, abs(float(y))), (a, b)
            else:
                assert x == y, (a, b)
