"""Shared fixtures: one local Spark session, table folders and a DuckDB view helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from lakeledger.session import build_session

TABLES = ("sales_feed", "status_feed", "sales_enriched", "sales_enriched_json", "fx_rates")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="lakeledger-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="lakeledger-test-ckpt-"),
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="lakeledger-test-warehouse-"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table folder next to the scale folders")
    return odd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table registered as a view under its name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A hashable, comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.10g}") + 0.0
    if isinstance(value, decimal.Decimal):
        return ("dec", format(value.normalize(), "f") if value != 0 else "0")
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(norm(v) for v in row) for row in cur.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
