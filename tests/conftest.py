"""Shared fixtures: one local Spark session, the test data folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "sale_log",
    "customer_log",
    "product_log",
    "salesperson_log",
    "sale_outbox",
    "product_outbox",
    "customer_files",
    "salesperson_polls",
    "sale_archive",
    "salesperson_poll_history",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from ledgerflow.session import RECOMMENDED_CONF

    scratch = tempfile.mkdtemp(prefix="ledgerflow-test-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerflow-out-")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, con, sql: str):
    """The DataFrame equals the SQL result as a multiset of rows, by column name."""
    cols = spark_df.columns
    got = normalized(tuple(r) for r in spark_df.collect())
    rel = con.execute(f"SELECT * FROM ({sql})")
    names = [d[0] for d in rel.description]
    assert sorted(names) == sorted(cols), (names, cols)
    idx = [names.index(c) for c in cols]
    want = normalized(tuple(r[i] for i in idx) for r in rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
