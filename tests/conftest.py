"""Shared fixtures: one local Spark session, the table folders and a DuckDB twin."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR, such as ``sf0.01`` or ``odd``."""
    return os.path.join(DATA_ROOT, name)




@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tripscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    for table in ("trips", "trips_newfmt", "trip_messages", "zones"):
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    """Rows as sorted tuples with doubles rounded to six places."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_matches_sql(df, con, sql: str) -> None:
    """The DataFrame has the statement's columns and, as a multiset, its rows."""
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    want = normalized(result.fetchall())
    assert df.columns == columns
    got = normalized(tuple(r) for r in df.collect())
    assert len(got) == len(want)
    assert got == want
