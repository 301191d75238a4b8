"""Shared fixtures: a local Spark session, the test tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "ad_impressions",
    "ad_clicks",
    "site_activity",
    "placement_hierarchy",
    "keyword_hierarchy",
    "search_keywords",
    "activity_categories",
    "advertiser_spots",
    "os_lookup",
    "city_lookup",
    "channel_costs",
    "placement_delivery",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("pathcredit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pathcredit-ckpt-"))
    yield session


@pytest.fixture(scope="module", autouse=True)
def release_studies():
    """Drop the studies a test module persisted, so the session's memory does not grow with the suite."""
    yield
    from pathcredit.plans.study import release_all

    release_all()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, digits: int = 6):
    return sorted(
        (tuple(_norm(x, digits) for x in r) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, duck_con, sql: str, digits: int = 6):
    """Same columns (by name, in order) and the same multiset of rows, doubles rounded."""
    columns = list(spark_df.columns)
    cur = duck_con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, (names, columns)
    want = rows_of(cur.fetchall(), digits)
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
