"""Shared fixtures: one local Spark session and the dataset folders.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLES = ["trade_ticks", "order_msgs", "snap_ticks", "trade_days", "sec_master", "sid_overrides",
          "fin_reports", "adj_factors", "univ_daily", "surge_specs"]


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tickforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, label: str = ""):
    a, e = normalize(actual), normalize(expected)
    if a == e:
        return
    only_a = list((a - e).elements())[:5]
    only_e = list((e - a).elements())[:5]
    raise AssertionError(
        f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected;"
        f" {sum((a - e).values())} unexpected, e.g. {only_a}; {sum((e - a).values())} missing, e.g. {only_e}"
    )
