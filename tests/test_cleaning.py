"""Hand-built cases for the tick cleaning steps, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickforge.operators.cleaning import (
    auction_clamp,
    executed_trades,
    normalize_symbols,
    normalize_symbols_bj,
    session_filter,
)
from tickforge.sources.tables import MissingColumnError, enforce_schema, TRADE_COLUMNS

import pytest

D = dt.date(2024, 3, 1)


def ts(h, m, s=0, us=0):
    return dt.datetime(2024, 3, 1, h, m, s, us)


def frame(spark, times):
    rows = [(i, t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "seq bigint, xts timestamp_ntz")


def test_session_filter_bounds_are_inclusive(spark):
    times = [ts(9, 14, 59, 999999), ts(9, 15), ts(11, 32), ts(11, 32, 0, 1), ts(12, 59, 59, 999999),
             ts(13, 0), ts(15, 15), ts(15, 15, 0, 1), None]
    kept = {r.seq for r in session_filter(frame(spark, times)).collect()}
    assert kept == {1, 2, 5, 6}


def test_auction_clamp_targets_and_idempotence(spark):
    times = [ts(9, 25), ts(9, 30), ts(9, 30, 0, 1), ts(11, 30), ts(11, 30, 0, 500), ts(12, 59, 59),
             ts(13, 0), ts(14, 59, 59, 999999), ts(15, 0), ts(15, 30, 1, 7)]
    once = auction_clamp(frame(spark, times))
    got = [r.xts for r in once.orderBy("seq").collect()]
    assert got == [ts(9, 30, 1), ts(9, 30, 1), ts(9, 30, 0, 1), ts(11, 30), ts(11, 29, 59), ts(11, 29, 59),
                   ts(13, 0), ts(14, 59, 59, 999999), ts(14, 59, 59), ts(14, 59, 59)]
    twice = [r.xts for r in auction_clamp(once).orderBy("seq").collect()]
    assert twice == got


def test_symbols_pad_suffix_and_drop(spark):
    ids = [1, 2594, 300750, 600519, 688001, 510300, 159801, 830799, 430017, 8, 1234567]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "seq int, inst_id int")
    stock = {r.inst_id: r.symbol for r in normalize_symbols(df).collect()}
    assert stock == {1: "000001.SZ", 2594: "002594.SZ", 300750: "300750.SZ", 600519: "600519.SH",
                     688001: "688001.SH", 8: "000008.SZ"}
    bj = {r.inst_id: r.symbol for r in normalize_symbols_bj(df).collect()}
    assert bj[830799] == "830799.BJ" and bj[430017] == "430017.BJ" and bj[1] == "000001.SZ"
    assert bj[8] == "000008.SZ"
    assert 1234567 not in bj and 510300 not in bj and 159801 not in bj


def test_already_suffixed_code_is_left_alone(spark):
    df = spark.createDataFrame([("600000.SH",), ("000001",)], "inst_id string")
    got = sorted(r.symbol for r in normalize_symbols(df).collect())
    assert got == ["000001.SZ", "600000.SH"]


def test_executed_trades_drops_cancels_and_null_flags(spark):
    df = spark.createDataFrame([(1, 70, -1.0), (2, 52, 0.0), (3, None, 5.0), (4, 70, 0.0)],
                               "seq int, flag int, px double")
    assert sorted(r.seq for r in executed_trades(df).collect()) == [1, 4]


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1, "SH")], "seq bigint, exchange string")
    with pytest.raises(MissingColumnError):
        enforce_schema(df, TRADE_COLUMNS, "trade_ticks")


def test_extra_columns_pass_through(spark):
    cols = {c: t for c, t in TRADE_COLUMNS.items()}
    row = {c: None for c in cols}
    df = spark.createDataFrame([row], ", ".join(f"{c} {t}" for c, t in cols.items())).withColumn("venue", F.lit("x"))
    assert enforce_schema(df, TRADE_COLUMNS).columns[-1] == "venue"
