"""Security master, id relabelling, as-of fundamentals and adjustments."""

from __future__ import annotations

import datetime as dt

from tickforge.operators import fundamentals as FU


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_cumulative_product_skips_missing_days(spark):
    rows = [("a", day(i), v, None) for i, v in enumerate([2.0, None, 0.5, 3.0])]
    df = spark.createDataFrame(rows, "symbol string, date date, prxfac double, qtyfac double")
    got = [r.cumprx for r in FU.cumulative_adjustment(df).orderBy("date").collect()]
    assert got == [2.0, None, 1.0, 3.0]


def test_rebased_level(spark):
    rows = [("a", day(i), v) for i, v in enumerate([None, 2.0, None, 4.0, 0.0])]
    df = spark.createDataFrame(rows, "symbol string, date date, adjf double")
    got = [r.rebased for r in FU.rebased_adjustment(df).orderBy("date").collect()]
    assert got == [None, 1.0, None, 0.5, None]


def test_security_master_versions_and_overrides(spark):
    id_map = spark.createDataFrame(
        [(1, 10, "600000.SH"), (2, 10, "600001.SH"), (1, 11, "000001.SZ"), (1, 12, "000002.SZ"),
         (1, 13, "000002.SZ"), (1, 14, "300001.SZ")], "version int, sid bigint, ticker string")
    overrides = spark.createDataFrame([(11, 14), (99, 98)], "old_sid bigint, new_sid bigint")
    got = {r.sid: (r.ticker, r.ticker_sid) for r in FU.security_master(id_map, overrides).collect()}
    assert got == {10: ("600001.SH", 10), 14: ("000001.SZ", 14), 12: ("000002.SZ", 12), 13: ("000002.SZ", 12)}


def test_report_dates_roll_to_next_trading_day(spark):
    cal = spark.createDataFrame([(0, day(1)), (1, day(2)), (2, day(5))], "day_idx int, date date")
    reps = spark.createDataFrame([(1, day(0)), (2, day(2)), (3, day(3)), (4, day(6)), (5, None)],
                                 "sid bigint, report_date date")
    got = {r.sid: r.day_idx for r in FU.report_day_index(reps, cal).collect()}
    assert got == {1: None, 2: 1, 3: 2, 4: None, 5: None}


def test_asof_carry_is_bounded(spark):
    cal = spark.createDataFrame([(i, day(i)) for i in range(10)], "day_idx int, date date")
    rows = [(1, "rev", 20231, 1, 5.0), (1, "rev", 20232, 1, None), (1, "rev", 20233, 6, float("nan"))]
    idx = spark.createDataFrame(rows, "sid bigint, var_name string, quarter int, day_idx int, value double")
    got = {r.date: r.value for r in FU.fundamentals_asof(idx, cal, fill_days=3).collect()}
    # the highest quarter on day 1 is null, so nothing is placed there
    assert got == {}
    rows = [(1, "rev", 20231, 1, 5.0), (1, "rev", 20232, 3, 7.0)]
    idx = spark.createDataFrame(rows, "sid bigint, var_name string, quarter int, day_idx int, value double")
    got = {r.date: r.value for r in FU.fundamentals_asof(idx, cal, fill_days=3).collect()}
    assert got == {day(1): 5.0, day(2): 5.0, day(3): 7.0, day(4): 7.0, day(5): 7.0, day(6): 7.0}


def test_bounded_ffill(spark):
    cal = spark.createDataFrame([(i, day(i)) for i in range(8)], "day_idx int, date date")
    rows = [(1, day(1), 1.0), (1, day(2), None), (1, day(5), float("nan")), (1, day(1), 1.0)]
    panel = spark.createDataFrame(rows, "sid bigint, date date, adjf double")
    got = {r.date: r.value for r in FU.bounded_ffill(panel, cal, "adjf", 2).collect()}
    assert got == {day(1): 1.0, day(2): 1.0, day(3): 1.0, day(4): None, day(5): None, day(6): None, day(7): None}
