"""Small cases whose expected values were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tickforge.operators import bars as B
from tickforge.operators import fundamentals as FU
from tickforge.operators import panels as P
from tickforge.operators import surge as S
from tickforge.operators.cleaning import union_feeds

DAY, NEXT = dt.date(2024, 3, 1), dt.date(2024, 3, 4)


def at(hour, minute, day=DAY):
    return dt.datetime(day.year, day.month, day.day, hour, minute)


def flags(spark, rows):
    return spark.createDataFrame([("A", DAY, at(9, 30 + 5 * i), r, s) for i, (r, s) in enumerate(rows)],
                                 "symbol string, date date, bar_time timestamp_ntz, bar_ret double, is_surge boolean")


def test_surge_volatility_needs_a_full_window_of_values(spark):
    df = flags(spark, [(1.0, True), (3.0, True), (5.0, False), (None, True), (2.0, True), (6.0, True)])
    vols = S.surge_volatility(df, 2)
    assert {r.bar_time: r.period_vol for r in vols.collect()} == {
        at(9, 35): pytest.approx(2**0.5), at(9, 55): pytest.approx(8**0.5)}
    (day,) = S.surge_vol_eod(vols, "mean", "v").collect()
    assert (day.symbol, day.bar_time, day.factor_name) == ("A", at(15, 0), "v")
    assert day.factor_value == pytest.approx((2**0.5 + 8**0.5) / 2)


def test_surge_periods_count_surges_so_far(spark):
    got = S.surge_periods(flags(spark, [(0.0, False), (0.0, True), (0.0, False), (0.0, True)])).orderBy("bar_time").collect()
    assert [(r.period_id, r.bar_rank, r.in_surge_period) for r in got] == [
        (0, 1, False), (1, 2, True), (1, 3, False), (2, 4, True)]


def test_relabelled_ids_keep_one_listing_for_a_ticker(spark):
    master = spark.createDataFrame([(1, "A", 1), (2, "A", 1), (3, "B", 3)], "sid bigint, ticker string, ticker_sid bigint")
    panel = spark.createDataFrame([(1, DAY, 1.5), (2, DAY, 9.0), (3, DAY, float("nan")), (3, DAY, float("nan")), (4, DAY, 7.0)],
                                  "sid bigint, date date, x double")
    got = FU.relabel_ids(panel, master, ["x"]).orderBy("symbol").collect()
    assert [tuple(r) for r in got] == [("A", 1, DAY, at(15, 0), 1.5), ("B", 3, DAY, at(15, 0), None)]


def test_panels_on_shared_axes(spark):
    panel = spark.createDataFrame([("A", at(9, 40), 1.0), ("B", at(9, 40, NEXT), 2.0)], "symbol string, bar_time timestamp_ntz, value double")
    assert {tuple(r) for r in P.merge_panels(panel).collect()} == {
        (at(9, 40), "A", 1.0), (at(9, 40), "B", None), (at(9, 40, NEXT), "A", None), (at(9, 40, NEXT), "B", 2.0)}
    universe = spark.createDataFrame([("A", DAY, True, "bank"), ("B", DAY, False, None), ("C", DAY, True, "steel")],
                                     "ticker string, date date, in_univ boolean, industry string")
    assert {tuple(r) for r in P.panel_bundle(panel.withColumnRenamed("value", "ret"), universe).collect()} == {
        ("A", at(9, 40), 1.0, 1.0, True, "bank"), ("B", at(9, 40), None, None, False, None),
        ("A", at(9, 40, NEXT), None, None, None, None), ("B", at(9, 40, NEXT), 2.0, 2.0, None, None)}
    template = spark.createDataFrame([("A",), ("A",), ("C",)], "symbol string")
    assert {tuple(r) for r in P.panel_align(template, panel, ["symbol"], ["value"]).collect()} == {("A", 1.0), ("C", None)}


def test_stacked_feeds_fill_missing_columns(spark):
    a, b = spark.createDataFrame([(1, 2.0)], "seq int, px double"), spark.createDataFrame([(2, 65)], "seq int, ty int")
    assert {tuple(r) for r in union_feeds(a, b).select("seq", "px", "ty").collect()} == {(1, 2.0, None), (2, None, 65)}


@pytest.mark.parametrize("reset_daily, opened, volume", [(True, 12.0, 30), (False, 11.0, 10)])
def test_snapshot_series_may_run_across_days(spark, reset_daily, opened, volume):
    snaps = spark.createDataFrame(
        [(1, "A", DAY, at(9, 31), 10.0, 10.0, 10.0, 5, 50.0, 9.0), (2, "A", DAY, at(9, 32), 11.0, 11.0, 10.0, 20, 215.0, 9.0),
         (3, "A", NEXT, at(9, 31, NEXT), 12.0, 12.0, 12.0, 30, 335.0, 11.0)],
        "seq bigint, symbol string, date date, xts timestamp_ntz, last double, high double, low double, qty bigint, turnover double, pcls double")
    second = B.snapshot_bars(snaps, "5m", reset_daily).orderBy("bar_time").collect()[1]
    assert (second.open, second.vol, second.pcls, second.close) == (opened, volume, 11.0, 12.0)
