"""Order-cancellation steps on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickforge.operators import cancels as C
from tickforge.plans import catalog

from .conftest import data_dir


def ts(h, m, s=0):
    return dt.datetime(2024, 3, 1, h, m, s)


def test_lifetime_skips_lunch_only_for_orders_placed_before_it(spark):
    rows = [(ts(11, 29, 58), ts(13, 0, 2)), (ts(11, 30), ts(13, 0, 2)), (ts(10, 0, 5), ts(10, 0, 1))]
    df = spark.createDataFrame(rows, "xts_new timestamp_ntz, xts_cancel timestamp_ntz")
    got = [r.life_us for r in C.order_lifetime(df).collect()]
    assert got == [4_000_000, 5_402_000_000, -4_000_000]


def test_buckets_are_left_closed_and_count_fast_cancels(spark):
    d = dt.date(2024, 3, 1)
    rows = [("SH", d, 600000, ts(9, 40), 5_000_000, 100), ("SH", d, 600000, ts(9, 49, 59), 30_000_000, None),
            ("SH", d, 600000, ts(9, 45), -1, 10), ("SH", d, 600000, ts(9, 50), 61_000_000, 7)]
    schema = "exchange string, date date, inst_id int, xts_cancel timestamp_ntz, life_us bigint, qty bigint"
    got = {r.bar_time: r for r in C.cancel_buckets(spark.createDataFrame(rows, schema)).collect()}
    a = got[ts(9, 50)]
    assert (a.c5, a.c30, a.c60, a.v5, a.v30, a.v60) == (2, 3, 3, 110, 110, 110)
    b = got[ts(10, 0)]
    assert (b.c5, b.c60, b.v5, b.v60) == (0, 0, 0, 0)
    bucket_schema = C.cancel_buckets(spark.createDataFrame(rows, schema)).schema
    r = C.cancel_ratios(spark.createDataFrame([tuple(b)], bucket_schema)).first()
    assert r.hf_cancel_cnt_5_30 == 0.0 and r.hf_cancel_qty_5_60 == 0.0


def test_lunch_replacement(spark):
    d = dt.date(2024, 3, 1)
    rows = [("SH", d, 1, ts(11, 30), 0.5, 0.5, 0.5, 0.5), ("SH", d, 1, ts(13, 10), 0.9, 0.9, 0.9, 0.9),
            ("SH", d, 2, ts(13, 10), 0.7, 0.7, 0.7, 0.7)]
    schema = ("exchange string, date date, inst_id int, bar_time timestamp_ntz, hf_cancel_cnt_5_30 double, "
              "hf_cancel_cnt_5_60 double, hf_cancel_qty_5_30 double, hf_cancel_qty_5_60 double")
    got = sorted((r.inst_id, r.bar_time, r.hf_cancel_cnt_5_30)
                 for r in C.lunch_slot_replace(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, ts(11, 30), 0.5), (1, ts(13, 10), 0.5)]


def test_fast_counts_are_nested_and_ratios_in_unit_interval(spark):
    b = catalog.cancel_buckets(spark, data_dir("odd"))
    assert b.where((F.col("c5") > F.col("c30")) | (F.col("c30") > F.col("c60"))).count() == 0
    r = catalog.cancel_ratios(spark, data_dir("odd"))
    cols = C.RATIO_COLUMNS
    bad = r.where(" OR ".join(f"{c} < 0 OR {c} >= 1" for c in cols))
    assert bad.count() == 0


def test_densified_days_have_all_slots(spark):
    dense = catalog.grid_densify(spark, data_dir("sf0.001"))
    per_day = dense.groupBy("symbol", "date").count().select("count").distinct().collect()
    assert [r[0] for r in per_day] == [24]


def test_missing_slots_are_null_and_off_grid_rows_go(spark):
    d = dt.date(2024, 3, 1)
    rows = [("A", d, ts(9, 40), 0.5), ("A", d, ts(15, 0), None), ("A", d, ts(9, 30), 0.9), ("B", d, ts(12, 0), 0.1)]
    dense = C.grid_densify(spark.createDataFrame(rows, "symbol string, date date, bar_time timestamp_ntz, x double"), ["x"])
    got = [(r.symbol, r.bar_time, r.x) for r in dense.orderBy("bar_time").collect()]
    assert dense.columns == ["symbol", "date", "bar_time", "x"]
    assert len(got) == 24 and got[0] == ("A", ts(9, 40), 0.5) and got[-1] == ("A", ts(15, 0), None)
    assert [x for _, _, x in got[1:]] == [None] * 23
