"""Bar labelling, trade and snapshot bars, roll-up and slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickforge.operators import bars as B
from tickforge.plans import catalog
from tickforge.sources.tables import table_path
from tickforge.sources.ticks import scan_snapshots, scan_trades

from .conftest import assert_same_rows, data_dir


def ts(d, h, m, s=0, us=0):
    return dt.datetime(2024, 3, d, h, m, s, us)


def ticks(spark, rows):
    schema = "seq bigint, symbol string, date date, xts timestamp_ntz, px double, qty bigint, amt double, flag int"
    return spark.createDataFrame(rows, schema)


def test_bar_label_right_closed(spark):
    df = spark.createDataFrame([(1, ts(1, 9, 35)), (2, ts(1, 9, 35, 0, 1)), (3, ts(1, 13, 0))],
                               "seq int, xts timestamp_ntz")
    got = {r.seq: r.bar_time for r in B.bar_label(df, "5m").collect()}
    assert got == {1: ts(1, 9, 35), 2: ts(1, 9, 40), 3: ts(1, 13, 0)}
    kept = {r.seq for r in B.grid_filter(B.bar_label(df, "5m"), "5m").collect()}
    assert kept == {1, 2}


def test_trade_bars_tie_break_flags_and_prev_close(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    rows = [
        (5, "600000.SH", d1, ts(1, 9, 31), 10.0, 100, 1000.0, 70),
        (3, "600000.SH", d1, ts(1, 9, 31), 11.0, 100, 1100.0, 70),   # same time, lower seq: first
        (9, "600000.SH", d1, ts(1, 9, 34), 12.0, 200, 2400.0, 70),
        (10, "600000.SH", d1, ts(1, 9, 34), 9.0, 200, 0.0, 52),      # cancel: ignored
        (11, "600000.SH", d1, ts(1, 9, 34), 99.0, 5, 495.0, None),   # unknown flag: ignored
        (12, "600000.SH", d1, ts(1, 13, 0), 50.0, 5, 250.0, 70),     # label 13:00, off grid
        (20, "600000.SH", d2, ts(4, 9, 31), 0.0, 0, 0.0, 70),        # zero price kept, vol 0
    ]
    bars = B.trade_bars(ticks(spark, rows), "5m").orderBy("bar_time").collect()
    assert len(bars) == 2
    a, b = bars
    assert (a.open, a.high, a.low, a.close, a.vol, a.trade_count) == (11.0, 12.0, 10.0, 12.0, 400, 3)
    assert a.vwap == 4500.0 / 400 and a.pcls is None and a.ret is None
    assert b.pcls == 12.0 and b.vwap is None and b.ret == 0.0 / 12.0 - 1


def test_rollup_equals_direct_bars(spark):
    t = scan_trades(spark, table_path(data_dir("sf0.001"), "trade_ticks"))
    m1 = B.trade_bars(t, "1m")
    for f in ("5m", "10m"):
        rolled = B.bar_rollup(m1, f).select(*B.BAR_COLUMNS).collect()
        direct = B.trade_bars(t, f).select(*B.BAR_COLUMNS).collect()
        assert_same_rows(rolled, direct, f"rollup {f}")


def test_bar_volume_equals_on_grid_fill_volume(spark):
    t = scan_trades(spark, table_path(data_dir("sf0.01"), "trade_ticks"))
    fills = B.labelled_on_grid(B.executed_trades(t), "5m")
    total = fills.agg(F.sum("qty")).first()[0]
    assert B.trade_bars(t, "5m").agg(F.sum("vol")).first()[0] == total


def test_trade_bar_prices_are_consistent(spark):
    bars = catalog.trade_bars(spark, data_dir("odd"))
    bad = bars.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
                     | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")))
    assert bad.count() == 0


def test_repartitioned_input_gives_same_bars(spark):
    t = scan_trades(spark, table_path(data_dir("sf0.001"), "trade_ticks"))
    a = B.trade_bars(t, "5m").select(*B.BAR_COLUMNS).collect()
    b = B.trade_bars(t.repartition(7, "seq"), "5m").select(*B.BAR_COLUMNS).collect()
    assert_same_rows(a, b, "repartitioned")


def test_snapshot_increments_null_last_and_first_row(spark):
    schema = ("seq bigint, symbol string, date date, xts timestamp_ntz, last double, high double, "
              "low double, qty bigint, turnover double, pcls double")
    d = dt.date(2024, 3, 1)
    rows = [
        (1, "600000.SH", d, ts(1, 9, 31), 10.0, 10.0, 10.0, 100, 1000.0, 9.5),
        (2, "600000.SH", d, ts(1, 9, 32), None, 10.0, 9.0, 150, 1500.0, 9.5),
        (3, "600000.SH", d, ts(1, 9, 33), 10.5, 11.0, 9.0, 140, 1450.0, 9.5),
    ]
    inc = B.snapshot_increments(spark.createDataFrame(rows, schema)).orderBy("seq").collect()
    assert [r.qty_incr for r in inc] == [100, 50, -10]
    assert [r.intra_high for r in inc] == [10.0, None, 11.0]
    assert [r.intra_low for r in inc] == [10.0, 9.0, 10.5]


def test_snapshot_bars_open_is_previous_close(spark):
    s = scan_snapshots(spark, table_path(data_dir("sf0.001"), "snap_ticks"))
    bars = B.snapshot_bars(s, "5m")
    rows = bars.select("symbol", "date", "bar_time", "open", "close").orderBy("symbol", "bar_time").collect()
    for prev, cur in zip(rows, rows[1:]):
        if prev.symbol == cur.symbol and prev.date == cur.date:
            assert cur.open == prev.close


def test_unknown_slice_and_frequency_are_rejected(spark):
    import pytest

    df = spark.createDataFrame([(ts(1, 9, 35),)], "bar_time timestamp_ntz")
    with pytest.raises(ValueError):
        B.session_slice(df, "lunch")
    with pytest.raises(ValueError):
        B.bar_label(df, "3m", "bar_time")
