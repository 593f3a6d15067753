"""Surge detection, baselines and statistics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickforge.functions.stats import STAT_NAMES, intraday_stat
from tickforge.operators import surge as S
from tickforge.plans import catalog
from tickforge.plans import factors as FX
from tickforge.plans.specs import surge_spec_check, valid_specs
from tickforge.sources.tables import read_table

from .conftest import assert_same_rows, data_dir


def test_threshold_is_strict_and_zero_std_is_no_surge(spark):
    df = spark.createDataFrame([(3, 2.0, 1.0), (4, 2.0, 1.0), (9, 1.0, 0.0), (9, 1.0, None)],
                               "vol bigint, m double, s double")
    got = [r.x for r in df.select(S.surge_condition(F.col("vol"), F.col("m"), F.col("s"), 1.0).alias("x")).collect()]
    assert got == [False, True, False, False]


def test_raising_threshold_never_adds_a_surge(spark):
    bars = catalog._bars(spark, data_dir("sf0.001"), "5m")
    low = S.surge_flag_eod(bars, 1.0).where("is_surge").select("symbol", "bar_time")
    high = S.surge_flag_eod(bars, 1.5).where("is_surge").select("symbol", "bar_time")
    assert high.subtract(low).count() == 0


def test_same_time_baseline_matches_self_join(spark):
    bars = catalog._bars(spark, data_dir("sf0.001"), "5m").select("symbol", "date", "bar_time", "vol")
    base = S.same_time_baseline(bars, 20).select("symbol", "bar_time", "vol_mean_baseline").collect()
    idx = S.date_index(bars)
    b = bars.join(idx, "date").withColumn("t", F.date_format("bar_time", "HH:mm:ss"))
    x, y = b.alias("x"), b.alias("y")
    cond = ((F.col("x.symbol") == F.col("y.symbol")) & (F.col("x.t") == F.col("y.t"))
            & F.col("y.day_idx").between(F.col("x.day_idx") - 20, F.col("x.day_idx") - 1))
    brute = x.join(y, cond, "left").groupBy("x.symbol", "x.bar_time").agg(F.avg("y.vol")).collect()
    assert_same_rows(base, brute, "same-time baseline")


def test_appending_dates_leaves_earlier_same_time_flags(spark):
    bars = catalog._bars(spark, data_dir("sf0.001"), "5m")
    dates = sorted(r.date for r in bars.select("date").distinct().collect())
    cut = dates[24]
    full = S.surge_flag_same_time(bars, 20).where(F.col("date") <= cut).select("symbol", "bar_time", "is_surge")
    part = S.surge_flag_same_time(bars.where(F.col("date") <= cut), 20).select("symbol", "bar_time", "is_surge")
    assert_same_rows(full.collect(), part.collect(), "no look-ahead")


def test_rolling_needs_k_previous_bars(spark):
    t0 = dt.datetime(2024, 3, 1, 9, 31)
    rows = [("a", t0 + dt.timedelta(minutes=i), i % 3 + 1) for i in range(5)] + [("a", t0 + dt.timedelta(minutes=5), 50)]
    df = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, vol bigint")
    got = [r.is_surge for r in S.surge_flag_rolling(df, 5, 1.0).orderBy("bar_time").collect()]
    assert got == [False] * 5 + [True]
    got3 = [r.is_surge for r in S.surge_flag_rolling(df, 6, 1.0).orderBy("bar_time").collect()]
    assert got3 == [False] * 6


def test_statistics_edge_rules(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("b", 1, 2.0), ("b", 2, None), ("b", 3, 2.0)],
                               "g string, bar_time int, x double")
    out = {r.g: r for r in df.groupBy("g").agg(
        intraday_stat("sum", "x").alias("sum"), intraday_stat("product", "x").alias("product"),
        intraday_stat("n_unique", "x").alias("n_unique"), intraday_stat("count", "x").alias("count"),
        intraday_stat("len", "x").alias("len"), intraday_stat("first", "x").alias("first"),
        intraday_stat("last", "x").alias("last")).collect()}
    assert (out["a"].sum, out["a"].product, out["a"].n_unique) == (0.0, 1.0, 1.0)
    b = out["b"]
    assert (b["n_unique"], b["count"], b["len"], b["first"], b["last"]) == (2.0, 2.0, 3.0, 2.0, 2.0)
    with pytest.raises(ValueError):
        intraday_stat("mode", "x")


def test_spec_names_validity_and_duplicates(spark):
    report = {r.spec_id: r for r in surge_spec_check(catalog.read_table(spark, data_dir("sf0.01"), "surge_specs")).collect()}
    assert report[1].factor_name == "surge_ret_m5_eod_allday_t1.0_mean" and not report[1].duplicate
    assert report[14].duplicate and report[14].factor_name == report[1].factor_name
    assert report[5].factor_name == "surge_ret_m10_eod_opening_t1_std"
    assert report[6].factor_name == "surge_vol_m1_eod_morningmid_w5_close_t1.0_std"
    assert report[11].factor_name == "surge_ret_m5_m10_rolling_k48_t2.0_max"
    assert report[13].factor_name == "surge_ret_m10_m10_sametime_d10_t1.5_count"
    assert not report[17].valid and report[17].factor_name is None
    assert not report[18].valid
    names = [s.factor_name for s in valid_specs(catalog.read_table(spark, data_dir("sf0.01"), "surge_specs"))]
    assert len(names) == len(set(names)) == 17


@pytest.fixture(scope="module")
def spec_inputs(spark):
    root = data_dir("sf0.01")
    return catalog._trades(spark, root), valid_specs(read_table(spark, root, "surge_specs"))


def test_masked_statistics_equal_filtering_first(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0, True), ("a", 2, None, True), ("a", 3, 5.0, False), ("a", 4, 2.0, True),
         ("b", 1, 7.0, False), ("b", 2, None, True), ("b", 3, 3.0, True), ("b", 4, 3.0, True)],
        "g string, bar_time int, x double, keep boolean")
    for name in STAT_NAMES:
        masked = {r.g: r.v for r in df.groupBy("g").agg(
            intraday_stat(name, "x", where=F.col("keep")).alias("v")).collect()}
        filtered = {r.g: r.v for r in df.where("keep").groupBy("g").agg(intraday_stat(name, "x").alias("v")).collect()}
        assert masked.keys() == filtered.keys()
        for g in filtered:
            a, b = masked[g], filtered[g]
            assert (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-12), (name, g, a, b)


@pytest.mark.parametrize("per_day", [False, True])
def test_fused_specs_equal_one_plan_per_spec(spec_inputs, per_day):
    ticks, specs = spec_inputs
    lookback = max(s.lookback_dates for s in specs) if per_day else None
    fused = FX.surge_factors(ticks, specs, per_day=per_day, common_lookback=lookback)
    single = FX.surge_factors(ticks, specs, per_day=per_day, common_lookback=lookback, fused=False)
    assert_same_rows(fused.collect(), single.collect(), f"fused per_day={per_day}")
    assert fused.select("factor_name").distinct().count() == len(specs)


def test_previous_rows_stats_equal_sliding_frames(spark):
    from pyspark.sql import Window

    vols = [5, 7, None, 3_000_000_000, 4, 4, 4, 9_000_000_000, 1, 2, 3]
    data = [("a", i, v) for i, v in enumerate(vols)] + [("b", 0, 10), ("b", 1, 12)]
    df = spark.createDataFrame(data, "symbol string, bar_time int, vol bigint")
    order = Window.partitionBy("symbol").orderBy("bar_time")
    for k in (1, 2, 3, 5):
        stats = S.previous_rows_stats(order, k)
        frame = order.rowsBetween(-k, -1)
        got = S.add_running_sums(df, order).select(
            "symbol", "bar_time", stats["n"].alias("n"), stats["mean"].alias("m"), stats["std"].alias("s"),
            F.count("vol").over(frame).alias("n0"), F.avg("vol").over(frame).alias("m0"),
            F.stddev_samp("vol").over(frame).alias("s0"))
        for r in got.collect():
            assert r.n == r.n0, (k, r)
            assert (r.m is None) == (r.m0 is None) and (r.m is None or abs(r.m - r.m0) <= 1e-9 * abs(r.m0)), (k, r)
            assert (r.s is None) == (r.s0 is None) and (r.s is None or abs(r.s - r.s0) <= 1e-9 * max(r.s0, 1)), (k, r)


def test_previous_range_stats_equal_sliding_range_frames(spark):
    from pyspark.sql import Window

    days = [0, 1, 2, 5, 6, 7, 8, 12, 13, 20]
    vols = [5, 7, None, 3_000_000_000, 4, 4, 4, 9_000_000_000, 1, 2]
    data = [("a", 100, d, v) for d, v in zip(days, vols)] + [("a", 200, 0, 3), ("a", 200, 3, 9)]
    df = spark.createDataFrame(data, "symbol string, tod int, day_idx int, vol bigint")
    order = Window.partitionBy("symbol", "tod").orderBy("day_idx")
    for span in (1, 2, 3, 6):
        stats = S.previous_range_stats(order, span)
        frame = order.rangeBetween(-span, -1)
        got = df.select(
            stats["n"].alias("n"), stats["mean"].alias("m"), stats["std"].alias("s"),
            F.count("vol").over(frame).alias("n0"), F.avg("vol").over(frame).alias("m0"),
            F.stddev_samp("vol").over(frame).alias("s0"))
        for r in got.collect():
            assert r.n == r.n0, (span, r)
            assert (r.m is None) == (r.m0 is None) and (r.m is None or abs(r.m - r.m0) <= 1e-9 * abs(r.m0)), (span, r)
            assert (r.s is None) == (r.s0 is None) and (r.s is None or abs(r.s - r.s0) <= 1e-9 * max(r.s0, 1)), (span, r)
