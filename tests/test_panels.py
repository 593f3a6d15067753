"""Panel packing, frequency inference, dense axes, and stores."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickforge.market import ALL_GRIDS
from tickforge.operators import panels as P
from tickforge.plans import catalog

from .conftest import assert_same_rows, data_dir


def test_pack_then_unpack_round_trip(spark):
    root = data_dir("sf0.001")
    unpacked = catalog.panel_unpack(spark, root).where(F.col("value").isNotNull())
    closes = catalog._close_m10(spark, root)
    assert_same_rows(unpacked.select("symbol", "bar_time", "value").collect(),
                     closes.select("symbol", "bar_time", "value").collect(), "round trip")


def _grid_by_brute_force(times_of_day: set[int]):
    for g in ALL_GRIDS:
        if times_of_day == set(g.slot_times()):
            return g.name
    return None


def test_infer_frequency_matches_brute_force(spark):
    panels = catalog.infer_frequency(spark, data_dir("sf0.01"))
    got = {r.panel: r.grid for r in panels.collect()}
    assert set(got) == {"M1", "M5", "M10", "surge_ret_m5_eod_allday_t1.0_mean"}
    assert got["surge_ret_m5_eod_allday_t1.0_mean"] == "DAILY"
    root = data_dir("sf0.01")
    bars = catalog.trade_bar_job(spark, root)
    for name in ("M1", "M5", "M10"):
        rows = bars.where(F.col("freq") == name).select("bar_time").distinct().collect()
        tods = {(r.bar_time.hour * 3600 + r.bar_time.minute * 60 + r.bar_time.second) * 1_000_000 for r in rows}
        assert got[name] == _grid_by_brute_force(tods), name


def test_infer_frequency_names_full_grids(spark):
    rows = []
    for g in ALL_GRIDS:
        for tod in g.slot_times():
            rows.append((g.name, tod // 1_000_000))
            rows.append((g.name + "_gap", tod // 1_000_000))
    df = spark.createDataFrame(rows, "panel string, s long")
    # a gap panel lacks its grid's first slot, so it matches no grid
    df = df.withColumn("first_s", F.min("s").over(Window.partitionBy("panel")))
    df = df.where(~(F.col("panel").endswith("_gap") & (F.col("s") == F.col("first_s"))))
    df = df.select("panel", (F.lit("2024-03-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("s"))).alias("bar_time"))
    got = {r.panel: r.grid for r in P.infer_frequency(df).collect()}
    for g in ALL_GRIDS:
        assert got[g.name] == g.name
        if g.minutes is not None:
            assert got[g.name + "_gap"] is None


def test_infer_frequency_rejects_partial_grids(spark):
    df = spark.createDataFrame([("x", "2024-03-01 09:40:00"), ("x", "2024-03-01 15:00:00")], "panel string, t string")
    df = df.select("panel", F.col("t").cast("timestamp_ntz").alias("bar_time"))
    assert P.infer_frequency(df).first().grid is None


def test_dense_axes_is_the_full_product(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2)], "symbol string, t int").select(
        "symbol", F.timestamp_seconds("t").cast("timestamp_ntz").alias("bar_time"))
    assert P.dense_axes(df, df).count() == 6


def test_panel_write_replaces_only_written_dates(spark):
    root = data_dir("sf0.001")
    store = catalog.new_location(spark, "panels")
    values = catalog._close_m10(spark, root)
    catalog.panel_write(values, store, "close_m10")
    first = catalog.read_store(spark, store).count()
    dates = sorted(r.date for r in values.select("date").distinct().collect())
    catalog.panel_write(values.withColumn("value", F.lit(1.0)), store, "close_m10", start=dates[-1], end=dates[-1])
    back = catalog.read_store(spark, store)
    assert back.count() == first
    assert back.where(F.col("date") == dates[-1]).where(F.col("value") != 1.0).count() == 0
    assert back.where(F.col("date") < dates[-1]).where(F.col("value") == 1.0).count() < first


def test_store_read_prunes_partitions(spark):
    root = data_dir("sf0.001")
    store = catalog.new_location(spark, "panels")
    catalog.panel_write(catalog._close_m10(spark, root), store, "close_m10")
    plan = catalog.panel_read(spark, store, "close_m10", catalog.read_table(spark, root, "trade_days"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "close_m10" in text


def test_panel_pivot_matches_pandas_pivot(spark):
    root = data_dir("sf0.001")
    closes = catalog._close_m10(spark, root).select("symbol", "bar_time", "value")
    wide = catalog.panel_pivot(spark, root)
    expected = closes.toPandas().pivot(index="bar_time", columns="symbol", values="value").sort_index()
    got = wide.toPandas().set_index("bar_time")
    assert list(got.columns) == sorted(expected.columns)
    assert list(got.index) == list(expected.index)
    for sym in got.columns:
        assert got[sym].fillna(-9.0).tolist() == expected[sym].fillna(-9.0).tolist(), sym


def test_panel_pivot_keeps_only_listed_symbols_and_rejects_duplicates(spark):
    df = spark.createDataFrame([("a.SH", 1, 1.0), ("b.SZ", 1, 2.0), ("c.SZ", 2, 3.0)],
                               "symbol string, bar_time int, value double")
    wide = P.panel_pivot(df, ["b.SZ", "a.SH"])
    assert wide.columns == ["bar_time", "a.SH", "b.SZ"]
    assert [tuple(r) for r in wide.collect()] == [(1, 1.0, 2.0)]
    dup = df.unionByName(spark.createDataFrame([("a.SH", 1, 9.0)], df.schema))
    with pytest.raises(Exception, match="duplicate panel cell"):
        P.panel_pivot(dup, ["a.SH"]).collect()
