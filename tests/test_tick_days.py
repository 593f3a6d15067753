"""Ticks stored bare, one file for each feed, exchange and day."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickforge.operators import bars as B
from tickforge.sources.tables import table_path
from tickforge.sources.ticks import read_tick_days, scan_snapshots, scan_tick_days, scan_trades

from .conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """The last three days of trades, each a file of its own without seq, exchange and date."""
    root = tmp_path_factory.mktemp("ticks")
    table = pq.read_table(table_path(data_dir("sf0.001"), "trade_ticks")).to_pandas().sort_values("seq")
    days = sorted(table["date"].unique())[-3:]
    for (exchange, day), rows in table[table["date"].isin(days)].groupby(["exchange", "date"]):
        target = root / "trade" / exchange
        target.mkdir(parents=True, exist_ok=True)
        rows.drop(columns=["seq", "exchange", "date"]).to_parquet(target / f"{day:%Y%m%d}", index=False, coerce_timestamps="us")
    return str(root), days


def test_bare_days_give_the_bars_of_the_flat_table(spark, folder):
    root, days = folder
    flat = scan_trades(spark, table_path(data_dir("sf0.001"), "trade_ticks"), dates=days)
    bare = scan_tick_days(spark, root, "trade", days)
    assert_same_rows(B.trade_bars(bare).select(*B.BAR_COLUMNS).collect(),
                     B.trade_bars(flat).select(*B.BAR_COLUMNS).collect(), "bars of bare days")


def test_only_requested_days_are_opened(spark, folder):
    root, days = folder
    one = read_tick_days(spark, root, "trade", [f"{days[1]:%Y%m%d}"], ["SH"])
    assert [f.rsplit("/", 1)[1] for f in one.inputFiles()] == [f"{days[1]:%Y%m%d}"]
    assert {(r.exchange, r.date) for r in one.select("exchange", "date").distinct().collect()} == {("SH", days[1])}
    assert len(read_tick_days(spark, root, "trade").inputFiles()) == 6


def test_rows_of_part_files_are_numbered_in_turn(spark, tmp_path):
    day = f"{tmp_path}/snap/SZ/20240301"
    spark.range(0, 40, 1, 4).select(F.col("id").alias("inst_id")).write.parquet(day)
    rows = read_tick_days(spark, str(tmp_path), "snap", ["2024-03-01"], ["SZ"]).orderBy("seq").collect()
    assert [r.inst_id for r in rows] == list(range(40)) and len({r.seq for r in rows}) == 40
    assert {r.date for r in rows} == {dt.date(2024, 3, 1)}


def test_snapshot_bars_roll_up_to_the_direct_ones(spark):
    snaps = scan_snapshots(spark, table_path(data_dir("sf0.001"), "snap_ticks"))
    parts = B.snapshot_parts(snaps, "1m")
    for freq in ("5m", "10m"):
        rolled = B.snapshot_bars_of(B.snapshot_parts_rollup(parts, freq)).select(*B.SNAPSHOT_BAR_COLUMNS)
        direct = B.snapshot_bars(snaps, freq).select(*B.SNAPSHOT_BAR_COLUMNS)
        assert_same_rows(rolled.collect(), direct.collect(), f"snapshot roll-up {freq}")
