"""Ready-made jobs over a dataset root holding the standard tables.

Every function here takes ``(spark, root)``, reads the tables it needs from
``{root}/{table}.parquet`` and returns a lazy DataFrame (jobs that store their
results write them first and return the stored rows read back). They fix the
parameters of the library operators to the conventional defaults: 5-minute bars,
the all-day slice, threshold 1.0, H = 20 dates, k = 48 bars, a 140-day carry.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeofday import at_time_of_day, time_of_day
from ..market import DAILY_TIME, SLICES
from ..operators import bars as B
from ..operators import cancels as C
from ..operators import fundamentals as FU
from ..operators import panels as P
from ..operators import quality as Q
from ..operators import surge as S
from ..operators.calendar import all_trading_grids, trading_grid as grid_of
from ..operators.cleaning import (
    auction_clamp as clamp,
    executed_trades as fills,
    normalize_symbols as stock_symbols,
    normalize_symbols_bj as bj_symbols,
    session_filter as in_session,
    union_feeds as stack_feeds,
)
from ..sources.store import exists, materialize, new_location, read_store, write_partitioned
from ..sources.tables import as_date, read_table, table_path
from ..sources.ticks import scan_quotes as read_quotes
from ..sources.ticks import scan_snapshots as read_snapshots
from ..sources.ticks import scan_trades as read_trades
from . import factors as FX
from .specs import surge_spec_check as check_specs

log = logging.getLogger(__name__)

THRESHOLD = 1.0
LOOKBACK_DAYS = 20
LOOKBACK_BARS = 48
SURGE_RET_EOD_NAME = "surge_ret_m5_eod_allday_t1.0_mean"
SURGE_VOL_EOD_NAME = "surge_vol_m5_eod_allday_w5_t1.0_mean"
SAME_TIME_NAME = "surge_ret_m5_m10_sametime_d20_t1.0_mean"
ROLLING_NAME = "surge_ret_m5_m10_rolling_k48_t1.0_mean"
TICK_COLUMNS = ["seq", "exchange", "date", "inst_id", "xts", "px", "qty", "amt", "flag", "ch", "an", "bn"]
ADJ_VALUES = ["prxfac", "qtyfac", "adjf"]


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_trades(spark, table_path(root, "trade_ticks"))


def _bars(spark: SparkSession, root: str, freq: str = "5m") -> DataFrame:
    return B.trade_bars(_trades(spark, root), freq)


def _bars_once(spark: SparkSession, root: str, freq: str = "5m") -> DataFrame:
    """Bars for plans that use them several times: built from the ticks once and stored."""
    return materialize(_bars(spark, root, freq))


# ---------------------------------------------------------------- cleaning and scans

def session_filter(spark, root):
    return in_session(read_table(spark, root, "trade_ticks")).select(*TICK_COLUMNS)


def auction_clamp(spark, root):
    return clamp(read_table(spark, root, "trade_ticks")).select(*TICK_COLUMNS)


def normalize_symbols(spark, root):
    return stock_symbols(read_table(spark, root, "trade_ticks"))


def normalize_symbols_bj(spark, root):
    return bj_symbols(read_table(spark, root, "order_msgs"))


def executed_trades(spark, root):
    return fills(read_table(spark, root, "trade_ticks")).select("seq", "inst_id", "xts", "px", "qty", "flag")


def scan_trades(spark, root):
    return _trades(spark, root).drop("tod")


def scan_quotes(spark, root):
    return read_quotes(spark, table_path(root, "order_msgs")).drop("tod")


def scan_snapshots(spark, root):
    return read_snapshots(spark, table_path(root, "snap_ticks")).drop("tod")


def _snapshots(spark, root):
    return read_snapshots(spark, table_path(root, "snap_ticks"))


def union_feeds(spark, root):
    trades = read_table(spark, root, "trade_ticks").withColumn("kind", F.lit("trade"))
    orders = read_table(spark, root, "order_msgs").withColumn("kind", F.lit("order"))
    cols = ["kind", "seq", "exchange", "date", "inst_id", "xts", "px", "qty", "amt", "flag", "ch", "an", "bn",
            "order_no", "ty"]
    return stack_feeds(trades, orders).select(*cols)


def trading_grid(spark, root):
    return all_trading_grids(read_table(spark, root, "trade_days"))


# ---------------------------------------------------------------- bars

def bar_label(spark, root):
    return B.bar_label(_trades(spark, root), "5m").select("seq", "symbol", "date", "xts", "bar_time")


def grid_filter(spark, root):
    return B.labelled_on_grid(_trades(spark, root), "5m").select("seq", "symbol", "date", "xts", "bar_time")


def trade_bars(spark, root):
    return _bars(spark, root, "5m").select(*B.BAR_COLUMNS)


def custom_bars(spark, root):
    is_cancel = F.col("flag") == 52
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_cancel).alias("n_cancel"),
        F.coalesce(F.sum(F.when(is_cancel, F.col("qty"))), F.lit(0)).cast("bigint").alias("cancel_qty"),
        B.first_by_time("px").alias("first_px"),
        B.last_by_time("px").alias("last_px"),
    ]
    return B.custom_bars(_trades(spark, root), aggs, "1m").drop("bar_tod")


def prev_close_return(spark, root):
    raw = B.trade_bars(_trades(spark, root), "10m", with_returns=False)
    return B.prev_close_return(raw).select("symbol", "bar_time", "close", "pcls", "ret")


def session_slice(spark, root):
    bars = materialize(_bars(spark, root, "5m").select("symbol", "bar_time", "bar_tod", "vol", "close"))
    parts = [B.session_slice(bars, name).select(F.lit(name).alias("slice"), "symbol", "bar_time", "vol", "close")
             for name in SLICES]
    return reduce(DataFrame.unionByName, parts)


def relabel_m10(spark, root):
    return B.relabel_m10(_bars(spark, root, "1m")).select("symbol", "bar_time", "m10_time")


def bar_rollup(spark, root):
    m1 = _bars_once(spark, root, "1m")
    parts = [B.bar_rollup(m1, f).select(F.lit(name).alias("freq"), *B.BAR_COLUMNS)
             for name, f in (("M5", "5m"), ("M10", "10m"))]
    return reduce(DataFrame.unionByName, parts)


def snapshot_increments(spark, root):
    snaps = _snapshots(spark, root)
    return B.snapshot_increments(snaps).select(
        "seq", "symbol", "date", "xts", "qty_incr", "turnover_incr", "intra_high", "intra_low"
    )


def snapshot_bars(spark, root):
    return B.snapshot_bars(_snapshots(spark, root), "5m").select(*B.SNAPSHOT_BAR_COLUMNS)


BAR_FREQUENCIES = {"M1": "1m", "M5": "5m", "M10": "10m"}


def _store_bars(built: dict[str, DataFrame], store: str) -> DataFrame:
    """Write bars of several frequencies; the whole store read back."""
    parts = reduce(DataFrame.unionByName, [bars.select(F.lit(tag).alias("freq"), "*") for tag, bars in built.items()])
    write_partitioned(parts, store, ["freq", "date"], sort_cols=["symbol", "bar_time"])
    return read_store(parts.sparkSession, store, parts.schema)


def _after_stored(bars: DataFrame, stored: DataFrame, tag: str, dates: list) -> DataFrame:
    """Previous closes and returns of ``bars``, which cover only ``dates``, as the whole store gives them."""
    others = stored.where((F.col("freq") == tag) & ~F.col("date").isin(dates))
    last = others.groupBy("symbol", "date").agg(F.max("bar_time").alias("bar_time"), F.max_by("close", "bar_time").alias("close"))
    both = bars.drop("pcls", "ret").unionByName(last, allowMissingColumns=True)
    return B.prev_close_return(both).where(F.col("date").isin(dates)).select(*bars.columns)


def store_trade_bars(ticks: DataFrame, store: str, dates: list | None = None) -> DataFrame:
    """Store 1-, 5- and 10-minute bars of cleaned trade ticks under ``store``, by freq and date.

    With ``dates`` only those are read and replaced. The first bar of a day takes its
    previous close from the store, so dates can be run again, or one after the other, in
    order. A stopped run is repeated as it was. Returns the stored bars.
    """
    spark = ticks.sparkSession
    if dates is not None:
        dates = [as_date(d) for d in dates]
        ticks = ticks.where(F.col("date").isin(dates))
    m1 = materialize(B.trade_bars(ticks, "1m"))
    built = {tag: m1 if tag == "M1" else B.bar_rollup(m1, freq) for tag, freq in BAR_FREQUENCIES.items()}
    if dates is not None and exists(spark, store):
        stored = read_store(spark, store)
        built = {tag: materialize(_after_stored(bars, stored, tag, dates)) for tag, bars in built.items()}
    return _store_bars(built, store)


def store_snapshot_bars(snaps: DataFrame, store: str, dates: list | None = None) -> DataFrame:
    """Store 1-, 5- and 10-minute bars of cleaned snapshots; with ``dates`` only those are replaced.

    Returns the stored bars.
    """
    if dates is not None:
        snaps = snaps.where(F.col("date").isin([as_date(d) for d in dates]))
    m1 = materialize(B.snapshot_parts(snaps, "1m"))
    parts = {tag: m1 if tag == "M1" else B.snapshot_parts_rollup(m1, freq) for tag, freq in BAR_FREQUENCIES.items()}
    return _store_bars({tag: B.snapshot_bars_of(own) for tag, own in parts.items()}, store)


def trade_bar_job(spark, root, store: str | None = None, dates: list | None = None):
    """Clean trade ticks, store their bars (all dates, or those named) and return the store's bars."""
    store = store or new_location(spark, "trade_bars")
    return store_trade_bars(_trades(spark, root), store, dates).select("freq", *B.BAR_COLUMNS)


def snapshot_bar_job(spark, root, store: str | None = None, dates: list | None = None):
    """Clean snapshots, store their bars (all dates, or those named) and return the store's bars."""
    store = store or new_location(spark, "snapshot_bars")
    return store_snapshot_bars(_snapshots(spark, root), store, dates).select("freq", *B.SNAPSHOT_BAR_COLUMNS)


# ---------------------------------------------------------------- surge factors

def surge_flag_eod(spark, root):
    flags = S.surge_flag_eod(_bars(spark, root, "5m"), THRESHOLD, "all_day")
    return flags.select("symbol", "date", "bar_time", "vol", "bar_ret", "vol_mean", "vol_std", "is_surge")


def surge_ret_eod(spark, root):
    return S.surge_ret_eod(S.surge_flag_eod(_bars(spark, root, "5m"), THRESHOLD), "mean", SURGE_RET_EOD_NAME)


def surge_volatility(spark, root):
    flags = S.surge_flag_eod(_bars(spark, root, "5m"), THRESHOLD)
    return S.surge_volatility(flags, 5, "bar_ret").select("symbol", "date", "bar_time", "period_vol")


def surge_vol_eod(spark, root):
    flags = S.surge_flag_eod(_bars(spark, root, "5m"), THRESHOLD)
    return S.surge_vol_eod(S.surge_volatility(flags, 5, "bar_ret"), "mean", SURGE_VOL_EOD_NAME)


def same_time_baseline(spark, root):
    base = S.same_time_baseline(_bars_once(spark, root, "5m"), LOOKBACK_DAYS)
    return base.select("symbol", "date", "bar_time", "day_idx", "vol", "vol_mean_baseline", "vol_std_baseline")


def surge_flag_same_time(spark, root):
    flags = S.surge_flag_same_time(_bars_once(spark, root, "5m"), LOOKBACK_DAYS, THRESHOLD)
    return flags.select("symbol", "date", "bar_time", "vol", "is_surge")


def surge_flag_rolling(spark, root):
    flags = S.surge_flag_rolling(_bars(spark, root, "5m"), LOOKBACK_BARS, THRESHOLD)
    return flags.select("symbol", "date", "bar_time", "vol", "is_surge")


def surge_ret_m10_same_time(spark, root):
    flags = S.surge_flag_same_time(_bars_once(spark, root, "5m"), LOOKBACK_DAYS, THRESHOLD)
    return S.surge_ret_m10(flags, "mean", SAME_TIME_NAME)


def surge_ret_m10_rolling(spark, root):
    flags = S.surge_flag_rolling(_bars(spark, root, "5m"), LOOKBACK_BARS, THRESHOLD)
    return S.surge_ret_m10(flags, "mean", ROLLING_NAME)


def surge_periods(spark, root):
    flags = S.surge_flag_eod(_bars(spark, root, "5m"), THRESHOLD)
    return S.surge_periods(flags).select(
        "symbol", "date", "bar_time", "is_surge", "period_id", "bar_rank", "in_surge_period"
    )


def surge_rate(spark, root):
    bars = _bars_once(spark, root, "5m")
    return reduce(DataFrame.unionByName, [
        Q.surge_rate(S.surge_flag_eod(bars, THRESHOLD), "eod"),
        Q.surge_rate(S.surge_flag_same_time(bars, LOOKBACK_DAYS, THRESHOLD), "same_time"),
        Q.surge_rate(S.surge_flag_rolling(bars, LOOKBACK_BARS, THRESHOLD), "rolling"),
    ])


def surge_spec_check(spark, root):
    report = check_specs(read_table(spark, root, "surge_specs"))
    return report.select("spec_id", "valid", "factor_name", "duplicate", "reason")


def surge_factor_run(spark, root):
    return FX.surge_factor_run(_trades(spark, root), read_table(spark, root, "surge_specs"))


def surge_factor_day(spark, root):
    return FX.surge_factor_day(_trades(spark, root), read_table(spark, root, "surge_specs"))


def factor_batch(spark, root):
    """Every spec for every tick date in one pass, stored routed by name; the stored rows."""
    store = new_location(spark, "factor_store")
    FX.factor_batch_to_store(spark, _trades(spark, root), read_table(spark, root, "surge_specs"), store)
    return FX.read_factor_store(spark, store).select(*S.FACTOR_COLUMNS)


def merge_factor_runs(spark, root):
    bars = _bars_once(spark, root, "5m")
    flags = S.surge_flag_eod(bars, THRESHOLD)
    ret = S.surge_ret_eod(flags, "mean", SURGE_RET_EOD_NAME)
    vol = S.surge_vol_eod(S.surge_volatility(flags, 5, "bar_ret"), "mean", SURGE_VOL_EOD_NAME)
    return stack_feeds(ret, vol)


def factor_write_routed(spark, root):
    factors = FX.factor_batch(_trades(spark, root), read_table(spark, root, "surge_specs"))
    store = new_location(spark, "factor_store")
    FX.factor_write_routed(factors, store)
    return FX.read_factor_store(spark, store)


def variable_catalog(spark, root):
    stored = factor_write_routed(spark, root)
    cat = F.coalesce(F.col("category"), F.lit("EOD"))
    return stored.select(cat.alias("cat_name"), F.col("factor_name").alias("var_name")).distinct().withColumn(
        "full_name", F.concat_ws("__", "var_name", "cat_name")
    )


def coverage_summary(spark, root):
    return Q.coverage_summary(surge_factor_run(spark, root))


def validate_factors(spark, root):
    return Q.validate_factors(surge_factor_run(spark, root))


# ---------------------------------------------------------------- cancellation factors

def _orders(spark, root):
    return read_table(spark, root, "order_msgs")


def _raw_trades(spark, root):
    return read_table(spark, root, "trade_ticks")


def cancels_sh(spark, root):
    return C.cancels_sh(_orders(spark, root))


def cancels_sz(spark, root):
    return C.cancels_sz(_raw_trades(spark, root))


def distinct_orders(spark, root):
    return C.distinct_orders(_orders(spark, root))


def cancel_order_join(spark, root):
    cancels = C.cancels_sh(_orders(spark, root)).unionByName(C.cancels_sz(_raw_trades(spark, root)))
    return C.cancel_order_join(cancels, C.distinct_orders(_orders(spark, root)))


def order_lifetime(spark, root):
    return C.order_lifetime(cancel_order_join(spark, root))


def cancel_buckets(spark, root):
    return C.cancel_buckets(order_lifetime(spark, root))


def cancel_ratios(spark, root):
    return C.cancel_ratios(cancel_buckets(spark, root))


def lunch_slot_replace(spark, root):
    return C.lunch_slot_replace(cancel_ratios(spark, root))


def grid_densify(spark, root):
    named = bj_symbols(lunch_slot_replace(spark, root))
    return C.grid_densify(named).select("symbol", "date", "bar_time", *C.RATIO_COLUMNS)


def partition_audit(spark, root):
    feeds = {
        "trade": _raw_trades(spark, root),
        "order": _orders(spark, root),
        "snapshot": read_table(spark, root, "snap_ticks"),
    }
    return Q.partition_audit(feeds)


def _runnable_dates(spark, root) -> DataFrame:
    audit = partition_audit(spark, root)
    return audit.where("runnable").select("date").distinct()


def cancel_factors(orders: DataFrame, trades: DataFrame, runnable: DataFrame) -> DataFrame:
    """Long cancel factors on the dates that have every required input."""
    keep = F.broadcast(runnable)
    wide = C.cancel_factor_frame(orders.join(keep, "date", "left_semi"), trades.join(keep, "date", "left_semi"))
    return C.unpivot_factors(wide)


def cancel_factor_job(spark, root):
    """Four cancellation factors for every runnable date, stored by factor name and date."""
    audit = materialize(partition_audit(spark, root))
    skipped = audit.where(~F.col("runnable")).select("date").distinct().orderBy("date").collect()
    if skipped:
        log.warning("cancel factors: skipping dates without all inputs: %s", [r.date for r in skipped])
    runnable = audit.where("runnable").select("date").distinct()
    factors = cancel_factors(_orders(spark, root), _raw_trades(spark, root), runnable)
    store = new_location(spark, "cancel_factors")
    write_partitioned(factors, store, ["factor_name", "date"], sort_cols=["symbol", "bar_time"])
    return read_store(spark, store, factors.schema).select(*S.FACTOR_COLUMNS)


def cancel_factor_day(spark, root, date=None):
    """The cancellation factors of one date (default: the last trade date), reading only that date."""
    trades_all = _raw_trades(spark, root)
    day = as_date(date) if date is not None else trades_all.agg(F.max("date")).first()[0]
    day_col = F.col("date") == F.lit(day)
    trades = trades_all.where(day_col)
    orders = _orders(spark, root).where(day_col)
    audit = Q.partition_audit({"trade": trades, "order": orders})
    runnable = audit.where("runnable").select("date").distinct()
    if not runnable.take(1):
        log.warning("cancel factors: %s lacks required inputs; nothing computed", day)
        return cancel_factors(orders, trades, runnable).select(*S.FACTOR_COLUMNS).limit(0)
    factors = cancel_factors(orders, trades, runnable)
    store = new_location(spark, "cancel_factors_day")
    write_partitioned(factors, store, ["factor_name", "date"], sort_cols=["symbol", "bar_time"])
    return read_store(spark, store, factors.schema).select(*S.FACTOR_COLUMNS)


# ---------------------------------------------------------------- reference data and fundamentals

def security_master(spark, root):
    return FU.security_master(read_table(spark, root, "sec_master"), read_table(spark, root, "sid_overrides"))


def relabel_ids(spark, root):
    return FU.relabel_ids(read_table(spark, root, "adj_factors"), security_master(spark, root), ADJ_VALUES)


def report_day_index(spark, root):
    out = FU.report_day_index(read_table(spark, root, "fin_reports"), read_table(spark, root, "trade_days"))
    return out.select("sid", "var_name", "quarter", "report_date", "value", "day_idx")


def fundamentals_asof(spark, root):
    cal = read_table(spark, root, "trade_days")
    carried = FU.fundamentals_asof(report_day_index(spark, root), cal, 140)
    owners = security_master(spark, root).where(F.col("sid") == F.col("ticker_sid"))
    return carried.join(owners.select("sid", F.col("ticker").alias("symbol")), "sid").select(
        "symbol", "var_name", "date", "value"
    )


def bounded_ffill(spark, root):
    return FU.bounded_ffill(read_table(spark, root, "adj_factors"), read_table(spark, root, "trade_days"), "adjf", 2)


def cumulative_adjustment(spark, root):
    return FU.cumulative_adjustment(relabel_ids(spark, root)).select(
        "symbol", "date", "prxfac", "qtyfac", "cumprx", "cumqty"
    )


def rebased_adjustment(spark, root):
    return FU.rebased_adjustment(relabel_ids(spark, root)).select("symbol", "date", "adjf", "rebased")


def fundamentals_daily_job(spark, root):
    """Daily ticker panels of every fundamental variable, stored by name and date."""
    indexed = report_day_index(spark, root)
    outside = indexed.where(F.col("report_date").isNotNull() & F.col("day_idx").isNull()).count()
    if outside:
        log.warning("fundamentals: %d report rows fall outside the trading calendar", outside)
    rows = fundamentals_asof(spark, root)
    panels = rows.select(
        "symbol", "date", at_time_of_day(F.col("date"), DAILY_TIME).alias("bar_time"),
        F.col("value").alias("factor_value"), F.col("var_name").alias("factor_name"),
    )
    store = new_location(spark, "fundamentals")
    write_partitioned(panels, store, ["factor_name", "date"], sort_cols=["symbol"])
    return read_store(spark, store, panels.schema).select(*S.FACTOR_COLUMNS)


def adjustment_daily_job(spark, root):
    """Cumulative and rebased adjustment panels by ticker, stored long by name and date."""
    rel = relabel_ids(spark, root)
    wide = FU.rebased_adjustment(FU.cumulative_adjustment(rel))
    names = ["prxfac", "qtyfac", "cumprx", "cumqty", "adjf", "rebased"]
    long = wide.unpivot(["symbol", "date"], names, "name", "value")
    store = new_location(spark, "adjustments")
    write_partitioned(long, store, ["name", "date"], sort_cols=["symbol"])
    back = read_store(spark, store, long.schema)
    return back.groupBy("symbol", "date").pivot("name", names).agg(F.first("value")).select("symbol", "date", *names)


# ---------------------------------------------------------------- panels and stores

def _close_m10(spark, root) -> DataFrame:
    return _bars(spark, root, "10m").select("symbol", "date", "bar_time", "bar_tod", F.col("close").alias("value"))


def panel_align(spark, root):
    template = read_table(spark, root, "univ_daily").select(F.col("ticker").alias("symbol"), "date")
    return P.panel_align(template, rebased_adjustment(spark, root), ["symbol", "date"], ["rebased"])


def panel_pack(spark, root):
    return P.panel_pack(_close_m10(spark, root))


def panel_unpack(spark, root):
    grid = grid_of(read_table(spark, root, "trade_days"), "M10")
    return P.panel_unpack(panel_pack(spark, root), grid)


def panel_pivot(spark, root):
    """The 10-minute close panel exported wide: one column per symbol present in it."""
    closes = materialize(_close_m10(spark, root))
    symbols = [r.symbol for r in closes.select("symbol").distinct().collect()]
    return P.panel_pivot(closes, symbols)


def merge_panels(spark, root):
    return P.merge_panels(materialize(_close_m10(spark, root)))


def infer_frequency(spark, root):
    bars = FX.bars_by_frequency(_trades(spark, root), {"m1", "m5", "m10"})
    panels = [bars[t].select(F.lit(t.upper()).alias("panel"), "bar_time", "bar_tod") for t in ("m1", "m5", "m10")]
    flags = S.surge_flag_eod(bars["m5"], THRESHOLD)
    eod = S.surge_ret_eod(flags, "mean", SURGE_RET_EOD_NAME)
    panels.append(eod.select(F.col("factor_name").alias("panel"), "bar_time", time_of_day("bar_time").alias("bar_tod")))
    return P.infer_frequency(reduce(DataFrame.unionByName, panels))


class FrequencyMismatch(ValueError):
    """A panel's times of day match no trading grid."""


def panel_write(values: DataFrame, store: str, name: str, start=None, end=None, freq: str | None = None) -> None:
    """Save a long panel (symbol, date, bar_time, value) under ``name`` for an inclusive date range.

    The frequency is inferred from the panel's times unless given; no match raises.
    Only the dates written are replaced.
    """
    panel = values
    if start is not None:
        panel = panel.where(F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        panel = panel.where(F.col("date") <= F.lit(as_date(end)))
    if freq is None:
        cols = ["bar_time", "bar_tod"] if "bar_tod" in panel.columns else ["bar_time"]
        found = P.infer_frequency(panel.select(F.lit(name).alias("panel"), *cols)).first()
        if found is None or found.grid is None:
            raise FrequencyMismatch(f"panel {name!r} matches no trading grid")
        freq = found.grid
    rows = panel.select(F.lit(freq).alias("freq"), F.lit(name).alias("name"), "symbol", "date", "bar_time", "value")
    write_partitioned(rows, store, ["freq", "name", "date"], sort_cols=["symbol", "bar_time"])


def panel_read(spark: SparkSession, store: str, name: str, calendar: DataFrame, freq: str = "M10",
               start=None, end=None) -> DataFrame:
    """Read one stored variable for a date range, with its slot on the trading grid.

    The name and date predicates are partition filters, so other partitions are never read.
    """
    df = read_store(spark, store).where((F.col("name") == name) & (F.col("freq") == freq))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(as_date(end)))
    grid = F.broadcast(grid_of(calendar, freq).select("date", "bar_time", "slot"))
    return df.join(grid, ["date", "bar_time"], "left").select("symbol", "date", "slot", "bar_time", "value")


def _written_panel(spark, store) -> DataFrame:
    return read_store(spark, store).select("name", "freq", "symbol", "date", "bar_time", "value")


def panel_write_query(spark, root):
    store = new_location(spark, "panels")
    panel_write(materialize(_close_m10(spark, root)), store, "close_m10")
    return _written_panel(spark, store)


def panel_write_many(spark, root, prefix: str = "px"):
    bars = _bars_once(spark, root, "10m")
    store = new_location(spark, "panels")
    for i, field in enumerate(["open", "high", "low", "close"]):
        values = bars.select("symbol", "date", "bar_time", "bar_tod", F.col(field).alias("value"))
        if not values.take(1):
            continue
        panel_write(values, store, f"{prefix}_{i}")
    return _written_panel(spark, store)


def panel_read_query(spark, root):
    store = new_location(spark, "panels")
    panel_write(materialize(_close_m10(spark, root)), store, "close_m10")
    return panel_read(spark, store, "close_m10", read_table(spark, root, "trade_days"))


def bar_field_read(spark, root, field: str = "vwap"):
    universe = read_table(spark, root, "univ_daily").where("in_univ").select(
        F.col("ticker").alias("symbol"), "date"
    )
    bars = _bars(spark, root, "10m").join(universe, ["symbol", "date"], "left_semi")
    return bars.select("bar_time", "symbol", F.col(field).alias("value"))


def panel_bundle(spark, root):
    returns = materialize(_bars(spark, root, "10m").select("symbol", "bar_time", "ret"))
    return P.panel_bundle(returns, read_table(spark, root, "univ_daily"))

