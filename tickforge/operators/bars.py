"""Bars: labelling, grid filter, trade and snapshot OHLCV bars, roll-up and slices.

Bars are labelled by the end of a right-closed interval and are sparse: an
interval without ticks has no bar. First and last prices are taken in
(cleaned time, seq) order with ``min_by``/``max_by``, which aggregate partially on
the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grid import on_grid
from ..functions.timeofday import at_time_of_day, ceil_to_multiple, time_of_day
from ..market import AFTERNOON_CLOSE, AFTERNOON_OPEN, MORNING_CLOSE, MORNING_OPEN, Frequency, parse_frequency, slice_bounds
from .cleaning import executed_trades

BAR_COLUMNS = ["symbol", "date", "bar_time", "open", "high", "low", "close", "vol", "amt",
               "vwap", "ret", "pcls", "trade_count"]
SNAPSHOT_BAR_COLUMNS = BAR_COLUMNS[:-1]
LABEL_TOD = "label_tod"


def _bar_tod() -> Column:
    """Aggregate keeping the bar end's time of day (constant within a bar)."""
    return F.max(LABEL_TOD).alias("bar_tod")


def bar_time_of_day(df: DataFrame, bar_col: str = "bar_time") -> Column:
    """Time of day of a bar's end: the bars' own ``bar_tod`` column when present.

    Bar builders emit ``bar_tod`` as an aggregate output, so filters on it stay
    above the aggregation instead of being re-derived inside the tick stage.
    """
    if bar_col == "bar_time" and "bar_tod" in df.columns:
        return F.col("bar_tod")
    return time_of_day(bar_col)


def tick_order(time_col: str = "xts", seq_col: str = "seq") -> Column:
    """Ordering key of ticks: cleaned time, then file row order for ties."""
    return F.struct(F.col(time_col), F.col(seq_col))


def first_by_time(value: str, time_col: str = "xts", seq_col: str = "seq") -> Column:
    """Aggregate: the value of the earliest row by (time, seq)."""
    return F.min_by(F.col(value), tick_order(time_col, seq_col))


def last_by_time(value: str, time_col: str = "xts", seq_col: str = "seq") -> Column:
    """Aggregate: the value of the latest row by (time, seq)."""
    return F.max_by(F.col(value), tick_order(time_col, seq_col))


def label_time_of_day(ts: Column | str, freq) -> Column:
    """Time of day (microseconds) of the end of the right-closed bar holding ``ts``."""
    f = parse_frequency(freq)
    return ceil_to_multiple(time_of_day(ts), f.micros)


def _tick_time_of_day(df: DataFrame, time_col: str) -> Column:
    """The tick's time of day: the cleaned ``tod`` column when the scan provided it."""
    if time_col == "xts" and "tod" in df.columns:
        return F.col("tod")
    return time_of_day(time_col)


def bar_label_column(ts: Column | str, freq) -> Column:
    """End of the right-closed bar interval holding ``ts``: (end - f, end]."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return at_time_of_day(ts, label_time_of_day(ts, freq))


def bar_label(df: DataFrame, freq="5m", time_col: str = "xts", out_col: str = "bar_time") -> DataFrame:
    """Add the bar label of each tick; a tick exactly on a boundary keeps that boundary."""
    f = parse_frequency(freq)
    label = ceil_to_multiple(_tick_time_of_day(df, time_col), f.micros)
    return df.withColumn(out_col, at_time_of_day(F.col(time_col), label))


def grid_filter(df: DataFrame, freq="5m", bar_col: str = "bar_time") -> DataFrame:
    """Keep rows whose label is one of the frequency's slots (so 13:00 is dropped)."""
    f = parse_frequency(freq)
    return df.where(on_grid(bar_time_of_day(df, bar_col), f))


def labelled_on_grid(ticks: DataFrame, freq, time_col: str = "xts", out_col: str = "bar_time") -> DataFrame:
    """Bar label plus grid filter in one step, filtering on the integer label time.

    Equivalent to ``grid_filter(bar_label(ticks))`` but the filter tests the label's
    time of day directly, which keeps the generated code small when the tick time
    is itself a derived (cleaned) expression.
    """
    f = parse_frequency(freq)
    lt = "__label_tod"
    label = ceil_to_multiple(_tick_time_of_day(ticks, time_col), f.micros)
    out = ticks.withColumn(lt, label).where(on_grid(F.col(lt), f))
    return out.withColumn(out_col, at_time_of_day(F.col(time_col), F.col(lt))).withColumnRenamed(lt, LABEL_TOD)


def with_vwap(bars: DataFrame) -> DataFrame:
    """vwap = amt / vol, null when vol <= 0."""
    return bars.withColumn(
        "vwap", F.when(F.col("vol") > 0, F.try_divide(F.col("amt"), F.col("vol").cast("double")))
    )


def prev_close_return(bars: DataFrame, by: Sequence[str] = ("symbol",),
                      order_col: str = "bar_time") -> DataFrame:
    """pcls = close of the previous existing bar of the series (across days); ret = close/pcls - 1.

    ret is null when pcls is null or <= 0. The window is per symbol, so its size is
    bounded by bars per day times days, whatever the tick volume.
    """
    w = Window.partitionBy(*by).orderBy(order_col)
    pcls = F.lag("close").over(w)
    return bars.withColumn("pcls", pcls).withColumn(
        "ret", F.when(F.col("pcls") > 0, F.try_divide(F.col("close"), F.col("pcls")) - 1)
    )


def custom_bars(ticks: DataFrame, aggs: Sequence[Column], freq="1m", time_col: str = "xts",
                by: Sequence[str] = ("symbol", "date"), filter_valid: bool = True) -> DataFrame:
    """Label ticks, group per (by, bar_time) with caller aggregates, keep on-grid bars.

    All rows are kept (cancels included); choose the aggregates accordingly.
    """
    if filter_valid:
        labelled = labelled_on_grid(ticks, freq, time_col)
    else:
        labelled = bar_label(ticks, freq, time_col)
        labelled = labelled.withColumn(LABEL_TOD, time_of_day("bar_time"))
    return labelled.groupBy(*by, "bar_time").agg(*aggs, _bar_tod())


def trade_bars(ticks: DataFrame, freq="5m", by: Sequence[str] = ("symbol", "date"),
               with_returns: bool = True) -> DataFrame:
    """OHLCV bars with trade counts from cleaned trade ticks.

    Cancels and null flags are dropped first. open/close are the first/last fill by
    (xts, seq); vol and amt are sums; trade_count counts fills. vwap, then pcls and
    ret across days per symbol.
    """
    fills = labelled_on_grid(executed_trades(ticks), freq)
    bars = fills.groupBy(*by, "bar_time").agg(
        first_by_time("px").alias("open"),
        F.max("px").alias("high"),
        F.min("px").alias("low"),
        last_by_time("px").alias("close"),
        F.sum("qty").alias("vol"),
        F.sum("amt").alias("amt"),
        F.count(F.lit(1)).alias("trade_count"),
        _bar_tod(),
    )
    bars = with_vwap(bars)
    if with_returns:
        keys = [c for c in by if c != "date"] or ["symbol"]
        bars = prev_close_return(bars, keys)
        return bars.select(*by, *[c for c in BAR_COLUMNS if c not in by], "bar_tod")
    return bars


def trade_bar_parts(ticks: DataFrame, freq="5m", by: Sequence[str] = ("symbol", "date")) -> DataFrame:
    """What some of the ticks of each bar give, to be merged by :func:`merge_trade_bars`."""
    fills = labelled_on_grid(executed_trades(ticks), freq)
    return fills.groupBy(*by, "bar_time").agg(
        F.min(tick_order()).alias("first_at"),
        F.max(tick_order()).alias("last_at"),
        first_by_time("px").alias("open"),
        F.max("px").alias("high"),
        F.min("px").alias("low"),
        last_by_time("px").alias("close"),
        F.sum("qty").alias("vol"),
        F.sum("amt").alias("amt"),
        F.count(F.lit(1)).alias("trade_count"),
        _bar_tod(),
    )


def merge_trade_bars(parts: DataFrame, by: Sequence[str] = ("symbol", "date")) -> DataFrame:
    """Trade bars, without pcls and ret, from the parts that several sets of ticks gave."""
    return with_vwap(parts.groupBy(*by, "bar_time").agg(
        F.min_by("open", "first_at").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_at").alias("close"),
        F.sum("vol").alias("vol"),
        F.sum("amt").alias("amt"),
        F.sum("trade_count").alias("trade_count"),
        F.max("bar_tod").alias("bar_tod"),
    ))


def bar_rollup(bars: DataFrame, freq="5m") -> DataFrame:
    """Roll finer trade bars up to a coarser frequency.

    Each bar goes to the coarse slot at or after its label; open of the earliest,
    close of the latest, max high, min low, summed vol, amt and trade_count, then
    vwap, pcls and ret recomputed at the coarse frequency. Equals bars built
    directly from the ticks, because every coarse boundary is a fine boundary.
    """
    f = parse_frequency(freq)
    coarse_tod = ceil_to_multiple(bar_time_of_day(bars), f.micros)
    rolled = (
        bars.withColumn(LABEL_TOD, coarse_tod)
        .withColumn("coarse_time", at_time_of_day(F.col("bar_time"), F.col(LABEL_TOD)))
        .groupBy("symbol", "date", "coarse_time")
        .agg(
            F.min_by("open", "bar_time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "bar_time").alias("close"),
            F.sum("vol").alias("vol"),
            F.sum("amt").alias("amt"),
            F.sum("trade_count").alias("trade_count"),
            _bar_tod(),
        )
        .withColumnRenamed("coarse_time", "bar_time")
    )
    rolled = prev_close_return(with_vwap(rolled))
    return rolled.select(*BAR_COLUMNS, "bar_tod")


def session_slice(bars: DataFrame, name: str = "all_day", freq: Frequency | str | None = None,
                  bar_col: str = "bar_time") -> DataFrame:
    """Keep bars whose end lies in a named inclusive slice (and on the grid when freq is given)."""
    lo, hi = slice_bounds(name)
    tod = bar_time_of_day(bars, bar_col)
    df = bars.where(tod.between(lo, hi))
    if freq is not None:
        df = grid_filter(df, freq, bar_col)
    return df


def clamped_m10(tod: Column) -> Column:
    """Ten-minute slot (time of day) for any time of day, on the grid or not.

    The first slot at or after it; times inside the lunch break go to 11:30 and times
    after 15:00 to 15:00.
    """
    step = parse_frequency("10m").micros
    return (
        F.when(tod <= MORNING_OPEN + step, F.lit(MORNING_OPEN + step))
        .when((tod > MORNING_CLOSE) & (tod < AFTERNOON_OPEN), F.lit(MORNING_CLOSE))
        .when((tod >= AFTERNOON_OPEN) & (tod <= AFTERNOON_OPEN + step), F.lit(AFTERNOON_OPEN + step))
        .when(tod > AFTERNOON_CLOSE, F.lit(AFTERNOON_CLOSE))
        .otherwise(ceil_to_multiple(tod, step))
    )


def relabel_m10(df: DataFrame, bar_col: str = "bar_time", out_col: str = "m10_time") -> DataFrame:
    """Map an on-grid 1/5/10-minute label to the first 10-minute slot at or after it."""
    m10 = ceil_to_multiple(bar_time_of_day(df, bar_col), parse_frequency("10m").micros)
    return df.withColumn(out_col, at_time_of_day(F.col(bar_col), m10))


def snapshot_increments(snaps: DataFrame, reset_daily: bool = True) -> DataFrame:
    """Per-snapshot volume and turnover increments and intra-interval extremes.

    Rows are ordered by (cleaned xts, seq) within each symbol-day (or symbol, with
    ``reset_daily=False``). The first row's increment is the cumulative value; a
    null difference falls back to it too. intra_high is the high on the first row
    or when the running high rose, else last; intra_low mirrors it.
    """
    keys = ["symbol", "date"] if reset_daily else ["symbol"]
    w = Window.partitionBy(*keys).orderBy("xts", "seq")
    prev_qty = F.lag("qty").over(w)
    prev_turn = F.lag("turnover").over(w)
    prev_high = F.lag("high").over(w)
    prev_low = F.lag("low").over(w)
    return (
        snaps.withColumn("qty_incr", F.coalesce(F.col("qty") - prev_qty, F.col("qty")))
        .withColumn("turnover_incr", F.coalesce(F.col("turnover") - prev_turn, F.col("turnover")))
        .withColumn(
            "intra_high",
            F.when(prev_high.isNull() | (F.col("high") > prev_high), F.col("high")).otherwise(F.col("last")),
        )
        .withColumn(
            "intra_low",
            F.when(prev_low.isNull() | (F.col("low") < prev_low), F.col("low")).otherwise(F.col("last")),
        )
    )


def snapshot_parts(snaps: DataFrame, freq="1m", reset_daily: bool = True) -> DataFrame:
    """What each bar's own snapshots give: sums, extremes, and first and last values."""
    lab = labelled_on_grid(snapshot_increments(snaps, reset_daily), freq)
    order = tick_order()
    return lab.groupBy("symbol", "date", "bar_time").agg(
        F.sum("qty_incr").alias("vol"),
        F.sum("turnover_incr").alias("amt"),
        F.max("intra_high").alias("high"),
        F.min("intra_low").alias("low"),
        F.max_by("last", order).alias("close"),
        F.min_by("last", order).alias("first_last"),
        F.min_by("pcls", order).alias("first_pcls"),
        _bar_tod(),
    )


def snapshot_parts_rollup(parts: DataFrame, freq="5m") -> DataFrame:
    """Roll the parts of finer bars up to a coarser frequency."""
    coarse_tod = ceil_to_multiple(F.col("bar_tod"), parse_frequency(freq).micros)
    return (
        parts.withColumn(LABEL_TOD, coarse_tod)
        .withColumn("coarse_time", at_time_of_day(F.col("bar_time"), F.col(LABEL_TOD)))
        .groupBy("symbol", "date", "coarse_time")
        .agg(
            F.sum("vol").alias("vol"),
            F.sum("amt").alias("amt"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "bar_time").alias("close"),
            F.min_by("first_last", "bar_time").alias("first_last"),
            F.min_by("first_pcls", "bar_time").alias("first_pcls"),
            _bar_tod(),
        )
        .withColumnRenamed("coarse_time", "bar_time")
    )


def snapshot_bars_of(parts: DataFrame, reset_daily: bool = True) -> DataFrame:
    """Snapshot bars from their parts: adds open, pcls, ret and vwap."""
    w = Window.partitionBy("symbol", *(["date"] if reset_daily else [])).orderBy("bar_time")
    is_first = F.lag("bar_time").over(w).isNull()
    prev_close = F.lag("close").over(w)
    bars = (
        parts.withColumn("open", F.when(is_first, F.col("first_last")).otherwise(prev_close))
        .withColumn("pcls", F.when(is_first, F.col("first_pcls")).otherwise(prev_close))
        .withColumn("ret", F.when(F.col("pcls") > 0, F.try_divide(F.col("close"), F.col("pcls")) - 1))
    )
    return with_vwap(bars).select(*SNAPSHOT_BAR_COLUMNS, "bar_tod")


def snapshot_bars(snaps: DataFrame, freq="5m", reset_daily: bool = True) -> DataFrame:
    """OHLCV bars from cumulative snapshots.

    vol and amt sum the increments, high/low are extremes of the intra-interval
    highs and lows, close is the final snapshot's last. open and pcls are the
    previous bar's close in the same symbol-day (with ``reset_daily=False``, in the
    whole series); the first bar uses its first snapshot's last and feed pcls. open
    can fall outside [low, high].
    """
    return snapshot_bars_of(snapshot_parts(snaps, freq, reset_daily), reset_daily)


def bar_return(bars: DataFrame) -> DataFrame:
    """bar_ret = (close - open) / open, null when open <= 0."""
    return bars.withColumn(
        "bar_ret",
        F.when(F.col("open") > 0, F.try_divide(F.col("close") - F.col("open"), F.col("open"))),
    )
