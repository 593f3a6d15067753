"""Volume-surge detection and the factors built from surge bars.

A bar is a surge when ``vol > mean + threshold * std`` (strict, sample std, false
when std is null or 0). Three baselines exist:

* whole day (EOD): every bar of the symbol-day's slice, current and later ones;
* same time of day: the symbol's bars at that time over the previous H dates;
* rolling: exactly the previous k bars of the symbol, across lunch and days.

Every window is partitioned by symbol (and day or time of day), so its size is
bounded by bars per day times days, independent of tick volume or hot symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.stats import intraday_stat
from ..functions.timeofday import at_time_of_day, time_of_day
from ..market import DAILY_TIME
from .bars import bar_return, bar_time_of_day, relabel_m10, session_slice

FACTOR_COLUMNS = ["symbol", "date", "bar_time", "factor_value", "factor_name"]


def surge_condition(vol: Column, mean: Column, std: Column, threshold: float) -> Column:
    """Strict surge test; never null."""
    hit = std.isNotNull() & (std != 0) & (vol > mean + F.lit(float(threshold)) * std)
    return F.coalesce(hit, F.lit(False))


def date_index(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """0-based index of the distinct dates of a frame: ``(date, day_idx)``.

    The distinct dates are trading days, bounded by the calendar (a few hundred a
    year), so the single ranking partition is tiny.
    """
    d = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    return d.withColumn("day_idx", (F.row_number().over(Window.orderBy(date_col)) - 1).cast("int"))


def surge_flag_eod(bars: DataFrame, threshold: float = 1.0, trading_slice: str = "all_day") -> DataFrame:
    """Flag bars against the mean and sample std of their symbol-day slice."""
    sliced = bar_return(session_slice(bars, trading_slice))
    day = Window.partitionBy("symbol", "date")
    return (
        sliced.withColumn("vol_mean", F.avg("vol").over(day))
        .withColumn("vol_std", F.stddev_samp("vol").over(day))
        .withColumn("is_surge", surge_condition(F.col("vol"), F.col("vol_mean"), F.col("vol_std"), threshold))
    )


def same_time_baseline(bars: DataFrame, lookback_days: int = 20, days: DataFrame | None = None) -> DataFrame:
    """Mean and sample std of vol at the same symbol and time of day over the previous H dates.

    Dates are numbered over the whole input (``days`` may supply that index); a
    date on which the symbol has no bar at that time contributes nothing. The
    statistics come from cumulative range frames over the index, which reproduce a
    self-join without emitting pairs and cost the same for any H.
    """
    idx = days if days is not None else date_index(bars)
    with_idx = bars.join(F.broadcast(idx.select("date", "day_idx")), "date")
    stats = previous_range_stats(Window.partitionBy("symbol", "tod").orderBy("day_idx"), lookback_days)
    return (
        with_idx.withColumn("tod", bar_time_of_day(with_idx))
        .withColumns({"vol_mean_baseline": stats["mean"], "vol_std_baseline": stats["std"]})
        .drop("tod")
    )


def surge_flag_same_time(bars: DataFrame, lookback_days: int = 20, threshold: float = 1.0,
                         days: DataFrame | None = None) -> DataFrame:
    """Flag against the same-time baseline; the first H dates of the input are removed."""
    base = same_time_baseline(bars, lookback_days, days)
    return base.withColumn(
        "is_surge",
        surge_condition(F.col("vol"), F.col("vol_mean_baseline"), F.col("vol_std_baseline"), threshold),
    ).where(F.col("day_idx") >= lookback_days)


def add_running_sums(df: DataFrame, order: WindowSpec, value: str = "vol", prefix: str = "__run") -> DataFrame:
    """Running count, sum and sum of squares of an integer column, exact in decimal(38,0).

    They let :func:`previous_rows_stats` take any number of trailing-window
    statistics from one incrementally computed window.
    """
    x = F.col(value).cast("decimal(20,0)")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({
        f"{prefix}_n": F.count(x).over(running),
        f"{prefix}_s1": F.sum(x).over(running),
        f"{prefix}_s2": F.sum(x * x).over(running),
    })


def previous_rows_stats(order: WindowSpec, k: int, prefix: str = "__run") -> dict[str, Column]:
    """Count, mean and sample std over exactly the k rows before each row.

    Differences of the running sums of :func:`add_running_sums` (a row's own sum
    minus the one k rows earlier, both lagged by one row), so the cost does not
    grow with k, unlike a sliding frame that re-aggregates k rows per row. The
    variance numerator ``n * sum(x^2) - sum(x)^2`` is exact before the one final
    rounding; std is null below two values, as ``stddev_samp``.
    """
    def before(col: str, rows: int) -> Column:
        return F.coalesce(F.lag(f"{prefix}_{col}", rows).over(order), F.lit(0).cast(f"decimal(38,0)"))

    n = (before("n", 1) - before("n", k + 1)).cast("bigint")
    s1 = before("s1", 1) - before("s1", k + 1)
    s2 = before("s2", 1) - before("s2", k + 1)
    return _moments(n, s1, s2)


def _moments(n: Column, s1: Column, s2: Column) -> dict[str, Column]:
    """Count, mean and sample std from an exact count, sum and sum of squares."""
    nd = n.cast("decimal(20,0)")
    numerator = (nd * s2 - s1 * s1).cast("double")
    mean = F.when(n > 0, s1.cast("double") / n)
    std = F.when(n > 1, F.sqrt(F.greatest(numerator, F.lit(0.0)) / (n * (n - 1)).cast("double")))
    return {"n": n, "mean": mean, "std": std}


def previous_range_stats(order: WindowSpec, span: int, value: str = "vol") -> dict[str, Column]:
    """Count, mean and sample std of ``value`` over order keys in [key - span, key - 1].

    Two cumulative range frames (everything up to key - 1, and up to key - span - 1)
    are each computed incrementally; their difference is the trailing range, so the
    cost does not grow with ``span`` and gaps in the keys are handled exactly.
    """
    x = F.col(value).cast("decimal(20,0)")

    def upto(hi: int, agg) -> Column:
        return F.coalesce(agg.over(order.rangeBetween(Window.unboundedPreceding, hi)),
                          F.lit(0).cast("decimal(38,0)"))

    n = (upto(-1, F.count(x)) - upto(-span - 1, F.count(x))).cast("bigint")
    s1 = upto(-1, F.sum(x)) - upto(-span - 1, F.sum(x))
    s2 = upto(-1, F.sum(x * x)) - upto(-span - 1, F.sum(x * x))
    return _moments(n, s1, s2)


def surge_flag_rolling(bars: DataFrame, lookback_bars: int = 48, threshold: float = 1.0,
                       days: DataFrame | None = None, max_lookback_days: int | None = None) -> DataFrame:
    """Flag against exactly the previous k existing bars of the symbol, across lunch and days.

    With fewer than k previous bars the flag is false. With ``max_lookback_days``
    L, the k-th previous bar must also lie within the L dates before the bar's own
    date, which reproduces loading only that much history per settlement date.
    """
    k = lookback_bars
    order = Window.partitionBy("symbol").orderBy("bar_time")
    stats = previous_rows_stats(order, k)
    df = add_running_sums(bars, order).withColumns({"__n": stats["n"], "vol_mean": stats["mean"],
                                                   "vol_std": stats["std"]})
    df = df.drop("__run_n", "__run_s1", "__run_s2")
    n = F.col("__n")
    enough = n == k
    if max_lookback_days is not None:
        idx = days if days is not None else date_index(bars)
        df = df.join(F.broadcast(idx.select("date", "day_idx")), "date")
        order = Window.partitionBy("symbol").orderBy("bar_time")
        enough = enough & (F.lag("day_idx", k).over(order) >= F.col("day_idx") - max_lookback_days)
    return df.withColumn(
        "is_surge",
        F.coalesce(enough, F.lit(False))
        & surge_condition(F.col("vol"), F.col("vol_mean"), F.col("vol_std"), threshold),
    ).drop("__n")


def surge_periods(flags: DataFrame) -> DataFrame:
    """period_id = surge bars so far in the symbol-day; bar_rank = 1-based position."""
    seq = Window.partitionBy("symbol", "date").orderBy("bar_time")
    running = seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flags.withColumn("period_id", F.sum(F.col("is_surge").cast("bigint")).over(running))
        .withColumn("bar_rank", F.row_number().over(seq).cast("bigint"))
        .withColumn("in_surge_period", F.col("is_surge"))
    )


def surge_volatility(flags: DataFrame, window: int = 5, value_col: str = "bar_ret") -> DataFrame:
    """Sample std of ``value_col`` over the w bars ending at each surge bar of the symbol-day slice.

    Null unless all w bars exist in that slice and are non-null; only surge bars
    with a value are returned.
    """
    w = Window.partitionBy("symbol", "date").orderBy("bar_time").rowsBetween(1 - window, 0)
    x = F.col(value_col)
    vol = F.when(F.count(x).over(w) == window, F.stddev_samp(x).over(w))
    return (
        flags.withColumn("period_vol", vol)
        .where(F.col("is_surge") & F.col("period_vol").isNotNull())
    )


def eod_stamp(df: DataFrame, date_col: str = "date") -> DataFrame:
    """bar_time = the date at 15:00:00."""
    return df.withColumn("bar_time", at_time_of_day(F.col(date_col), DAILY_TIME))


def factor_format(df: DataFrame, factor_name: str) -> DataFrame:
    """Project the canonical long factor columns under a factor name."""
    return df.select("symbol", "date", "bar_time", F.col("factor_value").cast("double"),
                     F.lit(factor_name).alias("factor_name"))


def surge_ret_eod(flags: DataFrame, stat="mean", factor_name: str | None = None) -> DataFrame:
    """Daily factor: the statistic of bar_ret over each symbol-day's surge bars."""
    agg = (
        flags.where("is_surge")
        .groupBy("symbol", "date")
        .agg(intraday_stat(stat, "bar_ret").alias("factor_value"))
    )
    out = eod_stamp(agg)
    return factor_format(out, factor_name) if factor_name else out


def surge_vol_eod(vols: DataFrame, stat="mean", factor_name: str | None = None) -> DataFrame:
    """Daily factor: the statistic of period_vol per symbol-day."""
    agg = vols.groupBy("symbol", "date").agg(intraday_stat(stat, "period_vol").alias("factor_value"))
    out = eod_stamp(agg)
    return factor_format(out, factor_name) if factor_name else out


def surge_ret_m10(flags: DataFrame, stat="mean", factor_name: str | None = None) -> DataFrame:
    """Ten-minute factor: the statistic of bar_ret over surge bars per 10-minute slot.

    Detection runs at the bars' own frequency; the 10-minute slot is assigned after.
    """
    surges = relabel_m10(bar_return(flags.where("is_surge")))
    agg = surges.groupBy("symbol", "date", "m10_time").agg(
        intraday_stat(stat, "bar_ret").alias("factor_value")
    ).withColumnRenamed("m10_time", "bar_time")
    return factor_format(agg, factor_name) if factor_name else agg
