"""Data-quality reports: surge rates, factor coverage, factor format checks, input audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from ..functions.timeofday import time_of_day
from ..market import DAILY_TIME
from .cleaning import executed_trades

REQUIRED_FACTOR_COLUMNS = ("symbol", "date", "bar_time", "factor_value", "factor_name")
DEFAULT_REQUIRED_INPUTS = (("trade", "SH"), ("trade", "SZ"), ("order", "SH"), ("order", "SZ"))

#: Trades that one task compares for repeats, which takes it some 400 MB of memory.
TRADES_PER_TASK = 500_000


class FactorFormatError(ValueError):
    """A factor table lacks a required column or has a non-timestamp bar_time."""


def surge_rate(flags: DataFrame, detector: str) -> DataFrame:
    """Bars, surge bars, their ratio and distinct dates of one detector's flagged bars."""
    return flags.agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("is_surge")).alias("surge_bars"),
        F.count_distinct("date").alias("dates"),
    ).select(
        F.lit(detector).alias("detector"), "bars", "surge_bars",
        F.try_divide(F.col("surge_bars").cast("double"), F.col("bars").cast("double")).alias("surge_ratio"),
        "dates",
    )


def coverage_summary(factors: DataFrame) -> DataFrame:
    """Per factor: rows, distinct symbols, dates and bar_time values (over all days), date range."""
    return factors.groupBy("factor_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("date").alias("dates"),
        F.count_distinct("bar_time").alias("timestamps"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def check_factor_format(factors: DataFrame) -> None:
    """Raise on a missing required column or a bar_time that is not a timestamp."""
    missing = [c for c in REQUIRED_FACTOR_COLUMNS if c not in factors.columns]
    if missing:
        raise FactorFormatError(f"factor table lacks column(s) {missing}")
    dtype = factors.schema["bar_time"].dataType
    if not isinstance(dtype, (TimestampNTZType, TimestampType)):
        raise FactorFormatError(f"bar_time must be a timestamp, found {dtype.simpleString()}")


def validate_factors(factors: DataFrame) -> DataFrame:
    """Per factor the number of distinct times of day and a warning flag.

    An ``_eod_`` factor should stamp only 15:00:00; any other factor 24 ten-minute
    times. Warnings never fail; a malformed table does.
    """
    check_factor_format(factors)
    tods = factors.select("factor_name", time_of_day("bar_time").alias("tod")).distinct()
    stats = tods.groupBy("factor_name").agg(
        F.count(F.lit(1)).alias("n_times"),
        F.count_if(F.col("tod") != DAILY_TIME).alias("off_close"),
    )
    is_eod = F.col("factor_name").contains("_eod_")
    warn = F.when(is_eod, (F.col("n_times") != 1) | (F.col("off_close") > 0)).otherwise(F.col("n_times") != 24)
    return stats.select("factor_name", "n_times", warn.alias("warn"))


def partition_audit(feeds: dict[str, DataFrame],
                    required: tuple[tuple[str, str], ...] = DEFAULT_REQUIRED_INPUTS) -> DataFrame:
    """For every date of any feed: which required (kind, exchange) inputs have rows, and
    whether the date can run (all required present).

    ``feeds`` maps a kind ('trade', 'order', 'snapshot') to a frame with date and
    exchange columns. Each feed is read once and summed up per date before the shuffle.
    """
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(kind).alias("kind"), "exchange", "date") for kind, df in feeds.items()])
    inputs = [f"{kind}_{exchange}" for kind, exchange in required]
    found = [F.coalesce(F.bool_or((F.col("kind") == k) & (F.col("exchange") == e)), F.lit(False)).alias(name)
             for name, (k, e) in zip(inputs, required)]
    dates = rows.groupBy("date").agg(*found)
    each = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(e).alias("exchange"), F.col(name).alias("present"))
                     for name, (k, e) in zip(inputs, required)])
    runnable = reduce(lambda a, b: a & b, [F.col(name) for name in inputs])
    return dates.select("date", runnable.alias("runnable"), F.inline(each)).select("date", "kind", "exchange", "present", "runnable")


def reconcile_feeds(trade_ticks: DataFrame, snap_ticks: DataFrame) -> DataFrame:
    """Executed volume of every stock and day against its last snapshot.

    Trades up to the snapshot's time are compared with it, later ones are summed apart.
    ``repeated_qty`` is the volume of trades that repeat an earlier one in all but ``seq``.
    """
    keys = ["exchange", "date", "inst_id"]
    last = snap_ticks.groupBy(*keys).agg(F.max_by(F.struct(F.col("xts").alias("snap_at"), F.col("qty").alias("snap_qty"), F.col("turnover").alias("snap_amt")),
                                                  F.struct("xts", "seq")).alias("last")).select(*keys, "last.*")
    content = [c for c in trade_ticks.columns if c != "seq"]
    # One shuffle by stock and day serves the count of repeats and the join. Its tasks grow in number, not in size.
    tasks = max(trade_ticks.sparkSession.sparkContext.defaultParallelism, trade_ticks.count() // TRADES_PER_TASK + 1)
    trades = executed_trades(trade_ticks).repartition(tasks, *keys).groupBy(*content).agg(F.count("*").alias("copies"))
    early = F.col("snap_at").isNull() | (F.col("xts") <= F.col("snap_at"))
    total = lambda value, rows: F.coalesce(F.sum(F.when(rows, value)), F.lit(0))
    volume = F.col("qty") * F.col("copies")
    days = trades.join(last, keys, "full").groupBy(*keys).agg(
        F.max("snap_qty").alias("snap_qty"), F.max("snap_amt").alias("snap_amt"), total(volume, early).alias("trade_qty"),
        total(F.col("amt") * F.col("copies"), early).alias("trade_amt"), total(volume, ~early).alias("later_qty"),
        total(volume - F.col("qty"), early).alias("repeated_qty"), F.count("copies").alias("trades"), F.count("snap_at").alias("snaps"))
    status = (F.when(F.col("snaps") == 0, "no_snapshots").when(F.col("trades") == 0, "no_trades")
              .when(F.col("trade_qty") == F.col("snap_qty"), "match").when(F.col("trade_qty") < F.col("snap_qty"), "short").otherwise("over"))
    return days.withColumn("status", status).drop("trades", "snaps")
