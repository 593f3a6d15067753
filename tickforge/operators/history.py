"""Daily price and volume history from ticks, adjusted for splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bars import first_by_time, labelled_on_grid, last_by_time
from .cleaning import executed_trades
from .fundamentals import cumulative_adjustment, nan_to_null

HISTORY_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "vol", "amt", "adj_open", "adj_high", "adj_low", "adj_close", "adj_vol", "ret"]


def daily_bars(ticks: DataFrame) -> DataFrame:
    """One bar per symbol and date over the fills that one-minute bars hold."""
    return labelled_on_grid(executed_trades(ticks), "1m").groupBy("symbol", "date").agg(
        first_by_time("px").alias("open"), F.max("px").alias("high"), F.min("px").alias("low"), last_by_time("px").alias("close"),
        F.sum("qty").alias("vol"), F.sum("amt").alias("amt"))


def price_sources(master: DataFrame, adjustments: DataFrame) -> DataFrame:
    """(ticker, sid) with the vendor id whose adjustments a ticker takes.

    Tickers are compared in capitals. Of several ids the lowest one with any adjustment counts.
    """
    return master.join(adjustments.select("sid"), "sid", "left_semi").groupBy(F.upper("ticker").alias("ticker")).agg(F.min("sid").alias("sid"))


def adjusted_history(ticks: DataFrame, adjustments: DataFrame, master: DataFrame) -> DataFrame:
    """Daily bars with adjusted prices and volume, and returns between a symbol's own dates.

    Prices are divided by the running product of price factors, volume by that of quantity
    factors. A date without a factor has null adjusted values. ``ret`` is null on a
    symbol's first date, and after an unknown or non-positive adjusted close.
    """
    factors = adjustments.dropDuplicates(["sid", "date"]).select("sid", "date", nan_to_null("prxfac"), nan_to_null("qtyfac"))
    factors = cumulative_adjustment(factors, "sid").select("sid", "date", "cumprx", "cumqty")
    bars = daily_bars(ticks).withColumn("ticker", F.upper("symbol")).join(price_sources(master, adjustments), "ticker", "left").join(factors, ["sid", "date"], "left")
    prices = {f"adj_{c}": F.try_divide(F.col(c), F.col("cumprx")) for c in ("open", "high", "low", "close")}
    out = bars.withColumns(prices | {"adj_vol": F.try_divide(F.col("vol").cast("double"), F.col("cumqty"))})
    previous = F.lag("adj_close").over(Window.partitionBy("symbol").orderBy("date"))
    return out.withColumn("previous", previous).withColumn(
        "ret", F.when(F.col("previous") > 0, F.col("adj_close") / F.col("previous") - 1)).select(*HISTORY_COLUMNS)
