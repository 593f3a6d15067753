"""Vendor-id panels: security master, id relabelling, quarterly fundamentals and adjustments.

Quarterly reports are placed on their report day and carried forward a bounded
number of trading days; price adjustments are accumulated and rebased per
symbol. Windows are partitioned by instrument (and variable), so each holds at
most one instrument's history, and the as-of carry is expanded only over the days
a value actually covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeofday import at_time_of_day
from ..market import DAILY_TIME
from .calendar import calendar_days


_INT_MAX = 2**31 - 1


def last_trading_index(calendar: DataFrame) -> int:
    """Index of the calendar's last trading day (one scalar)."""
    return int(calendar.agg(F.max("day_idx")).first()[0])


def nan_to_null(c: str) -> Column:
    """Panels use NaN for missing; Spark treats NaN as a value, so turn it into null."""
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def security_master(id_map: DataFrame, overrides: DataFrame) -> DataFrame:
    """Final ``(sid, ticker, ticker_sid)``.

    Per sid the ticker of the highest version wins. An override (old_sid, new_sid)
    whose old_sid is mapped gives new_sid old_sid's ticker (replacing any it had)
    and removes old_sid. Of several overrides with one new_sid the lowest old_sid wins.
    ticker_sid is the lowest sid sharing the ticker.
    """
    latest = id_map.groupBy("sid").agg(F.max_by("ticker", "version").alias("ticker"))
    moved = overrides.join(latest, overrides.old_sid == latest.sid, "inner").select(
        F.col("old_sid"), F.col("new_sid"), F.col("ticker")
    )
    replaced = moved.select(F.col("old_sid").alias("sid")).unionByName(moved.select(F.col("new_sid").alias("sid")))
    kept = latest.join(replaced.distinct(), "sid", "left_anti")
    winners = moved.groupBy(F.col("new_sid").alias("sid")).agg(F.min_by("ticker", "old_sid").alias("ticker"))
    final = kept.unionByName(winners)
    lowest = final.groupBy("ticker").agg(F.min("sid").alias("ticker_sid"))
    return final.join(lowest, "ticker").select("sid", "ticker", "ticker_sid")


def relabel_ids(panel: DataFrame, master: DataFrame, value_cols: list[str]) -> DataFrame:
    """Re-key a vendor-id daily panel to tickers.

    Unknown sids drop out; when several sids share a ticker only the lowest sid's
    rows survive, so series are never mixed. Repeated (sid, date) copies collapse,
    NaN becomes null and bar_time is the date at 15:00.
    """
    owners = master.where(F.col("sid") == F.col("ticker_sid")).select("sid", F.col("ticker").alias("symbol"))
    rows = panel.dropDuplicates(["sid", "date"])
    return rows.join(owners, "sid", "inner").select(
        "symbol", "sid", "date",
        at_time_of_day(F.col("date"), DAILY_TIME).alias("bar_time"),
        *[nan_to_null(c) for c in value_cols],
    )


def report_day_index(reports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trading-day index of each report date; a non-trading date inside the calendar's span
    takes the next trading day's index, a date outside it (or null) gets null.

    The calendar-day expansion is bounded by the calendar's span, so it is broadcast.
    """
    days = calendar_days(calendar)
    return reports.join(
        F.broadcast(days), reports.report_date == days.cal_date, "left"
    ).drop("cal_date")


def fundamentals_asof(indexed: DataFrame, calendar: DataFrame, fill_days: int = 140,
                      keys: tuple[str, ...] = ("sid", "var_name")) -> DataFrame:
    """Carry each quarterly value forward from its report day for up to ``fill_days`` trading days.

    Per (key, day_idx) the placed value is that of the highest quarter, even when
    null. On trading day t the value is the latest non-null placed value on a day in
    [t - fill_days, t]; no such value gives no row. Each placed value is expanded
    only over the days it covers (until the next non-null value or the limit).
    """
    placed = (
        indexed.where(F.col("day_idx").isNotNull())
        .withColumn("value", nan_to_null("value"))
        .groupBy(*keys, "day_idx")
        .agg(F.max_by("value", "quarter").alias("value"))
        .where(F.col("value").isNotNull())
    )
    w = Window.partitionBy(*keys).orderBy("day_idx")
    reach = max(fill_days, 0)
    end = F.least(
        F.coalesce(F.lead("day_idx").over(w) - 1, F.lit(_INT_MAX)),
        F.col("day_idx") + reach,
        F.lit(last_trading_index(calendar)),
    )
    covered = placed.withColumn("end_idx", end).select(
        *keys, "value", F.explode(F.sequence(F.col("day_idx"), F.col("end_idx"))).alias("day_idx")
    )
    return covered.join(F.broadcast(calendar.select("day_idx", "date")), "day_idx").select(*keys, "date", "value")


def bounded_ffill(panel: DataFrame, calendar: DataFrame, value_col: str, limit: int = 2,
                  key: str = "sid") -> DataFrame:
    """Carry the last non-null value forward at most ``limit`` trading days.

    For each key and each trading day from the key's first trading-day row to the
    calendar's last day, the value of the latest non-null row whose day lies in
    [t - limit, t], else null. Rows on non-trading days are ignored.
    """
    cal = F.broadcast(calendar.select("date", "day_idx"))
    rows = panel.dropDuplicates([key, "date"]).join(cal, "date").select(key, "day_idx", nan_to_null(value_col))
    first = rows.groupBy(key).agg(F.min("day_idx").alias("first_idx"))
    last = F.lit(last_trading_index(calendar))
    skeleton = first.select(key, F.explode(F.sequence(F.col("first_idx"), last)).alias("day_idx"))
    known = rows.where(F.col(value_col).isNotNull())
    w = Window.partitionBy(key).orderBy("day_idx")
    end = F.least(F.coalesce(F.lead("day_idx").over(w) - 1, F.lit(_INT_MAX)), F.col("day_idx") + limit)
    carried = known.withColumn("end_idx", end).select(
        key, F.col(value_col).alias("value"),
        F.explode(F.sequence(F.col("day_idx"), F.col("end_idx"))).alias("day_idx"),
    )
    filled = skeleton.join(carried, [key, "day_idx"], "left")
    return filled.join(cal, "day_idx").select(key, "date", "value")


def cumulative_adjustment(panel: DataFrame, by: str = "symbol") -> DataFrame:
    """Running products of prxfac and qtyfac per symbol by date.

    A null factor gives a null product on that day and the product continues after
    it, so the running product is taken over the factors with null treated as 1.
    """
    w = Window.partitionBy(by).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def cum(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.product(F.coalesce(F.col(c), F.lit(1.0))).over(w))

    return panel.withColumn("cumprx", cum("prxfac")).withColumn("cumqty", cum("qtyfac"))


def rebased_adjustment(panel: DataFrame, by: str = "symbol", value_col: str = "adjf") -> DataFrame:
    """The symbol's first non-null level in the range divided by the current level.

    Null when the current level is null or 0.
    """
    w = Window.partitionBy(by).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first(F.col(value_col), ignorenulls=True).over(w)
    cur = F.col(value_col)
    return panel.withColumn("rebased", F.when(cur.isNotNull() & (cur != 0), F.try_divide(first, cur)))
