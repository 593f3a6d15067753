"""Ready-made studies over a dataset root: orders, adjusted history, factor tests, data intake.

Like the jobs of :mod:`tickforge.plans.catalog`, every function takes ``(spark, root)``.
Those that store their results return the stored rows.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..market import SLICES
from ..operators.evaluation import backtest, blend, industry_neutral, next_day_pairs, rank_correlation
from ..operators.fundamentals import security_master
from ..operators.history import HISTORY_COLUMNS, adjusted_history
from ..operators.orders import order_outcomes, order_slippage, trade_imbalance
from ..operators.quality import reconcile_feeds
from ..sources.store import materialize, new_location, read_store, write_partitioned
from ..sources.tables import as_date, read_table, table_path
from ..sources.ticks import scan_trades
from .factors import surge_factors
from .specs import spec_table, surge_spec_check, valid_specs

log = logging.getLogger(__name__)

SWEEP_FREQUENCIES = ("1m", "5m", "10m")
SWEEP_THRESHOLDS = ("0.5", "1.0", "1.5", "2.0")


def _master(spark: SparkSession, root: str) -> DataFrame:
    return security_master(read_table(spark, root, "sec_master"), read_table(spark, root, "sid_overrides"))


def _history(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    ticks = scan_trades(spark, table_path(root, "trade_ticks"), start=start, end=end)
    return adjusted_history(ticks, read_table(spark, root, "adj_factors"), _master(spark, root))


def _daily_factors(spark: SparkSession, root: str) -> DataFrame:
    """Every configured daily surge factor."""
    specs = [s for s in valid_specs(read_table(spark, root, "surge_specs")) if s.output_freq == "EOD"]
    return surge_factors(scan_trades(spark, table_path(root, "trade_ticks")), specs)


def order_outcome_job(spark: SparkSession, root: str) -> DataFrame:
    """How every order of both exchanges ended."""
    return order_outcomes(read_table(spark, root, "order_msgs"), read_table(spark, root, "trade_ticks"))


def trade_imbalance_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Buyer- and seller-initiated volume by ten-minute slot, stored by date."""
    rows = trade_imbalance(read_table(spark, root, "trade_ticks"))
    store = store or new_location(spark, "imbalance")
    write_partitioned(rows, store, ["date"], sort_cols=["symbol", "bar_time"])
    return read_store(spark, store, rows.schema).select(*rows.columns)


def adjusted_history_job(spark: SparkSession, root: str, start=None, end=None, store: str | None = None) -> DataFrame:
    """Adjusted daily history, stored by date.

    ``start`` and ``end`` (dates or YYYYMMDD text, inclusive) restrict the ticks; factors
    always accumulate from their beginning, and the first date of a range has no return.
    """
    start, end = (None if d is None else as_date(d) for d in (start, end))
    rows = _history(spark, root, start, end)
    store = store or new_location(spark, "history")
    write_partitioned(rows, store, ["date"], sort_cols=["symbol"])
    return read_store(spark, store, rows.schema).select(*HISTORY_COLUMNS)


def _factor_pairs(spark: SparkSession, root: str, factors: DataFrame) -> DataFrame:
    return next_day_pairs(factors, materialize(_history(spark, root).select("symbol", "date", "ret")), read_table(spark, root, "univ_daily"))


def factor_ic_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of every configured daily surge factor with the next day's returns."""
    return rank_correlation(_factor_pairs(spark, root, _daily_factors(spark, root)), "factor_value", "ret", ["factor_name", "date"])


def factor_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Returns and turnover of five groups of stocks by every configured daily surge factor."""
    return backtest(materialize(_factor_pairs(spark, root, _daily_factors(spark, root))))


def factor_blend_job(spark: SparkSession, root: str) -> DataFrame:
    """One forecast per stock and day from all configured daily surge factors, without look-ahead."""
    factors = materialize(_daily_factors(spark, root))
    daily_ic = rank_correlation(_factor_pairs(spark, root, factors), "factor_value", "ret", ["factor_name", "date"])
    return blend(factors, read_table(spark, root, "univ_daily"), daily_ic)


def feed_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Executed volume against the day's last snapshot, to find missing or repeated trades."""
    return reconcile_feeds(read_table(spark, root, "trade_ticks"), read_table(spark, root, "snap_ticks"))


def order_slippage_job(spark: SparkSession, root: str) -> DataFrame:
    """What every executed order cost against the last price before it was placed."""
    return order_slippage(read_table(spark, root, "order_msgs"), read_table(spark, root, "trade_ticks"))


def factor_neutral_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Industry-neutral scores of every configured daily surge factor, stored by factor and date."""
    rows = industry_neutral(_daily_factors(spark, root), read_table(spark, root, "univ_daily"))
    store = store or new_location(spark, "scores")
    write_partitioned(rows, store, ["factor_name", "date"], sort_cols=["symbol"])
    return read_store(spark, store, rows.schema).select(*rows.columns)


def sweep_surge_settings(ticks: DataFrame, history: DataFrame, universe: DataFrame, settings: list[dict]) -> DataFrame:
    """Size and next-day rank correlation of the daily surge factor of each of ``settings``.

    Settings that share a bar frequency are answered by one pass over its bars. Invalid
    ones keep a row with their ``reason`` and no factor.
    """
    table = spec_table(ticks.sparkSession, settings)
    factors = materialize(surge_factors(ticks, valid_specs(table)))
    daily = rank_correlation(next_day_pairs(factors, history, universe), "factor_value", "ret", ["factor_name", "date"])
    rated = daily.where("rank_ic is not null").groupBy("factor_name").agg(
        F.count("*").alias("n_days"), F.avg("rank_ic").alias("mean_ic"), F.stddev_samp("rank_ic").alias("std_ic"))
    sizes = factors.groupBy("factor_name").agg(F.count("*").alias("n_rows"))
    checked = table.join(surge_spec_check(table).select("spec_id", "factor_name", "reason"), "spec_id")
    return checked.join(sizes, "factor_name", "left").join(rated, "factor_name", "left").na.fill(0, ["n_rows", "n_days"])


def surge_param_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Daily surge-return factors over a grid of bar frequency, threshold and time of day."""
    settings = [{"bar_freq": f, "threshold": t, "trading_time": s} for f, t, s in itertools.product(SWEEP_FREQUENCIES, SWEEP_THRESHOLDS, SLICES)]
    ticks = scan_trades(spark, table_path(root, "trade_ticks"))
    history = materialize(_history(spark, root).select("symbol", "date", "ret"))
    rated = sweep_surge_settings(ticks, history, read_table(spark, root, "univ_daily"), settings)
    return rated.select("bar_freq", "threshold", "trading_time", "factor_name", "n_rows", "n_days", "mean_ic", "std_ic")


class ReportDateError(ValueError):
    """A strict load met report dates outside the trading calendar."""


def check_reports(reports: DataFrame, calendar: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct reports with how often each occurs, and why it can't be placed (null if it can)."""
    distinct = reports.groupBy("sid", "var_name", "quarter", "report_date", "value").agg(F.count("*").alias("copies"))
    first, last = calendar.agg(F.min("date"), F.max("date")).first()
    inside = F.coalesce(F.col("report_date").between(F.lit(first), F.lit(last)), F.lit(False))
    known = master.select("sid", F.lit(True).alias("known")).distinct()
    reason = F.when(F.col("report_date").isNull(), "no_date").when(~inside, "outside_calendar").when(F.col("known").isNull(), "unknown_sid")
    return distinct.join(known, "sid", "left").withColumn("reason", reason).drop("known")


def fundamentals_intake_job(spark: SparkSession, root: str, strict: bool = False, store: str | None = None) -> DataFrame:
    """Check quarterly fundamentals, store accepted rows and set the others aside with their reason.

    Accepted rows go to ``{store}/accepted``, the rest to ``{store}/quarantine``. A
    ``strict`` load with a report date outside the calendar raises and writes nothing.
    """
    checked = materialize(check_reports(read_table(spark, root, "fin_reports"), read_table(spark, root, "trade_days"), _master(spark, root)))
    counts = {r.reason: r["count"] for r in checked.groupBy("reason").count().collect()}
    if strict and "outside_calendar" in counts:
        raise ReportDateError(f"{counts['outside_calendar']} reports lie outside the trading calendar; nothing was loaded")
    if set(counts) - {None}:
        log.warning("fundamentals: reports set aside: %s", {k: n for k, n in counts.items() if k})
    store = store or new_location(spark, "fundamentals-intake")
    for part, rows in (("accepted", checked.where("reason is null")), ("quarantine", checked.where("reason is not null"))):
        rows.write.mode("overwrite").parquet(f"{store}/{part}")
    return spark.read.schema(checked.schema).parquet(f"{store}/accepted", f"{store}/quarantine")
