"""Surge factor configurations: defaults, validation and factor names.

A configuration table has one row per spec (see ``SURGE_SPEC_COLUMNS``); null
settings take the defaults. Normalisation is a Spark projection, so the same
code checks a handful of specs or thousands; only the small table of *valid*
specs is brought to the driver, to assemble their plans (fused per bar frequency
and baseline kind, see :mod:`tickforge.plans.factors`).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import STAT_NAMES
from ..market import FREQ_ALIASES, SLICES, parse_frequency
from ..sources.tables import SURGE_SPEC_COLUMNS

log = logging.getLogger(__name__)

# Defaults of every surge setting.
DEFAULTS = {
    "bar_freq": "1m",
    "output_freq": "EOD",
    "threshold": "1.0",
    "intraday_stat": "mean",
    "factor_type": "surge_ret",
    "trading_time": "all_day",
    "surge_window": 5,
    "m10_method": "same_time",
    "lookback_days": 20,
    "lookback_bars": 48,
}
#: Bar values whose volatility a surge_vol factor can measure.
PRICE_TYPES = ("open", "high", "low", "close", "vol", "amt", "vwap", "pcls", "ret", "bar_ret")
FACTOR_TYPES = ("surge_ret", "surge_vol")
M10_METHODS = ("same_time", "rolling")


def _freq_tag(raw: Column) -> Column:
    text = F.lower(F.trim(raw))
    expr = F.lit(None).cast("string")
    for minutes, names in FREQ_ALIASES.items():
        expr = F.when(text.isin(list(names)), F.lit(f"m{minutes}")).otherwise(expr)
    return expr


def normalize_specs(specs: DataFrame) -> DataFrame:
    """Normalised settings, validity, rejection reason, factor name and duplicate flag per spec."""
    d = DEFAULTS
    s = specs.select(
        "spec_id",
        F.coalesce("bar_freq", F.lit(d["bar_freq"])).alias("bar_freq_raw"),
        F.upper(F.trim(F.coalesce("output_freq", F.lit(d["output_freq"])))).alias("output_freq"),
        F.coalesce("threshold", F.lit(d["threshold"])).alias("threshold"),
        F.coalesce("intraday_stat", F.lit(d["intraday_stat"])).alias("stat"),
        F.coalesce("factor_type", F.lit(d["factor_type"])).alias("factor_type_raw"),
        F.coalesce("trading_time", F.lit(d["trading_time"])).alias("trading_time"),
        F.coalesce("surge_window", F.lit(d["surge_window"])).alias("surge_window"),
        F.col("price_type"),
        F.coalesce("m10_method", F.lit(d["m10_method"])).alias("m10_method"),
        F.coalesce("lookback_days", F.lit(d["lookback_days"])).alias("lookback_days"),
        F.coalesce("lookback_bars", F.lit(d["lookback_bars"])).alias("lookback_bars"),
    )
    s = s.withColumn("freq", _freq_tag(F.col("bar_freq_raw")))
    is_m10 = F.col("output_freq") == "M10"
    s = s.withColumn("factor_type", F.when(is_m10, F.lit("surge_ret")).otherwise(F.col("factor_type_raw")))
    reason = (
        F.when(F.col("freq").isNull(), F.concat(F.lit("unknown bar_freq "), F.col("bar_freq_raw")))
        .when(~F.col("output_freq").isin("EOD", "M10"), F.concat(F.lit("unknown output_freq "), F.col("output_freq")))
        .when(~F.col("stat").isin(list(STAT_NAMES)), F.concat(F.lit("unknown intraday_stat "), F.col("stat")))
        .when(~F.col("factor_type").isin(list(FACTOR_TYPES)), F.concat(F.lit("unknown factor_type "), F.col("factor_type")))
        .when(~F.col("trading_time").isin(list(SLICES)), F.concat(F.lit("unknown trading_time "), F.col("trading_time")))
        .when(~F.col("m10_method").isin(list(M10_METHODS)), F.concat(F.lit("unknown m10_method "), F.col("m10_method")))
    )
    s = s.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    slice_tag = F.regexp_replace(F.col("trading_time"), "_", "")
    theta = F.concat(F.lit("_t"), F.col("threshold"), F.lit("_"), F.col("stat"))
    eod_ret = F.concat(F.lit("surge_ret_"), F.col("freq"), F.lit("_eod_"), slice_tag, theta)
    eod_vol = F.concat(
        F.lit("surge_vol_"), F.col("freq"), F.lit("_eod_"), slice_tag, F.lit("_w"), F.col("surge_window").cast("string"),
        F.when(F.col("price_type").isNotNull(), F.concat(F.lit("_"), F.col("price_type"))).otherwise(F.lit("")),
        theta,
    )
    same_time = F.concat(F.lit("surge_ret_"), F.col("freq"), F.lit("_m10_sametime_d"),
                         F.col("lookback_days").cast("string"), theta)
    rolling = F.concat(F.lit("surge_ret_"), F.col("freq"), F.lit("_m10_rolling_k"),
                       F.col("lookback_bars").cast("string"), theta)
    name = (
        F.when(~F.col("valid"), F.lit(None).cast("string"))
        .when(is_m10 & (F.col("m10_method") == "rolling"), rolling)
        .when(is_m10, same_time)
        .when(F.col("factor_type") == "surge_vol", eod_vol)
        .otherwise(eod_ret)
    )
    s = s.withColumn("factor_name", name)
    first_id = F.min("spec_id").over(Window.partitionBy("factor_name"))
    s = s.withColumn(
        "duplicate", F.when(F.col("valid"), F.col("spec_id") != first_id).otherwise(F.lit(False))
    )
    return s


def surge_spec_check(specs: DataFrame) -> DataFrame:
    """(spec_id, valid, factor_name, duplicate, reason) for every spec."""
    return normalize_specs(specs).select("spec_id", "valid", "factor_name", "duplicate", "reason")


@dataclass(frozen=True)
class SurgeSpec:
    """One valid, normalised surge factor configuration."""

    spec_id: int
    factor_name: str
    freq: str  # m1, m5, m10
    output_freq: str  # EOD or M10
    threshold: float
    stat: str
    factor_type: str
    trading_time: str
    surge_window: int
    price_type: str | None
    m10_method: str
    lookback_days: int
    lookback_bars: int

    @property
    def bars_per_day(self) -> int:
        return parse_frequency(self.freq).bars_per_day

    @property
    def lookback_dates(self) -> int:
        """Earlier dates one settlement date needs: 0 (EOD), H (same time), k // bars_per_day + 1 (rolling)."""
        if self.output_freq == "EOD":
            return 0
        if self.m10_method == "same_time":
            return self.lookback_days
        return self.lookback_bars // self.bars_per_day + 1


def valid_specs(specs: DataFrame) -> list[SurgeSpec]:
    """The specs that can run, first of their name, by spec_id (a small configuration list).

    Rejected ones are logged with their reason and never stop the others.
    """
    flaw = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.expr("try_cast(threshold AS double)").isNull(), F.concat(F.lit("threshold is no number: "), F.col("threshold")))
        .when((F.col("factor_type") == "surge_vol") & ~F.coalesce(F.col("price_type"), F.lit("bar_ret")).isin(*PRICE_TYPES),
              F.concat(F.lit("unknown price_type "), F.col("price_type")))
        .when(F.col("duplicate"), F.concat(F.lit("repeats the name "), F.col("factor_name")))
    )
    checked = normalize_specs(specs).withColumn("flaw", flaw).orderBy("spec_id").collect()
    for r in checked:
        if r.flaw is not None:
            log.warning("surge spec %s is left out: %s", r.spec_id, r.flaw)
    rows = [r for r in checked if r.flaw is None]
    return [
        SurgeSpec(
            spec_id=r.spec_id, factor_name=r.factor_name, freq=r.freq, output_freq=r.output_freq,
            threshold=float(r.threshold), stat=r.stat, factor_type=r.factor_type,
            trading_time=r.trading_time, surge_window=int(r.surge_window), price_type=r.price_type,
            m10_method=r.m10_method, lookback_days=int(r.lookback_days), lookback_bars=int(r.lookback_bars),
        )
        for r in rows
    ]


def spec_table(spark: SparkSession, settings: list[dict]) -> DataFrame:
    """A configuration table from plain settings, numbered from 1; what a setting leaves out takes its default."""
    names = [c for c in SURGE_SPEC_COLUMNS if c != "spec_id"]
    for own in settings:
        if unknown := set(own) - set(names):
            raise TypeError(f"unknown surge settings: {sorted(unknown)}")
    rows = [(i, *(None if own.get(c) is None else str(own[c]) for c in names)) for i, own in enumerate(settings, 1)]
    table = spark.createDataFrame(rows, ", ".join(["spec_id int", *(f"{c} string" for c in names)]))
    return table.select(*[F.col(c).cast(t).alias(c) for c, t in SURGE_SPEC_COLUMNS.items()])
