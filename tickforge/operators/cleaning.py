"""Tick cleaning: session filter, auction clamp, symbols, executed trades, feed union."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.symbols import suffixed_symbol
from ..functions.timeofday import at_time_of_day, time_of_day
from ..market import (
    AFTERNOON_CLOSE,
    AFTERNOON_OPEN,
    BJ_SUFFIX_RULES,
    CLAMP_CLOSE_TARGET,
    CLAMP_LUNCH_TARGET,
    CLAMP_OPEN_TARGET,
    FLAG_CANCEL,
    MORNING_CLOSE,
    MORNING_OPEN,
    SESSION_FILTER_RANGES,
    STOCK_SUFFIX_RULES,
)


def session_filter(df: DataFrame, time_col: str = "xts") -> DataFrame:
    """Keep rows whose time of day lies in [09:15, 11:32] or [13:00, 15:15], inclusive.

    Auction and post-close prints survive so that the clamp can fold them into the
    first or last bar. Comparison is at full microsecond precision.
    """
    tod = time_of_day(time_col)
    keep = reduce(lambda a, b: a | b, [tod.between(lo, hi) for lo, hi in SESSION_FILTER_RANGES])
    return df.where(keep)


def clamped_time_of_day(tod):
    """Time of day after the auction clamp (see :func:`auction_clamp`)."""
    return (
        F.when(tod <= MORNING_OPEN, F.lit(CLAMP_OPEN_TARGET))
        .when((tod > MORNING_CLOSE) & (tod < AFTERNOON_OPEN), F.lit(CLAMP_LUNCH_TARGET))
        .when(tod >= AFTERNOON_CLOSE, F.lit(CLAMP_CLOSE_TARGET))
        .otherwise(tod)
    )


def auction_clamp(df: DataFrame, time_col: str = "xts") -> DataFrame:
    """Move auction and off-session times onto the nearest continuous-session second.

    At or before 09:30:00 -> 09:30:01; strictly inside the lunch break -> 11:29:59;
    at or after 15:00:00 -> 14:59:59. Other times, including exactly 11:30:00 and
    13:00:00, are unchanged. Idempotent.
    """
    ts = F.col(time_col)
    return df.withColumn(time_col, at_time_of_day(ts, clamped_time_of_day(time_of_day(ts))))


def auction_clamp_with_tod(df: DataFrame, time_col: str = "xts", tod_col: str = "tod") -> DataFrame:
    """:func:`auction_clamp` that also keeps the cleaned time of day as a ``bigint`` column.

    Both columns derive from the raw time in one projection, so later bar labelling
    reads the integer directly instead of re-deriving it from the cleaned timestamp.
    """
    ts = F.col(time_col)
    tod = clamped_time_of_day(time_of_day(ts))
    cols = [c for c in df.columns if c not in (time_col, tod_col)]
    return df.select(*cols, at_time_of_day(ts, tod).alias(time_col), tod.alias(tod_col)).select(
        *[c for c in df.columns if c != tod_col], tod_col
    )


def _with_symbol(df: DataFrame, id_col: str, out_col: str, rules) -> DataFrame:
    symbol = suffixed_symbol(F.col(id_col), rules)
    cols = []
    for c in df.columns:
        if c == out_col:
            continue
        cols.append(F.col(c))
        if c == id_col:
            cols.append(symbol.alias(out_col))
    return df.select(*cols).where(F.col(out_col).isNotNull())


def normalize_symbols(df: DataFrame, id_col: str = "inst_id", out_col: str = "symbol") -> DataFrame:
    """Add an exchange-suffixed stock symbol after the id and drop non-stock codes.

    The id is padded to six digits (never cut); 60/68 -> .SH, 00/30 -> .SZ.
    Funds, bonds and other codes are dropped. The exchange column is not used.
    """
    return _with_symbol(df, id_col, out_col, STOCK_SUFFIX_RULES)


def normalize_symbols_bj(df: DataFrame, id_col: str = "inst_id", out_col: str = "symbol") -> DataFrame:
    """As :func:`normalize_symbols`, also keeping Beijing codes (8, 43, 87) as .BJ."""
    return _with_symbol(df, id_col, out_col, BJ_SUFFIX_RULES)


def executed_trades(df: DataFrame, flag_col: str = "flag") -> DataFrame:
    """Keep fills: drop cancellation records and rows with a null flag.

    Zero or negative prices are kept; only the flag decides.
    """
    flag = F.col(flag_col)
    return df.where(flag.isNotNull() & (flag != FLAG_CANCEL))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack feeds by column name; a column missing from a feed is null in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
