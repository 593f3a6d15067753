"""Declared schemas and readers for the tick, calendar and reference tables.

A table is read with ``spark.read.parquet``; its declared columns are checked and
cast, and any extra columns pass through. Filters on ``date`` and ``exchange``
are plain column predicates, so they become partition filters on a
``exchange=/date=`` layout and Parquet row-group filters on a flat file.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of every input table, in their natural order.
TRADE_COLUMNS = {
    "seq": "bigint", "exchange": "string", "date": "date", "inst_id": "int",
    "xts": "timestamp_ntz", "px": "double", "qty": "bigint", "amt": "double",
    "flag": "int", "ch": "int", "an": "bigint", "bn": "bigint",
}
ORDER_COLUMNS = {
    "seq": "bigint", "exchange": "string", "date": "date", "inst_id": "int",
    "xts": "timestamp_ntz", "ch": "int", "order_no": "bigint", "qty": "bigint", "ty": "int",
}
SNAPSHOT_COLUMNS = {
    "seq": "bigint", "exchange": "string", "date": "date", "inst_id": "int",
    "xts": "timestamp_ntz", "last": "double", "high": "double", "low": "double",
    "qty": "bigint", "turnover": "double", "pcls": "double",
}
CALENDAR_COLUMNS = {"day_idx": "int", "date": "date"}
SEC_MASTER_COLUMNS = {"version": "int", "sid": "bigint", "ticker": "string"}
SID_OVERRIDE_COLUMNS = {"old_sid": "bigint", "new_sid": "bigint"}
FIN_REPORT_COLUMNS = {
    "sid": "bigint", "var_name": "string", "quarter": "int", "report_date": "date", "value": "double",
}
ADJ_FACTOR_COLUMNS = {
    "sid": "bigint", "date": "date", "prxfac": "double", "qtyfac": "double", "adjf": "double",
}
UNIVERSE_COLUMNS = {"ticker": "string", "date": "date", "in_univ": "boolean", "industry": "string"}
SURGE_SPEC_COLUMNS = {
    "spec_id": "int", "bar_freq": "string", "output_freq": "string", "threshold": "string",
    "intraday_stat": "string", "factor_type": "string", "trading_time": "string",
    "surge_window": "int", "price_type": "string", "m10_method": "string",
    "lookback_days": "int", "lookback_bars": "int",
}

SCHEMAS = {
    "trade_ticks": TRADE_COLUMNS,
    "order_msgs": ORDER_COLUMNS,
    "snap_ticks": SNAPSHOT_COLUMNS,
    "trade_days": CALENDAR_COLUMNS,
    "sec_master": SEC_MASTER_COLUMNS,
    "sid_overrides": SID_OVERRIDE_COLUMNS,
    "fin_reports": FIN_REPORT_COLUMNS,
    "adj_factors": ADJ_FACTOR_COLUMNS,
    "univ_daily": UNIVERSE_COLUMNS,
    "surge_specs": SURGE_SPEC_COLUMNS,
}


class MissingColumnError(ValueError):
    """A required column is absent from an input."""


def enforce_schema(df: DataFrame, columns: dict[str, str], name: str = "input") -> DataFrame:
    """Cast the declared columns to their types, keep extras after them, fail on a missing one."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing required column(s) {missing}")
    declared = [F.col(c).cast(t).alias(c) for c, t in columns.items()]
    extras = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*declared, *extras)


def table_path(root: str, name: str) -> str:
    """Location of a table under a dataset root: ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset root, enforcing its declared schema when it has one."""
    df = spark.read.parquet(table_path(root, name))
    if name in SCHEMAS:
        df = enforce_schema(df, SCHEMAS[name], name)
    return df


def as_date(value) -> datetime.date:
    """Accept a date, a ``YYYYMMDD`` string or integer, or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    text = str(value).strip()
    if re.fullmatch(r"\d{8}", text):
        return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return datetime.date.fromisoformat(text)
    raise ValueError(f"not a date: {value!r}")


def restrict(df: DataFrame, dates: Iterable | None = None, exchanges: Sequence[str] | None = None,
             start=None, end=None) -> DataFrame:
    """Keep chosen dates (a list or an inclusive range) and exchanges; pushed to the scan."""
    if dates is not None:
        df = df.where(F.col("date").isin([as_date(d) for d in dates]))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(as_date(end)))
    if exchanges is not None:
        df = df.where(F.col("exchange").isin(list(exchanges)))
    return df
