"""Cleaned scans of the trade, order-message and snapshot feeds.

Each scan reads the requested exchange-days with a declared schema, then applies
the session filter (optional), the auction clamp (always) and the symbol rule
(optional). Date and exchange predicates reach the Parquet scan; the derived
time-of-day predicates run right after it inside the same code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import auction_clamp_with_tod, normalize_symbols, session_filter
from .tables import (
    ORDER_COLUMNS,
    SNAPSHOT_COLUMNS,
    TRADE_COLUMNS,
    as_date,
    enforce_schema,
    restrict,
)

DEFAULT_EXCHANGES = ("SH", "SZ")
#: Folder name and declared columns of each feed in a tick folder.
FEEDS = {"trade": TRADE_COLUMNS, "quote": ORDER_COLUMNS, "snap": SNAPSHOT_COLUMNS}


def clean_ticks(df: DataFrame, columns: dict[str, str], name: str,
                dates: Iterable | None = None, exchanges: Sequence[str] | None = DEFAULT_EXCHANGES,
                start=None, end=None, filter_hours: bool = True, add_suffix: bool = True) -> DataFrame:
    """Schema check, exchange-day selection, session filter, clamp and symbols on a tick frame.

    The result also carries ``tod``, the cleaned time of day in microseconds, which the
    bar builders read directly.
    """
    df = enforce_schema(df, columns, name)
    df = restrict(df, dates=dates, exchanges=exchanges, start=start, end=end)
    if filter_hours:
        df = session_filter(df)
    df = auction_clamp_with_tod(df)
    if add_suffix:
        df = normalize_symbols(df)
    return df


def _scan(spark: SparkSession, path: str, columns, name, **kw) -> DataFrame:
    return clean_ticks(spark.read.parquet(path), columns, name, **kw)


def scan_trades(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Cleaned trade ticks from a Parquet file or partitioned folder at ``path``."""
    return _scan(spark, path, TRADE_COLUMNS, "trade_ticks", **kw)


def scan_quotes(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Cleaned order messages from ``path``."""
    return _scan(spark, path, ORDER_COLUMNS, "order_msgs", **kw)


def scan_snapshots(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Cleaned order-book snapshots from ``path``."""
    return _scan(spark, path, SNAPSHOT_COLUMNS, "snap_ticks", **kw)


def read_tick_days(spark: SparkSession, root: str, feed: str, dates: Iterable | None = None,
                   exchanges: Sequence[str] = DEFAULT_EXCHANGES) -> DataFrame:
    """Ticks stored bare, one Parquet file or folder for each ``{root}/{feed}/{exchange}/{YYYYMMDD}``.

    Only the requested days are opened (all of them without ``dates``); a day that is
    not there fails the read. ``exchange`` and ``date`` come from the path. Unless the
    files carry ``seq``, it is the row order of the file, part files counting in turn.
    """
    days = ["*"] if dates is None else [f"{as_date(d):%Y%m%d}" for d in dates]
    name = F.col("_metadata.file_name")
    part = [F.regexp_extract(name, p, 1).try_cast("bigint") for p in (r"^part-(\d+)", r"-c(\d+)\.")]
    # These are worked out for every row, so patterns are matched only for days stored as folders.
    number = F.when(name.startswith("part-"), F.coalesce(part[0] * 1000 + F.coalesce(part[1], F.lit(0)), F.lit(0))).otherwise(F.lit(0))
    day = F.when((F.length(name) == 8) & name.try_cast("int").isNotNull(), name).otherwise(F.regexp_extract("_metadata.file_path", r"/(\d{8})(?:/[^/]*)?$", 1))
    found = []
    for exchange in exchanges:
        ticks = spark.read.parquet(*[f"{root.rstrip('/')}/{feed}/{exchange}/{day}" for day in days])
        tags = {
            "exchange": F.lit(exchange),
            "date": F.make_date(*[F.substring(day, *at).cast("int") for at in ((1, 4), (5, 2), (7, 2))]),
        }
        if "seq" not in ticks.columns:
            tags["seq"] = F.shiftleft(number, 33) + F.col("_metadata.row_index")
        found.append(ticks.withColumns(tags))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def scan_tick_days(spark: SparkSession, root: str, feed: str, dates: Iterable | None = None,
                   exchanges: Sequence[str] = DEFAULT_EXCHANGES, **kw) -> DataFrame:
    """Cleaned ticks of one feed (trade, quote or snap) from a tick folder."""
    ticks = read_tick_days(spark, root, feed, dates, exchanges)
    return clean_ticks(ticks, FEEDS[feed], feed, exchanges=exchanges, **kw)
