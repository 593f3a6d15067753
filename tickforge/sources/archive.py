"""Import of tick archives: one file per feed, exchange and day.

Files lie at ``{root}/{trade,quote,snap}/{exchange}/{YYYYMMDD}``. The folders are listed
before anything is read, so missing days are reported and never stop an import.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import write_partitioned
from .tables import as_date
from .ticks import DEFAULT_EXCHANGES, FEEDS, clean_ticks, read_tick_days

log = logging.getLogger(__name__)

#: Columns of imported ticks of any kind, in order, after kind, exchange, date and row_no.
TICK_VALUES = ["inst_id", "symbol", "xts", "px", "qty", "amt", "flag", "ch", "an", "bn", "order_no", "ty", "last", "high", "low", "turnover", "pcls"]


class TickFile(NamedTuple):
    """The place of one file in an archive."""

    kind: str
    exchange: str
    date: datetime.date


def present_files(spark: SparkSession, root: str, kinds: Iterable[str] = FEEDS, exchanges: Sequence[str] = DEFAULT_EXCHANGES) -> set[TickFile]:
    """Every file of the archive, from one listing per kind and exchange."""
    found = set()
    for kind in kinds:
        for exchange in exchanges:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{kind}/{exchange}")
            files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
            found |= {TickFile(kind, exchange, as_date(name)) for name in names if len(name) == 8 and name.isdigit()}
    return found


def import_ticks(spark: SparkSession, root: str, store: str, dates: Iterable | None = None, kinds: Sequence[str] = tuple(FEEDS),
                 exchanges: Sequence[str] = DEFAULT_EXCHANGES) -> list[TickFile]:
    """Clean the archive's ticks and store them under ``store`` by kind, exchange and date.

    Without ``dates`` all dates that any listed feed has are expected. Returns the expected
    files that are missing, and logs them. Only files of the requested dates and exchanges
    are read; a missing required column fails the import before anything is written.
    ``row_no`` is a row's position in its file, before any filter.
    """
    present = present_files(spark, root, kinds, exchanges)
    wanted = {f.date for f in present} if dates is None else {as_date(d) for d in dates}
    missing = sorted({TickFile(k, e, d) for k in kinds for e in exchanges for d in wanted} - present)
    if missing:
        log.warning("tick import: %d files are missing: %s", len(missing), [f"{f.kind}/{f.exchange}/{f.date:%Y%m%d}" for f in missing])
    parts = []
    for kind in kinds:
        for exchange in exchanges:
            days = sorted(f.date for f in present if f.kind == kind and f.exchange == exchange and f.date in wanted)
            if days:
                ticks = clean_ticks(read_tick_days(spark, root, kind, days, [exchange]), FEEDS[kind], f"{kind} ticks of {exchange}", exchanges=None)
                values = [c for c in TICK_VALUES if c in ticks.columns]
                parts.append(ticks.select(F.lit(kind).alias("kind"), "exchange", "date", F.col("seq").alias("row_no"), *values))
    if parts:
        write_partitioned(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), store, ["kind", "exchange", "date"],
                          sort_cols=["row_no"], shuffle=False)
    return missing
