"""Trading calendar and slot grid.

The calendar is a caller-supplied ``(day_idx, date)`` table. It holds trading
days only (about 250 a year), which is the size bound that makes broadcasting it
safe; slot grids are generated per date with ``explode(sequence)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grid import time_of_slot
from ..functions.timeofday import MICROS_PER_SECOND, at_time_of_day
from ..market import ALL_GRIDS, Frequency, parse_frequency

GRID_COLUMNS = ["freq", "date", "day_idx", "slot", "bar_time", "seconds", "bars_per_day"]


def trading_grid(calendar: DataFrame, freq: Frequency | str = "M10") -> DataFrame:
    """Every bar end of a frequency for every trading date, with slot, seconds and bars per day."""
    f = parse_frequency(freq)
    slots = calendar.select(
        "date", "day_idx", F.explode(F.sequence(F.lit(0), F.lit(f.bars_per_day - 1))).alias("slot")
    )
    tod = time_of_slot(F.col("slot"), f)
    return slots.select(
        F.lit(f.name).alias("freq"),
        "date",
        F.col("day_idx").cast("int"),
        F.col("slot").cast("int"),
        at_time_of_day(F.col("date"), tod).alias("bar_time"),
        (tod / MICROS_PER_SECOND).cast("int").alias("seconds"),
        F.lit(f.bars_per_day).alias("bars_per_day"),
    )


def all_trading_grids(calendar: DataFrame) -> DataFrame:
    """Grids of M1, M5, M10 and DAILY stacked."""
    return reduce(DataFrame.unionByName, [trading_grid(calendar, g) for g in ALL_GRIDS])


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Every calendar day inside the trading calendar's span with the index of the trading day
    on or after it: ``(cal_date, day_idx)``. A non-trading day rolls forward.

    Built from consecutive trading days with ``sequence``, so its size is the span in days.
    """
    w = Window.orderBy("date")
    prev = F.lag("date").over(w)
    spans = calendar.select("date", "day_idx").withColumn("prev_date", prev)
    start = F.coalesce(F.date_add(F.col("prev_date"), 1), F.col("date"))
    return spans.select(F.explode(F.sequence(start, F.col("date"))).alias("cal_date"), F.col("day_idx").cast("int"))
