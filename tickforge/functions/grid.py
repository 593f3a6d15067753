"""Column expressions for the trading slot grid of a bar frequency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..market import (
    AFTERNOON_CLOSE,
    AFTERNOON_OPEN,
    DAILY_TIME,
    MORNING_CLOSE,
    MORNING_OPEN,
    Frequency,
)


def in_sessions(tod: Column) -> Column:
    """True when a bar end lies in (09:30, 11:30] or (13:00, 15:00]."""
    return ((tod > MORNING_OPEN) & (tod <= MORNING_CLOSE)) | (
        (tod > AFTERNOON_OPEN) & (tod <= AFTERNOON_CLOSE)
    )


def on_grid(tod: Column, freq: Frequency) -> Column:
    """True when a time of day is one of the frequency's bar ends (a hash-set lookup)."""
    if freq.minutes is None:
        return tod == DAILY_TIME
    return tod.isin(freq.slot_times())


def slot_of(tod: Column, freq: Frequency) -> Column:
    """0-based slot number of an on-grid bar end."""
    if freq.minutes is None:
        return F.lit(0)
    per = freq.bars_per_day // 2
    step = freq.micros
    return F.when(tod <= MORNING_CLOSE, (tod - MORNING_OPEN) / step - 1).otherwise(
        (tod - AFTERNOON_OPEN) / step - 1 + per
    ).cast("int")


def time_of_slot(slot: Column, freq: Frequency) -> Column:
    """Bar end (microseconds since midnight) of a 0-based slot number."""
    if freq.minutes is None:
        return F.lit(DAILY_TIME).cast("bigint")
    per = freq.bars_per_day // 2
    step = freq.micros
    s = slot.cast("bigint")
    return F.when(s < per, F.lit(MORNING_OPEN) + (s + 1) * step).otherwise(
        F.lit(AFTERNOON_OPEN) + (s - per + 1) * step
    )
