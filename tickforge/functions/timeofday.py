"""Time-of-day arithmetic on zone-less exchange timestamps.

Every tick and bar time is a ``timestamp_ntz`` holding exchange wall-clock time,
so no session time zone can shift a result. Times of day are handled as
``bigint`` microseconds since midnight, which keeps every comparison exact and
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def hms(hour: int, minute: int = 0, second: int = 0) -> int:
    """Microseconds since midnight of a wall-clock time."""
    return hour * MICROS_PER_HOUR + minute * MICROS_PER_MINUTE + second * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def midnight(ts: Column | str) -> Column:
    """The start of the day of a timestamp, or of a date, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def time_of_day(ts: Column | str) -> Column:
    """Microseconds since midnight of a ``timestamp_ntz`` column.

    Built from the wall-clock fields (hour, minute, seconds with fraction), so no
    zone conversion is involved and the generated code stays small.
    """
    c = _col(ts)
    whole_minutes = (F.hour(c) * 60 + F.minute(c)).cast("bigint") * MICROS_PER_MINUTE
    seconds = (F.date_part(F.lit("SECOND"), c) * MICROS_PER_SECOND).cast("bigint")
    return whole_minutes + seconds


def at_time_of_day(day: Column | str, micros: Column | int) -> Column:
    """The timestamp ``micros`` after midnight of ``day`` (a date or timestamp)."""
    m = F.lit(micros) if isinstance(micros, int) else micros
    return F.timestamp_add("MICROSECOND", m, midnight(day))


def ceil_to_multiple(micros: Column, step: int) -> Column:
    """The smallest multiple of ``step`` that is >= ``micros``.

    Exact for times of day: the quotient is below 2**40, so the double division
    lands on an integer only when ``micros`` is a multiple of ``step``.
    """
    return F.ceil(micros / F.lit(step)) * F.lit(step)


def floor_to_multiple(micros: Column, step: int) -> Column:
    """The largest multiple of ``step`` that is <= ``micros``."""
    return micros - F.pmod(micros, F.lit(step))
