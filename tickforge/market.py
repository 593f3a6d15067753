"""Market conventions of the Shanghai and Shenzhen A-share markets.

All session times, clamp targets, symbol rules, feed codes, bar frequencies and
intraday slices live here, in one place, so that every operator agrees on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from .functions.timeofday import MICROS_PER_MINUTE, hms

# Continuous trading: bars end in (09:30, 11:30] and (13:00, 15:00].
MORNING_OPEN = hms(9, 30)
MORNING_CLOSE = hms(11, 30)
AFTERNOON_OPEN = hms(13, 0)
AFTERNOON_CLOSE = hms(15, 0)
SESSION_MINUTES = 240

# Tick rows kept by the session filter, both ends inclusive: auction and
# post-close prints included.
SESSION_FILTER_RANGES = ((hms(9, 15), hms(11, 32)), (hms(13, 0), hms(15, 15)))

# Clamp targets that move auction and off-session prints into the first or last bar.
CLAMP_OPEN_TARGET = hms(9, 30, 1)
CLAMP_LUNCH_TARGET = hms(11, 29, 59)
CLAMP_CLOSE_TARGET = hms(14, 59, 59)

# Trade flags and order-message types of the feeds.
FLAG_FILL = 70
FLAG_CANCEL = 52
SH_ORDER_CANCEL = 68

# Symbol rules: code prefixes and the exchange suffix they take, tested in order.
STOCK_SUFFIX_RULES = ((("60", "68"), ".SH"), (("00", "30"), ".SZ"))
BJ_SUFFIX_RULES = STOCK_SUFFIX_RULES + ((("8", "43", "87"), ".BJ"),)
SYMBOL_WIDTH = 6

# Named intraday slices by bar end, inclusive.
SLICES = {
    "all_day": (hms(9, 31), hms(15, 0)),
    "morning": (hms(9, 31), hms(11, 30)),
    "afternoon": (hms(13, 1), hms(15, 0)),
    "opening": (hms(9, 31), hms(10, 0)),
    "closing": (hms(14, 31), hms(15, 0)),
    "morning_mid": (hms(10, 1), hms(11, 30)),
    "afternoon_mid": (hms(13, 1), hms(14, 30)),
}

# Frequencies: accepted spellings of each intraday bar length, in minutes.
FREQ_ALIASES = {
    1: ("1m", "1min", "m1"),
    5: ("5m", "5min", "m5"),
    10: ("10m", "10min", "m10"),
}
DAILY = "DAILY"
DAILY_TIME = hms(15, 0)

# Fast-cancel lifetime limits in seconds and the lunch-break length deducted.
CANCEL_LIMITS_SECONDS = (5, 30, 60)
LUNCH_BREAK_MICROS = AFTERNOON_OPEN - MORNING_CLOSE
CANCEL_EPSILON = 1e-6


@dataclass(frozen=True)
class Frequency:
    """An intraday bar frequency, or the daily close stamp."""

    name: str  # 'M1', 'M5', 'M10' or 'DAILY'
    minutes: int | None

    @property
    def micros(self) -> int:
        if self.minutes is None:
            raise ValueError("DAILY has no intraday step")
        return self.minutes * MICROS_PER_MINUTE

    @property
    def bars_per_day(self) -> int:
        return 1 if self.minutes is None else SESSION_MINUTES // self.minutes

    @property
    def short(self) -> str:
        """Lower-case tag used in factor names: m1, m5, m10."""
        return self.name.lower()

    def slot_times(self) -> list[int]:
        """Bar ends as microseconds since midnight, in time order."""
        if self.minutes is None:
            return [DAILY_TIME]
        step = self.micros
        per = self.bars_per_day // 2
        return [MORNING_OPEN + step * (i + 1) for i in range(per)] + [
            AFTERNOON_OPEN + step * (i + 1) for i in range(per)
        ]


def parse_frequency(value: str | int | Frequency) -> Frequency:
    """Accept '5m', '5min', 'M5', 5 (any case) or 'DAILY'/'EOD'; reject anything else."""
    if isinstance(value, Frequency):
        return value
    if isinstance(value, int) and value in FREQ_ALIASES:
        return Frequency(f"M{value}", value)
    text = str(value).strip().lower()
    if text in ("daily", "eod"):
        return Frequency(DAILY, None)
    for minutes, names in FREQ_ALIASES.items():
        if text in names:
            return Frequency(f"M{minutes}", minutes)
    raise ValueError(f"unknown bar frequency {value!r}")


INTRADAY_FREQUENCIES = tuple(parse_frequency(m) for m in FREQ_ALIASES)
ALL_GRIDS = INTRADAY_FREQUENCIES + (parse_frequency(DAILY),)


def slice_bounds(name: str) -> tuple[int, int]:
    try:
        return SLICES[name]
    except KeyError:
        raise ValueError(f"unknown trading slice {name!r}; known: {sorted(SLICES)}") from None
