"""Order-cancellation factors: how quickly cancelled orders lived, per ten-minute window.

Raw ticks are used (no session filter or clamp). Shanghai cancels are order
messages of type 68; Shenzhen cancels are trade rows with flag 52 whose ask or
bid number names the order. Cancels are matched to placements by an equi-join on
(exchange, date, inst_id, ch, order_no); order numbers are unique per exchange-day,
so the join key spreads evenly even when one instrument is very active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grid import on_grid, time_of_slot
from ..functions.timeofday import MICROS_PER_SECOND, at_time_of_day, floor_to_multiple, time_of_day
from ..market import (
    AFTERNOON_OPEN,
    CANCEL_EPSILON,
    CANCEL_LIMITS_SECONDS,
    FLAG_CANCEL,
    LUNCH_BREAK_MICROS,
    MICROS_PER_MINUTE,
    MORNING_CLOSE,
    MORNING_OPEN,
    SH_ORDER_CANCEL,
    parse_frequency,
)
from .cleaning import normalize_symbols_bj

CANCEL_COLUMNS = ["exchange", "date", "inst_id", "ch", "order_no", "xts_cancel", "qty"]
ORDER_COLUMNS = ["exchange", "date", "inst_id", "ch", "order_no", "xts_new"]
RATIO_COLUMNS = ["hf_cancel_cnt_5_30", "hf_cancel_cnt_5_60", "hf_cancel_qty_5_30", "hf_cancel_qty_5_60"]
WINDOW_MICROS = 10 * MICROS_PER_MINUTE
M10 = parse_frequency("10m")


def cancels_sh(order_msgs: DataFrame) -> DataFrame:
    """Shanghai cancels: SH order messages of type 68 at or after 09:30:00."""
    return order_msgs.where(
        (F.col("exchange") == "SH")
        & (F.col("ty") == SH_ORDER_CANCEL)
        & (time_of_day("xts") >= MORNING_OPEN)
    ).select("exchange", "date", "inst_id", "ch", "order_no", F.col("xts").alias("xts_cancel"), "qty")


def cancels_sz(trade_ticks: DataFrame) -> DataFrame:
    """Shenzhen cancels: SZ trade rows with flag 52 at or after 09:30:00; order_no = max(an, bn)."""
    return trade_ticks.where(
        (F.col("exchange") == "SZ")
        & (F.col("flag") == FLAG_CANCEL)
        & (time_of_day("xts") >= MORNING_OPEN)
    ).select(
        "exchange", "date", "inst_id", "ch",
        F.greatest("an", "bn").alias("order_no"),
        F.col("xts").alias("xts_cancel"), "qty",
    )


def distinct_orders(order_msgs: DataFrame) -> DataFrame:
    """Distinct placements (exchange, date, inst_id, ch, order_no, xts_new), pre-open included.

    SH placements are messages other than type 68; every SZ message is a placement.
    """
    placements = order_msgs.where((F.col("exchange") != "SH") | (F.col("ty") != SH_ORDER_CANCEL))
    return placements.select(
        "exchange", "date", "inst_id", "ch", "order_no", F.col("xts").alias("xts_new")
    ).distinct()


def cancel_order_join(cancels: DataFrame, orders: DataFrame) -> DataFrame:
    """Match cancels to placements within one exchange-day; unmatched cancels drop out."""
    keys = ["exchange", "date", "inst_id", "ch", "order_no"]
    return cancels.join(orders, keys, "inner").select(*CANCEL_COLUMNS, "xts_new")


def order_lifetime(pairs: DataFrame) -> DataFrame:
    """life_us = cancel time - placement time, less the lunch break when the order spans it.

    The 90 minutes are deducted when the order was placed strictly before 11:30:00
    and cancelled at or after 13:00:00. Negative lifetimes are kept.
    """
    raw = F.timestamp_diff("MICROSECOND", F.col("xts_new"), F.col("xts_cancel"))
    spans_lunch = (time_of_day("xts_new") < MORNING_CLOSE) & (time_of_day("xts_cancel") >= AFTERNOON_OPEN)
    return pairs.withColumn(
        "life_us", raw - F.when(spans_lunch, F.lit(LUNCH_BREAK_MICROS)).otherwise(F.lit(0))
    )


def cancel_buckets(lifetimes: DataFrame) -> DataFrame:
    """Per instrument and left-closed 10-minute window of cancel time, labelled by its end:
    counts c5, c30, c60 and quantities v5, v30, v60 of cancels living at most 5/30/60 s.
    """
    label = at_time_of_day("xts_cancel", floor_to_multiple(time_of_day("xts_cancel"), WINDOW_MICROS) + WINDOW_MICROS)
    aggs = []
    for s in CANCEL_LIMITS_SECONDS:
        fast = F.col("life_us") <= s * MICROS_PER_SECOND
        aggs.append(F.count_if(fast).alias(f"c{s}"))
    for s in CANCEL_LIMITS_SECONDS:
        fast = F.col("life_us") <= s * MICROS_PER_SECOND
        aggs.append(F.coalesce(F.sum(F.when(fast, F.col("qty"))), F.lit(0)).cast("bigint").alias(f"v{s}"))
    return lifetimes.withColumn("bar_time", label).groupBy("exchange", "date", "inst_id", "bar_time").agg(*aggs)


def cancel_ratios(buckets: DataFrame) -> DataFrame:
    """Fast-to-slower cancel ratios with a small epsilon, so 0/0 gives 0."""
    def ratio(a, b):
        return (F.col(a).cast("double") / (F.col(b).cast("double") + F.lit(CANCEL_EPSILON))).alias(
            f"hf_cancel_{'cnt' if a.startswith('c') else 'qty'}_5_{b[1:]}"
        )

    return buckets.select(
        "exchange", "date", "inst_id", "bar_time",
        ratio("c5", "c30"), ratio("c5", "c60"), ratio("v5", "v30"), ratio("v5", "v60"),
    )


def lunch_slot_replace(ratios: DataFrame) -> DataFrame:
    """Discard every 13:10 window and copy each 11:30 window to 13:10 of the same date.

    One ``explode`` of one or two labels per row, so no self-union is needed.
    """
    tod = time_of_day("bar_time")
    first_afternoon = AFTERNOON_OPEN + WINDOW_MICROS
    moved = at_time_of_day("bar_time", first_afternoon)
    labels = F.when(tod == MORNING_CLOSE, F.array(F.col("bar_time"), moved)).otherwise(F.array(F.col("bar_time")))
    cols = [c for c in ratios.columns if c != "bar_time"]
    return (
        ratios.where(tod != first_afternoon)
        .select(*cols, F.explode(labels).alias("bar_time"))
        .select(*ratios.columns)
    )


def grid_densify(values: DataFrame, value_cols: list[str] = RATIO_COLUMNS) -> DataFrame:
    """Give each (symbol, date) with at least one on-grid row all 24 ten-minute slots.

    One aggregation gathers a symbol-day's rows, at most one per slot, and adds the
    missing slots with null values, so ``values`` is computed once.
    """
    on = values.where(on_grid(time_of_day("bar_time"), M10))
    days = on.groupBy("symbol", "date").agg(F.collect_list(F.struct("bar_time", *value_cols)).alias("found"))
    times = F.transform(F.sequence(F.lit(0), F.lit(M10.bars_per_day - 1)), lambda slot: at_time_of_day(F.col("date"), time_of_slot(slot, M10)))
    gaps = F.transform(F.array_except(times, F.col("found.bar_time")), lambda time: F.struct(
        time.alias("bar_time"), *[F.lit(None).cast(on.schema[c].dataType).alias(c) for c in value_cols]))
    return days.select("symbol", "date", F.inline(F.concat("found", gaps)))


def cancel_factor_frame(order_msgs: DataFrame, trade_ticks: DataFrame) -> DataFrame:
    """Dense 10-minute cancel ratios per symbol for every exchange-day of the inputs."""
    cancels = cancels_sh(order_msgs).unionByName(cancels_sz(trade_ticks))
    pairs = cancel_order_join(cancels, distinct_orders(order_msgs))
    ratios = lunch_slot_replace(cancel_ratios(cancel_buckets(order_lifetime(pairs))))
    named = normalize_symbols_bj(ratios)
    return grid_densify(named)


def unpivot_factors(wide: DataFrame, value_cols: list[str] = RATIO_COLUMNS) -> DataFrame:
    """Wide factor columns to long rows (symbol, date, bar_time, factor_value, factor_name)."""
    return wide.unpivot(["symbol", "date", "bar_time"], value_cols, "factor_name", "factor_value").select(
        "symbol", "date", "bar_time", F.col("factor_value").cast("double"), "factor_name"
    )
