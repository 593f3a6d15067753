"""What becomes of orders, and who starts the trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeofday import at_time_of_day, time_of_day
from ..market import AFTERNOON_CLOSE, FLAG_CANCEL, MORNING_OPEN, SH_ORDER_CANCEL
from .bars import clamped_m10
from .cleaning import executed_trades, normalize_symbols

ORDER_KEYS = ["exchange", "date", "inst_id", "ch", "order_no"]


def order_outcomes(order_msgs: DataFrame, trade_ticks: DataFrame) -> DataFrame:
    """One row per placed order with its fills, its cancellation and how it ended.

    Placements, fills and cancellations are stacked as events of their order and summed up
    in one aggregation, so an order without fills or cancellation is kept and no event is
    shuffled twice. A fill counts for the orders that its ask and bid numbers name; events
    of orders that were never placed are left out.
    """
    cancel = (F.col("exchange") == "SH") & (F.col("ty") == SH_ORDER_CANCEL)
    messages = order_msgs.select(
        *ORDER_KEYS, F.when(~cancel, F.col("xts")).alias("placed_at"), F.when(~cancel, F.col("qty")).alias("order_qty"),
        F.when(cancel, F.col("xts")).alias("cancelled_at"))
    fill = F.col("flag") != FLAG_CANCEL
    named = F.when(fill, F.array_distinct(F.array("an", "bn"))).when(F.col("exchange") == "SZ", F.array(F.greatest("an", "bn")))
    trades = trade_ticks.select(
        "exchange", "date", "inst_id", "ch", F.explode(named).alias("order_no"), F.when(fill, F.col("qty")).alias("filled_qty"),
        F.when(fill, F.col("xts")).alias("fill_at"), F.when(~fill, F.col("xts")).alias("cancelled_at"))
    events = messages.unionByName(trades, allowMissingColumns=True)
    orders = events.where("order_no is not null").groupBy(*ORDER_KEYS).agg(
        F.min("placed_at").alias("placed_at"), F.max("order_qty").alias("order_qty"), F.coalesce(F.sum("filled_qty"), F.lit(0)).alias("filled_qty"),
        F.min("fill_at").alias("first_fill_at"), F.min("cancelled_at").alias("cancelled_at")).where("placed_at is not null")
    status = (
        F.when(F.col("cancelled_at").isNotNull(), "cancelled")
        .when(F.col("filled_qty") == 0, "open")
        .when(F.col("filled_qty") >= F.col("order_qty"), "filled")
        .otherwise("partial")
    )
    return orders.withColumn("status", status)


def trade_imbalance(trade_ticks: DataFrame) -> DataFrame:
    """Volume, buyer- and seller-initiated volume and their imbalance by symbol and ten-minute slot.

    Every fill at its original time belongs to the slot that :func:`~.bars.clamped_m10`
    names. The later order starts a trade and has the higher number; auction and
    post-close prints, and fills with an unknown or equal number, have no side.
    """
    fills = normalize_symbols(executed_trades(trade_ticks))
    tod = time_of_day("xts")
    sided = (tod >= MORNING_OPEN) & (tod < AFTERNOON_CLOSE)
    volume = lambda side: F.coalesce(F.sum(F.when(sided & side, F.col("qty"))), F.lit(0))
    slots = fills.withColumn("slot", clamped_m10(tod)).groupBy("symbol", "date", "slot").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).alias("vol"), volume(F.col("bn") > F.col("an")).alias("buy_vol"), volume(F.col("an") > F.col("bn")).alias("sell_vol"))
    return slots.select("symbol", "date", at_time_of_day(F.col("date"), F.col("slot")).alias("bar_time"), "vol", "buy_vol", "sell_vol",
                        F.try_divide((F.col("buy_vol") - F.col("sell_vol")).cast("double"), F.col("buy_vol") + F.col("sell_vol")).alias("imbalance"))


def order_slippage(order_msgs: DataFrame, trade_ticks: DataFrame) -> DataFrame:
    """Average fill price of every executed order and side against the last trade before its placement.

    Fills with a price that is not finite and positive are left out everywhere. A positive
    ``slippage_bps`` is a cost. Placements and fills meet in one aggregation by order; the
    arrival price is carried along the trades of the stock and day.
    """
    trades = executed_trades(trade_ticks).where((F.col("px") > 0) & (F.col("px") < float("inf")))
    placed = order_msgs.where((F.col("exchange") != "SH") | (F.col("ty") != SH_ORDER_CANCEL)).select(*ORDER_KEYS, F.col("xts").alias("placed_at"))
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(number).alias("order_no")) for side, number in (("buy", "bn"), ("sell", "an"))]))
    fills = trades.select("exchange", "date", "inst_id", "ch", "qty", (F.col("px") * F.col("qty")).alias("value"), sides.alias("of")).select("*", "of.*").drop("of")
    events = placed.unionByName(fills, allowMissingColumns=True).where("order_no is not null")
    of = lambda side: F.struct(F.lit(side).alias("side"), F.sum(F.when(F.col("side") == side, F.col("qty"))).alias("filled_qty"),
                               F.sum(F.when(F.col("side") == side, F.col("value"))).alias("value"))
    orders = events.groupBy(*ORDER_KEYS).agg(F.min("placed_at").alias("placed_at"), F.array(of("buy"), of("sell")).alias("sides"))
    orders = orders.where("placed_at is not null").select(*ORDER_KEYS, "placed_at", F.inline("sides")).where("filled_qty is not null")

    # At equal times orders (without seq) come first, so that only earlier trades count.
    prices = trades.select("exchange", "date", "inst_id", F.col("xts").alias("at"), "seq", "px")
    line = orders.withColumn("at", F.col("placed_at")).unionByName(prices, allowMissingColumns=True)
    before = Window.partitionBy("exchange", "date", "inst_id").orderBy("at", F.asc_nulls_first("seq")).rowsBetween(Window.unboundedPreceding, 0)
    priced = line.withColumn("arrival_px", F.last("px", True).over(before)).where("side is not null")
    priced = priced.withColumn("avg_px", F.try_divide("value", "filled_qty"))
    cost = F.lit(10000) * (F.col("avg_px") / F.col("arrival_px") - 1) * F.when(F.col("side") == "buy", 1).otherwise(-1)
    return priced.select(*ORDER_KEYS, "side", "placed_at", "filled_qty", "avg_px", "arrival_px", F.round(cost, 4).alias("slippage_bps"))
