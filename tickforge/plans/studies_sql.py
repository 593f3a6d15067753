"""Reference SQL (DuckDB dialect) for jobs of :mod:`tickforge.plans.studies`."""

from __future__ import annotations

from .reference_sql import H, M, _at, _symbol, _tod

ORDER_OUTCOME_JOB = """
WITH placed AS (
    SELECT exchange, date, inst_id, ch, order_no, min(xts) AS placed_at, max(qty) AS order_qty
    FROM order_msgs WHERE exchange <> 'SH' OR ty <> 68 GROUP BY ALL
), fill AS (
    SELECT exchange, date, inst_id, ch, an AS order_no, qty, xts FROM trade_ticks WHERE flag <> 52
    UNION ALL
    SELECT exchange, date, inst_id, ch, bn, qty, xts FROM trade_ticks WHERE flag <> 52 AND bn IS DISTINCT FROM an
), filled AS (
    SELECT exchange, date, inst_id, ch, order_no, sum(qty) AS qty, min(xts) AS at FROM fill GROUP BY ALL
), cancel AS (
    SELECT exchange, date, inst_id, ch, order_no, xts FROM order_msgs WHERE exchange = 'SH' AND ty = 68
    UNION ALL
    SELECT exchange, date, inst_id, ch, greatest(an, bn), xts FROM trade_ticks WHERE exchange = 'SZ' AND flag = 52
), cancelled AS (
    SELECT exchange, date, inst_id, ch, order_no, min(xts) AS at FROM cancel GROUP BY ALL
)
SELECT p.exchange, p.date, p.inst_id, p.ch, p.order_no, placed_at, order_qty, CAST(coalesce(f.qty, 0) AS BIGINT), f.at, c.at,
    CASE WHEN c.at IS NOT NULL THEN 'cancelled' WHEN coalesce(f.qty, 0) = 0 THEN 'open' WHEN f.qty >= order_qty THEN 'filled' ELSE 'partial' END
FROM placed p
LEFT JOIN filled f USING (exchange, date, inst_id, ch, order_no)
LEFT JOIN cancelled c USING (exchange, date, inst_id, ch, order_no)
"""

_SLOTS = f"(SELECT unnest(range({9*H + 40*M}, {11*H + 30*M} + 1, {10*M})) AS slot UNION ALL SELECT unnest(range({13*H + 10*M}, {15*H} + 1, {10*M})))"

TRADE_IMBALANCE_JOB = f"""
WITH fill AS (
    SELECT {_symbol('inst_id')} AS symbol, date, qty, an, bn, {_tod('xts')} AS t FROM trade_ticks WHERE flag <> 52
), slotted AS (
    SELECT *, CASE WHEN t > {11*H + 30*M} AND t < {13*H} THEN {11*H + 30*M} WHEN t > {15*H} THEN {15*H}
        ELSE (SELECT min(slot) FROM {_SLOTS} WHERE slot >= t) END AS slot,
        CASE WHEN t < {9*H + 30*M} OR t >= {15*H} THEN 0 WHEN bn > an THEN 1 WHEN an > bn THEN -1 ELSE 0 END AS side
    FROM fill WHERE symbol IS NOT NULL
), summed AS (
    SELECT symbol, date, slot, sum(qty) AS vol, coalesce(sum(qty) FILTER (side = 1), 0) AS buy, coalesce(sum(qty) FILTER (side = -1), 0) AS sell
    FROM slotted GROUP BY ALL
)
SELECT symbol, date, {_at('date', 'slot')}, CAST(vol AS BIGINT), CAST(buy AS BIGINT), CAST(sell AS BIGINT),
    CASE WHEN buy + sell <> 0 THEN (buy - sell)::DOUBLE / (buy + sell) END
FROM summed
"""

FEED_RECONCILE_JOB = """
WITH trade AS (
    SELECT *, row_number() OVER (PARTITION BY exchange, date, inst_id, xts, px, qty, amt, flag, ch, an, bn ORDER BY seq) > 1 AS again
    FROM trade_ticks WHERE flag <> 52
), snap AS (
    SELECT exchange, date, inst_id, xts AS snap_at, qty AS snap_qty, turnover AS snap_amt FROM snap_ticks
    QUALIFY row_number() OVER (PARTITION BY exchange, date, inst_id ORDER BY xts DESC, seq DESC) = 1
), day AS (
    SELECT exchange, date, inst_id, any_value(snap_qty) AS snap_qty, any_value(snap_amt) AS snap_amt, count(t.seq) AS trades, count(snap_at) AS snaps,
        coalesce(sum(t.qty) FILTER (snap_at IS NULL OR xts <= snap_at), 0) AS trade_qty,
        coalesce(sum(t.amt) FILTER (snap_at IS NULL OR xts <= snap_at), 0) AS trade_amt,
        coalesce(sum(t.qty) FILTER (xts > snap_at), 0) AS later_qty,
        coalesce(sum(t.qty) FILTER (again AND (snap_at IS NULL OR xts <= snap_at)), 0) AS repeated_qty
    FROM trade t FULL JOIN snap USING (exchange, date, inst_id) GROUP BY ALL
)
SELECT exchange, date, inst_id, snap_qty, snap_amt, CAST(trade_qty AS BIGINT), trade_amt, CAST(later_qty AS BIGINT), CAST(repeated_qty AS BIGINT),
    CASE WHEN snaps = 0 THEN 'no_snapshots' WHEN trades = 0 THEN 'no_trades' WHEN trade_qty = snap_qty THEN 'match' WHEN trade_qty < snap_qty THEN 'short' ELSE 'over' END
FROM day
"""

ORDER_SLIPPAGE_JOB = """
WITH trade AS (
    SELECT * FROM trade_ticks WHERE flag <> 52 AND px > 0 AND isfinite(px)
), placed AS (
    SELECT exchange, date, inst_id, ch, order_no, min(xts) AS placed_at
    FROM order_msgs WHERE exchange <> 'SH' OR ty <> 68 GROUP BY ALL
), filled AS (
    SELECT exchange, date, inst_id, ch, order_no, side, sum(qty) AS filled_qty, sum(px * qty) / nullif(sum(qty), 0) AS avg_px
    FROM (SELECT *, bn AS order_no, 'buy' AS side FROM trade UNION ALL SELECT *, an, 'sell' FROM trade) GROUP BY ALL
), last_price AS (
    SELECT exchange, date, inst_id, xts, arg_max(px, seq) AS arrival_px FROM trade GROUP BY ALL
)
SELECT p.exchange, p.date, p.inst_id, p.ch, p.order_no, side, placed_at, CAST(filled_qty AS BIGINT), avg_px, arrival_px,
    round(10000 * (avg_px / arrival_px - 1) * CASE side WHEN 'buy' THEN 1 ELSE -1 END, 4)
FROM placed p JOIN filled USING (exchange, date, inst_id, ch, order_no)
ASOF LEFT JOIN last_price l ON p.exchange = l.exchange AND p.date = l.date AND p.inst_id = l.inst_id AND p.placed_at > l.xts
"""

STUDIES_SQL = {
    "order_outcome_job": ORDER_OUTCOME_JOB,
    "trade_imbalance_job": TRADE_IMBALANCE_JOB,
    "feed_reconcile_job": FEED_RECONCILE_JOB,
    "order_slippage_job": ORDER_SLIPPAGE_JOB,
}
