"""Reference SQL (DuckDB dialect) for the ready-made jobs of :mod:`tickforge.plans.catalog`.

Each constant states, in plain SQL over the standard tables registered as views,
what the matching job returns. They are written independently of the Spark plans
(self-joins instead of range frames, correlated sub-queries instead of as-of
expansions) and serve as the tests' second opinion. Shared pieces are CTE texts
composed below; times of day are microseconds since midnight.
"""

from __future__ import annotations

H = 3_600_000_000
M = 60_000_000
S = 1_000_000


def _tod(c: str) -> str:
    return f"(epoch_us({c}) - epoch_us(CAST(CAST({c} AS DATE) AS TIMESTAMP)))"


def _at(c: str, tod: str) -> str:
    return f"(CAST(CAST({c} AS DATE) AS TIMESTAMP) + to_microseconds(CAST({tod} AS BIGINT)))"


def _code(c: str) -> str:
    text = f"CAST({c} AS VARCHAR)"
    return f"(CASE WHEN length({text}) < 6 THEN lpad({text}, 6, '0') ELSE {text} END)"


def _symbol(c: str, bj: bool = False) -> str:
    code = _code(c)
    bj_rule = f" WHEN {code} LIKE '8%' OR {code} LIKE '43%' OR {code} LIKE '87%' THEN {code} || '.BJ'" if bj else ""
    return (
        f"(CASE WHEN {code} LIKE '60%' OR {code} LIKE '68%' THEN {code} || '.SH'"
        f" WHEN {code} LIKE '00%' OR {code} LIKE '30%' THEN {code} || '.SZ'{bj_rule} END)"
    )


def _in_session(t: str) -> str:
    return f"(({t} BETWEEN {9*H + 15*M} AND {11*H + 32*M}) OR ({t} BETWEEN {13*H} AND {15*H + 15*M}))"


def _clamp(t: str) -> str:
    return (
        f"(CASE WHEN {t} <= {9*H + 30*M} THEN {9*H + 30*M + S}"
        f" WHEN {t} > {11*H + 30*M} AND {t} < {13*H} THEN {11*H + 29*M + 59*S}"
        f" WHEN {t} >= {15*H} THEN {14*H + 59*M + 59*S} ELSE {t} END)"
    )


def _on_grid(t: str, minutes: int) -> str:
    fm = minutes * M
    return (
        f"((({t} > {9*H + 30*M} AND {t} <= {11*H + 30*M}) OR ({t} > {13*H} AND {t} <= {15*H}))"
        f" AND {t} % {fm} = 0)"
    )


def _ceil(t: str, minutes: int) -> str:
    fm = minutes * M
    return f"({t} + (({fm} - {t} % {fm}) % {fm}))"


def _clean(table: str, cols: list[str], session: bool = True) -> str:
    """Session filter, clamp and stock symbols over a tick table; adds tod (cleaned)."""
    where = f"WHERE {_in_session('t0')}" if session else ""
    plain = ", ".join(cols)
    return f"""
    SELECT seq, exchange, date, inst_id, symbol, {_at('xts', 'tod')} AS xts, {plain}, tod
    FROM (
      SELECT *, {_clamp('t0')} AS tod
      FROM (SELECT *, {_tod('xts')} AS t0, {_symbol('inst_id')} AS symbol FROM {table}
            WHERE exchange IN ('SH', 'SZ')) raw
      {where}
    ) c
    WHERE symbol IS NOT NULL"""


CLEAN_TRADES = _clean("trade_ticks", ["px", "qty", "amt", "flag", "ch", "an", "bn"])
CLEAN_ORDERS = _clean("order_msgs", ["ch", "order_no", "qty", "ty"])
CLEAN_SNAPS = _clean("snap_ticks", ["last", "high", "low", "qty", "turnover", "pcls"])


def _trade_bars(minutes: int, source: str = "clean_trades") -> str:
    """Bars at a frequency from the ``clean_trades`` CTE, with pcls and ret across days."""
    lt = _ceil("tod", minutes)
    return f"""
    SELECT symbol, date, bar_time, open, high, low, close, vol, amt,
           CASE WHEN vol > 0 THEN amt / vol END AS vwap,
           CASE WHEN pcls > 0 THEN close / pcls - 1 END AS ret, pcls, trade_count
    FROM (
      SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_time) AS pcls
      FROM (
        SELECT symbol, date, bar_time,
               first(px ORDER BY xts, seq) AS open, max(px) AS high, min(px) AS low,
               first(px ORDER BY xts DESC, seq DESC) AS close,
               CAST(sum(qty) AS BIGINT) AS vol, sum(amt) AS amt, count(*) AS trade_count
        FROM (SELECT *, {_at('xts', 'lt')} AS bar_time
              FROM (SELECT *, {lt} AS lt FROM {source} WHERE flag IS NOT NULL AND flag <> 52) f
              WHERE {_on_grid('lt', minutes)}) g
        GROUP BY symbol, date, bar_time
      ) b
    ) p"""


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes.items()) + "\n"


TICK_COLUMNS = "seq, exchange, date, inst_id, xts, px, qty, amt, flag, ch, an, bn"

SESSION_FILTER_SQL = f"SELECT {TICK_COLUMNS} FROM trade_ticks WHERE {_in_session(_tod('xts'))}"

AUCTION_CLAMP_SQL = f"""
SELECT seq, exchange, date, inst_id, {_at('xts', _clamp(_tod('xts')))} AS xts, px, qty, amt, flag, ch, an, bn
FROM trade_ticks"""

NORMALIZE_SYMBOLS_SQL = f"""
SELECT seq, exchange, date, inst_id, symbol, xts, px, qty, amt, flag, ch, an, bn
FROM (SELECT *, {_symbol('inst_id')} AS symbol FROM trade_ticks) s WHERE symbol IS NOT NULL"""

NORMALIZE_SYMBOLS_BJ_SQL = f"""
SELECT seq, exchange, date, inst_id, symbol, xts, ch, order_no, qty, ty
FROM (SELECT *, {_symbol('inst_id', bj=True)} AS symbol FROM order_msgs) s WHERE symbol IS NOT NULL"""

EXECUTED_TRADES_SQL = "SELECT seq, inst_id, xts, px, qty, flag FROM trade_ticks WHERE flag IS NOT NULL AND flag <> 52"

SCAN_TRADES_SQL = _with(c=CLEAN_TRADES) + "SELECT seq, exchange, date, inst_id, symbol, xts, px, qty, amt, flag, ch, an, bn FROM c"
SCAN_QUOTES_SQL = _with(c=CLEAN_ORDERS) + "SELECT seq, exchange, date, inst_id, symbol, xts, ch, order_no, qty, ty FROM c"
SCAN_SNAPSHOTS_SQL = _with(c=CLEAN_SNAPS) + (
    "SELECT seq, exchange, date, inst_id, symbol, xts, last, high, low, qty, turnover, pcls FROM c"
)

UNION_FEEDS_SQL = """
SELECT 'trade' AS kind, seq, exchange, date, inst_id, xts, px, qty, amt, flag, ch, an, bn,
       CAST(NULL AS BIGINT) AS order_no, CAST(NULL AS INTEGER) AS ty FROM trade_ticks
UNION ALL
SELECT 'order', seq, exchange, date, inst_id, xts, NULL, qty, NULL, NULL, ch, NULL, NULL, order_no, ty FROM order_msgs"""

BAR_LABEL_SQL = _with(c=CLEAN_TRADES) + f"SELECT seq, symbol, date, xts, {_at('xts', _ceil('tod', 5))} AS bar_time FROM c"

GRID_FILTER_SQL = _with(c=CLEAN_TRADES) + f"""
SELECT seq, symbol, date, xts, {_at('xts', _ceil('tod', 5))} AS bar_time FROM c WHERE {_on_grid(_ceil('tod', 5), 5)}"""

TRADE_BARS_SQL = _with(clean_trades=CLEAN_TRADES) + _trade_bars(5)

TRADE_BAR_JOB_SQL = _with(clean_trades=CLEAN_TRADES) + " UNION ALL ".join(
    f"SELECT '{name}' AS freq, * FROM ({_trade_bars(m)}) b{m}" for name, m in (("M1", 1), ("M5", 5), ("M10", 10))
)

BAR_ROLLUP_SQL = _with(clean_trades=CLEAN_TRADES) + " UNION ALL ".join(
    f"SELECT '{name}' AS freq, * FROM ({_trade_bars(m)}) b{m}" for name, m in (("M5", 5), ("M10", 10))
)

CUSTOM_BARS_SQL = _with(c=CLEAN_TRADES) + f"""
SELECT symbol, date, bar_time, count(*) AS n_rows, count(*) FILTER (WHERE flag = 52) AS n_cancel,
       CAST(coalesce(sum(qty) FILTER (WHERE flag = 52), 0) AS BIGINT) AS cancel_qty,
       first(px ORDER BY xts, seq) AS first_px, first(px ORDER BY xts DESC, seq DESC) AS last_px
FROM (SELECT *, {_at('xts', 'lt')} AS bar_time FROM (SELECT *, {_ceil('tod', 1)} AS lt FROM c) l
      WHERE {_on_grid('lt', 1)}) g
GROUP BY symbol, date, bar_time"""

PREV_CLOSE_RETURN_SQL = _with(clean_trades=CLEAN_TRADES) + f"SELECT symbol, bar_time, close, pcls, ret FROM ({_trade_bars(10)}) b"

SESSION_SLICE_SQL = _with(clean_trades=CLEAN_TRADES, bars=_trade_bars(5)) + " UNION ALL ".join(
    f"SELECT '{name}' AS slice, symbol, bar_time, vol, close FROM bars WHERE {_tod('bar_time')} BETWEEN {lo} AND {hi}"
    for name, lo, hi in (
        ("all_day", 9 * H + 31 * M, 15 * H), ("morning", 9 * H + 31 * M, 11 * H + 30 * M),
        ("afternoon", 13 * H + M, 15 * H), ("opening", 9 * H + 31 * M, 10 * H),
        ("closing", 14 * H + 31 * M, 15 * H), ("morning_mid", 10 * H + M, 11 * H + 30 * M),
        ("afternoon_mid", 13 * H + M, 14 * H + 30 * M),
    )
)

RELABEL_M10_SQL = _with(clean_trades=CLEAN_TRADES) + f"""
SELECT symbol, bar_time, {_at('bar_time', _ceil(_tod('bar_time'), 10))} AS m10_time FROM ({_trade_bars(1)}) b"""

_SNAP_INCREMENTS = f"""
SELECT *, coalesce(qty - lag(qty) OVER w, qty) AS qty_incr,
       coalesce(turnover - lag(turnover) OVER w, turnover) AS turnover_incr,
       CASE WHEN lag(high) OVER w IS NULL OR high > lag(high) OVER w THEN high ELSE last END AS intra_high,
       CASE WHEN lag(low) OVER w IS NULL OR low < lag(low) OVER w THEN low ELSE last END AS intra_low
FROM clean_snaps WINDOW w AS (PARTITION BY symbol, date ORDER BY xts, seq)"""

SNAPSHOT_INCREMENTS_SQL = _with(clean_snaps=CLEAN_SNAPS, inc=_SNAP_INCREMENTS) + (
    "SELECT seq, symbol, date, xts, qty_incr, turnover_incr, intra_high, intra_low FROM inc"
)


def _snapshot_bars(minutes: int) -> str:
    lt = _ceil("tod", minutes)
    return f"""
    SELECT symbol, date, bar_time, open, high, low, close, vol, amt,
           CASE WHEN vol > 0 THEN amt / vol END AS vwap,
           CASE WHEN pcls > 0 THEN close / pcls - 1 END AS ret, pcls
    FROM (
      SELECT *, CASE WHEN rn = 1 THEN first_last ELSE prev_close END AS open,
                CASE WHEN rn = 1 THEN first_pcls ELSE prev_close END AS pcls
      FROM (
        SELECT *, lag(close) OVER (PARTITION BY symbol, date ORDER BY bar_time) AS prev_close,
               row_number() OVER (PARTITION BY symbol, date ORDER BY bar_time) AS rn
        FROM (
          SELECT symbol, date, bar_time, CAST(sum(qty_incr) AS BIGINT) AS vol, sum(turnover_incr) AS amt,
                 max(intra_high) AS high, min(intra_low) AS low,
                 first(last ORDER BY xts DESC, seq DESC) AS close,
                 first(last ORDER BY xts, seq) AS first_last, first(pcls ORDER BY xts, seq) AS first_pcls
          FROM (SELECT *, {_at('xts', 'lt')} AS bar_time FROM (SELECT *, {lt} AS lt FROM inc) l
                WHERE {_on_grid('lt', minutes)}) g
          GROUP BY symbol, date, bar_time
        ) a
      ) b
    ) c"""


SNAPSHOT_BARS_SQL = _with(clean_snaps=CLEAN_SNAPS, inc=_SNAP_INCREMENTS) + _snapshot_bars(5)

SNAPSHOT_BAR_JOB_SQL = _with(clean_snaps=CLEAN_SNAPS, inc=_SNAP_INCREMENTS) + " UNION ALL ".join(
    f"SELECT '{name}' AS freq, * FROM ({_snapshot_bars(m)}) b{m}" for name, m in (("M1", 1), ("M5", 5), ("M10", 10))
)

# ------------------------------------------------------------------ cancellations

_CANCELS = f"""
SELECT exchange, date, inst_id, ch, order_no, xts AS xts_cancel, qty FROM order_msgs
WHERE exchange = 'SH' AND ty = 68 AND {_tod('xts')} >= {9*H + 30*M}
UNION ALL
SELECT exchange, date, inst_id, ch, greatest(an, bn) AS order_no, xts AS xts_cancel, qty FROM trade_ticks
WHERE exchange = 'SZ' AND flag = 52 AND {_tod('xts')} >= {9*H + 30*M}"""

_ORDERS = """
SELECT DISTINCT exchange, date, inst_id, ch, order_no, xts AS xts_new FROM order_msgs
WHERE exchange <> 'SH' OR ty <> 68"""

_PAIRS = """
SELECT c.exchange, c.date, c.inst_id, c.ch, c.order_no, c.xts_cancel, c.qty, o.xts_new
FROM cancels c JOIN orders o
  ON c.exchange = o.exchange AND c.date = o.date AND c.inst_id = o.inst_id AND c.ch = o.ch AND c.order_no = o.order_no"""

_LIFE = f"""
SELECT *, (epoch_us(xts_cancel) - epoch_us(xts_new))
          - CASE WHEN {_tod('xts_new')} < {11*H + 30*M} AND {_tod('xts_cancel')} >= {13*H} THEN {90*M} ELSE 0 END
          AS life_us
FROM pairs"""

_BUCKETS = f"""
SELECT exchange, date, inst_id, bar_time,
       count(*) FILTER (WHERE life_us <= {5*S}) AS c5, count(*) FILTER (WHERE life_us <= {30*S}) AS c30,
       count(*) FILTER (WHERE life_us <= {60*S}) AS c60,
       CAST(coalesce(sum(qty) FILTER (WHERE life_us <= {5*S}), 0) AS BIGINT) AS v5,
       CAST(coalesce(sum(qty) FILTER (WHERE life_us <= {30*S}), 0) AS BIGINT) AS v30,
       CAST(coalesce(sum(qty) FILTER (WHERE life_us <= {60*S}), 0) AS BIGINT) AS v60
FROM (SELECT *, {_at('xts_cancel', f"({_tod('xts_cancel')} // {10*M}) * {10*M} + {10*M}")} AS bar_time FROM life) l
GROUP BY exchange, date, inst_id, bar_time"""

_RATIOS = """
SELECT exchange, date, inst_id, bar_time,
       c5 / (c30 + 1e-6) AS hf_cancel_cnt_5_30, c5 / (c60 + 1e-6) AS hf_cancel_cnt_5_60,
       v5 / (v30 + 1e-6) AS hf_cancel_qty_5_30, v5 / (v60 + 1e-6) AS hf_cancel_qty_5_60
FROM buckets"""

_RATIO_COLS = "hf_cancel_cnt_5_30, hf_cancel_cnt_5_60, hf_cancel_qty_5_30, hf_cancel_qty_5_60"

_LUNCH = f"""
SELECT exchange, date, inst_id, bar_time, {_RATIO_COLS} FROM ratios WHERE {_tod('bar_time')} <> {13*H + 10*M}
UNION ALL
SELECT exchange, date, inst_id, bar_time + INTERVAL 100 MINUTE, {_RATIO_COLS} FROM ratios
WHERE {_tod('bar_time')} = {11*H + 30*M}"""

_DENSE = f"""
SELECT d.symbol, d.date, {_at('d.date', 'g.t')} AS bar_time,
       v.hf_cancel_cnt_5_30, v.hf_cancel_cnt_5_60, v.hf_cancel_qty_5_30, v.hf_cancel_qty_5_60
FROM (SELECT DISTINCT symbol, date FROM named) d
JOIN (SELECT t FROM (SELECT unnest(range({9*H + 40*M}, {15*H + 1}, {10*M})) AS t) r WHERE {_on_grid('t', 10)}) g ON TRUE
LEFT JOIN named v ON v.symbol = d.symbol AND v.date = d.date AND v.bar_time = {_at('d.date', 'g.t')}"""

_NAMED = f"""
SELECT * FROM (SELECT {_symbol('inst_id', bj=True)} AS symbol, * FROM lunch) s
WHERE symbol IS NOT NULL AND {_on_grid(_tod('bar_time'), 10)}"""

_CANCEL_CTES = dict(cancels=_CANCELS, orders=_ORDERS, pairs=_PAIRS, life=_LIFE, buckets=_BUCKETS, ratios=_RATIOS,
                    lunch=_LUNCH, named=_NAMED)

CANCELS_SH_SQL = f"""
SELECT exchange, date, inst_id, ch, order_no, xts AS xts_cancel, qty FROM order_msgs
WHERE exchange = 'SH' AND ty = 68 AND {_tod('xts')} >= {9*H + 30*M}"""
CANCELS_SZ_SQL = f"""
SELECT exchange, date, inst_id, ch, greatest(an, bn) AS order_no, xts AS xts_cancel, qty FROM trade_ticks
WHERE exchange = 'SZ' AND flag = 52 AND {_tod('xts')} >= {9*H + 30*M}"""
DISTINCT_ORDERS_SQL = _ORDERS
CANCEL_ORDER_JOIN_SQL = _with(cancels=_CANCELS, orders=_ORDERS) + _PAIRS
ORDER_LIFETIME_SQL = _with(cancels=_CANCELS, orders=_ORDERS, pairs=_PAIRS) + _LIFE
CANCEL_BUCKETS_SQL = _with(cancels=_CANCELS, orders=_ORDERS, pairs=_PAIRS, life=_LIFE) + _BUCKETS
CANCEL_RATIOS_SQL = _with(cancels=_CANCELS, orders=_ORDERS, pairs=_PAIRS, life=_LIFE, buckets=_BUCKETS) + _RATIOS
LUNCH_SLOT_REPLACE_SQL = _with(cancels=_CANCELS, orders=_ORDERS, pairs=_PAIRS, life=_LIFE, buckets=_BUCKETS,
                               ratios=_RATIOS) + _LUNCH
GRID_DENSIFY_SQL = _with(**_CANCEL_CTES) + _DENSE

_RUNNABLE = """
SELECT date FROM (
  SELECT date, count(DISTINCT kind || exchange) AS n FROM (
    SELECT DISTINCT 'trade' AS kind, exchange, date FROM trade_ticks WHERE exchange IN ('SH', 'SZ')
    UNION ALL SELECT DISTINCT 'order', exchange, date FROM order_msgs WHERE exchange IN ('SH', 'SZ')
  ) p GROUP BY date
) r WHERE n = 4"""

CANCEL_FACTOR_JOB_SQL = _with(**_CANCEL_CTES, dense=_DENSE, runnable=_RUNNABLE) + "\nUNION ALL\n".join(
    f"SELECT symbol, date, bar_time, CAST({c} AS DOUBLE) AS factor_value, '{c}' AS factor_name"
    f" FROM dense WHERE date IN (SELECT date FROM runnable)"
    for c in ("hf_cancel_cnt_5_30", "hf_cancel_cnt_5_60", "hf_cancel_qty_5_30", "hf_cancel_qty_5_60")
)

PARTITION_AUDIT_SQL = """
WITH present AS (
  SELECT DISTINCT 'trade' AS kind, exchange, date FROM trade_ticks
  UNION SELECT DISTINCT 'order', exchange, date FROM order_msgs
  UNION SELECT DISTINCT 'snapshot', exchange, date FROM snap_ticks),
dates AS (SELECT DISTINCT date FROM present),
req AS (SELECT * FROM (VALUES ('trade', 'SH'), ('trade', 'SZ'), ('order', 'SH'), ('order', 'SZ')) t(kind, exchange)),
marked AS (
  SELECT d.date, r.kind, r.exchange,
         EXISTS (SELECT 1 FROM present p WHERE p.date = d.date AND p.kind = r.kind AND p.exchange = r.exchange) AS present
  FROM dates d, req r)
SELECT date, kind, exchange, present, bool_and(present) OVER (PARTITION BY date) AS runnable FROM marked"""

# ------------------------------------------------------------------ surge

_BARS5 = _with(clean_trades=CLEAN_TRADES, bars=_trade_bars(5))

_EOD_FLAGS = f"""
SELECT *, coalesce(vol_std IS NOT NULL AND vol_std <> 0 AND vol > vol_mean + 1.0 * vol_std, false) AS is_surge
FROM (SELECT symbol, date, bar_time, vol, open, close,
             CASE WHEN open > 0 THEN (close - open) / open END AS bar_ret,
             avg(vol) OVER (PARTITION BY symbol, date) AS vol_mean,
             stddev_samp(vol) OVER (PARTITION BY symbol, date) AS vol_std
      FROM bars WHERE {_tod('bar_time')} BETWEEN {9*H + 31*M} AND {15*H}) s"""

_VOLATILITY = """
SELECT symbol, date, bar_time, period_vol FROM (
  SELECT *, CASE WHEN count(bar_ret) OVER w = 5 THEN stddev_samp(bar_ret) OVER w END AS period_vol
  FROM flags WINDOW w AS (PARTITION BY symbol, date ORDER BY bar_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
) v WHERE is_surge AND period_vol IS NOT NULL"""

SURGE_FLAG_EOD_SQL = _BARS5.rstrip("\n") + ",\n" + f"flags AS ({_EOD_FLAGS})\n" + (
    "SELECT symbol, date, bar_time, vol, bar_ret, vol_mean, vol_std, is_surge FROM flags"
)


def _eod(value_select: str, name: str) -> str:
    return f"""
SELECT symbol, date, {_at('date', str(15 * H))} AS bar_time, CAST(avg(v) AS DOUBLE) AS factor_value, '{name}' AS factor_name
FROM ({value_select}) x GROUP BY symbol, date"""


_FLAGS_CTE = _BARS5.rstrip("\n") + ",\n" + f"flags AS ({_EOD_FLAGS})\n"

SURGE_RET_EOD_SQL = _FLAGS_CTE + _eod(
    "SELECT symbol, date, bar_ret AS v FROM flags WHERE is_surge", "surge_ret_m5_eod_allday_t1.0_mean"
)
SURGE_VOLATILITY_SQL = _FLAGS_CTE + _VOLATILITY
SURGE_VOL_EOD_SQL = _FLAGS_CTE + _eod(
    f"SELECT symbol, date, period_vol AS v FROM ({_VOLATILITY}) q", "surge_vol_m5_eod_allday_w5_t1.0_mean"
)
MERGE_FACTOR_RUNS_SQL = _FLAGS_CTE + _eod(
    "SELECT symbol, date, bar_ret AS v FROM flags WHERE is_surge", "surge_ret_m5_eod_allday_t1.0_mean"
) + " UNION ALL " + _eod(
    f"SELECT symbol, date, period_vol AS v FROM ({_VOLATILITY}) q", "surge_vol_m5_eod_allday_w5_t1.0_mean"
)

SURGE_PERIODS_SQL = _FLAGS_CTE + """
SELECT symbol, date, bar_time, is_surge,
       CAST(sum(CAST(is_surge AS BIGINT)) OVER (PARTITION BY symbol, date ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS period_id,
       row_number() OVER (PARTITION BY symbol, date ORDER BY bar_time) AS bar_rank, is_surge AS in_surge_period
FROM flags"""

_DAY_INDEX = "SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS day_idx FROM (SELECT DISTINCT date FROM bars) d"

_BASELINE = f"""
SELECT x.symbol, x.date, x.bar_time, x.day_idx, x.vol, x.open, x.close,
       avg(y.vol) AS vol_mean_baseline, stddev_samp(y.vol) AS vol_std_baseline
FROM (SELECT b.*, i.day_idx, {_tod('b.bar_time')} AS t FROM bars b JOIN idx i USING (date)) x
LEFT JOIN (SELECT b.*, i.day_idx, {_tod('b.bar_time')} AS t FROM bars b JOIN idx i USING (date)) y
  ON y.symbol = x.symbol AND y.t = x.t AND y.day_idx BETWEEN x.day_idx - 20 AND x.day_idx - 1
GROUP BY x.symbol, x.date, x.bar_time, x.day_idx, x.vol, x.open, x.close"""

_BASE_CTE = _BARS5.rstrip("\n") + ",\n" + f"idx AS ({_DAY_INDEX}),\nbase AS ({_BASELINE})\n"

SAME_TIME_BASELINE_SQL = _BASE_CTE + (
    "SELECT symbol, date, bar_time, day_idx, vol, vol_mean_baseline, vol_std_baseline FROM base"
)

_SAME_TIME_FLAGS = """
SELECT *, coalesce(vol_std_baseline IS NOT NULL AND vol_std_baseline <> 0
                   AND vol > vol_mean_baseline + 1.0 * vol_std_baseline, false) AS is_surge
FROM base WHERE day_idx >= 20"""

SURGE_FLAG_SAME_TIME_SQL = _BASE_CTE + f"SELECT symbol, date, bar_time, vol, is_surge FROM ({_SAME_TIME_FLAGS}) f"

_ROLLING_FLAGS = """
SELECT *, coalesce(n = 48 AND sd IS NOT NULL AND sd <> 0 AND vol > mu + 1.0 * sd, false) AS is_surge
FROM (SELECT *, count(vol) OVER w AS n, avg(vol) OVER w AS mu, stddev_samp(vol) OVER w AS sd
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)) r"""

SURGE_FLAG_ROLLING_SQL = _BARS5 + f"SELECT symbol, date, bar_time, vol, is_surge FROM ({_ROLLING_FLAGS}) f"


def _m10(flags: str, name: str) -> str:
    m10 = _at("bar_time", _ceil(_tod("bar_time"), 10))
    return f"""
SELECT symbol, date, m10 AS bar_time, CAST(avg(bar_ret) AS DOUBLE) AS factor_value, '{name}' AS factor_name
FROM (SELECT symbol, date, {m10} AS m10, CASE WHEN open > 0 THEN (close - open) / open END AS bar_ret
      FROM ({flags}) f WHERE is_surge) s
GROUP BY symbol, date, m10"""


SURGE_RET_M10_SAME_TIME_SQL = _BASE_CTE + _m10(_SAME_TIME_FLAGS, "surge_ret_m5_m10_sametime_d20_t1.0_mean")
SURGE_RET_M10_ROLLING_SQL = _BARS5 + _m10(_ROLLING_FLAGS, "surge_ret_m5_m10_rolling_k48_t1.0_mean")

SURGE_RATE_SQL = _BASE_CTE.rstrip("\n") + ",\n" + f"flags AS ({_EOD_FLAGS})\n" + f"""
SELECT detector, count(*) AS bars, count(*) FILTER (WHERE is_surge) AS surge_bars,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_surge) / count(*) END AS surge_ratio,
       count(DISTINCT date) AS dates
FROM (SELECT 'eod' AS detector, date, is_surge FROM flags
      UNION ALL SELECT 'same_time', date, is_surge FROM ({_SAME_TIME_FLAGS}) s
      UNION ALL SELECT 'rolling', date, is_surge FROM ({_ROLLING_FLAGS}) r) u
GROUP BY detector"""

# ------------------------------------------------------------------ reference data

_MASTER = """
SELECT sid, ticker, min(sid) OVER (PARTITION BY ticker) AS ticker_sid FROM (
  SELECT sid, ticker FROM latest
  WHERE sid NOT IN (SELECT old_sid FROM moved) AND sid NOT IN (SELECT new_sid FROM moved)
  UNION ALL SELECT new_sid, ticker FROM moved) f"""

_MASTER_CTES = dict(
    latest="SELECT sid, first(ticker ORDER BY version DESC) AS ticker FROM sec_master GROUP BY sid",
    moved="SELECT o.old_sid, o.new_sid, l.ticker FROM sid_overrides o JOIN latest l ON l.sid = o.old_sid",
    master=_MASTER,
)

SECURITY_MASTER_SQL = _with(**_MASTER_CTES) + "SELECT sid, ticker, ticker_sid FROM master"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_RELABEL = f"""
SELECT m.ticker AS symbol, a.sid, a.date, CAST(a.date AS TIMESTAMP) + INTERVAL 15 HOUR AS bar_time,
       {_nan('a.prxfac')} AS prxfac, {_nan('a.qtyfac')} AS qtyfac, {_nan('a.adjf')} AS adjf
FROM (SELECT DISTINCT * FROM adj_factors) a JOIN master m ON m.sid = a.sid AND m.sid = m.ticker_sid"""

RELABEL_IDS_SQL = _with(**_MASTER_CTES) + _RELABEL

CUMULATIVE_ADJUSTMENT_SQL = _with(**_MASTER_CTES, rel=_RELABEL) + """
SELECT symbol, date, prxfac, qtyfac,
       CASE WHEN prxfac IS NOT NULL THEN product(coalesce(prxfac, 1.0)) OVER w END AS cumprx,
       CASE WHEN qtyfac IS NOT NULL THEN product(coalesce(qtyfac, 1.0)) OVER w END AS cumqty
FROM rel WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_REBASED = """
SELECT symbol, date, adjf,
       CASE WHEN adjf IS NOT NULL AND adjf <> 0 THEN
         first_value(adjf IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) / adjf END AS rebased
FROM rel"""

REBASED_ADJUSTMENT_SQL = _with(**_MASTER_CTES, rel=_RELABEL) + _REBASED

PANEL_ALIGN_SQL = _with(**_MASTER_CTES, rel=_RELABEL, reb=_REBASED) + """
SELECT t.symbol, t.date, r.rebased
FROM (SELECT DISTINCT ticker AS symbol, date FROM univ_daily) t
LEFT JOIN reb r ON r.symbol = t.symbol AND r.date = t.date"""

_REPORT_INDEX = """
SELECT r.sid, r.var_name, r.quarter, r.report_date, r.value,
       CASE WHEN r.report_date BETWEEN (SELECT min(date) FROM trade_days) AND (SELECT max(date) FROM trade_days)
            THEN (SELECT min(t.day_idx) FROM trade_days t WHERE t.date >= r.report_date) END AS day_idx
FROM fin_reports r"""

REPORT_DAY_INDEX_SQL = _REPORT_INDEX

FUNDAMENTALS_ASOF_SQL = _with(**_MASTER_CTES, rdi=_REPORT_INDEX) + f"""
, placed AS (
  SELECT sid, var_name, day_idx, first(v ORDER BY quarter DESC) AS v
  FROM (SELECT sid, var_name, day_idx, quarter, {_nan('value')} AS v FROM rdi WHERE day_idx IS NOT NULL) x
  GROUP BY sid, var_name, day_idx)
SELECT m.ticker AS symbol, p.var_name, t.date, first(p.v ORDER BY p.day_idx DESC) AS value
FROM placed p JOIN trade_days t ON p.day_idx BETWEEN t.day_idx - 140 AND t.day_idx
JOIN master m ON m.sid = p.sid AND m.sid = m.ticker_sid
WHERE p.v IS NOT NULL
GROUP BY m.ticker, p.var_name, t.date"""

BOUNDED_FFILL_SQL = f"""
WITH rows AS (SELECT DISTINCT a.sid, t.day_idx, {_nan('a.adjf')} AS v
              FROM adj_factors a JOIN trade_days t ON t.date = a.date),
span AS (SELECT sid, min(day_idx) AS first_idx FROM rows GROUP BY sid)
SELECT s.sid, t.date,
       (SELECT first(r.v ORDER BY r.day_idx DESC) FROM rows r
        WHERE r.sid = s.sid AND r.v IS NOT NULL AND r.day_idx BETWEEN t.day_idx - 2 AND t.day_idx) AS value
FROM span s JOIN trade_days t ON t.day_idx >= s.first_idx"""

TRADING_GRID_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS freq, d.date, d.day_idx, CAST(g.slot AS INTEGER) AS slot,
       CAST(d.date AS TIMESTAMP) + to_microseconds(g.t) AS bar_time, CAST(g.t // {S} AS INTEGER) AS seconds,
       {n} AS bars_per_day
FROM trade_days d, (SELECT row_number() OVER (ORDER BY t) - 1 AS slot, t FROM
     (SELECT unnest(range({first}, {15*H + 1}, {step})) AS t) r WHERE {cond}) g"""
    for name, n, first, step, cond in (
        ("M1", 240, 9 * H + 31 * M, M, _on_grid("t", 1)),
        ("M5", 48, 9 * H + 35 * M, 5 * M, _on_grid("t", 5)),
        ("M10", 24, 9 * H + 40 * M, 10 * M, _on_grid("t", 10)),
        ("DAILY", 1, 15 * H, M, f"t = {15*H}"),
    )
)

_BARS10 = _with(clean_trades=CLEAN_TRADES, bars=_trade_bars(10))

PANEL_PACK_SQL = _BARS10 + "SELECT symbol, date, [" + ", ".join(
    f"max(close) FILTER (WHERE {_tod('bar_time')} = {t})"
    for t in [9 * H + 30 * M + 10 * M * (i + 1) for i in range(12)] + [13 * H + 10 * M * (i + 1) for i in range(12)]
) + "] AS vals FROM bars GROUP BY symbol, date"

MERGE_PANELS_SQL = _BARS10 + """
SELECT t.bar_time, s.symbol, b.close AS value
FROM (SELECT DISTINCT bar_time FROM bars) t CROSS JOIN (SELECT DISTINCT symbol FROM bars) s
LEFT JOIN bars b ON b.bar_time = t.bar_time AND b.symbol = s.symbol"""

PANEL_BUNDLE_SQL = _BARS10 + """
SELECT s.symbol, t.bar_time, b.ret, b.ret AS retm, u.in_univ, u.industry
FROM (SELECT DISTINCT bar_time FROM bars) t CROSS JOIN (SELECT DISTINCT symbol FROM bars) s
LEFT JOIN bars b ON b.bar_time = t.bar_time AND b.symbol = s.symbol
LEFT JOIN (SELECT DISTINCT * FROM univ_daily) u ON u.ticker = s.symbol AND u.date = CAST(t.bar_time AS DATE)"""

BAR_FIELD_READ_SQL = _BARS10 + """
SELECT bar_time, symbol, vwap AS value FROM bars b
WHERE EXISTS (SELECT 1 FROM univ_daily u WHERE u.in_univ AND u.ticker = b.symbol AND u.date = b.date)"""


_SLOTS_M10 = [9 * H + 30 * M + 10 * M * (i + 1) for i in range(12)] + [13 * H + 10 * M * (i + 1) for i in range(12)]

PANEL_UNPACK_SQL = _BARS10 + f"""
SELECT sd.symbol, sd.date, g.slot, CAST(sd.date AS TIMESTAMP) + to_microseconds(g.t) AS bar_time, b.close AS value
FROM (SELECT DISTINCT symbol, date FROM bars) sd
JOIN trade_days d ON d.date = sd.date
CROSS JOIN (SELECT i AS slot, t FROM (SELECT unnest(range(24)) AS i, unnest({_SLOTS_M10}) AS t) r) g
LEFT JOIN bars b ON b.symbol = sd.symbol AND b.bar_time = CAST(sd.date AS TIMESTAMP) + to_microseconds(g.t)"""

INFER_FREQUENCY_SQL = f"""
WITH panels AS (
  SELECT freq AS panel, bar_time FROM ({TRADE_BAR_JOB_SQL}) j
  UNION ALL
  SELECT factor_name AS panel, bar_time FROM ({SURGE_RET_EOD_SQL}) e
),
tods AS (SELECT DISTINCT panel, {_tod('bar_time')} AS t FROM panels),
counts AS (
  SELECT panel, count(*) AS n,
         count(*) FILTER (WHERE {_on_grid('t', 1)}) AS on1,
         count(*) FILTER (WHERE {_on_grid('t', 5)}) AS on5,
         count(*) FILTER (WHERE {_on_grid('t', 10)}) AS on10,
         count(*) FILTER (WHERE t = {15 * H}) AS ondaily
  FROM tods GROUP BY panel
)
SELECT panel, CASE WHEN n = 240 AND on1 = 240 THEN 'M1' WHEN n = 48 AND on5 = 48 THEN 'M5'
                   WHEN n = 24 AND on10 = 24 THEN 'M10' WHEN n = 1 AND ondaily = 1 THEN 'DAILY' END AS grid
FROM counts"""

CANCEL_FACTOR_DAY_SQL = f"""
SELECT symbol, date, bar_time, factor_value, factor_name FROM ({CANCEL_FACTOR_JOB_SQL}) j
WHERE date = (SELECT max(date) FROM trade_ticks)"""


def all_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every job that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
