"""Surge factor jobs: one run over a range, one settlement day, and the batch over many days.

Bars are built once per run: 1-minute bars from the cleaned ticks, then 5- and
10-minute bars rolled up from them (identical to building from ticks, and the
ticks are scanned and shuffled once). Each valid spec is a small sub-plan over
the bars of its frequency; the union of all specs is one Spark job.

Lookback. A settlement date d needs L earlier dates: 0 for EOD factors, H for the
same-time baseline and ``k // bars_per_day + 1`` for the rolling baseline. Rather
than re-reading d's history per date, one pass computes every date and restricts
each baseline to what loading ``[d - L, d]`` would have seen: same-time rows need
``day_idx >= H``; rolling rows need their k-th previous bar on or after date
index ``day_idx - L``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import intraday_stat
from ..market import slice_bounds
from ..operators.bars import bar_return, bar_rollup, bar_time_of_day, relabel_m10, trade_bars
from ..operators.surge import (
    FACTOR_COLUMNS,
    add_running_sums,
    date_index,
    eod_stamp,
    previous_range_stats,
    previous_rows_stats,
    surge_condition,
    surge_flag_eod,
    surge_flag_rolling,
    surge_flag_same_time,
    surge_ret_eod,
    surge_ret_m10,
    surge_vol_eod,
    surge_volatility,
)
from ..sources.store import materialize, read_store, write_partitioned
from .specs import SurgeSpec, spec_table, surge_spec_check, valid_specs

FACTOR_PARTITIONS = ["freq", "category", "factor_name", "date"]
_STORED = "symbol string, bar_time timestamp_ntz, factor_value double, freq string, category string, factor_name string, date date"


def bars_by_frequency(ticks: DataFrame, freqs: set[str], persist: bool = True) -> dict[str, DataFrame]:
    """Trade bars per frequency tag (m1, m5, m10), rolled up from one set of 1-minute bars.

    With ``persist`` every frequency is checkpointed once, so the many specs that
    share a frequency read its bars instead of each repeating the roll-up.
    """
    m1 = trade_bars(ticks, "1m")
    if persist:
        m1 = materialize(m1)
    out = {"m1": m1}
    for tag, freq in (("m5", "5m"), ("m10", "10m")):
        if tag in freqs:
            rolled = bar_rollup(m1, freq)
            out[tag] = materialize(rolled) if persist else rolled
    return out


def spec_factor(bars: DataFrame, spec: SurgeSpec, days: DataFrame | None = None,
                max_lookback_days: int | None = None) -> DataFrame:
    """Long factor rows of one spec over all dates of ``bars``.

    ``days`` is the date index shared by every spec; ``max_lookback_days`` bounds the
    rolling baseline to the dates a per-day run would have loaded.
    """
    if spec.output_freq == "EOD":
        flags = surge_flag_eod(bars, spec.threshold, spec.trading_time)
        if spec.factor_type == "surge_vol":
            value = spec.price_type or "bar_ret"
            vols = surge_volatility(flags, spec.surge_window, value)
            return surge_vol_eod(vols, spec.stat, spec.factor_name)
        return surge_ret_eod(flags, spec.stat, spec.factor_name)
    if spec.m10_method == "same_time":
        flags = surge_flag_same_time(bars, spec.lookback_days, spec.threshold, days)
    else:
        flags = surge_flag_rolling(bars, spec.lookback_bars, spec.threshold, days, max_lookback_days)
    return surge_ret_m10(bar_return(flags), spec.stat, spec.factor_name)


def _tick_dates(ticks: DataFrame) -> DataFrame:
    return date_index(ticks.select("date"))


def surge_factors(ticks: DataFrame, specs: list[SurgeSpec], per_day: bool = False,
                  common_lookback: int | None = None, persist: bool = True, fused: bool = True,
                  tick_dates: list | None = None) -> DataFrame:
    """All specs' factors over every date of ``ticks``.

    ``per_day``: bound each rolling baseline as a per-settlement-day run would,
    using ``common_lookback`` (batch) or the spec's own lookback (single day).
    ``fused``: compute specs sharing a frequency and baseline kind together (see
    below); otherwise every spec is its own sub-plan.
    ``tick_dates``: the dates of ``ticks`` where they are known, which saves a scan.
    """
    if not specs:
        return ticks.sparkSession.createDataFrame([], "symbol string, date date, bar_time timestamp_ntz, factor_value double, factor_name string")
    bars = bars_by_frequency(ticks, {s.freq for s in specs}, persist)
    # Look-backs in days count dates that have bars; what a single day's run would load counts tick dates.
    bar_days = date_index(next(iter(bars.values())).select("date"))
    bar_days = materialize(bar_days) if persist else bar_days
    # Only runs that bound their history as single days do need the tick dates, a scan of their own.
    days = bar_days
    if per_day and tick_dates is not None:
        days = ticks.sparkSession.createDataFrame(list(zip(sorted(tick_dates), range(len(tick_dates)))), "date date, day_idx int")
    elif per_day:
        days = materialize(_tick_dates(ticks)) if persist else _tick_dates(ticks)

    def limit_of(spec: SurgeSpec) -> int | None:
        if not per_day:
            return None
        return common_lookback if common_lookback is not None else spec.lookback_dates

    parts = []
    groups: dict[tuple[str, str], list[SurgeSpec]] = defaultdict(list)
    for spec in specs:
        kind = _fused_kind(spec) if fused else None
        if kind is None:
            own = bar_days if spec.m10_method == "same_time" else days
            parts.append(spec_factor(bars[spec.freq], spec, own, limit_of(spec)).select(*FACTOR_COLUMNS))
        else:
            groups[(spec.freq, kind)].append(spec)
    for (freq, kind), group in sorted(groups.items()):
        if kind == "eod":
            parts.append(fused_eod_returns(bars[freq], group))
        elif kind == "same_time":
            parts.append(fused_same_time_returns(bars[freq], group, bar_days))
        else:
            parts.append(fused_rolling_returns(bars[freq], group, days, [limit_of(s) for s in group]))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- fused specs
#
# Specs that share a bar frequency and a baseline kind are computed together:
# one window operator holds every baseline they need (one per slice, H or k),
# each spec's surge flag is a column, and one aggregation with masked statistics
# produces every spec's value. Many specs then cost one shuffle of the bars per
# frequency and kind instead of one per spec; the result equals ``spec_factor``
# per spec. Surge-volatility specs keep their own plans, because their windows
# run over different sliced row sets.

def _fused_kind(spec: SurgeSpec) -> str | None:
    if spec.output_freq == "EOD":
        return "eod" if spec.factor_type == "surge_ret" else None
    return spec.m10_method


def _masked_factor_rows(df: DataFrame, keys: list[str], flagged: list[tuple[SurgeSpec, Column]]) -> DataFrame:
    """One aggregation over ``keys``: each spec's statistic of bar_ret over its flagged rows.

    A key without a flagged row yields no row for that spec, as filtering first would.
    """
    aggs = []
    for j, (spec, flag) in enumerate(flagged):
        aggs.append(F.count_if(flag).alias(f"__n{j}"))
        aggs.append(intraday_stat(spec.stat, "bar_ret", where=flag).alias(f"__v{j}"))
    wide = df.groupBy(*keys).agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(spec.factor_name).alias("factor_name"), F.col(f"__n{j}").alias("n"),
                 F.col(f"__v{j}").alias("factor_value"))
        for j, (spec, _flag) in enumerate(flagged)
    ])
    return (
        wide.select(*keys, F.explode(cells).alias("cell"))
        .where(F.col("cell.n") > 0)
        .select(*keys, F.col("cell.factor_value").cast("double").alias("factor_value"),
                F.col("cell.factor_name").alias("factor_name"))
    )


def fused_eod_returns(bars: DataFrame, specs: list[SurgeSpec]) -> DataFrame:
    """Daily surge-return factors of specs sharing one bar frequency.

    Each slice's whole-day mean and sample std come from one symbol-day window
    over vol masked to the slice.
    """
    df = bar_return(bars)
    tod = bar_time_of_day(df)
    day = Window.partitionBy("symbol", "date")
    slices = sorted({s.trading_time for s in specs})
    for i, name in enumerate(slices):
        lo, hi = slice_bounds(name)
        vol = F.when(tod.between(lo, hi), F.col("vol"))
        df = df.withColumns({f"__in{i}": tod.between(lo, hi), f"__mean{i}": F.avg(vol).over(day),
                             f"__std{i}": F.stddev_samp(vol).over(day)})
    flagged = []
    for spec in specs:
        i = slices.index(spec.trading_time)
        hit = surge_condition(F.col("vol"), F.col(f"__mean{i}"), F.col(f"__std{i}"), spec.threshold)
        flagged.append((spec, F.col(f"__in{i}") & hit))
    out = eod_stamp(_masked_factor_rows(df, ["symbol", "date"], flagged))
    return out.select(*FACTOR_COLUMNS)


def fused_same_time_returns(bars: DataFrame, specs: list[SurgeSpec], days: DataFrame) -> DataFrame:
    """Ten-minute surge-return factors against same-time baselines, one window per frequency.

    Every lookback H is a difference of cumulative range frames of the same
    (symbol, time of day) window ordered by date index; the first H dates of the
    input are excluded per spec.
    """
    df = bars.join(F.broadcast(days.select("date", "day_idx")), "date")
    df = bar_return(df.withColumn("__tod", bar_time_of_day(df)))
    same_time = Window.partitionBy("symbol", "__tod").orderBy("day_idx")
    spans = sorted({s.lookback_days for s in specs})
    for h in spans:
        stats = previous_range_stats(same_time, h)
        df = df.withColumns({f"__mean{h}": stats["mean"], f"__std{h}": stats["std"]})
    flagged = []
    for spec in specs:
        h = spec.lookback_days
        hit = surge_condition(F.col("vol"), F.col(f"__mean{h}"), F.col(f"__std{h}"), spec.threshold)
        flagged.append((spec, (F.col("day_idx") >= h) & hit))
    df = relabel_m10(df)
    out = _masked_factor_rows(df, ["symbol", "date", "m10_time"], flagged)
    return out.withColumnRenamed("m10_time", "bar_time").select(*FACTOR_COLUMNS)


def fused_rolling_returns(bars: DataFrame, specs: list[SurgeSpec], days: DataFrame,
                          limits: list[int | None]) -> DataFrame:
    """Ten-minute surge-return factors against rolling baselines, one window per frequency.

    Every k is a difference of the same running sums over one per-symbol window;
    ``limits`` bound each spec's k-th previous bar to the dates a per-day run
    would have loaded.
    """
    df = bars
    if any(limit is not None for limit in limits):
        df = df.join(F.broadcast(days.select("date", "day_idx")), "date")
    order = Window.partitionBy("symbol").orderBy("bar_time")
    df = add_running_sums(bar_return(df), order)
    spans = sorted({s.lookback_bars for s in specs})
    for k in spans:
        stats = previous_rows_stats(order, k)
        cols = {f"__n{k}": stats["n"], f"__mean{k}": stats["mean"], f"__std{k}": stats["std"]}
        if any(limit is not None for limit in limits):
            cols[f"__lagday{k}"] = F.lag("day_idx", k).over(order)
        df = df.withColumns(cols)
    flagged = []
    for spec, limit in zip(specs, limits):
        k = spec.lookback_bars
        enough = F.col(f"__n{k}") == k
        if limit is not None:
            enough = enough & (F.col(f"__lagday{k}") >= F.col("day_idx") - limit)
        hit = surge_condition(F.col("vol"), F.col(f"__mean{k}"), F.col(f"__std{k}"), spec.threshold)
        flagged.append((spec, F.coalesce(enough, F.lit(False)) & hit))
    df = relabel_m10(df)
    out = _masked_factor_rows(df, ["symbol", "date", "m10_time"], flagged)
    return out.withColumnRenamed("m10_time", "bar_time").select(*FACTOR_COLUMNS)


def surge_factor_run(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Every valid, non-duplicate spec over the whole tick range; warm-up from the range start."""
    return surge_factors(ticks, valid_specs(specs))


def surge_factor(ticks: DataFrame, **settings) -> DataFrame:
    """One surge factor from plain settings, such as ``bar_freq="5m", threshold=1.5``.

    The settings are the columns of a configuration table with its defaults. An invalid one
    raises ``ValueError`` with the reason.
    """
    table = spec_table(ticks.sparkSession, [settings])
    if not (chosen := valid_specs(table)):
        raise ValueError(surge_spec_check(table).first().reason or f"invalid surge settings: {settings}")
    return surge_factors(ticks, chosen)


def dates_of(ticks: DataFrame) -> list:
    """The distinct dates of a tick frame, in order. This scans the ticks."""
    return sorted(r.date for r in ticks.select("date").where("date is not null").distinct().collect())


def settlement_window(ticks: DataFrame, settlement_dates: list, lookback: int, tick_dates: list | None = None) -> tuple[DataFrame, list]:
    """Ticks from the ``lookback`` tick dates before the first settlement date up to the last
    one, and the dates they have."""
    ordered = dates_of(ticks) if tick_dates is None else sorted(tick_dates)
    wanted = sorted(set(settlement_dates))
    if not wanted:
        return ticks.limit(0), []
    first = max(bisect_left(ordered, wanted[0]) - lookback, 0)
    start = ordered[first] if first < len(ordered) else wanted[0]
    return ticks.where(F.col("date").between(F.lit(start), F.lit(wanted[-1]))), [d for d in ordered if start <= d <= wanted[-1]]


def surge_factor_day(ticks: DataFrame, specs: DataFrame, settlement_date=None) -> DataFrame:
    """All valid specs for one settlement date (default: the last tick date), each loading only
    the history it needs; rows of that date only."""
    chosen = valid_specs(specs)
    if settlement_date is None:
        settlement_date = ticks.agg(F.max("date")).first()[0]
    longest = max((s.lookback_dates for s in chosen), default=0)
    window, dates = settlement_window(ticks, [settlement_date], longest)
    out = surge_factors(window, chosen, per_day=True, tick_dates=dates)
    return out.where(F.col("date") == F.lit(settlement_date))


def route_factors(factors: DataFrame) -> DataFrame:
    """Add freq and category from the lower-cased name; first match wins.

    '_eod_' -> EOD (no category); 'sametime' -> M10/Same_Time; 'rolling' -> M10/Rolling;
    anything else -> M10/Same_Time.
    """
    name = F.lower(F.col("factor_name"))
    freq = F.when(name.contains("_eod_"), F.lit("EOD")).otherwise(F.lit("M10"))
    category = (
        F.when(name.contains("_eod_"), F.lit(None).cast("string"))
        .when(name.contains("sametime"), F.lit("Same_Time"))
        .when(name.contains("rolling"), F.lit("Rolling"))
        .otherwise(F.lit("Same_Time"))
    )
    return factors.withColumn("freq", freq).withColumn("category", category)


def factor_write_routed(factors: DataFrame, store: str, prefix: str | None = None) -> None:
    """Store long factor rows partitioned by freq, category, factor_name and date.

    Only the partitions present in ``factors`` are replaced; each factor is stored
    over its own dates, sparse rows as they are.
    """
    if prefix:
        factors = factors.withColumn("factor_name", F.concat(F.lit(f"{prefix}_"), F.col("factor_name")))
    routed = route_factors(factors).select("symbol", "bar_time", "factor_value", *FACTOR_PARTITIONS)
    write_partitioned(routed, store, FACTOR_PARTITIONS, sort_cols=["symbol", "bar_time"])


def read_factor_store(spark: SparkSession, store: str, committed_only: bool = False) -> DataFrame:
    """Stored factor rows with their routing columns, without the blank rows of batches.

    With ``committed_only`` only dates recorded in the manifest are returned, so rows
    of a date whose batch stopped part-way stay invisible until it is rewritten.
    """
    rows = read_store(spark, store, _STORED).where("symbol is not null").select(*FACTOR_COLUMNS, "freq", "category")
    if committed_only:
        done = spark.createDataFrame([(d,) for d in sorted(completed_dates(spark, store))], "date date")
        rows = rows.join(F.broadcast(done), "date", "left_semi").select(*FACTOR_COLUMNS, "freq", "category")
    return rows


def factor_batch(ticks: DataFrame, specs: DataFrame, settlement_dates: list | None = None, tick_dates: list | None = None) -> DataFrame:
    """Factors of every valid spec for every settlement date (default: all tick dates) in one pass.

    L is the largest lookback among the specs; each date's rows equal a run that
    loads that date and the L tick dates before it. ``tick_dates`` are all dates of
    ``ticks`` where they are known, which saves scans.
    """
    chosen = valid_specs(specs)
    longest = max((s.lookback_dates for s in chosen), default=0)
    if settlement_dates is None:
        window, dates = ticks, tick_dates
    else:
        window, dates = settlement_window(ticks, settlement_dates, longest, tick_dates)
    out = surge_factors(window, chosen, per_day=True, common_lookback=longest, tick_dates=dates)
    if settlement_dates is not None:
        out = out.where(F.col("date").isin(sorted(set(settlement_dates))))
    return out


def factor_batch_to_store(spark: SparkSession, ticks: DataFrame, specs: DataFrame, store: str,
                          settlement_dates: list | None = None, chunk_dates: int | None = None,
                          tick_dates: list | None = None) -> list:
    """Compute and store the batch, chunk by chunk of settlement dates, recording each
    finished chunk in ``{store}/_manifest``. Returns the dates written.

    Each factor also gets a blank row (no symbol) on each date, so its stored rows of that
    date are replaced even where the new run gives it none.

    A stop between chunks loses nothing: :func:`resume_factor_batch` skips dates in the
    manifest and rewrites the rest (any partial partition included).
    """
    tick_dates = dates_of(ticks) if tick_dates is None else tick_dates
    all_dates = sorted(tick_dates if settlement_dates is None else settlement_dates)
    size = chunk_dates or len(all_dates) or 1
    names = F.array(*[F.lit(s.factor_name) for s in valid_specs(specs)])
    for i in range(0, len(all_dates), size):
        chunk = all_dates[i:i + size]
        dates = spark.createDataFrame([(d,) for d in chunk], "date date")
        blank = dates.select(F.lit(None).cast("string").alias("symbol"), "date", F.lit(None).cast("timestamp_ntz").alias("bar_time"),
                             F.lit(None).cast("double").alias("factor_value"), F.explode(names).alias("factor_name"))
        factor_write_routed(factor_batch(ticks, specs, chunk, tick_dates).unionByName(blank), store)
        record_done(spark, store, chunk)
    return all_dates


def _manifest(store: str) -> str:
    return f"{store}/_manifest"


def record_done(spark: SparkSession, store: str, dates: list) -> None:
    """Append finished settlement dates to the store's manifest."""
    spark.createDataFrame([(d,) for d in dates], "date date").write.mode("append").parquet(_manifest(store))


def completed_dates(spark: SparkSession, store: str) -> set:
    """Settlement dates the manifest records as fully written."""
    try:
        rows = spark.read.parquet(_manifest(store)).distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r.date for r in rows}


def resume_factor_batch(spark: SparkSession, ticks: DataFrame, specs: DataFrame, store: str,
                        settlement_dates: list | None = None, chunk_dates: int | None = None,
                        tick_dates: list | None = None) -> list:
    """Finish a stopped batch: recompute every date not in the manifest and overwrite its
    partitions, so partially written dates are replaced and nothing is duplicated."""
    tick_dates = dates_of(ticks) if tick_dates is None else tick_dates
    wanted = tick_dates if settlement_dates is None else settlement_dates
    done = completed_dates(spark, store)
    todo = [d for d in sorted(wanted) if d not in done]
    if todo:
        factor_batch_to_store(spark, ticks, specs, store, todo, chunk_dates, tick_dates)
    return todo


def factor_store_upsert(newer: DataFrame, store: str) -> None:
    """Merge a newer run into a store: every (factor_name, date) present in ``newer`` is
    replaced whole; all other partitions are left untouched."""
    factor_write_routed(newer, store)
