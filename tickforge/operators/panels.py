"""Symbol x time panels kept long: alignment, packing, unpacking, stacking and grids.

A wide panel (one column per symbol) is only an export format; inside Spark a
panel is a long table ``(symbol, bar_time, value)``. Dense axes are produced by
equi-joins against distributed key sets, never by pulling a panel to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grid import on_grid, slot_of
from ..market import ALL_GRIDS, Frequency, parse_frequency
from .bars import bar_time_of_day

M10 = parse_frequency("10m")


def panel_align(template: DataFrame, panel: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """One row per template key; panel values where present, else null; other panel rows drop."""
    return template.select(*keys).distinct().join(panel.select(*keys, *value_cols), keys, "left")


def panel_pack(values: DataFrame, value_col: str = "value", freq: Frequency | str = M10) -> DataFrame:
    """One slot-ordered vector per (symbol, date): element i is the value of slot i, null if absent.

    One hash aggregate with a fixed number of conditional maxima, so the vector is
    built without collecting lists.
    """
    f = parse_frequency(freq)
    tod = bar_time_of_day(values)
    tagged = values.where(on_grid(tod, f)).withColumn("slot", slot_of(tod, f))
    cells = [F.max(F.when(F.col("slot") == i, F.col(value_col))) for i in range(f.bars_per_day)]
    return tagged.groupBy("symbol", "date").agg(F.array(*cells).cast("array<double>").alias("vals"))


def panel_unpack(packed: DataFrame, grid: DataFrame) -> DataFrame:
    """Slot vectors back to rows stamped with the grid's bar end of each (date, slot); nulls kept."""
    rows = packed.select("symbol", "date", F.posexplode("vals").alias("slot", "value"))
    g = F.broadcast(grid.select("date", F.col("slot").cast("int").alias("slot"), "bar_time"))
    return rows.withColumn("slot", F.col("slot").cast("int")).join(g, ["date", "slot"]).select(
        "symbol", "date", "slot", "bar_time", "value"
    )


def dense_axes(times: DataFrame, symbols: DataFrame, buckets: int = 64) -> DataFrame:
    """Every (bar_time, symbol) pair of two key sets, as a bucketed equi-join.

    Each symbol lands in one of ``buckets`` hash buckets and each time is repeated
    once per bucket, so the product is spread over many tasks instead of one
    nested-loop join. The output is the dense panel itself: its size is the product
    of the two axes by definition.
    """
    t = times.select("bar_time").distinct().select(
        "bar_time", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket")
    )
    s = symbols.select("symbol").distinct().withColumn("bucket", F.pmod(F.hash("symbol"), F.lit(buckets)))
    return t.join(s, "bucket").drop("bucket")


def merge_panels(panel: DataFrame, value_col: str = "value") -> DataFrame:
    """Stack day panels over the union of their times and symbols; absent cells are null."""
    axes = dense_axes(panel, panel)
    return axes.join(panel.select("bar_time", "symbol", value_col), ["bar_time", "symbol"], "left").select(
        "bar_time", "symbol", F.col(value_col).alias("value")
    )


class DuplicateCell(ValueError):
    """A long panel has two rows for one (time, symbol) cell."""


def panel_pivot(panel: DataFrame, symbols: list[str], value_col: str = "value",
                index_col: str = "bar_time") -> DataFrame:
    """Export a long panel as one row per time and one column per listed symbol.

    Only the explicit, sorted ``symbols`` become columns (Spark never scans for
    the distinct values), rows are ordered by time, and a cell with two source
    rows fails the job instead of silently keeping one of them. Symbols carry a
    dot, so callers address the columns with backticks.
    """
    wanted = sorted(set(symbols))
    cells = (
        panel.where(F.col("symbol").isin(wanted))
        .groupBy(index_col, "symbol")
        .agg(F.count(F.lit(1)).alias("n"), F.first(value_col).alias("value"))
    )
    checked = cells.select(
        index_col, "symbol",
        F.when(F.col("n") > 1, F.raise_error(F.concat(
            F.lit("duplicate panel cell: "), F.col("symbol"), F.lit(" at "), F.col(index_col).cast("string"),
        ))).otherwise(F.col("value")).alias("value"),
    )
    wide = checked.groupBy(index_col).pivot("symbol", wanted).agg(F.first("value"))
    return wide.select(index_col, *[F.col(f"`{s}`") for s in wanted]).orderBy(index_col)


def infer_frequency(panels: DataFrame, name_col: str = "panel") -> DataFrame:
    """Name the grid (M1, M5, M10, DAILY) whose slot set equals each panel's times of day, else null.

    Distinct times of day per panel are compared with each grid by counting: the
    panel matches when all its times are slots of the grid and it has every slot.
    """
    tods = panels.select(name_col, bar_time_of_day(panels).alias("tod")).distinct()
    counts = [F.count(F.lit(1)).alias("n")]
    for g in ALL_GRIDS:
        counts.append(F.count_if(on_grid(F.col("tod"), g)).alias(f"on_{g.name}"))
    stats = tods.groupBy(name_col).agg(*counts)
    grid = F.lit(None).cast("string")
    for g in reversed(ALL_GRIDS):
        size = len(g.slot_times())
        grid = F.when((F.col("n") == size) & (F.col(f"on_{g.name}") == size), F.lit(g.name)).otherwise(grid)
    return stats.select(name_col, grid.alias("grid"))


def panel_bundle(returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Returns, universe membership and industry on the returns panel's dense axes.

    ``returns`` has (symbol, bar_time, ret); ``universe`` has (ticker, date, in_univ, industry).
    """
    axes = dense_axes(returns, returns)
    r = returns.select("symbol", "bar_time", "ret")
    u = universe.dropDuplicates(["ticker", "date"]).select(
        F.col("ticker").alias("symbol"), "date", "in_univ", "industry"
    )
    return (
        axes.join(r, ["symbol", "bar_time"], "left")
        .withColumn("date", F.to_date("bar_time"))
        .join(u, ["symbol", "date"], "left")
        .select("symbol", "bar_time", "ret", F.col("ret").alias("retm"), "in_univ", "industry")
    )
