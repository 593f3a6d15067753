"""How well factors rank later returns, and factors made comparable within industries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def known(column: str) -> Column:
    """Whether a number is neither null nor NaN."""
    return F.col(column).isNotNull() & ~F.isnan(F.col(column))


def universe_members(universe: DataFrame) -> DataFrame:
    """(symbol, date, industry) of every universe member, one row each."""
    return universe.where("in_univ").groupBy(F.col("ticker").alias("symbol"), "date").agg(F.max("industry").alias("industry"))


def average_rank(value: str, by: list[str], decimals: int = 10) -> Column:
    """Rank of ``value`` within ``by``; values equal after rounding share their average rank."""
    rounded = F.round(F.col(value), decimals) + F.lit(0.0)
    return F.rank().over(Window.partitionBy(*by).orderBy(rounded)) + (F.count("*").over(Window.partitionBy(*by, rounded)) - 1) / 2


def rank_correlation(pairs: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """(by, n_pairs, rank_ic): correlation between the ranks of ``x`` and ``y`` in each group.

    Null with fewer than two pairs, or if all values of one side tie. Groups are dates of
    one factor, so a window holds one value per symbol at most.
    """
    ranked = pairs.select(*by, average_rank(x, by).alias("x"), average_rank(y, by).alias("y"))
    # Ranks that all tie have no spread, so the quotient is null.
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return ranked.groupBy(*by).agg(F.count("*").alias("n_pairs"), F.round(correlation, 6).alias("rank_ic"))


def next_day_pairs(factors: DataFrame, history: DataFrame, universe: DataFrame) -> DataFrame:
    """(factor_name, date, symbol, factor_value, ret) with the return on the next date of ``history``.

    Only universe members with both values known are kept.
    """
    dates = history.select("date").distinct()
    # The distinct dates are trading days, so the window over all of them is small.
    following = dates.select("date", F.lead("date").over(Window.orderBy("date")).alias("next"))
    returns = history.where(known("ret")).join(F.broadcast(following.select(F.col("date").alias("earlier"), F.col("next").alias("date"))), "date")
    returns = returns.select("symbol", F.col("earlier").alias("date"), "ret")
    return factors.where(known("factor_value")).join(returns, ["symbol", "date"]).join(
        universe_members(universe), ["symbol", "date"], "left_semi").select("factor_name", "date", "symbol", "factor_value", "ret")


def industry_neutral(factors: DataFrame, universe: DataFrame) -> DataFrame:
    """Factor values less their industry's mean, and scaled by the spread of all residuals of the date.

    Universe members with a known industry and value are kept. ``score`` is null where the
    residuals do not vary.
    """
    kept = factors.where(known("factor_value")).join(universe_members(universe).where("industry is not null"), ["symbol", "date"])
    group = Window.partitionBy("factor_name", "date", "industry")
    alike = F.min("factor_value").over(group) == F.max("factor_value").over(group)
    residual = F.when(alike, F.lit(0.0)).otherwise(F.col("factor_value") - F.avg("factor_value").over(group))
    spread = F.stddev_samp("residual").over(Window.partitionBy("factor_name", "date"))
    return kept.withColumn("residual", residual).withColumn("spread", spread).select(
        "symbol", "date", "factor_name", "industry", "factor_value", "residual",
        F.when(F.col("spread") > 0, F.col("residual") / F.col("spread")).alias("score"))


def backtest(pairs: DataFrame, groups: int = 5) -> DataFrame:
    """Next-day returns and turnover of equal groups of stocks by factor value.

    ``pairs`` are those of :func:`next_day_pairs`. Ties of values rounded to 10 decimals go by
    symbol. ``turnover`` is the share of stocks that were not in the same group on the
    factor's previous date, and null on its first.
    """
    day = Window.partitionBy("factor_name", "date")
    place = F.row_number().over(day.orderBy(F.round("factor_value", 10) + F.lit(0.0), "symbol"))
    dates = pairs.select("factor_name", "date").distinct()
    dates = dates.withColumn("previous", F.lag("date").over(Window.partitionBy("factor_name").orderBy("date")))
    dealt = pairs.withColumn("quantile", F.ceil(F.lit(groups) * place / F.count("*").over(day)).cast("int")).join(dates, ["factor_name", "date"])
    own = Window.partitionBy("factor_name", "symbol").orderBy("date")
    stayed = (F.lag("date").over(own) == F.col("previous")) & (F.lag("quantile").over(own) == F.col("quantile"))
    moved = F.when(F.col("previous").isNotNull(), F.when(stayed, 0.0).otherwise(1.0))
    rows = dealt.withColumn("moved", moved).groupBy("factor_name", "date", "quantile").agg(
        F.count("*").alias("n_stocks"), F.avg("ret").alias("ret"), F.avg("moved").alias("turnover"))
    so_far = Window.partitionBy("factor_name", "quantile").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("cum_ret", F.round(F.product(F.col("ret") + 1).over(so_far) - 1, 10)).withColumn("ret", F.round("ret", 10))


def blend(factors: DataFrame, universe: DataFrame, daily_ic: DataFrame) -> DataFrame:
    """One forecast per symbol and date: centred ranks weighted by each factor's mean past correlation.

    ``daily_ic`` (factor_name, date, rank_ic) counts only on earlier dates than the forecast's.
    Factors without a past take no part.
    """
    by = ["factor_name", "date"]
    kept = factors.where(known("factor_value")).join(universe_members(universe), ["symbol", "date"], "left_semi")
    n = F.count("*").over(Window.partitionBy(*by))
    placed = kept.select("symbol", *by, ((average_rank("factor_value", by) - (n + 1) / 2) / n).alias("place"))
    past = Window.partitionBy("factor_name").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    weights = kept.select(*by).distinct().join(daily_ic, by, "full").select(*by, F.avg("rank_ic").over(past).alias("weight")).where("weight is not null")
    return placed.join(weights, by).groupBy("symbol", "date").agg(
        F.count("*").alias("n_factors"), F.round(F.sum(F.col("weight") * F.col("place")), 10).alias("forecast"))
