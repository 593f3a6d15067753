"""Named intraday statistics used to aggregate surge bars into factor values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


# Statistic names accepted in surge specs.
STAT_NAMES = ("mean", "min", "max", "median", "std", "var", "sum", "product", "skew", "kurtosis",
              "first", "last", "count", "len", "n_unique")


def _stat_table(order_col: str) -> dict[str, Callable[[Column], Column]]:
    order = F.col(order_col)
    return {
        "mean": F.avg,
        "min": F.min,
        "max": F.max,
        "median": F.median,  # exact, interpolated
        "std": F.stddev_samp,
        "var": F.var_samp,
        "sum": lambda x: F.coalesce(F.sum(x), F.lit(0.0)),
        "product": lambda x: F.coalesce(F.product(x), F.lit(1.0)),
        "skew": F.skewness,  # population moments
        "kurtosis": F.kurtosis,  # population excess kurtosis
        "first": lambda x: F.min_by(x, order),  # nulls kept
        "last": lambda x: F.max_by(x, order),
        "count": lambda x: F.count(x),
        "len": lambda x: F.count(F.lit(1)),
        "n_unique": lambda x: F.count_distinct(F.struct(x)),  # a null counts as a value
    }



def _masked(name: str, x: Column, order_col: str, mask: Column) -> Column:
    """The statistic over the rows where ``mask`` holds, without filtering the others out.

    Statistics that skip nulls see ``x`` only where the mask holds; the ones that
    keep nulls (first, last, len, n_unique) mask their ordering or their count.
    """
    order = F.col(order_col)
    if name == "first":
        return F.min_by(x, F.when(mask, order))
    if name == "last":
        return F.max_by(x, F.when(mask, order))
    if name == "len":
        return F.count_if(mask)
    if name == "n_unique":
        return F.count_distinct(F.when(mask, F.struct(x)))
    return _stat_table(order_col)[name](F.when(mask, x))


def intraday_stat(name: str | Callable[[Column], Column], value: Column | str,
                  order_col: str = "bar_time", where: Column | None = None) -> Column:
    """Aggregate column for a statistic name (or a ``Column -> Column`` callable), as double.

    With ``where`` only the rows where it is true take part, as if the others had
    been filtered out, so several statistics over different row sets can share one
    aggregation. A callable then receives the value masked to null elsewhere.
    """
    x = F.col(value) if isinstance(value, str) else value
    if callable(name):
        return name(x if where is None else F.when(where, x)).cast("double")
    table = _stat_table(order_col)
    if name not in table:
        raise ValueError(f"unknown intraday statistic {name!r}; known: {sorted(table)}")
    if where is None:
        return table[name](x).cast("double")
    return _masked(name, x, order_col, F.coalesce(where, F.lit(False))).cast("double")
