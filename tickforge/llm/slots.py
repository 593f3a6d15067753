"""Joins of rows with a summary per key, where one key may hold a large share of all rows.

Every row of a key belongs to one of ``SLOTS`` slots. The summary notes in one long which
slots its key has and is repeated for these alone, so a frequent key is joined in many
tasks and a rare one costs no more than before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 64


def join_summary(rows: DataFrame, key: str, spread: list[str], summary: dict[str, Column], keep: str) -> DataFrame:
    """``rows`` with the columns of ``summary`` over all rows of equal ``key``, where ``keep`` holds.

    ``spread`` names the columns that tell the rows of one key apart. Rows without a key
    are left out.
    """
    dealt = rows.withColumn("_slot", F.pmod(F.xxhash64(*spread), F.lit(SLOTS)).cast("int"))
    totals = dealt.groupBy(key).agg(*[c.alias(name) for name, c in summary.items()], F.bit_or(F.expr("shiftleft(1L, _slot)")).alias("_slots"))
    taken = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.getbit("_slots", i) == 1)
    copies = totals.where(keep).select(key, *summary, F.explode(taken).alias("_slot"))
    return dealt.join(copies, [key, "_slot"]).drop("_slot")
