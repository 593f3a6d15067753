"""Ten-minute surge factors kept up to date from a trade tick stream.

Spark's state store holds every one-minute bar as a running aggregate, so a batch adds its
ticks to the bars they belong to and passes on only the bars that changed. Those bars are
stored; they are the volume history that same-time baselines are taken from. A changed bar
can change the factors of its own ten minutes on its date and on the following dates whose
baseline looks back to it, and only these are computed again.

No tick is too late: bars stay in the state store for good. The store keeps all factor
values of one symbol and ten minutes in one row, and readers take the newest row, so a
factor that no longer holds disappears with the row that held it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeofday import ceil_to_multiple
from ..market import parse_frequency
from ..operators.bars import bar_rollup, relabel_m10, trade_bars
from ..operators.surge import FACTOR_COLUMNS
from ..plans.factors import fused_same_time_returns
from ..plans.specs import SurgeSpec
from ..sources.store import exists, read_store, write_partitioned
from ..sources.tables import TRADE_COLUMNS
from ..sources.ticks import clean_ticks
from .incremental import tick_stream

_VALUES = "array<struct<factor_name:string,factor_value:double>>"


def _ten_minutes() -> Column:
    """The ten-minute slot of the day that a bar lies in."""
    return ceil_to_multiple(F.col("bar_tod"), parse_frequency("10m").micros)


class SameTimeFactorStream:
    """Every same-time surge factor of ``specs``, maintained under the folder ``base``.

    Specs of another kind are ignored. The result after any batches equals one run of the
    same factors over all ticks that have arrived.
    """

    def __init__(self, spark: SparkSession, base: str, specs: list[SurgeSpec]):
        self.spark = spark
        self.bars_path, self.final_path = f"{base.rstrip('/')}/bars", f"{base.rstrip('/')}/final"
        self.groups: dict[str, list[SurgeSpec]] = defaultdict(list)
        for spec in specs:
            if spec.output_freq == "M10" and spec.m10_method == "same_time":
                self.groups[spec.freq].append(spec)
        self.lookback = max((s.lookback_days for group in self.groups.values() for s in group), default=0)

    def run(self, folder: str, checkpoint: str, files_per_trigger: int = 1) -> None:
        """Take in all tick files now present in ``folder``, resuming from ``checkpoint``."""
        ticks = clean_ticks(tick_stream(self.spark, folder, TRADE_COLUMNS, files_per_trigger), TRADE_COLUMNS, "trade_ticks")
        bars = trade_bars(ticks, "1m", with_returns=False)
        query = bars.writeStream.outputMode("update").foreachBatch(self.handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        """Store the bars that a batch changed and all factor values that follow from them.

        Both writes replace what an earlier attempt at the same batch left.
        """
        write_partitioned(changed.withColumn("batch_id", F.lit(batch_id)), self.bars_path, ["date", "batch_id"], spread_cols=["symbol"])
        if not exists(self.spark, self.bars_path) or not self.groups:
            return
        stored = read_store(self.spark, self.bars_path).where(F.col("batch_id") <= batch_id)
        seen = stored.groupBy("date").agg(F.min("batch_id").alias("since"), F.max("batch_id").alias("last")).orderBy("date").collect()
        known = [r.since < batch_id for r in seen]
        # A new date before known ones moves every later baseline, whatever the symbol.
        moved = self._reached([i for i, old in enumerate(known) if not old and any(known[i:])], len(seen))
        affected = moved | self._reached([i for i, r in enumerate(seen) if r.last == batch_id], len(seen))
        if not affected:
            return
        dates = [r.date for r in seen]
        history = stored.where(F.col("date").between(dates[max(0, min(affected) - self.lookback)], dates[max(affected)])).withColumn("slot", _ten_minutes())
        if not moved:
            touched = stored.where(F.col("batch_id") == batch_id).select("symbol", _ten_minutes().alias("slot")).distinct()
            history = history.join(touched, ["symbol", "slot"], "left_semi")
        newest = history.groupBy("symbol", "bar_time").agg(F.max_by(F.struct(*history.columns), "batch_id").alias("bar"))
        bars = newest.select("bar.*").drop("batch_id", "slot").persist()
        days = self.spark.createDataFrame(list(zip(dates, range(len(dates)), strict=True)), "date date, day_idx int")
        factors = reduce(DataFrame.unionByName, [
            fused_same_time_returns(bars if freq == "m1" else bar_rollup(bars, freq), group, days) for freq, group in sorted(self.groups.items())])
        values = factors.groupBy("symbol", "date", "bar_time").agg(F.collect_list(F.struct("factor_name", "factor_value")).alias("values"))
        # Slots with bars but without a surge get an empty row, which withdraws earlier values.
        slots = relabel_m10(bars).select("symbol", "date", F.col("m10_time").alias("bar_time")).distinct().where(F.col("date").isin([dates[i] for i in affected]))
        rows = slots.join(values, ["symbol", "date", "bar_time"], "left").withColumn("values", F.coalesce("values", F.array().cast(_VALUES)))
        write_partitioned(rows.withColumn("version", F.lit(batch_id)), self.final_path, ["version"], spread_cols=["symbol"])
        bars.unpersist()

    def _reached(self, changed: list[int], n: int) -> set[int]:
        """Positions of the dates whose factors depend on the dates at ``changed``."""
        return {j for i in changed for j in range(i, min(n, i + self.lookback + 1))}

    def factors(self) -> DataFrame:
        """All factor rows that hold after the batches so far."""
        if not exists(self.spark, self.final_path):
            return self.spark.createDataFrame([], "symbol string, date date, bar_time timestamp_ntz, factor_value double, factor_name string")
        newest = read_store(self.spark, self.final_path).groupBy("symbol", "date", "bar_time").agg(F.max_by("values", "version").alias("values"))
        return newest.select("symbol", "date", "bar_time", F.inline("values")).select(*FACTOR_COLUMNS)
