"""Intermediate tables of iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickforge.sources.store import new_location


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder.

    It survives lost executors like a checkpoint does. But a checkpoint hands on what the
    optimiser has inferred about its rows, which grows with every step of a loop until
    planning takes longer than the work; a table starts afresh.
    """
    folder = new_location(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
