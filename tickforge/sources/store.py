"""Partitioned Parquet stores for bars, panels and factors.

Writes overwrite only the partitions they contain (dynamic partition overwrite),
so re-running some dates replaces exactly those dates and leaves the rest. A job
stopped while it commits may have replaced some of its partitions and not others;
running it again completes them. Jobs that write in several steps record finished
steps in a manifest (see :mod:`tickforge.plans.factors`).

Scratch and output folders default to the session's shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Files that a writing task gets on average where partitions are shared out.
PIECES_PER_TASK = 4


class StoreWriteError(RuntimeError):
    """A store write failed."""


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; where it names none, one in its warehouse is set.

    Both are shared by all machines of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      sort_cols: list[str] | None = None, spread_cols: list[str] | None = None,
                      partitions: int | None = None, shuffle: bool = True) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``, replacing only those partitions.

    Rows are clustered by the partition columns first so each partition is written
    by one task, and sorted within it for compact, ordered files. The number of
    writer tasks is the session's shuffle parallelism, fixed so that adaptive
    execution does not fold a store of many small partitions into one writer.
    ``spread_cols`` share out the rows of each partition over several tasks, for
    writes whose partitions are few and large. Where the number of ``partitions`` is
    known, each is shared out only as far as all tasks need to be busy, in few files.
    Without ``shuffle`` every task writes the rows it holds, which suits input files that
    hold one partition each.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = [F.col(c) for c in spread_cols or []]
    if spread and partitions:
        spread = [F.pmod(F.xxhash64(*spread), F.lit(-(-PIECES_PER_TASK * tasks // partitions)))]
    out = df.repartition(tasks, *[F.col(c) for c in partition_cols], *spread) if shuffle else df
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    try:
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )
    except Exception as exc:
        raise StoreWriteError(f"writing {path} failed: {exc}") from exc


def read_store(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a partitioned store; partition columns come back as columns.

    With the ``schema`` of what was written, a store without any row reads as an empty frame.
    """
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there, in any file system that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
