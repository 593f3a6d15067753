"""Packing of documents into training sequences by non-negative least squares.

Documents are cut into full windows and a rest. Only the histogram of the rests' lengths,
at most one number per length, decides how they combine: combinations of two or three
lengths that fill a window exactly get repeat counts by non-negative least squares,
rounded down, and what remains is packed greedily, longest first. The pieces then look up
their places, so no piece ever leaves the executors.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickforge.llm.arrays import pieces
from tickforge.llm.bpe import encoder, vocabulary_path
from tickforge.sources.store import materialize

WINDOW = 2048
END = 1
#: Combinations of three lengths in which each length starts, and steps of the solver.
TRIPLES = 24
STEPS = 300


def _combinations(window: int) -> np.ndarray:
    """Lengths (a, b, c) with sum ``window``: all pairs (c = 0) and evenly spread triples."""
    pairs = [(a, window - a, 0) for a in range((window + 1) // 2, window)]
    triples = set()
    for a in range(1, window - 1):
        for b in np.unique(np.linspace(1, window - a - 1, TRIPLES).astype(int)).tolist():
            triples.add(tuple(sorted((a, b, window - a - b), reverse=True)))
    return np.array(pairs + sorted(triples), np.int64).reshape(-1, 3)


def solve_repeats(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram (least squares)."""
    repeats, ahead, pace = np.zeros(len(combos)), np.zeros(len(combos)), 1.0
    target = histogram.astype(float).copy()
    target[0] = 0
    uses = np.bincount(combos.ravel(), minlength=len(target)).astype(float)
    uses[0] = 0
    step = 1.0 / max(1.0, uses[combos].sum(axis=1).max())
    for _ in range(STEPS):
        made = np.bincount(combos.ravel(), weights=np.repeat(ahead, 3), minlength=len(target))
        wrong = made - target
        wrong[0] = 0
        new = np.maximum(0, ahead - step * wrong[combos].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - repeats)
        repeats, pace = new, faster
    return repeats


def plan_sequences(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first, last, sequence, offset) that place every piece of the histogram.

    The pieces of a length are numbered from 0; those from ``first`` up to before ``last``
    go to consecutive sequences from ``sequence`` on, each at ``offset``.
    """
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    used, rows, sequence = np.zeros(window + 1, np.int64), [], 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length in lengths:
            rows.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequence += times

    if left[window]:
        place([window], int(left[window]))
    if left.any():
        combos = _combinations(window)
        combos = combos[((left[combos] > 0) | (combos == 0)).all(axis=1)]
        repeats = solve_repeats(combos, left) if len(combos) else np.zeros(0)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            own = Counter(x for x in combos[i].tolist() if x)
            times = min(int(repeats[i]), *(int(left[x]) // n for x, n in own.items()))
            if times > 0:
                place(list(own.elements()), times)
    while left.any():
        own, room = Counter(), window
        while room:
            fits = np.flatnonzero(left[1 : room + 1] > [own.get(x, 0) for x in range(1, room + 1)] if own else left[1 : room + 1])
            if not len(fits):
                break
            length = int(fits[-1]) + 1
            # As many of the same length as fit and are there.
            n = min(room // length, int(left[length]) - own[length])
            own[length] += n
            room -= n * length
        place(list(own.elements()), min(int(left[x]) // n for x, n in own.items()))
    return rows


def cut_documents(docs: DataFrame, path: str, window: int = WINDOW) -> DataFrame:
    """Cut the ids of every text, with the end id, into windows and a rest.

    Rows (doc_id, start, length, ids_crc32, doc_tokens, task, number): ``number`` counts
    the pieces of one length in a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, seen = encoder(path), TaskContext.get().partitionId(), Counter()
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for piece in pieces(batch):
                rows = []
                for row, text in enumerate(piece.column("text").to_pylist()):
                    ids = bpe.merge_text(text or "") + end
                    for at in range(0, len(ids), 4 * window):
                        own = ids[at : at + 4 * window]
                        length = len(own) // 4
                        rows.append((row, at // 4, length, zlib.crc32(own), len(ids) // 4, task, seen[length]))
                        seen[length] += 1
                row, *rest = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in rest)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "number"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, task long, number long")


def pack_documents(docs: DataFrame, path: str, window: int = WINDOW) -> DataFrame:
    """Place every token of every text (doc_id, text) in exactly one sequence of at most ``window``.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) per piece.
    A null text counts as empty and still has its end id. Equal and repeated rows are
    packed each on their own. No documents give no rows.
    """
    cuts = materialize(cut_documents(docs, path, window))
    counts = cuts.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_sequences(histogram, window) if histogram else [], "length long, first long, last long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = cuts.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("number"))
    # The plan has a few rows per length at most, whatever the number of documents.
    placed = ranked.join(F.broadcast(plan), (ranked.length == plan.length) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    return placed.select("doc_id", "start", ranked.length, "ids_crc32", "doc_tokens",
                         (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the ``documents`` table with the byte-level vocabulary in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_path())


def pack_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The packed pieces of ``docs``."""
    return pack_documents(docs, vocabulary_path())
