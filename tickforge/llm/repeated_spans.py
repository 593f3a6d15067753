"""Removal of passages that repeat, found as runs of consecutive sentences.

A sentence ends at a word that ends in . ! or ?, or at a line end. From every sentence a
run reaches forward, and another backward, until it has enough words; so every sentence
of a repeated passage lies in a run within it. Runs are hashed, grouped over all
documents, and every run but the first of its kind marks its sentences for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrays import Words, mix, pieces, words_of
from tickforge.llm.slots import join_summary

#: Words that a run of sentences has at least.
RUN_WORDS = 20

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every sentence (one more entry for the end), and each text's first sentence."""
    n = len(words.start)
    if n == 0:
        return np.zeros(1, np.int64), np.zeros(len(words.first), np.int64)
    lines = np.append(0, np.cumsum(words.raw == 10))
    ends = _STOP[words.raw[words.end - 1]]
    ends[:-1] |= lines[words.start[1:]] > lines[words.end[:-1]]
    ends[words.first[1:][words.first[1:] > 0] - 1] = True
    begin = np.append(0, np.flatnonzero(ends) + 1)
    return begin, np.searchsorted(begin, words.first)


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs: their text, first sentence in it, number of sentences, and hash."""
    begin, first = sentences(words)
    n = len(begin) - 1
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = np.arange(n)
    after = np.maximum(np.searchsorted(begin, begin[:-1] + RUN_WORDS), own + 1)
    before = np.minimum(np.searchsorted(begin, begin[1:] - RUN_WORDS, "right") - 1, own)
    low = np.concatenate([own, before])
    high = np.concatenate([after, own + 1])
    where = np.concatenate([text, text])
    inside = (low >= first[where]) & (high <= first[where + 1])
    pairs = np.unique(np.stack([low[inside], high[inside]], axis=1), axis=0)
    low, high = pairs[:, 0], pairs[:, 1]
    steps = np.full(len(words.hash) + 1, _BASE, np.uint64)
    back = np.full(len(words.hash) + 1, _INVERSE, np.uint64)
    steps[0] = back[0] = 1
    total = np.append(np.zeros(1, np.uint64), np.cumsum(words.hash * np.cumprod(steps)[:-1], dtype=np.uint64))
    value = mix((total[begin[high]] - total[begin[low]]) * np.cumprod(back)[begin[low]])
    return text[low], low - first[text[low]], high - low, value


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            text, low, size, value = _runs(words_of(piece.column("text")))
            own = pa.array(text, pa.int64())
            place = (piece.column("mark").to_numpy(zero_copy_only=False)[text].astype(np.int64) << 32) + low
            yield pa.RecordBatch.from_arrays(
                [pa.array(value.view(np.int64)), piece.column("doc_id").take(own), pa.array(place), pa.array(size, pa.int32())], names=["run", "doc_id", "place", "size"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's text without the marked sentences, and how many there were and went."""
    for batch in batches:
        for piece in pieces(batch):
            words = words_of(piece.column("text"))
            begin, first = sentences(words)
            texts, count, removed = piece.column("text").to_pylist(), [], []
            for i, spans in enumerate(piece.column("spans").to_pylist()):
                n = int(first[i + 1] - first[i])
                gone = np.zeros(n + 1, np.int64)
                for span in spans or ():
                    low = span["place"] & 0xFFFFFFFF
                    gone[low] += 1
                    gone[low + span["size"]] -= 1
                gone = np.cumsum(gone)[:n] > 0
                count.append(n)
                removed.append(int(gone.sum()))
                if removed[-1]:
                    edge = np.append(words.start[begin[first[i] : first[i + 1]]], words.text_start[i + 1])
                    edge[0] = words.text_start[i]
                    texts[i] = b"".join(words.raw[a:b].tobytes() for a, b, x in zip(edge[:-1], edge[1:], gone, strict=True) if not x).decode()
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(texts, pa.string()), pa.array(count, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "text", "n_sentences", "n_removed"])


def _cleaned(docs: DataFrame) -> DataFrame:
    """row (all columns of ``docs``), text, n_sentences and n_removed."""
    text: Column = F.col("text").cast("string")
    key = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("mark"), text.alias("text"))
    runs = key.where("text is not null").mapInArrow(_hashed, "run long, doc_id long, place long, size int")
    # Counts and first places are summed up before they are shuffled, so a frequent run is no heavier than others.
    repeated = join_summary(runs, "run", ["doc_id", "place"], {"first": F.min(F.struct("doc_id", "place")), "n": F.count("*")}, "n > 1")
    later = repeated.where(~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    spans = later.groupBy(F.col("doc_id").alias("_doc"), F.shiftright("place", 32).cast("int").alias("_mark")).agg(F.collect_set(F.struct("place", "size")).alias("spans"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"), F.col("doc_id").cast("long").alias("_id"), F.hash(text).alias("_hash"))
    joined = rows.join(spans, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_mark")), "left").select("row", "text", "spans")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"row {kind}, text string, n_sentences long, n_removed long")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_sentences, n_removed): every text without passages seen before.

    The occurrence with the smallest doc_id, then the earliest, stays. A document that
    repeats others entirely ends up empty; null texts stay null, and rows that are equal
    in doc_id and text count as one and get equal results.
    """
    return _cleaned(docs.select("doc_id", "text")).select("row.doc_id", "text", "n_sentences", "n_removed")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without repeated passages."""
    return remove_repeated_spans(spark.read.parquet(f"{root}/documents.parquet"))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; ``n_chars`` follows the text."""
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        own = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
        changed["n_chars"] = own.cast(docs.schema["n_chars"].dataType)
    return _cleaned(docs).select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
