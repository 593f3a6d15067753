"""SimHash fingerprints, and a search for those within a Hamming radius.

Every pair of neighbouring words votes with its hash on each bit of the fingerprint, once
per occurrence. Similar texts agree on most bits. The search cuts fingerprints into one
block more than the radius: two within it agree on a whole block, so a table per block,
keyed by its value, finds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrays import mix, pieces, runs, words_of

BITS = 256
RADIUS = 7
_LANES = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def simhash(hashes: np.ndarray) -> np.ndarray:
    """Fingerprint bytes of one text's word hashes; a single word votes alone."""
    if len(hashes) == 0:
        return np.zeros(BITS // 8, np.uint8)
    votes = np.zeros(BITS, np.int64)
    terms = runs(hashes, min(2, len(hashes)))
    for at in range(0, len(terms), 8192):
        lanes = mix(terms[at : at + 8192, None] ^ _LANES)
        votes += np.unpackbits(lanes.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(terms))


def fingerprints_of(texts: list[str]) -> np.ndarray:
    """A row of fingerprint bytes for every text."""
    out = []
    for piece in pieces(pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])):
        words = words_of(piece.column("text"))
        out += [simhash(words.hash[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return np.array(out, np.uint8).reshape(-1, BITS // 8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of each row of fingerprint bytes."""
    return 1 - np.unpackbits(a ^ b, axis=1).sum(axis=1) / BITS


def with_next(docs: DataFrame, each: Callable[[list, list[str], list[str]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``each(doc_ids, texts, next_texts)`` to batches of documents by descending doc_id.

    The next document of the last is the first. Documents are dealt out by ranges of
    doc_id; the first of each range also goes to the range before it. Equal doc_ids
    follow each other by text, null ones come last, null texts count as empty.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000).alias("at"), F.max("doc_id").alias("top")).first()
    heads = np.unique(np.array([*(found["at"] or []), *([found["top"]] if found["top"] is not None else [])], np.int64))[::-1]
    ascending = heads[::-1]

    @F.pandas_udf("array<int>")
    def ranges(ids):
        """The range of a document, and -1 - the range before if it may begin its own."""
        known = ids.notna().to_numpy()
        value = ids.fillna(0).astype("int64").to_numpy()
        own = np.where(known, len(ascending) - np.searchsorted(ascending, value, "left") - 1, max(len(ascending) - 1, 0))
        begins = known & np.isin(value, ascending)
        before = (own - 1) % max(len(ascending), 1)
        return type(ids)([[int(a), -1 - int(b)] if x else [int(a)] for a, b, x in zip(own, before, begins, strict=True)])

    dealt = rows.select(F.explode(ranges("doc_id")).alias("range"), "doc_id", "text").select(
        F.when(F.col("range") < 0, -1 - F.col("range")).otherwise(F.col("range")).alias("part"), (F.col("range") < 0).alias("tail"), "doc_id", "text")
    ordered = dealt.repartition(parts, "part").sortWithinPartitions("part", "tail", F.desc_nulls_last("doc_id"), "text")

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, size = None, [], 0
        for batch in batches:
            for piece in pieces(batch):
                for part, tail, key, text in zip(*(piece.column(c).to_pylist() for c in ("part", "tail", "doc_id", "text")), strict=True):
                    if waiting and waiting[0] == part:
                        held.append((waiting[1], waiting[2], text))
                        size += len(text)
                    waiting = None if tail else (part, key, text)
                    if size > 1 << 20:
                        yield each(*map(list, zip(*held, strict=True)))
                        held, size = [], 0
        if waiting:  # only without any doc_id at all
            held.append((waiting[1], waiting[2], waiting[2]))
        if held:
            yield each(*map(list, zip(*held, strict=True)))

    return ordered.mapInArrow(paired, schema)


def _compared(ids: list, texts: list[str], after: list[str]) -> pa.RecordBatch:
    edited = []
    for text, other in zip(texts, after, strict=True):
        n = len(text) // 3
        edited.append(text[: len(text) - n] + other[:n])
    own, changed, following = map(fingerprints_of, (texts, edited, after))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in changed]),
        pa.array(likeness(own, changed)), pa.array(likeness(own, following))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its last third replaced.

    The last third of the code points gives way to as many from the start of the next
    document by descending doc_id. ``near_edited`` and ``near_next`` are the shares of
    bits that the fingerprint has in common with those of the edited text and of the next
    document. Equal texts have equal fingerprints; texts without a word have all bits 0.
    """
    return with_next(docs, _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")


def fingerprint(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every text, in hexadecimal."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints_of([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x.tobytes().hex() for x in prints], pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(marked, "doc_id long, fingerprint string")


def within_radius(queries: DataFrame, index: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, fingerprint, distance): all distinct fingerprints of ``index`` near each of ``queries``.

    Both have a column ``fingerprint``; equal fingerprints count once, so copies never
    multiply. Join the result with the tables to reach the documents.
    """
    digits = BITS // 4
    cuts = [round(i * digits / (radius + 1)) for i in range(radius + 2)]
    blocks = lambda name: F.posexplode(F.array(*[F.substring(name, a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)])).alias("block", "value")
    left = queries.select(F.col("fingerprint").alias("query")).where("query is not null").distinct().select("query", blocks("query"))
    right = index.select("fingerprint").where("fingerprint is not null").distinct().select("fingerprint", blocks("fingerprint"))
    apart = sum(
        (F.bit_count(F.conv(F.substring("query", i, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring("fingerprint", i, 8), 16, 10).cast("long")))
         for i in range(1, digits, 8)), F.lit(0))
    return left.join(right, ["block", "value"]).select("query", "fingerprint", apart.alias("distance")).where(F.col("distance") <= radius).distinct()


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, compared with edited texts and neighbours."""
    return compare_edited(spark.read.parquet(f"{root}/documents.parquet"))
