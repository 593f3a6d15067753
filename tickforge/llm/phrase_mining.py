"""Frequent word sequences and how strongly their words belong together.

Prefix polynomials over word hashes give the fingerprint of every sequence of up to a few
words. A task counts fingerprints over millions of words, and what it shuffles is its
distinct fingerprints with their counts and one occurrence each, sorted and packed by
bucket, since most sequences are rare and plain rows would outweigh the texts several
times. Buckets add the counts up; only frequent fingerprints are traced back to a text and
become phrases.

Different phrases under one fingerprint show up by a second hash, or when the texts at the
first and last occurrence differ. Such fingerprints are dropped, and another run with
other polynomials supplies their phrases.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.arrays import Words, mix, pieces, raw_bytes, words_of
from tickforge.llm.slots import SLOTS, join_summary
from tickforge.sources.store import materialize

#: Words of a candidate at most, occurrences at least, and phrases reported per language.
LONGEST = 3
LEAST = 10
TOP = 2000
#: A candidate goes if a longer one around it has this percentage of its occurrences.
COVERED = 50
#: Words whose sequences a task counts together, and bytes of text per bucket of fingerprints.
BLOCK_WORDS = 1_000_000
BUCKET_BYTES = 12 << 20
#: Ranges of fingerprints that a bucket is added up in.
RANGES = 8
#: Bits of a fingerprint.
BITS = 64
#: Runs with other polynomials before giving up on phrases that still share fingerprints.
RUNS = 6

_BLOCKS = "bucket long, size int, n_docs int, packed binary"
_PLACES = "print long, words int, n long, mixed boolean, key long, at long"
_PHRASES = "print long, words int, n long, mixed boolean, lang string, phrase string"
# Characters that end a piece of text, in which phrases lie.
_ENDS = np.arange(256, dtype=np.uint8)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = 10
_SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _tokens(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """All words, and a number for each that only words of the same piece of text share."""
    raw, at = raw_bytes(texts)
    words = words_of(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(_ENDS[raw])]))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    return words, np.append(0, np.cumsum(words.raw == 10))[words.start] + text


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of numbers as compressed planes of their first, second, ... bytes."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpack(packed: bytes, *columns: tuple[type, int]) -> Iterator[np.ndarray]:
    """The columns of ``_pack``, given their types and lengths."""
    width = [np.dtype(kind).itemsize for kind, _ in columns]
    raw = np.frombuffer(pa.decompress(packed, sum(w * n for w, (_, n) in zip(width, columns, strict=True)), codec="zstd"), np.uint8)
    at = 0
    for w, (kind, n) in zip(width, columns, strict=True):
        yield np.ascontiguousarray(raw[at : at + w * n].reshape(w, n).T).view(kind).reshape(n)
        at += w * n


def _joined(parts: list[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
    """Each column of all parts in one piece; the parts are let go column by column."""
    columns = [list(c) for c in zip(*parts, strict=True)]
    parts.clear()
    while columns:
        yield np.concatenate(columns.pop(0))


class _Counter:
    """Counts the word sequences of one block of documents."""

    def __init__(self, longest: int, buckets: int, run: int, bits: int):
        self.longest, self.buckets = longest, buckets
        self.mask = np.uint64((1 << 64) - (1 << (64 - bits)))
        self.bases = mix(np.arange(1, longest + 3, dtype=np.uint64) + np.uint64(1000 * run)) | np.uint64(1)

    def _distinct(self, k: int, hashes, run, lang, total, back) -> tuple[np.ndarray, ...]:
        """Fingerprint, count, second hash and first place of every sequence of k words."""
        m = max(0, len(hashes) - k + 1)
        start = np.flatnonzero(run[:m] == run[k - 1 :][:m]).astype(np.uint32)
        prints = total[start + np.uint32(k)]
        prints -= total[start]
        prints *= back[start]
        prints *= self.bases[0]
        prints += mix(lang + np.uint64(k))[start]
        prints = mix(prints) & self.mask
        check = hashes[start] * self.bases[1]
        for i in range(1, k):
            check += hashes[start + np.uint32(i)] * self.bases[i + 1]
        check = (mix(check) >> np.uint64(56)).astype(np.uint8)
        order = np.argsort(prints, kind="stable")
        prints, check, start = prints[order], check[order], start[order]
        del order
        begin = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
        size = np.diff(np.append(begin, len(prints)))
        # Sequences that only share the fingerprint of another one are listed one by one.
        odd = np.flatnonzero(check != np.repeat(check[begin], size))
        if len(odd):
            size = size - np.bincount(np.searchsorted(begin, odd, "right") - 1, minlength=len(begin))
            begin, size = np.append(begin, odd), np.append(size, np.ones(len(odd), np.int64))
        return prints[begin], size.astype(np.uint32), check[begin], start[begin], np.full(len(begin), k, np.uint8)

    def rows(self, hashes: np.ndarray, run: np.ndarray, first: np.ndarray, keys: np.ndarray, langs: np.ndarray) -> Iterator[tuple]:
        """One packed row for each bucket.

        ``run`` marks pieces of text; document d has the words from ``first[d]`` on.
        """
        n, base = len(hashes), int(self.bases[0])
        powers, back = np.full(n + 1, base, np.uint64), np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        total = np.append(np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers, out=powers)[:-1], dtype=np.uint64))
        np.cumprod(back, out=back)
        del powers
        sizes = np.diff(np.append(first, n))
        some = np.flatnonzero(sizes)
        own, at, lang_of = np.unique(langs[some], return_index=True, return_inverse=True)
        lang = np.repeat(langs, sizes)
        # A sequence of no words occurs at every word: it counts the words of a language.
        found = [(mix(own ^ self.bases[-1]), np.bincount(lang_of, sizes[some]).astype(np.uint32), np.zeros(len(own), np.uint8),
                  first[some][at].astype(np.uint32), np.zeros(len(own), np.uint8))]
        found += [self._distinct(k, hashes, run, lang, total, back) for k in range(1, self.longest + 1)]
        del total, back, lang
        columns = _joined(found)
        prints = next(columns)
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        count, check, place, words = (c[order] for c in columns)
        del order
        bucket = ((prints >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)
        edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        for low, high in itertools.pairwise([*edges.tolist(), len(bucket)]):
            part = slice(low, high)
            doc = np.unique(np.searchsorted(first, place[part], "right") - 1)
            packed = _pack(np.diff(prints[part], prepend=np.uint64(0)), count[part], check[part], place[part], words[part], first[doc].astype(np.uint32), keys[doc])
            yield int(bucket[low]), high - low, len(doc), packed


def _counted(longest: int, buckets: int, run: int, bits: int, block_words: int):
    """Batches of documents (key, own, text) to packed counts."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, held, n, pieces_n = _Counter(longest, buckets, run, bits), [], 0, 0

        def rows() -> pa.RecordBatch:
            out = list(counter.rows(*(np.concatenate(c) for c in zip(*held, strict=True))))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)],
                names=["bucket", "size", "n_docs", "packed"])

        for batch in batches:
            for piece in pieces(batch):
                words, run_of = _tokens(piece.column("text"))
                if len(words.hash) == 0:
                    continue
                held.append((words.hash, run_of + pieces_n, words.first[:-1] + n, *(piece.column(c).to_numpy().view(np.uint64) for c in ("key", "own"))))
                n, pieces_n = n + len(words.hash), int(held[-1][1][-1]) + 1
                if n >= block_words:
                    yield rows()
                    pa.default_memory_pool().release_unused()
                    n = pieces_n = 0
        if held:
            yield rows()

    return blocks


def _frequent(least: int):
    """Adds up one bucket and gives two occurrences of every frequent fingerprint."""

    def summed(parts: list[tuple[np.ndarray, ...]], docs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        prints, count, check, place, words, block = _joined(parts)
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        begin = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
        end = np.append(begin[1:], len(prints))[: len(begin)] - 1
        total = np.add.reduceat(count[order].astype(np.int64), begin) if len(begin) else np.zeros(0, np.int64)
        check = check[order]
        mixed = np.minimum.reduceat(check, begin) != np.maximum.reduceat(check, begin) if len(begin) else np.zeros(0, bool)
        often = (total >= least) | (words[order[begin]] == 0)
        # Of each frequent fingerprint the first occurrence, and the last one if another block has it.
        which = np.concatenate([np.flatnonzero(often), np.flatnonzero(often & (end > begin))])
        own = order[np.concatenate([begin[often], end[often & (end > begin)]])]
        key, at = np.zeros(len(own), np.uint64), np.zeros(len(own), np.int64)
        for i, (first, keys) in enumerate(docs):
            here = np.flatnonzero(block[own] == i)
            doc = np.searchsorted(first, place[own[here]], "right") - 1
            key[here], at[here] = keys[doc], place[own[here]] - first[doc]
        return pa.table({"print": prints[begin[which]].view(np.int64), "words": words[own].astype(np.int32), "n": total[which],
                         "mixed": mixed[which], "key": key.view(np.int64), "at": at})

    def added(bucket: pa.Table) -> pa.Table:
        parts, docs = [], []
        for size, n_docs, packed in zip(*(bucket.column(c) for c in ("size", "n_docs", "packed")), strict=True):
            size, n_docs = size.as_py(), n_docs.as_py()
            steps, *rest, first, keys = _unpack(packed.as_buffer(), (np.uint64, size), (np.uint32, size), (np.uint8, size), (np.uint32, size),
                                                (np.uint8, size), (np.uint32, n_docs), (np.uint64, n_docs))
            parts.append((np.cumsum(steps, dtype=np.uint64), *rest, np.full(size, len(docs), np.uint32)))
            docs.append((first, keys))
        # Fingerprints are sorted in each part, so the bucket is added up range by range to save memory.
        low, high = min(int(p[0][0]) for p in parts), max(int(p[0][-1]) for p in parts)
        edges = np.array([low + (high - low) * i // RANGES for i in range(1, RANGES)], np.uint64)
        cuts = [[0, *np.searchsorted(p[0], edges).tolist(), len(p[0])] for p in parts]
        out = [summed([tuple(c[cut[i] : cut[i + 1]] for c in p) for p, cut in zip(parts, cuts, strict=True)], docs) for i in range(RANGES)]
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(out)

    return added


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases at the places of each document."""
    for batch in batches:
        for piece in pieces(batch):
            words, _ = _tokens(piece.column("text"))
            small = piece.column("text").cast(pa.large_string())
            raw, _ = raw_bytes(small)
            start, end, first = words.start, words.end, words.first
            rows = []
            for d, (lang, places) in enumerate(zip(piece.column("lang").to_pylist(), piece.column("places").to_pylist(), strict=True)):
                for p in places:
                    own = range(first[d] + p["at"], first[d] + p["at"] + p["words"])
                    phrase = b" ".join([raw[start[i] : end[i]].tobytes() for i in own]).translate(_SMALL).decode()
                    rows.append((p["print"], p["words"], p["n"], p["mixed"], lang, phrase))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.string(), pa.string())
            columns = zip(*rows, strict=True) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             names=["print", "words", "n", "mixed", "lang", "phrase"])


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, run: int = 0) -> DataFrame:
    """(lang, words, phrase, n): every sequence of 1 to ``longest`` words with ``least`` occurrences in a language.

    The row with no words holds the number of all word occurrences of its language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text is not null")
    texts = texts.select(F.xxhash64("lang", "text").alias("key"), F.xxhash64("lang").alias("own"), "lang", "text")
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    counted = texts.select("key", "own", "text").mapInArrow(_counted(longest, 1 + size // BUCKET_BYTES, run, BITS, BLOCK_WORDS), _BLOCKS)
    places = counted.groupBy("bucket").applyInArrow(_frequent(least), _PLACES)
    places = places.groupBy("key").agg(F.collect_list(F.struct("print", "words", "n", "mixed", "at")).alias("places"))
    # Copies of a text have one key; they are folded before the shuffle.
    read = texts.groupBy("key").agg(F.first("lang").alias("lang"), F.first("text").alias("text")).join(places, "key")
    phrase = F.struct("lang", "phrase")
    found = read.select("lang", "text", "places").mapInArrow(_read, _PHRASES).groupBy("print", "words").agg(
        F.max("n").alias("n"), F.min(phrase).alias("phrase"), (F.max("mixed") | (F.min(phrase) != F.max(phrase))).alias("shared"))
    found = materialize(found.select("phrase.lang", "words", "phrase.phrase", "n", "shared"))
    sure = found.where("not shared").drop("shared")
    if found.where("shared").isEmpty():
        return sure
    if run + 1 == RUNS:
        raise RuntimeError(f"different phrases still share fingerprints after {RUNS} runs")
    return materialize(sure.union(frequent_phrases(docs, longest, least, run + 1).join(sure, ["lang", "phrase", "words"], "left_anti").select(*sure.columns)))


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language in ``docs`` (text, lang).

    A phrase has 2 to ``longest`` words within one piece of text (up to . , ; : ! ? or a
    line end) and a >= ``least`` occurrences. Its weakest cut into two parts with l and r
    occurrences gives the score, a million times a * a / (l * r) rounded down. Phrases that mostly
    occur inside a longer one are left out. Ties go by occurrences, then alphabetically.
    Null texts have no words, null languages count as ``und``, repeated rows count each
    time, and an empty table gives no rows.
    """
    known = frequent_phrases(docs, longest, least)
    phrases = known.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("list"))
    part = lambda low, size: F.array_join(F.slice("list", low, size), " ")
    key = lambda phrase: F.concat(phrase, F.lit("\n"), F.col("lang"))
    cuts = phrases.select("lang", "phrase", "a", "words", "list", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    sides = cuts.select("lang", "phrase", "a", "cut", F.lit(None).cast("long").alias("own"), F.inline(F.array(
        F.struct(F.lit("l").alias("side"), key(part(F.lit(1), F.col("cut"))).alias("key")),
        F.struct(F.lit("r").alias("side"), key(part(F.col("cut") + 1, F.col("words") - F.col("cut"))).alias("key")))))
    counts = known.where((F.col("words") >= 1) & (F.col("words") < longest)).select(
        "lang", "phrase", F.lit(None).cast("long").alias("a"), F.lit(0).alias("cut"), F.col("n").alias("own"), F.lit("").alias("side"), key(F.col("phrase")).alias("key"))
    # A common word begins many phrases: its count reaches them in several tasks.
    met = join_summary(sides.union(counts), "key", ["phrase", "cut"], {"n": F.max("own")}, "true").where("cut > 0")
    halves = met.groupBy("lang", "phrase", "a", "cut").agg(*[F.max(F.when(F.col("side") == s, F.col("n"))).alias(s) for s in "lr"])
    big = lambda c: F.col(c).cast("decimal(20,0)")
    scored = halves.withColumn("square", F.lit(1_000_000).cast("decimal(7,0)") * (big("a") * big("a"))).withColumn("product", big("l") * big("r"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("square div product").alias("score"), "cut", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda low: F.array_join(F.slice("list", low, size), " "))))
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))
    rows = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slot = F.pmod(F.xxhash64("phrase"), F.lit(SLOTS))
    best = rows.withColumn("slot", slot).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slot").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = known.where("words = 0").select("lang", F.col("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases in the ``documents`` table under ``root``."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
