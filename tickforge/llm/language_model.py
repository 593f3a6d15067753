"""A bigram language model with Katz backoff over the words of a corpus.

The counts live in tables partitioned by word hash and are never gathered. Documents
travel in compressed blocks. A block asks each partition about its distinct words, then
about its distinct word pairs, together with how often its training documents hold them;
a partition sums up the counts of all blocks and answers each one in the order it asked.

A pair seen in training gets its Good-Turing discounted share. Any other gets the share of
its second word alone, times the backoff weight that makes the probabilities after the
first word sum to 1 exactly. Discounts come from the counts of counts of all pairs, which
the partitions sum up before they answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrays import PIECE_BYTES, mix, pieces, words_of

#: Text in one block.
BLOCK_BYTES = 8 * PIECE_BYTES
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Words with at least this share of all tokens (a hundred at most) spread the pairs after them over all partitions.
FREQUENT = 0.01

#: Partitions of the count tables for each shuffle partition.
TABLES = 3

START, END = mix(np.array([1, 2], np.uint64))
_ANSWER = "block long, part int, kind int, value binary, tokens long, types long, frequent binary"


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, equal places of all its numbers together."""
    if len(values) == 0:
        return b""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(packed: list[bytes], kind: type | list) -> list[np.ndarray]:
    """The arrays that ``_packed`` made, in order."""
    width, out = np.dtype(kind).itemsize, []
    for data in packed:
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data) if data else b"", np.uint8)
        out.append(np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).reshape(-1))
    return out


def _blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, data): documents of a task in compressed runs of about BLOCK_BYTES of text."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for piece in held:
                writer.write_batch(piece)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "data"])

    for batch in batches:
        for piece in pieces(batch):
            held.append(piece)
            size += piece.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


class _Block:
    """The documents of a block as numbers into its sorted distinct words."""

    def __init__(self, data: bytes):
        self.docs, hashes, sizes, self.train = [], [], [], []
        with pa.ipc.open_stream(data) as reader:
            for piece in reader:
                words = words_of(piece.column("text"))
                ends = words.first[1:]
                hashes.append(np.insert(words.hash, ends, END))
                sizes.append(np.diff(words.first) + 1)
                self.docs.append(piece.column("doc_id"))
                self.train.append(piece.column("train").to_numpy(zero_copy_only=False))
        self.size, train = np.concatenate(sizes), np.concatenate(self.train)
        self.train = train
        self.words, self.token = np.unique(np.append(np.concatenate(hashes), START), return_inverse=True)
        start, self.token = self.token[-1], self.token[:-1]
        self.doc = np.repeat(np.arange(len(self.size)), self.size)
        self.counts = np.bincount(self.token, weights=train[self.doc], minlength=len(self.words)).astype(np.uint32)
        self.context = np.append(start, self.token[:-1])
        self.context[np.cumsum(self.size)[:-1]] = start

    def per_document(self, value: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, weights=value, minlength=len(self.size))


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partitions by ranges of the hash, so that sorted hashes lie in the order of partitions."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _known(answers: pa.Table) -> tuple[np.ndarray, int, int]:
    """From the answers about words: the count of each, all training tokens, all distinct ones."""
    own = answers.filter(pa.compute.equal(answers["kind"], 1)).sort_by("part")
    counts = np.concatenate(_unpacked(own["value"].to_pylist(), np.uint32)).astype(np.int64)
    return counts, sum(own["tokens"].to_pylist()), sum(own["types"].to_pylist())


class _Pairs:
    """Distinct word pairs of a block, sorted by partition, first and second word."""

    def __init__(self, block: _Block, counts: np.ndarray, tokens: int, parts: int):
        n = len(block.words)
        keys, self.number = np.unique(block.context * n + block.token, return_inverse=True)
        self.first, self.second = keys // n, keys % n
        self.times = np.bincount(self.number, weights=block.train[block.doc], minlength=len(keys)).astype(np.uint32)
        # Every text has one start and one end.
        self.context_counts = counts.copy()
        self.context_counts[np.searchsorted(block.words, START)] = counts[np.searchsorted(block.words, END)]
        self.frequent = self.context_counts >= max(1.0, FREQUENT * tokens)
        by = np.where(self.frequent[self.first], self.second, self.first)
        self.part = _part(block.words[by], parts)
        self.order = np.lexsort((self.second, self.first, self.part))
        self.cuts = np.searchsorted(self.part[self.order], np.arange(parts + 1))


def _answer_words(requests: pa.Table) -> pa.Table:
    keys = _unpacked(requests["words"].to_pylist(), np.uint64)
    times = np.concatenate(_unpacked(requests["times"].to_pylist(), np.uint32))
    _, number = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(number, weights=times).astype(np.uint32) if len(number) else np.zeros(0, np.uint32)
    ends = np.cumsum([len(k) for k in keys])
    each = counts[number]
    n = requests.num_rows
    return pa.table({
        "block": requests["block"], "part": requests["part"], "kind": pa.array([1] * n, pa.int32()),
        "value": pa.array([_packed(each[e - len(k) : e]) for k, e in zip(keys, ends, strict=True)], pa.binary()),
        "tokens": pa.array([int(counts.sum())] * n, pa.int64()), "types": pa.array([int((counts > 0).sum())] * n, pa.int64()),
        "frequent": pa.nulls(n, pa.binary())})


def discounts(counts: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Katz's factors for counts 0 to DISCOUNTED, and 1 for all above, from the counts of all pairs.

    ``pairs`` tells how many pairs have each count; without it every count stands for one.
    Where the counts of counts are too thin for Good and Turing's estimate, half a count
    is taken off.
    """
    many = np.bincount(np.minimum(counts, DISCOUNTED + 2), weights=pairs, minlength=DISCOUNTED + 3).astype(float)
    out = np.ones(DISCOUNTED + 2)
    common = (DISCOUNTED + 1) * many[DISCOUNTED + 1] / many[1] if many[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        plain = (r - 0.5) / r
        turing = (r + 1) * many[r + 1] / (r * many[r]) if many[r] else 0.0
        factor = (turing - common) / (1 - common) if common < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else plain
    return out


def _distinct_pairs(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Sums up equal pairs of all requests.

    Returns the distinct first words, the number of each asked first word among them, and for
    the distinct pairs the number of the first word, one place in the requests and the count;
    last, the number of each asked pair.
    """
    column = lambda name, kind: np.concatenate(_unpacked(requests[name].to_pylist(), kind))
    short = column("second", "V5").view(np.uint8).reshape(-1, 5)
    second = np.zeros((len(short), 8), np.uint8)
    second[:, 3:] = short
    second = second.view(np.uint64).ravel()
    contexts, own = np.unique(column("first", np.uint64), return_inverse=True)
    context = np.repeat(own, column("runs", np.uint32))
    order = np.lexsort((second, context))
    new = np.append(True, (np.diff(context[order]) != 0) | (np.diff(second[order]) != 0))[: len(order)]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    counts = np.bincount(number, weights=column("times", np.uint32)).astype(np.int64) if len(number) else np.zeros(0, np.int64)
    return contexts, own, context[order[new]], order[new], counts, number


def _count_pairs(requests: pa.Table) -> pa.Table:
    """How many distinct pairs of a partition have each count that the discounts depend on."""
    counts = _distinct_pairs(requests)[4]
    many = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    return pa.table({"count": pa.array(range(1, DISCOUNTED + 2), pa.int64()), "pairs": pa.array(many, pa.int64())})


def _answer_pairs(requests: pa.Table, totals: pa.Table) -> pa.Table:
    """Probabilities of the asked pairs, and what frequent first words still need.

    ``totals`` has the counts of counts of all partitions.

    For an unseen pair behind a frequent word the answer is the second word's own share,
    negated; the backoff weight follows from the sums that all partitions send along.
    """
    column = lambda name, kind: np.concatenate(_unpacked(requests[name].to_pylist(), kind))
    word_count = column("word_counts", np.uint32).astype(float)
    tokens, types = requests["tokens"][0].as_py(), requests["types"][0].as_py()
    share = (word_count + 0.5) / (tokens + 0.5 * (types + 1))

    contexts, own, behind, at, counts, number = _distinct_pairs(requests)
    context_count, frequent = np.zeros(len(contexts)), np.zeros(len(contexts), bool)
    context_count[own] = column("first_counts", np.uint32)
    frequent[own] = column("first_frequent", np.bool_)
    alone = share[at]

    seen = counts > 0
    kept = discounts(totals["count"].to_numpy(), totals["pairs"].to_numpy())[np.minimum(counts, DISCOUNTED + 1)] * counts / np.maximum(context_count[behind], 1)
    kept[~seen] = 0
    mass = np.bincount(behind, weights=kept, minlength=len(contexts))
    covered = np.bincount(behind, weights=np.where(seen, alone, 0), minlength=len(contexts))
    # A first word whose followers are all too common for a discount still leaves room for one more.
    most = np.where(frequent, np.inf, 1 - 1 / (context_count + 2))
    squeeze = np.minimum(1, most / np.maximum(mass, 1e-300))
    weight = (1 - mass * squeeze) / np.maximum(1 - covered, 1e-12)
    value = np.where(seen, kept * squeeze[behind], np.where(frequent[behind], -alone, weight[behind] * alone)).astype(np.float32)[number]
    sums = np.zeros(int(frequent.sum()), [("word", np.uint64), ("mass", float), ("covered", float)])
    sums["word"], sums["mass"], sums["covered"] = contexts[frequent], mass[frequent], covered[frequent]

    sizes = list(map(len, _unpacked(requests["second"].to_pylist(), "V5")))
    ends, n = np.cumsum(sizes), requests.num_rows
    return pa.table({
        "block": requests["block"], "part": requests["part"], "kind": pa.array([2] * n, pa.int32()),
        "value": pa.array([_packed(value[e - s : e]) for s, e in zip(sizes, ends, strict=True)], pa.binary()),
        "tokens": pa.nulls(n, pa.int64()), "types": pa.nulls(n, pa.int64()), "frequent": pa.array([sums.tobytes()] * n, pa.binary())})


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, train) by a model of the rows with ``train``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score). Tokens are the
    words, with A-Z as a-z, and one end per text; a null text has only the end.
    ``base_score`` uses single words with half a count added, ``score`` is the log10
    probability of the text under the pair model. Without training rows both are 0.
    """
    parts = TABLES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce("train", F.lit(False)).alias("train")).mapInArrow(_blocked, "block long, data binary")

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                block = _Block(data.as_buffer())
                cuts = np.searchsorted(_part(block.words, parts), np.arange(parts + 1))
                spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array([number] * parts, pa.int64()), pa.array(range(parts), pa.int32()),
                    pa.array([_packed(block.words[a:b]) for a, b in spans], pa.binary()),
                    pa.array([_packed(block.counts[a:b]) for a, b in spans], pa.binary())], names=["block", "part", "words", "times"])

    def ask_pairs(own: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(own["data"][0].as_buffer())
        counts, tokens, types = _known(answers)
        pairs = _Pairs(block, counts, tokens, parts)
        rows = []
        for part, (a, b) in enumerate(zip(pairs.cuts[:-1], pairs.cuts[1:], strict=True)):
            at = pairs.order[a:b]
            first = pairs.first[at]
            begin = np.flatnonzero(np.append(True, np.diff(first) != 0)[: len(first)])
            word = first[begin]
            rows.append({
                "block": own["block"][0].as_py(), "part": part, "first": _packed(block.words[word]),
                "runs": _packed(np.diff(np.append(begin, len(first))).astype(np.uint32)),
                "first_counts": _packed(pairs.context_counts[word].astype(np.uint32)), "first_frequent": _packed(pairs.frequent[word]),
                "second": _packed(block.words[pairs.second[at]].view(np.uint8).reshape(-1, 8)[:, 3:]),
                "times": _packed(pairs.times[at]), "word_counts": _packed(counts[pairs.second[at]].astype(np.uint32)), "tokens": tokens, "types": types})
        return pa.Table.from_pylist(rows, pa.schema([
            ("block", pa.int64()), ("part", pa.int32()), *((c, pa.binary()) for c in ("first", "runs", "first_counts", "first_frequent", "second", "times", "word_counts")),
            ("tokens", pa.int64()), ("types", pa.int64())]))

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(own["data"][0].as_buffer())
        counts, tokens, types = _known(answers)
        pairs = _Pairs(block, counts, tokens, parts)
        told = answers.filter(pa.compute.equal(answers["kind"], 2)).sort_by("part")
        chance = np.empty(len(pairs.order))
        chance[pairs.order] = np.concatenate(_unpacked(told["value"].to_pylist(), np.float32))
        sums = np.frombuffer(b"".join(told["frequent"].to_pylist()), [("word", np.uint64), ("mass", float), ("covered", float)])
        word, number = np.unique(sums["word"], return_inverse=True)
        weight = np.ones(len(block.words))
        if len(word):
            left = 1 - np.bincount(number, weights=sums["mass"])
            at = np.minimum(np.searchsorted(block.words, word), len(block.words) - 1)
            here = block.words[at] == word
            weight[at[here]] = (np.maximum(left, 1e-12) / np.maximum(1 - np.bincount(number, weights=sums["covered"]), 1e-12))[here]
        chance = np.where(chance < 0, -chance * weight[pairs.first], chance)
        each = counts[block.token]
        return pa.table({
            "doc_id": pa.chunked_array(block.docs), "n_tokens": pa.array(block.size, pa.int64()),
            "n_known": pa.array(block.per_document(each > 0).astype(np.int64)), "train_tokens": pa.array(np.full(len(block.size), tokens), pa.int64()),
            "base_score": pa.array(block.per_document(np.log10((each + 0.5) / (tokens + 0.5 * (types + 1))))),
            "score": pa.array(block.per_document(np.log10(np.maximum(chance, 1e-300))[pairs.number]))})

    words = blocks.mapInArrow(ask_words, "block long, part int, words binary, times binary").groupBy("part").applyInArrow(_answer_words, _ANSWER)
    asked = blocks.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        ask_pairs, "block long, part int, first binary, runs binary, first_counts binary, first_frequent binary, second binary, times binary, word_counts binary, tokens long, types long")
    totals = asked.groupBy("part").applyInArrow(_count_pairs, "count long, pairs long").groupBy("count").agg(F.sum("pairs").alias("pairs"))
    told = totals.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "count", "pairs")
    answers = words.union(asked.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(_answer_pairs, _ANSWER))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of them (by checksum of doc_id) teaches nothing."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = score_documents(docs.select("doc_id", "text", (~held_out).alias("train")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
