"""Quality rules applied as a short-circuit cascade.

A sample shows what each rule costs and how many documents it rejects. The rules then run
in the order of rejections per cost, and a document stops at the first that rejects it.
The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrays import pieces, runs, words_of

#: About so many documents, chosen by a hash of doc_id, are used to order the rules.
SAMPLE = 2000
RUN = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_WHITE = " \t\n\x0b\x0c\r"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Document:
    """A text with the measures that rules read; each is computed when first asked for."""

    def __init__(self, text: str, n_words: int, word_chars: int, n_symbols: int):
        self.text, self.n_words, self.word_chars, self.n_symbols = text, n_words, word_chars, n_symbols

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.text.split("\n") if x.strip(_WHITE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))


def _many_symbols(d: Document) -> bool:
    return d.n_symbols > 0.3 * d.n_words


def _repeated_lines(d: Document) -> bool:
    return len(d.lines) >= 4 and d.n_dup_lines > 0.3 * len(d.lines)


def _odd_word_length(d: Document) -> bool:
    return not 2 <= d.word_chars / d.n_words <= 15


def _shouting(d: Document) -> bool:
    return sum(map(str.isupper, d.text)) > 0.5 * d.word_chars


def _few_letters(d: Document) -> bool:
    return sum(map(str.isalpha, d.text)) < 0.4 * d.word_chars


def _exclaiming(d: Document) -> bool:
    return d.text.count("!") > 0.5 * d.n_words


def _stuttering(d: Document) -> bool:
    words = d.text.split()
    return sum(map(str.__eq__, words, words[1:])) > 0.3 * d.n_words


#: Rules by name; each tells whether it rejects a document that has at least one word.
RULES: dict[str, Callable[[Document], bool]] = {
    "many_symbols": _many_symbols,
    "repeated_lines": _repeated_lines,
    "odd_word_length": _odd_word_length,
    "shouting": _shouting,
    "few_letters": _few_letters,
    "exclaiming": _exclaiming,
    "stuttering": _stuttering,
}


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of RUN words that occur twice or more."""
    if len(hashes) <= RUN:
        return 0
    _, own, times = np.unique(runs(hashes, RUN), return_inverse=True, return_counts=True)
    first = np.flatnonzero(times[own] > 1)
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + RUN, -1)
    return int((np.cumsum(edge) > 0).sum())


def _measured(piece: pa.RecordBatch) -> Iterator[tuple[Document, int]]:
    """Each text's document and its number of repeated words."""
    words = words_of(piece.column("text"), lower=False)
    total = lambda marks: np.diff(np.append(0, np.cumsum(marks))[words.text_start])
    solid = np.zeros(len(words.raw) + 1, np.int64)
    solid[words.start] += 1
    np.add.at(solid, words.end, -1)
    inside = np.cumsum(solid[:-1]) > 0
    chars = total(inside & ((words.raw & 0xC0) != 0x80)).tolist()
    symbols = total(_SYMBOL[words.raw]).tolist()
    for i, text in enumerate(piece.column("text").to_pylist()):
        own = words.hash[words.first[i] : words.first[i + 1]]
        yield Document(text or "", len(own), chars[i], symbols[i]), _repeated_words(own)


def _base_failed(d: Document, repeated: int) -> bool:
    return d.n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * d.n_words


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Document], bool]] = RULES) -> list[str]:
    """Names of ``rules`` by rejections per second on a sample, the best first; ties by name."""

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for piece in pieces(batch):
                for document, repeated in _measured(piece):
                    if _base_failed(document, repeated):
                        continue
                    for name, rule in rules.items():
                        began = time.perf_counter()
                        rejected[name] += rule(document)
                        seconds[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(rules)), pa.array(list(seconds.values()), pa.float64()), pa.array(list(rejected.values()), pa.int64())],
            names=["rule", "seconds", "rejected"])

    share = min(1.0, SAMPLE / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(F.col("text").cast("string").alias("text"))
    rows = sample.mapInArrow(tried, "rule string, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")).collect()
    rate = {r["rule"]: r["n"] / max(r["s"], 1e-9) for r in rows}
    return sorted(rules, key=lambda name: (-rate.get(name, 0.0), name))


def judge_quality(docs: DataFrame, rules: dict[str, Callable[[Document], bool]] = RULES) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text).

    (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept). A null text counts as empty; texts of fewer than ten words, or with more than a
    fifth of their words in repeated runs, fail before any rule is asked.
    """
    order = order_rules(docs, rules)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                rows = []
                for d, repeated in _measured(piece):
                    failed = _base_failed(d, repeated)
                    kept = not failed and not any(rules[name](d) for name in order)
                    rows.append((d.n_words, d.word_chars, d.n_symbols, d.n_dup_lines, repeated, failed, kept))
                *counts, failed, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(kept)],
                    names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        judged, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"))
