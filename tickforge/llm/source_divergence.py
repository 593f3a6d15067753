"""How far the word use of every source lies from other sources and from its language.

The terms of a language are numbered, and every source counts them in segment trees: a
leaf is a count, and an inner node is the pair of its halves. Equal subtrees share one
node, so the many stretches of terms that a source never uses cost nothing. Two sources
are compared by walking both trees at once from their roots; a pair of nodes that comes
up several times is priced once.

Terms are dealt to segments of bounded width, sources to blocks of bounded size. One task
holds the trees of two blocks over one segment, and the prices of segments are summed up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.sources.store import materialize

#: Documents of its language that hold a kept term at least.
DOCUMENTS = 30
#: What is added to every count, and the whole that shares of a group are measured in.
PRIOR = 5
WHOLE = 1_000_000_000
#: Terms that are reported for every group.
TOP = 50
#: Terms in a segment and sources in a block, on average.
SEGMENT = 1 << 14
BLOCK = 10
#: Counts that a worker gathers before it passes them on.
GATHERED = 400_000

# Runs of letters and of all characters beyond ASCII; only A-Z become small.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by lang and source; the empty term counts documents."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(docs), pa.string()), pa.array([source] * len(docs), pa.string()),
                pa.array([t.decode() for t in docs], pa.string()), pa.array([n[t] for t in docs], pa.int64()),
                pa.array(list(docs.values()), pa.int64())], names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source")), strict=True):
            terms = text.encode().translate(_LETTERS).split()
            n, docs = counts[lang, source]
            n.update(terms)
            docs.update({b"", *terms})
        if sum(len(docs) for _, docs in counts.values()) > GATHERED:
            yield from rows()
    yield from rows()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + PRIOR) / (total + PRIOR * terms)), exact for counts of any size."""
    values, at = np.unique(counts, return_inverse=True)
    return np.array([1 + WHOLE * (int(c) + PRIOR) // (total + PRIOR * terms) for c in values], np.int64)[at]


class Forest:
    """Segment trees of several rows of counts whose equal subtrees share nodes.

    ``leaves`` holds the distinct counts. Level k of ``inner`` lists nodes as pairs of node
    numbers of the level below (the leaves for level 0). ``roots`` has one node per row.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((counts.shape[0], width), -1, np.int64)
        padded[:, : counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.inner: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            pairs = (nodes[:, ::2].astype(np.int64) << 32) | nodes[:, 1::2]
            known, nodes = np.unique(pairs, return_inverse=True)
            nodes = nodes.reshape(pairs.shape)
            self.inner.append(np.stack([known >> 32, known & 0xFFFFFFFF], axis=1))
        self.roots = nodes[:, 0]

    def distance(self, a: int, b: int, price) -> int:
        """Sum over all leaves of ``price(left counts, right counts)`` for the trees of rows a and b."""
        left, right = np.array([self.roots[a]]), np.array([self.roots[b]])
        visited = []
        for level in reversed(self.inner):
            pairs = np.concatenate([(level[left, side] << 32) | level[right, side] for side in (0, 1)])
            known, at = np.unique(pairs, return_inverse=True)
            visited.append(at.reshape(2, -1))
            left, right = known >> 32, known & 0xFFFFFFFF
        value = price(self.leaves[left], self.leaves[right])
        for at in reversed(visited):
            value = value[at[0]] + value[at[1]]
        return int(value[0])


def _entries(lists: pa.ChunkedArray | pa.Array, *names: str) -> tuple[np.ndarray, ...]:
    """The row of every entry of a column of lists, and the named fields of the entries."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    flat = pc.list_flatten(whole)
    return pc.list_parent_indices(whole).to_numpy(), *(flat.field(name).to_numpy() for name in names)


def _apart(block: pa.Table) -> pa.Table:
    """Distances over one segment between the sources of two blocks, in both directions."""
    rows = block.select(["source", "low", "high", "side", "total", "terms", "width"]).to_pylist()
    at, id_, n = _entries(block.column("counts"), "id", "n")
    counts = np.zeros((len(rows), rows[0]["width"]), np.int64)
    counts[at, id_] = n
    forest, found = Forest(counts), []
    for i, one in enumerate(rows):
        for j, other in enumerate(rows):
            if i >= j if one["low"] == one["high"] else one["side"] >= other["side"]:
                continue

            def price(a: np.ndarray, b: np.ndarray, one=one, other=other) -> np.ndarray:
                apart, real = np.zeros(len(a), np.int64), a >= 0
                apart[real] = np.abs(shares(a[real], one["total"], one["terms"]) - shares(b[real], other["total"], other["terms"]))
                return apart

            value = forest.distance(i, j, price)
            found += [(one["source"], other["source"], value), (other["source"], one["source"], value)]
    source, item, value = zip(*found, strict=True) if found else ((), (), ())
    return pa.table({"lang": pa.array([block.column("lang")[0].as_py()] * len(found), pa.string()), "source": pa.array(source, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def _prominent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each source and segment whose shares exceed those in the language most."""
    for batch in batches:
        at, id_, n, whole = _entries(batch.column("counts"), "id", "n", "whole")
        edges = np.searchsorted(at, np.arange(batch.num_rows + 1))
        rows, ids, values = [], [], []
        for i, row in enumerate(batch.select(["total", "terms", "lang_total"]).to_pylist()):
            own = slice(edges[i], edges[i + 1])
            if edges[i] == edges[i + 1]:
                continue
            more = shares(n[own], row["total"], row["terms"]) - shares(whole[own], row["lang_total"], row["terms"])
            best = np.lexsort((id_[own], -more))[:TOP]
            best = best[more[best] > 0]
            rows.append(np.full(len(best), i))
            ids.append(id_[own][best])
            values.append(more[best])
        join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
        taken = join(rows)
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(taken) for c in ("lang", "source", "segment")), join(ids), join(values)],
                                         names=["lang", "source", "segment", "id", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of ``docs`` (text, lang, source).

    Part ``pair``: the distance to every other source of the language, in parts of WHOLE
    summed over the language's kept terms. Part ``term``: the TOP terms whose share is
    larger than in the language as a whole. Ranks start at 1 for the largest value; ties
    go by ``item``. Null columns count as empty texts, and repeated rows as documents of
    their own. A group without terms is still compared; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = materialize(texts.mapInArrow(_counted, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = materialize(counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("whole"), F.sum("docs").alias("docs")).where(F.col("docs") >= DOCUMENTS))
    groups = counts.where("term = ''").select("lang", "source")
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(
        kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("whole").alias("lang_total")), "lang", "left").na.fill(0)
    langs = langs.select("*", F.greatest(F.lit(1), F.ceil(F.col("terms") / SEGMENT)).alias("segments"), F.ceil(F.col("sources") / BLOCK).alias("blocks"))
    dealt = kept.join(langs.select("lang", "segments"), "lang").withColumn("segment", F.pmod(F.xxhash64("term"), F.col("segments")))
    numbered = materialize(dealt.select("lang", "term", "segment", "whole", (
        F.row_number().over(Window.partitionBy("lang", "segment").orderBy("term")).cast("long") - 1).alias("id")))
    placed = counts.select("lang", "source", "term", "n").join(numbered, ["lang", "term"]).groupBy("lang", "source", "segment").agg(
        F.sum("n").alias("part"), F.collect_list(F.struct("id", "n", "whole")).alias("counts"))
    placed = materialize(placed)
    widths = numbered.groupBy("lang", "segment").agg(F.count("*").alias("width"))
    totals = placed.groupBy("lang", "source").agg(F.sum("part").alias("total"))
    trees = groups.join(langs, "lang").join(totals, ["lang", "source"], "left").withColumn(
        "segment", F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1))).join(
        widths, ["lang", "segment"], "left").join(placed.drop("part"), ["lang", "source", "segment"], "left").na.fill(0, ["total", "width"])

    term = trees.select("lang", "source", "segment", "total", "terms", "lang_total", "counts").mapInArrow(
        _prominent, "lang string, source string, segment long, id long, value long")
    term = term.join(numbered, ["lang", "segment", "id"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    # Every block meets every other one and itself; ``side`` tells the two apart.
    own = F.pmod(F.xxhash64("source"), F.col("blocks"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), (own > other).cast("int").alias("side")))
    blocks = trees.select("lang", "source", "segment", "total", "terms", "width", "counts", F.inline(meetings))
    pair = blocks.groupBy("lang", "segment", "low", "high").applyInArrow(_apart, "lang string, source string, item string, value long")
    pair = pair.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows: rows.withColumn("rank", rank)
    return ranked(pair).union(ranked(term).where(F.col("rank") <= TOP))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of all sources in the ``documents`` table under ``root``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
