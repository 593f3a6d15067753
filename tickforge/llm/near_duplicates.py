"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. Each of several independent trees
sends a document to the node named by its smallest shingle under a random order, so
similar documents meet in some node of some tree. Small nodes are compared exhaustively,
first by compact signatures and then on full shingle sets. Only links that connect
something new leave a node, so a group of n near copies yields at most n - 1 of them.

Links are sought in three passes. The first takes a few trees and compares large nodes in
runs, which joins up most near copies. In the second, every component picks its likeliest
partner in a node, so the parts of a large group find each other. The last pass takes all
trees, where only pairs of different components still matter. Nodes with many documents
outside their largest component branch on further minwise tokens; in the others every such
pair is compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrays import mix, pieces, shingle_set, words_of
from tickforge.llm.components import components
from tickforge.llm.slots import join_summary
from tickforge.llm.tables import written

WORDS = 5
PERCENT = 75
#: Independent trees. Every third one starts with two branches, the others with one.
TREES = 12
#: A node of at most this many documents is compared exhaustively.
NODE_DOCUMENTS = 1000
#: Levels below the root at which a large node may branch again before all its pairs are compared.
LEVELS = 6
#: Bytes of the compact signature; one in this share must agree before sets are compared.
SIGNATURE = 64
ALIKE = 0.53

#: The trees' roots of the first pass, and of the second.
FIRST, SECOND = slice(0, 2), slice(2, 6)
#: Bits of the table that tells which texts a pass needs; it takes 16 MB at most.
NEEDED_BITS = 1 << 27

_ROOTS = [tree for tree in range(TREES) for _ in range(2 if tree % 3 == 0 else 1)]
_ORDERS = mix(np.arange(1, 2 * (len(_ROOTS) + SIGNATURE) + 1, dtype=np.uint64)).reshape(2, -1, 1)


def _minwise(items: np.ndarray) -> np.ndarray:
    """The smallest item hash under each random order."""
    least = np.full(_ORDERS.shape[1], np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 4096):
        hashed = (items[at : at + 4096] ^ _ORDERS[0]) * (_ORDERS[1] | np.uint64(1))
        np.minimum(least, hashed.min(axis=1), out=least)
    return mix(least)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            words = words_of(piece.column("text"))
            rows = []
            for low, high in zip(words.first[:-1], words.first[1:], strict=True):
                items = shingle_set(words.hash[low:high], WORDS)
                if len(items) == 0:
                    rows.append((0, None, None, None))
                    continue
                least = _minwise(items)
                nodes = mix(least[: len(_ROOTS)] + np.arange(len(_ROOTS), dtype=np.uint64))
                same = np.array([items.sum(), np.bitwise_xor.reduce(mix(items ^ _ORDERS[0, 0])), len(items)], np.uint64)
                rows.append((len(items), same.tobytes(), nodes.view(np.int64), (least[len(_ROOTS) :] >> np.uint64(56)).astype(np.uint8).tobytes()))
            size, same, nodes, signature = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array(size, pa.int64()), pa.array(same, pa.binary()),
                pa.array(nodes, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
                names=["doc_id", "n_shingles", "same", "nodes", "signature"])


def _groups(linked, n: int) -> Iterator[list[int]]:
    """Connected groups of two or more of n items; ``linked(i, rest)`` masks those of rest that i links to."""
    rest = np.arange(n)
    while len(rest):
        group, queue, rest = [int(rest[0])], [int(rest[0])], rest[1:]
        while queue and len(rest):
            found = linked(queue.pop(), rest)
            new = rest[found].tolist()
            group += new
            queue += new
            rest = rest[~found]
        if len(group) > 1:
            yield group


class _Signatures:
    """Sizes and signatures of a node's documents, by ascending rep."""

    def __init__(self, node: pa.Table):
        node = node.sort_by("rep")
        self.marks = np.frombuffer(b"".join(node.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        self.size, self.rep, self.component = (node.column(c).to_numpy() for c in ("n_shingles", "rep", "component"))

    def agreement(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Equal signature bytes of document i and those of ``rest``; 0 where they cannot be linked."""
        small, large = np.minimum(self.size[rest], self.size[i]), np.maximum(self.size[rest], self.size[i])
        equal = (self.marks[rest] == self.marks[i]).sum(axis=1)
        return np.where((100 * small >= PERCENT * large) & (equal >= ALIKE * SIGNATURE), equal, 0)

    def teams(self, groups) -> pa.Table:
        """Rows (team, rep) of groups of positions; a team is named by its members."""
        names, members = [], []
        for group in groups:
            own = np.sort(self.rep[group])
            name = mix(own.view(np.uint64) + mix(np.arange(len(own), dtype=np.uint64))).sum(dtype=np.uint64)
            names.append(np.full(len(own), name).view(np.int64))
            members.append(own)
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
        return pa.table({"team": join(names), "rep": join(members)})


def _alike(node: pa.Table) -> pa.Table:
    """Teams of documents whose signatures agree."""
    known = _Signatures(node)
    return known.teams(_groups(lambda i, rest: known.agreement(i, rest) > 0, len(known.rep)))


def _apart(node: pa.Table, best: bool) -> pa.Table:
    """Teams that hold every pair of different components whose signatures agree.

    With ``best`` they hold only the likeliest such pair of each component.
    """
    known = _Signatures(node)
    names, code, count = np.unique(known.component, return_inverse=True, return_counts=True)
    everyone = np.arange(len(code))
    label, top = everyone.copy(), {}

    def unite(members: np.ndarray) -> None:
        old = np.unique(label[members])
        if len(old) > 1:
            label[np.isin(label, old)] = old[0]

    for i in np.flatnonzero(code != count.argmax()):
        equal = known.agreement(i, everyone)
        equal[code == code[i]] = 0
        if best:
            j = int(equal.argmax())
            if equal[j] > top.get(code[i], (0,))[0]:
                top[code[i]] = (equal[j], i, j)
        elif equal.any():
            unite(np.append(np.flatnonzero(equal), i))
    for _, i, j in top.values():
        unite(np.array([i, j]))
    order = np.argsort(label, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(label[order])) + 1)
    return known.teams(part for part in parts if len(part) > 1)


def _likeliest(node: pa.Table) -> pa.Table:
    return _apart(node, True)


def _every(node: pa.Table) -> pa.Table:
    return _apart(node, False)


def _links(team: pa.Table) -> pa.Table:
    """Links found on full shingle sets, as many as connect the team's documents."""
    team = team.combine_chunks().sort_by("rep")
    sets = []
    for batch in team.to_batches():
        for piece in pieces(batch):
            words = words_of(piece.column("text"))
            sets += [shingle_set(words.hash[a:b], WORDS) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    rep, size = team.column("rep").to_numpy(), np.array([len(x) for x in sets])
    names, items = np.unique(np.concatenate(sets), return_inverse=True)
    first, marked = np.append(0, np.cumsum(size)), np.zeros(len(names), np.int32)
    a, b = [], []

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = items[first[i] : first[i + 1]]
        marked[own] = 1
        both = np.add.reduceat(marked[items], first[:-1])[rest]
        marked[own] = 0
        out = 100 * both >= PERCENT * (size[i] + size[rest] - both)
        a.extend([int(rep[i])] * int(out.sum()))
        b.extend(rep[rest[out]].tolist())
        return out

    for _ in _groups(linked, len(rep)):
        pass
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _counted(entries: DataFrame) -> DataFrame:
    """Entries (node, rep) of nodes with company, with the node's size."""
    return written(join_summary(entries, "node", ["rep"], {"size": F.count("*")}, "size > 1"))


def _runs(large: DataFrame) -> DataFrame:
    """Entries of large nodes in runs of about half of NODE_DOCUMENTS that share the node's first member."""
    count = F.ceil(F.col("size") / F.lit(NODE_DOCUMENTS // 2))
    run = large.select(F.xxhash64("node", F.pmod(F.xxhash64("node", "rep"), count)).alias("node"), "rep")
    heads = large.groupBy("node").agg(F.min("rep").alias("rep"), F.max("size").alias("size"))
    lead = heads.select("node", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("run"), "rep")
    return run.union(lead.select(F.xxhash64("node", "run").alias("node"), "rep")).distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """Entries of blocks in which every two members of a node meet, unless both are in its main component.

    A block holds one run of all members and one of those outside the main component.
    """
    half = F.lit(NODE_DOCUMENTS // 2)
    whole = F.col("size") <= NODE_DOCUMENTS
    count = lambda name: F.when(whole, F.lit(1).cast("long")).otherwise(F.ceil(F.col(name) / half))
    dealt = members.select("node", "rep", count("size").alias("runs"), count("others").alias("sides"), (F.col("component") != F.col("main")).alias("other"))
    upto = lambda name: F.sequence(F.lit(0).cast("long"), F.col(name) - 1)
    run, side = F.pmod(F.xxhash64("node", "rep"), F.col("runs")), F.pmod(F.xxhash64("rep", "node"), F.col("sides"))
    as_member = F.transform(upto("sides"), lambda i: F.xxhash64("node", run, i))
    as_other = F.when(F.col("other"), F.transform(upto("runs"), lambda i: F.xxhash64("node", i, side))).otherwise(F.array().cast("array<bigint>"))
    return dealt.select(F.explode(F.array_distinct(F.concat(as_member, as_other))).alias("node"), "rep")


def _mixed(entries: DataFrame, marks: DataFrame) -> DataFrame:
    """Entries of nodes that hold several components, with node size, main component and number of others."""
    known = written(join_summary(written(entries.join(marks.select("rep", "component"), "rep")), "node", ["rep"],
                                     {"main": F.mode("component", True), "size": F.count("*")}, "size > 1"))
    return written(join_summary(known, "node", ["rep"], {"others": F.count_if(F.col("component") != F.col("main"))}, "others > 0"))


def _unsettled(entries: DataFrame, marks: DataFrame) -> DataFrame:
    """Entries of nodes that bring together the different components of all nodes."""
    parts = []
    for level in range(LEVELS + 1):
        members = _mixed(entries, marks)
        if level and members.isEmpty():
            break
        mixed = F.lit(level < LEVELS) & (F.col("size") > NODE_DOCUMENTS) & (F.col("others") > NODE_DOCUMENTS // 2)
        parts.append(_blocks(members.where(~mixed)))
        # Half of the nodes branch twice. A pair at the threshold then keeps 9/8 shared branches a level on
        # average, so its chance to stay together in some branch has a lower bound at any depth.
        pick = lambda salt: (F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(SIGNATURE)) + 1).cast("int")
        child = lambda salt: F.xxhash64("node", pick(salt), F.substring("signature", pick(salt), F.lit(1)))
        twice = F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(2)) == 0
        branches = F.when(twice, F.array_distinct(F.array(child(level), child(level + LEVELS)))).otherwise(F.array(child(level)))
        entries = members.where(mixed).select("node", "rep").join(marks, "rep").select(F.explode(branches).alias("node"), "rep")
    return reduce(DataFrame.union, parts)


def _needed(texts: DataFrame, teams: DataFrame) -> DataFrame:
    """The texts of all team members, and a few others.

    A table of hashed members, of fixed size, goes to the texts, so that most of those
    without a team are never shuffled.
    """
    place = F.pmod(F.xxhash64("rep"), F.lit(NEEDED_BITS)).cast("int")
    page, at = F.shiftright(place, 15), place.bitwiseAND(32767)
    table = teams.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(at.cast("long")).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return texts.withColumn("page", page).join(F.broadcast(table), "page").where(F.getbit(byte, at.bitwiseAND(7)) == 1).select("rep", "text")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents whose shingle sets share 75 % or more of their union are linked;
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks
    that document. Texts that are null or have no word link to nothing. Equal texts
    always link. Rows with a null doc_id take no part in groups and are kept. Repeated
    rows stay repeated.
    """
    signed = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _signed, "doc_id long, n_shingles long, same binary, nodes array<long>, signature binary"))
    sets = signed.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("rep"), F.first("nodes").alias("nodes"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles"))
    sets = written(sets)
    marks = sets.select("rep", "n_shingles", "signature")
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string").alias("text"))

    def compared(entries: DataFrame, marks: DataFrame, propose) -> DataFrame:
        teams = written(entries.join(marks, "rep").groupBy("node").applyInArrow(propose, "team long, rep long").distinct())
        return written(teams.join(_needed(texts, teams), "rep").groupBy("team").applyInArrow(_links, "a long, b long"))

    def nodes(roots: slice) -> DataFrame:
        chosen = F.slice("nodes", roots.start + 1, roots.stop - roots.start)
        return sets.select(F.explode(chosen).alias("node"), "rep")

    def merged(found: DataFrame, links: DataFrame) -> DataFrame:
        if links.isEmpty():
            return found
        return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    def labelled(found: DataFrame) -> DataFrame:
        return written(marks.join(found, marks.rep == found.node, "left").select(*marks.columns, F.coalesce("component", "rep").alias("component")))

    entries = _counted(nodes(FIRST))
    whole = F.col("size") <= NODE_DOCUMENTS
    found = components(compared(entries.where(whole).select("node", "rep").union(_runs(entries.where(~whole))),
                                marks.withColumn("component", F.col("rep")), _alike))
    known = labelled(found)
    run = F.pmod(F.xxhash64("node", "rep"), F.ceil(F.col("size") / F.lit(NODE_DOCUMENTS)))
    found = merged(found, compared(_mixed(nodes(SECOND), known).select(F.xxhash64("node", run).alias("node"), "rep"), known, _likeliest))
    known = labelled(found)
    found = merged(found, compared(_unsettled(nodes(slice(0, len(_ROOTS))), known), known, _every))

    # Copies of a text have no component of their own; the smallest doc_id among them has, or is it.
    rows = signed.select("doc_id", "n_shingles", "same")
    grouped = F.col("same").isNotNull() & F.col("doc_id").isNotNull()
    own = rows.where(grouped).join(found, F.col("doc_id") == found.node, "left").select(*rows.columns, F.coalesce("component", "doc_id").alias("own"))
    joined = join_summary(own, "same", ["doc_id"], {"component_id": F.min("own")}, "true").select("doc_id", "n_shingles", "component_id")
    joined = joined.union(rows.where(~grouped).select("doc_id", "n_shingles", "doc_id"))
    return joined.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller doc_id; all columns stay."""
    groups = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_repeat")).distinct()
    return docs.join(groups, docs.doc_id == groups._repeat, "left_anti")
