"""Divergence of sources against a plain count over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickforge.llm import source_divergence as sd

from .frames import SCHEMA, odd_documents


def expected(rows: list[tuple[str | None, str | None, str | None]], documents: int) -> set[tuple]:
    """All rows of the report, from (text, lang, source)."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= documents]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for source, c in groups.items():
            whole = sum(c[t] for t in kept)
            share[source] = {t: 1 + 10**9 * (c[t] + 5) // (whole + 5 * len(kept)) for t in kept}
        for source in groups:
            if source is None:
                continue
            pair = [(-sum(abs(share[source][t] - share[s][t]) for t in kept), s.encode(), s) for s in groups if s not in (None, source)]
            term = [(share[None][t] - share[source][t], t.encode(), t) for t in kept if groups[source][t] and share[source][t] > share[None][t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:50])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def report(docs) -> set[tuple]:
    rows = [tuple(r) for r in sd.source_divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("segment, block", [(1 << 14, 10), (16, 2)])
def test_equals_a_plain_count(spark, monkeypatch, segment, block):
    monkeypatch.setattr(sd, "SEGMENT", segment)
    monkeypatch.setattr(sd, "BLOCK", block)
    monkeypatch.setattr(sd, "GATHERED", 100)
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "über", "x", "中", "Ä") for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(80))) + " don't stop-2 me", draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "d", "é", None]))
            for _ in range(400)]
    rows += [("", "en", "silent"), (None, "en", "null"), ("rare words only", "fr", "a"), ("rare", "fr", "b"), ("alone", "xx", "a")]
    docs = spark.createDataFrame([(i, t, lang, source, 0) for i, (t, lang, source) in enumerate(rows)], SCHEMA)
    assert report(docs) == expected(rows, sd.DOCUMENTS)


def test_odd_rows_repeated_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    docs = docs.unionByName(docs).unionByName(docs).selectExpr("*", "'x' as term", "1 as n", "2 as segment", "3 as counts")
    docs = docs.unionByName(docs).unionByName(docs).unionByName(docs).unionByName(docs)
    assert report(docs) == expected([(r.text, r.lang, r.source) for r in docs.collect()], sd.DOCUMENTS)
    assert report(docs.limit(0)) == set()


def test_shares_are_exact_beyond_64_bits():
    counts = np.array([0, 7 * 10**17, 3], np.int64)
    assert sd.shares(counts, 10**18, 3).tolist() == [1 + 10**9 * (int(c) + 5) // (10**18 + 15) for c in counts]


def test_equal_subtrees_share_nodes():
    counts = np.zeros((2, 1024), np.int64)
    counts[1, 5] = 3
    forest = sd.Forest(counts)
    assert [len(level) for level in forest.inner] == [2] * 10
    priced = []
    assert forest.distance(0, 1, lambda a, b: priced.append(len(a)) or np.abs(a - b)) == 3
    assert priced == [2]
