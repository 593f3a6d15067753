"""Phrases against a plain count over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickforge.llm import phrase_mining as pm

from .frames import SCHEMA, odd_documents


def expected(rows: list[tuple[str | None, str | None]], longest: int, least: int, covered: int, top: int) -> set[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - max(k, 1) + 1))
    out = set()
    for lang, f in counts.items():
        chosen = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        found = []
        for p in chosen:
            a = f[p]
            if any(inside(p, q) and 100 * f[q] >= covered * a for q in chosen):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, f[()], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def corpus(seed: int = 11) -> list[tuple[str | None, str | None]]:
    draw = random.Random(seed)
    words = ["New", "york", "city", "the", "of", "über", "中文", "a-b", "x"] + [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(500):
        parts = draw.choices(words, weights=[9] * 9 + [1] * 60, k=draw.randrange(90))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "\x1c", "\xa0 "]) for w in parts)
        texts.append((text.replace("the of", "the of New York"), draw.choice(["en", "en", "de", None])))
    return texts + texts[:100] + [("", "en"), (None, "en"), ("one", "fr"), ("\x0b\x0c", None)]


def report(docs, *args) -> set[tuple]:
    rows = [tuple(r) for r in pm.mine_phrases(docs, *args).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("longest, least, covered, top", [(3, 10, 50, 2000), (4, 3, 80, 40)])
def test_equals_a_plain_count(spark, monkeypatch, longest, least, covered, top):
    monkeypatch.setattr(pm, "BLOCK_WORDS", 2000)
    monkeypatch.setattr(pm, "BUCKET_BYTES", 20_000)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, lang, None, 0) for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert report(docs, longest, least, covered, top) == expected(rows, longest, least, covered, top)


def test_phrases_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    """Short fingerprints make many sequences collide, in one block and across blocks."""
    rows = corpus(5)
    docs = spark.createDataFrame([(i, t, lang, None, 0) for i, (t, lang) in enumerate(rows)], SCHEMA).coalesce(1)
    runs = []
    counted = pm._counted
    monkeypatch.setattr(pm, "_counted", lambda longest, buckets, run, *rest: runs.append(run) or counted(longest, buckets, run, *rest))
    monkeypatch.setattr(pm, "BITS", 22)
    monkeypatch.setattr(pm, "BLOCK_WORDS", 3000)
    assert report(docs) == expected(rows, 3, 10, 50, 2000)
    assert len(runs) > 1


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark).selectExpr("*", "1 as key", "2 as n", "3 as words", "4 as bucket")
    assert report(docs) == expected([(r.text, r.lang) for r in docs.collect()], 3, 10, 50, 2000)
    assert report(docs.limit(0)) == set()
    assert report(docs.where("text is null")) == set()
