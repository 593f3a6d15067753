import random

from tickforge.llm import near_duplicates as module
from tickforge.llm.components import components
from tickforge.llm.near_duplicates import keep_one_of_each, near_duplicates

from .frames import documents, odd_documents


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "one two", "ONE two", "a b c d e f", "a b c d e f"]
    for _ in range(25):
        own = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 90))]
        for _ in range(rng.randrange(1, 6)):
            copy = list(own)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(brute_force(texts)))
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[r.doc_id])) for r in rows)


def test_pairs_stay_together_in_large_nodes(spark, monkeypatch):
    monkeypatch.setattr(module, "NODE_DOCUMENTS", 8)
    # Texts from one template share 72 % of their shingles with all others and 79 % with their copy.
    rng = random.Random(5)
    template, texts = [f"head{i}" for i in range(180)], []
    for _ in range(150):
        own = [f"w{rng.randrange(10**6)}" for _ in range(34)]
        copy = [f"x{rng.randrange(10**6)}" if i in (2, 8, 14, 20, 26) else w for i, w in enumerate(own)]
        texts += [" ".join(template + own), " ".join(template + copy)]
    rows = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert rows == {i: i - i % 2 for i in range(300)}


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = near_duplicates(docs).collect()
    assert len(rows) == 10
    assert {r.component_id for r in rows if r.doc_id in (3, 4)} == {3}
    assert all(r.kept for r in rows if r.doc_id in (1, 2, 5, None))
    assert near_duplicates(docs.limit(0)).count() == 0
    assert keep_one_of_each(spark, docs, "").count() == 9


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}
