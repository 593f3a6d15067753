import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickforge.llm.arrays import mix
from tickforge.llm.language_id import _summed, keep_known_languages, learn_profiles, predict_language
from tickforge.llm.language_model import _answer_pairs, _count_pairs, _packed, _unpacked, discounts, score_documents
from tickforge.llm.toxicity import COST, learn_toxicity, score_toxicity, segments

from .frames import documents, odd_documents

WORDS = {"en": "the and that with from house water morning people never", "de": "der und nicht mit haus wasser morgen leute immer schon"}


def texts_of(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS[lang].split()) for _ in range(12)) for _ in range(n)]


def test_language_of_unseen_texts(spark):
    train = documents(spark, texts_of("en", 30, 1)).union(documents(spark, texts_of("de", 30, 2), "de"))
    profiles = learn_profiles(train)
    for lang in WORDS:
        rows = predict_language(documents(spark, texts_of(lang, 20, 3)), profiles).collect()
        assert {r.lang_pred for r in rows} == {lang} and all(0.5 < r.score <= 1 for r in rows)
    odd = predict_language(odd_documents(spark), profiles).collect()
    assert len(odd) == 10 and {r.lang_pred for r in odd if r.doc_id in (1, 2, 5)} == {"und"}
    assert predict_language(train, {}).where("lang_pred <> 'und'").count() == 0
    assert keep_known_languages(spark, odd_documents(spark), "").count() == 7
    assert keep_known_languages(spark, train.limit(0), "").count() == 0


def test_learning_languages_takes_little_memory():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=3000)) for _ in range(340)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 340})
    tracemalloc.start()
    sums = next(_summed(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums.num_rows == 1 and peak < 60e6


def test_stage_names_the_languages_that_prediction_finds(spark):
    train = documents(spark, texts_of("en", 30, 1)).union(documents(spark, texts_of("de", 30, 2), "de"))
    new = documents(spark, texts_of("en", 700, 3) + texts_of("de", 700, 4) + [None, "12 !", "der"], None).withColumn("doc_id", F.col("doc_id") + 1000)
    both = train.union(new)
    expected = {r.doc_id: r.lang_pred for r in predict_language(new, learn_profiles(both)).collect() if r.lang_pred != "und"}
    kept = keep_known_languages(spark, both, "").where("doc_id >= 1000").collect()
    assert len(kept) == 1401 and {r.doc_id: r.lang for r in kept} == expected


def test_segments_equal_an_exhaustive_search():
    rng = random.Random(6)
    for _ in range(200):
        scores = [(i, rng.uniform(-2, 2)) for i in range(25) if rng.random() < 0.6]
        dense = np.full(26, -COST)
        for i, s in scores:
            dense[i] = s
        total = np.append(0, np.cumsum(dense))
        best = max((total[b + 1] - total[a] for a in range(25) for b in range(a, 25)), default=0)
        found = segments(scores)
        assert math.isclose(max((x[2] for x in found), default=0), max(best, 0), abs_tol=1e-9) or best <= 0
        assert all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def test_toxic_words_are_learned(spark):
    clean, toxic = texts_of("en", 400, 7), [t + " blockhead nitwit" for t in texts_of("en", 200, 8)]
    docs = documents(spark, clean + toxic)
    labels = docs.select("doc_id", (F.col("doc_id") >= 400).cast("int").alias("toxic"))
    model = learn_toxicity(docs, labels)
    rows = score_toxicity(documents(spark, ["a nitwit and a blockhead", "the water and the house", "", None]), model).orderBy("doc_id").collect()
    assert rows[0].score > 0.5 > 0.3 > rows[1].score == rows[2].score == rows[3].score
    assert rows[0].passages and not rows[1].passages
    none = score_toxicity(odd_documents(spark), learn_toxicity(docs, labels.where("toxic = 0")))
    assert none.count() == 10 and none.select("score").distinct().count() == 1


def test_backoff_probabilities_sum_to_one():
    rng = np.random.default_rng(8)
    word_counts = np.append(rng.integers(1, 200, 300), 0).astype(np.uint32)  # the last is any unknown word
    times = np.where(rng.random(301) < 0.3, rng.integers(1, 9, 301), 0).astype(np.uint32)
    times[-1] = 0
    second = mix(np.arange(10, 311, dtype=np.uint64)).view(np.uint8).reshape(-1, 8)[:, 3:]
    request = {"block": 0, "part": 0, "first": mix(np.array([5], np.uint64)), "runs": np.array([301], np.uint32), "first_counts": times.sum(keepdims=True, dtype=np.uint32),
               "first_frequent": np.array([False]), "second": second, "times": times, "word_counts": word_counts, "tokens": int(word_counts.sum()), "types": 300}
    table = pa.Table.from_pylist([{k: _packed(v) if isinstance(v, np.ndarray) else v for k, v in request.items()}])
    chance = _unpacked(_answer_pairs(table, _count_pairs(table))["value"].to_pylist(), np.float32)[0]
    assert (chance > 0).all() and math.isclose(chance.sum(dtype=float), 1, abs_tol=1e-5)


def test_scores_of_texts(spark):
    docs = documents(spark, ["a b a c", "a b d", "c a b", "b b a"] * 3 + ["a b", "b a d"]).withColumn("train", F.col("doc_id") < 12)
    rows = {r.doc_id: r for r in score_documents(docs).collect()}
    assert rows[12].score > rows[13].score and rows[12].n_tokens == 3 and rows[12].train_tokens == 51
    assert score_documents(docs.limit(0)).count() == 0
    odd = score_documents(odd_documents(spark).withColumn("train", F.lit(None).cast("boolean"))).collect()
    assert len(odd) == 10 and all(r.train_tokens == 0 and r.base_score == 0 for r in odd)


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(40)) for _ in range(120)]
    docs = documents(spark, texts).withColumn("train", F.col("doc_id") % 5 > 0)
    before, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            scores.append({r.doc_id: r.score for r in score_documents(docs).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-5) for i in range(120))


def test_discounts_follow_good_and_turing():
    counts = np.repeat([1, 2, 3, 4, 5, 6, 9], [1000, 300, 140, 80, 50, 35, 10])
    common = 6 * 35 / 1000
    assert math.isclose(discounts(counts)[1], (2 * 300 / 1000 - common) / (1 - common))
    assert discounts(np.array([9, 9]))[6] == 1
