"""Maximal scoring segments against an exhaustive search, and their cost for many tokens."""

import random
import time

import pytest

from tickforge.llm import toxicity

from .frames import documents


def exhaustive(scores: list[float]) -> list[tuple[int, int]]:
    """Maximal segments by their definition: take the best run (the shortest of equals), then go on beside it."""
    if not scores:
        return []
    best = max(((sum(scores[a : b + 1]), a - b, -a) for a in range(len(scores)) for b in range(a, len(scores))))
    if best[0] <= 0:
        return []
    a = -best[2]
    b = a - best[1]
    return exhaustive(scores[:a]) + [(a, b)] + [(x + b + 1, y + b + 1) for x, y in exhaustive(scores[b + 1 :])]


def test_all_segments_equal_an_exhaustive_search():
    draw = random.Random(2)
    for _ in range(400):
        # Uneven numbers keep sums of different runs apart.
        scores = [draw.choice([-3, -2, -1, 1, 2, 3]) * (1 + draw.random() / 7) for _ in range(draw.randrange(14))]
        assert [(a, b) for a, b, _ in toxicity.segments(list(enumerate(scores)))] == exhaustive(scores)


def test_twice_the_tokens_take_about_twice_the_time():
    def seconds(n: int) -> float:
        scores = [(3 * i, 1.0 if i % 2 else -1.0 - i / n) for i in range(n)]
        begin = time.process_time()
        toxicity.segments(scores)
        return time.process_time() - begin

    assert min(seconds(160_000) for _ in range(3)) < 8 * min(seconds(40_000) for _ in range(3))


@pytest.mark.parametrize("rows", [0, 3])
def test_tables_without_lessons_score_low(spark, rows):
    docs = documents(spark, ["one text", None, "one text"]).limit(rows)
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, toxic int").limit(rows)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert len(scored) == rows and all(0 <= r.score < toxicity.THRESHOLD and r.passages == [] for r in scored)
