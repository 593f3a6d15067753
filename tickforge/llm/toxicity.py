"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens that separate toxic from clean documents get their log-odds under a Dirichlet
prior; every other token costs a little. One linear scan finds all maximal segments of a
text, and the theory of extreme values tells which of them are higher than chance would
make them in a text of that length. Their summed excess becomes a probability by a
logistic curve fitted on labelled documents that taught no token.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: At most about so many labelled documents teach the model; chosen by a hash of doc_id.
LABELLED = 40_000
#: Strength of the prior in documents, and the log-likelihood ratio that a token must reach.
PRIOR = 10.0
EVIDENCE = 16.0
#: What a token without log-odds of its own costs a segment.
COST = 0.05
#: Letters of a word's beginning that stand in for words too rare to judge.
STEM = 4
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each word and each stem; the empty token counts all words."""
    counts = Counter(), Counter()

    def rows() -> pa.RecordBatch:
        tokens = list(counts[0] | counts[1])
        out = pa.RecordBatch.from_arrays(
            [pa.array(tokens, pa.string()), *(pa.array([c[t] for t in tokens], pa.int64()) for c in counts)], names=["token", "clean", "toxic"])
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            found = _WORD.findall((text or "").lower())
            words = set(found)
            counts[toxic][""] += len(found)
            counts[toxic].update(words)
            counts[toxic].update({w[:STEM] + "*" for w in words if len(w) > STEM})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield rows()
    yield rows()


def segments(scores: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence.

    ``scores`` gives the position and score of the tokens that have log-odds; each token
    between them costs COST. Linear in the number of entries.
    """
    # First, last, total before, total after, and the nearest earlier segment that begins lower.
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, None
    for at, score in scores:
        total -= COST * (at - before - 1) if before is not None else 0.0
        before = at
        low, total = total, total + score
        if score <= 0:
            continue
        first, high, k = at, total, len(found) - 1
        while k >= 0 and found[k][2] >= low:
            k = found[k][4]
        while k >= 0 and found[k][3] < high:
            first, low, k, end = found[k][0], found[k][2], found[k][4], k
            del found[end:]
        found.append((first, at, low, high, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


class ToxicityModel:
    """Log-odds by token, the decay of chance scores, and the logistic curve."""

    def __init__(self, odds: dict[str, float], decay: float, curve: tuple[float, float] = (-2.0, 1.0)):
        self.odds, self.decay, self.curve = odds, decay, curve

    def excess(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed excess over chance, and the passages (first word, last word, excess)."""
        words = _WORD.findall((text or "").lower())
        odds = self.odds
        if not odds:
            return 0.0, []
        hits = [(i, s) for i, w in enumerate(words) if (s := odds.get(w) or odds.get(w[:STEM] + "*" if len(w) > STEM else w))]
        chance = math.log(max(len(words), 1))
        found = [(a, b, self.decay * s - chance) for a, b, s in segments(hits)] if hits else []
        found = [x for x in found if x[2] > 0]
        return sum(x[2] for x in found), found

    def probability(self, excess: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.curve[0] + self.curve[1] * math.log1p(excess)))))


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive solution of sum(share * exp(decay * score)) = 1 over tokens of clean text."""
    rest = max(0.0, 1 - share.sum())
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        above = (share * np.exp(np.minimum(middle * scores, 500))).sum() + rest * math.exp(-middle * COST) > 1
        low, high = (low, middle) if above else (middle, high)
    return low


def _logistic(x: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method on counted values, with a weak pull to 0."""
    a = np.stack([np.ones(len(x)), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        gradient = a.T @ (toxic - n * p) - 0.1 * beta
        beta += np.clip(np.linalg.solve((a * (n * p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), gradient), -3, 3)
    return float(beta[0]), float(max(beta[1], 0.0))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    Three quarters of the labelled documents teach tokens, the rest the curve. Repeated rows
    count each time. Of several labels of a document the largest counts; null labels teach nothing. Without toxic or
    without clean documents every text gets the same low probability.
    """
    own = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = min(1.0, LABELLED / max(1, own.count()))
    own = own.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(drawn * 1_000_000)).withColumnRenamed("doc_id", "labelled")
    # The labels that are drawn number about LABELLED, however large the tables are.
    rows = docs.join(F.broadcast(own), F.col("doc_id") == F.col("labelled")).select(
        F.col("text").cast("string").alias("text"), "toxic", (F.pmod(F.xxhash64("labelled", F.lit(1)), F.lit(4)) == 0).alias("curve"))
    teach = rows.where("not curve")
    n = {r["toxic"]: r["n"] for r in teach.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic_n, clean_n = n.get(1, 0), n.get(0, 0)
    if not toxic_n or not clean_n:
        return ToxicityModel({}, 1.0)
    counts = teach.select("text", "toxic").mapInArrow(_counted, "token string, clean long, toxic long")
    both = counts.groupBy("token").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 3")
    prior = F.lit(PRIOR) * (F.col("clean") + F.col("toxic")) / (toxic_n + clean_n)
    odds = lambda c, total: F.log((F.col(c) + prior) / (total + PRIOR - F.col(c) - prior))
    share = toxic_n / (toxic_n + clean_n)
    part = lambda c, own: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / ((F.col("clean") + F.col("toxic")) * own))).otherwise(0.0)
    apart = both.where("token <> ''").select("token", "clean", (odds("toxic", toxic_n) - odds("clean", clean_n)).alias("odds"),
                        (2 * (part("toxic", share) + part("clean", 1 - share))).alias("evidence"))
    lexicon = apart.where((F.abs("odds") > 1) & (F.col("evidence") > EVIDENCE)).toPandas()
    if not (lexicon.odds > 0).any():
        return ToxicityModel({}, 1.0)
    odds = dict(zip(lexicon.token, lexicon.odds.astype(float), strict=True))
    # Toxic tokens seldom repeat in clean texts: documents that hold one stand for its occurrences.
    words = both.where("token = ''").select("clean").first()
    model = ToxicityModel(odds, _decay(lexicon.odds.to_numpy(), (lexicon.clean.to_numpy() + 0.5) / max(words.clean if words else 0, clean_n + 1)))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excess = [round(math.log1p(model.excess(t)[0]), 2) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(excess, pa.float64()), batch.column("toxic")], names=["x", "toxic"])

    curve = rows.where("curve").select("text", "toxic").mapInArrow(measured, "x double, toxic int").groupBy("x").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas().sort_values("x")
    if len(curve):
        model.curve = _logistic(*(curve[c].to_numpy(float) for c in ("x", "toxic", "n")))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) for every row; passages are code-point ranges with their excess over chance.

    Null and empty texts have no passage and the lowest score. Repeated rows stay repeated
    and score alike, and an empty table gives no rows.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, passages = [], []
            for text in batch.column("text").to_pylist():
                total, found = model.excess(text)
                score.append(model.probability(total))
                at = [m.span() for m in _WORD.finditer(text)] if found else []
                passages.append([{"start": at[min(a, len(at) - 1)][0], "end": at[min(b, len(at) - 1)][1], "excess": x} for a, b, x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score, pa.float64()), pa.array(passages, pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64()), ("excess", pa.float64())])))], names=["doc_id", "score", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scored, f"doc_id {kind}, score double, passages array<struct<start:bigint,end:bigint,excess:double>>")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a quarter of them (by checksum of doc_id) teaches nothing."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
