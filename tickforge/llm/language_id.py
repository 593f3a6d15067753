"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are bound into
one vector (the first two rotated, then multiplied), and a text or a language is the sum
of its trigram vectors. A text's language is the profile with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrays import mix, pieces

DIMENSIONS = 1024
UNKNOWN = "und"
#: Trigram vectors held at once.
BLOCK = 4096
#: Bytes of text, and texts, that are worked on at once. Both bound the memory: a letter takes
#: about a hundred bytes on the way, and each text has a count of every trigram held.
PIECE_BYTES, PIECE_TEXTS = 1 << 19, 256
#: How sharply differences of cosines turn into a probability.
SHARPNESS = 25.0

_SPACE, _EDGE = 32, 0
_folded = np.full(0x110000, -1, np.int32)


def _fold(codes: np.ndarray) -> np.ndarray:
    """Lower-case letters; everything else becomes a space, and 0 stays."""
    out = _folded[codes]
    if (out < 0).any():
        for code in np.unique(codes[out < 0]).tolist():
            letter = chr(code)
            _folded[code] = ord(letter.lower()[0]) if letter.isalpha() else code if code == _EDGE else _SPACE
        out = _folded[codes]
    return out


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each trigram: its text and its number; then the distinct trigrams as rows of letters."""
    joined = "".join(f"\0 {(t or '').replace(chr(0), ' ')} " for t in texts)
    letters = _fold(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
    letters = letters[keep].astype(np.int64)
    text = np.cumsum(letters == _EDGE) - 1
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    inside = (a != _EDGE) & (b != _EDGE) & (c != _EDGE)
    number, keys = pd.factorize((a[inside] << 42) | (b[inside] << 21) | c[inside])
    return text[:-2][inside], number, np.stack([keys >> 42, (keys >> 21) & 0x1FFFFF, keys & 0x1FFFFF], axis=1)


def _bundles(group: np.ndarray, number: np.ndarray, letters: np.ndarray, groups: int) -> np.ndarray:
    """Sum of the trigram vectors of each group."""
    out = np.zeros((groups, DIMENSIONS), np.float32)
    alphabet, own = np.unique(letters, return_inverse=True)
    own = own.reshape(letters.shape)
    lanes = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(mix(alphabet.astype(np.uint64) + np.uint64(1))[:, None] + lanes)
    vectors = np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for low in range(0, len(letters), BLOCK):
        a, b, c = own[low : low + BLOCK].T
        bound = (first[a] * second[b] * vectors[c]).astype(np.float32)
        here = (number >= low) & (number < low + len(a))
        counts = np.bincount(group[here] * len(a) + number[here] - low, minlength=groups * len(a))
        out += counts.reshape(groups, len(a)).astype(np.float32) @ bound
    return out


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for piece in pieces(batch, size=PIECE_BYTES, rows=PIECE_TEXTS):
            names, codes = np.unique(np.array(piece.column("lang").to_pylist(), object), return_inverse=True)
            text, number, letters = _trigrams(piece.column("text").to_pylist())
            for name, vector in zip(names, _bundles(codes[text], number, letters, len(names)), strict=True):
                sums[name] = sums.get(name, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["lang", "profile"])


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit profile of every language in ``docs`` (text, lang); rows without text or lang teach nothing.

    Only one vector per language reaches the driver.
    """
    known = docs.where("text is not null and lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    lanes = known.mapInArrow(_summed, "lang string, profile array<double>").select("lang", F.posexplode("profile").alias("lane", "value"))
    rows = lanes.groupBy("lang", "lane").agg(F.sum("value").alias("value")).toPandas()
    profiles = {}
    for name, own in rows.groupby("lang"):
        vector = own.sort_values("lane")["value"].to_numpy()
        if norm := np.linalg.norm(vector):
            profiles[str(name)] = vector / norm
    return profiles


def _table(profiles: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """The languages by name, and their profiles as rows."""
    names = sorted(profiles)
    return names, np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)


def _judged(texts: list[str | None], names: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and cosine of each text."""
    own, number, letters = _trigrams(texts)
    bundles = _bundles(own, number, letters, len(texts))
    size = np.linalg.norm(bundles, axis=1)
    lettered = np.zeros(len(texts), bool)
    lettered[own[(letters != _SPACE).any(axis=1)[number]]] = True
    found = lettered & (len(names) > 0)
    pred, score, cosine = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
    if found.any():
        near = (bundles[found] @ table.T) / np.maximum(size[found], 1e-9)[:, None]
        best = near.argmax(axis=1)
        pred[found] = np.array(names, object)[best]
        cosine[found] = near.max(axis=1)
        score[found] = 1 / np.exp(SHARPNESS * (near - near.max(axis=1)[:, None])).sum(axis=1)
    return pred, score, cosine


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: Column | str = "text", key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score, cosine) for every row of ``docs``.

    ``score`` is the probability of the chosen language among the learned ones. A text
    that is null or has no letter, or any text when nothing was learned, is ``und`` with
    score 0. Equal cosines go to the first name.
    """
    names, table = _table(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, size=PIECE_BYTES, rows=PIECE_TEXTS):
                pred, score, cosine = _judged(piece.column("text").to_pylist(), names, table)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(key), pa.array(pred, pa.string()), pa.array(score), pa.array(cosine)], names=[key, "lang_pred", "score", "cosine"])

    source = docs.select(F.col(key), (F.col(text) if isinstance(text, str) else text).cast("string").alias("text"))
    return source.mapInArrow(predict, f"{key} {docs.schema[key].dataType.simpleString()}, lang_pred string, score double, cosine double")


def language_name(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The language that ``predict_language`` finds, as a column: only the text goes to Python, not the rest of the row."""
    names, table = _table(profiles)

    def name(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            found = [_judged(piece.column("text").to_pylist(), names, table)[0] for piece in pieces(batch, size=PIECE_BYTES, rows=PIECE_TEXTS)]
            yield pa.array([x for own in found for x in own], pa.string())

    # Filters on the column would otherwise work it out a second time.
    return F.arrow_udf(name, "string").asNondeterministic()(text.cast("string"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a third of them (by checksum of doc_id) teaches nothing."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return predict_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents whose language can be told, under the columns of ``docs``.

    Rows without any letter go; a null ``lang`` is filled with the predicted language.
    """
    profiles = learn_profiles(docs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    names = docs.select(row.alias("row"), language_name(F.col("text"), profiles).alias("lang_pred"))
    kept = names.where(F.col("lang_pred") != UNKNOWN)
    return kept.select(*[
        F.coalesce(F.col("row.lang"), F.col("lang_pred")).alias("lang") if c == "lang" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
