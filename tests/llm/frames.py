"""Small document tables that the tests of this folder share. All texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "Every morning the old harbour wakes slowly and the gulls begin to argue over bread. " * 400


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = "en") -> DataFrame:
    return spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, a repeated key."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, LONG, "en", "a", len(LONG)), (3, LONG, "en", "a", len(LONG)),
            (4, LONG, None, None, None), (5, " \n\t ", "en", "b", 4), (None, "A text without a key, long enough to count here.", "en", None, 1),
            (6, "short", "en", "b", 5), (6, "another text under the same key as before", "de", "b", 3), (7, "12345 !!! é😀", "fr", "c", 12)]
    return spark.createDataFrame(rows, SCHEMA)
