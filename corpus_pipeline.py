"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame. ``run`` writes what a stage
returns as Parquet in the cluster's shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.llm.language_id import keep_known_languages
from tickforge.llm.near_duplicates import keep_one_of_each
from tickforge.llm.packing import pack_stage
from tickforge.llm.personal_data import mask_personal_data
from tickforge.llm.repeated_spans import cut_repeated_spans
from tickforge.sources.store import new_location

STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("repeated_spans", cut_repeated_spans),
    ("personal_data", mask_personal_data),
    ("packing", pack_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        folder = new_location(spark, name)
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
