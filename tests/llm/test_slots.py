"""Joining rows with a summary of their key."""

from pyspark.sql import functions as F

from tickforge.llm.slots import join_summary


def test_every_row_gets_the_summary_of_its_key(spark):
    rows = [("often", i) for i in range(500)] + [("twice", 1), ("twice", 1), ("once", 7), (None, 3), (None, 4), ("twice", None)]
    frame = spark.createDataFrame(rows, "key string, id long")
    joined = join_summary(frame, "key", ["id"], {"n": F.count("*"), "low": F.min("id")}, "n > 1")
    assert joined.columns == ["key", "id", "n", "low"]
    found = sorted(map(tuple, joined.collect()), key=str)
    assert found == sorted([("often", i, 500, 0) for i in range(500)] + [("twice", i, 3, 1) for i in (1, 1, None)], key=str)
