from tickforge.llm.repeated_spans import cut_repeated_spans, remove_repeated_spans

from .frames import documents, odd_documents

PASSAGE = "The ferry left at nine with few people. Nobody had brought an umbrella that day. Rain came before the lighthouse was out of sight. "


def test_only_later_copies_of_a_passage_go(spark):
    texts = ["Start here. " + PASSAGE + "Own end.", "Something else entirely. " + PASSAGE + "Another end.", "Few people. Nobody had.", "Few people. Nobody had."]
    rows = {r.doc_id: r for r in remove_repeated_spans(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0]
    assert rows[1].text == "Something else entirely. Another end." and rows[1].n_removed == 3
    # Shorter than a run, so they may repeat.
    assert rows[2].text == rows[3].text == texts[2]


def test_a_passage_repeated_within_one_text(spark):
    row = remove_repeated_spans(documents(spark, [PASSAGE + "Between. " + PASSAGE])).first()
    assert row.text == PASSAGE + "Between. "


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark).withColumnRenamed("source", "spans")
    rows = cut_repeated_spans(spark, docs, "").collect()
    assert len(rows) == 10 and rows[0].asDict().keys() == {"doc_id", "text", "lang", "spans", "n_chars"}
    assert [r.text for r in rows if r.doc_id == 4] == [""]
    assert [r.text for r in rows if r.doc_id == 1] == [None]
    assert remove_repeated_spans(docs.limit(0)).count() == 0
