import hashlib
import random

from tickforge.llm.fingerprints import compare_edited, fingerprint, within_radius
from tickforge.llm.quality import judge_quality

from .frames import documents, odd_documents


def test_clean_text_stays_and_junk_goes(spark):
    rng = random.Random(1)
    clean = " ".join(rng.choice(["stone", "river", "walks", "quiet", "under", "bridge", "evening"]) + str(i)[:0] for i in range(60)) + "."
    texts = [clean, clean.upper(), "### ".join(clean.split()), "too short", "again and again and " * 20, None]
    rows = {r.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    assert [rows[i].kept for i in range(6)] == [True, False, False, False, False, False]
    assert rows[4].n_repeat_words == 80 and rows[4].base_failed and rows[2].n_symbols == 177


def test_measures_of_odd_rows(spark):
    rows = judge_quality(odd_documents(spark)).collect()
    assert len(rows) == 10 and all(r.n_words == 0 and r.base_failed for r in rows if r.doc_id in (1, 2, 5))
    assert judge_quality(odd_documents(spark).limit(0)).count() == 0


def test_edited_text_takes_the_start_of_the_next_document(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(900)}é" for _ in range(rng.randrange(0, 80))) for _ in range(300)]
    rows = {r.doc_id: r for r in compare_edited(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        n = len(text) // 3
        edited = text[: len(text) - n] + texts[i - 1][:n]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert sum(r.near_edited > r.near_next for r in rows.values()) > 280
    assert compare_edited(odd_documents(spark)).count() == 10
    assert compare_edited(odd_documents(spark).limit(0)).count() == 0


def test_search_finds_all_fingerprints_within_the_radius(spark):
    rng = random.Random(3)
    prints = []
    for _ in range(30):
        base = rng.getrandbits(256)
        for flips in range(0, 12, 2):
            prints.append(base ^ sum(1 << b for b in rng.sample(range(256), flips)))
    table = spark.createDataFrame([(f"{p:064x}",) for p in prints], "fingerprint string")
    found = {(int(r["query"], 16), int(r.fingerprint, 16)) for r in within_radius(table, table).collect()}
    assert found == {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 7}
    assert fingerprint(documents(spark, ["same text here", "same text here"])).select("fingerprint").distinct().count() == 1
