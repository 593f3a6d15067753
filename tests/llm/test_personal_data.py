import hashlib
import random
import re

from tickforge.llm.personal_data import find_personal_data, mask_personal_data

from .frames import documents, odd_documents

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(FORMATS.items()) for m in re.finditer(p, text) if valid(k, m.group())]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_formats_equal_a_plain_search(spark):
    # Made-up fragments that nearly or really form addresses and numbers.
    parts = ["a", "b1", ".", "@", "+", "1", " ", "-", "(", ")", "255", "256", "é😀", "4111 1111 1111 1111", "x@y.zz", "+49 30 1234567", "10.0.0.1", "_"]
    rng = random.Random(2)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(1500)]
    for row in find_personal_data(documents(spark, texts)).collect():
        assert row.base_sha256 == hashlib.sha256(expected(texts[row.doc_id]).encode()).hexdigest(), texts[row.doc_id]


def test_contexts_teach_unseen_identifiers(spark):
    # Made-up card numbers; the last one fails its check digit and is known by its context alone.
    cards = ["4111111111111111", "4012888888881881", "5555555555554444", "5105105105105100", "378282246310005", "6011111111111117"]
    texts = [f"payment card: {c} was noted" for c in cards] + ["payment card: 4111111111111112 was noted", "room 4111111111111112345678 is free"]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert rows[6].spans == "card:14:30" and rows[6].n_card == 0
    assert rows[7].spans == ""
    masked = {r.doc_id: r.text for r in mask_personal_data(spark, documents(spark, texts), "").collect()}
    assert masked[0] == masked[6] == "payment card: <CARD> was noted" and masked[7] == texts[7]


def test_contexts_teach_whole_spaced_numbers_and_addresses(spark):
    # Made-up identifiers; the last of each kind breaks its format and is known by its context alone.
    known = {
        "phone:": [f"+1 (743) 555-38{i}4" for i in range(6)] + ["(743) 555-3824"],
        "card:": ["4111 1111 1111 1111", "4012 8888 8888 1881", "5555 5555 5555 4444", "5105 1051 0510 5100", "3782 822463 10005", "6011 1111 1111 1117", "4111 1111 1111 1112"],
        "mail:": [f"{name}@example.com" for name in ("ann", "bob", "cleo", "dan", "eve", "finn")] + ["gil@localhost"],
    }
    texts = [f"{context} {value} was noted" for context, values in known.items() for value in values]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark, documents(spark, texts), "").collect()}
    for i, (context, kind) in enumerate([("phone:", "PHONE"), ("card:", "CARD"), ("mail:", "EMAIL")]):
        assert {masked[7 * i + k] for k in range(7)} == {f"{context} <{kind}> was noted"}


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    assert find_personal_data(docs).count() == 10
    assert mask_personal_data(spark, docs, "").count() == 10
    assert find_personal_data(docs.limit(0)).count() == 0
