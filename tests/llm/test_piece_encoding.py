"""Piece ids and decoded texts against the sentencepiece library."""

import hashlib
import random

from sentencepiece import SentencePieceProcessor

from tickforge.llm import piece_encoding

from .frames import LONG, documents, odd_documents

#: Made-up texts with white space, markers and characters that merging must get right.
TEXTS = ["", " ", "  ", "a", " a", "a ", "  two  spaces  ", "tab\tand\nline\r\n", "▁marked▁word ▁", "</s> <s> <unk> <0x41>", "\0zero",
         "　full width Ａﬁ½", "é \U0001f600\U0001f469‍\U0001f52c", "你好世界" * 50, "x" * 5000, LONG, " " * 333 + "end"]


def random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    letters = "ab  ▁\n\t.eéß中\U0001f600tionTHE123"
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(n)]


def test_ids_and_texts_equal_those_of_the_library():
    path = piece_encoding.model_path()
    model, own = SentencePieceProcessor(model_file=path), piece_encoding.PieceEncoder(path)
    texts = TEXTS + random_texts(3000)
    for text, ids in zip(texts, own.encode(texts), strict=True):
        expected = model.encode(text, add_eos=True)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == expected, text
        assert own.decode(ids) == model.decode(expected), text


def test_ids_of_cut_characters_decode_as_in_the_library():
    path = piece_encoding.model_path()
    model, own = SentencePieceProcessor(model_file=path), piece_encoding.PieceEncoder(path)
    ids = model.encode("\U0001f9ff x")
    for cut in (ids[1:], ids[:3], [0, *ids], [1, *ids, 2]):
        assert own.decode(b"".join(i.to_bytes(4, "little") for i in cut)) == model.decode(cut)


def test_a_full_table_starts_anew(monkeypatch):
    monkeypatch.setattr(piece_encoding, "TABLE", 3)
    own = piece_encoding.PieceEncoder(piece_encoding.model_path())
    texts = random_texts(200)
    assert [own.decode(own.encode([t])[0]) for t in texts] == [t.replace("▁", " ") for t in texts]


def test_digests_of_odd_rows(spark):
    path = piece_encoding.model_path()
    model = SentencePieceProcessor(model_file=path)
    docs = odd_documents(spark).selectExpr("*", "1 as ids", "2 as n_tokens")
    expected = []
    for row in docs.collect():
        ids = model.encode(row.text or "", add_eos=True)
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), model.decode(ids))]
        expected.append((row.doc_id, len(ids), *digest))
    key = lambda row: (row[0] is None, *map(str, row))
    assert sorted(map(tuple, piece_encoding.piece_round_trip(docs, path).collect()), key=key) == sorted(expected, key=key)
    assert piece_encoding.piece_round_trip(docs.limit(0), path).count() == 0


def test_encoded_rows_decode_to_their_texts(spark):
    path = piece_encoding.model_path()
    docs = documents(spark, [t for t in TEXTS if "▁" not in t] + [None])
    back = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs, path), path)
    assert dict(back.collect()) == {r.doc_id: r.text or "" for r in docs.collect()}
