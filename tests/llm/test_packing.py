import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tickforge.llm import bpe
from tickforge.llm.bpe import Encoder, round_trip, vocabulary_path
from tickforge.llm.packing import pack_documents, plan_sequences

from .frames import documents, odd_documents


def test_every_token_lies_in_one_piece(spark):
    docs = odd_documents(spark)
    rows = pack_documents(docs, vocabulary_path(), 128).collect()
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    by = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert by.get(r.sequence_id, 0) == r.offset
        by[r.sequence_id] = r.offset + r.length
    assert max(by.values()) <= 128
    assert pack_documents(docs.limit(0), vocabulary_path()).count() == 0


def test_plan_places_each_length_once_with_little_room_left():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(np.minimum(2048, rng.lognormal(6, 1, 50_000).astype(int) + 1), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    rows = plan_sequences(histogram)
    placed, last = {}, 0
    for length, a, b, sequence, _ in rows:
        assert placed.get(length, 0) == a
        placed[length], last = b, max(last, sequence + b - a)
    assert placed == histogram
    assert (lengths * counts).sum() > 0.99 * 2048 * last


def test_few_pieces_are_combined_by_least_squares():
    # Longest first would pair the pieces of 1000 and leave room in nearly every sequence.
    rows = plan_sequences({1000: 100, 592: 100, 456: 100})
    assert max(sequence + b - a for _, a, b, sequence, _ in rows) == 100


def test_encoding_equals_the_tokenizers_library(spark):
    path = vocabulary_path()
    own, library = Encoder(path), Tokenizer.from_file(path)
    rng = np.random.default_rng(5)
    texts = ["", "  a", "a  ", "a\n\n\nb", "x<|endoftext|> y", "don't we'll", "a" * 3000, "\0 a\0b", "é́ 😀 日本語 ½", "a\r\nb\x85 q"]
    texts += ["".join(rng.choice(list("etaoin shrdlu\n\t'.!19é日"), rng.integers(0, 60))) for _ in range(2000)]
    for text, ids, true in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == true.ids, text
        assert own.decode(ids) == text
    assert round_trip(odd_documents(spark), path).count() == 10
    assert os.path.isfile(path)


def test_ids_stay_the_same_when_the_stores_of_words_are_full(monkeypatch):
    texts = [f"the harbour {i % 7} wakes x{i}y\n{i * i} gulls" for i in range(600)]
    expected = Encoder(vocabulary_path()).encode(texts)
    monkeypatch.setattr(bpe, "CACHE", 50)
    own = Encoder(vocabulary_path())
    assert [own.encode([t])[0] for t in texts] == expected
    assert len(own.cache) <= 50 and len(own.older) <= 50


def test_a_worker_stores_the_ids_of_few_words(monkeypatch):
    monkeypatch.setattr(Encoder, "words", lambda self, words: [b""] * len(words))
    own = Encoder(vocabulary_path())
    for low in range(0, 1_100_000, 50_000):
        own.encode([" ".join(map(str, range(low, low + 50_000)))])
    assert len(own.cache) + len(getattr(own, "older", ())) <= 600_000


def test_merging_whole_texts_gives_the_same_ids_and_stores_no_words():
    own, library = Encoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path())
    rng = np.random.default_rng(7)
    texts = ["", " ", "a  <|endoftext|> \n<|endoftext|><|endoftext|>b", "don't we'll", "a" * 3000, "\0 a\0b", "é́ 😀 日本語 ½", "a\r\nb\x85 q\n\n"]
    texts += ["".join(rng.choice(list("etaoin shrdlu\n\t'.!19é日\x1c\xa0<|>"), rng.integers(0, 60))) for _ in range(2000)]
    for text, true in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(own.merge_text(text), "<u4").tolist() == true.ids, text
    assert not own.cache and not own.older
    gap = "a" + " " * 3_000_000 + "b"
    assert own.merge_text(gap) == own.encode([gap])[0]


def test_pieces_carry_the_checksum_of_their_ids(spark):
    texts = ["The harbour wakes. " * 40, None, "", "gulls <|endoftext|> argue", "x9 \n\n é日本語 " * 30]
    library = Tokenizer.from_file(vocabulary_path())
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    rows = pack_documents(documents(spark, texts), vocabulary_path(), 64).collect()
    assert len(rows) == sum(-(-len(x) // 64) for x in ids)
    for r in rows:
        own = ids[r.doc_id]
        assert (r.doc_tokens, r.ids_crc32) == (len(own), zlib.crc32(own[r.start : r.start + r.length].tobytes()))
