"""SentencePiece encoding and decoding through a table of distinct marked words.

No piece of the model holds a white-space marker after another character, so no merge
crosses the beginning of a marked word (its markers and the characters up to the next
one). Each worker therefore segments every distinct marked word once, keeps its ids in a
table, and joins them back by position. The table stays with the worker because one for
the whole corpus would have to shuffle every word of every text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickforge.llm.arrays import pieces

MODEL = "piece_bpe_32k.model"
#: Marked words whose ids a Python worker keeps, and the longest one that it keeps.
TABLE = 500_000
LONGEST = 64

_MARKER = "▁"
_MARKED = re.compile(" +[^ ]*")
#: Text that any normalisation other than none would change.
_PROBE = " ﬁ　Ａ  ½ á "


class PieceEncoder:
    """A SentencePiece BPE model that takes texts as they are and marks their beginning."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(_MARKER in name.lstrip(_MARKER) for name in names) or self.model.decode(self.model.encode(_PROBE)) != _PROBE:
            raise ValueError(f"{path}: pieces cross white-space markers, or texts are normalised")
        self.end = self.model.eos_id()
        self.number = [str(i) for i in range(len(names))]
        self.bytes = [self._bytes_of(i, name) for i, name in enumerate(names)]
        self.table: dict[str, bytes] = {}

    def _bytes_of(self, i: int, name: str) -> bytes | None:
        """What a piece stands for in a decoded text; None if only the model can tell."""
        if self.model.is_control(i):
            return b""
        if self.model.is_byte(i):
            return bytes([int(name[3:-1], 16)])
        return None if self.model.is_unknown(i) else name.replace(_MARKER, " ").encode()

    def segment(self, words: list[str]) -> list[bytes]:
        """Ids of marked words, written with spaces for markers, as little-endian 32-bit integers."""
        # The model marks the beginning itself, but gives an empty text no ids at all.
        ids = self.model.encode([w[1:] for w in words], num_threads=1)
        alone = [self.model.piece_to_id(_MARKER)]
        return [np.array(own if len(w) > 1 else alone, "<i4").tobytes() for w, own in zip(words, ids, strict=True)]

    def encode(self, texts: list[str], end: bool = True) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers, with the end id if ``end``."""
        forms = [_MARKED.findall(" " + text.replace(_MARKER, " ")) if text else [] for text in texts]
        known = self.table
        if new := list({word for own in forms for word in own if word not in known}):
            found = dict(zip(new, self.segment(new), strict=True))
            kept = {word: ids for word, ids in found.items() if len(word) <= LONGEST}
            self.table = known | kept if len(known) + len(kept) <= TABLE else kept
            known = known | found
        last = np.array([self.end], "<i4").tobytes() if end else b""
        return [b"".join([known[word] for word in own]) + last for own in forms]

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` returns them."""
        own = np.frombuffer(ids, "<i4").tolist()
        try:
            text = b"".join([self.bytes[i] for i in own]).decode()
        except (TypeError, UnicodeDecodeError):
            return self.model.decode(own)
        return text[1:] if text[:1] == " " else text


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, read once in each Python process."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def _texts(docs: DataFrame) -> tuple[DataFrame, str]:
    return docs.select("doc_id", F.col("text").cast("string").alias("text")), docs.schema["doc_id"].dataType.simpleString()


def encode_pieces(docs: DataFrame, path: str, end: bool = True) -> DataFrame:
    """(doc_id, ids) for every row; a null or empty text has no id but the end.

    Repeated rows stay repeated, and other columns of ``docs`` are not read.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for piece in pieces(batch):
                ids = [np.frombuffer(x, "<i4") for x in encoder.encode([t or "" for t in piece.column("text").to_pylist()], end)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    texts, kind = _texts(docs)
    return texts.mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, text) of rows (doc_id, ids); null ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            texts = [encoder.decode(np.array(ids or [], "<i4").tobytes()) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")).mapInArrow(
        decoded, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def piece_round_trip(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every text's ids, the end id included.

    ``ids_sha256`` is taken over the decimal ids, separated by spaces. A null text counts
    as empty; repeated rows stay repeated and get equal digests.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for piece in pieces(batch):
                ids = encoder.encode([t or "" for t in piece.column("text").to_pylist()])
                listed = (" ".join([encoder.number[i] for i in np.frombuffer(x, "<i4").tolist()]) for x in ids)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in listed], pa.string()),
                    pa.array([hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts, kind = _texts(docs)
    return texts.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the piece model in TOKENIZER_DIR."""
    return piece_round_trip(spark.read.parquet(f"{root}/documents.parquet"), model_path())
