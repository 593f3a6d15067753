"""Byte-pair encoding and decoding by speculation.

Greedy longest match proposes tokens for a word. They are exactly the tokens that merging
would give if every adjacent pair is compatible: no merge across their border comes before
the merges that build them. All new pairs are checked at once; only words with a failing
pair are merged step by step.

Jobs that need the ids for a moment only can have each text merged by ``tiktoken`` instead:
the ids are the same, and no word is stored.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import json
import operator
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrays import pieces

VOCABULARY = "byte_bpe_50k.json"
#: Word forms in each of the two stores of ids that a Python worker keeps, also between tasks.
CACHE = 300_000

_NEVER = 1 << 40
_SECOND = operator.itemgetter(1)

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same words, without going back over what letters, digits and signs have matched.
_SPLIT_ONCE = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: White space, besides the space and the line end, and the marker of the quick cut.
_RARE = "\0\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_DOUBLE = ["  ", " \n", "\n ", "\n\n"]


def _plain(text: str) -> bool:
    """Whether words begin exactly at spaces and around line ends: no rare or long white space."""
    if any(c in text for c in _RARE):
        return False
    pairs = [p for p in _DOUBLE if p in text]
    return not pairs or not (text[-2:] in pairs or any(p + c in text for p in pairs for c in " \n"))


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """A byte-level BPE vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        # Tokens are numbered by the merge that makes them; single bytes come first.
        number = {letter: b for letter, b in letters.items()}
        self.left, self.right = np.arange(256 + len(pairs)), np.arange(256 + len(pairs))
        for i, (a, b) in enumerate(pairs):
            self.left[256 + i], self.right[256 + i] = number[a], number[b]
            number[a + b] = 256 + i
        self.merge = {(int(a), int(b)): 256 + i for i, (a, b) in enumerate(zip(self.left[256:], self.right[256:], strict=True))}
        keys = (self.left[256:] << 32) | self.right[256:]
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.id = np.zeros(256 + len(pairs), np.uint32)
        self.bytes = [b""] * (max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        self.token: dict[bytes, int] = {}
        for name, n in number.items():
            raw = bytes(letters[c] for c in name)
            self.id[n] = vocab[name]
            self.bytes[vocab[name]] = raw
            self.token[raw] = n
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in self.special.items():
            self.bytes[i] = text.encode()
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # When the first is full it becomes the second, from which forms in use come back.
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # A token that merging its own bytes would not give must not be proposed.
        whole = self._check(self.left[256:], self.right[256:], np.arange(256, 256 + len(pairs)))
        for n in np.flatnonzero(~whole) + 256:
            self.token.pop(next(k for k, v in self.token.items() if v == n))
        self.matcher = ahocorasick.Automaton()
        for raw, n in self.token.items():
            self.matcher.add_word(raw.decode("latin-1"), n)
        self.matcher.make_automaton()

    def _check(self, a: np.ndarray, b: np.ndarray, below: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge across each border comes before those that build its two tokens.

        ``below`` bounds the merges that count, for pairs that do merge in the end.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        limit = np.full(len(a), _NEVER, np.int64) if below is None else below.astype(np.int64)
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = (x << 32) | y
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            early = (self.keys[at] == key) & (256 + self.order[at] < limit[live])
            good[live[early]] = False
            open_ = ~early & ((x >= 256) | (y >= 256))
            live, x, y = live[open_], x[open_], y[open_]
            # Undo the later of the two merges: the border then lies between earlier tokens.
            undo = x > y
            limit[live] = np.where(undo, x, y + 1)
            a[live] = np.where(undo, self.right[x], x)
            b[live] = np.where(undo, y, self.left[y])
        return good

    def _merged(self, word: bytes) -> list[int]:
        """Exact merging, earliest merge first and from the left, in n log n steps."""
        tokens, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = [(m, i, a, b) for i, (a, b) in enumerate(zip(tokens, tokens[1:], strict=False)) if (m := self.merge.get((a, b)))]
        heapq.heapify(heap)
        while heap:
            m, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = m, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
                if n := self.merge.get((m, tokens[after[i]])):
                    heapq.heappush(heap, (n, i, m, tokens[after[i]]))
            if (h := before[i]) >= 0 and (n := self.merge.get((tokens[h], m))):
                heapq.heappush(heap, (n, h, tokens[h], m))
        return [t for t in tokens if t >= 0]

    def _merged_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many short words at once: tokens in order, and how many each word has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        token = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        word = np.repeat(np.arange(len(words)), size)
        last = np.append(word[1:] != word[:-1], True)
        merge = self._merge_of(token, np.append(token[1:], 0))
        merge[last] = _NEVER
        done_token, done_word = [], []
        while len(token):
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(merge, begin)
            length = np.diff(np.append(begin, len(word)))
            over = np.repeat(least == _NEVER, length)
            done_token.append(token[over])
            done_word.append(word[over])
            # The first place of each word where its earliest merge applies.
            hit = np.flatnonzero(~over & (merge == np.repeat(least, length)))
            hit = hit[np.append(True, word[hit][1:] != word[hit][:-1])] if len(hit) else hit
            token[hit], last[hit] = merge[hit], last[hit + 1]
            keep = ~over
            keep[hit + 1] = False
            place = np.cumsum(keep) - 1
            token, word, last, merge, hit = token[keep], word[keep], last[keep], merge[keep], place[hit]
            for at in (hit, hit[hit > 0] - 1):
                merge[at] = np.where(last[at], _NEVER, self._merge_of(token[at], token[np.minimum(at + 1, len(token) - 1)]))
        token, word = np.concatenate(done_token), np.concatenate(done_word)
        return token[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge of each pair of tokens, or _NEVER."""
        key = (a << 32) | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, 256 + self.order[at], _NEVER)

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each word (a piece of the split pattern) as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        # Byte 255 is in no UTF-8 text; between words it comes back as a token of its own.
        raw = [w.encode() for w in words]
        joined = b"\xff".join(raw).decode("latin-1")
        flat = np.fromiter(map(_SECOND, self.matcher.iter_long(joined)), np.int64)
        border = flat == 255
        word, flat = np.cumsum(border)[~border], flat[~border]
        size = np.bincount(word, minlength=len(words))
        inside = np.flatnonzero(word[1:] == word[:-1])
        borders, number = np.unique((flat[inside] << 32) | flat[inside + 1], return_inverse=True)
        good = self._check(borders >> 32, borders & 0xFFFFFFFF)[number]
        failed = np.unique(word[inside[~good]])
        ids = self.id[flat].astype("<u4").tobytes()
        end = 4 * np.cumsum(size)
        out = [ids[b - a : b] for a, b in zip((4 * size).tolist(), end.tolist(), strict=True)]
        short = [i for i in failed.tolist() if len(raw[i]) <= 64]
        if short:
            flat, size = self._merged_together([raw[i] for i in short])
            ids, end = self.id[flat].astype("<u4").tobytes(), 4 * np.cumsum(size)
            for i, a, b in zip(short, (4 * size).tolist(), end.tolist(), strict=True):
                out[i] = ids[b - a : b]
        for i in failed.tolist():
            if len(raw[i]) > 64:
                out[i] = self.id[self._merged(raw[i])].astype("<u4").tobytes()
        return out

    def _learn(self, forms: set[str]) -> None:
        """Store the ids of forms (one or several words each)."""
        split = [[form] if form.isalpha() or form[1:].isalpha() and form[0] == " " else _SPLIT.findall(form) for form in forms]
        done = self.words([w for own in split for w in own])
        at = 0
        for form, own in zip(forms, split, strict=True):
            self.cache[form] = done[at] if len(own) == 1 else b"".join(done[at : at + len(own)])
            at += len(own)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers.

        Strings of special tokens become those tokens.
        """
        forms: list[list[str]] = []
        parts: dict[int, list[str]] = {}
        for i, text in enumerate(texts):
            if any(x in text for x in self.special):
                parts[i] = self.cut_special.split(text)
                forms.append([])
            elif not _plain(text):
                forms.append(_SPLIT.findall(text))
            else:
                forms.append(text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0"))
        known = self.cache
        if new := {form for own in forms for form in own if form not in known}:
            if len(known) + len(new) > CACHE:
                self.older, self.cache = known, {}
                new = {form for own in forms for form in own}
            back = {form: self.older[form] for form in new if form in self.older}
            self.cache.update(back)
            self._learn(new - back.keys())
        known = self.cache
        out = [b"".join([known[form] for form in own]) for own in forms]
        for i, own in parts.items():
            out[i] = b"".join(
                np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.encode([p])[0] for p in own if p)
        return out

    @functools.cached_property
    def merger(self) -> tiktoken.Encoding:
        """The vocabulary for ``tiktoken``, with tokens numbered by the merge that makes them."""
        return tiktoken.Encoding(VOCABULARY, pat_str=_SPLIT_ONCE, mergeable_ranks=self.token, special_tokens={})

    def merge_text(self, text: str) -> bytes:
        """The ids that ``encode`` gives for one whole text, merged anew and without storing its words.

        It takes about half the time where many words are new.
        """
        if any(x in text for x in self.special):
            return b"".join(
                np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.merge_text(p)
                for p in self.cut_special.split(text) if p)
        try:
            return self.id[self.merger.encode_to_numpy(text)].astype("<u4").tobytes()
        except ValueError:  # a run of white space too long for the library's split
            return self.encode([text])[0]

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` returns them; bytes that are no UTF-8 become replacement characters."""
        table = self.bytes
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, read once in each Python process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids) with the token ids of every text; a null text has none."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            for piece in pieces(batch):
                ids = [np.frombuffer(x, "<i4") for x in bpe.encode([t or "" for t in piece.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of every text's ids and of their decoding.

    A null text counts as empty.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            for piece in pieces(batch):
                ids = bpe.encode([t or "" for t in piece.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary in TOKENIZER_DIR."""
    return round_trip(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_path())
