"""Exact byte-pair encoding without replaying merges, and decoding from one table.

A byte-pair tokenizer merges neighbouring tokens in order of rank.  Its result is the one
way to cut a text into tokens in which no two neighbours would have merged differently.
So the encoder takes the longest token at each place, found by an Aho-Corasick automaton
for all places in one pass, checks it against the token before it in a table of compatible
pairs, and steps back where nothing fits.  No place is tried twice in vain, which keeps
the work in proportion to the text.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from salesgeo.llm.tokens import default_tokenizer

#: Where byte-level tokenizers cut a text before they merge: contractions, words, numbers, signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct words, pieces of them and pairs of tokens that an encoder remembers; every task slot has an encoder of its own.
REMEMBERED = 300_000


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens of a byte-level vocabulary file, how they are merged, and their bytes in one table."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        self.ids: dict[str, int] = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        size = max([*self.ids.values(), *self.special.values()]) + 1
        #: Per token: its length, the rank of the merge that makes it (-1 for a byte), and the two tokens merged.
        self.length, self.rank, self.halves = [1] * size, [-1] * size, [(0, 0)] * size
        self.joined: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            token, pair = self.ids[left + right], (self.ids[left], self.ids[right])
            self.rank[token], self.halves[token], self.joined[pair] = rank, pair, rank
        #: Per token the longest other token that it starts with; -1 for none.
        self.shorter = [-1] * size
        for text, token in self.ids.items():
            self.length[token] = len(text)
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
        to_byte = {c: b for b, c in enumerate(byte_alphabet())}
        spelled = {token: bytes(to_byte[c] for c in text) for text, token in self.ids.items()}
        spelled |= {token: text.encode() for text, token in self.special.items()}
        #: Token ``i`` is ``table[offsets[i]:offsets[i + 1]]``.
        self.offsets = np.cumsum([0, *(len(spelled.get(i, b"")) for i in range(size))])
        self.table = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(size)), np.uint8)

    def decode(self, tokens: np.ndarray) -> bytes:
        """The bytes that ``tokens`` stand for."""
        starts, ends = self.offsets[tokens], self.offsets[tokens + 1]
        lengths = ends - starts
        shift = starts - np.cumsum(lengths) + lengths
        return self.table[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


@cache
def vocabulary_for(path: str) -> Vocabulary:
    """The vocabulary of this Python worker."""
    return Vocabulary(path)


class BacktrackingEncoder:
    """Encodes texts as the vocabulary's tokenizer does; every distinct word only once."""

    def __init__(self, path: str, special: bool = True) -> None:
        """With ``special``, names of special tokens in a text become these tokens; else they are plain text."""
        self.vocabulary = vocabulary_for(path)
        self.matches = ahocorasick.Automaton()
        for token in self.vocabulary.ids.items():
            self.matches.add_word(*token)
        self.matches.make_automaton()
        names = self.vocabulary.special if special else {}
        self.special = {name: struct.pack("<I", token) for name, token in names.items()}
        self.names = regex.compile("(" + "|".join(map(regex.escape, sorted(names, key=len, reverse=True))) + ")") if names else None
        self.letters = {b: c for b, c in enumerate(byte_alphabet())}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; empty for null."""
        if not text:
            return b""
        if self.names and any(name in text for name in self.special):
            return b"".join(self.special.get(part) or self._plain(part) for part in self.names.split(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        """A text is always cut before a space that a visible character follows, so words are encoded one by one."""
        head, *words = text.split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            new = {w for w, ids in zip(words, found) if ids is None}
            if not all(w and not w[0].isspace() for w in new):
                head, *words = regex.split(r" (?=\S)", text)
                new = set(words).difference(self.words)
            if len(self.words) > REMEMBERED:
                self.words.clear()
                new = set(words)
            for word in new:
                self.words[word] = self._cut(" " + word)
            found = map(self.words.__getitem__, words)
        return self._cut(head) + b"".join(found)

    def _cut(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        if len(pieces) == 1:
            return self._packed(text)
        ids = []
        for piece in pieces:
            # A word and a sign behind it are two pieces; the word may be known by itself.
            own, name = (self.words, piece[1:]) if piece[0] == " " and not piece.isspace() else (self.pieces, piece)
            if (known := own.get(name)) is None:
                if len(self.pieces) > REMEMBERED:
                    self.pieces.clear()
                known = own[name] = self._packed(piece)
            ids.append(known)
        return b"".join(ids)

    def _packed(self, piece: str) -> bytes:
        tokens = self._tokens(self._spelled(piece))
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _spelled(self, piece: str) -> str:
        """The piece in the vocabulary's alphabet, a character per byte."""
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", self.letters[0x20])
        return piece.encode("utf-8").decode("latin-1").translate(self.letters)

    def _tokens(self, piece: str) -> list[int]:
        v, size = self.vocabulary, len(piece)
        if (whole := v.ids.get(piece)) is not None:
            return [whole]
        longest = [0] * size
        for end, token in self.matches.iter(piece):
            # Ends come in rising order, so the longest token of a start is the last one written.
            longest[end + 1 - v.length[token]] = token
        tokens, at, stuck, token = [], 0, set(), longest[0]
        while at < size:
            end = at + v.length[token]
            if end not in stuck and (not tokens or self._stay_apart(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = longest[at] if at < size else -1
            elif v.shorter[token] >= 0:
                token = v.shorter[token]
            else:
                stuck.add(at)
                token = tokens.pop()
                at -= v.length[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens in a row gives these two tokens."""
        pair = left, right
        if pair not in self.compatible:
            if len(self.compatible) > REMEMBERED:
                self.compatible.clear()
            self.compatible[pair] = self._check(left, right)
        return self.compatible[pair]

    def _check(self, left: int, right: int) -> bool:
        """Undo merges from the last to the first, and see whether the parts at the boundary would have merged before."""
        v, before = self.vocabulary, len(self.vocabulary.joined)
        while True:
            if v.joined.get((left, right), before) < before:
                return False
            if v.rank[left] > v.rank[right]:
                before, left = v.rank[left], v.halves[left][1]
            elif v.rank[right] >= 0:
                # Of equal merges the left one comes first, here that across the boundary.
                before, right = v.rank[right] + 1, v.halves[right][0]
            else:
                return True


@cache
def encoder_for(path: str, special: bool = True) -> BacktrackingEncoder:
    """The encoder of this Python worker, which keeps what it has learned from task to task."""
    return BacktrackingEncoder(path, special)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, tokens)`` for every row of ``docs``.

    Null and empty texts have no tokens.  Rows that repeat a ``doc_id`` and rows without
    one are encoded like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text.as_py()) for text in part.column(1)]
                edges = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), tokens], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, tokens, text)``: rows of ``(doc_id, tokens)`` with the texts that their tokens stand for.

    Bytes that are no UTF-8 become U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_for(tokenizer_path)
        for batch in batches:
            lists = batch.column(1)
            edges, ids = np.asarray(lists.offsets).tolist(), np.asarray(lists.values)
            texts = [vocabulary.decode(ids[a:b]).decode("utf-8", "replace") for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens array<int>, text string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of ``folder``: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``."""
    path = default_tokenizer()
    rows = decode_documents(encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    decimals = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return rows.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(decimals, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
