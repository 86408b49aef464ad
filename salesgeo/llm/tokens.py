"""Token ids of a corpus, kept as Parquet list columns in document order.

Documents are ordered by ``doc_id``, encoded, and written with one row per
document: its ids as a list column (dictionary-coded, at about two bytes per
id), its length and its place in the stream.  Row groups and pages are small
enough, and page indexes detailed enough, that a reader fetches the lengths
alone, or the ids of a few documents, without touching the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from salesgeo.session import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Bytes per row group and rows per page of a token file.
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2_000
#: Distinct pieces of text an encoder remembers, and ids it hands on in one batch.
REMEMBERED = 1_000_000
BATCH_IDS = 4_000_000

_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class PieceEncoder:
    """Encodes text with a byte-level BPE tokenizer, each distinct piece only once.

    Such a tokenizer never joins characters across a single space between two
    words, or across a single line feed, so the ids of a text are those of its
    pieces in a row.  Nor does it join a word and the stop or comma behind it.
    A piece that begins with a line feed is as it stands; others follow a space.
    """

    def __init__(self, path: str, special: bool = True) -> None:
        """With ``special``, names of special tokens in a text become these tokens; else they are plain text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        added = self.tokenizer.get_added_tokens_decoder() if special else {}
        self.special = {t.content: np.array([i], "<u4").tobytes() for i, t in added.items()}
        self.names = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.opens_line = np.zeros_like(self.opens_word)
        self.opens_line[self.tokenizer.encode("\n", add_special_tokens=False).ids] = True
        self.known: dict[str, bytes] = {}
        self.stops = {stop: self.plain(stop) for stop in ".,"}

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; empty for null."""
        if not text:
            return b""
        if any(name in text for name in self.special):
            return b"".join(self.special.get(part) or self._words(part) for part in self.names.split(text) if part)
        return self._words(text)

    def _words(self, text: str) -> bytes:
        head, *pieces = text.replace("\n", " \n").split(" ")
        new = set(pieces).difference(self.known)
        even = _single_words(new)
        if not head or head[-1].isspace() or not (even or not any(map(_uneven, new))):
            head, *pieces = _INNER_SPACE.split(text)
            new, even = set(pieces).difference(self.known), False
        if new:
            self._learn(new, even)
        ids = b"".join(map(self.known.__getitem__, pieces))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return self.plain(head) + ids

    def _learn(self, pieces: set[str], even: bool) -> None:
        """Encode new pieces in one go and cut the ids where a word begins; ``even`` ones are single words."""
        if not even:
            several = {p for p in pieces if len(p.split()) > 1 or _uneven(p)}
            self.known.update((p, self.plain(p if p[0] == "\n" else " " + p)) for p in several)
            pieces = pieces - several
        stopped = [p for p in pieces if p[-1] in self.stops and p[-2:-1].isalpha() and p[-2] < "\u0250"]
        words = pieces.difference(stopped).union([p[:-1] for p in stopped]).difference(self.known) if stopped else pieces
        opening = [w for w in words if w[0] == "\n"]
        inner = list(words.difference(opening))
        for own, text, begins in ((inner, " " + " ".join(inner), self.opens_word), (opening, "".join(opening), self.opens_line)):
            if own:
                data = self.plain(text)
                starts = (np.flatnonzero(begins[np.frombuffer(data, "<u4")]) * 4).tolist()
                self.known.update(zip(own, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))))
        self.known.update([(p, self.known[p[:-1]] + self.stops[p[-1]]) for p in stopped])


def _single_words(pieces: set[str]) -> bool:
    """Whether every piece is one word, perhaps behind a line feed, without other white space."""
    words = [p[1:] if p[:1] == "\n" else p for p in pieces]
    return " ".join(words).split() == words


def _uneven(piece: str) -> bool:
    """Whether a piece shows that more than one white-space character stood together."""
    word = piece[piece[:1] == "\n" :]
    return not word or word[0].isspace() or word[-1].isspace()


@cache
def encoder_for(path: str, special: bool = True) -> PieceEncoder:
    """The encoder of this Python worker, which keeps what it has learned from task to task."""
    return PieceEncoder(path, special)


def crc32_of(ids: bytes | memoryview) -> int:
    """Unsigned crc32 of ids laid out as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids)


def _in_order(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` in ascending order of ``doc_id``, in about equal parts.

    The parts are cut at quantiles of the ids, which are read without the texts.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    bounds = sorted(set(map(int, rows.select("doc_id").approxQuantile("doc_id", shares, 0.1 / parts)))) if shares else []
    part = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("doc_id"))) if bounds else F.lit(0)
    return rows.repartitionById(parts, F.when(F.col("doc_id").isNull(), 0).otherwise(part)).sortWithinPartitions("doc_id")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, special: bool = True) -> None:
    """Write the ids of every document, ``end_id`` last, to Parquet files in ascending ``doc_id`` order.

    Columns: ``file_no`` and ``before`` (ids earlier in the same file), ``doc_id``,
    ``n_tokens``, ``tokens``.  Null text counts as empty; rows without ``doc_id`` come first,
    and rows that repeat one stand together.  ``special`` as in :class:`PieceEncoder`.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file_no, before = encoder_for(tokenizer_path, special), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids, rows = [], []
            for at, text in enumerate(batch.column(1)):
                doc_ids.append(batch.column(0)[at].as_py())
                rows.append(encoder.encode(text.as_py()) + end)
                if len(rows[-1]) > 4 * BATCH_IDS or at % 500 == 499 or at + 1 == batch.num_rows:
                    lengths = np.array([len(r) // 4 for r in rows], np.int64)
                    edges = np.concatenate([[0], np.cumsum(lengths)])
                    ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(rows), file_no, np.int32)), pa.array(before + edges[:-1]),
                            pa.array(doc_ids, pa.int64()), pa.array(lengths),
                            pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), ids),
                        ],
                        ["file_no", "before", "doc_id", "n_tokens", "tokens"],
                    )
                    before += int(edges[-1])
                    doc_ids, rows = [], []

    (
        _in_order(docs).mapInArrow(encode, "file_no int, before long, doc_id long, n_tokens long, tokens array<int>")
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, tokens)`` of written files; ``start`` counts the ids of all documents before.

    Only the ``file_no`` and ``n_tokens`` columns are read to place the files.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.select("file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return rows.join(F.broadcast(placed), "file_no").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "tokens"
    )


def token_digests(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of the rows that :func:`read_token_files` returns."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            edges = np.asarray(lists.offsets) * 4
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = pa.array([crc32_of(data[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents in ``folder`` and describe each document from them."""
    path = scratch_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, default_tokenizer())
    return token_digests(read_token_files(spark, path))
