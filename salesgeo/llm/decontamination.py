"""Find benchmark passages in documents with spaced seeds.

A seed hashes the words at fixed places and ignores those between, so a passage
with some words replaced still shares seeds with the original.  Seeds of the
documents that may occur in the benchmark are joined with the benchmark's; around
each hit the words are then compared one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from salesgeo.llm.filters import MembershipFilter
from salesgeo.session import checkpoint_root

#: Word offsets that each seed looks at.  Wherever the replaced words of a passage stand, one mask
#: avoids them all, if the passage has 8 words or more and is as similar as asked for below.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 3, 5, 6), (0, 1, 3, 4, 6, 7), (0, 1, 2, 5, 6, 7), (0, 1, 3, 5, 7, 8))
SPAN = 1 + max(mask[-1] for mask in MASKS)
#: Words compared around a hit, and the share of them that must agree.
WINDOW = 16
SIMILARITY = 0.8
#: In items of fewer words, all must agree.
LEAST_REPLACEABLE = 8

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit code per word; words are ASCII letters (A-Z lower-cased), digits and non-ASCII characters."""
    return np.fromiter(map(zlib.crc32, (text or "").encode().translate(_WORD_BYTES).split()), np.uint32)


def seeds(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(position, seed)`` arrays, one pair per mask."""
    for number, mask in enumerate(MASKS):
        n = len(codes) - mask[-1]
        if n > 0:
            mixed = np.full(n, number, np.uint64)
            for offset, m in zip(mask, _MULTIPLIERS):
                mixed += codes[offset : offset + n] * m
            yield np.arange(n), (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, float]:
    """``(first word in doc, similarity)`` of the best window when ``item`` starts at word ``shift`` of ``doc``; zero if too low."""
    first, last = max(0, -shift), min(len(item), len(doc) - shift)
    size = min(WINDOW, len(item))
    if last - first < size:
        return 0, 0.0
    same = np.concatenate([[0], np.cumsum(item[first:last] == doc[first + shift : last + shift])])
    agree = same[size:] - same[:-size]
    best = int(agree.argmax())
    least = SIMILARITY if size >= LEAST_REPLACEABLE else 1.0
    return first + shift + best, float(agree[best]) / size if agree[best] >= least * size else 0.0


def _item_seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for item_id, text in zip(frame["item_id"], frame["text"]):
            for at, seed in seeds(word_codes(text)):
                yield pd.DataFrame({"item_id": item_id, "item_at": at, "seed": seed})


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, similarity)``: benchmark items found in documents.

    ``benchmark`` has ``item_id`` and ``text``.  An item is found where ``WINDOW`` of its
    words in a row, or all of a shorter item, agree to ``SIMILARITY`` with a document.
    Items of six or seven words are found where all agree; shorter ones are too short to tell
    and are not searched for.  Rows without an id on either side are not reported.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    known = items.mapInPandas(_item_seeds, "item_id long, item_at int, seed long")
    passing = MembershipFilter(known, "seed")

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per stretch of text with possible hits, with the words around them."""
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                codes = word_codes(text)
                hits = [(at[may], seed[may]) for at, seed in seeds(codes) if (may := passing.may_hold(seed)).any()]
                if not hits:
                    continue
                at, seed = (np.concatenate(x) for x in zip(*hits))
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order]
                cuts = np.flatnonzero(np.diff(at) > 2 * WINDOW) + 1
                for a, s in zip(np.split(at, cuts), np.split(seed, cuts)):
                    first = max(0, int(a[0]) - WINDOW)
                    rows.append((doc_id, first, codes[first : int(a[-1]) + SPAN + WINDOW].view(np.int32), a.astype(np.int32), s))
            yield pd.DataFrame(rows, columns=["doc_id", "first", "words", "at", "seeds"])

    stretches = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, first int, words array<int>, at array<int>, seeds array<long>"
    ).checkpoint()
    hits = stretches.select("doc_id", "first", F.explode(F.arrays_zip("at", "seeds")).alias("h")).select(
        "doc_id", "first", F.col("h.at").alias("at"), F.col("h.seeds").alias("seed")
    )
    aligned = hits.join(known, "seed").select("doc_id", "first", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    compared = aligned.join(stretches.select("doc_id", "first", "words"), ["doc_id", "first"]).join(items, "item_id")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                overlap(np.asarray(words, np.int32).view(np.uint32), word_codes(text), shift - first)
                for words, text, shift, first in zip(frame["words"], frame["text"], frame["shift"], frame["first"])
            ]
            out = frame[["doc_id", "item_id"]].assign(first_word=frame["first"] + [f[0] for f in found], similarity=[f[1] for f in found])
            yield out[out["similarity"] > 0]

    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("at")))
    return (
        compared.mapInPandas(compare, "doc_id long, item_id long, first_word long, similarity double")
        .groupBy("doc_id", "item_id").agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.at")).alias("first_word"), F.col("best.similarity").alias("similarity"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without ``doc_id`` stay."""
    return docs.join(contaminated(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder`` that contain passages of its benchmark."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
