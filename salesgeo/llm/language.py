"""Language identification with language-bitmask n-gram filters.

Letter n-grams that are typical of a language are entered into a Bloom filter
whose slots hold one bit per language, so one lookup returns all languages that
contain an n-gram.  The languages of a text are found by counting, for each, the
n-grams that contain its bit, less what the filter's fill explains by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UNKNOWN = "und"
NGRAM = 4
SLOTS = 1 << 20
#: Documents learned from for each language, and n-grams kept for it.
LEARNED_DOCUMENTS = 4_000
NGRAMS_KEPT = 40_000
#: An n-gram belongs to a language if this share of its learned documents has it, and this part of the highest share of any language.
LEAST_SHARE = 0.002
LEAST_OF_HIGHEST = 0.2

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> np.ndarray:
    """Hashes of all letter n-grams of ``text`` in lower case; words are set off by one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.uint64)
    codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])]
    codes = np.concatenate([[32], codes, [32, 32]]).astype(np.uint64)
    mixed = sum(codes[i : len(codes) - NGRAM + 1 + i] * m for i, m in enumerate(_MULTIPLIERS))
    return mixed ^ (mixed >> np.uint64(29))


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (grams & np.uint64(SLOTS - 1)).astype(np.int64), ((grams >> np.uint64(40)) & np.uint64(SLOTS - 1)).astype(np.int64)


class LanguageFilter:
    """Bloom filter whose slots hold a bit per language, eight languages to a plane."""

    def __init__(self, languages: list[str], grams: np.ndarray, language_no: np.ndarray) -> None:
        self.languages = languages
        self.planes = np.zeros((len(languages) + 7) // 8 * SLOTS, np.uint8).reshape(-1, SLOTS)
        for at in _slots(grams):
            np.bitwise_or.at(self.planes, (language_no // 8, at), (1 << language_no % 8).astype(np.uint8))
        held = np.concatenate([np.unpackbits(p[:, None], axis=1, bitorder="little").mean(axis=0) for p in self.planes] or [np.zeros(0)])
        self.chance = held[: len(languages)] ** 2

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the corrected counts of all languages."""
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        first, second = _slots(grams)
        counts = np.concatenate([np.bincount(p[first] & p[second], minlength=256) @ _BITS for p in self.planes])[: len(self.languages)]
        corrected = np.maximum(0.0, (counts - len(grams) * self.chance) / (1 - self.chance))
        best = int(corrected.argmax())
        return self.languages[best], float(corrected[best] / corrected.sum()) if corrected[best] else 0.0


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Fit a filter to ``labelled(doc_id, text, lang)``.

    Learns from about ``LEARNED_DOCUMENTS`` documents of each language, chosen by a
    hash of ``doc_id``, or from all if there are fewer.
    """
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count()
    chosen = (
        labelled.join(F.broadcast(sizes), "lang")
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < 1_000_000 * LEARNED_DOCUMENTS)
        .select("lang", "text")
    )

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([np.unique(ngrams(t)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    found = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    learned = sizes.withColumn("learned", F.least("count", F.lit(LEARNED_DOCUMENTS))).select("lang", "learned")
    share = found.join(F.broadcast(learned), "lang").select("lang", "gram", (F.col("n") / F.col("learned")).alias("share")).where(F.col("share") >= LEAST_SHARE)
    highest = share.groupBy("gram").agg(F.max("share").alias("highest"))
    typical = share.join(highest, "gram").where(F.col("share") >= LEAST_OF_HIGHEST * F.col("highest"))
    kept = typical.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct("share", "gram")), asc=False), 1, NGRAMS_KEPT)["gram"].alias("grams"))
    rows = sorted(kept.collect(), key=lambda r: r["lang"])
    languages = [r["lang"] for r in rows]
    grams = [np.array(r["grams"], np.int64).view(np.uint64) for r in rows]
    numbers = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    return LanguageFilter(languages, np.concatenate([*grams, np.zeros(0, np.uint64)]), numbers)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; ``und`` for null text and text without a letter."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document in ``folder``, learned from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
