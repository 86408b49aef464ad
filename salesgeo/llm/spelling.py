"""Group spelling variants: words that one inserted, deleted or replaced letter separates.

Every word has a prefix, its rarest bigrams, and two pivots, the rarest pair of prefix
bigrams that share no letter.  One edit can break one pivot at most: behind the first pivot,
it leaves that and all before it; else it leaves the second and all behind it.  So of two near
words, the one whose prefix ends earlier in the order of rarity still has a pivot in the
other's prefix, at the same place from the start or from the end and with equal letters up to
there.  A join on these finds all candidates, and the edit distance decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, functions as F

from salesgeo.session import checkpoint_root

#: Runs of ASCII letters and of the letters from U+00C0 to U+00FF.
WORD = regex.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A near word must be so many times as frequent to be taken for the proper form.
LEAST_RATIO = 2
#: Bigrams in a prefix: one edit breaks two bigrams, and one more must be left.
PREFIX = 3


def document_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word, n)``: how often each text holds each word, with A-Z lower-cased; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                ids, words, counts = [], [], []
                for doc_id, text in zip(batch.column(0)[at : at + 200].to_pylist(), batch.column(1)[at : at + 200]):
                    # Bytes change the case of ASCII letters alone.
                    found = Counter(WORD.findall((text.as_py() or b"").lower().decode()))
                    ids += [doc_id] * len(found)
                    words += found.keys()
                    counts += found.values()
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "word", "n"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, "doc_id long, word string, n long")


def rarest_disjoint(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The two of ``(rank, place)`` bigrams that share no letter and have the least ranks together.

    Going through the places in order, it keeps the best single bigram that ended so far,
    and the best pair that a bigram completes with it.
    """
    best, single, waiting = None, None, []
    for rank, place in sorted(places, key=lambda g: g[1]):
        while waiting and waiting[0][1] <= place - 2:
            ended = waiting.pop(0)
            single = min(single, ended) if single else ended
        if single and (best is None or single[0] + rank < best[0]):
            best = single[0] + rank, [single, (rank, place)]
        waiting.append((rank, place))
    return best[1]


def _from_start(word: str, place: int) -> int:
    """A bigram with all letters before it, as a hash."""
    return xxhash.xxh3_64_intdigest(word[: place + 2].encode()) >> 1


def _to_end(word: str, place: int) -> int:
    """A bigram with all letters behind it, as a hash; negative, so that it never equals the other kind."""
    return ~(xxhash.xxh3_64_intdigest(word[place:].encode()) >> 1)


def _parity(word: str) -> int:
    """A bit per letter: whether the word has it an odd number of times.  One edit changes two bits at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << (ord(letter) & 63)
    return bits - (1 << 64 if bits >> 63 else 0)


def near_words(words: DataFrame) -> DataFrame:
    """``(a, a_n, b, b_n)``: every two words of ``(word, n)`` that are exactly one edit apart, ``a`` before ``b``.

    ``words`` are distinct, of at least four letters.
    """
    bigrams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    # Two of 90 letters: at most 8,100 rows, whatever the input.
    counts = words.select(F.explode(bigrams).alias("gram")).groupBy("gram").count().collect()
    ranks = {r["gram"]: i for i, r in enumerate(sorted(counts, key=lambda r: (r["count"], r["gram"])))}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for word, n in zip(frame["word"], frame["n"]):
                parity = _parity(word)
                grams = sorted((ranks[word[i : i + 2]], i) for i in range(len(word) - 1))
                # Equal bigrams stand together or not at all.
                prefix = grams[:PREFIX] + [g for g in grams[PREFIX:] if g[0] == grams[PREFIX - 1][0]]
                (_, first), (_, second) = rarest_disjoint(prefix)
                rows += [(key(word, at), False, parity, word, n) for _, at in prefix for key in (_from_start, _to_end)]
                rows += [(_from_start(word, first), True, parity, word, n), (_to_end(word, second), True, parity, word, n)]
            yield pd.DataFrame(rows, columns=["key", "pivot", "parity", "word", "n"])

    checkpoint_root(words.sparkSession)
    placed = words.select("word", "n").mapInPandas(place, "key long, pivot boolean, parity long, word string, n long").checkpoint()
    pivots = placed.where("pivot").select("key", F.col("parity").alias("p_parity"), F.col("word").alias("p"), F.col("n").alias("p_n"))
    prefixes = placed.where("not pivot").select("key", F.col("parity").alias("q_parity"), F.col("word").alias("q"), F.col("n").alias("q_n"))
    near = (F.bit_count(F.col("p_parity").bitwiseXOR(F.col("q_parity"))) <= 2) & (F.levenshtein(F.col("p"), F.col("q"), 1) == 1)
    found = pivots.join(prefixes, (pivots["key"] == prefixes["key"]) & near)
    first, second = F.struct(F.col("p").alias("w"), F.col("p_n").alias("n")), F.struct(F.col("q").alias("w"), F.col("q_n").alias("n"))
    pairs = found.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct()
    return pairs.select(F.col("a.w").alias("a"), F.col("a.n").alias("a_n"), F.col("b.w").alias("b"), F.col("b.n").alias("b_n"))


def group_variants(counts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word that is long and frequent enough.

    ``counts`` has ``(word, n)``; rows of one word are added up, null words left out.  ``form`` is the most
    frequent near word (of equals the first in code-point order) if it is at least twice as
    frequent as the word, else null.  ``root`` is where following the forms ends, the word
    itself without one.  ``least_length`` must be 4 or more.
    """
    checkpoint_root(counts.sparkSession)
    words = counts.where(F.char_length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count).checkpoint()
    pairs = near_words(words)
    sides = [F.struct(F.col(w).alias("word"), F.col(f"{w}_n").alias("n"), F.col(o).alias("near"), F.col(f"{o}_n").alias("near_n")) for w, o in ("ab", "ba")]
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = pairs.select(F.inline(F.array(*sides))).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= LEAST_RATIO * F.col("n")
    near = near.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")).checkpoint()
    rows = words.join(near, "word", "left").join(_roots(near.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow every chain of forms to its end, twice as far in each round.

    Counts at least double from word to form, so a chain is short and has no circle.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        forms = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return forms
