"""Find texts within two edits of each other without comparing all pairs.

A text is cut into three segments.  Two edits can touch two of them at most, so a
text within that distance holds the third one unchanged, at nearly the same place.
Looking segments up by hash gives the candidates, and the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
SEGMENTS = EDITS + 1


def _segment_start(length: Column, i: int) -> Column:
    return F.floor(length * i / SEGMENTS).cast("int")


def _segment_key(group: list[str], text: str, length: Column, i: int, at: Column) -> Column:
    size = _segment_start(length, i + 1) - _segment_start(length, i)
    return F.xxhash64(*group, length, F.lit(i), F.substring(F.col(text), at + 1, size))


def close_texts(texts: DataFrame, group: list[str], text: str, key: str) -> DataFrame:
    """``(a, b)``: the ``key`` of every two rows of a group whose ``text`` is one or two edits apart.

    ``texts`` must be distinct and have at least three characters.  An edit inserts,
    deletes or replaces one code point.  The shorter text of a pair is looked up by its
    segments; the longer one tries each segment only at the places that two edits allow.
    """
    length = F.char_length(text)
    own = F.array(*[_segment_key(group, text, length, i, _segment_start(length, i)) for i in range(SEGMENTS)])
    tried = []
    for longer_by in range(EDITS + 1):
        shorter = length - longer_by
        for i in range(SEGMENTS):
            # Edits before the segment shift it by i at most; those behind it by what is left.
            shifts = range(max(-i, longer_by - (EDITS - i)), min(i, longer_by + (EDITS - i)) + 1)
            tried += [_segment_key(group, text, shorter, i, _segment_start(shorter, i) + shift) for shift in shifts]
    held = texts.select(F.explode(own).alias("_segment"), F.col(key).alias("a"), F.col(text).alias("_a"), *[F.col(g).alias(f"_{g}") for g in group])
    looked_up = texts.select(F.explode(F.array_distinct(F.array(*tried))).alias("_segment"), F.col(key).alias("b"), F.col(text).alias("_b"), *group)
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    # Two texts of one length find each other from both sides; one of them is enough.
    once = (F.char_length("_a") < F.char_length("_b")) | (F.col("a") < F.col("b"))
    near = F.levenshtein(F.col("_a"), F.col("_b"), EDITS) >= 0
    pairs = held.join(looked_up, "_segment").where(once & near)
    for condition in same:
        pairs = pairs.where(condition)
    return pairs.where(F.col("a") != F.col("b")).select("a", "b").distinct()
