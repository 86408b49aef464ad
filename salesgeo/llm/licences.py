"""Find licence notices in texts with a positional index of rare licence words.

Notices are short texts with known words at known places.  A document is reduced
to its licence words and their positions.  For every notice, its words that are
rarest in the corpus are looked up; each occurrence says where the notice would
have to start, and the starts they agree on are candidates.  A candidate counts
if the notice's key phrase and version stand at their places and the agreeing
words carry enough of the notice's weight.

Everything here is built-in column functions and one small aggregation.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesgeo.session import checkpoint_root

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
_GPL_HEADER = "under the terms of the GNU General Public License as published by the Free Software Foundation; either version {} of the License"
#: Notices of common licences: label, wording, and the phrases that must be present at their places: the name, then the version if there is one.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "version 2 0")),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ("hereby granted",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("binary forms",)),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    ("gpl-3.0", _GPL_HEADER.format(3), ("gnu general public license", "version 3")),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    ("gpl-2.0", _GPL_HEADER.format(2), ("gnu general public license", "version 2")),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license", "2 0")),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution", "4 0")),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", ("cc by nc", "4 0")),
    ("unlicense", "free and unencumbered software released into the public domain", ("unencumbered software",)),
)
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rarest words of a notice that are looked up besides its mandatory phrases, and the share of their weight that must agree.
LOOKED_UP = 5
LEAST_AGREEMENT = 0.6
#: Shorter words are indexed only as part of a phrase or as a number.
LEAST_LETTERS = 5


def _words(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def _vocabulary() -> list[str]:
    phrases = {w for phrase in [*PHRASES, *(key for _, _, keys in NOTICES for key in keys)] for w in _words(phrase)}
    notices = {w for _, notice, _ in NOTICES for w in _words(notice) if len(w) >= LEAST_LETTERS or w.isdigit()}
    return sorted(phrases | notices)


def licence_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, hits)``: the licence words of each text as ``(word number, position)`` in text order.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased.
    """
    known = _vocabulary()
    # The Kelvin sign is the one character outside ASCII whose lower case is an ASCII letter.
    lower = F.lower(F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("K"), F.lit("é")))
    words = docs.select("doc_id", F.array_remove(F.split(lower, BETWEEN_WORDS), "").alias("words"))
    placed = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(known), F.struct(w.alias("w"), i.alias("at")))), lambda h: h.isNotNull()
    )
    numbers = F.array(*map(F.lit, known))
    return words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.transform(placed, lambda h: F.struct(F.array_position(numbers, h["w"]).cast("int").alias("w"), h["at"].alias("at"))).alias("hits"),
    )


def _starts(number: int, offset: int) -> Column:
    """Where a notice would start, from each occurrence of its word ``offset``."""
    return F.transform(F.filter("hits", lambda h: h["w"] == number), lambda h: h["at"] - offset)


def _phrase_starts(phrase: str, number: dict[str, int], offset: int = 0) -> Column:
    places = [_starts(number[w], offset + i) for i, w in enumerate(_words(phrase))]
    return reduce(F.array_intersect, places)


def _has(phrase: str, number: dict[str, int]) -> Column:
    return reduce(and_, (F.array_contains("present", number[w]) for w in _words(phrase)))


def _agreement(starts: Column, share: dict[tuple[str, int], float], number: dict[str, int]) -> Column:
    """The greatest weight of words that stand where a notice from one of ``starts`` has them; null without a start.

    The starts that each word confirms are put in order and added up in one pass, so a text
    that repeats a notice many times takes no longer than its length demands.
    """
    def with_share(places: Column, weight: float) -> Column:
        return F.transform(places, lambda at: F.struct(at.alias("at"), F.lit(weight).alias("share")))

    confirmed = [with_share(starts, 0.0)]
    for (word, i), weight in share.items():
        confirmed.append(with_share(F.array_intersect(starts, _starts(number[word], i)), weight))

    def add_up(so_far: Column, x: Column) -> Column:
        total = F.when(so_far["at"] == x["at"], so_far["total"]).otherwise(0.0) + x["share"]
        return F.struct(x["at"].alias("at"), total.alias("total"), F.greatest(so_far["best"], total).alias("best"))

    nothing = F.struct(F.lit(None).cast("int").alias("at"), F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("best"))
    return F.aggregate(F.array_sort(F.concat(*confirmed)), nothing, add_up, lambda end: end["best"])


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    ``n_base`` counts the places of the plain phrases, ``first_word`` and ``last_word``
    are their smallest and largest start (null without one), ``base_labels`` and
    ``labels`` are sorted and comma-joined, and ``score`` is the largest share of a
    notice's weight that was found (0 without one).  Null text has no words.
    """
    checkpoint_root(docs.sparkSession)
    rows = licence_words(docs).checkpoint()
    known = _vocabulary()
    number = {w: i + 1 for i, w in enumerate(known)}
    present = F.array_distinct(F.transform("hits", lambda h: h["w"]))
    total = rows.count()
    # One row per word of a fixed vocabulary.
    found_in = dict(rows.select(F.explode(present).alias("w")).groupBy("w").count().collect())
    weight = {w: math.log((total + 1) / (found_in.get(i, 0) + 0.5)) for w, i in number.items()}

    best = []
    for label, notice, keys in NOTICES:
        words = _words(notice)
        places = {key: next(i for i in range(len(words)) if words[i : i + len(_words(key))] == _words(key)) for key in keys}
        mandatory = [(w, at + i) for key, at in places.items() for i, w in enumerate(_words(key))]
        others = [(w, i) for i, w in enumerate(words) if w in number and (w, i) not in mandatory]
        looked_up = mandatory + sorted(others, key=lambda x: (-weight[x[0]], x))[:LOOKED_UP]
        full = sum(max(weight[w], 1e-9) for w, _ in looked_up)

        share = {(w, i): max(weight[w], 1e-9) / full for w, i in looked_up}
        starts = reduce(F.array_intersect, (_phrase_starts(key, number, at) for key, at in places.items()))
        best.append((label, F.when(_has(" ".join(keys), number), _agreement(starts, share, number))))

    scored = rows.withColumn("present", present).withColumns({
        "places": F.transform(
            F.array(*(F.struct(F.lit(label).alias("label"), F.when(_has(p, number), _phrase_starts(p, number)).alias("at")) for p, label in PHRASES.items())),
            lambda x: F.struct(x["label"].alias("label"), F.coalesce(x["at"], F.array().cast("array<int>")).alias("at")),
        ),
        "notices": F.filter(F.array(*(F.struct(F.lit(label).alias("label"), score.alias("score")) for label, score in best)), lambda x: x["score"] >= LEAST_AGREEMENT),
    })
    starts = F.flatten(F.transform("places", lambda x: x["at"]))
    base = F.transform(F.filter("places", lambda x: F.size(x["at"]) > 0), lambda x: x["label"])
    own = F.transform("notices", lambda x: x["label"])
    return scored.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("notices", lambda x: x["score"])), F.lit(0.0))).alias("score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of ``folder``."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
