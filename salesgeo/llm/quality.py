"""Text statistics of documents and a robust test for unusual ones.

Every document is reduced to a few counts of its words, lines and symbols.  Fixed
rules reject what has too few words or repeats itself.  The rest is judged
against its own kind: for each language and source the minimum-covariance-
determinant method finds the centre and spread of the most concentrated part of
the documents, so that junk cannot shift them, and a document is rejected when
its Mahalanobis distance from that centre is far out.  The search for that part
begins at several fixed starts and goes on from the one whose covariance has the
smallest determinant, until the determinant falls no more.

Everything here is built-in column functions, joins and aggregations.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesgeo.session import checkpoint_root

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Words added to every document's length before rates are taken, so short texts don't look extreme.
PRIOR_WORDS = 20
PRIOR_WORD_CHARS = 5.0
#: Share of each kind that the centre is fitted to.
CORE_SHARE = 0.75
#: Fixed starts of the search for it.
STARTS = 3
#: How often that part is chosen anew from every start, before only the best one goes on.
TRIAL_STEPS = 2
#: Fall of the determinant's logarithm that is worth another step.
LEAST_FALL = 0.001
#: Standard deviation of normal values for a median absolute deviation of one.
DEVIATION_OF_MEDIAN = 1.4826
#: Least standard deviation of a feature: word length to 5 %, the rates to one in a hundred words.
FEATURES = {"f_length": 0.05, "f_symbols": 0.1, "f_lines": 0.1, "f_repeats": 0.1}
#: Squared distance beyond which a document is unusual: 0.99999 quantile of chi-square with four degrees.
FAR_OUT = 28.47
#: Half of all squared distances lie below this if the features are normal.
CHI_SQUARE_MEDIAN = 3.357
#: Languages and sources with fewer documents are judged together.
LEAST_GROUP = 50
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` columns ``doc_id, lang, source`` with the counts of each text.

    Words are runs without ASCII white space.  Null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source", "text", F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "").alias("lines"),
    )
    counted = split.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.when(F.col("n_words") >= WINDOW_WORDS, F.sequence(F.lit(0), (F.col("n_words") - WINDOW_WORDS).cast("int"))).otherwise(F.array().cast("array<int>"))
    windows = counted.withColumn(
        "grams", F.transform(starts, lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW_WORDS))))
    ).drop("hashes")
    ranked = windows.withColumn(
        "ranked",
        F.when(
            F.size(F.array_distinct("grams")) < F.size("grams"),
            F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i")))),
        ),
    ).drop("grams")
    same = lambda x, other: F.coalesce(F.get("ranked", other)["g"] == x["g"], F.lit(False))
    repeated = ranked.withColumn(
        "starts", F.sort_array(F.transform(F.filter("ranked", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    ).drop("ranked")
    reach = F.transform("starts", lambda i, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", k + 1) - i, F.lit(WINDOW_WORDS))).cast("long"))
    return repeated.withColumn("n_repeat_words", F.coalesce(_total(reach), F.lit(0).cast("long"))).drop("starts")


def _kinds(rows: DataFrame) -> DataFrame:
    """``rows`` with ``kind``: language and source, or what a small group is pooled into."""
    by_source = rows.groupBy("lang", "source").count()
    by_lang = by_source.groupBy("lang").agg(F.sum(F.when(F.col("count") < LEAST_GROUP, F.col("count"))).alias("pooled"))
    lang, source = F.col("s.lang"), F.col("s.source")
    named = by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang"))).select(
        lang.alias("k_lang"), source.alias("k_source"),
        F.when(F.col("count") >= LEAST_GROUP, F.struct(lang.alias("lang"), source.alias("source"), F.lit(0).alias("level")))
        .when(F.col("pooled") >= LEAST_GROUP, F.struct(lang.alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(1).alias("level")))
        .otherwise(F.struct(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(2).alias("level")))
        .alias("kind"),
    )
    return rows.join(named, rows.lang.eqNullSafe(F.col("k_lang")) & rows.source.eqNullSafe(F.col("k_source"))).drop("k_lang", "k_source")


def _fit(core: DataFrame) -> DataFrame:
    """Mean, lower Cholesky factor of the covariance and logarithm of its determinant for each kind.

    The least deviations are added to the covariance, so it can always be inverted.
    """
    names = list(FEATURES)
    sums = core.groupBy("kind").agg(
        *(F.avg(f).alias(f"m_{f}") for f in names),
        *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]),
    )
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = reduce(add, (F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}") for c in names[:j]), F.lit(0.0))
            left = F.col(f"c_{a}_{b}") - rest
            sums = sums.withColumn(
                f"l_{a}_{b}", F.sqrt(F.greatest(left, F.lit(0.0)) + FEATURES[a] ** 2) if a == b else left / F.col(f"l_{b}_{b}")
            )
    determinant = 2 * reduce(add, (F.log(f"l_{f}_{f}") for f in names))
    return sums.select(
        "kind", determinant.alias("determinant"), *(f"m_{f}" for f in names), *(f"l_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1])
    )


def _distances(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from the centre of their kind."""
    names = list(FEATURES)
    near = rows.drop("distance").join(fit.withColumnRenamed("kind", "fit_kind"), F.col("kind").eqNullSafe(F.col("fit_kind")), "left")
    for i, a in enumerate(names):
        rest = reduce(add, (F.col(f"l_{a}_{b}") * F.col(f"y_{b}") for b in names[:i]), F.lit(0.0))
        near = near.withColumn(f"y_{a}", (F.col(a) - F.col(f"m_{a}") - rest) / F.col(f"l_{a}_{a}"))
    return near.withColumn("distance", reduce(add, (F.col(f"y_{a}") * F.col(f"y_{a}") for a in names))).select(*rows.drop("distance").columns, "distance")


def _nearest(ranked: DataFrame) -> DataFrame:
    """The fit of each kind to the ``CORE_SHARE`` of its rows with the least ``distance``."""
    edge = ranked.groupBy(F.col("kind").alias("edge_kind")).agg(F.percentile_approx("distance", CORE_SHARE).alias("edge"))
    return _fit(ranked.join(edge, F.col("kind").eqNullSafe(F.col("edge_kind"))).where("distance <= edge"))


def _smallest(fits: DataFrame) -> DataFrame:
    """Of several fits for a kind, the one whose covariance has the smallest determinant."""
    return fits.groupBy("kind").agg(F.min(F.struct(*fits.drop("kind").columns)).alias("best")).select("kind", "best.*").checkpoint()


def _trial() -> Column:
    return F.struct(F.col("kind").alias("of"), "start")


def _starts(rows: DataFrame) -> DataFrame:
    """``rows`` once per start, with ``distance`` from the medians and a ``kind`` of ``(of, start)``.

    Distances are taken in least deviations, in the kind's own deviations, and by the most
    unusual feature alone.
    """
    middle = rows.groupBy(F.col("kind").alias("mid_kind")).agg(*(F.percentile_approx(f, 0.5).alias(f"mid_{f}") for f in FEATURES))
    near = rows.join(middle, F.col("kind").eqNullSafe(F.col("mid_kind"))).select("kind", *FEATURES, *((F.col(f) - F.col(f"mid_{f}")).alias(f"off_{f}") for f in FEATURES))
    spread = near.groupBy(F.col("kind").alias("spread_kind")).agg(
        *(F.greatest(F.lit(least), DEVIATION_OF_MEDIAN * F.percentile_approx(F.abs(f"off_{f}"), 0.5)).alias(f"own_{f}") for f, least in FEATURES.items())
    )
    by_least = [F.pow(F.col(f"off_{f}") / least, 2) for f, least in FEATURES.items()]
    by_own = [F.pow(F.col(f"off_{f}") / F.col(f"own_{f}"), 2) for f in FEATURES]
    distances = F.array(reduce(add, by_least), reduce(add, by_own), F.greatest(*by_own))
    return near.join(spread, F.col("kind").eqNullSafe(F.col("spread_kind"))).select("kind", *FEATURES, F.posexplode(distances).alias("start", "distance")).withColumn(
        "kind", _trial()
    ).drop("start")


def smallest_determinants(rows: DataFrame) -> DataFrame:
    """The fit of each ``kind`` to its most concentrated part; ``rows`` has ``kind`` and ``FEATURES``."""
    trials = rows.select("kind", *FEATURES, F.explode(F.array(*map(F.lit, range(STARTS)))).alias("start")).withColumn("kind", _trial()).drop("start")
    fit = _nearest(_starts(rows)).checkpoint()
    for _ in range(TRIAL_STEPS):
        fit = _nearest(_distances(trials, fit)).checkpoint()
    best, fall = _smallest(fit.withColumn("kind", F.col("kind.of"))), LEAST_FALL
    while fall >= LEAST_FALL:
        before = best.select(F.col("kind").alias("old_kind"), F.col("determinant").alias("old"))
        best = _smallest(best.unionByName(_nearest(_distances(rows, best))))
        falls = best.join(before, F.col("kind").eqNullSafe(F.col("old_kind"))).select(F.max(F.col("old") - F.col("determinant")))
        fall = falls.first()[0] or 0.0
    return best


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the counts, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is null for documents that the fixed rules reject.  Null ``lang`` or
    ``source`` is a group of its own; repeated rows are judged alike.
    """
    checkpoint_root(docs.sparkSession)
    n = F.col("n_words") + PRIOR_WORDS
    rows = (
        text_statistics(docs)
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumns({
            "f_length": F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_WORD_CHARS) / n),
            "f_symbols": F.sqrt(F.col("n_symbols") / n),
            "f_lines": F.sqrt(F.col("n_dup_lines") / n),
            "f_repeats": F.sqrt(F.col("n_repeat_words") / n),
        })
        .checkpoint()
    )
    rows = _kinds(rows).checkpoint()
    sound = rows.where(~F.col("base_failed"))
    fit = smallest_determinants(sound)
    ranked = _distances(sound, fit)
    scale = ranked.groupBy(F.col("kind").alias("scale_kind")).agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5) / CHI_SQUARE_MEDIAN).alias("scale")
    )
    judged = _distances(rows, fit).join(scale, F.col("kind").eqNullSafe(F.col("scale_kind")), "left")
    distance = F.when(~F.col("base_failed"), F.col("distance") / F.col("scale"))
    return judged.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (distance <= FAR_OUT)).alias("kept"), distance.alias("distance"),
    )


def sound_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are not kept; rows without ``doc_id`` stay."""
    return docs.join(judge_quality(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document in ``folder``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
