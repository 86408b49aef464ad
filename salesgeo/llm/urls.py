"""Judge URLs by host rules and by what is known of pages with the same path template.

Rules name a host (its subdomains included) and a path prefix; the longest that
fits decides.  Where none fits, the paths of each host form a tree: segments that
take many values, such as ids, become wildcards, and the rest stay as they are, as
do those whose labelled pages call for another verdict than their siblings'.
Sibling branches whose labelled pages look alike are merged, and a template is
blocked when its share of bad pages, smoothed towards the overall share, is high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesgeo.session import checkpoint_root

#: Host and path prefix with the verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Pages that a segment needs to stay literal; where values outnumber the pages of a typical value, so many times those.
LITERAL_PAGES = 20
#: Labelled pages that the overall share of bad ones counts for, and the smoothed share that blocks.
PRIOR_PAGES = 10.0
BLOCKED_SHARE = 0.5
#: Standard errors within which a branch looks like its siblings.
ALIKE = 2.0

WILDCARD = "*"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        found = F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), F.lit(rule)).otherwise(found)
    return found


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths(host, path, ...)`` with ``template``: the path with variable segments as wildcards.

    Works down the tree one segment at a time, with the counts of each branch.  A part of
    the tree is left when nothing below can stay literal: it has few pages, and its
    labels agree.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = paths.withColumns({"segments": segments, "template": F.lit("")})
    parent, finished, level = ["host", "template"], [], 0
    while True:
        # Each level reads its rows several times; a written table keeps the plan from growing with every level.
        rows = rows.withColumn("segment", F.get("segments", F.lit(level))).checkpoint()
        finished.append(rows.where("segment is null"))
        rows = rows.where("segment is not null")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, finished).drop("segments", "segment")
        branches = rows.groupBy(*parent, "segment").agg(F.sum("pages").alias("n"), F.sum("labelled").alias("labels"), F.sum("bad").alias("b"))
        parents = branches.groupBy(parent).agg(
            F.sum("n").alias("of"), F.count_if(F.col("n") > 0).alias("values"), F.exp(F.avg(F.ln("n"))).alias("typical"),
            F.sum("labels").alias("all_labels"), F.sum("b").alias("all_b"),
        ).where((F.col("of") >= LITERAL_PAGES) | ((F.col("all_b") > 0) & (F.col("all_b") < F.col("all_labels"))))
        frequent = F.col("n") >= LITERAL_PAGES * F.when(F.col("values") > F.col("typical"), F.col("typical")).otherwise(1)
        literal = branches.join(parents, parent).where(frequent | _judged_apart()).select(*parent, "segment", F.lit(True).alias("literal"))
        rest = F.when(F.col("open"), F.concat(F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise(WILDCARD))).otherwise(
            F.repeat(F.lit("/" + WILDCARD), F.size("segments") - level)
        )
        rows = (
            rows.join(literal, [*parent, "segment"], "left").join(parents.select(*parent, F.lit(True).alias("open")), parent, "left")
            .withColumns({"template": F.concat("template", rest), "segments": F.when(F.col("open"), F.col("segments")).otherwise(F.array().cast("array<string>"))})
            .drop("literal", "open", "segment")
        )
        level += 1


def _judged_apart() -> Column:
    """Whether a branch's labels differ from its siblings' and lead to another verdict."""
    share = F.try_divide(F.col("all_b"), F.col("all_labels"))
    own = (F.col("b") + PRIOR_PAGES * share) / (F.col("labels") + PRIOR_PAGES)
    differs = F.abs(F.try_divide(F.col("b"), F.col("labels")) - share) > ALIKE * F.sqrt(F.try_divide(share * (1 - share), F.col("labels")))
    return F.coalesce(differs & ((own > BLOCKED_SHARE) != (share > BLOCKED_SHARE)), F.lit(False))


def template_shares(labelled: DataFrame) -> DataFrame:
    """``(host, template, bad_share)`` from ``(host, template, labelled, bad)`` rows, similar siblings merged."""
    own = labelled.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b")).withColumn(
        "parent", F.regexp_extract("template", r"(?s)^(.*)/[^/]*$", 1)
    )
    siblings = own.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    overall = own.agg(F.coalesce(F.sum("b") / F.sum("n"), F.lit(0.0)).alias("prior"))
    share = F.col("all_b") / F.col("all_n")
    error = F.sqrt(share * (1 - share) / F.col("n"))
    alike = F.abs(F.col("b") / F.col("n") - share) <= ALIKE * error
    tested = own.where("n > 0").join(siblings, ["host", "parent"]).withColumn("alike", alike)
    merged = tested.where("alike").groupBy("host", "parent").agg(F.sum("n").alias("merged_n"), F.sum("b").alias("merged_b"))
    n = F.when(F.col("alike"), F.col("merged_n")).otherwise(F.col("n"))
    b = F.when(F.col("alike"), F.col("merged_b")).otherwise(F.col("b"))
    return tested.join(merged, ["host", "parent"], "left").crossJoin(F.broadcast(overall)).select(
        "host", "template", ((b + PRIOR_PAGES * F.col("prior")) / (n + PRIOR_PAGES)).alias("bad_share")
    )


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, bad_share)`` for every row of ``pages(page_id, url)``.

    ``labels(url, bad)`` are known pages.  A URL that is null or has no ``://`` has an
    empty host and path.  A template without labelled pages has a null share and is allowed.
    """
    checkpoint_root(pages.sparkSession)
    url = F.col("url")
    split = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    known = labels.where("bad is not null").select(url_host(url).alias("host"), url_path(url).alias("path"), F.col("bad").cast("int").alias("bad"))
    paths = (
        split.select("host", "path", F.lit(1).alias("pages"), F.lit(0).alias("labelled"), F.lit(0).alias("bad"))
        .unionByName(known.select("host", "path", F.lit(0).alias("pages"), F.lit(1).alias("labelled"), "bad"))
        .groupBy("host", "path").agg(*(F.sum(c).alias(c) for c in ("pages", "labelled", "bad")))
    )
    templates = path_templates(paths).checkpoint()
    judged = templates.join(template_shares(templates), ["host", "template"], "left").select("host", "path", "template", "bad_share")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(rest), rules, F.when(F.col("bad_share") > BLOCKED_SHARE, "block").otherwise("allow"))
    return split.join(judged, ["host", "path"], "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "bad_share"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page of ``folder``.

    A page's path names the document it publishes; pages of documents labelled as
    low quality are the known bad ones.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    published = F.try_to_number(F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\D[^/]*)?/?$", 1), F.lit("9" * 18)).cast("long")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("bad"))
    return judge_urls(pages, pages.withColumn("doc_id", published).join(labels, "doc_id").select("url", "bad"))
