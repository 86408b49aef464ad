"""Approximate reports for dashboards: mergeable sketches and sampling.

Each estimate runs in one pass with memory bounded per group, independent of
the number of rows: HyperLogLog sketches for distinct counts, a frequent-items
sketch for the top categories, quantile summaries for prices, and Bernoulli
sampling for quick spending totals.  All are built-in Spark aggregates, so
partial sketches merge map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgeo.operators import geo
from salesgeo.operators.cleaning import valid_purchases
from salesgeo.plans.geography import country_lookup_of
from salesgeo.plans.purchase_reports import is_finite
from salesgeo.sources.tables import open_tables

# log2 of the HyperLogLog register count: 2^14 registers, about 0.8 % standard error.
HLL_LG_K = 14

# Items the frequent-items sketch tracks; counts are exact while the number of
# distinct items stays below it, and off by at most rows / tracked beyond.
TOP_K_TRACKED = 10_000

# Relative rank accuracy of the quantile summaries: rank error <= n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyer address keys per resolved country, exact purchases."""
    t = open_tables(spark, folder)
    valid = valid_purchases(t.purchase_lines).where(F.col("ip").isNotNull())
    rows = geo.resolve_country(valid, country_lookup_of(t), "ip", "country")
    return rows.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", HLL_LG_K)).cast("double").alias("buyers"),
        F.count(F.lit(1)).alias("purchases"),
    )


def approx_top_categories(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Estimated ten most purchased categories, from one frequent-items sketch."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    top = valid.agg(F.expr(f"approx_top_k(category, {n}, {TOP_K_TRACKED})").alias("_top"))
    return top.select(F.explode("_top").alias("_e")).select(
        F.col("_e.item").alias("category"), F.col("_e.count").cast("double").alias("quantity")
    )


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of finite valid prices per category."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines).where(is_finite("price"))
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        valid.groupBy("category")
        .agg(F.count(F.lit(1)).alias("priced"), q.alias("_q"))
        .select("category", "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct product names per category.

    Names are hashed first, as the sketch itself leaves out empty text.
    """
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    return valid.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("name").isNotNull(), F.xxhash64("name")), HLL_LG_K)).cast("double").alias("products")
    )


def approx_sales_by_country(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Spending per country estimated from a Bernoulli sample of valid purchases.

    Each sampled price is weighted by ``1 / fraction``; ``sampled`` is the
    number of sampled rows behind each estimate.  Sampling happens before the
    country lookup, so the lookup and the shuffle see only the sample.
    """
    t = open_tables(spark, folder)
    sample = valid_purchases(t.purchase_lines).sample(withReplacement=False, fraction=fraction, seed=seed)
    rows = geo.resolve_country(sample, country_lookup_of(t), "ip", "country")
    return rows.groupBy(F.col("country").alias("countryName")).agg(
        (F.sum("price") / F.lit(fraction)).alias("price"), F.count(F.lit(1)).alias("sampled")
    )
