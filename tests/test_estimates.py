"""Approximate reports stay within their error bounds of the exact reports."""

from __future__ import annotations

import math

import pytest

from salesgeo.plans import country_reports, estimates, purchase_reports


def test_buyers_within_five_percent(spark, small_folder):
    exact = {r["country"]: r["buyers"] for r in country_reports.buyers_by_country(spark, small_folder).collect()}
    approx = {r["country"]: (r["buyers"], r["purchases"]) for r in estimates.approx_buyers_by_country(spark, small_folder).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k][0] - v) <= 0.05 * v


def test_distinct_products_within_five_percent(spark, small_folder):
    exact = {r[0]: r[1] for r in purchase_reports.distinct_products_by_category(spark, small_folder).collect()}
    approx = {r[0]: r[1] for r in estimates.approx_distinct_products_by_category(spark, small_folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_top_categories_membership_and_counts(spark, small_folder):
    exact = {r[0]: r[1] for r in purchase_reports.count_by_category(spark, small_folder).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    approx = {r[0]: r[1] for r in estimates.approx_top_categories(spark, small_folder).collect()}
    assert len(approx) == 10
    for k, q in approx.items():
        assert abs(q - exact[k]) <= 0.01 * exact[k]
        assert exact[k] >= 0.99 * tenth
    for k, v in exact.items():
        if v > 1.01 * tenth:
            assert k in approx


def test_price_quantile_ranks(spark, small_folder):
    from pyspark.sql import functions as F

    from salesgeo.operators.cleaning import valid_purchases
    from salesgeo.plans.purchase_reports import is_finite
    from salesgeo.sources.tables import open_tables

    prices = valid_purchases(open_tables(spark, small_folder).purchase_lines).where(is_finite("price"))
    by_cat = {}
    for r in prices.groupBy("category").agg(F.sort_array(F.collect_list("price")).alias("p")).collect():
        by_cat[r[0]] = r[1]
    for r in estimates.approx_price_quantiles_by_category(spark, small_folder).collect():
        values = by_cat[r["category"]]
        n = len(values)
        assert r["priced"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert est in values
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1)


def test_sampled_sales_scale_up(spark, small_folder):
    rows = estimates.approx_sales_by_country(spark, small_folder, fraction=1.0).collect()
    exact = {r[0]: r[1] for r in country_reports.sales_by_country(spark, small_folder).collect()}
    got = {r["countryName"]: r["price"] for r in rows}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (math.isnan(v) and math.isnan(got[k])) or got[k] == pytest.approx(v, rel=1e-9, abs=1e-6)
    sampled = {r["countryName"]: r["sampled"] for r in estimates.approx_sales_by_country(spark, small_folder, 0.5).collect()}
    total = sum(r["purchases"] for r in country_reports.category_sales_by_country(spark, small_folder).collect())
    assert 0.4 * total < sum(sampled.values()) < 0.6 * total
