"""Laws between reports: totals add up across reports and lookups keep row counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salesgeo.plans import country_reports, line_quality, purchase_reports


def _sum(rows, i):
    vals = [r[i] for r in rows]
    return sum(vals)


def test_category_counts_add_up_to_valid_rows(spark, small_folder):
    valid = line_quality.purchases_valid(spark, small_folder).count()
    assert _sum(purchase_reports.count_by_category(spark, small_folder).collect(), 1) == valid
    assert _sum(purchase_reports.count_by_product(spark, small_folder).collect(), 2) == valid


def test_top_products_is_rank_filter(spark, small_folder):
    ranked = purchase_reports.rank_products(spark, small_folder).where("rank <= 10").select("category", "product_name")
    top = purchase_reports.top_products(spark, small_folder)
    assert sorted(map(tuple, ranked.collect()), key=str) == sorted(map(tuple, top.collect()), key=str)


def test_enrichment_keeps_every_row(spark, small_folder):
    typed = line_quality.purchases_typed(spark, small_folder).count()
    assert country_reports.enrich_country_name(spark, small_folder).count() == typed
    assert country_reports.country_code_lookup(spark, small_folder).count() == typed


def test_country_totals_add_up(spark, fixture_folder):
    total = line_quality.purchases_valid(spark, fixture_folder).agg(F.sum("price")).first()[0]
    by_country = _sum(country_reports.sales_by_country(spark, fixture_folder).collect(), 1)
    by_pair = _sum(country_reports.category_sales_by_country(spark, fixture_folder).collect(), 2)
    by_day = _sum(country_reports.daily_sales_by_country(spark, fixture_folder).collect(), 2)
    assert by_country == pytest.approx(total) and by_pair == pytest.approx(total) and by_day == pytest.approx(total)


def test_rollup_levels_add_up(spark, small_folder):
    rows = country_reports.sales_by_continent(spark, small_folder).collect()
    grand = [r for r in rows if r["level"] == "all"]
    assert len(grand) == 1
    for level in ("country", "continent"):
        purchases = sum(r["purchases"] for r in rows if r["level"] == level)
        assert purchases == grand[0]["purchases"]
        sales = [r["sales"] for r in rows if r["level"] == level]
        if not any(math.isnan(s) for s in sales):
            assert sum(sales) == pytest.approx(grand[0]["sales"])


def test_rejections_and_valid_rows_partition_the_lines(spark, small_folder):
    from salesgeo.sources.tables import open_tables

    lines = open_tables(spark, small_folder).purchase_lines.count()
    rejected = line_quality.rejected_lines(spark, small_folder)
    geo_ok_valid = line_quality.purchases_valid(spark, small_folder).where("ip IS NOT NULL").count()
    assert rejected.count() + geo_ok_valid == lines
    summary = line_quality.rejected_line_summary(spark, small_folder).collect()
    assert sum(r["lines"] for r in summary) == rejected.count()
