"""End-to-end jobs from raw event files to report tables, and the SQL lookup function."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from conftest import FIXTURE_LINES
from salesgeo.plans import country_reports
from salesgeo.plans.geography import country_index_of
from salesgeo.plans.jobs import ingest_lines, top_categories_job, top_products_job
from salesgeo.sources.tables import open_tables

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_top_categories_job_from_nested_files(spark, tmp_path):
    half = len(FIXTURE_LINES) // 2
    (tmp_path / "events" / "2017-01-07" / "h=12").mkdir(parents=True)
    (tmp_path / "events" / "ev-1.log").write_text("\n".join(FIXTURE_LINES[:half]) + "\n")
    (tmp_path / "events" / "2017-01-07" / "h=12" / "ev-2.log").write_text("\n".join(FIXTURE_LINES[half:]) + "\n")
    url = f"jdbc:derby:memory:jobs_{uuid.uuid4().hex};create=true"
    top_categories_job(spark, str(tmp_path / "events"), url, DERBY)
    top_products_job(spark, str(tmp_path / "events"), url, DERBY, validated=False, connections=2)
    read = spark.read.option("pushDownPredicate", "false")
    cats = sorted(tuple(r) for r in read.jdbc(url, "top_purchased_categories", properties=DERBY).collect())
    assert cats == [("books", 3), ("games", 2), ("toys", 5)]
    products = read.jdbc(url, "top_products_for_categories", properties=DERBY)
    assert products.columns == ["category", "product_name"] and products.count() == 6


def test_sql_country_function(spark, fixture_folder):
    index = country_index_of(open_tables(spark, fixture_folder))
    country_reports.register_country_lookup(spark, index, "country_of", "fixture_buckets")
    got = spark.sql(
        "SELECT country_of(167772161) AS a, country_of(335544585) AS b, country_of(335545097) AS c, "
        "country_of(1) AS d, country_of(CAST(NULL AS BIGINT)) AS e"
    ).first()
    assert tuple(got) == ("Alba", "Cora, North", None, None, None)
    plan = spark.sql("SELECT country_of(id) FROM range(10)")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_ingest_splits_lines_without_loss(spark, small_folder, tmp_path):
    lines = open_tables(spark, small_folder).purchase_lines
    ingest_lines(lines, str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    typed = spark.read.parquet(str(tmp_path / "typed"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert typed.count() + quarantine.count() == lines.count()
    assert quarantine.where(F.col("n_fields") >= 6).count() == 0


def test_saved_country_index_serves_lookups(spark, small_folder, tmp_path):
    from salesgeo.operators.geo import resolve_country
    from salesgeo.operators.cleaning import typed_purchases
    from salesgeo.plans.jobs import save_country_index

    t = open_tables(spark, small_folder)
    path = str(tmp_path / "country_index")
    save_country_index(t.network_blocks, t.country_names, path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("lo").distinct().count()
    facts = typed_purchases(t.purchase_lines).select("file_path", "line_no", "ip")
    got = resolve_country(facts, stored, "ip", "country_name").collect()
    want = country_reports.enrich_country_name(spark, small_folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_country_sales_append(spark, fixture_folder):
    from salesgeo.sinks.jdbc import append_country_sales

    url = f"jdbc:derby:memory:sales_{uuid.uuid4().hex};create=true"
    append_country_sales(country_reports.sales_by_country_exact(spark, fixture_folder), url, DERBY)
    back = spark.read.option("pushDownPredicate", "false").jdbc(url, "top_sales_by_country", properties=DERBY)
    assert [tuple(r) for r in back.collect()] == [("Alba", 16.0)]


def test_sql_function_matches_dataframe_lookup(spark, small_folder):
    from salesgeo.operators.cleaning import typed_purchases

    t = open_tables(spark, small_folder)
    country_reports.register_country_lookup(spark, country_index_of(t), "buyer_country", "small_buckets")
    typed_purchases(t.purchase_lines).select("file_path", "line_no", "ip").createOrReplaceTempView("typed_small")
    got = spark.sql("SELECT file_path, line_no, ip, buyer_country(ip) AS country_name FROM typed_small").collect()
    want = country_reports.enrich_country_name(spark, small_folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
