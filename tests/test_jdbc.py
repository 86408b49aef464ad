"""Report tables written over JDBC to an in-process Derby database."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from salesgeo.sinks import jdbc
from salesgeo.sinks.jdbc import append_top_categories, append_top_products, replace_report_days, write_report

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}

# The reports below are invented rows; the database lives in memory in this process.


def _url():
    return f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true"


def _read(spark, url, table):
    return spark.read.option("pushDownPredicate", "false").jdbc(url, table, properties=DERBY)


def test_append_twice_keeps_both_runs(spark):
    url = _url()
    report = spark.createDataFrame([("toys", 5), ("books", 3)], "category string, quantity bigint")
    append_top_categories(report, url, DERBY)
    append_top_categories(report, url, DERBY)
    rows = sorted(tuple(r) for r in _read(spark, url, "top_purchased_categories").collect())
    assert rows == [("books", 3), ("books", 3), ("toys", 5), ("toys", 5)]


def test_product_report_drops_count(spark):
    url = _url()
    report = spark.createDataFrame([("toys", "ball", 3), ("toys", None, 1)], "category string, product_name string, count bigint")
    append_top_products(report, url, DERBY, connections=2)
    back = _read(spark, url, "top_products_for_categories")
    assert back.columns == ["category", "product_name"]
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted([("toys", None), ("toys", "ball")], key=str)


def test_overwrite_mode(spark):
    url = _url()
    first = spark.createDataFrame([("A", 1.5)], "country string, sales double")
    write_report(first, url, "top_sales_by_country", DERBY)
    write_report(spark.createDataFrame([("B", 2.0)], "country string, sales double"), url, "top_sales_by_country", DERBY, mode="overwrite")
    assert [tuple(r) for r in _read(spark, url, "top_sales_by_country").collect()] == [("B", 2.0)]


def test_repeated_and_stopped_runs_leave_each_day_once(spark, monkeypatch):
    url, first, second = _url(), dt.date(2023, 11, 1), dt.date(2023, 11, 2)

    def reports(day, n):
        return {
            "top_purchased_categories": spark.createDataFrame([(day, "toys", n), (day, None, 1)], "run_day date, category string, quantity bigint"),
            "top_sales_by_country": spark.createDataFrame([(day, "Alba", float(n))], "run_day date, country string, sales double"),
        }

    def tables():
        return [sorted((tuple(r) for r in _read(spark, url, t).collect()), key=str) for t in reports(first, 0)]

    replace_report_days(reports(first, 5), url, DERBY)
    replace_report_days(reports(second, 7), url, DERBY)
    replace_report_days(reports(first, 6), url, DERBY)
    want = [[(first, "toys", 6), (first, None, 1), (second, "toys", 7), (second, None, 1)], [(first, "Alba", 6.0), (second, "Alba", 7.0)]]
    assert tables() == [sorted(rows, key=str) for rows in want]

    def broken(spark, url, properties, moved, *rest):
        # The second report cannot be moved: its columns are not there.
        move(spark, url, properties, {t: (s, c if t == "top_purchased_categories" else ["missing"]) for t, (s, c) in moved.items()}, *rest)

    move = jdbc._move
    monkeypatch.setattr(jdbc, "_move", broken)
    with pytest.raises(Exception, match="(?i)missing"):
        replace_report_days(reports(first, 8), url, DERBY)
    monkeypatch.undo()
    assert tables() == [sorted(rows, key=str) for rows in want]
