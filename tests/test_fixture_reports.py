"""Golden results of the reports on a thirteen-line fixture with one edge case per line."""

from __future__ import annotations

from salesgeo.plans import country_reports as cr
from salesgeo.plans import purchase_reports as pr


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_top_categories_validated(spark, fixture_folder):
    assert [tuple(r) for r in pr.top_categories(spark, fixture_folder).collect()] == [
        ("toys", 5),
        ("books", 3),
        ("games", 2),
    ]


def test_top_categories_unvalidated(spark, fixture_folder):
    assert [tuple(r) for r in pr.top_categories_unvalidated(spark, fixture_folder).collect()] == [
        ("books", 5),
        ("toys", 5),
        ("games", 3),
    ]


def test_top_products(spark, fixture_folder):
    assert rows(pr.top_products(spark, fixture_folder)) == [
        ("books", "atlas"),
        ("books", "novel"),
        ("games", "chess"),
        ("games", "go"),
        ("toys", "ball"),
        ("toys", "kite"),
    ]


def test_top_products_unvalidated(spark, fixture_folder):
    # In report order: categories, then counts, both falling.
    assert [tuple(r) for r in pr.top_products_unvalidated(spark, fixture_folder).collect()] == [
        ("toys", "ball", 3),
        ("toys", "kite", 2),
        ("games", "chess", 2),
        ("games", "go", 1),
        ("books", "novel", 3),
        ("books", "atlas", 2),
    ]


def test_sales_by_country(spark, fixture_folder):
    got = [tuple(r) for r in cr.sales_by_country(spark, fixture_folder).collect()]
    assert got == [(None, 36.5), ("Alba", 30.0), ("Cora, North", 7.5), ("Borea", -3.0)]


def test_top_countries_ignores_id(spark, fixture_folder):
    got = [tuple(r) for r in cr.top_countries(spark, fixture_folder).collect()]
    assert got == [("Alba", 130.0), (None, 16.5), ("Cora, North", 7.5), ("Borea", -3.0)]


def test_sales_by_country_exact(spark, fixture_folder):
    assert rows(cr.sales_by_country_exact(spark, fixture_folder)) == [("Alba", 16.0)]


def test_country_code_lookup_cases(spark, fixture_folder, tmp_path):
    from conftest import FIXTURE_CODE_LINES, fixture_line_rows, write_tables

    # Invented addresses probing the lookup rules.
    addresses = [" 10.0.0.1 ", "40.0.0.7", "50.0.0.1", "0.0.0.0", "60.0.0.1", "20.0.2.9", "bad", "\t20.0.1.9"]
    lines = [f"{i};c;n;1.0;2017-01-01;{a}" for i, a in enumerate(addresses, start=1)]
    folder = write_tables(
        spark,
        tmp_path / "codes",
        lines=fixture_line_rows(lines),
        code_lines=[(i + 1, line) for i, line in enumerate(FIXTURE_CODE_LINES)],
    )
    got = {r["address"]: r["code"] for r in cr.country_code_lookup(spark, folder).collect()}
    assert got == {
        " 10.0.0.1 ": "1",
        "40.0.0.7": "",
        "50.0.0.1": "99",
        "0.0.0.0": "1",
        "60.0.0.1": None,
        "20.0.2.9": None,
        "bad": None,
        "\t20.0.1.9": "3",
    }


def test_sales_by_continent_levels(spark, fixture_folder):
    got = {(r["level"], r["continent"], r["country"]): (r["sales"], r["purchases"]) for r in cr.sales_by_continent(spark, fixture_folder).collect()}
    assert got[("all", None, None)] == (71.0, 10)
    assert got[("continent", "Europe", None)] == (27.0, 3)
    assert got[("continent", "Asia", None)] == (7.5, 1)
    assert got[("country", None, None)] == (36.5, 6)
    assert got[("continent", None, None)] == (36.5, 6)


def test_malformed_lines_fail_when_asked(spark, tmp_path):
    import pytest

    from conftest import fixture_line_rows, write_tables
    from salesgeo.operators.cleaning import valid_purchases
    from salesgeo.sources.tables import open_tables

    folder = write_tables(spark, tmp_path / "short", lines=fixture_line_rows(["1;toys;ball;1.0;d;1.2.3.4", "2;toys"]))
    lines = open_tables(spark, folder).purchase_lines
    assert valid_purchases(lines).count() == 1
    with pytest.raises(Exception, match="malformed purchase line"):
        valid_purchases(lines, on_malformed="fail").collect()
