"""Files that arrive between two calls in one session count in the second."""

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from conftest import write_tables

from salesgeo.plans import country_reports, estimates, line_quality, purchase_reports
from salesgeo.sources.tables import read_event_files

# All purchases, networks and countries here are made up.
ARRIVED = dt.datetime(2023, 11, 1, 12)


def blocks(*networks):
    return [(n, "1", "1", None, "0", "0") for n in networks]


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(
        spark, tmp_path / "in",
        lines=[("a", 1, ARRIVED, "1;toys;ball;2.0;2023-11-01 10:00:00;10.0.0.5")],
        blocks=blocks("10.0.0.0/24"),
        countries=[("1", "en", "EU", "Europe", "AA", "Aland")],
        code_lines=[(1, "network,code,registered,represented,proxy,satellite"), (2, "10.0.0.0/24,AA,AA,,0,0")],
    )


def arrive(folder):
    """New files, written without Spark."""
    lines = [(1, "1;toys;ball;2.0;2023-11-01 10:00:00;10.0.0.5"), (2, "2;toys;kite;3.0;2023-11-01 10:00:00;20.0.0.5"), (3, "3;toys;;3.0;2023-11-01 10:00:00;20.0.0.0/24")]
    frame = pd.DataFrame([("b", n, ARRIVED, line) for n, line in lines], columns=["file_path", "line_no", "arrived_at", "line"])
    frame.astype({"arrived_at": "datetime64[us]"}).to_parquet(f"{folder}/purchase_lines.parquet/new.parquet")
    columns = ["network", "geoname_id", "registered_country_geoname_id", "represented_country_geoname_id", "is_anonymous_proxy", "is_satellite_provider"]
    pd.DataFrame(blocks("20.0.0.0/24"), columns=columns).astype({columns[3]: "string"}).to_parquet(f"{folder}/network_blocks.parquet/new.parquet")
    pd.DataFrame([(3, "20.0.0.0/24,BB,BB,,0,0")], columns=["line_no", "line"]).to_parquet(f"{folder}/code_lookup_lines.parquet/new.parquet")


QUERIES = {
    purchase_reports.rank_products: 3,
    line_quality.duplicate_purchase_ids: 1,
    line_quality.redelivered_lines: 1,
    country_reports.sales_by_country_exact: 1,
    estimates.approx_distinct_products_by_category: 1,
}


def test_tables(spark, folder):
    before = {q: q(spark, folder).count() for q in QUERIES}
    country_reports.sales_by_country(spark, folder).collect()
    country_reports.country_code_lookup(spark, folder).collect()
    arrive(folder)
    assert {q: q(spark, folder).count() for q in QUERIES} == QUERIES != before
    assert estimates.approx_distinct_products_by_category(spark, folder).first()["products"] == 3
    assert {r["countryName"]: r["price"] for r in country_reports.sales_by_country(spark, folder).collect()}["Aland"] == 7.0
    assert "BB" in {r["code"] for r in country_reports.country_code_lookup(spark, folder).collect()}


def test_event_files(spark, tmp_path):
    (tmp_path / "a.log").write_text("one\ntwo\n")
    assert read_event_files(spark, str(tmp_path)).count() == 2
    (tmp_path / "b.log").write_text("three\nfour\nfive\n")
    assert read_event_files(spark, str(tmp_path)).count() == 5


@pytest.mark.parametrize("country_id", [None, "77", "1"])
def test_bad_network_fails_in_any_block(spark, folder, country_id):
    write_tables(spark, Path(folder), blocks=[("not-a-cidr", country_id, "1", None, "0", "0")])
    with pytest.raises(Exception, match="not-a-cidr"):
        country_reports.sales_by_country(spark, folder).collect()
