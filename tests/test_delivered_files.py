"""Reports over raw delivered files, the curated table and the SQL functions on small rows."""

from __future__ import annotations

import uuid

import pytest
from conftest import FIXTURE_BLOCKS, FIXTURE_CODE_LINES, FIXTURE_COUNTRIES, FIXTURE_LINES, fixture_line_rows, write_tables

from salesgeo.operators.geo import code_range_index
from salesgeo.plans import country_reports, curation
from salesgeo.plans.geography import country_index_of
from salesgeo.plans.jobs import country_reports_job
from salesgeo.plans.sql_functions import register_address_functions
from salesgeo.sources.tables import open_tables
from salesgeo.streaming import commits

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def write_csv(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    quoted = [",".join('"' + v.replace('"', '""') + '"' if v else "" for v in (x or "" for x in row)) for row in rows]
    path.write_text("\n".join([header, *quoted]) + "\n")


@pytest.fixture
def delivered(tmp_path):
    """Invented deliveries: event files at two depths and geography CSV files, each with a header."""
    for name, part in (("events/a.log", FIXTURE_LINES[:5]), ("events/2017/01/b.log", FIXTURE_LINES[5:])):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(part) + "\n")
    header = "network,geoname_id,registered,represented,proxy,satellite"
    write_csv(tmp_path / "blocks/1.csv", header, FIXTURE_BLOCKS[:3])
    write_csv(tmp_path / "blocks/2.csv", header, FIXTURE_BLOCKS[3:])
    countries = [(*FIXTURE_COUNTRIES[0][:5], 'Alba "Isles", West'), *FIXTURE_COUNTRIES[1:]]
    write_csv(tmp_path / "countries/1.csv", "geoname_id,locale,continent,name,iso,country", countries)
    return [str(tmp_path / n) for n in ("events", "blocks", "countries")]


def test_country_reports_from_files(spark, delivered, fixture_folder):
    url = f"jdbc:derby:memory:files_{uuid.uuid4().hex};create=true"
    rows = [tuple(r) for r in country_reports_job(spark, *delivered, url, DERBY).collect()]
    for name in ("sales_by_country", "top_countries", "sales_by_country_exact"):
        want = [tuple(r) for r in getattr(country_reports, name)(spark, fixture_folder).collect()]
        want = [('Alba "Isles", West' if c == "Alba" else c, s) for c, s in want]
        assert sorted(((c, s) for r, c, s in rows if r == name), key=str) == sorted(want, key=str)
    stored = spark.read.jdbc(url, "top_sales_by_country", properties=DERBY).collect()
    assert [tuple(r) for r in stored] == [('Alba "Isles", West', 16.0)]


def test_curating_again_replaces_the_table(spark, tmp_path):
    rows = fixture_line_rows()
    again = [("events/retry/ev.log", n, t.replace(year=2018), line) for _, n, t, line in rows]
    folder = write_tables(spark, tmp_path / "in", lines=rows + again, blocks=FIXTURE_BLOCKS, countries=FIXTURE_COUNTRIES)
    t = open_tables(spark, folder)
    table, rejected = str(tmp_path / "table"), str(tmp_path / "rejected")
    for _ in range(2):
        out = curation.curate(t.purchase_lines, country_index_of(t), table, rejected)
        assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4, 5, 6, 10, 11, 12, 13]
        assert out.where("file_path like '%retry%'").isEmpty()
    reasons = commits.read_latest(spark, rejected, ["reason"]).distinct().collect()
    assert {r[0] for r in reasons} == {"bad_id", "bad_price"}


def test_address_functions_in_sql(spark):
    lines = spark.createDataFrame(list(enumerate(FIXTURE_CODE_LINES, 1)), "line_no BIGINT, line STRING")
    register_address_functions(spark, code_range_index(lines))
    texts = spark.createDataFrame([(" 10.0.0.1 ",), ("10.0.0.1",), ("bad",), ("",), (None,), ("40.0.0.9",), ("...",)], "a STRING")
    found = spark.sql("SELECT address_key(a), address_code(a) FROM {texts}", texts=texts).collect()
    # Key 0 lies in the range that blocks without host addresses collapse to.
    assert [tuple(r) for r in found] == [
        (None, "1"), (167772161, "1"), (None, None), (None, None), (None, None), (671088649, ""), (0, "1")
    ]


def test_country_reports_share_one_index(spark, delivered):
    plan = country_reports_job(spark, *delivered)._jdf.queryExecution().optimizedPlan().toString()
    # Blocks and countries are read again only for the exact-address report.
    assert plan.count("] csv") == 2
