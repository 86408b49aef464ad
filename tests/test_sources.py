"""Raw event files at any folder depth, line numbers across input splits, geo CSVs."""

from __future__ import annotations

from salesgeo.plans.purchase_reports import top_categories_of
from salesgeo.operators.cleaning import valid_purchases
from salesgeo.sources.tables import read_countries_csv, read_event_files


def write_files(root, files):
    for rel, lines in files.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines))


def test_event_files_any_depth_with_line_numbers(spark, tmp_path):
    # Invented event files at three folder depths.
    files = {
        "events/ev-1.log": [f"{i};toys;ball;1.0;2017-01-01;10.0.0.{i}" for i in range(1, 4)],
        "events/2023-10-01/ev-2.log": ["7;books;atlas;2.0;2017-01-01;1.2.3.4", "", "x;books;atlas;2.0;d;1.2.3.4"],
        "events/2023/10/01/h=03/ev-3.log": ["9;games;go;3.0;2017-01-01;1.2.3.4"],
    }
    write_files(tmp_path, files)
    got = sorted((r["file_path"].split("events/")[1], r["line_no"], r["line"]) for r in read_event_files(spark, str(tmp_path)).collect())
    want = sorted((rel.split("events/")[1], i + 1, line) for rel, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_line_numbers_survive_many_splits(spark, tmp_path):
    # An invented file large enough to be read in several splits.
    lines = [f"{i};cat{i % 7};name;{i}.5;2017-01-01;1.2.3.4" for i in range(1, 20001)]
    write_files(tmp_path, {"events/big.log": lines})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_event_files(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 5
        got = {r["line_no"]: r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_report_from_raw_files(spark, tmp_path):
    write_files(tmp_path, {"a/b/c/ev.log": ["1;toys;ball;1.0;d;ip", "2;toys;kite;2.0;d;ip", "3;books;x;1;d;ip", "short"]})
    rows = top_categories_of(valid_purchases(read_event_files(spark, str(tmp_path), line_numbers=False))).collect()
    assert [tuple(r) for r in rows] == [("toys", 2), ("books", 1)]


def test_countries_csv_keeps_quoted_commas(spark, tmp_path):
    # Invented countries, one name with a quoted comma and one missing.
    (tmp_path / "c.csv").write_text(
        'geoname_id,locale_code,continent_code,continent_name,country_iso_code,country_name\n'
        '3,en,AS,Asia,CC,"Cora, North"\n'
        "4,en,AS,Asia,DD,\n"
    )
    rows = sorted(tuple(r) for r in read_countries_csv(spark, str(tmp_path / "c.csv")).select("geoname_id", "country_name").collect())
    assert rows == [("3", "Cora, North"), ("4", None)]


def test_raw_lookup_file_and_block_csv_build_indexes(spark, tmp_path):
    from conftest import FIXTURE_CODE_LINES
    from salesgeo.operators.geo import code_range_index, country_range_index
    from salesgeo.sources.tables import read_blocks_csv, read_lookup_file

    # The invented fixture blocks written as raw files, with a padded, tab-separated entry added.
    lookup = FIXTURE_CODE_LINES + [" 70.0.0.0/24 ,\tZZ ,,,0,0"]
    (tmp_path / "lookup.csv").write_text("\n".join(lookup) + "\n")
    codes = sorted(tuple(r) for r in code_range_index(read_lookup_file(spark, str(tmp_path / "lookup.csv"))).collect())
    assert (1174405121, 1174405374, "ZZ") in codes
    assert len(codes) == 7

    (tmp_path / "blocks.csv").write_text(
        "network,geoname_id,registered_country_geoname_id,represented_country_geoname_id,is_anonymous_proxy,is_satellite_provider\n"
        "10.0.0.0/24,1,1,,0,0\n20.0.0.0/16,2,2,,0,0\n"
    )
    countries = spark.createDataFrame([("1", "Alba"), ("2", "Borea")], "geoname_id string, country_name string")
    index = sorted(tuple(r) for r in country_range_index(read_blocks_csv(spark, str(tmp_path / "blocks.csv")), countries).collect())
    assert index == [(167772161, 167772414, "Alba"), (335544321, 335609854, "Borea")]
