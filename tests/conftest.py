"""Shared fixtures: one local Spark session and helpers that build input tables."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from salesgeo.session import local_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app_name="salesgeo-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{data_dir()}/sf0.001"


LINES_SCHEMA = "file_path STRING, line_no BIGINT, arrived_at TIMESTAMP_NTZ, line STRING"
BLOCKS_SCHEMA = (
    "network STRING, geoname_id STRING, registered_country_geoname_id STRING, "
    "represented_country_geoname_id STRING, is_anonymous_proxy STRING, is_satellite_provider STRING"
)
COUNTRIES_SCHEMA = (
    "geoname_id STRING, locale_code STRING, continent_code STRING, continent_name STRING, "
    "country_iso_code STRING, country_name STRING"
)


def write_tables(spark, folder: Path, lines=None, blocks=None, countries=None, code_lines=None) -> str:
    """Write the given rows as the four input tables under ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    if lines is not None:
        spark.createDataFrame(lines, LINES_SCHEMA).write.mode("overwrite").parquet(str(folder / "purchase_lines.parquet"))
    if blocks is not None:
        spark.createDataFrame(blocks, BLOCKS_SCHEMA).write.mode("overwrite").parquet(str(folder / "network_blocks.parquet"))
    if countries is not None:
        spark.createDataFrame(countries, COUNTRIES_SCHEMA).write.mode("overwrite").parquet(
            str(folder / "country_names.parquet")
        )
    if code_lines is not None:
        spark.createDataFrame(code_lines, "line_no BIGINT, line STRING").write.mode("overwrite").parquet(
            str(folder / "code_lookup_lines.parquet")
        )
    return str(folder)


# Invented purchase lines covering one edge case each (see the comments).
FIXTURE_LINES = [
    "1;toys;ball;10.0;2017-01-01;10.0.0.1",  # first host of a block
    "2;toys;ball;20.0;2017-01-01;10.0.0.254",  # last host
    "3;toys;kite;5.0;2017-01-02;10.0.0.0",  # network address: no match
    "4;books;atlas;7.5;2017-01-02;20.0.1.9",  # nested block wins
    "5;books;atlas;2.5;2017-01-03;20.0.2.9",  # past the nested block: outer no longer matches
    "6;books;novel;-3.0;not-a-date;20.0.0.9",  # refund and bad date are kept
    "x;books;novel;100.0;2017-01-04;10.0.0.2",  # bad id
    "8;books;novel;abc;2017-01-04;10.0.0.3",  # bad price
    "9;games;chess;-1;2017-01-05;10.0.0.4",  # -1 marks a failed price
    "10;games;chess;4.0;2017-01-05;bad-ip",  # bad address
    "11;games;go;8.0;2017-01-06;30.0.0.5",  # a /32 block has no hosts
    "12;toys;ball;1.0;2017-01-06;40.0.0.7;extra",  # extra field; block without an id
    "13;toys;kite;16.0;2017-01-07;10.0.0.0/24",  # CIDR text instead of an address
]

FIXTURE_BLOCKS = [
    ("10.0.0.0/24", "1", None, None, "0", "0"),
    ("20.0.0.0/16", "2", None, None, "0", "0"),
    ("20.0.1.0/24", "3", None, None, "0", "0"),
    ("30.0.0.5/32", "1", None, None, "0", "0"),
    ("40.0.0.0/24", "", None, None, "0", "0"),
    ("50.0.0.0/24", "99", None, None, "0", "0"),
    ("60.0.0.0/24", "2", None, None, "0", "0"),
]

FIXTURE_COUNTRIES = [
    ("1", "en", "EU", "Europe", "AA", "Alba"),
    ("2", "en", "EU", "Europe", "BB", "Borea"),
    ("3", "en", "AS", "Asia", "CC", "Cora, North"),
]

FIXTURE_CODE_LINES = [
    "network,geoname_id,c2,c3,c4,c5",
    "10.0.0.0/24,1,,,0,0",
    "20.0.0.0/16,2,,,0,0",
    "20.0.1.0/24,3,,,0,0",
    "30.0.0.5/32,1,,,0,0",
    "40.0.0.0/24,,,,0,0",
    "50.0.0.0/24,99,,,0,0",
    "60.0.0.0/24,2",
]


def fixture_line_rows(lines=FIXTURE_LINES):
    t = dt.datetime(2017, 1, 8, 12, 0, 0)
    half = len(lines) // 2
    rows = []
    for i, line in enumerate(lines):
        path = "events/ev-1.log" if i < half else "events/2017-01-07/h=12/ev-2.log"
        rows.append((path, (i if i < half else i - half) + 1, t if i < half else t + dt.timedelta(hours=1), line))
    return rows


@pytest.fixture(scope="session")
def fixture_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("fixture")
    return write_tables(
        spark,
        folder,
        lines=fixture_line_rows(),
        blocks=FIXTURE_BLOCKS,
        countries=FIXTURE_COUNTRIES,
        code_lines=[(i + 1, line) for i, line in enumerate(FIXTURE_CODE_LINES)],
    )
