"""Feed-quality reports on a hand-built table with redeliveries and repeated ids."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import write_tables
from salesgeo.plans import line_quality

T0 = dt.datetime(2023, 10, 1, 8, 0, 0)
T1 = dt.datetime(2023, 10, 1, 11, 0, 0)

# Invented deliveries: ev-1 is delivered again under retry/, ev-2 repeats a line
# inside one file, and id 7 appears on two different lines.
ROWS = [
    ("events/ev-1.log", 1, T0, "1;toys;ball;1.0;2023-10-01 07:55:00;1.2.3.4"),
    ("events/ev-1.log", 2, T0, "7;toys;kite;2.0;2023-10-01 07:56:00;1.2.3.5"),
    ("events/ev-1.log", 3, T0, ""),
    ("events/retry/ev-1.log", 1, T1, "1;toys;ball;1.0;2023-10-01 07:55:00;1.2.3.4"),
    ("events/retry/ev-1.log", 2, T1, "7;toys;kite;2.0;2023-10-01 07:56:00;1.2.3.5"),
    ("events/retry/ev-1.log", 3, T1, ""),
    ("events/2023-10-01/ev-2.log", 1, T0, "9;books;atlas;3.0;2023-10-01 07:00:00;1.2.3.6"),
    ("events/2023-10-01/ev-2.log", 2, T0, "9;books;atlas;3.0;2023-10-01 07:00:00;1.2.3.6"),
    ("events/2023-10-01/ev-2.log", 3, T0, "7;books;novel;4.0;2023-10-01 07:10:00;1.2.3.7"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("quality"), lines=ROWS)


def test_redelivered_lines(spark, folder):
    got = sorted(tuple(r) for r in line_quality.redelivered_lines(spark, folder).collect())
    assert got == [
        ("1;toys;ball;1.0;2023-10-01 07:55:00;1.2.3.4", 2, T0, T1),
        ("7;toys;kite;2.0;2023-10-01 07:56:00;1.2.3.5", 2, T0, T1),
    ]


def test_duplicate_ids(spark, folder):
    got = sorted(tuple(r) for r in line_quality.duplicate_purchase_ids(spark, folder).collect())
    # id 1: two copies in two files; id 7: three rows, two texts, three files;
    # id 9: two copies inside one file.
    assert got == [(1, 2, 1, 2), (7, 3, 2, 3), (9, 2, 1, 1)]
