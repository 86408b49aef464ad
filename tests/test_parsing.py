"""Value cases of the column parsers: ids, prices, address keys, CIDR ranges."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salesgeo.functions.cidr import cidr_host_range
from salesgeo.functions.parsing import address_key, event_time, parse_long, parse_price, split_fields, strip_low_chars


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


ADDRESS_CASES = [
    ("1.2.3.4", 16909060),
    ("01.2.3.4", 16909060),
    ("1.2.3.4.", 16909060),
    ("1.2.3.4.5", 16909060),
    ("255.255.255.255", 4294967295),
    ("10.1", 167837696),
    ("1.2.3", 16909056),
    ("1.2.3.256", 16909312),
    ("1.2.3.-4", 16909052),
    ("256.10.10.10", 4295625226),
    ("010.002.003.004", 167904004),
    ("0.0.0.0", 0),
    ("...", 0),
    ("1.2.3.4.1000", 16909063),
    (" 1.2.3.4", None),
    ("1..3.4", None),
    ("1.2.3.0/24", None),
    ("::1", None),
    ("", None),
    ("bad", None),
    ("1.2.3.99999999999", None),
    (None, None),
]


@pytest.mark.parametrize("text,key", ADDRESS_CASES)
def test_address_key(spark, text, key):
    assert _eval(spark, [text], address_key) == [key]


def test_event_times_stay_as_written(spark):
    texts = ["2023-03-26 02:30:00", "2023-03-26T02:30:00Z", "2023-02-30 10:00:00", "2023-03-26", "2023-03-26 24:00:00", "", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    # A clock that was put forward from 02:00 to 03:00 on that day.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = _eval(spark, texts, lambda c: event_time(c).cast("string"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2023-03-26 02:30:00"] * 2 + [None] * 5


def test_long_ids(spark):
    values = ["42", "+123", "-7", "-1", " 42", "42 ", "1e3", "7.0", "x", "", "99999999999999999999", "٣", "007"]
    assert _eval(spark, values, parse_long) == [42, 123, -7, None, None, None, None, None, None, None, None, None, 7]


def test_prices(spark):
    values = ["10.0", " 5", "1e3", "1.5d", "2f", ".5", "3.", "NaN", "-Infinity", "+Infinity", "-1", "-1.0", "-1e0",
              "-2.5", "abc", "", "1,5", "0x10", "NaNd", "1.2.3"]
    got = _eval(spark, values, parse_price)
    assert got[:7] == [10.0, 5.0, 1000.0, 1.5, 2.0, 0.5, 3.0]
    assert math.isnan(got[7])
    assert got[8:10] == [float("-inf"), float("inf")]
    assert got[10:] == [None, None, None, -2.5, None, None, None, None, None, None]


def test_split_fields(spark):
    values = ["a;b;;c;;", "", ";;;", "a;b", "x;;y"]
    got = _eval(spark, values, split_fields)
    assert got == [["a", "b", "", "c"], [""], [""], ["a", "b"], ["x", "", "y"]]


def test_strip_low_chars(spark):
    assert _eval(spark, ["\t 1.2.3.4 \n", " a b ", ""], strip_low_chars) == ["1.2.3.4", "a b", ""]


@pytest.mark.parametrize(
    "cidr,lo,hi",
    [
        ("10.0.0.0/8", 167772161, 184549374),
        ("10.0.0.0/24", 167772161, 167772414),
        ("10.0.0.77/24", 167772161, 167772414),
        ("10.0.0.0/30", 167772161, 167772162),
        ("10.0.0.0/31", 0, 0),
        ("10.0.0.5/32", 0, 0),
    ],
)
def test_cidr_host_range(spark, cidr, lo, hi):
    got = spark.createDataFrame([(cidr,)], "n string").select(cidr_host_range("n").alias("r")).first()["r"]
    assert (got["lo"], got["hi"]) == (lo, hi)


@pytest.mark.parametrize("bad", ["10.0.0.0", "10.0.0/8", "10.0.0.0/33", "999.0.0.0/24", "abc", "", "1.2.3.4/8 "])
def test_cidr_fails_clearly(spark, bad):
    df = spark.createDataFrame([(bad,)], "n string").select(cidr_host_range("n").alias("r"))
    with pytest.raises(Exception, match="invalid CIDR network text"):
        df.collect()


def test_lookup_file_networks_may_carry(spark):
    df = spark.createDataFrame([("256.0.0.0/8",)], "n string").select(cidr_host_range("n", carry=True).alias("r"))
    assert tuple(df.first()["r"]) == (4294967297, 4311744510)
