"""Published reports and the stored index stay whole when runs are repeated, split or stopped."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import BLOCKS_SCHEMA, COUNTRIES_SCHEMA, FIXTURE_COUNTRIES
from salesgeo.operators.geo import country_range_index
from salesgeo.plans.geography import country_lookup_of
from salesgeo.plans.index_updates import stored_index, update_country_index
from salesgeo.plans.publishing import publish_days, published_reports
from salesgeo.sources.tables import open_tables
from salesgeo.streaming import commits


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_days_are_published_once(spark, fixture_folder, tmp_path, monkeypatch):
    t = open_tables(spark, fixture_folder)
    index, once, often = country_lookup_of(t), str(tmp_path / "once"), str(tmp_path / "often")
    # The fixture's lines on two days.
    later = F.when(F.col("line_no") > 3, F.expr("INTERVAL 1 DAY")).otherwise(F.expr("INTERVAL 0 DAY"))
    lines = t.purchase_lines.withColumn("arrived_at", F.col("arrived_at") + later)
    first = F.to_date("arrived_at") == F.lit(dt.date(2017, 1, 8))
    publish_days(lines, index, once)
    want = rows_of(published_reports(spark, once))
    assert {r[0] for r in want} == {dt.date(2017, 1, 8), dt.date(2017, 1, 9)} and len({r[1] for r in want}) == 3

    publish_days(lines.where(~first), index, often)
    publish_days(lines.where(first).limit(1), index, often)  # an incomplete delivery, published too early
    publish_days(lines, index, often)
    assert rows_of(published_reports(spark, often)) == want

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(commits, "_record_parts", stop)
    with pytest.raises(RuntimeError, match="stopped"):  # the reports are written, but not yet recorded
        publish_days(lines.where(first).limit(1), index, often)
    monkeypatch.undo()
    assert rows_of(published_reports(spark, often)) == want


def label_at(ranges, key):
    return next((r["label"] for r in ranges.values() if r["lo"] <= key <= r["hi"]), None)


def test_index_updates_equal_a_full_rebuild(spark, tmp_path):
    rng, store = random.Random(11), str(tmp_path / "store")
    countries = spark.createDataFrame([*FIXTURE_COUNTRIES, ("4", "en", "AS", "Asia", "DD", None)], COUNTRIES_SCHEMA)

    def block():
        prefix = rng.choice([4, 7, 9, 15, 16, 20, 24, 30, 32])
        start = rng.choice([0, 3 << 24, (9 << 24) + 4096, rng.randrange(2**32)]) >> (32 - prefix) << (32 - prefix)
        return (".".join(str(start >> s & 255) for s in (24, 16, 8, 0)) + f"/{prefix}", rng.choice("12345"), None, None, "0", "0")

    edition, before = [block() for _ in range(40)], {}
    for _ in range(3):
        blocks = spark.createDataFrame(edition, BLOCKS_SCHEMA)
        changes = update_country_index(blocks, countries, store)
        want = country_range_index(blocks, countries)
        assert rows_of(stored_index(spark, store)) == rows_of(want)
        now = {r["lo"]: r for r in want.collect()}
        found = changes.orderBy("lo").collect()
        edges = {e for ranges in (before, now) for r in ranges.values() for e in (r["lo"], r["hi"] + 1)}
        for key in edges:
            pair = label_at(before, key), label_at(now, key)
            listed = [(r["old_country"], r["new_country"]) for r in found if r["lo"] <= key <= r["hi"]]
            assert listed == ([pair] if pair[0] != pair[1] else [])
        assert all(a["hi"] < b["lo"] for a, b in zip(found, found[1:]))
        before = now
        edition = edition[3:] + [block() for _ in range(2)]
    assert update_country_index(blocks, countries, store).isEmpty()
    with pytest.raises(Exception, match="invalid CIDR"):
        update_country_index(blocks.union(spark.createDataFrame([("1.2.3/8", "1", None, None, "0", "0")], BLOCKS_SCHEMA)), countries, store)
    assert rows_of(stored_index(spark, store)) == rows_of(want)
