"""Plan shapes that keep the reports scalable: pruned scans, bounded top-N,
hash joins for lookups and no row-at-a-time Python in the hot path."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from salesgeo.operators.ranges import disjoint_ranges, range_lookup
from salesgeo.plans import country_reports, purchase_reports
from salesgeo.sources.tables import open_tables
from salesgeo.streaming import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_count_reads_only_needed_columns(spark, small_folder, capsys):
    df = purchase_reports.count_by_category(spark, small_folder)
    df.explain("formatted")
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", capsys.readouterr().out)
    assert schemas and all("arrived_at" not in s and "line:" in s for s in schemas)
    assert "BatchEvalPython" not in plan_of(df) and "ArrowEvalPython" not in plan_of(df)


def test_top_n_is_bounded_before_the_shuffle(spark, small_folder):
    assert "WindowGroupLimit" in plan_of(purchase_reports.top_products(spark, small_folder))
    assert "TakeOrderedAndProject" in plan_of(purchase_reports.top_categories(spark, small_folder))


@pytest.mark.parametrize("rows", [jobs.lines_in_event_time, jobs.unplaced_lines])
def test_event_times_are_parsed_once_per_line(spark, small_folder, rows):
    plan = rows(open_tables(spark, small_folder).purchase_lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as timestamp_ntz") + plan.count("AS TIMESTAMP_NTZ") == 1


@pytest.mark.parametrize("report", [country_reports.sales_by_country, country_reports.top_countries, country_reports.country_code_lookup])
def test_lookups_use_hash_joins(spark, small_folder, report):
    plan = plan_of(report(spark, small_folder))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_skewed_keys_on_the_shuffled_path(spark):
    rng = random.Random(11)
    ranges = [(i * 1000, i * 1000 + 500, f"c{i % 9}") for i in range(2000)]
    hot = 5 * 1000 + 7
    # A third of all facts share one busy key.
    points = [hot] * 3000 + [rng.randrange(0, 2_000_000) for _ in range(6000)]
    index = disjoint_ranges(spark.createDataFrame(ranges, "lo bigint, hi bigint, label string"), ["hi", "label"], ["hi", "label"])
    facts = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "pos int, ip bigint")
    out = range_lookup(facts, "ip", index, {"label": "label"}, bucket_bits=12, broadcast_rows=0)
    rows = out.collect()
    assert len(rows) == len(points)
    by_pos = {r["pos"]: r["label"] for r in rows}
    for i, p in enumerate(points):
        lo = (p // 1000) * 1000
        want = f"c{(p // 1000) % 9}" if p - lo <= 500 and p // 1000 < 2000 else None
        assert by_pos[i] == want
    assert out.where(F.col("ip") == hot).select("label").distinct().collect()[0][0] == "c5"


def test_spread_only_when_scan_has_few_splits(spark, tmp_path):
    from salesgeo.sources.tables import spread_over_cores

    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(4000).select(F.col("id").cast("string").alias("file_path"), F.col("id").alias("line_no"))
    rows.coalesce(1).write.parquet(str(tmp_path / "one"))
    rows.repartition(cores * 2).write.parquet(str(tmp_path / "many"))
    one = spread_over_cores(spark.read.parquet(str(tmp_path / "one")), ["file_path", "line_no"])
    many = spread_over_cores(spark.read.parquet(str(tmp_path / "many")), ["file_path", "line_no"])
    assert "Exchange" in plan_of(one) and one.rdd.getNumPartitions() == cores
    assert "Exchange" not in plan_of(many)
    assert one.count() == many.count() == 4000
