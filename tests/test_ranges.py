"""The range index and lookup against a brute-force floor search, plus plan checks."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.sql import functions as F

from salesgeo.operators.ranges import disjoint_ranges, narrowed_bits, range_lookup


def brute_force(ranges, points):
    """Floor search over one range per start (greatest hi, then label), as a map."""
    best = {}
    for lo, hi, label in ranges:
        if lo not in best or (hi, label) > best[lo]:
            best[lo] = (hi, label)
    starts = sorted(best)
    out = []
    for p in points:
        if p is None:
            out.append(None)
            continue
        i = bisect.bisect_right(starts, p) - 1
        if i < 0:
            out.append(None)
            continue
        lo = starts[i]
        hi, label = best[lo]
        # A range ends below the next start.
        end = min(hi, starts[i + 1] - 1) if i + 1 < len(starts) else hi
        out.append(label if p <= end else None)
    return out


def random_ranges(rng, n, span):
    ranges = []
    for _ in range(n):
        lo = rng.randrange(0, span)
        width = rng.choice([0, 1, 5, 300, 70_000, 2_000_000])
        ranges.append((lo, lo + width, rng.choice("ABCDE")))
    # Repeated starts and an exact duplicate.
    ranges.append((ranges[0][0], ranges[0][1] + 10, "Z"))
    ranges.append(ranges[1])
    return ranges


@pytest.mark.parametrize("bits,broadcast_rows", [(16, 1_000_000), (8, None), (20, 0)])
def test_lookup_matches_floor_search(spark, bits, broadcast_rows):
    rng = random.Random(bits)
    span = 1 << 26
    ranges = random_ranges(rng, 400, span)
    points = [rng.randrange(0, span) for _ in range(3000)] + [r[0] for r in ranges[:50]] + [None, -5]
    index = disjoint_ranges(
        spark.createDataFrame(ranges, "lo bigint, hi bigint, label string"),
        order=["hi", "label"],
        payload=["hi", "label"],
        bucket_bits=bits,
    )
    facts = spark.createDataFrame(list(enumerate(points)), "pos int, ip bigint")
    got = range_lookup(facts, "ip", index, {"label": "label"}, bits, broadcast_rows).collect()
    assert len(got) == len(points)
    by_pos = {r["pos"]: r["label"] for r in got}
    assert [by_pos[i] for i in range(len(points))] == brute_force(ranges, points)


def test_index_is_disjoint(spark):
    rng = random.Random(7)
    ranges = random_ranges(rng, 300, 1 << 24)
    index = disjoint_ranges(
        spark.createDataFrame(ranges, "lo bigint, hi bigint, label string"), ["hi", "label"], ["hi", "label"]
    ).orderBy("lo").collect()
    assert len(index) == len({r[0] for r in ranges})
    for a, b in zip(index, index[1:]):
        assert a["lo"] <= a["hi"] < b["lo"]


def test_lookup_plan_has_no_nested_loop_or_python(spark):
    index = spark.createDataFrame([(1, 10, "a"), (20, 30, "b")], "lo bigint, hi bigint, label string")
    facts = spark.range(100).select(F.col("id").alias("ip"))
    plan = range_lookup(facts, "ip", index, {"label": "label"})._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashJoin" in plan


def test_spread_rank_matches_window_rank(spark):
    from salesgeo.operators.ranking import rank_within, rank_within_spread

    rng = random.Random(3)
    # One hot group holding most rows, a NULL group and small groups.
    rows = [("hot", f"p{i}", rng.randrange(50)) for i in range(3000)]
    rows += [(None, f"q{i}", rng.randrange(5)) for i in range(40)]
    rows += [(f"g{i % 7}", f"r{i}", rng.randrange(9)) for i in range(200)]
    df = spark.createDataFrame(rows, "category string, product_name string, count bigint")
    order = [F.desc("count"), F.asc("product_name")]
    want = sorted((tuple(r) for r in rank_within(df, ["category"], order).collect()), key=str)
    got = sorted((tuple(r) for r in rank_within_spread(df, ["category"], "count", "product_name").collect()), key=str)
    assert got == want


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_aggregate_lookup_same_on_both_paths(spark, broadcast_rows):
    from salesgeo.operators.ranges import range_lookup_aggregate

    rng = random.Random(5)
    ranges = random_ranges(rng, 300, 1 << 22)
    # A third of the facts on one hot key, plus NULL keys.
    points = [77] * 2000 + [rng.randrange(0, 1 << 22) for _ in range(4000)] + [None] * 50
    facts = spark.createDataFrame(
        [(p, f"g{i % 3}", float(i % 7)) for i, p in enumerate(points)], "ip bigint, grp string, price double"
    )
    index = disjoint_ranges(
        spark.createDataFrame(ranges, "lo bigint, hi bigint, label string"), ["hi", "label"], ["hi", "label"]
    )
    got = range_lookup_aggregate(
        facts, "ip", index, {"label": "country"}, ["grp"], {"price": "sales"}, "n", broadcast_rows=broadcast_rows
    ).collect()
    labels = brute_force(ranges, points)
    want = {}
    for (p, grp, price), label in zip([(p, f"g{i % 3}", float(i % 7)) for i, p in enumerate(points)], labels):
        s, n = want.get((label, grp), (0.0, 0))
        want[(label, grp)] = (s + price, n + 1)
    assert {(r["country"], r["grp"]): (r["sales"], r["n"]) for r in got} == want


def test_buckets_of_large_indexes_hold_few_ranges():
    assert [narrowed_bits(n) for n in (0, 20_000, 200_000)] == [16, 16, 16]
    for rows in (2_000_000, 12_000_000, 100_000_000):
        buckets = 1 << (32 - narrowed_bits(rows))
        assert rows / buckets <= 8 and buckets <= rows
