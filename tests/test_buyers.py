"""Buyer reports against plain versions on small, made-up purchases."""

from __future__ import annotations

import datetime as dt
import random

from salesgeo.operators.prefixes import heavy_prefixes, with_shared_network
from salesgeo.plans.buyers import session_pieces, sessions_of


def heavy_slowly(rows: list[tuple[int, float]], share: float) -> dict:
    """Every prefix from the longest to the shortest, looking at all rows each time."""
    least, taken, found = share * sum(p for _, p in rows), set(), {}
    for prefix in range(32, 7, -1):
        nets = {}
        for i, (ip, _) in enumerate(rows):
            nets.setdefault(ip >> (32 - prefix), []).append(i)
        for net, inside in nets.items():
            own = sum(rows[i][1] for i in inside if i not in taken)
            if own > 0 and own >= least:
                found[net << (32 - prefix), prefix] = (own, sum(rows[i][1] for i in inside), len(inside))
                taken.update(inside)
    return found


def test_heavy_prefixes(spark):
    rng = random.Random(2)
    for seed in range(3):
        # Whole prices, some refunds, and addresses in few networks, so that all lengths occur.
        rows = [(rng.choice([0, 10 << 24, (10 << 24) + (3 << 16), 4294967295 - 4000]) + int(rng.paretovariate(0.25)) % 4000, float(rng.randint(-20, 100))) for _ in range(700)]
        sales = spark.createDataFrame(rows, "ip bigint, price double")
        got = {(r["start"], r["prefix"]): (r["own"], r["sales"], r["purchases"]) for r in heavy_prefixes(sales, 0.02).collect()}
        assert got == heavy_slowly(rows, 0.02) and len({p for _, p in got}) > 3
    assert heavy_prefixes(sales.limit(0), 0.02).isEmpty()


def test_shared_networks(spark):
    rng = random.Random(5)
    ips = [rng.choice([1 << 24, (1 << 24) + 70_000, 2 << 24, 9 << 24]) + int(rng.paretovariate(0.3)) % 3_000_000 for _ in range(400)] + [None, -5, 2**32]
    want, left = dict.fromkeys(ips), {i for i in ips if i is not None and 0 <= i < 2**32}
    for prefix in (24, 16, 8):
        for net in {i >> (32 - prefix) for i in left}:
            inside = {i for i in left if i >> (32 - prefix) == net}
            if len(inside) >= 6:
                want.update(dict.fromkeys(inside, prefix))
        left -= {i for i in left if want[i]}
    rows = spark.createDataFrame([(i,) for i in ips], "ip bigint")
    got = [tuple(r) for r in with_shared_network(rows, 6).collect()]
    assert sorted(got, key=str) == sorted(((i, want[i]) for i in ips), key=str)
    assert {24, 16, 8, None} == set(want.values())


def test_sessions_merge_pieces_of_any_split(spark):
    t = dt.datetime(2023, 11, 5, 23, 10)

    def at(minutes):
        return t + dt.timedelta(minutes=minutes)

    rows = [
        (1, at(0), 2.0, "toys"), (1, at(29), 3.0, "toys"), (1, at(58), 1.0, "books"),  # past midnight, one session
        (1, at(88), 4.0, "toys"),  # exactly 30 minutes later: a new one
        (2, at(0), 5.0, "toys"), (None, at(0), 1.0, "toys"), (2, None, 1.0, "toys"),
    ]
    purchases = spark.createDataFrame(rows, "ip bigint, event_time timestamp_ntz, price double, category string")
    want = [(1, at(0), at(58), 3, 6.0, 2), (1, at(88), at(88), 1, 4.0, 1), (2, at(0), at(0), 1, 5.0, 1)]
    assert sorted(tuple(r) for r in sessions_of(session_pieces(purchases)).collect()) == want
    halves = session_pieces(purchases.where("price > 2")).unionByName(session_pieces(purchases.where("price <= 2")))
    assert sorted(tuple(r) for r in sessions_of(halves).collect()) == want


def test_shared_networks_read_the_purchases_once(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(3000).selectExpr("id * 50 AS ip").write.parquet(path)
    found = with_shared_network(spark.read.parquet(path), 20)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert found.where("network_prefix = 16").count() == 3000 and found.columns == ["ip", "network_prefix"]
