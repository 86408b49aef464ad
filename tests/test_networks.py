"""Ranges written as networks, merged ranges and compared indexes, against address-by-address versions."""

from __future__ import annotations

import ipaddress
import random

from salesgeo.functions.cidr import network_text, range_networks
from salesgeo.operators.geo import smallest_block_country, smallest_block_index
from salesgeo.operators.ranges import compare_indexes, merge_touching
from salesgeo.plans.geography import country_index_of, country_networks
from salesgeo.sources.tables import open_tables


def random_index(seed: int, top: int = 400) -> list[tuple[int, int, str]]:
    rng, rows, at = random.Random(seed), [], 0
    while at < top:
        at += rng.choice([0, 0, 0, 1, 7])
        hi = at + rng.choice([0, 1, 2, 5, 30, 90])
        rows.append((at, hi, rng.choice(["", "A", "B"])))
        at = hi + 1
    return rows


def test_fewest_networks_of_a_range(spark):
    ends = [(1, 6), (0, 2**32 - 1), (0, 0), (2**32 - 1, 2**32 - 1), (5, 5), (1, 2**32 - 2)]
    rng = random.Random(1)
    ends += [tuple(sorted(rng.sample(range(2**32), 2))) for _ in range(50)] + [tuple(sorted(rng.sample(range(600), 2))) for _ in range(50)]
    rows = spark.createDataFrame(ends, "lo bigint, hi bigint").select("lo", "hi", range_networks("lo", "hi").alias("n"))
    rows = rows.selectExpr("lo", "hi", "explode(n) n").select("lo", "hi", network_text("n.start", "n.prefix").alias("network"))
    got = {}
    for lo, hi, network in rows.collect():
        got.setdefault((lo, hi), set()).add(network)
    for lo, hi in ends:
        assert got[lo, hi] == {str(n) for n in ipaddress.summarize_address_range(ipaddress.IPv4Address(lo), ipaddress.IPv4Address(hi))}


def labels_of(rows, top=600) -> list:
    out = [None] * top
    for lo, hi, label in rows:
        out[lo : hi + 1] = [label] * (hi - lo + 1)
    return out


def runs_of(values) -> list:
    runs = []
    for key, value in enumerate(values):
        if runs and runs[-1][1] == key - 1 and runs[-1][2] == value:
            runs[-1][1] = key
        else:
            runs.append([key, key, value])
    return [tuple(r) for r in runs]


def test_merged_and_compared_indexes(spark):
    for seed in range(4):
        old, new = random_index(seed), random_index(seed + 10)
        frames = [spark.createDataFrame(rows, "lo bigint, hi bigint, label string") for rows in (old, new)]
        # Buckets of 8 keys, so that ranges span many of them.
        merged = sorted(tuple(r) for r in merge_touching(frames[0], ["label"], bucket_bits=3).collect())
        assert merged == [r for r in runs_of(labels_of(old)) if r[2] is not None]
        pairs = list(zip(labels_of(old), labels_of(new)))
        want = [(lo, hi, *pair) for lo, hi, pair in runs_of(pairs) if pair[0] != pair[1]]
        assert sorted(tuple(r) for r in compare_indexes(*frames, bucket_bits=9).collect()) == want
        assert compare_indexes(frames[0], frames[0]).isEmpty()


def test_country_networks_hold_the_index(spark, small_folder):
    index = country_index_of(open_tables(spark, small_folder)).collect()
    want = {}
    for r in index:
        nets = ipaddress.summarize_address_range(ipaddress.IPv4Address(r["lo"]), ipaddress.IPv4Address(r["hi"]))
        want.setdefault(r["label"], []).extend(nets)
    want = sorted((str(n), label) for label, nets in want.items() for n in ipaddress.collapse_addresses(nets))
    assert sorted(tuple(r) for r in country_networks(spark, small_folder).collect()) == want


def test_smallest_block_around_an_address(spark):
    rng = random.Random(8)
    # Nested networks of all lengths in a small part of the address space, some named twice.
    networks = [ipaddress.ip_network(((10 << 24) + rng.randrange(1 << rng.choice([9, 17, 24])), rng.choice([7, 12, 15, 16, 17, 22, 27, 31, 32])), strict=False) for _ in range(120)]
    rows = [(str(n), rng.choice("1234")) for n in networks]
    names = {"1": "A", "2": "B", "3": None}
    blocks = spark.createDataFrame(rows, "network string, geoname_id string")
    countries = spark.createDataFrame(list(names.items()), "geoname_id string, country_name string")
    ends = [int(a) + d for n in networks for a in (n[0], n[-1]) for d in (-1, 0, 1)]
    want = {}
    for ip in ends:
        around = [(n.prefixlen, names[i] or "") for n, (_, i) in zip(networks, rows) if i in names and int(n[0]) <= ip <= int(n[-1])]
        want[ip] = max(around)[1] if around else None
    facts = spark.createDataFrame([(ip,) for ip in want] + [(None,)], "ip bigint")
    found = smallest_block_country(facts, blocks, countries)
    assert {r["ip"]: r["containing"] for r in found.collect()} == want | {None: None}
    assert set(want.values()) == {"A", "B", "", None}
    # Addresses are looked up as they are, not once for each possible length of a network.
    index = smallest_block_index(blocks, countries)
    assert index.ranges.count() <= index.most_rows
    assert "sequence(0, 32" not in found._jdf.queryExecution().analyzed().toString()
