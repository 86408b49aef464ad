"""Spelling groups and level changes against plain versions on small, made-up data."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction
from itertools import combinations

from salesgeo.operators.spelling import close_texts
from salesgeo.plans.products import level_changes, shifts_of, spelling_groups


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_every_close_pair_is_found(spark):
    rng, texts = random.Random(3), set()
    for _ in range(12):
        base = "".join(rng.choices("abé", k=rng.randint(5, 14)))
        for _ in range(12):
            t = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(t))
                t[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "z", "é"])
            texts.add("".join(t))
    texts = sorted(t for t in texts if len(t) >= 3)
    rows = spark.createDataFrame([(i % 2, t, i) for i, t in enumerate(texts)], "g int, t string, id long")
    want = {(i, j) for i, j in combinations(range(len(texts)), 2) if i % 2 == j % 2 and edits(texts[i], texts[j]) <= 2}
    assert {tuple(sorted(p)) for p in close_texts(rows, ["g"], "t", "id").collect()} == want and len(want) > 50


def test_spelling_groups(spark):
    rows = [
        ("toys", "Wooden train", 9), ("toys", "Woden train", 2), ("toys", "wooden traim ", 9), ("toys", "WODEN TRAI", 1),
        ("toys", "Robot A12 set", 5), ("toys", "Robot A13 set", 4), ("toys", "Robt A12 set", 1),
        ("toys", "kite", 3), ("toys", "kitt", 3), ("toys", " KITE", 3), ("books", "Wooden train", 1),
    ]
    got = {r["name"]: r["main_name"] for r in spelling_groups(spark.createDataFrame(rows, "category string, name string, purchases long")).collect()}
    train, robot, kite = "Wooden train", "Robot A12 set", " KITE"
    assert got == {train: train, "Woden train": train, "wooden traim ": train, "WODEN TRAI": train, robot: robot, "Robt A12 set": robot, "kite": kite, kite: kite}


def changes_slowly(values: list[int], least: int) -> list[int]:
    n = len(values)
    price = 3 * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) * math.log(n)
    options = []
    for k in range(n // least):
        for cuts in combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                error = sum(sum((x - Fraction(sum(p), len(p))) ** 2 for x in p) for p in parts)
                options.append((float(error) + k * price, k, cuts))
    low = min(options)[0]
    return list(min(o[1:] for o in options if o[0] <= low * (1 + 1e-12) + 1e-12)[1])


def test_level_changes():
    rng = random.Random(7)
    for _ in range(150):
        levels = [rng.choice([0, 3, 10, 40]) for _ in range(4)]
        values = [max(0, levels[i // 4] + rng.randint(-1, 2) * rng.randint(0, 2)) for i in range(15)]
        assert level_changes(values, 3) == changes_slowly(values, 3), values
    assert level_changes([5] * 40) == [] and level_changes([0] * 20 + [9] * 20) == [20] and level_changes([1, 2]) == []


def test_shifts_count_missing_days_as_zero(spark):
    day = dt.date(2023, 1, 1)
    rows = [(day + dt.timedelta(2 * i), "flat", 4) for i in range(30)] + [(day + dt.timedelta(2 * i), "new", 50) for i in range(12, 30)]
    got = shifts_of(spark.createDataFrame(rows, "event_day date, category string, quantity long")).collect()
    assert [tuple(r) for r in got] == [("new", day + dt.timedelta(24), 0.0, 50.0)]
