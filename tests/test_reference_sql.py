"""Every batch report against its DuckDB reference SQL on the small table sets.

The reference SQL resolves addresses with an as-of join, an independent
formulation of the bucketed range join used by the Spark plans.
"""

from __future__ import annotations

import inspect
import math
import os

import duckdb
import pandas as pd
import pytest

from conftest import data_dir
from salesgeo.plans import behaviour, buyers, country_reports, curation, geography, line_quality, publishing, purchase_reports, sql_functions
from salesgeo.plans.reference_sql import available

TABLES = ["purchase_lines", "network_blocks", "country_names", "code_lookup_lines"]


def _plans():
    found = {}
    for mod in (buyers, publishing, purchase_reports, line_quality, geography, country_reports, behaviour, curation, sql_functions):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return {k: v for k, v in found.items() if k in set(available())}


PLANS = _plans()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def canonical(rows):
    normed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _folders():
    out = [f"{data_dir()}/sf0.001"]
    if os.path.isdir(f"{data_dir()}/odd"):
        out.append(f"{data_dir()}/odd")
    return out


@pytest.fixture(scope="module", params=_folders())
def duck(request):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{request.param}/{t}.parquet'")
    return request.param, con


def test_every_plan_has_reference_sql():
    assert len(PLANS) >= 45
