"""Every report that has reference SQL must return exactly what DuckDB returns for it."""

from __future__ import annotations

import datetime
import decimal
import glob
import importlib
import math
import os

import duckdb
import pytest

from marketlens.plans.reference_sql import REFERENCE_SQL

PLAN_MODULES = ("marketlens.plans.jobs", "marketlens.streaming.monitors", "marketlens.plans.audits",
                "marketlens.plans.sales", "marketlens.plans.customers", "marketlens.plans.catalog",
                "marketlens.plans.operations")


def plan(name: str):
    for module in PLAN_MODULES:
        m = importlib.import_module(module)
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((0, "") if x is None else (1, str(x)) for x in r))


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in glob.glob(f"{folder}/*.parquet"):
            con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, name, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = plan(name)(spark, folder)
    expected = duck(folder).execute(REFERENCE_SQL[name])
    assert [c[0] for c in expected.description] == df.columns
    want = _sorted(expected.fetchall())
    got = _sorted(df.collect())
    assert len(want) > 0
    assert got == want
