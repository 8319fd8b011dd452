"""Every report runs on the odd tables (nulls, repeated rows, repeated keys) and keeps the
schema it has on clean tables."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

PLAN_MODULES = ("marketlens.plans.jobs", "marketlens.streaming.monitors", "marketlens.plans.audits",
                "marketlens.plans.sales", "marketlens.plans.customers", "marketlens.plans.catalog",
                "marketlens.plans.operations")


def _reports():
    out = {}
    for module in PLAN_MODULES:
        m = importlib.import_module(module)
        for name, fn in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_optional:
                out.setdefault(name, fn)
    return out


REPORTS = _reports()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_runs_on_odd_tables(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    fn = REPORTS[name]
    got = fn(spark, odd)
    got.collect()
    assert got.schema.simpleString() == fn(spark, f"{data_dir}/sf0.001").schema.simpleString()
