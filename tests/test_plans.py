"""Plan checks: no Python evaluation anywhere, and filters and column pruning reach the scans."""

from __future__ import annotations

import importlib
import inspect

import pytest

from marketlens.plans import operations, sales

READ_ONLY_MODULES = ("marketlens.plans.audits", "marketlens.plans.sales", "marketlens.plans.customers",
                     "marketlens.plans.catalog", "marketlens.plans.operations")

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _reports():
    out = {}
    for module in READ_ONLY_MODULES:
        m = importlib.import_module(module)
        for name, fn in vars(m).items():
            if inspect.isfunction(fn) and fn.__module__ == m.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                if [p.name for p in params[:2]] == ["spark", "root"] and all(
                        p.default is not inspect.Parameter.empty for p in params[2:]):
                    out[name] = fn
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(_reports()))
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(_reports()[name](spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_order_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(sales.dashboard_metrics(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_id:bigint,order_date:string,total_amount:decimal(12,2)>" in plan


def test_status_filters_reach_the_payment_scan(spark, data_dir):
    plan = _plan(operations.fraud_kpis(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(risk_status)]" in plan
    plan = _plan(operations.payment_failure_summary(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(status,failed)" in plan


def _window_specs(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "windowspecdefinition" in line]


def test_trailing_counts_partition_by_customer_and_day_chunk(spark, data_dir):
    plan = _plan(operations.velocity_check(spark, f"{data_dir}/sf0.001"))
    specs = _window_specs(plan)
    assert specs and all("customer_id" in s and "_c" in s for s in specs)


def test_running_balance_partitions_by_position_and_day(spark, data_dir):
    from marketlens.plans import catalog
    plan = _plan(catalog.movement_ledger(spark, f"{data_dir}/sf0.001"))
    specs = [s for s in _window_specs(plan) if "_before_moves" in s or "quantity" in s]
    assert specs and any("_chunk" in s for s in specs)
