"""Forecasts, price elasticity and the sales cube on rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from marketlens.operators import demand
from marketlens.plans import jobs, sales


def test_forecast_repeats_a_steady_season(spark):
    # Two years at 10 a month, but 30 every December; "new" has sold for two months only.
    rows = [("a", date(2023 + m // 12, m % 12 + 1, 5), 30 if m % 12 == 11 else 10) for m in range(24)]
    rows += [("new", date(2024, 11, 1), 5), ("new", date(2024, 12, 1), 5), ("gap", date(2024, 9, 1), 8)]
    sold = spark.createDataFrame(rows, "category string, order_ts date, quantity int")
    found = {(r["category"], r["month"]): r for r in demand.demand_forecast(sold).collect()}
    assert {key for key, _ in found} == {"a", "gap"} and len(found) == 24
    december, june = found["a", date(2025, 12, 1)], found["a", date(2025, 6, 1)]
    assert december["forecast"] > 2.5 * june["forecast"] > 0
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in found.values())
    # Months without sales count as 0: (8, 0, 0, 0) falls by 2.4 a month from 5.6 on, and September is four times the mean.
    assert found["gap", date(2025, 9, 1)]["forecast"] == pytest.approx((8 - 2.4 * 13) * 4)


def test_elasticity_ignores_the_unit_of_money_and_needs_two_prices(spark):
    start = datetime(2025, 1, 6)
    rows = [(1, week, price, units) for week, price, units in [(0, 1, 800), (1, 2, 200), (2, 4, 50)]]
    rows += [(2, week, 3, units) for week, units in enumerate((3, 5, 9))] + [(3, 0, 1, 5), (3, 1, 2, 4)]
    orders = spark.createDataFrame([(week, start + timedelta(weeks=week, days=6)) for week in range(3)], "order_id long, order_ts timestamp")

    def found(factor):
        lines = [(i, week, product, units, Decimal(price * factor)) for i, (product, week, price, units) in enumerate(rows)]
        lines += [(0, *lines[0][1:]), (90, 7, 1, 5, Decimal(1)), (91, 0, None, 5, Decimal(1)), (92, 0, 1, 5, Decimal(0))]
        df = spark.createDataFrame(lines, "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)")
        return {r["product_id"]: (r["weeks"], r["units"], r["elasticity"]) for r in demand.price_elasticity(df, orders).collect()}

    assert found(1)[1] == (3, 1050, pytest.approx(-2.0)) and found(7)[1] == found(1)[1]
    assert found(1)[2] == (3, 17, None) and found(1)[3] == (2, 9, None)


def test_cube_levels_add_up(spark, data_dir, scratch):
    cube = jobs.sales_cube(spark, f"{data_dir}/sf0.001", scratch)
    per_level = {r["level"]: (r["lines"], r["revenue"]) for r in cube.groupBy("level").agg({"lines": "sum", "revenue": "sum"}).toDF("level", "lines", "revenue").collect()}
    assert len(per_level) == 8 and len(set(per_level.values())) == 1
    again = jobs.sales_cube(spark, f"{data_dir}/sf0.001", scratch)
    assert again.count() == cube.count()


def test_state_forecasts(spark, data_dir):
    found = sales.state_revenue_forecast(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["state", "month", "forecast", "lower", "upper"]
    per_state = found.groupBy("state").count().collect()
    assert len(per_state) > 5 and {r["count"] for r in per_state} == {12}
