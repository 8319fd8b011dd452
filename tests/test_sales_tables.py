"""Settlement, cohorts, baskets, comparisons and filters on small made-up rows, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.filters import Selection
from marketlens.operators import alerts, campaigns, customers, orders, seasonality
from marketlens.plans import jobs, sales
from marketlens.sources.schemas import schema
from marketlens.sources.tables import Tables


def _table(spark, name, rows, ddl):
    made = spark.createDataFrame(rows, ddl)
    made = made.select(*[F.col(c).cast(schema(name)[c].dataType).alias(c) for c in made.columns])
    return spark.createDataFrame([], schema(name)).unionByName(made, allowMissingColumns=True)


def test_settlement_of_paid_short_refunded_and_invalid_orders(spark):
    placed = spark.createDataFrame([(1, Decimal("10.00"), "paid"), (2, Decimal("10.00"), "unpaid"), (3, Decimal("10.00"), "paid"), (4, None, None)],
                                   "order_id long, total_amount decimal(12,2), payment_status string")
    paid = _table(spark, "payments", [(1, "completed", "10.00"), (2, "completed", "4.00"), (3, "refunded", "10.00"), (3, "failed", "9.00"), (None, "completed", "1.00")],
                  "order_id long, status string, amount string")
    back = _table(spark, "return_requests", [(1, "3.00", "2025-01-02"), (1, "5.00", None)], "order_id long, refund_amount string, refund_completed_at string")
    found = {r["order_id"]: r for r in orders.order_settlement(placed, paid, back).collect()}
    assert {k: (r["settlement"], r["status_conflict"]) for k, r in found.items()} == {
        1: ("settled", False), 2: ("underpaid", True), 3: ("refunded", True), 4: ("invalid_total", False)}
    assert found[1]["net"] == Decimal("7.00") and found[2]["balance"] == Decimal("6.00") and found[4]["balance"] is None


def test_cohorts_have_a_row_for_every_month_since(spark):
    rows = [(1, "2025-01-05", "10"), (1, "2025-03-01", "5"), (2, "2025-01-09", "1"), (3, "2025-03-31", "2"), (None, "2025-05-01", "9"), (4, "2025-06-01", "0")]
    placed = spark.createDataFrame(rows, "customer_id long, day string, amount string").select(
        "customer_id", F.to_timestamp("day").alias("order_ts"), F.col("amount").cast("decimal(12,2)").alias("total_amount"))
    found = [tuple(r) for r in customers.cohort_retention(placed).orderBy("cohort_month", "month_number").collect()]
    assert found == [(date(2025, 1, 1), 0, 2, 2, 100.0, Decimal(11)), (date(2025, 1, 1), 1, 2, 0, 0.0, Decimal(0)),
                     (date(2025, 1, 1), 2, 2, 1, 50.0, Decimal(5)), (date(2025, 3, 1), 0, 1, 1, 100.0, Decimal(2))]


def test_affinity_counts_distinct_products_per_basket(spark):
    lines = spark.createDataFrame([(1, 7), (1, 8), (1, 8), (2, 7), (2, 8), (2, 9), (3, 7), (4, None)], "order_id long, product_id long")
    found = {(r["product_a"], r["product_b"]): r for r in orders.product_affinity(lines).collect()}
    assert {k: r["baskets"] for k, r in found.items()} == {(7, 8): 2, (7, 9): 1, (8, 9): 1}
    pair = found[7, 8]
    assert [round(pair[c], 6) for c in ("support", "confidence_ab", "confidence_ba", "lift")] == [66.666667, 66.666667, 100.0, 1.0]


def test_comparison_needs_both_years_and_skips_months_without_a_past(spark):
    monthly = spark.createDataFrame([(2024, 1, 100.0, "Q1"), (2024, 2, 50.0, "Q1"), (2025, 1, 150.0, "Q1"), (2025, 3, 60.0, "Q1"), (2025, 4, 9.0, "Q2")],
                                    "year int, month int, revenue double, quarter string").withColumns({c: F.col("revenue") for c in ("orders", "customers", "aov")})
    found = {(r["season"], r["metric"]): r for r in seasonality.seasonal_comparison(monthly).collect()}
    assert {s for s, _ in found} == {"All", "Q1"}
    q1, aov = found["Q1", "revenue"], found["Q1", "aov"]
    assert (q1["current_value"], q1["previous_value"], q1["growth"], q1["highest_growth"], q1["lowest_growth"]) == (210.0, 150.0, 40.0, 50.0, 50.0)
    assert (aov["current_value"], aov["previous_value"]) == (105.0, 75.0)


def test_page_filters_for_campaigns_and_alerts(spark):
    days = _table(spark, "campaign_days", [(1, "2025-02-01", "Spring", "Social Media", "active", "2025-01-01"), (2, "2025-02-01", "Spring", "Email", "active", "2024-12-31")],
                  "campaign_id long, day string, campaign_name string, channel string, status string, start_date string")
    pick = Selection("this_year", {"channel": ("Social", "Email")}, search="SPRING")
    assert [r["campaign_id"] for r in campaigns.filtered_campaigns(days, datetime(2026, 1, 1), pick).collect()] == [1]
    paid = _table(spark, "payments", [("2025-01-01 10:05:00", "failed"), ("2025-01-01 11:05:00", "completed"), ("2025-01-01 12:05:00", "failed")], "payment_date string, status string")
    found = alerts.filtered_alerts(paid, datetime(2026, 1, 1), Selection(facets={"rule": ("error_rate",)})).orderBy("bucket_start").collect()
    assert [r["status"] for r in found] == ["acknowledged", "active"]


def test_fact_and_trend_keep_every_line(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lines = Tables(spark, root).order_lines.dropDuplicates(["order_item_id"])
    want = lines.agg(F.count(F.lit(1)), F.sum("total_price")).first()
    for _ in range(2):
        fact = jobs.sales_fact(spark, root, scratch)
        assert fact.agg(F.count(F.lit(1)), F.sum("total_price")).first() == want
    assert sales.order_line_quarantine_trend(spark, root).agg(F.sum("lines")).first()[0] == want[0]
