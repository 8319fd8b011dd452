"""Reports whose output is approximate or open: checked against their exact counterparts or purpose."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.plans import customers, jobs, operations, sales


def test_rfm_approx_stays_within_one_of_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = customers.rfm_scores(spark, root).alias("e")
    approx = customers.rfm_scores_approx(spark, root).alias("a")
    j = exact.join(approx, "customer_id")
    assert j.count() == exact.count() == approx.count()
    same = ["recency", "frequency", "monetary", "f_score"]
    assert j.where(" OR ".join(f"e.{c} <> a.{c}" for c in same)).count() == 0
    assert j.where("abs(e.r_score - a.r_score) > 1 OR abs(e.m_score - a.m_score) > 1").count() == 0


def test_monthly_customer_estimate_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = sales.monthly_customers_approx(spark, root)
    exact = sales.monthly_series(spark, root).select("year", "month", "customers", "revenue", "orders")
    j = approx.join(exact, ["year", "month"])
    assert j.count() == exact.count()
    assert j.where(F.col("customers_estimate") != F.col("customers")).where(F.col("customers") < 100).count() == 0
    assert j.where(F.abs(F.col("customers_estimate") - F.col("customers")) > F.col("customers") * 0.05).count() == 0
    assert j.where((approx["revenue"] != exact["revenue"]) | (approx["orders"] != exact["orders"])).count() == 0


def test_export_writes_every_list_and_bundle(spark, data_dir, scratch):
    manifest = {r["report"]: r for r in jobs.export_audit_report(spark, f"{data_dir}/sf0.001", scratch).collect()}
    assert {"customer_issues", "product_issues", "order_issues", "low_stock_alerts", "payment_alerts",
            "blocked_payments", "summary"} == set(manifest)
    bundle = spark.read.json(manifest["summary"]["path"]).first()
    assert bundle["records"]["customer_issues"] == manifest["customer_issues"]["records"]
    assert bundle["summary"]["customers"]["customers"] > 0
    assert os.path.isdir(manifest["customer_issues"]["path"])


def test_resolution_stats_cover_every_alert(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    stats = {r["rule"]: r for r in operations.alert_resolution_stats(spark, root).collect()}
    alerts = operations.evaluate_alerts(spark, root)
    assert stats["ALL"]["alerts"] == alerts.count()
    assert sum(r["episodes"] for k, r in stats.items() if k != "ALL") == stats["ALL"]["episodes"]
