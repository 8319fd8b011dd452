"""Hand-built rows at each rule's thresholds and traps (expected values worked out from the rules)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import (campaigns, customers, fraud, inventory, loyalty, orders, overview, products,
                                  vendors)
from marketlens.sources.ingest import clean_web_orders, quarantine_web_orders
from marketlens.sources.schemas import schema

AS_OF = datetime(2026, 1, 1)

CUSTOMER_COLS = ("customer_id bigint, name string, email string, phone string, address string, "
                 "registration_date date")


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_COLS)


def test_customer_issue_rules(spark):
    # Made-up contact details for the test.
    rows = [(1, "A", "a.b@c", "212-555-0101", "1 Main St", date(2024, 1, 1)),
            (2, "B", "b@x.org", "555-0101", "2 Main St", date(2024, 1, 1)),
            (3, "C", None, None, "3 Main St", date(2024, 1, 1)),
            (4, "D", "no-at.org", "2125550101", None, date(2024, 1, 1))]
    audit = {r["customer_id"]: r for r in customers.quality_audit(_customers(spark, rows)).collect()}
    assert 1 not in audit
    assert audit[2]["issues"] == ["Invalid Phone Format"] and audit[2]["severity"] == "medium"
    assert audit[3]["issues"] == ["Missing Email", "Missing Phone"] and audit[3]["severity"] == "critical"
    assert audit[4]["issues"] == ["Invalid Email Format", "Missing Address"] and audit[4]["severity"] == "high"
    contact = customers.contact_audit(_customers(spark, rows)).first()
    assert contact["bad_email"] == 2  # "a.b@c" has no dot after "@"; "no-at.org" has no "@"
    assert contact["null_email"] == 1


def test_segment_thresholds(spark):
    cust = _customers(spark, [(i, f"n{i}", None, None, None, date(2024, 1, 1)) for i in (1, 2, 3, 4)])
    order_rows = ([(100 + k, 1, Decimal("150.00")) for k in range(10)]
                  + [(200 + k, 2, Decimal("149.99")) for k in range(10)]
                  + [(300 + k, 3, Decimal("10.00")) for k in range(4)])
    ords = spark.createDataFrame(order_rows, "order_id bigint, customer_id bigint, total_amount decimal(12,2)")
    per = customers.customer_orders(cust, ords).withColumn(
        "segment", customers.segment_rule(F.col("orders"), F.col("revenue")))
    got = {r["customer_id"]: r["segment"] for r in per.collect()}
    assert got == {1: "High Value", 2: "Regular", 3: "New Customers", 4: "At Risk"}


def test_frequency_scores_follow_rank_not_ntile(spark):
    rows = []
    oid = 0
    for cid, n in enumerate((1, 2, 3, 4, 5, 6, 7), start=1):
        for _ in range(n):
            oid += 1
            rows.append((oid, cid, datetime(2025, 12, 1), Decimal("10.00")))
    ords = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_ts timestamp, "
                                       "total_amount decimal(12,2)")
    scores = customers.rfm_scores(ords, AS_OF).orderBy("customer_id").collect()
    assert [r["f_score"] for r in scores] == [1, 1, 2, 3, 4, 5, 5]
    assert all(r["r_score"] == 5 for r in scores)  # equal recency: every edge equals the value


def test_rfm_segment_rule(spark):
    df = spark.createDataFrame([(5, 5), (5, 4), (3, 5), (2, 1), (1, 5)], "r int, m int")
    got = [r[0] for r in df.select(customers.rfm_segment_rule(F.col("r"), F.col("m"))).collect()]
    assert got == ["Champions", "Loyal", "Potential", "At Risk", "Lost"]


PRODUCT_COLS = ("product_id bigint, sku string, name string, category string, price decimal(10,2), "
                "cost decimal(10,2), description string, image_url string, stock_quantity int")


def test_product_severity_is_order_dependent(spark):
    rows = [(1, "S1", "n", None, Decimal("5.00"), None, None, "i", 1),
            (2, "S2", "n", None, Decimal("5.00"), None, "d", "i", 1),
            (3, "S3", "n", "c", None, None, "d", "i", 1),
            (4, "S4", "n", "c", Decimal("-1.00"), None, "d", "i", 1)]
    got = {r["product_id"]: r["severity"] for r in
           products.quality_audit(spark.createDataFrame(rows, PRODUCT_COLS)).collect()}
    assert got == {1: "medium", 2: "high", 3: "high", 4: "critical"}


def test_price_bands_edges(spark):
    rows = [(1, "a", "n", "c", Decimal("25.00"), Decimal("10.00"), "d", "i", 1),
            (2, "b", "n", "c", Decimal("0.00"), Decimal("0.00"), "d", "i", 1),
            (3, "c", "n", "c", Decimal("-10.00"), None, "d", "i", 1)]
    got = {r["price_range"]: r["products"] for r in
           products.price_band_validation(spark.createDataFrame(rows, PRODUCT_COLS)).collect()}
    assert got == {"$25 - $50": 1, "$0 - $25": 1, "Invalid/Missing": 2}


def test_order_integrity_rules(spark):
    ords = spark.createDataFrame(
        [(1, None, Decimal("10.00")), (2, 7, Decimal("0.00")), (3, 7, Decimal("0.00")), (4, 7, Decimal("10.00")),
         (5, 7, Decimal("10.00")), (6, 7, None)],
        "order_id bigint, customer_id bigint, total_amount decimal(12,2)")
    lines = spark.createDataFrame(
        [(11, 1, Decimal("99.00")), (12, 2, Decimal("50.00")), (13, 4, Decimal("10.01")), (14, 5, Decimal("10.02")),
         (14, 5, Decimal("10.02"))],
        "order_item_id bigint, order_id bigint, total_price decimal(12,2)")
    got = {r["order_id"]: r["issue"] for r in orders.integrity_audit(ords, lines).collect()}
    assert got == {1: "Orphaned Order", 2: "Price Mismatch", 3: "Invalid Total", 5: "Price Mismatch"}


def test_stock_status_thresholds(spark):
    rows = [(i, 1, "W", 1000, date(2025, 12, 29), q, None, 0, 100, 0, Decimal("1.00"))
            for i, q in enumerate((49, 50, 100, 150, 300, 301), start=1)]
    counts = spark.createDataFrame(rows, "product_id bigint, warehouse_id int, warehouse_name string, "
                                         "warehouse_capacity bigint, count_date date, system_qty int, "
                                         "physical_qty int, quantity_reserved int, reorder_point int, "
                                         "reorder_quantity int, unit_value decimal(10,2)")
    prods = spark.createDataFrame([], "product_id bigint, category string")
    got = [r["status"] for r in inventory.stock_status(counts, prods).orderBy("product_id").collect()]
    assert got == ["critical", "low", "adequate", "good", "good", "overstocked"]


def test_value_impact_nets_out(spark):
    stock = spark.createDataFrame([(10, Decimal("100.00"), "good"), (-10, Decimal("-100.00"), "good")],
                                  "variance int, value_impact decimal(21,2), status string")
    assert inventory.inventory_kpis(stock).first()["value_impact"] == Decimal("0.00")


def test_vendor_contact_score_and_contract_edges(spark):
    rows = [(i, "v", None if i == 1 else "c", None if i == 1 else "p", "active") for i in range(1, 11)]
    vend = spark.createDataFrame(rows, "vendor_id bigint, vendor_name string, contact_name string, "
                                       "contact_phone string, status string")
    vend = vend.withColumns({"rating": F.lit(None).cast("decimal(3,2)"),
                             "quality_score": F.lit(None).cast("decimal(5,2)"),
                             "on_time_delivery_pct": F.lit(None).cast("decimal(5,2)"),
                             "contract": F.lit(None).cast(schema("vendor_profiles")["contract"].dataType)})
    assert vendors.vendor_kpis(vend, date(2026, 1, 1)).first()["data_quality_score"] == 80.0
    ends = spark.createDataFrame([(i, date(2026, 1, 1).fromordinal(date(2026, 1, 1).toordinal() + d))
                                  for i, d in enumerate((-1, 0, 29, 30))], "vendor_id bigint, end_date date")
    contracts = ends.select("vendor_id", F.lit("v").alias("vendor_name"), F.struct(
        F.col("vendor_id").cast("string").alias("contract_id"), F.col("end_date"),
        F.lit(None).cast("decimal(12,2)").alias("contract_value"), F.lit(None).cast("boolean").alias("auto_renew"),
        F.lit("active").alias("status")).alias("contract"))
    got = [r["derived_status"] for r in vendors.contract_status(contracts, date(2026, 1, 1)).orderBy("vendor_id")
           .collect()]
    assert got == ["expired", "pending", "pending", "active"]


def test_mean_roi_uses_positive_values_only(spark):
    rates = spark.createDataFrame([("active", -50.0, 1.0, 1.0), ("active", 0.0, 1.0, 1.0), ("active", 100.0, 1.0, 1.0)],
                                  "status string, roi double, ctr double, cvr double")
    rates = rates.withColumns({"spent": F.lit(Decimal("1.00")), "conversions": F.lit(1)})
    assert campaigns.performance_summary(rates).first()["avg_roi"] == 100.0


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(s,) for s in (49, 50, 69, 70, 89, 90)], "s int")
    got = [r[0] for r in df.select(fraud.risk_band(F.col("s"))).collect()]
    assert got == ["low", "medium", "medium", "high", "high", "critical"]


def test_dashboard_boundary_and_empty_previous(spark):
    df = spark.createDataFrame([(datetime(2025, 10, 3), Decimal("10.00"))], "order_ts timestamp, total_amount decimal(12,2)")
    r = overview.dashboard_metrics(df, AS_OF, 90).first()
    assert (r["orders"], r["revenue_delta"], r["orders_delta"]) == (1, 0.0, 0.0)


def test_order_feed_cleaning_keeps_garbage_in_quarantine(spark):
    # Made-up feed rows: a header row, a replay, an empty and a garbage date.
    rows = [(None, None, "order_date", "status", None, "payment_status", "shipping_status", None, None, None, None),
            (1, 5, "2025-01-02 03:04:05", " shipped ", Decimal("5.00"), "paid", "in-transit", None, None, None, None),
            (1, 5, "2025-01-02 03:04:05", " shipped ", Decimal("5.00"), "paid", "in-transit", None, None, None, None),
            (2, 5, "  ", "pending", Decimal("5.00"), "paid", "pending", None, None, None, None),
            (3, 5, "N/A", "pending", Decimal("5.00"), "paid", "pending", None, None, None, None),
            (4, 5, "01/31/2025", "pending", Decimal("5.00"), "paid", "pending", None, None, None, None)]
    raw = spark.createDataFrame(rows, schema("web_orders"))
    clean = {r["order_id"]: r for r in clean_web_orders(raw).collect()}
    assert sorted(clean) == [1, 4]
    assert clean[1]["status"] == "shipped" and clean[1]["shipping_status"] == "in_transit"
    assert clean[4]["order_ts"] == datetime(2025, 1, 31)
    reasons = {r["order_id"]: r["reason"] for r in quarantine_web_orders(raw).collect()}
    assert reasons == {2: "bad_order_date", 3: "bad_order_date"}


def test_mean_points_are_rounded_on_the_exact_mean(spark):
    # 2,000,001 made-up members whose mean is just under 10.5.
    members = spark.range(2_000_001).selectExpr("true as is_member", "'Gold' as tier", "id as customer_id", "id as member_id",
                                                "if(id < 1000000, 11L, 10L) as points_balance", "if(id < 1000001, -11L, -10L) as points_earned_lifetime")
    found = loyalty.tier_points(members).first()
    assert (found["avg_balance"], found["avg_lifetime"]) == (10, -11)
