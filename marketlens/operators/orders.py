"""Order integrity, payment and shipping views, audit counts, status shares and the order filter."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (combine_rows, count_if, first_match, floor_days_between, month_start,
                                          pct, trim_to_null)
from marketlens.functions.dates import parse_order_date
from marketlens.functions.filters import PRESETS, Selection, apply_filters

ORDER_STATUSES = ("pending", "processing", "shipped", "completed", "cancelled")


def line_totals(lines: DataFrame) -> DataFrame:
    """Sum of line totals per order, over lines with exact repeats collapsed."""
    return (lines.dropDuplicates(["order_item_id"]).groupBy("order_id")
            .agg(F.sum("total_price").alias("calculated_total")))


def integrity_audit(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stated total disagrees with their lines, lack a customer, or have a
    non-positive total; first matching issue wins. Lines are summed per order before the
    join, so the join sees one row per order on each side."""
    joined = orders.join(line_totals(lines), "order_id", "left").select(
        "order_id", "customer_id", "total_amount",
        F.coalesce("calculated_total", F.lit(0).cast("decimal(22,2)")).alias("calculated_total"))
    disc = F.col("calculated_total") - F.col("total_amount")
    issue = first_match([
        (F.col("customer_id").isNull(), "Orphaned Order"),
        (F.coalesce(F.abs(disc) > F.lit(0.01).cast("decimal(3,2)"), F.lit(False)), "Price Mismatch"),
        (F.coalesce(F.col("total_amount") <= 0, F.lit(False)), "Invalid Total"),
    ], None)
    return (joined.select("order_id", "customer_id", "total_amount", "calculated_total",
                          disc.alias("discrepancy"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def order_kpis(orders: DataFrame, lines: DataFrame, as_of: datetime, unpaid_days: int = 2) -> DataFrame:
    """Clean share, orphaned and mismatched orders and unpaid orders older than ``unpaid_days``."""
    cutoff = as_of - timedelta(days=unpaid_days)
    base = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        count_if((F.col("payment_status") == "unpaid") & (F.col("order_ts") < F.lit(cutoff))).alias("overdue_unpaid"))
    issues = integrity_audit(orders, lines).agg(
        F.count(F.lit(1)).alias("_flagged"),
        count_if(F.col("issue") == "Orphaned Order").alias("orphaned"),
        count_if(F.col("issue") == "Price Mismatch").alias("mismatches"))
    one = combine_rows(base, issues)
    return one.select("orders", pct(F.col("orders") - F.col("_flagged"), "orders").alias("clean_share"),
                      "orphaned", "mismatches", "overdue_unpaid")


def payment_view(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One line per order with its latest transaction id (by payment time, then payment id),
    'Pending' when it has none, and its number of payment attempts."""
    has_txn = F.col("transaction_id").isNotNull()
    per = (payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
           .agg(F.max_by(F.when(has_txn, F.col("transaction_id")),
                         F.when(has_txn, F.struct("payment_date", "payment_id"))).alias("_txn"),
                F.count(F.lit(1)).alias("payment_attempts")))
    return (orders.join(per, "order_id", "left")
            .select("order_id", "customer_id", "total_amount", "payment_status",
                    F.coalesce("_txn", F.lit("Pending")).alias("transaction_id"),
                    F.coalesce("payment_attempts", F.lit(0)).cast("bigint").alias("payment_attempts")))


def shipping_view(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipping line per order from its lowest-id current shipment; cancelled orders without a
    carrier are skipped, missing carrier and tracking text filled."""
    first = (shipments.groupBy("order_id")
             .agg(F.min_by(F.struct("carrier", "tracking_number"), "shipment_id").alias("_s")))
    joined = orders.join(first, "order_id", "left")
    keep = F.coalesce(F.col("status") != "cancelled", F.lit(True)) | F.col("_s.carrier").isNotNull()
    return joined.where(keep).select(
        "order_id", "status", "shipping_status",
        F.coalesce(F.col("_s.carrier"), F.lit("Not Assigned")).alias("carrier"),
        F.coalesce(F.col("_s.tracking_number"), F.lit("Not Available")).alias("tracking_number"))


def audit_summary(orders: DataFrame) -> DataFrame:
    """Eight audit counts as (metric, value) rows, from one aggregate unpivoted."""
    aggs = [F.count(F.lit(1)).alias("total_orders")]
    aggs += [count_if(F.col("status") == s).alias(s) for s in ORDER_STATUSES]
    aggs += [count_if(F.col("customer_id").isNull()).alias("null_customer"),
             count_if(F.col("notes").contains("PRICE_MISMATCH")).alias("price_mismatch_notes")]
    one = orders.agg(*aggs)
    metrics = ["total_orders", *ORDER_STATUSES, "null_customer", "price_mismatch_notes"]
    return one.unpivot([], metrics, "metric", "value")


def status_share(orders: DataFrame) -> DataFrame:
    """Orders and share (2 places, half away from zero) per status, with the overall date span.

    Totals over all statuses are window aggregates over the small per-status table.
    """
    per = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), F.min("order_ts").alias("_first"),
                                       F.max("order_ts").alias("_last"))
    everything = Window.partitionBy()
    with_totals = per.select("status", "orders", F.min("_first").over(everything).alias("first_order"),
                             F.max("_last").over(everything).alias("last_order"),
                             F.sum("orders").over(everything).alias("_all"))
    return with_totals.select(
        "status", "orders",
        F.round(F.col("orders").cast("decimal(20,0)") * 100 / F.col("_all"), 2).cast("decimal(5,2)").alias("share"),
        "first_order", "last_order",
        F.datediff(F.to_date("last_order"), F.to_date("first_order")).alias("span_days"))


def monthly_volume(orders: DataFrame, as_of: datetime, months: int = 6) -> DataFrame:
    """Orders per calendar month for the ``months`` months before ``as_of``'s month, zeros kept."""
    spark = orders.sparkSession
    first = as_of.date().replace(day=1)
    grid = spark.range(1, months + 1).select(
        F.add_months(F.lit(first), -F.col("id").cast("int")).alias("month"))
    back = first.year * 12 + first.month - 1 - months
    lo = first.replace(year=back // 12, month=back % 12 + 1)
    counts = (orders.where((F.col("order_ts") >= F.lit(datetime.combine(lo, datetime.min.time())))
                           & (F.col("order_ts") < F.lit(datetime.combine(first, datetime.min.time()))))
              .groupBy(month_start("order_ts").alias("month")).agg(F.count(F.lit(1)).alias("orders")))
    return (grid.join(counts, "month", "left")
            .select("month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def timeline(orders: DataFrame, payments: DataFrame, shipments: DataFrame, order_id: int) -> DataFrame:
    """Placed, paid, shipped and delivered times of one order as numbered steps."""
    placed = orders.where(F.col("order_id") == order_id).agg(F.min("order_ts").alias("placed"))
    paid = (payments.where((F.col("order_id") == order_id) & (F.col("status") == "completed"))
            .agg(F.min("payment_date").alias("paid")))
    ship = (shipments.where(F.col("order_id") == order_id)
            .agg(F.min("shipped_date").alias("shipped"), F.max("delivered_date").alias("delivered")))
    one = combine_rows(placed, paid, ship)
    steps = one.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("event"), F.col(name).alias("event_ts"))
        for i, name in enumerate(("placed", "paid", "shipped", "delivered"), start=1)])).alias("e"))
    return (steps.select(F.lit(order_id).cast("bigint").alias("order_id"), "e.step", "e.event", "e.event_ts")
            .where(F.col("event_ts").isNotNull()))


def date_stats(raw_orders: DataFrame) -> DataFrame:
    """Null, valid and unparsable counts of the raw order_date text and the span of valid dates."""
    text = trim_to_null("order_date")
    ts = parse_order_date("order_date")
    one = raw_orders.agg(
        F.count(F.lit(1)).alias("total_rows"), count_if(text.isNull()).alias("null_rows"),
        count_if(ts.isNotNull()).alias("valid_rows"),
        F.min(ts).alias("earliest"), F.max(ts).alias("latest"))
    return one.select("total_rows", "null_rows", "valid_rows",
                      (F.col("total_rows") - F.col("null_rows") - F.col("valid_rows")).alias("invalid_rows"),
                      "earliest", "latest", floor_days_between("earliest", "latest").alias("span_days"))


def filtered_orders(orders: DataFrame, customers: DataFrame, as_of: datetime, pick: Selection) -> DataFrame:
    """The orders page list: date preset, status facets and literal case-insensitive search over
    order id, customer name and customer id, joined by AND."""
    named = orders.join(customers.select("customer_id", F.col("name").alias("customer_name")), "customer_id", "left")
    return apply_filters(named, PRESETS["orders"], pick, as_of).select(
        "order_id", "customer_id", "customer_name", "order_ts", "status", "payment_status")


def line_quarantine_trend(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Lines and lines of unknown orders per day of first arrival; the null day has the unlogged lines."""
    first = arrivals.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id").agg(F.to_date(F.min("arrived_at")).alias("ingest_day"))
    per = lines.select("order_item_id", "known_order").join(first, "order_item_id", "left").groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("lines"), count_if(~F.col("known_order")).alias("unknown_order_lines"))
    return per.withColumn("unknown_share", pct("unknown_order_lines", "lines"))


def order_settlement(orders: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Each order's captured, refunded and charged-back money, its balance and how it was settled.

    Payments and returns are summed per order before they meet the orders.
    """
    zero, money = F.lit(0).cast("decimal(22,2)"), lambda c: F.coalesce(c.cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.when(F.col("status") == "completed", F.col("amount"))).alias("captured"),
        F.sum(F.when(F.col("chargeback.status") == "lost", F.col("chargeback.amount"))).alias("charged_back"),
        F.max(F.col("status") == "refunded").alias("_refunded"))
    back = returns.where(F.col("refund_completed_at").isNotNull()).groupBy("order_id").agg(F.sum("refund_amount").alias("refunded"))
    one = (orders.select("order_id", "total_amount", "payment_status").join(paid, "order_id", "left").join(back, "order_id", "left")
           .withColumns({c: money(F.col(c)) for c in ("captured", "refunded", "charged_back")}))
    balance = F.col("total_amount") - F.col("captured")
    settlement = first_match([
        (F.col("total_amount").isNull() | (F.col("total_amount") <= 0), "invalid_total"),
        ((F.col("captured") == zero) & F.coalesce("_refunded", F.lit(False)), "refunded"), (F.col("captured") == zero, "unpaid"),
        (balance > F.lit("0.01").cast("decimal(3,2)"), "underpaid"), (balance < F.lit("-0.01").cast("decimal(3,2)"), "overpaid")], "settled")
    conflict = ((F.col("payment_status") == "paid") & (F.col("captured") == 0)) | ((F.col("payment_status") == "unpaid") & (F.col("captured") > 0))
    return one.select("order_id", "total_amount", "payment_status", "captured", "refunded", "charged_back",
                      (F.col("captured") - F.col("refunded") - F.col("charged_back")).cast("decimal(24,2)").alias("net"),
                      balance.cast("decimal(23,2)").alias("balance"), settlement.alias("settlement"),
                      F.coalesce(conflict, F.lit(False)).alias("status_conflict"))


def sales_fact(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, vendors: DataFrame,
               returns: DataFrame) -> DataFrame:
    """Every order line with its order, customer, product, vendor and whether it came back.

    Customers join the orders, and vendors the products, before the lines do, so that a guest
    account or a gift card never meets a second large table on its own key.
    """
    people = customers.select("customer_id", "state", "country", "is_member").dropDuplicates(["customer_id"])
    bought = (orders.select("order_id", "order_ts", F.col("status").alias("order_status"), "customer_id").join(people, "customer_id", "left"))
    goods = (products.select("product_id", "category", "vendor_id", F.col("cost").alias("unit_cost")).dropDuplicates(["product_id"])
             .join(vendors.select("vendor_id", "vendor_name").dropDuplicates(["vendor_id"]), "vendor_id", "left"))
    back = returns.select("order_id", "product_id").distinct().withColumn("_back", F.lit(True))
    return (lines.join(bought, "order_id", "left").join(back, ["order_id", "product_id"], "left").join(goods, "product_id", "left")
            .select("order_item_id", "order_id", "order_ts", "order_status", "customer_id", "state", "country", "is_member", "product_id",
                    "category", "vendor_id", "vendor_name", "quantity", "total_price", "unit_cost",
                    (F.col("total_price") - F.col("quantity") * F.col("unit_cost")).cast("decimal(22,2)").alias("margin"),
                    F.coalesce("_back", F.lit(False)).alias("returned")))


def product_affinity(lines: DataFrame) -> DataFrame:
    """Products bought together: shared baskets, support, confidence both ways and lift per pair.

    A basket is the few distinct products of one order, so pairs are made within it.
    """
    baskets = lines.where(F.col("product_id").isNotNull()).groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    single = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("held"))
    pairs = (baskets.where(F.size("items") > 1).select("items", F.posexplode("items").alias("at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    a, b = (single.select(F.col("product").alias(f"product_{x}"), F.col("held").alias(f"_{x}")) for x in "ab")
    total = F.broadcast(baskets.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1)))
    rows = pairs.join(a, "product_a").join(b, "product_b").withColumn("_one", F.lit(1)).join(total, "_one")
    return rows.select("product_a", "product_b", "baskets", pct("baskets", "_all").alias("support"), pct("baskets", "_a").alias("confidence_ab"),
                       pct("baskets", "_b").alias("confidence_ba"),
                       (F.col("baskets").cast("double") * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))
