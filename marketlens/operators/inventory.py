"""Stock positions, count accuracy, reorder alerts, the movement ledger and warehouse summaries."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import count_if, first_match, pct, top_k, week_start
from marketlens.functions.ranking import chunked_running_sum

STOCK_STATUSES = ("critical", "low", "adequate", "good", "overstocked")


def latest_counts(counts: DataFrame) -> DataFrame:
    """The latest count row per (product_id, warehouse_id), by a partial-aggregating max_by."""
    cols = [c for c in counts.columns if c not in ("product_id", "warehouse_id")]
    latest = (counts.groupBy("product_id", "warehouse_id")
              .agg(F.max_by(F.struct(*cols), "count_date").alias("_c")))
    return latest.select("product_id", "warehouse_id", "_c.*")


def stock_status(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Current position per product and warehouse: stock, count variance, value impact and the
    reorder status (critical < 0.5r, low < r, overstocked > 3r, good ≥ 1.5r, else adequate)."""
    cur = latest_counts(counts)
    categories = products.select("product_id", "category").dropDuplicates(["product_id"])
    stock = F.coalesce(F.col("physical_qty"), F.col("system_qty"))
    r = F.col("reorder_point")
    variance = F.col("physical_qty") - F.col("system_qty")
    status = F.when(r.isNull(), F.lit(None)).otherwise(first_match([
        (stock < r * 0.5, "critical"), (stock < r, "low"), (stock > r * 3, "overstocked"), (stock >= r * 1.5, "good"),
    ], "adequate"))
    return (cur.join(categories, "product_id", "left")
            .select("product_id", "warehouse_id", "category", "count_date", "system_qty", "physical_qty",
                    stock.alias("stock"), variance.alias("variance"),
                    (variance * F.col("unit_value")).alias("value_impact"), "reorder_point",
                    (r * 2).alias("reorder_qty"), status.alias("status"),
                    "warehouse_name", "warehouse_capacity"))


def stock_reconciliation(counts: DataFrame, movements: DataFrame) -> DataFrame:
    """Every stock count against the one before plus the movements in between.

    What is neither counted before nor moved since is ``unexplained``. Movements are summed per day, and each pair of
    counts looks up its days, so a busy product meets the join with one row a day.
    """
    stock = F.coalesce("physical_qty", "system_qty")
    before = Window.partitionBy("product_id", "warehouse_id").orderBy("count_date", "count_id")
    pairs = counts.select("count_id", "product_id", "warehouse_id", F.lag("count_date").over(before).alias("previous_date"), "count_date",
                          F.lag(stock).over(before).alias("previous_stock"), stock.alias("stock"), "unit_value").where("previous_date is not null")
    daily = movements.dropDuplicates(["movement_id"]).groupBy("product_id", "warehouse_id", F.to_date("moved_at").alias("day")).agg(F.sum("quantity").alias("moved"))
    days = pairs.where("previous_date < count_date").select("count_id", "product_id", "warehouse_id", F.explode(F.sequence("previous_date", F.date_sub("count_date", 1))).alias("day"))
    moved = days.join(daily, ["product_id", "warehouse_id", "day"]).groupBy("count_id").agg(F.sum("moved").alias("moved"))
    expected = F.col("previous_stock") + F.col("moved")
    return (pairs.join(moved, "count_id", "left").withColumn("moved", F.coalesce("moved", F.lit(0)).cast("bigint"))
            .withColumns({"expected": expected, "unexplained": F.col("stock") - expected})
            .select("count_id", "product_id", "warehouse_id", "previous_date", "count_date", "previous_stock", "moved", "expected", "stock",
                    "unexplained", (F.col("unexplained") * F.col("unit_value")).cast("decimal(31,2)").alias("value_impact")))


def inventory_kpis(stock: DataFrame) -> DataFrame:
    """Positions, mismatches, accuracy, net value impact, net variance and status counts."""
    mismatch = F.col("variance").isNotNull() & (F.col("variance") != 0)
    one = stock.agg(
        F.count(F.lit(1)).alias("skus"), count_if(mismatch).alias("mismatches"),
        F.abs(F.coalesce(F.sum("value_impact"), F.lit(0).cast("decimal(31,2)"))).alias("value_impact"),
        F.coalesce(F.sum("variance").cast("bigint"), F.lit(0).cast("bigint")).alias("net_variance"),
        *[count_if(F.col("status") == s).alias(s) for s in STOCK_STATUSES])
    return one.select(
        "skus", "mismatches", pct(F.col("skus") - F.col("mismatches"), "skus").alias("accuracy"), "value_impact",
        "net_variance", *STOCK_STATUSES, pct("mismatches", "skus").alias("variance_rate"),
        pct("critical", "skus").alias("critical_rate"))


def recent_daily_sales(lines: DataFrame, orders: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Units sold per product per day over the ``days`` before ``as_of`` (lines once each)."""
    window = orders.where((F.col("order_ts") >= F.lit(as_of - timedelta(days=days)))
                          & (F.col("order_ts") < F.lit(as_of))).select("order_id")
    sold = lines.dropDuplicates(["order_item_id"]).join(window, "order_id", "left_semi")
    return (sold.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg((F.sum("quantity") / F.lit(float(days))).alias("daily_avg_sales")))


def low_stock_alerts(stock: DataFrame, lines: DataFrame, orders: DataFrame, as_of: datetime,
                     days: int = 30) -> DataFrame:
    """Critical and low positions with recent daily sales, days of stock left and the action.

    Sales are aggregated per product before they meet the positions, so a product on a huge
    share of order lines adds one row to the join.
    """
    sales = recent_daily_sales(lines, orders, as_of, days)
    alerts = (stock.where(F.col("status").isin("critical", "low")).join(sales, "product_id", "left")
              .withColumn("daily_avg_sales", F.coalesce("daily_avg_sales", F.lit(0.0))))
    days_left = F.when(F.col("daily_avg_sales") == 0, F.lit(None)).otherwise(
        F.greatest(F.lit(1), F.floor(F.col("stock") / F.col("daily_avg_sales"))).cast("bigint"))
    return alerts.select(
        "product_id", "warehouse_id", "stock", "reorder_point", "daily_avg_sales", days_left.alias("days_remaining"),
        F.col("status").alias("severity"),
        F.when(F.col("status") == "critical", "Emergency reorder required").otherwise("Place standard reorder")
        .alias("suggested_action"))


def movement_ledger(movements: DataFrame, counts: DataFrame, opening_date: date) -> DataFrame:
    """Running balance per product and warehouse through every movement, from the opening count.

    opening = system_qty of the latest count on or before ``opening_date`` (else 0). The
    running sum is chunked by day, so a position with a huge number of movements is split
    across tasks instead of filling one window partition.
    """
    once = movements.dropDuplicates(["movement_id"])
    opening = (latest_counts(counts.where(F.col("count_date") <= F.lit(opening_date)))
               .select("product_id", "warehouse_id", F.col("system_qty").cast("bigint").alias("opening")))
    run = chunked_running_sum(once, ["product_id", "warehouse_id"], ["moved_at", "movement_id"], "quantity",
                              F.to_date("moved_at"), "_before_moves", inclusive=False)
    return (run.join(opening, ["product_id", "warehouse_id"], "left")
            .select("movement_id", "product_id", "warehouse_id", "moved_at", "kind", "quantity",
                    (F.coalesce("opening", F.lit(0).cast("bigint")) + F.col("_before_moves")).alias("before_qty"))
            .withColumn("after_qty", F.col("before_qty") + F.col("quantity")))


def movement_kind_counts(movements: DataFrame) -> DataFrame:
    """Movements and signed units per movement kind."""
    return (movements.dropDuplicates(["movement_id"]).groupBy("kind")
            .agg(F.count(F.lit(1)).alias("movements"), F.sum("quantity").cast("bigint").alias("units")))


def warehouse_summary(stock: DataFrame) -> DataFrame:
    """Per warehouse: positions, units, utilization, count accuracy and attention counts, banded."""
    mismatch = F.col("variance").isNotNull() & (F.col("variance") != 0)
    agg = stock.groupBy("warehouse_id").agg(
        F.max("warehouse_name").alias("warehouse_name"), F.max("warehouse_capacity").alias("_capacity"),
        F.count(F.lit(1)).alias("skus"), F.sum("stock").cast("bigint").alias("units"),
        count_if(mismatch).alias("_mismatches"),
        count_if(F.col("status") == "critical").alias("critical"), count_if(F.col("status") == "low").alias("low"))
    util = F.floor(F.try_divide(F.col("units") * 100.0, F.col("_capacity"))).cast("bigint")
    acc = F.when(F.col("skus") == 0, F.lit(100)).otherwise(
        F.floor((F.col("skus") - F.col("_mismatches")) * 100.0 / F.col("skus"))).cast("bigint")
    out = agg.select("warehouse_id", "warehouse_name", "skus", "units", util.alias("utilization"),
                     acc.alias("accuracy"), "critical", "low", (F.col("critical") + F.col("low")).alias("attention"))
    return out.select(
        "*",
        first_match([(F.col("utilization") >= 90, "critical"), (F.col("utilization") >= 75, "warning")], "normal")
        .alias("utilization_band"),
        first_match([(F.col("accuracy") >= 80, "good"), (F.col("accuracy") >= 60, "fair")], "poor")
        .alias("accuracy_band"))


def top_mismatch_categories(stock: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with most non-zero count variances (ties by category)."""
    per = (stock.where(F.col("variance").isNotNull() & (F.col("variance") != 0))
           .groupBy(F.coalesce("category", F.lit("Uncategorized")).alias("category"))
           .agg(F.count(F.lit(1)).alias("mismatches")))
    return top_k(per, [F.col("mismatches").desc(), F.col("category").asc()], k).select("rank", "category", "mismatches")


def stock_trend(counts: DataFrame) -> DataFrame:
    """Weekly system and physical totals across counted positions."""
    return counts.groupBy(week_start("count_date").alias("week")).agg(
        F.sum("system_qty").cast("bigint").alias("system_total"),
        F.coalesce(F.sum("physical_qty"), F.lit(0)).cast("bigint").alias("physical_total"),
        F.count(F.lit(1)).alias("positions"), count_if(F.col("physical_qty").isNull()).alias("uncounted"))


def purchase_order_lines(alerts: DataFrame, stock: DataFrame, products: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each low-stock alert as a line to buy: quantity, cost, vendor and lead time (null vendor_known: none to ask)."""
    needed = stock.select("product_id", "warehouse_id", "reorder_qty")
    goods = products.select("product_id", "vendor_id", "cost").dropDuplicates(["product_id"])
    known = vendors.select("vendor_id", "lead_time_days", F.lit(True).alias("vendor_known")).dropDuplicates(["vendor_id"])
    return (alerts.join(needed, ["product_id", "warehouse_id"], "left").join(goods, "product_id", "left").join(known, "vendor_id", "left")
            .select("vendor_id", "warehouse_id", "product_id", "reorder_qty", "cost", "severity", "days_remaining", "lead_time_days", "vendor_known"))


def purchase_orders(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Purchase orders per vendor and warehouse: units, cost, priority, arrival and lines that run out first."""
    cost = F.col("reorder_qty") * F.col("cost")
    per = lines.where("vendor_known").groupBy("vendor_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("reorder_qty").cast("bigint").alias("units"),
        F.coalesce(F.sum(cost).cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)")).alias("total_cost"), count_if(F.col("cost").isNull()).alias("unpriced_lines"),
        F.when(F.max(F.col("severity") == "critical"), "emergency").otherwise("standard").alias("priority"),
        F.date_add(F.lit(as_of.date()), F.max("lead_time_days")).alias("expected_date"),
        count_if(F.col("days_remaining") < F.col("lead_time_days")).alias("late_lines"))
    return per
