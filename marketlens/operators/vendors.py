"""Vendor headline figures, bands, leader boards, contracts, scorecards and category stats."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import combine_rows, count_if, first_match, pct, top_k, month_start


def contract_status(vendors: DataFrame, as_of: date, pending_days: int = 30) -> DataFrame:
    """Each contract's status from days to expiry: < 0 expired, < ``pending_days`` pending,
    else (or with no end date) active."""
    c = vendors.where(F.col("contract").isNotNull())
    days = F.datediff(F.col("contract.end_date"), F.lit(as_of))
    status = first_match([(days.isNull(), "active"), (days < 0, "expired"), (days < pending_days, "pending")], "active")
    return c.select(F.col("contract.contract_id").alias("contract_id"), "vendor_id", "vendor_name",
                    F.col("contract.end_date").alias("end_date"), days.alias("days_to_expiry"),
                    status.alias("derived_status"), F.col("contract.status").alias("stored_status"),
                    F.col("contract.contract_value").alias("contract_value"),
                    F.col("contract.auto_renew").alias("auto_renew"))


def vendor_kpis(vendors: DataFrame, as_of: date) -> DataFrame:
    """Counts, contact completeness score, mean rating, quality and on-time, expiring contracts."""
    base = vendors.agg(
        F.count(F.lit(1)).alias("total"), count_if(F.col("status") == "active").alias("active"),
        count_if(F.col("contact_name").isNull()).alias("null_contacts"),
        count_if(F.col("contact_phone").isNull()).alias("null_phones"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.avg(F.col("quality_score").cast("double")).alias("avg_quality"),
        F.avg(F.col("on_time_delivery_pct").cast("double")).alias("avg_on_time"))
    expiring = contract_status(vendors, as_of).agg(
        count_if(F.col("derived_status") == "pending").alias("expiring_contracts"))
    one = combine_rows(base, expiring)
    return one.select("total", "active", "null_contacts", "null_phones",
                      pct(F.col("total") - F.col("null_contacts") - F.col("null_phones"), "total")
                      .alias("data_quality_score"),
                      "avg_rating", "avg_quality", "avg_on_time", "expiring_contracts")


def vendor_bands(vendors: DataFrame) -> DataFrame:
    """Vendors per band of rating (4.5 / 3.5), on-time delivery and quality (95 / 85)."""
    def banded(measure: str, column: str, hi: float, mid: float) -> DataFrame:
        v = F.col(column)
        band = first_match([(v >= hi, "excellent"), (v >= mid, "good")], "needs_improvement")
        return (vendors.where(v.isNotNull()).groupBy(band.alias("band"))
                .agg(F.count(F.lit(1)).alias("vendors")).select(F.lit(measure).alias("measure"), "band", "vendors"))
    return (banded("rating", "rating", 4.5, 3.5)
            .unionByName(banded("on_time_delivery", "on_time_delivery_pct", 95, 85))
            .unionByName(banded("quality", "quality_score", 95, 85)))


def vendor_leaders(vendors: DataFrame) -> DataFrame:
    """Leader boards: top 5 by rating, worst 5 under 3.5, top 10 by on-time and by quality."""
    def board(name: str, column: str, k: int, ascending: bool = False, where=None) -> DataFrame:
        v = F.col(column)
        df = vendors.where(v.isNotNull())
        if where is not None:
            df = df.where(where)
        order = [v.asc() if ascending else v.desc(), F.col("vendor_id").asc()]
        return top_k(df.select("vendor_id", "vendor_name", column), order, k).select(
            F.lit(name).alias("board"), "rank", "vendor_id", "vendor_name", v.cast("double").alias("value"))
    return (board("top_rating", "rating", 5)
            .unionByName(board("worst_rating", "rating", 5, ascending=True, where=F.col("rating") < 3.5))
            .unionByName(board("top_on_time", "on_time_delivery_pct", 10))
            .unionByName(board("top_quality", "quality_score", 10)))


def contract_summary(contracts: DataFrame) -> DataFrame:
    """Active, pending and expired counts, total value and auto-renewals over contract_status rows."""
    return contracts.agg(
        count_if(F.col("derived_status") == "active").alias("active"),
        count_if(F.col("derived_status") == "pending").alias("pending"),
        count_if(F.col("derived_status") == "expired").alias("expired"),
        F.coalesce(F.sum("contract_value"), F.lit(0).cast("decimal(22,2)")).alias("total_value"),
        count_if(F.col("auto_renew")).alias("auto_renew"))


def expiring_contracts(contracts: DataFrame, urgent_days: int = 7) -> DataFrame:
    """Pending contracts soonest first, URGENT under ``urgent_days`` days, else SOON."""
    from marketlens.functions.ranking import global_rank
    pending = contracts.where(F.col("derived_status") == "pending")
    ranked = global_rank(pending, [F.col("days_to_expiry").asc(), F.col("contract_id").asc()], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "contract_id", "vendor_id", "vendor_name",
                         "days_to_expiry",
                         F.when(F.col("days_to_expiry") < urgent_days, "URGENT").otherwise("SOON").alias("urgency"))


def _light(v: F.Column, green, amber, higher_is_better: bool) -> F.Column:
    if higher_is_better:
        lit = first_match([(v >= green, "green"), (v >= amber, "amber")], "red")
    else:
        lit = first_match([(v <= green, "green"), (v <= amber, "amber")], "red")
    return F.when(v.isNull(), F.lit(None)).otherwise(lit)


def vendor_scorecard(vendors: DataFrame) -> DataFrame:
    """Overall score (integer part of the mean of five measures), grade and traffic lights."""
    parts = [F.col("on_time_delivery_pct").cast("double"), F.col("quality_score").cast("double"),
             F.col("fill_rate_pct"), 100 - F.col("return_rate_pct"), 100 - F.col("defect_rate_pct")]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    score = F.floor(total / 5).cast("int")
    grade = F.when(score.isNull(), F.lit(None)).otherwise(
        first_match([(score >= 95, "Excellent"), (score >= 85, "Good"), (score >= 75, "Fair")], "Poor"))
    return vendors.select(
        "vendor_id", score.alias("overall_score"), grade.alias("grade"),
        _light(F.col("on_time_delivery_pct"), 95, 85, True).alias("delivery_light"),
        _light(F.col("quality_score"), 95, 85, True).alias("quality_light"),
        _light(F.col("fill_rate_pct"), 95, 85, True).alias("fill_light"),
        _light(F.col("return_rate_pct"), 2, 4, False).alias("returns_light"),
        _light(F.col("defect_rate_pct"), 1, 3, False).alias("defects_light"),
        _light(F.col("cost_variance_pct"), 3, 6, False).alias("cost_light"),
        _light(F.col("innovation_score"), 90, 80, True).alias("innovation_light"))


def vendor_category_stats(vendors: DataFrame) -> DataFrame:
    """Vendors and mean rating, quality and on-time delivery per category."""
    return (vendors.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("vendors"), F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.avg(F.col("quality_score").cast("double")).alias("avg_quality"),
        F.avg(F.col("on_time_delivery_pct").cast("double")).alias("avg_on_time")))


def rating_histogram(vendors: DataFrame) -> DataFrame:
    """Vendors per whole-star rating (floor)."""
    return (vendors.where(F.col("rating").isNotNull()).groupBy(F.floor("rating").cast("int").alias("stars"))
            .agg(F.count(F.lit(1)).alias("vendors")))


def filtered_catalog(products: DataFrame, vendors: DataFrame, status: str | None = "active",
                     min_rating: float | None = 4.0) -> DataFrame:
    """Catalog products whose vendor passes the vendor filter (status and minimum rating)."""
    v = vendors.select("vendor_id", "vendor_name", "status", "rating")
    if status is not None:
        v = v.where(F.col("status") == status)
    if min_rating is not None:
        v = v.where(F.col("rating") >= min_rating)
    v = v.select("vendor_id", "vendor_name").dropDuplicates(["vendor_id"])
    return (products.where(F.col("vendor_id").isNotNull()).join(v, "vendor_id", "inner")
            .select("product_id", "sku", "name", "vendor_id", "vendor_name"))


def delivery_trend(vendors: DataFrame, products: DataFrame, lines: DataFrame, shipments: DataFrame,
                   returns: DataFrame) -> DataFrame:
    """Monthly on-time delivery and quality pass rates per vendor, derived from the order flow.

    A delivery is a (shipment, vendor) pair: a delivered shipment carrying at least one line of
    the vendor's products. It is on time when delivered on or before its estimate; it passes
    quality when none of the vendor's products in that order was returned. Lines are reduced to
    distinct (order, vendor) pairs before meeting shipments, so hot products add no fan-out.
    """
    vendor_of = products.where(F.col("vendor_id").isNotNull()).select("product_id", "vendor_id")
    order_vendor = (lines.select("order_id", "product_id").join(vendor_of, "product_id")
                    .select("order_id", "vendor_id").distinct())
    returned = (returns.select("order_id", "product_id").join(vendor_of, "product_id")
                .select("order_id", "vendor_id").distinct().withColumn("_returned", F.lit(True)))
    delivered = (shipments.where(F.col("delivered_date").isNotNull())
                 .select("shipment_id", "order_id", "delivered_date", "estimated_delivery_date"))
    per = (delivered.join(order_vendor, "order_id").join(returned, ["order_id", "vendor_id"], "left")
           .select("vendor_id", month_start("delivered_date").alias("month"),
                   (F.to_date("delivered_date") <= F.col("estimated_delivery_date")).alias("_on_time"),
                   F.col("estimated_delivery_date").isNotNull().alias("_has_estimate"),
                   F.coalesce("_returned", F.lit(False)).alias("_returned")))
    agg = per.groupBy("vendor_id", "month").agg(
        F.count(F.lit(1)).alias("deliveries"), count_if(F.col("_on_time")).alias("on_time"),
        count_if(F.col("_has_estimate")).alias("_with_estimate"), count_if(~F.col("_returned")).alias("passed_quality"))
    names = vendors.select("vendor_id", "vendor_name")
    return (agg.join(names, "vendor_id", "left")
            .select("vendor_id", "vendor_name", "month", "deliveries", "on_time",
                    pct("on_time", "_with_estimate", zero=None).alias("on_time_rate"), "passed_quality",
                    pct("passed_quality", "deliveries").alias("quality_pass_rate")))
