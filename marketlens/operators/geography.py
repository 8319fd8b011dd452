"""Regional sales: performance per state, top regions, revenue concentration and intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import first_match, pct, ratio, top_k
from marketlens.operators.customers import DOMESTIC_COUNTRIES, address_audit
from marketlens.operators.overview import valid_orders


def _orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders aggregated per (customer, year) and joined to the customer's city, state
    and country; aggregating first means the guest account reaches the join as a few rows."""
    per = (valid_orders(orders).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id", F.year("order_ts").alias("year"))
           .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    return per.join(customers.select("customer_id", "city", "state", "country"), "customer_id", "inner")


def regional_performance(orders: DataFrame, customers: DataFrame, year: int, prior_year: int,
                         level: str = "state") -> DataFrame:
    """Revenue, orders, customers and growth of ``year`` on ``prior_year`` per customer
    ``level`` (state, city or country), labelled excellent (≥ 12 %), good (≥ 6 %) or fair."""
    if level not in ("state", "city", "country"):
        raise ValueError(level)
    j = _orders_with_customer(orders, customers).where(F.col(level).isNotNull()).withColumnRenamed(level, "_region")
    j = j.drop(*[c for c in ("state", "city", "country") if c in j.columns]).withColumnRenamed("_region", level)
    zero = F.lit(0).cast("decimal(22,2)")
    # Per-customer partial sums are re-summed; the total fits the precision of one sum.
    money = "decimal(22,2)"
    per = j.groupBy(level).agg(
        F.sum("revenue").cast(money).alias("revenue"), F.sum("orders").cast("bigint").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum(F.when(F.col("year") == year, F.col("revenue"))), zero).cast(money).alias(f"revenue_{year}"),
        F.coalesce(F.sum(F.when(F.col("year") == prior_year, F.col("revenue"))), zero).cast(money)
        .alias(f"revenue_{prior_year}"))
    growth = pct(F.col(f"revenue_{year}") - F.col(f"revenue_{prior_year}"), f"revenue_{prior_year}", zero=None)
    return per.select("*", growth.alias("growth"),
                      F.when(growth.isNull(), F.lit(None)).otherwise(
                          first_match([(growth >= 12, "excellent"), (growth >= 6, "good")], "fair")).alias("performance"))


def top_regions(regional: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with most revenue, with the region count and address errors."""
    errors = address_audit(customers).select("state", (F.col("customers") - F.col("valid")).alias("address_errors"))
    with_count = regional.select("state", "revenue", F.count(F.lit(1)).over(Window.partitionBy()).alias("regions"))
    top = top_k(with_count, [F.col("revenue").desc(), F.col("state").asc()], k)
    return (top.join(errors, "state", "left")
            .select("rank", "state", "revenue", "regions",
                    F.coalesce("address_errors", F.lit(0)).cast("bigint").alias("address_errors")))


def revenue_concentration(orders: DataFrame, customers: DataFrame, top: int = 5) -> DataFrame:
    """Revenue of the top ``top`` domestic states, the other domestic states and international."""
    j = _orders_with_customer(orders, customers)
    domestic = F.coalesce(F.col("country").isin(*DOMESTIC_COUNTRIES), F.lit(False))
    states = j.where(domestic).groupBy("state").agg(F.sum("revenue").alias("revenue"))
    ranked = states.select("revenue", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("state").asc_nulls_first())).alias("_r"))
    dom = ranked.groupBy(F.when(F.col("_r") <= top, "top_5_states").otherwise("other_states").alias("bucket")).agg(
        F.sum("revenue").alias("revenue"))
    intl = j.where(~domestic).agg(F.sum("revenue").alias("revenue")).select(F.lit("international").alias("bucket"),
                                                                            "revenue")
    buckets = dom.unionByName(intl)
    grid = buckets.sparkSession.createDataFrame([("top_5_states",), ("other_states",), ("international",)], "bucket string")
    rows = grid.join(buckets, "bucket", "left").select(
        "bucket", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    return rows.select("bucket", "revenue", pct("revenue", F.sum("revenue").over(Window.partitionBy())).alias("share"))


def revenue_intensity(regional: DataFrame) -> DataFrame:
    """Each state's revenue relative to the top state, banded > 0.8, > 0.6, > 0.4."""
    intensity = ratio(F.col("revenue"), F.max("revenue").over(Window.partitionBy()))
    rows = regional.select("state", "revenue", intensity.alias("intensity"))
    i = F.col("intensity")
    return rows.select("*", first_match([(i > 0.8, "very_high"), (i > 0.6, "high"), (i > 0.4, "medium")], "low")
                       .alias("band"))
