"""Overview page figures: sales headline, catalog counts, daily revenue, distributions, top lists."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import combine_rows, count_if, pct, top_k

def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(22,2)")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders that count as sales: a parsed time and a positive amount."""
    return orders.where(F.col("order_ts").isNotNull() & (F.col("total_amount") > 0))


def dashboard_metrics(orders: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Revenue, orders and AOV since ``as_of − days`` (no upper bound) and growth on the
    ``days`` before that. Deltas are percentages, 0 when the earlier figure is 0; with no
    current orders every figure is 0. One scan, one conditional aggregate."""
    start = as_of - timedelta(days=days)
    prev_start = as_of - timedelta(days=2 * days)
    v = valid_orders(orders).where(F.col("order_ts") >= F.lit(prev_start))
    cur = F.col("order_ts") >= F.lit(start)
    prev = F.col("order_ts") < F.lit(start)
    agg = v.agg(
        F.coalesce(F.sum(F.when(cur, F.col("total_amount"))), zero_money()).alias("revenue"),
        count_if(cur).alias("orders"),
        F.coalesce(F.sum(F.when(prev, F.col("total_amount"))), zero_money()).alias("prev_revenue"),
        count_if(prev).alias("prev_orders"),
    )
    has = F.col("orders") > 0
    return agg.select(
        "revenue", "orders",
        F.when(has, F.col("revenue").cast("double") / F.col("orders")).otherwise(0.0).alias("aov"),
        F.when(has, pct(F.col("revenue") - F.col("prev_revenue"), "prev_revenue")).otherwise(0.0)
        .alias("revenue_delta"),
        F.when(has, pct(F.col("orders") - F.col("prev_orders"), "prev_orders")).otherwise(0.0)
        .alias("orders_delta"),
    )


def catalog_kpis(customers: DataFrame, products: DataFrame, returns: DataFrame, orders: DataFrame,
                 as_of: datetime, days: int = 90) -> DataFrame:
    """Customer, new-customer, product and low-stock counts and returns per recent order.

    Each input is reduced to one row first; the rows are then merged without a join.
    """
    since = (as_of - timedelta(days=days)).date()
    cust = customers.agg(F.count(F.lit(1)).alias("total_customers"),
                         count_if(F.col("registration_date") >= F.lit(since)).alias("new_customers"))
    prod = products.agg(F.count(F.lit(1)).alias("total_products"),
                        count_if(F.col("stock_quantity") < 10).alias("low_stock_items"))
    rets = returns.agg(F.count(F.lit(1)).alias("_returns"))
    period = dashboard_metrics(orders, as_of, days).select(F.col("orders").alias("period_orders"))
    one = combine_rows(cust, prod, rets, period)
    return one.select(
        "total_customers", "new_customers", "total_products", "low_stock_items", "period_orders",
        pct("_returns", F.greatest(F.col("period_orders"), F.lit(1))).alias("return_rate"))


def daily_revenue(orders: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Revenue and orders per calendar day since ``as_of − days``; zero and negative amounts kept."""
    start = as_of - timedelta(days=days)
    return (orders.where(F.col("total_amount").isNotNull() & (F.col("order_ts") >= F.lit(start)))
            .groupBy(F.to_date("order_ts").alias("day"))
            .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def distribution(df: DataFrame, column: str, name: str) -> DataFrame:
    """Rows per non-null value of ``column``, tagged with the distribution ``name``."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("distribution"), "value", "row_count"))


def top_products_by_price(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-priced products, ties by product_id."""
    priced = products.where(F.col("price").isNotNull()).select("product_id", "name", "price")
    ranked = top_k(priced, [F.col("price").desc(), F.col("product_id").asc()], k)
    return ranked.select("rank", "product_id", "name", "price")


def customers_by_country(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most customers (exact country text), ties by country."""
    counts = (customers.where(F.col("country").isNotNull()).groupBy("country")
              .agg(F.count(F.lit(1)).alias("customers")))
    ranked = top_k(counts, [F.col("customers").desc(), F.col("country").asc()], k)
    return ranked.select("rank", "country", "customers")
