"""Sales reports: overview figures, orders, geography and seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import month_start
from marketlens.functions.filters import Selection
from marketlens.operators import demand, geography, orders as ord_ops, overview, seasonality
from marketlens.plans import REPORT_AS_OF, report_year
from marketlens.sources.ingest import clean_order_lines
from marketlens.sources.tables import Tables


def dashboard_metrics(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, days: int = 90) -> DataFrame:
    """Revenue, orders and AOV for the last ``days`` days with growth on the ``days`` before."""
    return overview.dashboard_metrics(Tables(spark, root).orders, as_of, days)


def catalog_kpis(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, days: int = 90) -> DataFrame:
    """Customer, new-customer, product and low-stock counts and the recent return rate."""
    t = Tables(spark, root)
    return overview.catalog_kpis(t.shoppers, t.products, t.return_requests, t.orders, as_of, days)


def daily_revenue(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Revenue and orders per day over the last ``days`` days, all amounts kept."""
    return overview.daily_revenue(Tables(spark, root).orders, as_of, days)


def top_products_by_price(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-priced catalog products."""
    return overview.top_products_by_price(Tables(spark, root).products, k)


def customers_by_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with most customers."""
    return overview.customers_by_country(Tables(spark, root).customers, k)


def status_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per value of order, stock, shipment and return status and payment method."""
    from marketlens.operators import inventory, shipping
    t = Tables(spark, root)
    parts = [
        overview.distribution(t.orders, "status", "order_status"),
        overview.distribution(inventory.stock_status(t.inventory_counts, t.products), "status", "stock_status"),
        overview.distribution(shipping.current_shipments(t.shipment_updates), "status", "shipment_status"),
        overview.distribution(t.return_requests, "status", "return_status"),
        overview.distribution(t.payments, "payment_method", "payment_method"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stated total disagrees with their lines, lack a customer or a valid total."""
    t = Tables(spark, root)
    return ord_ops.integrity_audit(t.orders, t.order_lines)


def order_kpis(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Clean share, orphans, mismatches and overdue unpaid orders."""
    t = Tables(spark, root)
    return ord_ops.order_kpis(t.orders, t.order_lines, as_of)


def order_payment_view(spark: SparkSession, root: str) -> DataFrame:
    """One payment line per order with its latest transaction id or 'Pending'."""
    t = Tables(spark, root)
    return ord_ops.payment_view(t.orders, t.payments)


def order_shipping_view(spark: SparkSession, root: str) -> DataFrame:
    """Shipping line per order with filled carrier and tracking text."""
    from marketlens.operators import shipping
    t = Tables(spark, root)
    return ord_ops.shipping_view(t.orders, shipping.current_shipments(t.shipment_updates))


def order_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eight audit counts over the clean orders."""
    return ord_ops.audit_summary(Tables(spark, root).orders)


def order_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Orders and share per status with the order date span."""
    return ord_ops.status_share(Tables(spark, root).orders)


def monthly_order_volume(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, months: int = 6) -> DataFrame:
    """Orders per month for the ``months`` months before the reporting month."""
    return ord_ops.monthly_volume(Tables(spark, root).orders, as_of, months)


def order_timeline_lookup(spark: SparkSession, root: str, order_id: int = 5000001) -> DataFrame:
    """Placed, paid, shipped and delivered times of one order."""
    t = Tables(spark, root)
    return ord_ops.timeline(t.orders, t.payments, t.shipment_updates, order_id)


def order_date_stats(spark: SparkSession, root: str) -> DataFrame:
    """Null, valid and unparsable order-date text and the valid span."""
    return ord_ops.date_stats(Tables(spark, root).web_orders)


def filtered_orders(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                    pick: Selection = Selection("last_90_days", {"status": ("shipped", "completed")}, search="guest")) -> DataFrame:
    """The orders page list after its date preset, status facet and search."""
    t = Tables(spark, root)
    return ord_ops.filtered_orders(t.orders, t.customers, as_of, pick)


def regional_performance(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Revenue, orders, customers and year-on-year growth per customer state."""
    t = Tables(spark, root)
    year = report_year(as_of)
    return geography.regional_performance(t.orders, t.customers, year, year - 1)


def top_regions(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The ten states with most revenue, with region count and address errors."""
    t = Tables(spark, root)
    year = report_year(as_of)
    return geography.top_regions(geography.regional_performance(t.orders, t.customers, year, year - 1), t.customers)


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the top five domestic states, the other states and international customers."""
    t = Tables(spark, root)
    return geography.revenue_concentration(t.orders, t.customers)


def revenue_intensity(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Each state's revenue relative to the top state, banded."""
    t = Tables(spark, root)
    year = report_year(as_of)
    regional = geography.regional_performance(t.orders, t.customers, year, year - 1)
    return geography.revenue_intensity(regional)


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, orders, customers and AOV with quarter and season labels."""
    return seasonality.monthly_series(Tables(spark, root).orders)


def yoy_total(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The reported year's totals against the year before."""
    year = report_year(as_of)
    return seasonality.yoy_total(monthly_series(spark, root), year, year - 1)


def yoy_by_month(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Revenue growth per calendar month against the same month a year earlier."""
    year = report_year(as_of)
    return seasonality.yoy_by_month(monthly_series(spark, root), year, year - 1)


def seasonal_variability(spark: SparkSession, root: str) -> DataFrame:
    """Peak, trough and coefficient of variation of monthly revenue and orders."""
    return seasonality.seasonal_variability(monthly_series(spark, root))


def quarterly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly revenue, orders and customers with share of year and growth."""
    return seasonality.quarterly_performance(Tables(spark, root).orders)


def holiday_performance(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, years: int = 3) -> DataFrame:
    """Holiday-window sales for the last ``years`` reported years."""
    last = report_year(as_of)
    return seasonality.holiday_performance(Tables(spark, root).orders, tuple(range(last - years + 1, last + 1)))


def seasonal_forecast(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Monthly revenue forecast from a linear trend with a residual-based range."""
    monthly = monthly_series(spark, root)
    return seasonality.seasonal_forecast(monthly, horizon)


def monthly_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and orders with an approximate distinct-customer count."""
    return seasonality.monthly_customers_approx(Tables(spark, root).orders)


def order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Order feed rows that cannot be used (no order id or no parsable date), with the reason."""
    from marketlens.sources.ingest import quarantine_web_orders
    return quarantine_web_orders(Tables(spark, root).web_orders).select(
        "order_id", "customer_id", "order_date", "status", "total_amount", "ingested_at", "reason")


def order_line_flags(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that reference an unknown order or product or break the price rule."""
    from marketlens.sources.ingest import clean_order_lines
    t = Tables(spark, root)
    lines = clean_order_lines(t.order_lines, t.orders, t.products)
    return lines.where(~F.col("known_order") | ~F.col("known_product") | ~F.col("price_rule_ok"))


def order_line_quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Lines of unknown orders per ingest day, to see whether orphaned lines are growing."""
    t = Tables(spark, root)
    return ord_ops.line_quarantine_trend(clean_order_lines(t.order_lines, t.orders, t.products), t.order_line_arrivals)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought together, with support, confidence and lift."""
    return ord_ops.product_affinity(Tables(spark, root).order_lines)


def seasonal_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year comparison for every year, quarter and metric."""
    return seasonality.seasonal_comparison(monthly_series(spark, root))


def _category_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand.category_sales(t.order_lines, t.orders, t.products)


def category_demand_forecast(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Units each product category will sell in the next months, from trend and time of year."""
    return demand.demand_forecast(_category_sales(spark, root), horizon=horizon)


def state_revenue_forecast(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Revenue each customer state will bring in the next months, from trend and time of year."""
    t = Tables(spark, root)
    states = t.customers.select("customer_id", "state").where("state is not null").dropDuplicates(["customer_id"])
    per_customer = overview.valid_orders(t.orders).groupBy("customer_id", month_start("order_ts").alias("order_ts")).agg(F.sum("total_amount").alias("revenue"))
    return demand.demand_forecast(per_customer.join(states, "customer_id"), "state", "revenue", horizon)


def sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a product category sold unusually much or little compared with four weeks before."""
    return demand.sales_anomalies(_category_sales(spark, root))


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly weekly demand for each product reacts to its price."""
    t = Tables(spark, root)
    return demand.price_elasticity(t.order_lines, t.orders)
