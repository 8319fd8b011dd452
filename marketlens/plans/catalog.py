"""Catalog, inventory and vendor reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import inventory, products as prod, vendors as vend
from marketlens.operators.shipping import current_shipments
from marketlens.plans import REPORT_AS_OF
from marketlens.sources.tables import Tables

STOCK_COLUMNS = ("product_id", "warehouse_id", "category", "count_date", "system_qty", "physical_qty", "stock",
                 "variance", "value_impact", "reorder_point", "reorder_qty", "status")


def product_quality_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Clean share, missing descriptions and price problems."""
    return prod.quality_kpis(Tables(spark, root).products)


def product_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of products sharing a SKU, then an exact name."""
    return prod.duplicate_groups(Tables(spark, root).products)


def category_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per category size, mean valid price, completeness and top issue."""
    return prod.category_analysis(Tables(spark, root).products)


def price_band_validation(spark: SparkSession, root: str) -> DataFrame:
    """Products and mean margin per price band, plus missing or invalid prices."""
    return prod.price_band_validation(Tables(spark, root).products)


def product_defect_counts(spark: SparkSession, root: str) -> DataFrame:
    """Database-rule catalog defect counts."""
    return prod.defect_counts(Tables(spark, root).products)


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Current stock position, variance, value impact and reorder status per product and warehouse."""
    t = Tables(spark, root)
    return inventory.stock_status(t.inventory_counts, t.products).select(*STOCK_COLUMNS)


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Positions, mismatches, accuracy, value impact and status counts."""
    t = Tables(spark, root)
    return inventory.inventory_kpis(inventory.stock_status(t.inventory_counts, t.products))


def low_stock_alerts(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Reorder alerts with recent daily sales and days of stock left."""
    t = Tables(spark, root)
    return inventory.low_stock_alerts(inventory.stock_status(t.inventory_counts, t.products), t.order_lines,
                                      t.orders, as_of)


def movement_ledger(spark: SparkSession, root: str, opening_date: date = date(2025, 7, 1)) -> DataFrame:
    """Running stock balance through every movement from the opening count."""
    t = Tables(spark, root)
    return inventory.movement_ledger(t.stock_movements, t.inventory_counts, opening_date)


def movement_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Movements and units per movement kind."""
    return inventory.movement_kind_counts(Tables(spark, root).stock_movements)


def warehouse_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse positions, units, utilization, accuracy and attention counts."""
    t = Tables(spark, root)
    return inventory.warehouse_summary(inventory.stock_status(t.inventory_counts, t.products))


def top_mismatch_categories(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The product categories with the most stock count mismatches."""
    t = Tables(spark, root)
    return inventory.top_mismatch_categories(inventory.stock_status(t.inventory_counts, t.products), k)


def stock_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly system and physical stock totals."""
    return inventory.stock_trend(Tables(spark, root).inventory_counts)


def vendor_kpis(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Vendor counts, contact completeness, mean scores and expiring contracts."""
    return vend.vendor_kpis(Tables(spark, root).vendor_profiles, as_of.date())


def vendor_bands(spark: SparkSession, root: str) -> DataFrame:
    """Vendors per rating, on-time and quality band."""
    return vend.vendor_bands(Tables(spark, root).vendor_profiles)


def vendor_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Vendor leader boards."""
    return vend.vendor_leaders(Tables(spark, root).vendor_profiles)


def contract_status(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Each vendor contract's status derived from days to expiry."""
    return vend.contract_status(Tables(spark, root).vendor_profiles, as_of.date()).drop("vendor_name")


def contract_summary(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Active, pending and expired contracts, value and auto-renewals."""
    return vend.contract_summary(vend.contract_status(Tables(spark, root).vendor_profiles, as_of.date()))


def expiring_contracts(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Contracts expiring within 30 days, soonest first."""
    return vend.expiring_contracts(vend.contract_status(Tables(spark, root).vendor_profiles, as_of.date()))


def vendor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Overall vendor score, grade and traffic lights."""
    return vend.vendor_scorecard(Tables(spark, root).vendor_profiles)


def vendor_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Vendor count and mean scores per category."""
    return vend.vendor_category_stats(Tables(spark, root).vendor_profiles)


def vendor_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Vendors per whole-star rating."""
    return vend.rating_histogram(Tables(spark, root).vendor_profiles)


def vendor_filtered_catalog(spark: SparkSession, root: str, status: str | None = "active",
                            min_rating: float | None = 4.0) -> DataFrame:
    """Catalog products supplied by vendors passing the vendor filter."""
    t = Tables(spark, root)
    return vend.filtered_catalog(t.products, t.vendor_profiles, status, min_rating)


def vendor_delivery_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time delivery and quality pass rates per vendor, from the order flow."""
    t = Tables(spark, root)
    return vend.delivery_trend(t.vendor_profiles, t.products, t.order_lines.dropDuplicates(["order_item_id"]),
                               current_shipments(t.shipment_updates), t.return_requests)


def product_dedup_merge(spark: SparkSession, root: str) -> DataFrame:
    """Map products sharing a SKU to the lowest product_id (the old-to-new product id map)."""
    from marketlens.operators.customers import merge_duplicates
    return merge_duplicates(Tables(spark, root).products, "sku", "product_id")


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stock that vanished or appeared between two counts without a movement to explain it."""
    t = Tables(spark, root)
    return inventory.stock_reconciliation(t.inventory_counts, t.stock_movements)
