"""Declared schemas of the retail tables, as Spark DDL.

Every reader uses these instead of inferring types, so a file with a drifted or missing
column fails loudly (or reads the column as null) instead of silently changing types.
Money is decimal, ids are 64-bit, timestamps are read as UTC wall-clock times.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

LOYALTY = ("struct<member_id: bigint, tier: string, points_balance: bigint, points_earned_lifetime: bigint, "
           "points_redeemed: bigint, join_date: date, last_activity_date: date, status: string>")

RISK_FACTORS = ("struct<payment: double, history: double, velocity: double, geolocation: double, "
                "value: double, device: double>")

CHARGEBACK = ("struct<chargeback_id: string, reason: string, status: string, amount: decimal(12,2), "
              "filed_date: date, due_date: date>")

CONTRACT = ("struct<contract_id: string, start_date: date, end_date: date, contract_value: decimal(12,2), "
            "payment_terms: string, auto_renew: boolean, status: string>")

DDL = {
    "shoppers": (
        "customer_id bigint, name string, email string, phone string, address string, city string, "
        "state string, zip_code string, country string, registration_date date, loyalty " + LOYALTY),
    "products": (
        "product_id bigint, sku string, name string, category string, price decimal(10,2), "
        "cost decimal(10,2), description string, image_url string, stock_quantity int, "
        "weight_kg decimal(10,2), vendor_id bigint, is_active boolean, created_date date"),
    "web_orders": (
        "order_id bigint, customer_id bigint, order_date string, status string, total_amount decimal(12,2), "
        "payment_status string, shipping_status string, shipping_address string, billing_address string, "
        "notes string, ingested_at timestamp"),
    "order_lines": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
        "discount decimal(10,2), total_price decimal(12,2)"),
    "payments": (
        "payment_id bigint, order_id bigint, customer_id bigint, payment_method string, "
        "payment_processor string, amount decimal(12,2), transaction_id string, payment_date timestamp, "
        "status string, failure_reason string, error_code string, retryable boolean, attempts int, "
        "card_last4 string, ip_address string, location string, risk_score int, risk_status string, "
        "indicators array<string>, risk_factors " + RISK_FACTORS + ", is_gift boolean, is_rush boolean, "
        "is_mismatch boolean, is_fraud boolean, chargeback " + CHARGEBACK),
    "shipment_updates": (
        "shipment_id bigint, order_id bigint, updated_at timestamp, status string, carrier string, "
        "tracking_number string, shipped_date timestamp, estimated_delivery_date date, "
        "delivered_date timestamp, destination_state string, zone int, miles int, base_cost decimal(10,2), "
        "fuel_cost decimal(10,2), insurance_cost decimal(10,2), handling_cost decimal(10,2), "
        "shipping_cost decimal(10,2), weight_kg decimal(10,2), address_validated boolean"),
    "return_requests": (
        "return_id bigint, order_id bigint, customer_id bigint, product_id bigint, return_date date, "
        "reason string, status string, refund_amount decimal(10,2), condition_received string, "
        "restocking_cost decimal(10,2), return_shipping_cost decimal(10,2), refund_method string, "
        "refund_initiated_at timestamp, refund_completed_at timestamp, refund_status string, notes string"),
    "inventory_counts": (
        "count_id bigint, product_id bigint, warehouse_id int, warehouse_name string, "
        "warehouse_capacity bigint, count_date date, system_qty int, physical_qty int, "
        "quantity_reserved int, reorder_point int, reorder_quantity int, unit_value decimal(10,2)"),
    "stock_movements": (
        "movement_id bigint, product_id bigint, warehouse_id int, moved_at timestamp, kind string, "
        "quantity int, reference string, reason string"),
    "vendor_profiles": (
        "vendor_id bigint, vendor_name string, contact_name string, contact_email string, "
        "contact_phone string, country string, category string, rating decimal(3,2), status string, "
        "total_orders int, on_time_delivery_pct decimal(5,2), quality_score decimal(5,2), "
        "fill_rate_pct double, return_rate_pct double, defect_rate_pct double, cost_variance_pct double, "
        "innovation_score int, lead_time_days int, response_time_hours int, created_date date, "
        "contract " + CONTRACT),
    "campaign_days": (
        "campaign_id bigint, day date, variant string, test_name string, campaign_name string, "
        "campaign_type string, channel string, status string, start_date date, end_date date, "
        "budget decimal(12,2), spent decimal(12,2), impressions bigint, clicks bigint, conversions bigint, "
        "revenue decimal(12,2), cost decimal(12,2)"),
    "points_ledger": (
        "entry_id bigint, member_id bigint, entry_ts timestamp, kind string, source string, points int, "
        "new_tier string"),
    "order_line_arrivals": "order_item_id bigint, arrived_at timestamp",
}

# Logs of how rows landed; they hold no business data of their own.
LANDING_LOGS = ("order_line_arrivals",)

TABLES = tuple(DDL)


def schema(name: str) -> StructType:
    """The declared StructType of table ``name``."""
    return StructType.fromDDL(DDL[name])
