"""Marketing, payments, fraud, alerts, shipping and returns reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.filters import Selection
from marketlens.operators import alerts, campaigns, fraud, payments as pay, returns as ret, shipping, sustained
from marketlens.plans import REPORT_AS_OF, report_year
from marketlens.sources.tables import Tables


def campaign_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign totals with ROI, click-through and conversion rates."""
    return campaigns.campaign_rates(Tables(spark, root).campaign_days)


def campaign_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Marketing headline figures."""
    return campaigns.performance_summary(campaign_rates(spark, root))


def campaign_roi_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Profit, ROAS and margin of active and completed campaigns."""
    return campaigns.roi_analysis(campaign_rates(spark, root))


def channel_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns, conversions and revenue per channel."""
    return campaigns.channel_conversions(campaign_rates(spark, root))


def campaign_totals(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The reported year's campaign totals against the year before as targets."""
    year = report_year(as_of)
    return campaigns.campaign_totals(Tables(spark, root).campaign_days, year, year - 1)


def roi_histogram(spark: SparkSession, root: str) -> DataFrame:
    """ROI distribution of active and completed campaigns over twenty bins."""
    return campaigns.roi_histogram(campaign_roi_analysis(spark, root))


def ab_test_summary(spark: SparkSession, root: str) -> DataFrame:
    """Winner, loser and lift per A/B test."""
    return campaigns.ab_test_summary(Tables(spark, root).campaign_days)


def campaign_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly conversions, revenue and active campaigns."""
    return campaigns.weekly_trend(Tables(spark, root).campaign_days)


def payment_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Payment headline figures."""
    return pay.payment_kpis(Tables(spark, root).payments)


def payment_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed payments per failure reason."""
    return pay.failure_summary(Tables(spark, root).payments)


def chargeback_summary(spark: SparkSession, root: str) -> DataFrame:
    """Chargebacks by status and amount per reason and overall."""
    return pay.chargeback_summary(Tables(spark, root).payments)


def payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, volume and success and failure shares per payment method."""
    return pay.method_summary(Tables(spark, root).payments)


def payment_method_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Payment methods ranked by success with the best ones marked."""
    return pay.method_leaders(payment_method_summary(spark, root))


def payment_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Successful and failed payments per month."""
    return pay.monthly_trend(Tables(spark, root).payments)


def payment_retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Recovery of orders with failed payment attempts."""
    return pay.retry_recovery(Tables(spark, root).payments)


def risk_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Screened payments per risk band."""
    return fraud.risk_band_counts(Tables(spark, root).payments)


def fraud_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fraud headline figures and the alarm flag."""
    return fraud.fraud_kpis(Tables(spark, root).payments)


def recent_blocks(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The most recent blocked payments with age and first indicator."""
    return fraud.recent_blocks(Tables(spark, root).payments, as_of)


def top_risks(spark: SparkSession, root: str) -> DataFrame:
    """The highest-scored payments at or above 90."""
    return fraud.top_risks(Tables(spark, root).payments)


def location_risk(spark: SparkSession, root: str) -> DataFrame:
    """Locations with most screened payments."""
    return fraud.location_risk(Tables(spark, root).payments)


def weighted_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Risk scores recomputed from the six weighted factors."""
    return fraud.weighted_risk_score(Tables(spark, root).payments)


def velocity_check(spark: SparkSession, root: str) -> DataFrame:
    """Payments with more than three payments by the customer in the trailing hour."""
    return fraud.velocity_check(Tables(spark, root).payments)


def fraud_pattern_detection(spark: SparkSession, root: str) -> DataFrame:
    """Payments matching the four fraud patterns."""
    return fraud.pattern_detection(Tables(spark, root).payments)


def pattern_block_rate(spark: SparkSession, root: str) -> DataFrame:
    """Block rate per fraud pattern."""
    return fraud.pattern_block_rate(fraud_pattern_detection(spark, root))


def indicator_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each fraud indicator appears."""
    return fraud.indicator_frequency(Tables(spark, root).payments)


def fraud_detection_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Weekly fraud attempts, blocks, catch rate and false-flag rate."""
    return fraud.detection_metrics(Tables(spark, root).payments)


def evaluate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly payment-health rule breaches."""
    return alerts.evaluate_alerts(Tables(spark, root).payments)


def alert_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Alert headline figures."""
    return alerts.alert_kpis(evaluate_alerts(spark, root))


def alert_hourly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per hour of day, severity and rule."""
    return alerts.alert_hourly_trend(evaluate_alerts(spark, root))


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Routing, quiet hours and episodes of every alert."""
    return alerts.route_alerts(evaluate_alerts(spark, root))


def alert_resolution_stats(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Alert episode resolution times and recent resolutions."""
    return alerts.resolution_stats(evaluate_alerts(spark, root), as_of)


def _current(spark: SparkSession, root: str, with_flags: bool = False) -> DataFrame:
    return shipping.current_shipments(Tables(spark, root).shipment_updates, with_flags)


def shipping_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Shipping headline figures over the current state of every shipment."""
    return shipping.shipping_kpis(_current(spark, root))


def delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Transit days per carrier and destination state."""
    return shipping.delivery_times(_current(spark, root))


def delivery_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Delivered shipments per transit-time bucket."""
    return shipping.delivery_histogram(_current(spark, root))


def shipping_cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Shipping cost per zone and carrier."""
    return shipping.cost_breakdown(_current(spark, root))


def carrier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier on-time share, cost, issues and rating."""
    return shipping.carrier_scorecard(_current(spark, root, with_flags=True))


def shipment_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Shipments and delayed shipments per month shipped."""
    return shipping.monthly_trend(_current(spark, root, with_flags=True))


def return_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Returns headline figures."""
    t = Tables(spark, root)
    return ret.return_kpis(t.return_requests, t.orders)


def refund_sla(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Refund turnaround against the 14-day target."""
    return ret.refund_sla(Tables(spark, root).return_requests, as_of)


def return_reasons(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Returns per reason with change on the prior 90 days."""
    return ret.return_reasons(Tables(spark, root).return_requests, as_of.date())


def top_returned_products(spark: SparkSession, root: str) -> DataFrame:
    """The most returned products."""
    t = Tables(spark, root)
    return ret.top_returned_products(t.return_requests, t.order_lines, t.products)


def return_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns, return rate and refunds."""
    t = Tables(spark, root)
    return ret.return_trend(t.return_requests, t.orders)


def return_cost_impact(spark: SparkSession, root: str) -> DataFrame:
    """Total cost of returns by component."""
    return ret.return_cost_impact(Tables(spark, root).return_requests)


def refund_method_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refunds per refund method with completed share and mean turnaround."""
    return ret.refund_method_summary(Tables(spark, root).return_requests)


def filtered_campaigns(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, pick: Selection = Selection(
        "this_year", {"status": ("active", "paused", "completed", "draft"), "channel": ("Email", "Social", "Display", "Search")},
        search="REFERRAL")) -> DataFrame:
    """The campaigns page list after its date preset, facets and search."""
    return campaigns.filtered_campaigns(Tables(spark, root).campaign_days, as_of, pick)


def filtered_alerts(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                    pick: Selection = Selection(facets={"severity": ("critical", "high"), "status": ("acknowledged", "active")})) -> DataFrame:
    """The alerts page list after its severity, type and status facets."""
    return alerts.filtered_alerts(Tables(spark, root).payments, as_of, pick)


def filtered_payments(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, pick: Selection = Selection(
        "last_30_days", {"status": ("completed", "pending", "failed"), "payment_method": ("credit_card", "debit_card")}, search="txn-")) -> DataFrame:
    """The payments page list after its date preset, facets and search."""
    return pay.filtered_payments(Tables(spark, root).payments, as_of, pick)


def filtered_shipments(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, pick: Selection = Selection(
        "last_30_days", {"carrier": ("Northpost", "Parcelwing", "Rapidex"), "status": ("in_transit", "delayed", "exception", "delivered")}, search="7")) -> DataFrame:
    """The shipping page list of current shipments after its date preset, facets and search."""
    return shipping.filtered_shipments(shipping.current_shipments(Tables(spark, root).shipment_updates), as_of, pick)


def filtered_returns(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, pick: Selection = Selection(
        "last_90_days", {"status": ("pending", "approved", "processing"), "reason": ("defective", "size issue", "unknown")}, search="9")) -> DataFrame:
    """The returns page list after its date preset, facets and search."""
    return ret.filtered_returns(Tables(spark, root).return_requests, as_of, pick)


def sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stock below its reorder point for two weeks, and payments failing too often for three hours."""
    t = Tables(spark, root)
    low = sustained.sustained_alerts(sustained.stock_readings(t.inventory_counts), sustained.LOW_STOCK)
    return low.unionByName(sustained.sustained_alerts(sustained.error_rate_readings(t.payments), sustained.ERROR_RATE))
