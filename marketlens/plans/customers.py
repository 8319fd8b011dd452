"""Customer and loyalty reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import customers as cust, loyalty
from marketlens.plans import REPORT_AS_OF
from marketlens.sources.tables import Tables


def customer_quality_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Clean share, email problems and duplicate-group totals."""
    return cust.quality_kpis(Tables(spark, root).customers)


def customer_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customers sharing an email, then an exact name."""
    return cust.duplicate_groups(Tables(spark, root).customers)


def customer_dedup_merge(spark: SparkSession, root: str) -> DataFrame:
    """Old-to-new customer id map merging customers that share an email."""
    return cust.dedup_merge(Tables(spark, root).customers)


def customer_contact_audit(spark: SparkSession, root: str) -> DataFrame:
    """Database-rule contact checks over the stored customer rows."""
    return cust.contact_audit(Tables(spark, root).shoppers)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers per order segment with mean revenue and orders."""
    t = Tables(spark, root)
    return cust.segments(t.customers, t.orders)


def rfm_scores(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores per ordering customer."""
    return cust.rfm_scores(Tables(spark, root).orders, as_of)


def rfm_scores_approx(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """RFM scores with approximate recency and monetary quintile edges."""
    return cust.rfm_scores_approx(Tables(spark, root).orders, as_of)


def rfm_segments(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Customers and revenue per RFM segment."""
    return cust.rfm_segments(rfm_scores(spark, root, as_of))


def address_audit(spark: SparkSession, root: str) -> DataFrame:
    """Address defects and valid share per state."""
    return cust.address_audit(Tables(spark, root).customers)


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty members per tier with share."""
    return loyalty.tier_distribution(Tables(spark, root).customers)


def tier_points(spark: SparkSession, root: str) -> DataFrame:
    """Points balance and lifetime points statistics per tier."""
    return loyalty.tier_points(Tables(spark, root).customers)


def membership_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct members against member records and all customers."""
    return loyalty.membership_coverage(Tables(spark, root).customers)


def tier_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active members per tier with activity dates."""
    return loyalty.tier_activity(Tables(spark, root).customers)


def member_growth(spark: SparkSession, root: str) -> DataFrame:
    """New members per join month and the running total."""
    return loyalty.member_growth(Tables(spark, root).customers)


def loyalty_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Members, active members, points issued and redemption rate."""
    return loyalty.loyalty_kpis(Tables(spark, root).customers)


def top_members(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The members with the largest points balance."""
    return loyalty.top_members(Tables(spark, root).customers, k)


def points_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly points earned, redeemed and expired with the running balance."""
    return loyalty.points_activity(Tables(spark, root).points_ledger)


def points_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Share of earned points per earning source."""
    return loyalty.points_by_source(Tables(spark, root).points_ledger)


def tier_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each member's tier against the tier its balance implies."""
    return loyalty.tier_audit(Tables(spark, root).customers)


def tier_movement(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Tier upgrades and downgrades over trailing periods and the year to date."""
    return loyalty.tier_movement(Tables(spark, root).points_ledger, as_of)


def member_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Members against other customers on order value, frequency, spend and returns."""
    t = Tables(spark, root)
    return loyalty.member_uplift(t.customers, t.orders, t.return_requests)


def loyalty_target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Programme metrics against their targets with a capped progress bar."""
    return loyalty.target_attainment(Tables(spark, root).customers)


def loyalty_program_roi(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly programme net value and ROI."""
    t = Tables(spark, root)
    return loyalty.program_roi(t.customers, t.orders, t.points_ledger)


def customer_profile(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """One row per customer joining quality severity, duplicate group, order segment and RFM segment.

    Every component is keyed by customer_id (duplicate groups by email or name, resolved to
    customers through a keyed join), so the assembly is a chain of equi-joins.
    """
    t = Tables(spark, root)
    customers = t.customers
    audit = cust.quality_audit(customers).select("customer_id", "severity", "issue_count")
    groups = cust.duplicate_groups(customers)
    by_email = (groups.where(F.col("match_type") == "Email Match")
                .select(F.col("email").alias("_email"), F.col("group_id").alias("_email_group")))
    by_name = (groups.where(F.col("match_type") == "Exact Name Match")
               .select(F.col("customer_name").alias("_name"), F.col("group_id").alias("_name_group")))
    seg = cust.customer_orders(customers, t.orders).select(
        "customer_id", cust.segment_rule(F.col("orders"), F.col("revenue")).alias("segment"))
    rfm = cust.rfm_scores(t.orders, as_of).select(
        "customer_id", cust.rfm_segment_rule(F.col("r_score"), F.col("m_score")).alias("rfm_segment"))
    base = customers.select("customer_id", "email", "name")
    return (base.join(audit, "customer_id", "left")
            .join(by_email, base["email"] == by_email["_email"], "left")
            .join(by_name, base["name"] == by_name["_name"], "left")
            .join(seg, "customer_id", "left").join(rfm, "customer_id", "left")
            .select("customer_id", "severity",
                    F.coalesce("issue_count", F.lit(0)).cast("int").alias("issue_count"),
                    F.coalesce("_email_group", "_name_group").alias("duplicate_group"), "segment", "rfm_segment"))


def tier_retention(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, days: int = 90) -> DataFrame:
    """Per loyalty tier: members ordering in both of the last two periods, and recent spend."""
    t = Tables(spark, root)
    return loyalty.tier_retention(t.customers, t.orders, as_of, days)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new customers order again, and what they spend, in every later month."""
    return cust.cohort_retention(Tables(spark, root).orders)
