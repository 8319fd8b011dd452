"""Loyalty programme reports: tiers, points, growth, activity, tier audits and movement, uplift,
target attainment and programme ROI."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import combine_rows, count_if, first_match, month_start, pct, ratio, top_k

# Tier display order and rank, Platinum first.
TIER_ORDER = {"Platinum": 1, "Gold": 2, "Silver": 3, "Bronze": 4}

# Tier rank used to tell upgrades from downgrades.
TIER_RANK = {"Bronze": 1, "Silver": 2, "Gold": 3, "Platinum": 4}

# Upper points-balance limit of each tier (inclusive); above the last is Platinum.
TIER_LIMITS = ((5_000, "Bronze"), (15_000, "Silver"), (35_000, "Gold"))


def members(customers: DataFrame) -> DataFrame:
    """Customers that hold a loyalty membership (flattened columns from the clean customer table)."""
    return customers.where(F.col("is_member"))


def _lookup(mapping: dict, c: F.Column) -> F.Column:
    return first_match([(c == k, v) for k, v in mapping.items()], None)


def tier_distribution(customers: DataFrame) -> DataFrame:
    """Members per tier with share (2 places, half away from zero) and the fixed tier order."""
    per = members(customers).groupBy("tier").agg(F.count(F.lit(1)).alias("members"))
    total = F.sum("members").over(Window.partitionBy())
    return per.select(
        "tier", _lookup(TIER_ORDER, F.col("tier")).cast("int").alias("tier_order"), "members",
        F.round(F.col("members").cast("decimal(20,0)") * 100 / total, 2).cast("decimal(5,2)").alias("share"),
        total.alias("total_members"))


def tier_points(customers: DataFrame) -> DataFrame:
    """Per tier: members and min, max and rounded mean of balance and lifetime points."""
    def rounded_mean(c: str) -> F.Column:
        total, n = F.sum(F.col(c).cast("decimal(20,0)")), F.count(c)
        # Half away from zero in whole numbers: (2 * |total| + n) div 2n.
        return (F.signum(total).cast("int") * F.call_function("div", F.abs(total) * 2 + n, F.greatest(F.lit(1), 2 * n))).cast("bigint")
    return members(customers).groupBy("tier").agg(
        F.count(F.lit(1)).alias("members"), F.min("points_balance").alias("min_balance"),
        F.max("points_balance").alias("max_balance"), rounded_mean("points_balance").alias("avg_balance"),
        F.min("points_earned_lifetime").alias("min_lifetime"), F.max("points_earned_lifetime").alias("max_lifetime"),
        rounded_mean("points_earned_lifetime").alias("avg_lifetime"))


def membership_coverage(customers: DataFrame) -> DataFrame:
    """Member records, distinct members and their share of all customers."""
    one = customers.agg(
        count_if(F.col("is_member")).alias("member_records"),
        F.countDistinct(F.when(F.col("is_member"), F.col("customer_id"))).alias("distinct_members"),
        F.count(F.lit(1)).alias("all_customers"))
    return one.select("*", pct("distinct_members", "all_customers").alias("coverage"))


def tier_activity(customers: DataFrame) -> DataFrame:
    """Active members per tier with earliest and latest activity dates."""
    return (members(customers).where(F.col("member_status") == "active").groupBy("tier")
            .agg(F.count(F.lit(1)).alias("active_members"), F.min("last_activity_date").alias("earliest_activity"),
                 F.max("last_activity_date").alias("latest_activity")))


def member_growth(customers: DataFrame) -> DataFrame:
    """New members per join month and the running total (window over the small monthly table)."""
    per = (members(customers).where(F.col("join_date").isNotNull())
           .groupBy(F.year("join_date").alias("year"), F.month("join_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("new_members")))
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("year", "month", "new_members", F.sum("new_members").over(running).alias("cumulative_members"))


def loyalty_kpis(customers: DataFrame) -> DataFrame:
    """Members, active members, points issued and redeemed, and the redemption rate."""
    one = members(customers).agg(
        F.count(F.lit(1)).alias("members"), count_if(F.col("member_status") == "active").alias("active"),
        F.coalesce(F.sum("points_earned_lifetime"), F.lit(0)).cast("bigint").alias("points_issued"),
        F.coalesce(F.sum("points_redeemed"), F.lit(0)).cast("bigint").alias("points_redeemed"))
    return one.select("*", pct("points_redeemed", "points_issued").alias("redemption_rate"))


def top_members(customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` members with the largest points balance, ties by member_id."""
    m = members(customers).where(F.col("points_balance").isNotNull()).select(
        "member_id", "customer_id", "tier", "points_balance")
    return top_k(m, [F.col("points_balance").desc(), F.col("member_id").asc()], k).select(
        "rank", "member_id", "customer_id", "tier", "points_balance")


def points_activity(ledger: DataFrame) -> DataFrame:
    """Monthly earned, redeemed and expired points, net change and running balance."""
    kind = F.col("kind")
    per = ledger.dropDuplicates(["entry_id"]).groupBy(month_start("entry_ts").alias("month")).agg(
        F.coalesce(F.sum(F.when(kind == "earned", F.col("points"))), F.lit(0)).cast("bigint").alias("earned"),
        (-F.coalesce(F.sum(F.when(kind == "redeemed", F.col("points"))), F.lit(0))).cast("bigint").alias("redeemed"),
        (-F.coalesce(F.sum(F.when(kind == "expired", F.col("points"))), F.lit(0))).cast("bigint").alias("expired"),
        F.sum("points").cast("bigint").alias("net"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("*", F.sum("net").over(running).cast("bigint").alias("running_balance"))


def points_by_source(ledger: DataFrame) -> DataFrame:
    """Entries, points and share of earned points per earning source."""
    per = (ledger.dropDuplicates(["entry_id"]).where(F.col("kind") == "earned")
           .groupBy(F.coalesce("source", F.lit("unknown")).alias("source"))
           .agg(F.count(F.lit(1)).alias("entries"), F.sum("points").cast("bigint").alias("points")))
    return per.select("*", pct("points", F.sum("points").over(Window.partitionBy())).alias("share"))


def expected_tier(balance: F.Column) -> F.Column:
    return first_match([(balance <= limit, tier) for limit, tier in TIER_LIMITS], "Platinum")


def tier_audit(customers: DataFrame) -> DataFrame:
    """Each member's tier against the tier implied by the points balance."""
    m = members(customers).where(F.col("points_balance").isNotNull())
    exp = expected_tier(F.col("points_balance"))
    return m.select("member_id", "customer_id", "tier", "points_balance", exp.alias("expected_tier"),
                    F.coalesce(F.col("tier") == exp, F.lit(False)).alias("matches"))


def tier_movement(ledger: DataFrame, as_of: datetime, periods: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Upgrades, downgrades and net movement over trailing periods and the year to date.

    A member's previous tier comes from a window over that member's tier changes only,
    which stay few per member however large the ledger grows.
    """
    changes = ledger.where(F.col("kind") == "tier_change").dropDuplicates(["entry_id"])
    w = Window.partitionBy("member_id").orderBy("entry_ts", "entry_id")
    rank = _lookup(TIER_RANK, F.col("new_tier"))
    ranked = changes.select("entry_ts", rank.alias("_r"), F.lag(rank).over(w).alias("_prev"))
    year_start = datetime((as_of - timedelta(days=1)).year, 1, 1)
    spans = [(f"last_{d}_days", as_of - timedelta(days=d)) for d in periods] + [("year_to_date", year_start)]
    up, down = F.col("_r") > F.col("_prev"), F.col("_r") < F.col("_prev")
    aggs = []
    for name, start in spans:
        inside = F.col("entry_ts") >= F.lit(start)
        aggs += [count_if(inside & up).alias(f"u_{name}"), count_if(inside & down).alias(f"d_{name}")]
    one = ranked.agg(*aggs)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("period"), F.col(f"u_{n}").alias("upgrades"), F.col(f"d_{n}").alias("downgrades"))
        for n, _ in spans])).alias("r")).select("r.*")
    return rows.withColumn("net", F.col("upgrades") - F.col("downgrades"))


def member_uplift(customers: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Members against other customers on order value, frequency, spend and return rate.

    Orders and returns are aggregated per customer before the join, so the guest account's
    many orders arrive as one row.
    """
    o = (orders.where(F.col("total_amount").isNotNull() & F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_spend")))
    r = (returns.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("_returns")))
    per = (customers.select("customer_id", F.when(F.col("is_member"), "member").otherwise("non_member").alias("cohort"))
           .join(o, "customer_id", "left").join(r, "customer_id", "left"))
    agg = per.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"), count_if(F.col("_orders") > 0).alias("ordering_customers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"), F.sum("_spend").alias("_spend"),
        F.coalesce(F.sum("_returns"), F.lit(0)).cast("bigint").alias("_returns"))
    return agg.select("cohort", "customers", "ordering_customers", "orders", ratio("_spend", "orders").alias("aov"),
                      ratio("orders", "ordering_customers").alias("orders_per_customer"),
                      ratio("_spend", "ordering_customers").alias("spend_per_customer"),
                      pct("_returns", "orders", zero=None).alias("return_rate"))


# Default programme targets: (metric, target value). Values are percentages or counts.
DEFAULT_TARGETS = (("members", 1000.0), ("active_share", 80.0), ("redemption_rate", 30.0),
                   ("membership_coverage", 50.0), ("tier_accuracy", 95.0))


def target_attainment(customers: DataFrame, targets: tuple = DEFAULT_TARGETS) -> DataFrame:
    """Programme metrics against targets: progress = value ÷ target, a bar capped at 1, and a
    status (≥ 110 % excellent, ≥ 100 % good, else fair).

    Metrics: members, active share of members, redemption rate, membership coverage of all
    customers and the share of members whose tier matches their balance.
    """
    m = members(customers)
    exp = expected_tier(F.col("points_balance"))
    member_stats = m.agg(
        F.count(F.lit(1)).cast("double").alias("members"),
        pct(count_if(F.col("member_status") == "active"), F.count(F.lit(1))).alias("active_share"),
        pct(F.sum("points_redeemed"), F.sum("points_earned_lifetime")).alias("redemption_rate"),
        pct(count_if(F.col("tier") == exp), count_if(F.col("points_balance").isNotNull())).alias("tier_accuracy"))
    coverage = membership_coverage(customers).select(F.col("coverage").alias("membership_coverage"))
    one = combine_rows(member_stats, coverage)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"),
                 F.lit(float(target)).alias("target")) for name, target in targets])).alias("r")).select("r.*")
    progress = ratio("value", "target")
    return rows.select("metric", "value", "target", (progress * 100).alias("progress_pct"),
                       F.least(progress, F.lit(1.0)).alias("bar"),
                       first_match([(progress >= 1.10, "excellent"), (progress >= 1.0, "good")], "fair").alias("status"))


def program_roi(customers: DataFrame, orders: DataFrame, ledger: DataFrame, point_value: float = 0.01) -> DataFrame:
    """Quarterly programme value: member revenue, programme cost (redeemed points at
    ``point_value``), the change in points liability (earned less redeemed and expired), the
    net value revenue − cost − liability and ROI = revenue ÷ cost.

    Member revenue is valid orders (positive amount) of customers holding a membership.
    """
    member_ids = members(customers).select("customer_id")
    quarter = F.concat(F.year("order_ts").cast("string"), F.lit("-Q"), F.quarter("order_ts").cast("string"))
    revenue = (orders.where(F.col("total_amount") > 0).join(member_ids, "customer_id", "left_semi")
               .groupBy(quarter.alias("quarter")).agg(F.sum("total_amount").cast("double").alias("member_revenue"),
                                                      F.count(F.lit(1)).alias("member_orders")))
    kind = F.col("kind")
    lq = F.concat(F.year("entry_ts").cast("string"), F.lit("-Q"), F.quarter("entry_ts").cast("string"))
    points = ledger.dropDuplicates(["entry_id"]).groupBy(lq.alias("quarter")).agg(
        F.coalesce(F.sum(F.when(kind == "earned", F.col("points"))), F.lit(0)).cast("bigint").alias("points_earned"),
        (-F.coalesce(F.sum(F.when(kind == "redeemed", F.col("points"))), F.lit(0))).cast("bigint").alias("points_redeemed"),
        (-F.coalesce(F.sum(F.when(kind == "expired", F.col("points"))), F.lit(0))).cast("bigint").alias("points_expired"))
    q = revenue.join(points, "quarter", "full_outer")
    rev = F.coalesce("member_revenue", F.lit(0.0))
    cost = F.coalesce(F.col("points_redeemed"), F.lit(0)) * point_value
    liability = (F.coalesce(F.col("points_earned"), F.lit(0)) - F.coalesce(F.col("points_redeemed"), F.lit(0))
                 - F.coalesce(F.col("points_expired"), F.lit(0))) * point_value
    return q.select("quarter", rev.alias("member_revenue"),
                    F.coalesce("member_orders", F.lit(0)).cast("bigint").alias("member_orders"),
                    F.coalesce("points_earned", F.lit(0)).cast("bigint").alias("points_earned"),
                    F.coalesce("points_redeemed", F.lit(0)).cast("bigint").alias("points_redeemed"),
                    F.coalesce("points_expired", F.lit(0)).cast("bigint").alias("points_expired"),
                    cost.alias("program_cost"), liability.alias("points_liability"),
                    (rev - cost - liability).alias("net_value"), ratio(rev, cost).alias("roi"))


def tier_retention(customers: DataFrame, orders: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Per loyalty tier: members, members ordering in the last ``days`` days, in the ``days``
    before that, in both (retained), the retention rate and spend in the recent period.

    Orders are reduced to one row per customer (flags and recent spend) before they meet
    the members, so the guest account reaches the join as a single row.
    """
    cur_start, prev_start = as_of - timedelta(days=days), as_of - timedelta(days=2 * days)
    ts = F.col("order_ts")
    in_cur = (ts >= F.lit(cur_start)) & (ts < F.lit(as_of))
    in_prev = (ts >= F.lit(prev_start)) & (ts < F.lit(cur_start))
    per = (orders.where(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()
                        & (ts >= F.lit(prev_start)) & (ts < F.lit(as_of)))
           .groupBy("customer_id").agg(F.max(in_cur).alias("_cur"), F.max(in_prev).alias("_prev"),
                                       F.sum(F.when(in_cur, F.col("total_amount"))).alias("_spend")))
    m = members(customers).select("customer_id", "tier").join(per, "customer_id", "left")
    agg = m.groupBy("tier").agg(
        F.count(F.lit(1)).alias("members"), count_if(F.col("_cur")).alias("active_recent"),
        count_if(F.col("_prev")).alias("active_before"), count_if(F.col("_cur") & F.col("_prev")).alias("retained"),
        F.coalesce(F.sum("_spend"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("recent_spend"))
    return agg.select("tier", "members", "active_before", "active_recent", "retained",
                      pct("retained", "active_before", zero=None).alias("retention_rate"), "recent_spend")
