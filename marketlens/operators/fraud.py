"""Fraud screening reports: risk bands, headline, recent blocks, locations, recomputed scores,
velocity, pattern detection, indicator frequency and weekly detection metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import count_if, first_match, floor_units_between, pct, top_k, week_start
from marketlens.functions.ranking import trailing_count

# Risk bands: (lowest score, band, recommended action), highest band first.
RISK_BANDS = ((90, "critical", "block"), (70, "high", "verify"), (50, "medium", "review"), (0, "low", "approve"))

# Weights of the six risk factors (each in [0, 1]) in the recomputed 0-100 risk score.
RISK_WEIGHTS = {"payment": 25, "history": 20, "velocity": 18, "geolocation": 15, "value": 12, "device": 10}

FLAGGED_STATUSES = ("flagged", "blocked", "reviewing")

HOUR_MICROS = 3_600_000_000


def risk_band(score: F.Column) -> F.Column:
    return first_match([(score >= lo, band) for lo, band, _ in RISK_BANDS[:-1]], RISK_BANDS[-1][1])


def risk_band_counts(payments: DataFrame) -> DataFrame:
    """Screened payments and amount per risk band with the band's action; always four rows."""
    one = payments.where(F.col("risk_score").isNotNull()).withColumn("_band", risk_band(F.col("risk_score"))).agg(
        *[count_if(F.col("_band") == b).alias(f"n_{b}") for _, b, _ in RISK_BANDS],
        *[F.coalesce(F.sum(F.when(F.col("_band") == b, F.col("amount"))), F.lit(0).cast("decimal(22,2)"))
          .alias(f"a_{b}") for _, b, _ in RISK_BANDS])
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.lit(a).alias("action"), F.col(f"n_{b}").alias("payments"),
                 F.col(f"a_{b}").alias("amount")) for _, b, a in RISK_BANDS])).alias("r"))
    return rows.select("r.*")


def fraud_kpis(payments: DataFrame, blocked_alarm: int = 20, flagged_alarm: int = 40) -> DataFrame:
    """Screened, flagged and blocked payments, blocked amount, status counts and the alarm."""
    s = F.col("risk_status")
    one = payments.where(s.isNotNull()).agg(
        F.count(F.lit(1)).alias("screened"), count_if(s.isin(*FLAGGED_STATUSES)).alias("flagged"),
        count_if(s == "blocked").alias("blocked"),
        F.coalesce(F.sum(F.when(s == "blocked", F.col("amount"))), F.lit(0).cast("decimal(22,2)")).alias("amount_saved"),
        count_if(s == "reviewing").alias("reviewing"), count_if(s == "cleared").alias("cleared"))
    return one.withColumn("alarm", (F.col("blocked") > blocked_alarm) | (F.col("flagged") > flagged_alarm))


def first_indicator() -> F.Column:
    return F.coalesce(F.try_element_at(F.col("indicators"), F.lit(1)), F.lit("Fraud detected"))


def blocked_with_age(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Blocked payments with their age at ``as_of`` (whole minutes under an hour, whole hours
    under a day, else whole days) and their first indicator."""
    blocked = payments.where(F.col("risk_status") == "blocked")
    minutes = floor_units_between("payment_date", F.lit(as_of), 60)
    age = first_match([(minutes < 60, minutes), (minutes < 1440, F.floor(minutes / 60))], F.floor(minutes / 1440))
    unit = first_match([(minutes < 60, "min"), (minutes < 1440, "hours")], "days")
    return blocked.select("payment_id", "order_id", "amount", "risk_score", "payment_date",
                          age.cast("bigint").alias("age"), unit.alias("age_unit"),
                          first_indicator().alias("first_indicator"))


def recent_blocks(payments: DataFrame, as_of: datetime, k: int = 5) -> DataFrame:
    """The ``k`` latest blocked payments with their age and first indicator."""
    top = top_k(blocked_with_age(payments, as_of), [F.col("payment_date").desc(), F.col("payment_id").desc()], k,
                "position")
    return top.select("position", "payment_id", "order_id", "amount", "risk_score", "age", "age_unit",
                      "first_indicator")


def top_risks(payments: DataFrame, k: int = 5, min_score: int = 90) -> DataFrame:
    """The ``k`` highest-scored payments at or above ``min_score`` with their first indicator."""
    risky = payments.where(F.col("risk_score") >= min_score).select(
        "payment_id", "customer_id", "amount", "risk_score", "risk_status", "indicators")
    top = top_k(risky, [F.col("risk_score").desc(), F.col("payment_id").asc()], k, "position")
    return top.select("position", "payment_id", "customer_id", "amount", "risk_score", "risk_status",
                      first_indicator().alias("first_indicator"))


def location_risk(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with most screened payments, with mean score and amount."""
    per = (payments.where(F.col("risk_score").isNotNull() & F.col("location").isNotNull()).groupBy("location")
           .agg(F.count(F.lit(1)).alias("payments"), F.avg("risk_score").alias("avg_score"),
                F.sum("amount").alias("amount")))
    return top_k(per, [F.col("payments").desc(), F.col("location").asc()], k).select(
        "rank", "location", "payments", "avg_score", "amount")


def weighted_risk_score(payments: DataFrame, weights: dict | None = None) -> DataFrame:
    """Risk score recomputed as the weighted sum of the six factors (null factor = 0), banded."""
    weights = weights or RISK_WEIGHTS
    score = None
    for name, w in weights.items():
        term = F.lit(float(w)) * F.coalesce(F.col(f"risk_factors.{name}"), F.lit(0.0))
        score = term if score is None else score + term
    scored = payments.where(F.col("risk_factors").isNotNull()).select(
        "payment_id", score.alias("score"), F.col("risk_score").alias("stored_score"))
    return scored.select("payment_id", "score", risk_band(F.col("score")).alias("band"), "stored_score",
                         (F.col("score") - F.col("stored_score")).alias("difference"))


def velocity_check(payments: DataFrame, limit: int = 3, window_micros: int = HOUR_MICROS) -> DataFrame:
    """Payments whose customer made more than ``limit`` payments in the trailing window
    (ts − window, ts], the payment itself and equal times included. The count is chunked by
    day per customer, so the guest account's many payments are spread over many tasks."""
    p = payments.where(F.col("customer_id").isNotNull()).select("payment_id", "customer_id", "payment_date")
    counted = trailing_count(p, "customer_id", "payment_date", window_micros, out_col="recent")
    return counted.where(F.col("recent") > limit).select("payment_id", "customer_id", "payment_date", "recent")


def pattern_detection(payments: DataFrame, small_amount: float = 10, large_amount: float = 100,
                      small_needed: int = 3, takeover_amount: float = 500,
                      window_micros: int = HOUR_MICROS) -> DataFrame:
    """Tag payments matching card testing, account takeover, triangulation or friendly fraud.

    * card_testing: amount ≥ ``large_amount`` after at least ``small_needed`` earlier payments
      of the customer under ``small_amount`` within the preceding hour.
    * account_takeover: amount ≥ ``takeover_amount`` at a location the customer never used
      before, by a customer with earlier payments.
    * triangulation: gift, rush and address mismatch together.
    * friendly_fraud: another payment of the customer had a chargeback filed before this
      payment's date.

    "Earlier" follows (payment_date, payment_id). Every test is an aggregate or a chunked
    trailing count per customer; none collects a customer's payments in one place.
    """
    p = payments.where(F.col("customer_id").isNotNull()).select(
        "payment_id", "customer_id", "amount", "risk_status", "payment_date", "location", "is_gift", "is_rush",
        "is_mismatch", F.col("chargeback.filed_date").alias("_filed"))
    small = F.col("amount") < small_amount
    # Small payments in [ts − 1 h, ts], then drop same-time small payments that are not earlier:
    # within one (customer, instant) group, those with a payment_id at or above this one's.
    trailing = trailing_count(p, "customer_id", "payment_date", window_micros, counted=small, out_col="_small",
                              lower_inclusive=True)
    same_instant = (Window.partitionBy("customer_id", "payment_date").orderBy(F.col("payment_id").desc())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ties = trailing.withColumn("_not_earlier", F.sum(F.when(small, 1).otherwise(0)).over(same_instant))
    card_testing = ties.where((F.col("amount") >= large_amount)
                              & (F.col("_small") - F.col("_not_earlier") >= small_needed))

    order_key = F.struct("payment_date", "payment_id")
    first_seen = p.groupBy("customer_id").agg(F.min(order_key).alias("_first"))
    first_at_location = (p.where(F.col("location").isNotNull()).groupBy("customer_id", "location")
                         .agg(F.min(order_key).alias("_first_here")))
    takeover = (p.where((F.col("amount") >= takeover_amount) & F.col("location").isNotNull())
                .join(first_seen, "customer_id").join(first_at_location, ["customer_id", "location"])
                .where((order_key > F.col("_first")) & (order_key == F.col("_first_here"))))

    triangulation = p.where(F.col("is_gift") & F.col("is_rush") & F.col("is_mismatch"))

    filed = p.where(F.col("_filed").isNotNull())
    earliest = filed.groupBy("customer_id").agg(F.min(F.struct("_filed", "payment_id")).alias("_m1"))
    second = (filed.join(earliest, "customer_id").where(F.col("payment_id") != F.col("_m1.payment_id"))
              .groupBy("customer_id").agg(F.min("_filed").alias("_m2")))
    other_filed = F.when(F.col("payment_id") == F.col("_m1.payment_id"), F.col("_m2")).otherwise(F.col("_m1._filed"))
    friendly = (p.join(earliest, "customer_id").join(second, "customer_id", "left")
                .where(other_filed < F.to_date("payment_date")))

    out_cols = ["payment_id", "customer_id", "amount", "risk_status"]
    tagged = None
    for name, df in (("card_testing", card_testing), ("account_takeover", takeover),
                     ("triangulation", triangulation), ("friendly_fraud", friendly)):
        part = df.select("payment_id", F.lit(name).alias("pattern"), *out_cols[1:])
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged


def pattern_block_rate(patterns: DataFrame) -> DataFrame:
    """Occurrences, blocked count and block rate (1 place, half to even) per pattern."""
    per = patterns.groupBy("pattern").agg(F.count(F.lit(1)).alias("occurrences"),
                                          count_if(F.col("risk_status") == "blocked").alias("blocked"))
    return per.select("pattern", "occurrences", "blocked", F.bround(pct("blocked", "occurrences"), 1).alias("block_rate"))


def indicator_frequency(payments: DataFrame) -> DataFrame:
    """Payments per indicator (each payment once) and the truncated share of screened payments."""
    listed = payments.where(F.col("indicators").isNotNull())
    per = (listed.select("payment_id", F.explode(F.array_distinct("indicators")).alias("indicator"))
           .where(F.col("indicator").isNotNull())
           .groupBy("indicator").agg(F.count(F.lit(1)).alias("payments")))
    n = listed.count()
    return per.select("indicator", "payments",
                      F.floor(F.col("payments") * 100 / F.lit(max(n, 1))).cast("bigint").alias("share"))


def detection_metrics(payments: DataFrame) -> DataFrame:
    """Weekly attempts, blocks, catch rate and false-flag rate from confirmed labels."""
    flagged = F.col("risk_status").isin(*FLAGGED_STATUSES)
    per = payments.groupBy(week_start("payment_date").alias("week")).agg(
        count_if(F.col("is_fraud")).alias("attempts"), count_if(F.col("risk_status") == "blocked").alias("blocked"),
        count_if(F.col("is_fraud") & flagged).alias("caught"),
        count_if(flagged & F.col("is_fraud").isNotNull()).alias("flagged_labelled"),
        count_if(flagged & ~F.col("is_fraud")).alias("false_flags"))
    return per.select("week", "attempts", "blocked", "caught", pct("caught", "attempts", zero=None).alias("catch_rate"),
                      "flagged_labelled", "false_flags",
                      pct("false_flags", "flagged_labelled", zero=None).alias("false_flag_rate"))
