"""Payment headline figures, failures, chargebacks, method rankings, trends and retry recovery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import count_if, floor_units_between, month_start, pct
from marketlens.functions.filters import PRESETS, Selection, apply_filters

PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded", "cancelled")


def payment_kpis(payments: DataFrame) -> DataFrame:
    """Transactions, completed share, volume, status counts, low-risk count and failure and
    chargeback rates, in one conditional aggregate."""
    one = payments.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(22,2)")).alias("volume"),
        *[count_if(F.col("status") == s).alias(s) for s in PAYMENT_STATUSES],
        count_if(F.col("risk_score") < 50).alias("low_risk"),
        count_if(F.col("chargeback").isNotNull()).alias("_chargebacks"))
    return one.select("transactions", pct("completed", "transactions").alias("completed_share"), "volume",
                      *PAYMENT_STATUSES, "low_risk", pct("failed", "transactions").alias("failure_rate"),
                      pct("_chargebacks", "transactions").alias("chargeback_rate"))


def failure_summary(payments: DataFrame) -> DataFrame:
    """Failed payments per failure reason: retryable split, failed value, smallest error code."""
    return (payments.where(F.col("status") == "failed").groupBy("failure_reason").agg(
        F.min("error_code").alias("error_code"), F.count(F.lit(1)).alias("failures"),
        count_if(F.col("retryable")).alias("retryable"), count_if(~F.col("retryable")).alias("non_retryable"),
        F.sum("amount").alias("failed_value")))


def chargeback_summary(payments: DataFrame) -> DataFrame:
    """Chargebacks by status and amount per reason, plus an 'ALL' row, also when there are none."""
    cb = payments.where(F.col("chargeback").isNotNull()).select(
        F.col("chargeback.reason").alias("reason"), F.col("chargeback.status").alias("cb_status"),
        F.col("chargeback.amount").alias("cb_amount"))
    figures = [
        F.count(F.lit(1)).alias("chargebacks"),
        count_if(F.col("cb_status") == "disputed").alias("disputed"), count_if(F.col("cb_status") == "won").alias("won"),
        count_if(F.col("cb_status") == "lost").alias("lost"),
        F.coalesce(F.sum("cb_amount"), F.lit(0).cast("decimal(22,2)")).alias("amount")]
    return cb.groupBy("reason").agg(*figures).unionByName(cb.agg(*figures).withColumn("reason", F.lit("ALL")))


def method_summary(payments: DataFrame) -> DataFrame:
    """Per payment method: transactions, volume, completed share and failed share."""
    per = payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("volume"),
        count_if(F.col("status") == "completed").alias("_ok"), count_if(F.col("status") == "failed").alias("_failed"))
    return per.select("payment_method", "transactions", "volume", pct("_ok", "transactions").alias("success_rate"),
                      pct("_failed", "transactions").alias("failure_rate"))


def method_leaders(summary: DataFrame) -> DataFrame:
    """Methods ranked by success rate with the best by success, volume and count marked.

    The input has one row per payment method, so the windows run over a small table.
    """
    everything = Window.partitionBy()
    def first_by(col: str) -> F.Column:
        return F.row_number().over(Window.orderBy(F.col(col).desc(), F.col("payment_method").asc())) == 1
    return summary.select(
        F.row_number().over(Window.orderBy(F.col("success_rate").desc(), F.col("payment_method").asc()))
        .cast("int").alias("rank"),
        "payment_method", "success_rate", first_by("success_rate").alias("best_success"),
        first_by("volume").alias("best_volume"), first_by("transactions").alias("best_count"),
        F.avg("success_rate").over(everything).alias("mean_success"))


def monthly_trend(payments: DataFrame) -> DataFrame:
    """Payments, successful and failed per calendar month of payment_date."""
    return payments.groupBy(month_start("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), count_if(F.col("status") == "completed").alias("successful"),
        count_if(F.col("status") == "failed").alias("failed"))


def retry_recovery(payments: DataFrame) -> DataFrame:
    """Per order with failed attempts: failures, first failure, whether a later completed
    payment recovered it and after how many whole minutes.

    Two partial-aggregating passes per order (first failure, then the earliest completed
    payment after it) joined on order_id; no per-order window.
    """
    p = payments.where(F.col("order_id").isNotNull())
    failed = (p.where(F.col("status") == "failed").groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("failed_attempts"), F.min("payment_date").alias("first_failure")))
    completed = p.where(F.col("status") == "completed").select("order_id", F.col("payment_date").alias("_done"))
    recovered = (completed.join(failed.select("order_id", "first_failure"), "order_id")
                 .where(F.col("_done") > F.col("first_failure"))
                 .groupBy("order_id").agg(F.min("_done").alias("_recovered_at")))
    return (failed.join(recovered, "order_id", "left")
            .select("order_id", "failed_attempts", "first_failure",
                    F.col("_recovered_at").isNotNull().alias("recovered"),
                    floor_units_between("first_failure", "_recovered_at", 60).alias("recovery_minutes")))


def filtered_payments(payments: DataFrame, as_of: datetime, pick: Selection) -> DataFrame:
    """The payments page list: date preset, status and method facets and literal search."""
    return apply_filters(payments, PRESETS["payments"], pick, as_of).select(
        "payment_id", "transaction_id", "order_id", "customer_id", "amount", "payment_method", "payment_processor", "status", "payment_date", "risk_score")
