"""Alerts on measures that stay beyond a limit for a set time, rather than cross it once."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.alerts import hourly_health


@dataclass(frozen=True)
class SustainedRule:
    """Bad readings raise an alert once they last for a time and number.

    A reading is bad above its limit, or below it if ``below``. ``lasting`` is the least time from the
    first to the last bad reading, ``readings`` their least number.
    """
    name: str
    below: bool = False
    lasting: timedelta = timedelta(0)
    readings: int = 1


LOW_STOCK = SustainedRule("low_stock", below=True, lasting=timedelta(days=14))
ERROR_RATE = SustainedRule("error_rate", readings=3)
ERROR_RATE_LIMIT = 5.0


def sustained_alerts(readings: DataFrame, rule: SustainedRule) -> DataFrame:
    """One alert per run of bad readings (subject, at, value, limit) that lasts as ``rule`` demands.

    A run ends with the next good reading. ``raised_at`` is the reading at which it had lasted long
    enough, ``resolved_at`` the good reading after it (null while it goes on) and ``worst`` the value furthest
    from the limit. A reading without a value or limit is good. Each subject has one reading per
    time, so a subject's readings are bounded by the time span and not by the volume behind them.
    """
    value, limit = F.col("value"), F.col("limit")
    in_time = Window.partitionBy("subject").orderBy("at")
    judged = readings.withColumn("_bad", F.coalesce(value < limit if rule.below else value > limit, F.lit(False)))
    runs = judged.select("*", F.lead("at").over(in_time).alias("_next"), F.sum((~F.col("_bad")).cast("long")).over(in_time).alias("_run")).where("_bad")
    in_run = Window.partitionBy("subject", "_run").orderBy("at")
    runs = runs.select("*", F.first("at").over(in_run).alias("_started"), F.row_number().over(in_run).alias("_place"))
    enough = (F.col("at") >= F.col("_started") + F.lit(rule.lasting)) & (F.col("_place") >= rule.readings)
    worst = F.min("value") if rule.below else F.max("value")
    alerts = runs.groupBy("subject", "_run").agg(
        F.min("at").alias("started_at"), F.min(F.when(enough, F.col("at"))).alias("raised_at"), F.max("at").alias("last_at"),
        F.max_by("_next", "at").alias("resolved_at"), F.count(F.lit(1)).alias("readings"), worst.cast("double").alias("worst"))
    return alerts.where("raised_at is not null").select(
        F.lit(rule.name).alias("rule"), "subject", "started_at", "raised_at", "last_at", "resolved_at", "readings", "worst")


def stock_readings(counts: DataFrame) -> DataFrame:
    """Stock of every product and warehouse at every count against its reorder point.

    Of several counts on one date the last one counts; without a reorder point it is no reading.
    """
    stock = F.struct(F.coalesce("physical_qty", "system_qty").alias("value"), F.col("reorder_point").alias("limit"))
    daily = counts.groupBy("product_id", "warehouse_id", "count_date").agg(F.max_by(stock, "count_id").alias("r"))
    return daily.where("r.limit is not null").select(F.concat_ws("/", "product_id", "warehouse_id").alias("subject"),
                                                     F.col("count_date").cast("timestamp").alias("at"), "r.value", "r.limit")


def error_rate_readings(payments: DataFrame, limit: float = ERROR_RATE_LIMIT) -> DataFrame:
    """Share of failed payments in every clock hour from the first to the last; 0 in hours without payments."""
    hours = hourly_health(payments.where("payment_date is not null")).select(F.col("bucket_start").alias("at"), "error_rate")
    span = hours.agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("at"))
    return every.join(hours, "at", "left").select(F.lit("all").alias("subject"), "at", F.coalesce("error_rate", F.lit(0.0)).alias("value"), F.lit(limit).alias("limit"))
