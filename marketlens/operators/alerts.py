"""Hourly payment-health alert rules, alert headline, trend, routing, episodes and resolution."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import count_if, first_match, pct
from marketlens.functions.filters import PRESETS, Selection, apply_filters


@dataclass(frozen=True)
class AlertRule:
    """A threshold rule on one hourly measure: breach when the measure exceeds ``threshold``."""
    name: str
    measure: str
    threshold: float
    severity: str
    enabled: bool = True


# Enabled payment-health rules: error rate above 5 % (high), more than 10 failures (critical).
DEFAULT_RULES = (AlertRule("error_rate", "error_rate", 5.0, "high"),
                 AlertRule("failed_payments", "failed", 10.0, "critical"))

HOUR = timedelta(hours=1)


def hourly_health(payments: DataFrame, ts: str = "payment_date") -> DataFrame:
    """Payments, failures and error rate per clock hour (a partial-aggregating group-by)."""
    per = payments.groupBy(F.date_trunc("hour", F.col(ts)).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("payments"), count_if(F.col("status") == "failed").alias("failed"))
    return per.withColumn("error_rate", pct("failed", "payments"))


def breach_list(rules=DEFAULT_RULES) -> Column:
    """An hour's breaches of the enabled rules as one array, empty if it has none."""
    judged = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.measure).cast("double").alias("value"),
                                F.lit(float(r.threshold)).alias("threshold"), F.lit(r.severity).alias("severity"))
                       for r in rules if r.enabled])
    return F.filter(judged, lambda r: r["value"] > r["threshold"])


def breaches(health: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row per (bucket, enabled rule) whose measure exceeds the rule's threshold.

    Rules become literal columns of a stack expression over the hourly table, so applying
    them needs no join.
    """
    return health.select("bucket_start", F.explode(breach_list(rules)).alias("r")).select("bucket_start", "r.*")


def evaluate_alerts(payments: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Every hourly breach of the enabled payment-health rules."""
    return breaches(hourly_health(payments), rules)


def alert_kpis(alerts: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Total, critical and high alerts, critical share and the number of enabled rules."""
    one = alerts.agg(F.count(F.lit(1)).alias("total"), count_if(F.col("severity") == "critical").alias("critical"),
                     count_if(F.col("severity") == "high").alias("high"))
    return one.select("*", pct("critical", "total").alias("critical_share"),
                      F.lit(sum(1 for r in rules if r.enabled)).alias("enabled_rules"))


def alert_hourly_trend(alerts: DataFrame) -> DataFrame:
    """Alerts per hour of day, severity and rule."""
    return alerts.groupBy(F.hour("bucket_start").alias("hour"), "severity", "rule").agg(
        F.count(F.lit(1)).alias("alerts"))


def episodes(alerts: DataFrame) -> DataFrame:
    """Tag each alert with its episode: alerts of one rule in consecutive clock hours.

    A gaps-and-islands window per rule over the alert table, which holds at most one row per
    rule and hour, so its size is bounded by the time span, not by the payment volume.
    """
    hours = F.floor(F.unix_seconds("bucket_start") / 3600)
    w = Window.partitionBy("rule").orderBy("bucket_start")
    island = alerts.withColumn("_island", hours - F.row_number().over(w))
    e = Window.partitionBy("rule", "_island")
    return island.select("*", F.min("bucket_start").over(e).alias("episode_start"),
                         F.max("bucket_start").over(e).alias("_episode_last"),
                         F.count(F.lit(1)).over(e).alias("episode_alerts"))


def route_alerts(alerts: DataFrame) -> DataFrame:
    """Routing by severity (critical at once, high within 5 minutes, else batched), quiet
    hours 22:00-06:00 and episodes of consecutive hourly repeats."""
    e = episodes(alerts)
    h = F.hour("bucket_start")
    return e.select("bucket_start", "rule", "severity",
                    first_match([(F.col("severity") == "critical", "immediate"),
                                 (F.col("severity") == "high", "within_5_min")], "batched").alias("routing"),
                    ((h >= 22) | (h < 6)).alias("quiet_hours"), "episode_start", "episode_alerts")


def resolution_stats(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Episode resolution per rule and overall: an episode resolves when its rule first
    passes again, at the end of its last breaching hour.

    Reports episodes, alerts, mean minutes to resolve, and episodes resolved in the day and
    the week before ``as_of``. Alerts are raised and cleared by the rules themselves, so the
    resolver of every episode is the automatic rule check.
    """
    e = episodes(alerts)
    per_episode = e.groupBy("rule", "episode_start").agg(
        F.max("_episode_last").alias("_last"), F.count(F.lit(1)).alias("alerts"))
    resolved = per_episode.withColumn("resolved_at", F.col("_last") + F.expr("INTERVAL 1 HOUR")).withColumn(
        "_minutes", (F.unix_seconds("resolved_at") - F.unix_seconds("episode_start")) / 60.0)
    day_ago, week_ago = as_of - timedelta(days=1), as_of - timedelta(days=7)
    done = F.col("resolved_at") <= F.lit(as_of)
    rolled = resolved.rollup("rule").agg(
        F.grouping("rule").alias("_all"), F.count(F.lit(1)).alias("episodes"),
        F.sum("alerts").cast("bigint").alias("alerts"), F.avg("_minutes").alias("mean_minutes_to_resolve"),
        count_if(done & (F.col("resolved_at") > F.lit(day_ago))).alias("resolved_today"),
        count_if(done & (F.col("resolved_at") > F.lit(week_ago))).alias("resolved_this_week"))
    return rolled.select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("rule")).alias("rule"),
                         "episodes", "alerts", "mean_minutes_to_resolve", "resolved_today", "resolved_this_week",
                         F.lit("automatic rule check").alias("resolved_by"))


def filtered_alerts(payments: DataFrame, as_of: datetime, pick: Selection, rules=DEFAULT_RULES) -> DataFrame:
    """The alerts page list by severity, rule and status.

    An alert is active until its rule passes in a later hour, which acknowledges it.
    """
    health = hourly_health(payments)
    alerts = breaches(health, rules)
    broken = alerts.groupBy("bucket_start").agg(F.collect_set("rule").alias("_broken"))
    passed = (health.select("bucket_start").join(broken, "bucket_start", "left")
              .select("bucket_start", F.explode(F.array_except(F.array(*[F.lit(r.name) for r in rules if r.enabled]),
                                                               F.coalesce("_broken", F.array().cast("array<string>")))).alias("rule"))
              .groupBy("rule").agg(F.max("bucket_start").alias("_passed")))
    status = F.when(F.col("_passed") > F.col("bucket_start"), "acknowledged").otherwise("active")
    rows = alerts.join(passed, "rule", "left").withColumn("status", status)
    return apply_filters(rows, PRESETS["alerts"], pick, as_of).select("bucket_start", "rule", "value", "threshold", "severity", "status")
