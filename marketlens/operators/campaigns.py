"""Campaign rates, marketing headline, ROI analysis, channel totals, targets, histogram and A/B tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import count_if, first_match, pct, ratio, week_start
from marketlens.functions.filters import PRESETS, Selection, apply_filters

ROI_BINS = 20

# Rows equal in these columns are re-exported copies of one campaign day.
DAY_KEY = ["campaign_id", "day", "variant"]


def campaign_rates(days: DataFrame) -> DataFrame:
    """Per campaign: attributes, summed daily figures, ROI, CTR and CVR (percent, 0 on a zero
    denominator). 'Social Media' is spelled 'Social'. Re-exported days count once."""
    once = days.dropDuplicates(DAY_KEY)
    channel = F.when(F.col("channel") == "Social Media", F.lit("Social")).otherwise(F.col("channel"))
    per = once.groupBy("campaign_id").agg(
        F.max("campaign_name").alias("campaign_name"), F.max("campaign_type").alias("campaign_type"),
        F.max(channel).alias("channel"), F.max("status").alias("status"), F.max("budget").alias("budget"),
        F.max("spent").alias("spent"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"))
    return per.select(
        "*", pct(F.col("revenue") - F.col("spent"), "spent").alias("roi"), pct("clicks", "impressions").alias("ctr"),
        pct("conversions", "clicks").alias("cvr"))


def performance_summary(rates: DataFrame) -> DataFrame:
    """Active campaigns, spend, conversions, means of positive ROI/CTR/CVR and cost per acquisition."""
    def pos_mean(c: str) -> F.Column:
        return F.coalesce(F.avg(F.when(F.col(c) > 0, F.col(c))), F.lit(0.0)).alias(f"avg_{c}")
    one = rates.agg(
        count_if(F.col("status") == "active").alias("active_campaigns"),
        F.coalesce(F.sum("spent"), F.lit(0).cast("decimal(22,2)")).alias("total_spend"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("total_conversions"),
        pos_mean("roi"), pos_mean("ctr"), pos_mean("cvr"))
    return one.select("*", ratio("total_spend", "total_conversions", zero=0.0).alias("cpa"))


def roi_analysis(rates: DataFrame) -> DataFrame:
    """Profit, return on ad spend and margin for active and completed campaigns."""
    return (rates.where(F.col("status").isin("active", "completed"))
            .select("campaign_id", "campaign_name", "spent", "revenue",
                    (F.col("revenue") - F.col("spent")).alias("profit"), "roi",
                    ratio("revenue", "spent", zero=0.0).alias("roas"),
                    pct(F.col("revenue") - F.col("spent"), "revenue").alias("margin")))


def channel_conversions(rates: DataFrame) -> DataFrame:
    """Campaigns, conversions and revenue per channel."""
    return rates.groupBy("channel").agg(F.count(F.lit(1)).alias("campaigns"),
                                        F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"))


def campaign_totals(days: DataFrame, year: int, target_year: int) -> DataFrame:
    """This year's totals against the target year's as targets, with progress bands
    (≥ 110 ahead, ≥ 90 on track, else behind)."""
    once = days.dropDuplicates(DAY_KEY)
    metrics = ("impressions", "clicks", "conversions", "revenue")
    y = F.year("day")
    aggs = []
    for m in metrics:
        aggs += [F.coalesce(F.sum(F.when(y == year, F.col(m))).cast("double"), F.lit(0.0)).alias(f"v_{m}"),
                 F.coalesce(F.sum(F.when(y == target_year, F.col(m))).cast("double"), F.lit(0.0)).alias(f"t_{m}")]
    one = once.where(y.isin(year, target_year)).agg(*aggs)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"v_{m}").alias("value"), F.col(f"t_{m}").alias("target"))
        for m in metrics])).alias("r")).select("r.*")
    progress = pct("value", "target", zero=None)
    return rows.select("metric", "value", "target", progress.alias("progress"),
                       F.when(progress.isNull(), F.lit(None)).otherwise(
                           first_match([(progress >= 110, "ahead"), (progress >= 90, "on_track")], "behind"))
                       .alias("band"))


def roi_histogram(analysis: DataFrame, bins: int = ROI_BINS) -> DataFrame:
    """ROI counts over ``bins`` equal-width bins between the minimum and maximum ROI; the
    maximum falls in the last bin, and all fall in bin 1 when every ROI is equal.

    The two bounds are read first (one small aggregate) and then used as literals.
    """
    spark = analysis.sparkSession
    lo, hi = analysis.agg(F.min("roi"), F.max("roi")).first()
    lo = 0.0 if lo is None else float(lo)
    hi = lo if hi is None else float(hi)
    width = (hi - lo) / bins
    if width == 0:
        bin_of = F.lit(1)
    else:
        bin_of = F.least(F.lit(bins), F.lit(1) + F.floor((F.col("roi") - F.lit(lo)) / F.lit(width)))
    per = (analysis.where(F.col("roi").isNotNull()).groupBy(bin_of.cast("int").alias("bin"))
           .agg(F.count(F.lit(1)).alias("campaigns")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(per, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns")))


def ab_test_summary(days: DataFrame) -> DataFrame:
    """Per A/B test: variant count, winner (highest conversion rate, ties by variant
    ascending), loser (lowest, ties by variant descending) and the winner's lift.

    Rates are aggregated per (test, variant) first; the ranking windows then run over that
    small table, one partition per test.
    """
    once = days.where(F.col("test_name").isNotNull() & F.col("variant").isNotNull()).dropDuplicates(DAY_KEY)
    per = (once.groupBy("test_name", "variant")
           .agg(pct(F.sum("conversions"), F.sum("clicks")).alias("cvr")))
    best = Window.partitionBy("test_name").orderBy(F.col("cvr").desc(), F.col("variant").asc())
    worst = Window.partitionBy("test_name").orderBy(F.col("cvr").asc(), F.col("variant").desc())
    ranked = per.select("*", F.row_number().over(best).alias("_b"), F.row_number().over(worst).alias("_w"))
    tests = ranked.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.max(F.when(F.col("_b") == 1, F.col("variant"))).alias("winner"),
        F.max(F.when(F.col("_b") == 1, F.col("cvr"))).alias("winner_cvr"),
        F.max(F.when(F.col("_w") == 1, F.col("variant"))).alias("loser"),
        F.max(F.when(F.col("_w") == 1, F.col("cvr"))).alias("loser_cvr"))
    return tests.select("*", pct(F.col("winner_cvr") - F.col("loser_cvr"), "loser_cvr", zero=None).alias("lift"))


def weekly_trend(days: DataFrame) -> DataFrame:
    """Conversions, revenue and active campaigns per ISO week (Monday)."""
    return (days.dropDuplicates(DAY_KEY).groupBy(week_start("day").alias("week"))
            .agg(F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"),
                 F.countDistinct("campaign_id").alias("active_campaigns")))


def filtered_campaigns(days: DataFrame, as_of: datetime, pick: Selection) -> DataFrame:
    """The campaigns page list: date preset, status and channel facets and literal search."""
    starts = days.groupBy("campaign_id").agg(F.max("start_date").alias("start_date"))
    rows = apply_filters(campaign_rates(days).join(starts, "campaign_id"), PRESETS["campaigns"], pick, as_of)
    return rows.select("campaign_id", "campaign_name", "channel", "status", "start_date", "spent", "revenue", "roi")
