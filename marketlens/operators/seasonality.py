"""Seasonality: monthly series, year-on-year comparisons, variability, quarters, holidays and a
linear-trend forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import first_match, pct, ratio
from marketlens.operators.overview import valid_orders

# Season of each calendar month.
SEASONS = ((2, "Winter"), (5, "Spring"), (8, "Summer"), (10, "Fall"), (12, "Holiday"))

# Holiday windows: name, first (month, day), last (month, day), both inclusive.
HOLIDAYS = (("new_year", (1, 1), (1, 3)), ("valentines", (2, 10), (2, 14)), ("back_to_school", (8, 1), (8, 31)),
            ("black_friday", (11, 24), (11, 30)), ("holiday_season", (12, 1), (12, 24)))



def monthly_series(orders: DataFrame) -> DataFrame:
    """Revenue, orders, distinct customers and AOV (2 places, half to even) per (year, month),
    labelled with quarter and season."""
    v = valid_orders(orders)
    per = v.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"))
    m = F.col("month")
    return per.select(
        "year", "month", "revenue", "orders", "customers",
        F.bround(F.col("revenue").cast("double") / F.col("orders"), 2).alias("aov"),
        F.concat(F.lit("Q"), F.ceil(m / 3).cast("string")).alias("quarter"),
        first_match([(m <= hi, name) for hi, name in SEASONS], None).alias("season"))


def yoy_total(monthly: DataFrame, year: int, prior_year: int) -> DataFrame:
    """Totals of ``year`` against ``prior_year`` for revenue, orders, customers (summed per
    month) and AOV (mean of monthly AOV), with difference and growth."""
    y = F.col("year")
    def pair(metric: str, agg) -> list:
        return [agg(F.when(y == year, F.col(metric).cast("double"))).alias(f"c_{metric}"),
                agg(F.when(y == prior_year, F.col(metric).cast("double"))).alias(f"p_{metric}")]
    one = monthly.agg(*pair("revenue", F.sum), *pair("orders", F.sum), *pair("customers", F.sum), *pair("aov", F.avg))
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(f"c_{m}"), F.lit(0.0)).alias("current_value"),
                 F.coalesce(F.col(f"p_{m}"), F.lit(0.0)).alias("previous_value"))
        for m in ("revenue", "orders", "customers", "aov")])).alias("r")).select("r.*")
    diff = F.col("current_value") - F.col("previous_value")
    return rows.select("*", diff.alias("difference"),
                       F.when(F.col("previous_value") <= 0, F.lit(0.0))
                       .otherwise(diff * 100.0 / F.col("previous_value")).alias("growth"))


def yoy_by_month(monthly: DataFrame, year: int, prior_year: int) -> DataFrame:
    """Revenue growth per calendar month, ``year`` against the same month of ``prior_year``
    (1 place, half to even), joined by month number."""
    spark = monthly.sparkSession
    cur = monthly.where(F.col("year") == year).select("month", F.col("revenue").alias(f"revenue_{year}"))
    prev = monthly.where(F.col("year") == prior_year).select("month", F.col("revenue").alias(f"revenue_{prior_year}"))
    grid = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    j = grid.join(cur, "month", "left").join(prev, "month", "left")
    growth = F.bround(pct(F.col(f"revenue_{year}") - F.col(f"revenue_{prior_year}"), f"revenue_{prior_year}",
                          zero=None), 1)
    return j.select("month", f"revenue_{year}", f"revenue_{prior_year}", growth.alias("growth"))


def seasonal_variability(monthly: DataFrame) -> DataFrame:
    """Peak and trough month and coefficient of variation of monthly revenue and orders."""
    m = monthly.select("revenue", "orders", F.make_date("year", "month", F.lit(1)).alias("_month"))
    def one(metric: str) -> DataFrame:
        v = F.col(metric).cast("double")
        return m.agg(
            F.max(v).alias("peak"), F.min_by("_month", F.struct((-v).alias("a"), F.col("_month"))).alias("peak_month"),
            F.min(v).alias("trough"), F.min_by("_month", F.struct(v.alias("a"), F.col("_month"))).alias("trough_month"),
            F.stddev_samp(v).alias("_sd"), F.avg(v).alias("_mean"),
        ).select(F.lit(metric).alias("metric"), "peak", "peak_month", "trough", "trough_month",
                 F.when(F.col("_mean") == 0, F.lit(0.0)).otherwise(F.col("_sd") * 100.0 / F.col("_mean"))
                 .alias("variability"))
    return one("revenue").unionByName(one("orders"))


def quarterly_performance(orders: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per (year, quarter), share of the year and growth
    on the same quarter a year earlier."""
    v = valid_orders(orders)
    per = v.groupBy(F.year("order_ts").alias("year"), F.quarter("order_ts").alias("quarter")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    prev = per.select((F.col("year") + 1).alias("year"), "quarter", F.col("revenue").alias("_prev"))
    return (per.join(prev, ["year", "quarter"], "left")
            .select("year", "quarter", "revenue", "orders", "customers", pct("revenue", year_total).alias("share_of_year"),
                    pct(F.col("revenue") - F.col("_prev"), "_prev", zero=None).alias("growth")))


def _holiday_of(day: F.Column) -> F.Column:
    md = F.month(day) * 100 + F.dayofmonth(day)
    return first_match([((md >= a[0] * 100 + a[1]) & (md <= b[0] * 100 + b[1]), name) for name, a, b in HOLIDAYS], None)


def holiday_performance(orders: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """Revenue, orders, AOV, growth on the previous year and share of year per holiday window."""
    spark = orders.sparkSession
    v = valid_orders(orders).where(F.year("order_ts").isin(*years)).select(
        F.year("order_ts").alias("year"), _holiday_of(F.to_date("order_ts")).alias("holiday"), "total_amount")
    totals = v.groupBy("year").agg(F.sum("total_amount").alias("_year_revenue"))
    per = (v.where(F.col("holiday").isNotNull()).groupBy("holiday", "year")
           .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    grid = spark.createDataFrame([(h, y) for h, _, _ in HOLIDAYS for y in years], "holiday string, year int")
    j = (grid.join(per, ["holiday", "year"], "left").join(totals, "year", "left")
         .select("holiday", "year", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"),
                 F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "_year_revenue"))
    prev = F.lag("revenue").over(Window.partitionBy("holiday").orderBy("year"))
    prev_year = F.lag("year").over(Window.partitionBy("holiday").orderBy("year"))
    prior = F.when(prev_year == F.col("year") - 1, prev)
    return j.select("holiday", "year", "revenue", "orders", ratio("revenue", "orders").alias("aov"),
                    pct(F.col("revenue") - prior, prior, zero=None).alias("growth"),
                    pct("revenue", "_year_revenue", zero=None).alias("share_of_year"))


def seasonal_forecast(monthly: DataFrame, horizon: int = 12, base_year: int = 2023) -> DataFrame:
    """Next ``horizon`` months of revenue from an OLS line over the month index
    m = 12·(year − base_year) + month, with ± 1.96 residual standard deviations."""
    spark = monthly.sparkSession
    s = monthly.select((F.lit(12) * (F.col("year") - base_year) + F.col("month")).cast("double").alias("m"),
                       F.col("revenue").cast("double").alias("y"))
    fit = s.agg(F.regr_slope("y", "m").alias("b"), F.regr_intercept("y", "m").alias("a"),
                F.count(F.lit(1)).alias("n"), F.max("m").alias("last")).first()
    if fit["n"] is None or fit["n"] < 2 or fit["b"] is None:
        return spark.createDataFrame([], "month date, forecast double, lower double, upper double")
    a, b, n, last = fit["a"], fit["b"], fit["n"], int(fit["last"])
    resid = s.agg(F.sum(F.pow(F.col("y") - (F.lit(a) + F.lit(b) * F.col("m")), 2)).alias("sse")).first()["sse"]
    sd = (resid / (n - 2)) ** 0.5 if n > 2 else 0.0
    steps = spark.range(1, horizon + 1).select((F.col("id") + F.lit(last)).alias("m"))
    idx = F.col("m") - 1
    month = F.make_date((F.floor(idx / 12) + base_year).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))
    forecast = F.lit(a) + F.lit(b) * F.col("m").cast("double")
    return steps.select(month.alias("month"), forecast.alias("forecast"), (forecast - 1.96 * sd).alias("lower"),
                        (forecast + 1.96 * sd).alias("upper"))


def monthly_customers_approx(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Monthly revenue and orders (exact) with a sketched count of distinct customers.

    A HyperLogLog sketch of 2 ** ``precision`` buckets errs by under 1 %. It keeps a list of what it
    has seen until that no longer fits, so small months come out exact.
    """
    v = valid_orders(orders).select(F.year("order_ts").alias("year"), F.month("order_ts").alias("month"),
                                    "total_amount", "customer_id")
    return v.groupBy("year", "month").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)), F.lit(0)).cast("bigint")
        .alias("customers_estimate"))


def seasonal_comparison(monthly: DataFrame) -> DataFrame:
    """Every year against the year before, for the whole year and each quarter and for every metric.

    Growth of the total (of the mean for AOV), the monthly average, and the best and worst growth of a month
    against the same month of the year before.
    """
    metrics = ("revenue", "orders", "customers", "aov")
    rows = monthly.select("year", "month", F.explode(F.array(F.lit("All"), F.col("quarter"))).alias("season"),
                          F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"))
    rows = rows.select("year", "month", "season", "m.metric", "m.value")
    keys = ["year", "season", "metric"]
    total = F.when(F.col("metric") == "aov", F.avg("value")).otherwise(F.sum("value"))
    per = rows.groupBy(*keys).agg(total.alias("current_value"), F.avg("value").alias("monthly_average"))
    before = per.select((F.col("year") + 1).alias("year"), "season", "metric", F.col("current_value").alias("previous_value"))
    earlier = rows.select((F.col("year") + 1).alias("year"), "month", "season", "metric", F.col("value").alias("_was")).where("_was <> 0")
    growth = (F.col("value") - F.col("_was")) * 100.0 / F.col("_was")
    months = rows.join(earlier, [*keys, "month"]).groupBy(*keys).agg(F.max(growth).alias("highest_growth"), F.min(growth).alias("lowest_growth"))
    change = F.when(F.col("previous_value") <= 0, F.lit(0.0)).otherwise((F.col("current_value") - F.col("previous_value")) * 100.0 / F.col("previous_value"))
    return per.join(before, keys).join(months, keys, "left").select(
        *keys, "current_value", "previous_value", change.alias("growth"), "monthly_average", "highest_growth", "lowest_growth")
