"""What sells when and at which price: the sales cube, demand forecasts, unusual days and price elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import month_start, week_start

NO_CATEGORY, NO_STATE = "Uncategorized", "Unknown"
CUBE_LEVELS = ("month", "state", "category")


def category_sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of a known order with its time and product category: order_ts, category, quantity, total_price."""
    categories = products.select("product_id", "category").dropDuplicates(["product_id"])
    return (lines.dropDuplicates(["order_item_id"]).join(orders.select("order_id", "order_ts"), "order_id")
            .join(categories, "product_id", "left")
            .select("order_ts", F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"), "quantity", "total_price"))


def sales_cube(fact: DataFrame) -> DataFrame:
    """Sales at every level of month, state and category, the grand total included.

    Columns outside a row's level are null. Orders and customers are counted once per row, so unlike
    lines and revenue they do not add up over rows. Lines are summed per order and category before the eight levels are formed.
    """
    per_order = fact.where("order_ts is not null").groupBy(
        month_start("order_ts").alias("month"), F.coalesce("state", F.lit(NO_STATE)).alias("state"),
        F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"), "order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue"), F.sum("margin").alias("margin"))
    cube = per_order.cube(*CUBE_LEVELS).agg(
        F.grouping_id().alias("_left_out"), F.sum("lines").alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("margin").cast("decimal(32,2)").alias("margin"))
    held = [F.when(F.col("_left_out").bitwiseAND(F.lit(4 >> i)) == 0, F.lit(name)) for i, name in enumerate(CUBE_LEVELS)]
    level = F.concat_ws("+", *held)
    return cube.where("lines is not null").select(F.when(level == "", "total").otherwise(level).alias("level"), *CUBE_LEVELS,
                                                  "lines", "orders", "customers", "revenue", "margin")


def demand_forecast(sales: DataFrame, key: str = "category", measure: str = "quantity", horizon: int = 12) -> DataFrame:
    """Forecast of the next ``horizon`` months per ``key`` from a trend line and an index for the time of year.

    Each key has its own series of monthly sums of ``measure``, from its first month to the last one of all
    keys, with 0 in months without sales. The index of a calendar month is its mean over the mean of the series. ``lower`` and
    ``upper`` are 1.96 standard deviations of the fit's errors away. Keys with fewer than three months are left out.
    """
    monthly = sales.groupBy(key, month_start("order_ts").alias("month")).agg(F.sum(measure).cast("double").alias("y"))
    number = F.year("month") * 12 + F.month("month")
    series = _filled(monthly, key, "month", "interval 1 month").withColumn("_first", F.min(number).over(Window.partitionBy(key)))
    series = series.select(key, "month", "y", (number - F.col("_first") + 1).cast("double").alias("t"))
    trend = series.groupBy(key).agg(F.regr_intercept("y", "t").alias("a"), F.regr_slope("y", "t").alias("b"), F.avg("y").alias("mean"),
                                    F.count(F.lit(1)).alias("n"), F.max("month").alias("last")).where("n >= 3")
    seasons = series.groupBy(key, F.month("month").alias("season")).agg(F.avg("y").alias("season_mean"))

    def fitted(rows: DataFrame) -> DataFrame:
        index = F.coalesce(F.try_divide("season_mean", "mean"), F.lit(1.0))
        return (rows.withColumn("season", F.month("month")).join(seasons, [key, "season"], "left")
                .withColumn("fit", (F.col("a") + F.col("b") * F.col("t")) * index))

    errors = fitted(series.join(trend, key)).groupBy(key).agg(F.sqrt(F.sum(F.pow(F.col("y") - F.col("fit"), 2)) / (F.max("n") - 2)).alias("s"))
    ahead = trend.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        key, "a", "b", "mean", F.add_months("last", F.col("step")).alias("month"), (F.col("n") + F.col("step")).cast("double").alias("t"))
    return fitted(ahead).join(errors, key).select(key, "month", F.col("fit").alias("forecast"), (F.col("fit") - 1.96 * F.col("s")).alias("lower"),
                                                  (F.col("fit") + 1.96 * F.col("s")).alias("upper"))


def sales_anomalies(sales: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Days on which a category's revenue was over ``deviations`` standard deviations from its mean of the ``days`` before.

    Days without sales count as 0 from the category's first sale on. A category has one row a day, which bounds its window.
    """
    daily = sales.groupBy("category", F.to_date("order_ts").alias("day")).agg(F.sum("total_price").cast("decimal(22,2)").alias("revenue"))
    before = Window.partitionBy("category").orderBy("day").rowsBetween(-days, -1)
    value = F.col("revenue").cast("double")
    judged = _filled(daily, "category", "day", "interval 1 day").select(
        "*", F.avg(value).over(before).alias("expected"), F.stddev_samp(value).over(before).alias("spread"), F.count(F.lit(1)).over(before).alias("_days"))
    return judged.where((F.col("_days") == days) & (F.abs(value - F.col("expected")) > F.col("spread") * deviations)).select(
        "category", "day", "revenue", "expected", "spread", F.when(value > F.col("expected"), "high").otherwise("low").alias("direction"))


def _filled(series: DataFrame, key: str, at: str, step: str) -> DataFrame:
    """(key, at, value) with 0 for every missing step from a key's first to the last of all keys."""
    value, = (name for name in series.columns if name not in (key, at))
    last = F.broadcast(series.agg(F.max(at).alias("_last")).withColumn("_one", F.lit(1)))
    spans = series.groupBy(key).agg(F.min(at).alias("_first")).withColumn("_one", F.lit(1)).join(last, "_one")
    every = spans.select(key, F.explode(F.sequence("_first", "_last", F.expr(step))).alias(at))
    return every.join(series, [key, at], "left").select(key, at, F.coalesce(value, F.lit(0).cast(series.schema[value].dataType)).alias(value))


def price_elasticity(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Slope of log weekly units over log weekly price per product, with its weeks, units and price range.

    It is null with fewer than three weeks of sales or the same price in every week. Prices are the weekly
    mean paid per unit before discounts.
    """
    sold = (lines.dropDuplicates(["order_item_id"]).where("product_id is not null and quantity > 0 and unit_price > 0")
            .join(orders.select("order_id", "order_ts"), "order_id"))
    weekly = sold.groupBy("product_id", week_start("order_ts").alias("week")).agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("paid"),
        F.min("unit_price").alias("low"), F.max("unit_price").alias("high"))
    # Two weeks have the same price exactly if their cross products agree, so the first week serves as the measure of all.
    some = weekly.groupBy("product_id").agg(F.min_by(F.struct("paid", "units"), "week").alias("one"))
    exact = lambda amount, units: amount.cast("decimal(19,2)") * units.cast("decimal(19,0)")
    differs = exact(F.col("paid"), F.col("one.units")) != exact(F.col("one.paid"), F.col("units"))
    x, y = F.log(F.col("paid").cast("double") / F.col("units")), F.log(F.col("units").cast("double"))
    per = weekly.join(some, "product_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("units").alias("units"), F.min("low").alias("min_price"), F.max("high").alias("max_price"),
        F.regr_slope(y, x).alias("_slope"), F.max(differs).alias("_differs"))
    # The last digits depend on the order in which Spark adds up the weeks.
    return per.select("product_id", "weeks", "units", "min_price", "max_price", F.when((F.col("weeks") >= 3) & F.col("_differs"), F.round("_slope", 12)).alias("elasticity"))
