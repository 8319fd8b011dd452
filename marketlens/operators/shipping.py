"""Current shipment state (an idempotent upsert), shipping KPIs, transit times, costs and carriers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import count_if, first_match, month_start, pct, ratio
from marketlens.functions.filters import PRESETS, Selection, apply_filters

STATE_COLUMNS = ("order_id", "status", "carrier", "tracking_number", "shipped_date", "estimated_delivery_date",
                 "destination_state", "zone", "miles", "base_cost", "fuel_cost", "insurance_cost", "handling_cost",
                 "shipping_cost", "weight_kg", "address_validated")

CURRENT_COLUMNS = ("shipment_id", "order_id", "status", "updated_at", "first_update_at", "update_count", "carrier",
                   "tracking_number", "shipped_date", "estimated_delivery_date", "delivered_date",
                   "destination_state", "zone", "miles", "base_cost", "fuel_cost", "insurance_cost", "handling_cost",
                   "shipping_cost", "weight_kg", "address_validated")


def summarize_updates(updates: DataFrame) -> DataFrame:
    """Per shipment: latest state, first update, distinct update times, latest delivery, and
    whether any update reported a delay or exception (internal merge form)."""
    return updates.groupBy("shipment_id").agg(
        F.max_by(F.struct("updated_at", *STATE_COLUMNS), "updated_at").alias("latest"),
        F.min("updated_at").alias("first_update_at"),
        F.collect_set("updated_at").alias("update_times"),
        F.max("delivered_date").alias("delivered_date"),
        F.max(F.col("status").isin("delayed", "exception")).alias("had_issue"),
        F.max(F.col("status") == "delayed").alias("had_delay"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summaries of any batches of status updates into one row per shipment.

    Order-independent and idempotent: latest-by-time, minimum, set union and maximum all give
    the same answer whatever the batch order, and a batch merged twice changes nothing. The
    update-time set is per shipment, so it stays as small as the shipment's status history.
    """
    return summaries.groupBy("shipment_id").agg(
        F.max_by("latest", "latest.updated_at").alias("latest"),
        F.min("first_update_at").alias("first_update_at"),
        F.array_distinct(F.flatten(F.collect_list("update_times"))).alias("update_times"),
        F.max("delivered_date").alias("delivered_date"),
        F.max("had_issue").alias("had_issue"), F.max("had_delay").alias("had_delay"))


def publish_current(state: DataFrame, with_flags: bool = False) -> DataFrame:
    """The public current-shipments table from the internal merge form."""
    cols = [F.col("shipment_id"), F.col("latest.order_id").alias("order_id"), F.col("latest.status").alias("status"),
            F.col("latest.updated_at").alias("updated_at"), F.col("first_update_at"),
            F.size("update_times").cast("bigint").alias("update_count")]
    for c in CURRENT_COLUMNS[6:]:
        cols.append(F.col("delivered_date") if c == "delivered_date" else F.col(f"latest.{c}").alias(c))
    if with_flags:
        cols += [F.col("had_issue"), F.col("had_delay")]
    return state.select(*cols)


def current_shipments(updates: DataFrame, with_flags: bool = False) -> DataFrame:
    """Each shipment's latest known state from the whole feed (one merge)."""
    return publish_current(summarize_updates(updates), with_flags)


def shipping_kpis(current: DataFrame) -> DataFrame:
    """Shipments, delivered share, address issues, delays, in-transit and exceptions."""
    one = current.agg(
        F.count(F.lit(1)).alias("shipments"), count_if(F.col("status") == "delivered").alias("delivered"),
        count_if(~F.col("address_validated")).alias("address_issues"),
        count_if(F.col("status") == "delayed").alias("delayed"), count_if(F.col("status") == "in_transit").alias("in_transit"),
        count_if(F.col("status") == "exception").alias("exceptions"))
    return one.select("shipments", "delivered", pct("delivered", "shipments").alias("delivered_rate"),
                      "address_issues", pct("address_issues", "shipments").alias("address_issue_rate"),
                      "delayed", pct("delayed", "shipments").alias("delayed_rate"), "in_transit", "exceptions")


def delivered_transit(current: DataFrame) -> DataFrame:
    """Delivered shipments with calendar transit days and whether they met their estimate."""
    return (current.where(F.col("delivered_date").isNotNull())
            .withColumn("transit_days", F.datediff(F.to_date("delivered_date"), F.to_date("shipped_date")))
            .withColumn("_on_time", F.to_date("delivered_date") <= F.col("estimated_delivery_date")))


def delivery_times(current: DataFrame) -> DataFrame:
    """Transit-day statistics and on-estimate share per carrier and per destination state."""
    d = delivered_transit(current)
    def by(dimension: str, value: F.Column) -> DataFrame:
        return d.groupBy(value.alias("value")).agg(
            F.count(F.lit(1)).alias("delivered"), F.avg("transit_days").alias("avg_days"),
            F.min("transit_days").alias("min_days"), F.max("transit_days").alias("max_days"),
            pct(count_if(F.col("_on_time")), F.count("estimated_delivery_date"), zero=None).alias("on_time_share"),
        ).select(F.lit(dimension).alias("dimension"), "*")
    return (by("carrier", F.coalesce(F.col("carrier"), F.lit("Unknown")))
            .unionByName(by("destination_state", F.col("destination_state"))))


TRANSIT_BUCKETS = ("1-2", "3-4", "5-6", "7+")


def delivery_histogram(current: DataFrame) -> DataFrame:
    """Delivered shipments per transit bucket (1-2, 3-4, 5-6, 7+ days), always four rows."""
    t = F.col("transit_days")
    bucket = first_match([(t <= 2, "1-2"), (t <= 4, "3-4"), (t <= 6, "5-6")], "7+")
    one = delivered_transit(current).agg(*[count_if(bucket == b).alias(b) for b in TRANSIT_BUCKETS])
    rows = one.unpivot([], list(TRANSIT_BUCKETS), "bucket", "shipments")
    return rows.select("bucket", "shipments", pct("shipments", F.sum("shipments").over(Window.partitionBy()))
                       .alias("share"))


def cost_breakdown(current: DataFrame) -> DataFrame:
    """Shipment counts, total and mean cost, cost per mile and component totals per zone and carrier."""
    def by(dimension: str, value: F.Column) -> DataFrame:
        return current.groupBy(value.alias("value")).agg(
            F.count(F.lit(1)).alias("shipments"), F.sum("shipping_cost").alias("total_cost"),
            F.sum("miles").alias("_miles"), F.sum("base_cost").alias("base_total"), F.sum("fuel_cost").alias("fuel_total"),
            F.sum("insurance_cost").alias("insurance_total"), F.sum("handling_cost").alias("handling_total"),
        ).select(F.lit(dimension).alias("dimension"), "value", "shipments", "total_cost",
                 ratio("total_cost", "shipments").alias("avg_cost"), ratio("total_cost", "_miles").alias("cost_per_mile"),
                 "base_total", "fuel_total", "insurance_total", "handling_total")
    return (by("zone", F.col("zone").cast("string"))
            .unionByName(by("carrier", F.coalesce(F.col("carrier"), F.lit("Unknown")))))


def carrier_scorecard(current_with_flags: DataFrame) -> DataFrame:
    """Per carrier: on-estimate share, mean cost, issues, rating, and the best on each measure.

    ``current_with_flags`` is the current-shipments table with the feed's had_issue flag.
    Issues count shipments whose feed had a delay or exception, plus shipments whose
    address failed validation.
    """
    c = current_with_flags.where(F.col("carrier").isNotNull())
    per = c.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        (count_if(F.col("had_issue")) + count_if(~F.col("address_validated"))).alias("issues"),
        ratio(F.sum("shipping_cost"), F.count(F.lit(1))).alias("avg_cost"))
    on_time = (delivery_times(current_with_flags).where(F.col("dimension") == "carrier")
               .select(F.col("value").alias("carrier"), "on_time_share"))
    joined = per.join(on_time, "carrier", "left")
    def best(order: list) -> F.Column:
        return F.row_number().over(Window.orderBy(*order, F.col("carrier").asc())) == 1
    return joined.select(
        "carrier", "shipments", "on_time_share", "avg_cost", "issues",
        F.when(F.col("on_time_share") >= 94, "excellent").otherwise("good").alias("rating"),
        best([F.col("on_time_share").desc_nulls_last()]).alias("best_on_time"),
        best([F.col("issues").asc()]).alias("fewest_issues"),
        best([F.col("avg_cost").asc_nulls_last()]).alias("lowest_cost"))


def monthly_trend(current_with_flags: DataFrame) -> DataFrame:
    """Shipments and shipments with any delayed update per month shipped."""
    return current_with_flags.groupBy(month_start("shipped_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"), count_if(F.col("had_delay")).alias("delayed"))


def filtered_shipments(shipments: DataFrame, as_of: datetime, pick: Selection) -> DataFrame:
    """The shipping page list over current shipments: date preset, carrier and status facets and literal search."""
    return apply_filters(shipments, PRESETS["shipping"], pick, as_of).select(
        "shipment_id", "order_id", "carrier", "tracking_number", "status", "shipped_date", "delivered_date", "destination_state", "shipping_cost", "address_validated")
