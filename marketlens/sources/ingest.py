"""Landing of raw feeds as clean, typed tables plus quarantines.

The clean_* functions are pure and lazy; the land_* functions write their results as new
versions of a versioned table (see ``versioned.py``), so a rerun after a failure publishes a
new complete version instead of adding rows, and nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import trim_to_null
from marketlens.functions.dates import parse_trimmed_order_date
from marketlens.sources.versioned import VersionedTable

ORDER_TEXT_COLUMNS = ("order_date", "status", "payment_status", "shipping_status",
                      "shipping_address", "billing_address", "notes")

ORDER_COLUMNS = ("order_id", "customer_id", "order_ts", "status", "payment_status", "shipping_status",
                 "total_amount", "shipping_address", "billing_address", "notes", "ingested_at")

SHOPPER_TEXT_COLUMNS = ("name", "email", "phone", "address", "city", "state", "zip_code", "country")


def is_header_row(raw: DataFrame) -> F.Column:
    """Repeated CSV header rows: the order_date cell holds its own column name."""
    return F.coalesce(trim_to_null(raw["order_date"]) == F.lit("order_date"), F.lit(False))


def normalize_web_orders(raw: DataFrame) -> DataFrame:
    """Row-by-row cleaning of the order feed (no shuffle; also usable on a stream).

    Trims every text column once (empty becomes NULL), drops header rows, parses order_ts
    from the trimmed text and spells the in-transit status the canonical way.
    """
    trimmed = raw.withColumns({c: trim_to_null(c) for c in ORDER_TEXT_COLUMNS})
    rows = trimmed.filter(F.coalesce(F.col("order_date") != F.lit("order_date"), F.lit(True)))
    return rows.withColumns({
        "order_ts": parse_trimmed_order_date("order_date"),
        "shipping_status": F.when(F.col("shipping_status") == "in-transit", F.lit("in_transit"))
                            .otherwise(F.col("shipping_status")),
    })


def _split_orders(normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable rows once per order_id, and the quarantine once per distinct row.

    Repeated order ids are replays (exact copies), so collapsing by order_id keeps every
    order once. Unlike a distinct over all columns, this aggregate only carries the
    columns a report actually uses, so Catalyst prunes the rest from the Parquet scan.
    """
    usable = F.col("order_id").isNotNull() & F.col("order_ts").isNotNull()
    clean = normalized.filter(usable).dropDuplicates(["order_id"]).select(*ORDER_COLUMNS)
    quarantine = normalized.filter(~usable).dropDuplicates().withColumn(
        "reason", F.when(F.col("order_id").isNull(), "missing_order_id").otherwise("bad_order_date"))
    return clean, quarantine


def clean_web_orders(raw: DataFrame) -> DataFrame:
    """One clean row per order: header rows dropped, text trimmed, replays collapsed, order_ts parsed.

    Rows without an order id or a parsable order date are left out (see quarantine_web_orders).
    """
    return _split_orders(normalize_web_orders(raw))[0]


def quarantine_web_orders(raw: DataFrame) -> DataFrame:
    """Order rows that cannot be used, with reason 'missing_order_id' or 'bad_order_date'."""
    return _split_orders(normalize_web_orders(raw))[1]


def clean_shoppers(raw: DataFrame) -> DataFrame:
    """Trimmed customer master (empty text becomes NULL) with loyalty membership flattened."""
    return raw.select(
        "customer_id",
        *[trim_to_null(c).alias(c) for c in SHOPPER_TEXT_COLUMNS],
        "registration_date",
        F.col("loyalty").isNotNull().alias("is_member"),
        F.col("loyalty.member_id").alias("member_id"),
        F.col("loyalty.tier").alias("tier"),
        F.col("loyalty.points_balance").alias("points_balance"),
        F.col("loyalty.points_earned_lifetime").alias("points_earned_lifetime"),
        F.col("loyalty.points_redeemed").alias("points_redeemed"),
        F.col("loyalty.join_date").alias("join_date"),
        F.col("loyalty.last_activity_date").alias("last_activity_date"),
        F.col("loyalty.status").alias("member_status"),
    )


def clean_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines once each (repeated ids are replays), flagged for unknown order, unknown product and broken price rule.

    ``orders`` is the clean order table (one row per order_id). The two membership tests are
    left joins against key-only projections, so only ids are shuffled; Spark broadcasts a
    side only when its measured size is under the broadcast threshold, and adaptive
    execution splits a hot product key (such as a gift card on many lines).
    """
    once = lines.dropDuplicates(["order_item_id"])
    order_keys = orders.select("order_id").distinct().withColumn("known_order", F.lit(True))
    product_keys = (products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
                    .withColumn("known_product", F.lit(True)))
    expected = F.col("quantity") * F.col("unit_price") - F.coalesce(F.col("discount"), F.lit(0))
    return (once.join(order_keys, "order_id", "left").join(product_keys, "product_id", "left")
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                    "total_price", expected.alias("expected_total"),
                    F.coalesce("known_order", F.lit(False)).alias("known_order"),
                    F.coalesce("known_product", F.lit(False)).alias("known_product"),
                    F.coalesce(F.col("total_price") == F.col("expected_total"), F.lit(False))
                    .alias("price_rule_ok")))


def land(df: DataFrame, table_dir: str) -> str:
    """Publish ``df`` as the next version of the table at ``table_dir``; return its folder."""
    return VersionedTable(df.sparkSession, table_dir).commit(df)


def land_web_orders(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean order table and the quarantine under ``out_dir``; return both folders.

    The clean table is range-partitioned and sorted by order time, so each file and row group
    covers a narrow time span and date-window reports skip the rest by Parquet statistics.
    """
    clean, quarantine = _split_orders(normalize_web_orders(raw))
    clustered = clean.repartitionByRange("order_ts").sortWithinPartitions("order_ts", "order_id")
    return land(clustered, f"{out_dir}/orders"), land(quarantine, f"{out_dir}/orders_quarantine")


def land_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                     out_dir: str) -> tuple[str, str]:
    """Write all flagged lines and, separately, the lines of unknown orders."""
    clean_path = land(clean_order_lines(lines, orders, products), f"{out_dir}/order_lines")
    flagged = lines.sparkSession.read.parquet(clean_path)
    return clean_path, land(flagged.filter(~F.col("known_order")), f"{out_dir}/order_lines_quarantine")
