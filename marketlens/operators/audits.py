"""Schema-level audits over the raw tables: row counts, orphaned and duplicate keys, constraint
violations and a pass/fail quality gate."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import combine_rows, count_if, first_match, non_null_cells, ratio
from marketlens.sources.ingest import is_header_row


@dataclass(frozen=True)
class Rule:
    """A schema rule on one column: 'not_null', 'enum' (allowed values) or 'range' (inclusive)."""
    table: str
    column: str
    kind: str
    allowed: tuple = ()
    low: float | None = None
    high: float | None = None

    def violated(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "enum":
            return c.isNotNull() & ~c.isin(*self.allowed)
        if self.kind == "range":
            return c.isNotNull() & ~c.between(self.low, self.high)
        raise ValueError(self.kind)


ORDER_STATUS = ("pending", "processing", "shipped", "completed", "cancelled")
PAYMENT_STATE = ("unpaid", "paid", "failed", "refunded", "partial")
SHIPPING_STATE = ("pending", "processing", "shipped", "in_transit", "delivered", "exception")
PAYMENT_STATUS = ("pending", "completed", "failed", "refunded", "cancelled")
RETURN_STATUS = ("pending", "approved", "processing", "completed", "rejected")

# The schema's NOT NULL, allowed-value and range rules that the audits check.
SCHEMA_RULES = (
    Rule("shoppers", "name", "not_null"),
    Rule("shoppers", "email", "not_null"),
    Rule("web_orders", "customer_id", "not_null"),
    Rule("web_orders", "order_date", "not_null"),
    Rule("web_orders", "total_amount", "not_null"),
    Rule("web_orders", "status", "enum", ORDER_STATUS),
    Rule("web_orders", "payment_status", "enum", PAYMENT_STATE),
    Rule("web_orders", "shipping_status", "enum", SHIPPING_STATE),
    Rule("payments", "status", "enum", PAYMENT_STATUS),
    Rule("return_requests", "status", "enum", RETURN_STATUS),
    Rule("vendor_profiles", "rating", "range", low=1, high=5),
)

# Quality-gate thresholds and grade boundaries.
MAX_ERROR_RATE, MIN_COMPLETENESS, MIN_ACCURACY = 0.05, 0.95, 0.98
GRADES = ((0.95, "excellent"), (0.85, "good"), (0.70, "fair"), (0.50, "poor"))


def audited_rows(name: str, raw: DataFrame, *wanted: Column) -> DataFrame:
    """The ``wanted`` columns of stored rows, exact repeats once; order-feed header rows are left out.

    Repeats are told by two hashes of the whole row, so only these and ``wanted`` are shuffled.
    """
    df = raw.filter(~is_header_row(raw)) if name == "web_orders" else raw
    # Hashes skip nulls, so which cells are null is hashed with them.
    cells = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    row = F.struct(F.xxhash64(*cells).alias("a"), F.hash(*reversed(cells)).alias("b"))
    return df.select(row.alias("_row"), *wanted).dropDuplicates(["_row"]).drop("_row")


def table_row_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Column and stored-row counts per table, plus a TOTAL row."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"), "row_count")
        for name, df in tables.items()]
    per = reduce(DataFrame.unionByName, parts)
    total = per.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("TOTAL").alias("table_name"), F.lit(None).cast("int").alias("column_count"), "row_count")
    return per.unionByName(total)


def orphan_keys(child: DataFrame, child_col: str, child_key: Column, parent_keys: DataFrame,
                parent_col: str) -> DataFrame:
    """Null and dangling foreign keys of one reference.

    Child keys are counted per distinct value first (partial aggregation), and only those
    distinct values meet the distinct parent keys, so a hot key costs one row in the join.
    """
    keyed = child.select(child_key.alias("_k"))
    counts = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    dangling = counts.where(F.col("_k").isNotNull()).join(parents, "_k", "left_anti")
    totals = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
                        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
                        .alias("null_keys"))
    d = dangling.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("dangling_keys"))
    return combine_rows(totals, d).select(F.lit(child_col).alias("child_column"), F.lit(parent_col).alias("parent_column"),
                                          "child_rows", "null_keys", "dangling_keys")


def orphan_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and dangling foreign keys for every child-to-parent reference of the data model."""
    rows = tables
    order_ids = rows["web_orders"].select("order_id")
    refs = [
        ("web_orders", "customer_id", rows["shoppers"].select("customer_id"), "shoppers.customer_id"),
        ("order_lines", "order_id", order_ids, "web_orders.order_id"),
        ("payments", "order_id", order_ids, "web_orders.order_id"),
        ("shipment_updates", "order_id", order_ids, "web_orders.order_id"),
        ("return_requests", "order_id", order_ids, "web_orders.order_id"),
        ("order_lines", "product_id", rows["products"].select("product_id"), "products.product_id"),
        ("return_requests", "product_id", rows["products"].select("product_id"), "products.product_id"),
        ("stock_movements", "product_id", rows["products"].select("product_id"), "products.product_id"),
        ("products", "vendor_id", rows["vendor_profiles"].select("vendor_id"), "vendor_profiles.vendor_id"),
        ("points_ledger", "member_id", rows["shoppers"].select(F.col("loyalty.member_id").alias("member_id")),
         "shoppers.loyalty.member_id"),
    ]
    parts = [orphan_keys(audited_rows(t, rows[t], F.col(c)), f"{t}.{c}", F.col(c), parent, pcol) for t, c, parent, pcol in refs]
    return reduce(DataFrame.unionByName, parts)


# Keys that should be unique: (table, column).
UNIQUE_KEYS = (("shoppers", "email"), ("products", "sku"), ("products", "name"), ("web_orders", "order_id"),
               ("order_lines", "order_item_id"), ("payments", "transaction_id"))


def duplicate_key_audit(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Every raw key value (exact, case-sensitive) held by more than one stored row."""
    parts = [tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("key_value"))
             .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
             .select(F.lit(f"{t}.{c}").alias("key_column"), "key_value", "occurrences") for t, c in keys]
    return reduce(DataFrame.unionByName, parts)


def _rules_by_table(rules) -> dict[str, list[Rule]]:
    out: dict[str, list[Rule]] = {}
    for r in rules:
        out.setdefault(r.table, []).append(r)
    return out


def constraint_audit(tables: dict[str, DataFrame], rules=SCHEMA_RULES) -> DataFrame:
    """Rows checked and violations per rule; one conditional aggregate per table."""
    parts = []
    for table, table_rules in _rules_by_table(rules).items():
        rows = audited_rows(table, tables[table], *[r.violated().alias(f"v{i}") for i, r in enumerate(table_rules)])
        one = rows.agg(F.count(F.lit(1)).alias("rows_checked"),
                       *[count_if(F.col(f"v{i}")).alias(f"v{i}") for i in range(len(table_rules))])
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"),
                     F.col("rows_checked"), F.col(f"v{i}").alias("violations"))
            for i, r in enumerate(table_rules)])).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def quality_gate(tables: dict[str, DataFrame], rules=SCHEMA_RULES) -> DataFrame:
    """Per audited table: error rate, completeness and accuracy, pass/fail and a grade."""
    parts = []
    for table, table_rules in _rules_by_table(rules).items():
        bad = reduce(lambda a, b: a | b, [r.violated() for r in table_rules])
        cols = tables[table].columns
        rows = audited_rows(table, tables[table], bad.alias("bad"), non_null_cells(cols).alias("cells"))
        one = rows.agg(F.count(F.lit(1)).alias("row_count"), count_if(F.col("bad")).alias("bad_rows"),
                       F.coalesce(F.sum("cells"), F.lit(0)).alias("_cells"))
        error = ratio("bad_rows", "row_count")
        parts.append(one.select(
            F.lit(table).alias("table_name"), "row_count", "bad_rows", error.alias("error_rate"),
            ratio("_cells", F.col("row_count") * len(cols)).alias("completeness")))
    gate = reduce(DataFrame.unionByName, parts).withColumn("accuracy", 1 - F.col("error_rate"))
    score = F.least("completeness", "accuracy")
    return gate.select(
        "table_name", "row_count", "bad_rows", "error_rate", "completeness", "accuracy",
        ((F.col("error_rate") <= MAX_ERROR_RATE) & (F.col("completeness") >= MIN_COMPLETENESS)
         & (F.col("accuracy") >= MIN_ACCURACY)).alias("passed"),
        first_match([(score >= t, g) for t, g in GRADES], "critical").alias("grade"))
