"""SQL access to a folder of tables: temp views, statements run in order, table information,
and CSV sources with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from marketlens.functions.columns import trim_to_null
from marketlens.functions.dates import parse_trimmed_order_date
from marketlens.sources.schemas import TABLES, schema
from marketlens.sources.tables import Tables, table_path
from marketlens.sources.versioned import path_exists

# Headers that exports use for a column, the preferred one first. Case counts.
CUSTOMER_HEADERS = {
    "customer_id": ("customer_id", "CustomerID", "cust_id", "custid", "id", "ID", "customer id"),
    "name": ("name", "customer_name", "full_name", "CustomerName", "fullname"),
    "email": ("email", "email_address", "Email", "e-mail"),
    "phone": ("phone", "phone_number", "contact", "Phone", "mobile"),
    "address": ("address", "street_address", "Address", "addr"),
    "created_date": ("created_date", "registration_date", "signup_date", "CreatedDate", "date_joined", "created"),
    "country": ("country", "location", "region", "Country"),
}
ORDER_HEADERS = {
    "order_id": ("order_id", "OrderID", "orderid", "id", "ID", "order_no", "order number"),
    "customer_id": ("customer_id", "cust_id", "CustomerID", "user_id", "buyer_id", "custid"),
    "order_date": ("order_date", "created_at", "date", "OrderDate", "purchase_date", "orderdate"),
    "total_amount": ("total_amount", "amount", "order_total", "TotalAmount", "price", "total"),
}
HEADERS = {
    "web_orders": ORDER_HEADERS,
    "shoppers": {**CUSTOMER_HEADERS, "registration_date": CUSTOMER_HEADERS["created_date"], "zip_code": ("zip_code", "zip", "postal_code")},
    "return_requests": {"condition_received": ("condition_received", "condition"), "return_date": ("return_date", "request_date")},
    "products": {"stock_quantity": ("stock_quantity", "stock"), "image_url": ("image_url", "image")},
}


def held_header(columns: Sequence[str], headers: Sequence[str]) -> str | None:
    """The first of ``headers`` that is among ``columns``, or None."""
    return next((name for name in headers if name in columns), None)


def read_customer_export(spark: SparkSession, path: str) -> DataFrame:
    """A customer export under its canonical column names, whatever its headers.

    Text is trimmed and null if empty, and may hold commas, quotes and line breaks. Dates may take any form of the order
    feed. Columns without a known header are null, as are ids and dates that cannot be read.
    """
    text = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    def read(name: str, headers: Sequence[str]) -> Column:
        held = held_header(text.columns, headers)
        value = trim_to_null(F.col(f"`{held}`")) if held else F.lit(None).cast("string")
        typed = {"customer_id": value.try_cast("bigint"), "created_date": parse_trimmed_order_date(value).cast("date")}
        return typed.get(name, value).alias(name)

    return text.select(*(read(name, headers) for name, headers in CUSTOMER_HEADERS.items()))


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A headed CSV export read with the table's declared schema.

    Each declared column is read from the first of its known headers, or of its own name; a missing file gives an empty table of the schema.
    Malformed values become NULL (permissive mode), as the audits expect to find them.
    """
    declared = schema(table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], declared)
    text = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    headers = HEADERS.get(table, {})

    def read(field: StructField) -> Column:
        held = held_header(text.columns, headers.get(field.name, (field.name,)))
        if held is None or isinstance(field.dataType, (ArrayType, StructType)):
            return F.lit(None).cast(field.dataType).alias(field.name)
        return F.col(f"`{held}`").try_cast(field.dataType).alias(field.name)

    return text.select(*map(read, declared.fields))


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Register every table as a temp view (``<prefix><table>``), plus the clean views
    ``<prefix>orders`` and ``<prefix>customers``; return the view names."""
    t = Tables(spark, root)
    names = []
    for name in TABLES:
        if path_exists(spark, table_path(root, name)):
            t.raw(name).createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
    if f"{prefix}web_orders" in names:
        t.orders.createOrReplaceTempView(f"{prefix}orders")
        names.append(f"{prefix}orders")
    if f"{prefix}shoppers" in names:
        t.customers.createOrReplaceTempView(f"{prefix}customers")
        names.append(f"{prefix}customers")
    return names


def run_sql(spark: SparkSession, statements: str | Iterable[str], args: Mapping | None = None) -> DataFrame | None:
    """Run one statement or a list of statements in order with named parameters (``:name``);
    return the last statement's result. Errors are raised, not swallowed."""
    if isinstance(statements, str):
        statements = [statements]
    result = None
    for statement in statements:
        result = spark.sql(statement, args=dict(args) if args else None)
    return result


def table_info(spark: SparkSession, root: str) -> DataFrame:
    """Column name, type and position of every stored table, from the files' own schemas."""
    rows = []
    for name in TABLES:
        path = table_path(root, name)
        if not path_exists(spark, path):
            continue
        for pos, field in enumerate(spark.read.parquet(path).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.nullable))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, "
                                       "nullable boolean")
