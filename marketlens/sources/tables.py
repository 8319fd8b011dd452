"""Readers for a folder of retail tables (one Parquet dataset per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import TABLES, schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema (no inference)."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


# Session settings naming landed clean tables (written by the ingest jobs) and the folder of raw
# tables they were made from. Reports on that folder read the newest complete version instead of
# cleaning the raw feed again; reports on any other folder ignore them.
LANDED_SOURCE = "marketlens.landed.source"
LANDED_ORDERS = "marketlens.landed.orders"
LANDED_CUSTOMERS = "marketlens.landed.customers"


class Tables:
    """Lazy accessors for the raw tables of one folder plus the cleaned views most reports use.

    Nothing is read until a property is used, and every property is a lazy DataFrame, so
    Catalyst still prunes columns and pushes filters into each scan. With a landed clean
    order (or customer) table named in the session settings, reports read it directly: the
    replay collapse is not repeated and date filters reach its typed order_ts column.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.raw(name)
        raise AttributeError(name)

    def _landed(self, setting: str) -> DataFrame | None:
        from marketlens.sources.versioned import VersionedTable
        if (self.spark.conf.get(LANDED_SOURCE, None) or "").rstrip("/") != self.root.rstrip("/"):
            return None
        path = self.spark.conf.get(setting, None)
        return VersionedTable(self.spark, path).read() if path else None

    @cached_property
    def orders(self) -> DataFrame:
        """Clean orders: one row per usable order, parsed order_ts (see ingest.clean_web_orders)."""
        from marketlens.sources.ingest import clean_web_orders
        landed = self._landed(LANDED_ORDERS)
        return landed if landed is not None else clean_web_orders(self.raw("web_orders"))

    @cached_property
    def customers(self) -> DataFrame:
        """Clean customer master (see ingest.clean_shoppers)."""
        from marketlens.sources.ingest import clean_shoppers
        landed = self._landed(LANDED_CUSTOMERS)
        return landed if landed is not None else clean_shoppers(self.raw("shoppers"))
