"""Schema audits over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import audits
from marketlens.sources.schemas import LANDING_LOGS, TABLES
from marketlens.sources.tables import Tables


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: t.raw(name) for name in TABLES if name not in LANDING_LOGS}


def table_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Column and row counts of every table plus the total."""
    return audits.table_row_stats(_raw(spark, root))


def orphan_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null and dangling foreign keys per reference."""
    return audits.orphan_key_audit(_raw(spark, root))


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of keys that should be unique."""
    return audits.duplicate_key_audit(_raw(spark, root))


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the schema's NOT NULL, allowed-value and range rules."""
    return audits.constraint_audit(_raw(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Error rate, completeness, accuracy, pass/fail and grade per audited table."""
    return audits.quality_gate(_raw(spark, root))
