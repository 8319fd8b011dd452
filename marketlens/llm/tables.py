"""Column helpers that keep a caller's own columns whatever their names."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_result(docs: DataFrame, found: DataFrame, value: str, make: Callable[[Column, Column], Column],
                names: Sequence[str]) -> DataFrame:
    """Add the fields ``names`` of ``make(text, value)``, with ``value`` looked up in ``found`` by doc_id.

    ``found`` has at most one row per doc_id and is small against ``docs``; documents without one
    get a null value. Fields replace columns of the same name.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    found = found.select(F.col("doc_id").alias("id"), F.col(value).alias("value")).hint("shuffle_hash")
    made = rows.join(found, "id", "left").select("row", make(F.col("row.text"), F.col("value")).alias("made"))
    return made.select(*(F.col(f"made.{name}" if name in names else f"row.`{name}`").alias(name) for name in docs.columns),
                       *(F.col(f"made.{name}").alias(name) for name in names if name not in docs.columns))


def rank_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 1 in column ``name``, for groups of any size.

    Rows are dealt into buckets by a hash of ``order``; each bucket is numbered on its own and
    starts after the buckets before it, so no task holds a whole large group. ``keys`` must not be
    null. The numbering depends on the rows only; rows equal in ``order`` may swap places.
    """
    buckets = 16 + df.count() // 200_000
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, "_bucket").agg(F.count("*").alias("held"))
              .select(*keys, "_bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    return rows.withColumn(name, within).join(starts, [*keys, "_bucket"]).withColumn(name, F.col(name) + F.col("_start")).drop("_bucket", "_start")
