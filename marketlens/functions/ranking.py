"""Distributed ranks, running sums and trailing-window counts that survive hot keys.

A plain ``Window.orderBy`` with no partition, or a window partitioned by a key that holds a
third of all rows, sends all of those rows to one task. The helpers here split the work:

* ``global_rank`` range-partitions by the sort key, numbers rows inside each partition and
  adds the row counts of the earlier partitions (a table with one row per partition).
* ``chunked_running_sum`` cuts each key's sequence into chunks, sums each chunk, takes running
  offsets over the small chunk table and adds a running sum inside each chunk.
* ``trailing_count`` counts rows in a trailing time window per key with a running sum of arrivals
  and departures, in chunks of the window's length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    checkpoint_root(df.sparkSession)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n by ``order``, which must be a total order (break ties explicitly).

    The frame is range-partitioned and sorted within partitions; each row's index inside its
    partition is taken from ``monotonically_increasing_id`` and the result is checkpointed
    (reliably, to the shared checkpoint folder) so the numbering is fixed before it is reused.
    Offsets come from a table of one row per partition, which is broadcast.
    """
    spark = df.sparkSession
    _ensure_checkpoint_dir(df)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mono = F.monotonically_increasing_id()
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.shiftright(mono, _LOCAL_BITS))
                .withColumn("_idx", mono.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_pid", (F.sum("_rows").over(Window.orderBy("_pid")) - F.col("_rows")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_offset") + F.col("_idx") + F.lit(1))
            .drop("_pid", "_idx", "_offset"))


def chunked_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                        chunk: Column, out_col: str, inclusive: bool = True) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order`` (a total order whose first column is
    monotone in ``chunk``), computed without putting a whole key in one task.

    ``inclusive`` False gives the sum of strictly earlier rows.
    """
    keyed = df.withColumn("_chunk", chunk)
    totals = keyed.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    w_chunks = (Window.partitionBy(*keys).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_chunk",
                            F.coalesce(F.sum("_chunk_total").over(w_chunks), F.lit(0)).alias("_before"))
    end = 0 if inclusive else -1
    w_rows = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, end))
    inside = F.coalesce(F.sum(value).over(w_rows), F.lit(0))
    return (keyed.join(offsets, [*keys, "_chunk"])
            .withColumn(out_col, (F.col("_before") + inside).cast("bigint"))
            .drop("_chunk", "_before"))


def trailing_count(df: DataFrame, key: str, ts: str, window_micros: int, counted: Column | None = None,
                   out_col: str = "recent", lower_inclusive: bool = False) -> DataFrame:
    """For each row, how many rows of the same ``key`` (where ``counted`` holds) have a time in
    (ts − window, ts] (or [ts − window, ts] when ``lower_inclusive``), the row itself included
    if counted.

    Every counted row adds one when it happens and takes it back when it leaves the window, so a
    running sum gives all counts in one pass, however many rows a key has. Time is cut into
    chunks of the window's length, which spreads a key with a huge share of rows over many
    tasks; each chunk also receives the counted rows of the one before.
    """
    counted = F.lit(True) if counted is None else counted
    rows = (df.withColumn("_t", F.unix_micros(F.col(ts).cast("timestamp")))
            .withColumn("_c", F.floor(F.col("_t") / F.lit(window_micros)).cast("bigint"))
            .withColumn("_change", F.coalesce(counted, F.lit(False)).cast("int")).withColumn("_member", F.lit(True)))
    arrive, leave = F.col("_t"), F.col("_t") + F.lit(window_micros + int(lower_inclusive))
    before = (rows.where("_change = 1")
              .withColumn("_e", F.explode(F.array(F.struct(arrive.alias("t"), F.lit(1).alias("n")), F.struct(leave.alias("t"), F.lit(-1).alias("n")))))
              .select(key, (F.col("_c") + 1).alias("_c"), F.col("_e.t").alias("_t"), F.col("_e.n").alias("_change"), F.lit(False).alias("_member")))
    upto = Window.partitionBy(key, "_c").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    return (rows.unionByName(before, allowMissingColumns=True).withColumn(out_col, F.sum("_change").over(upto).cast("bigint"))
            .where("_member").drop("_t", "_c", "_change", "_member"))
