"""Continuous monitors over the order and payment feeds (Structured Streaming).

Each monitor keeps its aggregates as streaming state, since rows may arrive in any order, emits updated groups each micro-batch and writes them to a
table sink with ``foreachBatch``. Every micro-batch writes a new folder under its batch id;
a batch that already has a complete folder (it ran before a restart) is not written again,
so after a restart from the checkpoint nothing is counted twice and nothing is deleted.
Reading the sink takes each group's row from its latest complete batch.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.alerts import DEFAULT_RULES, breach_list
from marketlens.plans import REPORT_AS_OF
from marketlens.session import new_run_dir
from marketlens.sources import ingest
from marketlens.sources.schemas import schema
from marketlens.sources.tables import table_path
from marketlens.sources.versioned import is_complete
from marketlens.functions.columns import count_if, pct

# Rows whose ingest lags their order time by more than this are dropped as late.
LATE_AFTER = "INTERVAL 7 DAYS"


def _stream_source(spark: SparkSession, path: str) -> str:
    """The file-stream source path: a folder as is; a single file as a glob matching only it
    (the file source watches folders)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a stream of Parquet files with the table's declared schema."""
    reader = spark.readStream.schema(schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_stream_source(spark, table_path(root, table)))


def _list_dirs(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _complete_attempt(spark: SparkSession, batch_folder: str) -> str | None:
    """One complete attempt folder of a batch, or None when the batch has not been written."""
    for name in _list_dirs(spark, batch_folder):
        if name.startswith("attempt=") and is_complete(spark, f"{batch_folder}/{name}"):
            return f"{batch_folder}/{name}"
    return None


def _complete_attempts(spark: SparkSession, sink_dir: str) -> list[str]:
    """One complete attempt folder per written batch of the sink."""
    found = (_complete_attempt(spark, f"{sink_dir}/{name}") for name in _list_dirs(spark, sink_dir)
             if name.startswith("batch="))
    return [f for f in found if f is not None]


def _sink_writer(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sink_dir}/batch={batch_id}"
        if _complete_attempt(batch.sparkSession, folder) is not None:
            return
        (batch.withColumn("_batch", F.lit(batch_id)).write.mode("errorifexists")
         .parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}"))
    return write


def run_to_sink(updates: DataFrame, work_dir: str, name: str, available_now: bool = True):
    """Start ``updates`` (update output mode) into the batch-keyed sink under ``work_dir``.

    With ``available_now`` the query processes everything present and stops; the same
    ``work_dir`` resumes from its checkpoint.
    """
    writer = (updates.writeStream.outputMode("update").foreachBatch(_sink_writer(f"{work_dir}/{name}_sink"))
              .option("checkpointLocation", f"{work_dir}/{name}_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sink(spark: SparkSession, work_dir: str, name: str, keys: list[str], columns) -> DataFrame:
    """Latest row per key over the complete batches in the sink (empty with ``columns`` if none)."""
    folders = _complete_attempts(spark, f"{work_dir}/{name}_sink")
    if not folders:
        return spark.createDataFrame([], columns)
    rows = spark.read.parquet(*folders)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "_batch")
                                     .alias("_r"))
    return latest.select(*keys, "_r.*").drop("_batch")


def daily_revenue_updates(feed: DataFrame) -> DataFrame:
    """Cleaned, on-time orders with positive totals, each once, summed per order day.

    An order is late if it was ingested more than LATE_AFTER after its order time; without an
    ingest time it is not. Replays and first arrivals may come at any time, so the state holds
    every order id, one long each.
    """
    rows = ingest.normalize_web_orders(feed)
    late = F.coalesce(F.col("ingested_at") > F.col("order_ts") + F.expr(LATE_AFTER), F.lit(False))
    usable = F.col("order_id").isNotNull() & F.col("order_ts").isNotNull() & (F.col("total_amount") > 0) & ~late
    return rows.where(usable).dropDuplicates(["order_id"]).groupBy(F.to_date("order_ts").alias("day")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def stream_daily_revenue(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep daily revenue and order counts up to date from the order feed; return the table."""
    d = out_dir or new_run_dir(spark, "stream_daily_revenue")
    q = run_to_sink(daily_revenue_updates(read_feed(spark, root, "web_orders")), d, "daily_revenue")
    q.awaitTermination()
    return read_sink(spark, d, "daily_revenue", ["day"], "day date, revenue decimal(22,2), orders bigint").select(
        "day", "revenue", "orders")


def hourly_health_updates(feed: DataFrame) -> DataFrame:
    """Payments and failures per clock hour of payment_date, however late a payment is read."""
    per = (feed.where(F.col("payment_date").isNotNull()).groupBy(F.window("payment_date", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("payments"), count_if(F.col("status") == "failed").alias("failed")))
    return per.select(F.col("w.start").alias("bucket_start"), "payments", "failed")


HOURS = "bucket_start timestamp, payments bigint, failed bigint"
VERDICTS = "bucket_start timestamp, alerts array<struct<rule:string,value:double,threshold:double,severity:string>>"


def _judged(hours: DataFrame, rules) -> DataFrame:
    """All breaches of each hour as one list; an hour without any has an empty one."""
    return hours.withColumn("error_rate", pct("failed", "payments")).select("bucket_start", breach_list(rules).alias("alerts"))


def _alert_writer(work_dir: str, rules):
    """Emit the alerts of every hour that a batch closes or changes.

    Only the newest hour is open: it closes when a payment of a later one arrives. Its totals are kept beside
    the batch, so each batch reads one row of the batch before it, however many there were. A batch that changes a
    closed hour emits its alerts anew, which corrects or withdraws the earlier ones.
    """
    keep, emit = _sink_writer(f"{work_dir}/open_hour_sink"), _sink_writer(f"{work_dir}/payment_alerts_sink")

    def write(batch: DataFrame, batch_id: int) -> None:
        hours = changed = batch.persist()
        try:
            before = _complete_attempt(batch.sparkSession, f"{work_dir}/open_hour_sink/batch={batch_id - 1}")
            if before:
                open_hour = batch.sparkSession.read.schema(HOURS).parquet(before)
                hours = changed.unionByName(open_hour.join(changed, "bucket_start", "left_anti"))
            newest = F.lit(hours.agg(F.max("bucket_start")).first()[0])
            emit(_judged(hours.where(F.col("bucket_start") < newest), rules), batch_id)
            keep(hours.where(F.col("bucket_start") == newest), batch_id)
        finally:
            changed.unpersist()
    return write


def stream_payment_alerts(spark: SparkSession, root: str, out_dir: str | None = None, rules=DEFAULT_RULES,
                          files_per_batch: int | None = None) -> DataFrame:
    """Run the hourly payment rules over the payment stream; return the alerts that stand.

    The stream emits an hour's alerts once the hour is closed. When it has read all there is, the newest
    hour counts as closed too and its alerts are added to the result.
    """
    d = out_dir or new_run_dir(spark, "stream_payment_alerts")
    updates = hourly_health_updates(read_feed(spark, root, "payments", files_per_batch))
    (updates.writeStream.outputMode("update").foreachBatch(_alert_writer(d, rules)).trigger(availableNow=True)
     .option("checkpointLocation", f"{d}/payment_alerts_checkpoint").start().awaitTermination())
    standing = read_sink(spark, d, "payment_alerts", ["bucket_start"], VERDICTS)
    batches = [int(name.removeprefix("batch=")) for name in _list_dirs(spark, f"{d}/open_hour_sink")]
    last = _complete_attempt(spark, f"{d}/open_hour_sink/batch={max(batches)}") if batches else None
    if last:
        standing = standing.unionByName(_judged(spark.read.schema(HOURS).parquet(last), rules))
    return standing.select("bucket_start", F.explode("alerts").alias("a")).select("bucket_start", "a.*")


GRACE = "INTERVAL 2 DAYS"
DUE_ORDERS = ("order_id bigint, order_ts timestamp, customer_id bigint, status string, total_amount decimal(12,2), due_at timestamp, "
              "paid_in_time boolean, failed_attempts bigint")


def overdue_updates(order_feed: DataFrame, payment_feed: DataFrame) -> DataFrame:
    """Each order with its due time, whether it was paid by then and its failed attempts until then.

    Both feeds meet in one state per order, so either may come first and replays of an order change nothing. The state keeps
    the first successful payment and the times of the few failed ones, since the due time may not be known yet.
    """
    rows = ingest.normalize_web_orders(order_feed).where("order_id is not null and order_ts is not null")
    placed = rows.select("order_id", F.struct("order_ts", "customer_id", "status", "total_amount").alias("placed"))
    status, at = F.col("status"), F.col("payment_date")
    tried = payment_feed.where(F.col("order_id").isNotNull() & status.isin("completed", "refunded", "failed")).select(
        "order_id", F.when(status != "failed", at).alias("paid_at"), F.when(status == "failed", at).alias("failed_at"))
    per = placed.unionByName(tried, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("placed").alias("placed"), F.min("paid_at").alias("paid_at"), F.collect_list("failed_at").alias("failed"))
    known = per.where("placed is not null").select("order_id", "placed.*", (F.col("placed.order_ts") + F.expr(GRACE)).alias("due_at"), "paid_at", "failed")
    return known.select("order_id", "order_ts", "customer_id", "status", "total_amount", "due_at",
                        F.coalesce(F.col("paid_at") <= F.col("due_at"), F.lit(False)).alias("paid_in_time"),
                        F.size(F.filter("failed", lambda time: time <= F.col("due_at"))).cast("bigint").alias("failed_attempts"))


def stream_overdue_payments(spark: SparkSession, root: str, out_dir: str | None = None, as_of: datetime = REPORT_AS_OF,
                            files_per_batch: int | None = None) -> DataFrame:
    """Orders that were due before ``as_of`` and not paid by then, from the order and payment feeds read as streams.

    An order listed too early is withdrawn once its payment is read.
    """
    d = out_dir or new_run_dir(spark, "stream_overdue_payments")
    updates = overdue_updates(*(read_feed(spark, root, table, files_per_batch) for table in ("web_orders", "payments")))
    run_to_sink(updates, d, "due_orders").awaitTermination()
    due = read_sink(spark, d, "due_orders", ["order_id"], DUE_ORDERS)
    unpaid = ~F.col("paid_in_time") & (F.col("due_at") < F.lit(as_of)) & F.coalesce(F.col("status") != "cancelled", F.lit(True))
    return due.where(unpaid).select("order_id", "customer_id", "order_ts", "due_at", "total_amount", "failed_attempts")


def velocity_updates(feed: DataFrame, limit: int = 3, limit_window: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Sliding windows of ``limit_window`` every ``slide`` in which a customer has more than ``limit`` payments.

    Counts only rise, so smaller ones never need to be written.
    """
    per = (feed.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id", F.window("payment_date", limit_window, slide).alias("w"))
           .agg(F.count(F.lit(1)).alias("payments")).where(F.col("payments") > limit))
    return per.select("customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "payments")


def stream_velocity_windows(spark: SparkSession, root: str, out_dir: str | None = None, limit: int = 3) -> DataFrame:
    """Customers with more than ``limit`` payments in a sliding one-hour window."""
    d = out_dir or new_run_dir(spark, "stream_velocity_windows")
    q = run_to_sink(velocity_updates(read_feed(spark, root, "payments"), limit), d, "velocity")
    q.awaitTermination()
    counts = read_sink(spark, d, "velocity", ["customer_id", "window_start"],
                       "customer_id bigint, window_start timestamp, window_end timestamp, payments bigint")
    return counts.select("customer_id", "window_start", "window_end", "payments")
