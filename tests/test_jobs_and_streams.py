"""Landing jobs, the shipment upsert, the streams and the fraud model, on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import alerts, fraud, shipping
from marketlens.plans import jobs
from marketlens.sources.tables import Tables
from marketlens.streaming import monitors


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_independent_and_idempotent(spark, data_dir, scratch):
    feed = Tables(spark, f"{data_dir}/sf0.001").shipment_updates
    once = _rows(shipping.current_shipments(feed))
    parts = [feed.where(F.pmod(F.xxhash64("shipment_id", "updated_at"), F.lit(4)) == i) for i in range(4)]
    forward = jobs.upsert_shipments(spark, f"{scratch}/a", parts)
    assert _rows(forward) == once
    backward = jobs.upsert_shipments(spark, f"{scratch}/b", reversed(parts))
    assert _rows(backward) == once
    again = jobs.upsert_shipments(spark, f"{scratch}/a", [parts[0]])
    assert _rows(again) == once


def test_upsert_takes_up_a_grown_feed(spark, data_dir, scratch):
    feed = Tables(spark, f"{data_dir}/sf0.001").shipment_updates
    feed.where("shipment_id % 2 = 0").write.parquet(f"{scratch}/half/shipment_updates.parquet")
    half = jobs.shipment_status_upsert(spark, f"{scratch}/half", f"{scratch}/state").count()
    grown = _rows(jobs.shipment_status_upsert(spark, f"{data_dir}/sf0.001", f"{scratch}/state"))
    assert half < len(grown) and grown == _rows(shipping.current_shipments(feed))
    jobs.compact_shipments(spark, f"{scratch}/state/current_shipments", f"{scratch}/compact")
    assert _rows(jobs.upsert_shipments(spark, f"{scratch}/compact", [])) == grown


def test_ingest_rerun_does_not_duplicate(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = jobs.ingest_web_orders(spark, root, scratch).count()
    second = jobs.ingest_web_orders(spark, root, scratch).count()
    assert first == second == Tables(spark, root).orders.count()
    ids = jobs.ingest_web_orders(spark, root, scratch).groupBy("order_id").count().where("count > 1").count()
    assert ids == 0


def test_stream_alerts_equal_batch_and_restart_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    batch = _rows(alerts.evaluate_alerts(Tables(spark, root).payments))
    streamed = _rows(monitors.stream_payment_alerts(spark, root, scratch))
    assert streamed == batch
    assert _rows(monitors.stream_payment_alerts(spark, root, scratch)) == batch


def test_stream_daily_revenue_counts_each_order_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    streamed = monitors.stream_daily_revenue(spark, root, scratch)
    orders = Tables(spark, root).orders.where(
        (F.col("total_amount") > 0)
        & (F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.col("order_ts") + F.expr("INTERVAL 7 DAYS"))))
    want = orders.groupBy(F.to_date("order_ts").alias("day")).agg(F.sum("total_amount").alias("revenue"),
                                                                  F.count(F.lit(1)).alias("orders"))
    assert _rows(streamed) == _rows(want)
    assert _rows(monitors.stream_daily_revenue(spark, root, scratch)) == _rows(want)


def test_stream_velocity_windows_match_batch_windows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    p = Tables(spark, root).payments.where(F.col("customer_id").isNotNull())
    w = (p.groupBy("customer_id", F.window("payment_date", "1 hour", "5 minutes").alias("w"))
         .agg(F.count(F.lit(1)).alias("payments")).where(F.col("payments") > 3)
         .select("customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "payments"))
    assert _rows(monitors.stream_velocity_windows(spark, root, scratch)) == _rows(w)


def test_fraud_model_holdout_auc(spark, data_dir, scratch):
    from marketlens.operators import fraud_model
    feats = fraud_model.features(Tables(spark, f"{data_dir}/sf0.01").payments)
    train, held = fraud_model.split(feats)
    model = fraud_model.fit(train)
    assert fraud_model.holdout_auc(model, held) >= 0.80
    scores = fraud_model.score(model, feats)
    assert scores.count() == feats.count()
    assert scores.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0


def test_velocity_flags_are_subset_of_patterns_input(spark, data_dir):
    payments = Tables(spark, f"{data_dir}/sf0.01").payments
    flagged = fraud.velocity_check(payments)
    assert flagged.where(F.col("recent") <= 3).count() == 0


def test_defaults_load_rerun_switches_view_and_keeps_old_version(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = jobs.load_tables_with_defaults(spark, root, scratch, database="ml_defaults_test")
    second = jobs.load_tables_with_defaults(spark, root, scratch, database="ml_defaults_test")
    assert _rows(first) == _rows(second)
    names = {t.name for t in spark.catalog.listTables("ml_defaults_test")}
    assert {"shoppers__v1", "shoppers__v2", "shoppers"} <= names
    loaded = spark.table("ml_defaults_test.shoppers")
    assert loaded.where(F.col("country").isNull()).count() == 0
    assert loaded.count() == Tables(spark, root).shoppers.count()


def test_landing_twice_publishes_a_second_version_not_more_rows(spark, data_dir, scratch):
    from marketlens.sources.versioned import VersionedTable
    root = f"{data_dir}/sf0.001"
    jobs.ingest_shoppers(spark, root, scratch)
    again = jobs.ingest_shoppers(spark, root, scratch)
    assert again.count() == Tables(spark, root).shoppers.count()
    assert VersionedTable(spark, f"{scratch}/customers").latest().split("/")[-1].startswith("v=000002-")


def test_reports_can_read_landed_clean_tables(spark, data_dir, scratch):
    from marketlens.plans import customers, sales
    from marketlens.sources.tables import LANDED_CUSTOMERS, LANDED_ORDERS, LANDED_SOURCE
    root = f"{data_dir}/sf0.01"
    direct = (_rows(sales.monthly_series(spark, root)), _rows(customers.customer_segments(spark, root)))
    jobs.ingest_web_orders(spark, root, scratch)
    jobs.ingest_shoppers(spark, root, scratch)
    other = _rows(sales.monthly_series(spark, f"{data_dir}/sf0.001"))
    spark.conf.set(LANDED_SOURCE, root)
    spark.conf.set(LANDED_ORDERS, f"{scratch}/orders")
    spark.conf.set(LANDED_CUSTOMERS, f"{scratch}/customers")
    try:
        plan = sales.dashboard_metrics(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<order_ts:timestamp,total_amount:decimal(12,2)>" in plan
        assert "PushedFilters: [IsNotNull(total_amount), IsNotNull(order_ts)" in plan
        assert _rows(sales.monthly_series(spark, f"{data_dir}/sf0.001")) == other
        landed = (_rows(sales.monthly_series(spark, root)), _rows(customers.customer_segments(spark, root)))
    finally:
        spark.conf.unset(LANDED_SOURCE)
        spark.conf.unset(LANDED_ORDERS)
        spark.conf.unset(LANDED_CUSTOMERS)
    assert landed == direct


def _split_feed(src: str, dest_table_dir: str, sort_col: str, parts: int) -> list:
    """Create the feed folder and split the source table into ``parts`` time-ordered chunks."""
    import os

    import pyarrow.parquet as pq
    table = pq.read_table(src).sort_by(sort_col)
    os.makedirs(dest_table_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def test_payment_alert_stream_resumes_across_files(spark, data_dir, scratch):
    import pyarrow.parquet as pq
    src = f"{data_dir}/sf0.01/payments.parquet"
    feed_root = f"{scratch}/feed"
    chunks = _split_feed(src, f"{feed_root}/payments.parquet", "payment_date", 3)
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, f"{feed_root}/payments.parquet/part-{i}.parquet")
    out = f"{scratch}/out"
    monitors.stream_payment_alerts(spark, feed_root, out).collect()
    pq.write_table(chunks[2], f"{feed_root}/payments.parquet/part-2.parquet")
    resumed = _rows(monitors.stream_payment_alerts(spark, feed_root, out))
    assert resumed == _rows(alerts.evaluate_alerts(Tables(spark, f"{data_dir}/sf0.01").payments))


def test_daily_revenue_stream_resumes_across_files(spark, data_dir, scratch):
    import pyarrow.parquet as pq
    src = f"{data_dir}/sf0.01/web_orders.parquet"
    feed_root = f"{scratch}/feed"
    chunks = _split_feed(src, f"{feed_root}/web_orders.parquet", "ingested_at", 3)
    pq.write_table(chunks[0], f"{feed_root}/web_orders.parquet/part-0.parquet")
    out = f"{scratch}/out"
    monitors.stream_daily_revenue(spark, feed_root, out).collect()
    for i, chunk in enumerate(chunks[1:], start=1):
        pq.write_table(chunk, f"{feed_root}/web_orders.parquet/part-{i}.parquet")
    resumed = _rows(monitors.stream_daily_revenue(spark, feed_root, out))
    orders = Tables(spark, f"{data_dir}/sf0.01").orders.where(
        (F.col("total_amount") > 0)
        & (F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.col("order_ts") + F.expr("INTERVAL 7 DAYS"))))
    want = orders.groupBy(F.to_date("order_ts").alias("day")).agg(F.sum("total_amount").alias("revenue"),
                                                                  F.count(F.lit(1)).alias("orders"))
    assert resumed == _rows(want)


def _payments(spark, rows):
    """Made-up payments (id, time, status)."""
    from marketlens.sources.schemas import schema
    made = spark.createDataFrame(rows, "payment_id long, payment_date string, status string")
    made = made.withColumn("payment_date", F.to_timestamp("payment_date"))
    return spark.createDataFrame([], schema("payments")).unionByName(made, allowMissingColumns=True).coalesce(1)


def test_alerts_are_emitted_when_an_hour_closes_and_corrected_later(spark, scratch):
    feed = f"{scratch}/feed/payments.parquet"
    failed = [(i, "2025-01-01 10:20:00", "failed") for i in range(30)]
    _payments(spark, failed).write.mode("append").parquet(feed)
    first = monitors.stream_payment_alerts(spark, f"{scratch}/feed", f"{scratch}/out")
    assert _rows(first) == _rows(alerts.evaluate_alerts(Tables(spark, f"{scratch}/feed").payments)) != []
    emitted = lambda: monitors.read_sink(spark, f"{scratch}/out", "payment_alerts", ["bucket_start"], monitors.VERDICTS)
    assert emitted().count() == 0
    _payments(spark, [(100, "2025-01-01 11:05:00", "completed")]).write.mode("append").parquet(feed)
    monitors.stream_payment_alerts(spark, f"{scratch}/feed", f"{scratch}/out")
    assert [len(r["alerts"]) > 0 for r in emitted().collect()] == [True]
    late = [(1000 + i, "2025-01-01 10:40:00", "completed") for i in range(3000)]
    _payments(spark, late).write.mode("append").parquet(feed)
    result = monitors.stream_payment_alerts(spark, f"{scratch}/feed", f"{scratch}/out")
    assert _rows(result) == _rows(alerts.evaluate_alerts(Tables(spark, f"{scratch}/feed").payments))


def test_daily_revenue_keeps_orders_without_ingest_time_and_in_any_order(spark, scratch):
    from marketlens.sources.schemas import schema
    feed = f"{scratch}/feed/web_orders.parquet"
    # Made-up orders: (id, order day, amount, ingest day); 3 is late, 4 has no ingest time, 5 arrives out of order, 1 again.
    for rows in ([(1, "2025-03-01", "5.00", "2025-03-01"), (2, "2025-06-01", "7.00", "2025-06-02")],
                 [(3, "2025-03-01", "9.00", "2025-03-20"), (4, "2025-03-01", "2.00", None), (5, "2025-03-01", "1.00", "2025-03-02"), (1, "2025-03-01", "5.00", "2025-03-01")]):
        made = spark.createDataFrame(rows, "order_id long, order_date string, total_amount string, ingested_at string")
        made = made.withColumns({"total_amount": F.col("total_amount").cast("decimal(12,2)"), "ingested_at": F.to_timestamp("ingested_at")})
        spark.createDataFrame([], schema("web_orders")).unionByName(made, allowMissingColumns=True).write.mode("append").parquet(feed)
        result = monitors.stream_daily_revenue(spark, f"{scratch}/feed", f"{scratch}/out")
    assert [(str(r["day"]), str(r["revenue"]), r["orders"]) for r in result.orderBy("day").collect()] == [
        ("2025-03-01", "8.00", 3), ("2025-06-01", "7.00", 1)]


def test_audits_and_defaults_leave_their_files(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for job in (jobs.customer_quality_audit, jobs.product_quality_audit):
        listed = job(spark, root, f"{scratch}/{job.__name__}").count()
        exported = spark.read.option("header", True).option("multiLine", True).option("escape", "\\").csv(f"{scratch}/{job.__name__}/export-*/issues_csv")
        assert exported.where("issues is not null").count() == listed > 0
    first, again = (_rows(jobs.load_tables_with_defaults(spark, root, f"{scratch}/loaded")) for _ in range(2))
    assert first == again
    bundle = jobs.export_audit_report(spark, root, f"{scratch}/report").where("format = 'json' and report <> 'summary'")
    assert all(spark.read.json(r["path"]).count() == r["records"] for r in bundle.collect() if r["records"])


def test_a_batch_of_alerts_looks_at_the_batch_before_it_only(spark, data_dir, scratch, monkeypatch):
    import pyarrow.parquet as pq
    feed = f"{scratch}/feed/payments.parquet"
    for i, chunk in enumerate(_split_feed(f"{data_dir}/sf0.001/payments.parquet", feed, "payment_id", 5)):
        pq.write_table(chunk, f"{feed}/part-{i}.parquet")
    seen, look = [], monitors._complete_attempt
    monkeypatch.setattr(monitors, "_complete_attempt", lambda spark, folder: seen.append(folder) or look(spark, folder))
    writer = monitors._alert_writer(f"{scratch}/out", alerts.DEFAULT_RULES)
    monkeypatch.setattr(monitors, "_alert_writer", lambda *_: lambda batch, i: (seen.clear(), writer(batch, i), steps.append((i, {int(f.rpartition("=")[2]) for f in seen}))))
    steps = []
    found = monitors.stream_payment_alerts(spark, f"{scratch}/feed", f"{scratch}/out", files_per_batch=1)
    assert _rows(found) == _rows(alerts.evaluate_alerts(Tables(spark, f"{data_dir}/sf0.001").payments))
    assert steps == [(i, {i - 1, i}) for i in range(5)]


def test_overdue_orders_do_not_depend_on_the_order_of_the_feeds(spark, data_dir, scratch):
    import pyarrow.parquet as pq
    feed = f"{scratch}/feed"
    orders = _split_feed(f"{data_dir}/sf0.001/web_orders.parquet", f"{feed}/web_orders.parquet", "order_id", 3)
    payments = _split_feed(f"{data_dir}/sf0.001/payments.parquet", f"{feed}/payments.parquet", "amount", 3)
    listed = []
    for i in (2, 0, 1):
        pq.write_table(orders[i], f"{feed}/web_orders.parquet/part-{i}.parquet")
        pq.write_table(payments[i], f"{feed}/payments.parquet/part-{i}.parquet")
        listed.append(_rows(monitors.stream_overdue_payments(spark, feed, f"{scratch}/out")))
    whole = monitors.stream_overdue_payments(spark, f"{data_dir}/sf0.001", f"{scratch}/whole")
    assert listed[-1] == _rows(whole) != []
    assert {r[0] for r in listed[0]} - {r[0] for r in listed[-1]}  # listed too early, then withdrawn
