"""Jobs that land data: ingest, the current-shipments upsert, defaults loading, exports and
the page jobs. Each writes under ``out_dir`` (default: a fresh folder under the session's
shared checkpoint folder) and returns what it wrote, read back. Tables are published as new
immutable versions and exports go to a new folder per run, so rerunning a job after a stop
never duplicates rows and never deletes anything; passing the same ``out_dir`` resumes the
upsert from its last complete version.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import customer_models, customers as cust, demand, inventory, orders, overview, products, shipping
from marketlens.plans import REPORT_AS_OF
from marketlens.session import new_run_dir
from marketlens.sources import ingest
from marketlens.sources.catalog import read_customer_export
from marketlens.sources.schemas import schema
from marketlens.sources.tables import Tables, table_path
from marketlens.sources.versioned import VersionedTable


def _dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def ingest_web_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the order feed as a clean order table plus a quarantine of unusable rows."""
    d = _dir(spark, "ingest_web_orders", out_dir)
    clean, _ = ingest.land_web_orders(Tables(spark, root).web_orders, d)
    return spark.read.parquet(clean)


def ingest_shoppers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the customer master as trimmed, typed rows with loyalty flattened."""
    d = _dir(spark, "ingest_shoppers", out_dir)
    return spark.read.parquet(ingest.land(ingest.clean_shoppers(Tables(spark, root).shoppers), f"{d}/customers"))


def ingest_order_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land order lines once each with order, product and price-rule flags, quarantining
    lines of unknown orders."""
    t = Tables(spark, root)
    d = _dir(spark, "ingest_order_lines", out_dir)
    clean, _ = ingest.land_order_lines(t.order_lines, t.orders, t.products, d)
    return spark.read.parquet(clean)


def upsert_shipments(spark: SparkSession, state_dir: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge batches of carrier updates into the persistent current-shipments state.

    Each batch adds its summary, one row per shipment, to the state; summaries are merged when
    the state is read. A batch may come late, grow or be applied again after a stop: merging it
    twice changes nothing, so none is ever skipped.
    """
    for batch in batches:
        shipping.summarize_updates(batch).write.mode("append").parquet(state_dir)
    if not _exists(spark, state_dir):
        return shipping.current_shipments(spark.createDataFrame([], schema("shipment_updates")))
    return shipping.publish_current(shipping.merge_summaries(spark.read.parquet(state_dir)))


def compact_shipments(spark: SparkSession, state_dir: str, new_dir: str) -> None:
    """Write the merged state to the new folder ``new_dir``, for use in place of a long-grown one."""
    shipping.merge_summaries(spark.read.parquet(state_dir)).write.mode("errorifexists").parquet(new_dir)


def shipment_status_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the carrier feed as it stands into the current-shipments table under ``out_dir``."""
    d = _dir(spark, "shipment_status_upsert", out_dir)
    return upsert_shipments(spark, f"{d}/current_shipments", [Tables(spark, root).shipment_updates])


# Column defaults of the declared schema: (table, column, default value).
COLUMN_DEFAULTS = (
    ("shoppers", "country", "USA"),
    ("products", "stock_quantity", 0),
    ("products", "is_active", True),
    ("web_orders", "status", "pending"),
    ("web_orders", "payment_status", "unpaid"),
    ("web_orders", "shipping_status", "pending"),
    ("order_lines", "discount", "0.00"),
    ("inventory_counts", "reorder_point", 10),
    ("return_requests", "status", "pending"),
    ("vendor_profiles", "status", "active"),
)


def _default_text(value) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def _next_version(spark: SparkSession, warehouse: str, name: str) -> int:
    """One more than the newest version of a table in the folder, also of other sessions."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(warehouse)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    names = [status.getPath().getName() for status in found]
    return 1 + max((int(n.rpartition("__v")[2]) for n in names if n.startswith(f"{name}__v") and n.rpartition("__v")[2].isdigit()), default=0)


def load_tables_with_defaults(spark: SparkSession, root: str, out_dir: str | None = None,
                              database: str | None = None) -> DataFrame:
    """Load the raw tables into managed tables with their declared schemas, filling nulls
    with the column defaults, and report rows loaded and cells filled per default.

    The order feed is loaded as its clean form. Each load writes a new managed table version
    (``<name>__v<n>``) and then repoints the view ``<name>`` at it in one catalog statement,
    so readers switch atomically from one complete table to the next; old versions are kept. The
    database belongs to ``out_dir``, so a later session goes on from the versions there.
    """
    d = _dir(spark, "load_tables_with_defaults", out_dir)
    db = database or f"marketlens_{hashlib.md5(d.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{d}/warehouse'")
    t = Tables(spark, root)
    sources = {name: (t.orders if name == "web_orders" else t.raw(name))
               for name in dict.fromkeys(tbl for tbl, _, _ in COLUMN_DEFAULTS)}
    report = []
    for name, df in sources.items():
        rules = [(c, v) for tbl, c, v in COLUMN_DEFAULTS if tbl == name]
        fills = {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in rules}
        stats = df.agg(F.count(F.lit(1)).alias("row_count"),
                       *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"n_{c}") for c, _ in rules]).first()
        version = f"{db}.{name}__v{_next_version(spark, f'{d}/warehouse', name)}"
        df.withColumns(fills).write.mode("errorifexists").saveAsTable(version)
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS SELECT * FROM {version}")
        report += [(name, c, _default_text(v), int(stats["row_count"]), int(stats[f"n_{c}"] or 0)) for c, v in rules]
    return spark.createDataFrame(
        report, "table_name string, column_name string, default_value string, row_count bigint, filled bigint")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table read with its schema, or an empty table of that schema if it is missing."""
    if _exists(spark, table_path(root, name)):
        return Tables(spark, root).raw(name)
    return spark.createDataFrame([], schema(name))


def overview_refresh(spark: SparkSession, root: str, out_dir: str | None = None, as_of: datetime = REPORT_AS_OF,
                     days: int = 90) -> DataFrame:
    """The overview job: load four sources, clean orders, publish one KPI row and the daily series.

    A missing source reads as an empty table, so its figures are 0; ``sources_loaded`` counts
    the sources that hold rows. A rerun publishes new versions of both outputs.
    """
    from marketlens.functions.columns import combine_rows
    d = _dir(spark, "overview_refresh", out_dir)
    raw = {n: _source(spark, root, n) for n in ("web_orders", "shoppers", "products", "return_requests")}
    orders = ingest.clean_web_orders(raw["web_orders"])
    sales = overview.dashboard_metrics(orders, as_of, days)
    catalog = overview.catalog_kpis(raw["shoppers"], raw["products"], raw["return_requests"], orders, as_of, days)
    sizes = combine_rows(*[df.agg(F.count(F.lit(1)).alias(f"_n_{n}")) for n, df in raw.items()])
    loaded = sum((F.col(f"_n_{n}") > 0).cast("int") for n in raw)
    row = combine_rows(sales, catalog.drop("period_orders"), sizes).select(
        "revenue", "orders", "aov", "revenue_delta", "orders_delta", "total_customers", "new_customers",
        "total_products", "low_stock_items", "return_rate", loaded.cast("int").alias("sources_loaded"))
    kpis = ingest.land(row, f"{d}/kpis")
    ingest.land(overview.daily_revenue(orders, as_of), f"{d}/daily_revenue")
    return spark.read.parquet(kpis)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV into the new folder ``path``; arrays are joined with ' & '."""
    cols = [F.array_join(F.col(f.name), " & ").alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.mode("errorifexists").option("header", True).csv(path)


def _run_folder(d: str, job: str) -> str:
    """A new folder for one run's exports under ``d``."""
    return f"{d}/{job}-{uuid.uuid4().hex[:12]}"


def _exported_audit(audit: DataFrame, d: str) -> DataFrame:
    """Publish an issue list as a table and export it as CSV; return the table."""
    kept = audit.sparkSession.read.parquet(ingest.land(audit, f"{d}/issues"))
    export_csv(kept, f"{_run_folder(d, 'export')}/issues_csv")
    return kept


def customer_quality_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every customer with contact-data problems, also exported as CSV under ``out_dir``."""
    return _exported_audit(cust.quality_audit(Tables(spark, root).customers), _dir(spark, "customer_quality_audit", out_dir))


def product_quality_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every catalog product with data problems, also exported as CSV under ``out_dir``."""
    return _exported_audit(products.quality_audit(Tables(spark, root).products), _dir(spark, "product_quality_audit", out_dir))


def customer_audit_profile(spark: SparkSession, root: str, out_dir: str | None = None,
                           as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The customer page job: export the issue list and duplicate groups as CSV and write the
    one-row-per-customer profile table."""
    from marketlens.plans.customers import customer_profile
    d = _dir(spark, "customer_audit_profile", out_dir)
    customers = Tables(spark, root).customers
    export = _run_folder(d, "export")
    export_csv(cust.quality_audit(customers), f"{export}/customer_issues_csv")
    export_csv(cust.duplicate_groups(customers), f"{export}/duplicate_groups_csv")
    return spark.read.parquet(ingest.land(customer_profile(spark, root, as_of), f"{d}/customer_profile"))


def customer_dedup_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers sharing an email into the lowest id: write the merged customer table
    (canonical rows only) and the old-to-new id map; return the map."""
    d = _dir(spark, "customer_dedup_merge", out_dir)
    customers = Tables(spark, root).customers
    id_map = spark.read.parquet(ingest.land(cust.dedup_merge(customers), f"{d}/id_map"))
    canonical = id_map.where(~F.col("is_duplicate")).select("customer_id")
    ingest.land(customers.join(canonical, "customer_id", "left_semi"), f"{d}/customers_merged")
    return id_map


def export_audit_report(spark: SparkSession, root: str, out_dir: str | None = None,
                        as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Write each audit's issue or alert list as CSV and JSON records, beside a JSON summary with the
    generation time, record counts and headline figures; return a manifest of what was written."""
    from marketlens.functions.columns import combine_rows
    from marketlens.operators import alerts, fraud, inventory, orders as ord_ops, products as prod
    d = _run_folder(_dir(spark, "export_audit_report", out_dir), "export")
    t = Tables(spark, root)
    stock = inventory.stock_status(t.inventory_counts, t.products)
    lists = {
        "customer_issues": cust.quality_audit(t.customers),
        "product_issues": prod.quality_audit(t.products),
        "order_issues": ord_ops.integrity_audit(t.orders, t.order_lines),
        "low_stock_alerts": inventory.low_stock_alerts(stock, t.order_lines, t.orders, as_of),
        "payment_alerts": alerts.evaluate_alerts(t.payments),
        "blocked_payments": fraud.blocked_with_age(t.payments, as_of),
    }
    manifest = []
    for name, df in lists.items():
        records = f"{d}/bundle_json/records/{name}"
        df.write.mode("errorifexists").json(records)
        kept = spark.read.schema(df.schema).json(records)
        export_csv(kept, f"{d}/{name}_csv")
        held = kept.count()
        manifest += [(name, "csv", f"{d}/{name}_csv", held), (name, "json", records, held)]
    summary = combine_rows(
        cust.quality_kpis(t.customers).select(F.struct("*").alias("customers")),
        prod.quality_kpis(t.products).select(F.struct("*").alias("products")),
        ord_ops.order_kpis(t.orders, t.order_lines, as_of).select(F.struct("*").alias("orders")),
        inventory.inventory_kpis(stock).select(F.struct("*").alias("inventory")),
        fraud.fraud_kpis(t.payments).select(F.struct("*").alias("fraud")))
    records = F.struct(*[F.lit(n).alias(name) for name, kind, _, n in manifest if kind == "csv"])
    bundle = summary.select(F.current_timestamp().alias("generated_at"), records.alias("records"),
                            F.struct("customers", "products", "orders", "inventory", "fraud").alias("summary"))
    bundle.coalesce(1).write.mode("errorifexists").json(f"{d}/bundle_json/summary")
    manifest.append(("summary", "json", f"{d}/bundle_json/summary", 1))
    return spark.createDataFrame(manifest, "report string, format string, path string, records bigint")


def _saved(model: PipelineModel, path: str) -> PipelineModel:
    """The model as read back from ``path``.

    A freshly fitted model also holds its training summary and with it the session, which Spark cannot send to
    executors once any query of the session has been observed.
    """
    model.write().save(path)
    return PipelineModel.load(path)


def fraud_risk_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn fraud probability from confirmed labels, save the fitted model and its held-out
    area under the ROC curve, and score every payment."""
    from marketlens.operators import fraud_model
    d = _dir(spark, "fraud_risk_model", out_dir)
    # Features feed training, evaluation and scoring; keep them for this job (recomputed from
    # the scan if an executor holding them is lost).
    feats = fraud_model.features(Tables(spark, root).payments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, held = fraud_model.split(feats)
        labels = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("fraud")).first()
        run = _run_folder(d, "model")
        if labels["n"] and 0 < labels["fraud"] < labels["n"]:
            model = _saved(fraud_model.fit(train), f"{run}/pipeline")
            auc = float(fraud_model.holdout_auc(model, held)) if held.select("label").distinct().count() == 2 else None
            scored = fraud_model.score(model, feats)
        else:
            # Nothing to learn from (no labels, or one class only): score with the labelled base rate.
            auc = None
            base = float(labels["fraud"]) / labels["n"] if labels["n"] else None
            scored = feats.select("payment_id", F.lit(base).cast("double").alias("fraud_probability"))
        spark.createDataFrame([(auc, int(labels["n"] or 0), held.count())],
                              "holdout_auc double, train_rows bigint, holdout_rows bigint"
                              ).coalesce(1).write.mode("errorifexists").json(f"{run}/metrics")
        scores = ingest.land(scored, f"{d}/scores")
    finally:
        feats.unpersist()
    return spark.read.parquet(scores)


def order_settlement(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile every order with the money received, refunded and charged back; payments of no clean order go
    to an exceptions table."""
    t, d = Tables(spark, root), _dir(spark, "order_settlement", out_dir)
    ingest.land(t.payments.join(t.orders.select("order_id"), "order_id", "left_anti"), f"{d}/payment_exceptions")
    return orders.order_settlement(t.orders, t.payments, t.return_requests)


def bulk_purchase_orders(spark: SparkSession, root: str, out_dir: str | None = None, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Turn all low-stock alerts into purchase orders; write their lines, and the alerts without a known vendor apart."""
    t, d = Tables(spark, root), _dir(spark, "bulk_purchase_orders", out_dir)
    stock = inventory.stock_status(t.inventory_counts, t.products)
    alerts = inventory.low_stock_alerts(stock, t.order_lines, t.orders, as_of)
    every = spark.read.parquet(ingest.land(inventory.purchase_order_lines(alerts, stock, t.products, t.vendor_profiles), f"{d}/alert_lines"))
    ingest.land(every.where("vendor_known"), f"{d}/purchase_order_lines")
    ingest.land(every.where("vendor_known is null"), f"{d}/exceptions")
    return inventory.purchase_orders(every, as_of)


def _sales_fact(t: Tables) -> DataFrame:
    lines = ingest.clean_order_lines(t.order_lines, t.orders, t.products).select("order_item_id", "order_id", "product_id", "quantity", "total_price")
    return orders.sales_fact(lines, t.orders, t.customers, t.products, t.vendor_profiles, t.return_requests)


def sales_fact(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the sales fact table, partitioned by order month; lines without a known order have none."""
    d, fact = _dir(spark, "sales_fact", out_dir), _sales_fact(Tables(spark, root))
    path = VersionedTable(spark, f"{d}/sales_fact").commit(fact.withColumn("order_month", F.date_format("order_ts", "yyyy-MM")), "order_month")
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def sales_cube(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish sales at every level of month, state and category as the next version of the summary table."""
    return spark.read.parquet(ingest.land(demand.sales_cube(_sales_fact(Tables(spark, root))), f"{_dir(spark, 'sales_cube', out_dir)}/sales_cube"))


def _customers_at(t: Tables, d: str, cutoff: datetime, until: datetime) -> DataFrame:
    """Model inputs and outcomes of all customers at ``cutoff``, stored in order so that refits give the same model."""
    placed = t.orders.select("order_id", "customer_id", "order_ts", "total_amount")
    rows = customer_models.with_outcomes(customer_models.histories(placed, t.return_requests, cutoff), placed, cutoff, until)
    return t.spark.read.parquet(ingest.land(rows.repartitionByRange("customer_id").sortWithinPartitions("customer_id"), f"{d}/customers"))


def _report_metric(spark: SparkSession, run: str, name: str, value: float | None, held: int) -> None:
    spark.createDataFrame([(value, held)], f"{name} double, holdout_rows bigint").coalesce(1).write.mode("errorifexists").json(f"{run}/metrics")


def customer_churn_model(spark: SparkSession, root: str, out_dir: str | None = None, as_of: datetime = REPORT_AS_OF, days: int = 90) -> DataFrame:
    """Learn who orders nothing in the ``days`` before ``as_of`` from what was known before them; score every past customer.

    Saves the fitted model and its area under the ROC curve over held-out customers. Without both outcomes there
    is nothing to learn and every customer gets the share that churned.
    """
    d = _dir(spark, "customer_churn_model", out_dir)
    run = _run_folder(d, "model")
    people = _customers_at(Tables(spark, root), d, as_of - timedelta(days=days), as_of)
    seen = people.groupBy(customer_models.held_out().alias("held"), "churned").agg(F.count(F.lit(1)).alias("n")).collect()
    trained = {row["churned"]: row["n"] for row in seen if not row["held"]}
    held = {row["churned"]: row["n"] for row in seen if row["held"]}
    if len(trained) == 2:
        model = _saved(customer_models.fit_churn(people), f"{run}/pipeline")
        scored = customer_models.churn_probability(model, people)
    else:
        scored = people.withColumn("churn_probability", F.lit(float(True in trained)))
    auc = customer_models.area_under_roc(scored.where(customer_models.held_out())) if len(held) == 2 else None
    _report_metric(spark, run, "holdout_auc", auc, sum(held.values()))
    return spark.read.parquet(ingest.land(scored.select("customer_id", "churned", "churn_probability"), f"{d}/scores"))


def customer_lifetime_value(spark: SparkSession, root: str, out_dir: str | None = None, as_of: datetime = REPORT_AS_OF, days: int = 180) -> DataFrame:
    """Learn what customers spend in the ``days`` before ``as_of`` from what was known before them; predict it for every past customer.

    Saves the fitted model and its rank correlation over held-out customers. With no customer to learn
    from, all predictions are 0.
    """
    d = _dir(spark, "customer_lifetime_value", out_dir)
    run = _run_folder(d, "model")
    people = _customers_at(Tables(spark, root), d, as_of - timedelta(days=days), as_of)
    held = people.where(customer_models.held_out()).count()
    if people.where(~customer_models.held_out()).agg(F.countDistinct("actual_value")).first()[0] > 1:
        model = _saved(customer_models.fit_value(people), f"{run}/pipeline")
        scored = customer_models.predicted_value(model, people)
    else:
        scored = people.withColumn("predicted_value", F.lit(0.0))
    correlation = customer_models.rank_correlation(scored.where(customer_models.held_out())) if held > 1 else None
    _report_metric(spark, run, "holdout_rank_correlation", correlation, held)
    return spark.read.parquet(ingest.land(scored.select("customer_id", "actual_value", "predicted_value"), f"{d}/scores"))


def import_customer_exports(spark: SparkSession, paths: Iterable[str], out_dir: str | None = None) -> DataFrame:
    """Combine customer exports of several shop systems, whose headers differ, and publish them as one table."""
    d = _dir(spark, "import_customer_exports", out_dir)
    tables = [read_customer_export(spark, path) for path in paths]
    return spark.read.parquet(ingest.land(reduce(DataFrame.unionByName, tables), f"{d}/customers"))
