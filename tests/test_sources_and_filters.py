"""CSV sources, SQL over views, alias standardisation, date cleaning and the page filters."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from marketlens.functions.dates import clean_date_column, clean_date_columns, date_between
from marketlens.functions.filters import PRESETS, Selection, apply_filters
from marketlens.sources.catalog import read_csv, read_customer_export, register_views, run_sql, table_info
from marketlens.sources.tables import Tables


def test_csv_export_reads_with_declared_schema_and_aliases(spark, scratch):
    # Made-up export rows; 'condition' is an alias of condition_received and one date is garbage.
    path = f"{scratch}/returns.csv"
    with open(path, "w") as f:
        f.write("return_id,order_id,return_date,status,condition,refund_amount\n")
        f.write("1,10,2025-01-02,pending,damaged,12.50\n")
        f.write("2,11,not-a-date,approved,,x\n")
    df = read_csv(spark, path, "return_requests")
    rows = {r["return_id"]: r for r in df.collect()}
    assert str(rows[1]["refund_amount"]) == "12.50" and rows[1]["condition_received"] == "damaged"
    assert rows[2]["return_date"] is None and rows[2]["refund_amount"] is None
    assert read_csv(spark, f"{scratch}/missing.csv", "return_requests").count() == 0


def test_csv_columns_take_their_own_name_before_others(spark, scratch):
    for name, header, total in (("a", "order_id,total,order_total", "3.00"), ("b", "order_id,order_total,total_amount", "3.00")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(f"{header}\n1,2.00,3.00\n")
        assert str(read_csv(spark, f"{scratch}/{name}.csv", "web_orders").first()["total_amount"]) == total


def test_sql_over_registered_views(spark, data_dir):
    names = register_views(spark, f"{data_dir}/sf0.001", prefix="t_")
    assert "t_orders" in names and "t_web_orders" in names
    out = run_sql(spark, ["SELECT 1", "SELECT count(*) AS n FROM t_orders WHERE total_amount > :low"], {"low": 0})
    assert out.first()["n"] == Tables(spark, f"{data_dir}/sf0.001").orders.where("total_amount > 0").count()
    info = table_info(spark, f"{data_dir}/sf0.001")
    assert info.where((F.col("table_name") == "payments") & (F.col("column_name") == "risk_factors")).count() == 1


def test_clean_date_column_options(spark):
    # Made-up raw date text: header repeat, empty, null, garbage and one valid value.
    rows = [("order_date",), ("",), (None,), ("garbage",), ("2025-03-04",)]
    df = spark.createDataFrame(rows, "order_date string")
    assert [r[0] for r in clean_date_column(df, "order_date").collect()] == [datetime(2025, 3, 4)]
    kept = clean_date_column(df, "order_date", drop_invalid=False).collect()
    assert sorted(kept, key=lambda r: r[0] is None) == [(datetime(2025, 3, 4),), (None,)]
    between = date_between(clean_date_column(df, "order_date"), "order_date", datetime(2025, 3, 4), datetime(2025, 3, 4))
    assert between.count() == 1


def test_page_filters_join_conditions_by_and(spark):
    df = spark.createDataFrame(
        [(1, "Guest Checkout", 7, datetime(2025, 12, 1), "shipped", "paid"),
         (2, "Ann", 8, datetime(2025, 12, 1), "pending", "paid"),
         (3, None, 9, datetime(2024, 1, 1), "shipped", "paid")],
        "order_id long, customer_name string, customer_id long, order_ts timestamp, status string, payment_status string")
    pick = Selection(preset="last_90_days", facets={"status": ("shipped",)}, search="GUEST")
    got = apply_filters(df, PRESETS["orders"], pick, datetime(2026, 1, 1))
    assert [r["order_id"] for r in got.collect()] == [1]
    assert apply_filters(df, PRESETS["orders"], Selection(), datetime(2026, 1, 1)).count() == 3


def test_list_facets_use_overlap(spark):
    df = spark.createDataFrame([(1, ["Missing Email", "Missing Phone"]), (2, ["Missing Address"])],
                               "customer_id long, issues array<string>")
    pick = Selection(facets={"issues": ("Missing Phone",)})
    assert [r[0] for r in apply_filters(df, PRESETS["customers"], pick, datetime(2026, 1, 1)).collect()] == [1]


def test_clean_date_column_can_keep_empty_dates(spark):
    # Made-up raw date text: empty, garbage and one valid value.
    df = spark.createDataFrame([("",), ("garbage",), ("2025-03-04",)], "order_date string")
    got = clean_date_column(df, "order_date", keep_nulls=True).collect()
    assert sorted(got, key=lambda r: r[0] is None) == [(datetime(2025, 3, 4),), (None,)]


def test_customer_exports_are_read_by_their_headers(spark, scratch):
    # Made-up customers; the export also has a column of zeros named id.
    with open(f"{scratch}/customers.csv", "w") as f:
        f.write('id,cust_id,fullname,Email,extra,date_joined\n0,7," Ann ""A"", Lee\nJr ",,x,2024-02-30\n0,x,Bo, b@c.de ,x,02/29/2024\n')
    rows = sorted((tuple(r) for r in read_customer_export(spark, f"{scratch}/customers.csv").collect()), key=lambda r: r[1])
    assert rows == [(7, 'Ann "A", Lee\nJr', None, None, None, None, None), (None, "Bo", "b@c.de", None, None, date(2024, 2, 29), None)]


def test_several_date_columns_are_cleaned_together(spark):
    rows = [("2025-01-02", "01/03/2025"), ("placed", "shipped"), ("2025-01-02", "soon"), (None, "2025-01-03")]
    df = spark.createDataFrame(rows, "placed string, shipped string")
    assert [tuple(r) for r in clean_date_columns(df, ("placed", "shipped", "returned")).collect()] == [(datetime(2025, 1, 2), datetime(2025, 1, 3))]
    assert clean_date_columns(df, ("placed", "shipped"), drop_invalid=False, keep_nulls=True).count() == 3
