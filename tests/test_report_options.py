"""Report parameters beyond the defaults keep the totals they partition."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import geography
from marketlens.sources.tables import Tables


def test_regional_levels_partition_the_same_revenue(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    totals = {}
    for level in ("state", "city", "country"):
        df = geography.regional_performance(t.orders, t.customers, 2025, 2024, level)
        assert df.columns[0] == level
        known = t.customers.where(F.col(level).isNotNull()).select("customer_id")
        want = (t.orders.where(F.col("total_amount") > 0).join(known, "customer_id", "left_semi")
                .agg(F.sum("total_amount")).first()[0])
        totals[level] = (df.agg(F.sum("revenue")).first()[0], want)
    assert all(got == want for got, want in totals.values())
