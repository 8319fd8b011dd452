"""The hot-key-safe helpers give exactly what the naive single-window versions give."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.quantiles import exact_quantiles
from marketlens.functions.ranking import chunked_running_sum, global_rank, trailing_count


def test_global_rank_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 5)) for i in range(500)]  # many ties in the first key
    df = spark.createDataFrame(rows, "id bigint, f int")
    got = global_rank(df, [F.col("f"), F.col("id")], "r", partitions=7)
    want = df.withColumn("r", F.row_number().over(Window.orderBy("f", "id")))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_chunked_running_sum_matches_window(spark):
    rng = random.Random(5)
    base = datetime(2025, 7, 1)
    # One hot key with most rows, plus a few small keys; equal timestamps included.
    rows = [(k, i, base + timedelta(hours=rng.randint(0, 24 * 20)), rng.randint(-5, 9))
            for i, k in enumerate([1] * 400 + [2] * 30 + [3] * 5)]
    df = spark.createDataFrame(rows, "k int, id bigint, ts timestamp, q int")
    got = chunked_running_sum(df, ["k"], ["ts", "id"], "q", F.to_date("ts"), "before", inclusive=False)
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("q").over(w), F.lit(0)).cast("bigint"))
    assert sorted(got.select("id", "before").collect()) == sorted(want.select("id", "before").collect())


def test_trailing_count_matches_brute_force(spark):
    rng = random.Random(9)
    base = datetime(2025, 3, 1, 23, 0)
    rows = [(rng.choice([1, 1, 1, 2]), i, base + timedelta(minutes=rng.randint(0, 180))) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, id bigint, ts timestamp")
    got = {r["id"]: r["n"] for r in trailing_count(df, "k", "ts", 3_600_000_000, out_col="n").collect()}
    for k, i, ts in rows:
        want = sum(1 for k2, _, t2 in rows if k2 == k and ts - timedelta(hours=1) < t2 <= ts)
        assert got[i] == want


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(11)
    values = [Decimal(rng.randint(0, 5000)) / 100 for _ in range(777)] + [Decimal("12.34")] * 200
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,2)")
    got = exact_quantiles(df, "v", [0.2, 0.4, 0.6, 0.8], accuracy=50)
    want = np.quantile(np.array([float(v) for v in values]), [0.2, 0.4, 0.6, 0.8])
    assert np.allclose([float(g) for g in got], want)


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([], "v int")
    assert exact_quantiles(df, "v", [0.5]) is None
