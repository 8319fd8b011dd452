"""Customer models: what counts as history and outcome, and held-out quality on the given orders."""

from __future__ import annotations

import glob
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlens.operators import customer_models
from marketlens.plans import jobs

CUTOFF = datetime(2025, 10, 3)


def test_only_the_past_enters_the_history(spark):
    rows = [(1, datetime(2025, 10, 2, 23, 59), "50"), (1, datetime(2025, 1, 1), None), (1, CUTOFF, "70"), (1, datetime(2026, 1, 1), "9"),
            (2, datetime(2025, 9, 1), "5"), (2, datetime(2025, 12, 1), "-3"), (3, CUTOFF, "8"), (4, datetime(2025, 9, 1), "5"), (None, datetime(2025, 9, 1), "5")]
    orders = spark.createDataFrame([(c, at, amount and Decimal(amount)) for c, at, amount in rows], "customer_id long, order_ts timestamp, total_amount decimal(12,2)")
    returns = spark.createDataFrame([(1, date(2025, 10, 2)), (1, date(2025, 10, 3)), (None, date(2025, 1, 1))], "customer_id long, return_date date")
    past = customer_models.histories(orders, returns, CUTOFF)
    before = orders.where("order_ts < '2025-10-03'")
    assert sorted(map(tuple, past.collect())) == sorted(map(tuple, customer_models.histories(before, returns.where("return_date < '2025-10-03'"), CUTOFF).collect()))
    found = customer_models.with_outcomes(past, orders, CUTOFF, datetime(2026, 1, 1)).select("customer_id", "churned", "actual_value").collect()
    assert sorted(map(tuple, found)) == [(1, False, Decimal("70.00")), (2, False, Decimal("0.00")), (4, True, Decimal("0.00"))]


def test_measures_of_a_perfect_and_a_reversed_order(spark):
    rows = [(bool(i % 2), float(i % 2), float(i), Decimal(i * i)) for i in range(20)]
    scored = spark.createDataFrame(rows, "churned boolean, churn_probability double, predicted_value double, actual_value decimal(22,2)")
    assert customer_models.area_under_roc(scored) == 1.0
    assert customer_models.rank_correlation(scored) == pytest.approx(1.0)
    assert customer_models.rank_correlation(scored.selectExpr("-predicted_value as predicted_value", "actual_value")) == pytest.approx(-1.0)


@pytest.mark.parametrize("job, measure, least", [("customer_churn_model", "holdout_auc", 0.58), ("customer_lifetime_value", "holdout_rank_correlation", 0.2)])
def test_models_beat_chance_on_held_out_customers(spark, data_dir, scratch, job, measure, least):
    scored = getattr(jobs, job)(spark, f"{data_dir}/sf0.1", scratch)
    assert scored.count() == scored.select("customer_id").distinct().count() > 5000
    metrics, = glob.glob(f"{scratch}/model-*/metrics/*.json")
    with open(metrics) as file:
        report = json.load(file)
    assert report["holdout_rows"] >= 1000 and report[measure] >= least
    assert len(PipelineModel.load(glob.glob(f"{scratch}/model-*/pipeline")[0]).stages) >= 3
    value = scored.columns[-1]
    assert scored.where(f"{value} is null or {value} < 0 or isnan({value})").count() == 0
    if job == "customer_lifetime_value":  # the whole is predicted about as well as the parts
        ordinary = scored.where("actual_value < 20000").agg({"actual_value": "avg", value: "avg"}).first()
        assert 0.5 < float(ordinary[1]) / float(ordinary[0]) < 2
    again = {r["customer_id"]: r[value] for r in getattr(jobs, job)(spark, f"{data_dir}/sf0.1", f"{scratch}/again").collect()}
    assert all(again[r["customer_id"]] == pytest.approx(r[value], rel=1e-6) for r in scored.collect())


def test_models_score_in_a_session_with_observed_queries(spark, data_dir, scratch):
    observed = spark.newSession()
    observed.range(3).observe(Observation("rows"), F.count("*")).collect()
    for job in (jobs.customer_churn_model, jobs.fraud_risk_model):
        assert job(observed, f"{data_dir}/sf0.01", f"{scratch}/{job.__name__}").count() > 0
