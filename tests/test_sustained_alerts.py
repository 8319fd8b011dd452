"""Alerts that need a bad spell, on readings worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from marketlens.operators.sustained import SustainedRule, error_rate_readings, sustained_alerts

START = datetime(2025, 5, 1, 12)


def minutes(n):
    return START + timedelta(minutes=n)


def alerts(spark, values, rule, limit=85.0):
    readings = spark.createDataFrame([("cpu", minutes(at), value, limit) for at, value in values], "subject string, at timestamp, value double, limit double")
    return sorted(tuple(r)[2:] for r in sustained_alerts(readings, rule).collect())


def test_above_85_for_five_minutes(spark):
    values = [(0, 90.0), (2, 91.0), (4, 99.0), (6, 85.0), (8, 86.0), (10, 87.0), (13, 88.0), (15, 86.5), (16, None), (17, 95.0), (23, 95.0)]
    # The first spell lasts 4 minutes; the reading of exactly 85 ends it. The last one is still going on.
    assert alerts(spark, values, SustainedRule("hot", lasting=timedelta(minutes=5))) == [
        (minutes(8), minutes(13), minutes(15), minutes(16), 4, 88.0), (minutes(17), minutes(23), minutes(23), None, 2, 95.0)]


def test_below_a_minimum_for_three_readings(spark):
    values = [(0, 4.0), (1, 3.0), (2, 5.0), (3, 4.0), (4, 1.0), (5, 2.0), (6, 3.0), (7, 5.0)]
    assert alerts(spark, values, SustainedRule("low", below=True, readings=3), limit=5.0) == [(minutes(3), minutes(5), minutes(6), minutes(7), 4, 1.0)]


def test_hours_without_payments_are_good(spark):
    rows = [(START, "failed"), (START + timedelta(hours=1), "failed"), (START + timedelta(hours=3), "failed"), (None, "failed")]
    readings = error_rate_readings(spark.createDataFrame(rows, "payment_date timestamp, status string"))
    assert [r["value"] for r in readings.orderBy("at").collect()] == [100.0, 100.0, 0.0, 100.0]
    assert sustained_alerts(readings, SustainedRule("error_rate", readings=3)).count() == 0
    assert sustained_alerts(readings, SustainedRule("error_rate", readings=2)).count() == 1
