"""Approximate and learned jobs against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import models as ml
from ledgerflow.plans import sales as sj
from ledgerflow.plans.context import SalesData
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_export_round_trips_to_the_enriched_rows(spark, folder):
    accepted = {(r.partition, r.offset): r for r in SalesData(spark, folder).accepted().collect()}
    exported = sj.export_enriched_log(spark, folder).collect()
    assert len(exported) == len(accepted)
    for rec in exported[:500]:
        value = json.loads(rec.value)
        row = accepted[(rec.partition, rec.offset)]
        assert rec.key == row.sale_id == value["saleId"]
        assert len(value) == 21
        assert value["customerName"] == row.customer_name and value["salespersonCity"] == row.salesperson_city
        assert Decimal(str(value["totalAmount"])) == row.total_amount
        assert value["saleDate"] == row.sale_date.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def test_segment_model_learns_segments_that_follow_buying(spark):
    # Made-up customers: one segment buys much by phone, the other little on the web.
    r = random.Random(1)
    customers, sales = [], []
    for i in range(600):
        large = r.random() < 0.5
        customers.append((f"C{i}", None if i % 10 == 0 else "Enterprise" if large else "Consumer", large))
        for k in range(r.randrange(2, 6)):
            n = r.randrange(20, 60) if large else r.randrange(1, 5)
            sales.append((f"C{i}", f"P{k}", n, Decimal(5), Decimal(5 * n), datetime(2026, 3, 2, 10), "PHONE" if large else "WEB"))
    table = spark.createDataFrame(customers, "customer_id string, segment string, large boolean")
    schema = "customer_id string, product_id string, quantity int, unit_price decimal(19,4), total_amount decimal(19,4), sale_date timestamp, channel string"
    features = ml.customer_features(table, spark.createDataFrame(sales, schema))
    rows = ml.predict_segments(features, seed=3, folds=2).join(table, "customer_id").collect()
    assert len(rows) == 600 and all(x.known_segment == x.segment for x in rows)
    assert sum(x.predicted_segment == ("Enterprise" if x.large else "Consumer") for x in rows) > 570
    # With one segment known, or none, there is nothing to learn.
    one = features.withColumn("segment", F.when(F.col("customer_id") == "C1", "Consumer"))
    assert {x.predicted_segment for x in ml.predict_segments(one).collect()} == {"Consumer"}
    assert {x.predicted_segment for x in ml.predict_segments(one.withColumn("segment", F.lit(None).cast("string"))).collect()} == {None}


def test_forecast_matches_a_least_squares_fit(spark, folder):
    daily = ml.daily_region_revenue(sj.window_sales_by_dimension(spark, folder))
    forecast = {r.customer_region: r for r in ml.forecast_next_day(daily).collect()}
    series = {}
    for r in daily.collect():
        series.setdefault(r.customer_region, {})[r.day] = float(r.revenue)
    last = max(day for by_day in series.values() for day in by_day)
    assert {r.forecast_day for r in forecast.values()} == {last + timedelta(days=1)}
    for region, by_day in series.items():
        days = [min(by_day) + timedelta(days=k) for k in range((last - min(by_day)).days + 1)]
        x = np.array([(day - last).days for day in days], dtype=float)
        y = np.array([by_day.get(day, 0.0) for day in days])
        slope, intercept = np.polyfit(x, y, 1) if len(x) > 1 else (0.0, y[0])
        want = max(intercept + slope, 0.0)
        assert abs(float(forecast[region].forecast_revenue) - want) <= 0.01 + 1e-6 * abs(want)
