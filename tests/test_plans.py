"""Physical plans stay JVM-side, avoid pairwise joins and read only needed columns."""

from __future__ import annotations

import os
import re

import pytest

from ledgerflow.operators.models import customer_features
from ledgerflow.plans import ingest, sales
from ledgerflow.plans.context import SalesData
from tests.conftest import data_root


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backlog_counts_read_only_the_flag(spark):
    plan = physical_plan(ingest.backlog_status(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<processed:boolean>" in plan


def test_catalogue_logs_are_broadcast_and_sales_never_are(spark):
    plan = physical_plan(sales.enrich_sales(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("BroadcastHashJoin") == 3
    assert "sale_log.parquet" not in plan.split("BroadcastExchange", 1)[-1].split("BroadcastHashJoin")[0]


def test_aggregates_are_partial_before_the_shuffle(spark):
    plan = physical_plan(sales.top_customers(spark, os.path.join(data_root(), "sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_records_are_typed_before_they_become_columns(spark):
    generators = [line for line in physical_plan(SalesData(spark, os.path.join(data_root(), "sf0.001")).sales()).splitlines() if "Generate" in line]
    assert generators and not any("cast" in line for line in generators)


def test_habits_are_not_kept_per_product(spark):
    data = SalesData(spark, os.path.join(data_root(), "sf0.001"))
    plan = physical_plan(customer_features(data.current("customer"), data.sales()))
    by_product = [line for line in plan.splitlines() if re.search(r"Aggregate\(keys=\[customer_id#\d+, product_id#\d+", line)]
    assert by_product and all("functions=[]" in line for line in by_product)
