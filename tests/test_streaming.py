"""Streams equal batch: the enrichment and window jobs, live and after a restart."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerflow import tables
from ledgerflow.plans import full_run
from ledgerflow.sources import logs
from ledgerflow.streaming.sessions import buying_sessions, session_slots
from tests.conftest import data_root, normalized


def test_buying_sessions_do_not_depend_on_the_order_of_arrival(spark):
    # Made-up purchases in minutes; 40 joins the first two sessions, 100 begins a new one exactly 30 minutes after 70.
    sales = [("a", 0, "p"), ("a", 60, "q"), ("a", 70, None), ("a", 100, "p"), ("b", 5, "p"), ("a", 40, "p"), ("a", 20, "q"), ("a", 40, "p")]
    rows = [(c, datetime(2026, 3, 2) + timedelta(minutes=m), p, Decimal("1.5"), 2) for c, m, p in sales]
    want = {("a", 0, 70): (6, 9, 12, 2), ("a", 100, 100): (1, 1.5, 2, 1), ("b", 5, 5): (1, 1.5, 2, 1)}
    schema = "customer_id string, sale_date timestamp, product_id string, total_amount decimal(19,4), quantity int"
    for order in (rows, rows[::-1]):
        slots = [session_slots(spark.createDataFrame(order[i::3], schema)) for i in range(3)]
        found = buying_sessions(slots[0].union(slots[1]).union(slots[2])).collect()
        minute = {(r.customer_id, *(int((t - datetime(2026, 3, 2)).total_seconds() // 60) for t in (r.session_start, r.session_end))): r for r in found}
        assert {k: (r.sales_count, r.total_revenue, r.total_quantity, r.distinct_products) for k, r in minute.items()} == want


def test_a_full_run_goes_on_after_a_stop_between_any_two_steps(spark, tmp_path, monkeypatch):
    folder, out = os.path.join(data_root(), "sf0.001"), str(tmp_path)
    want = normalized(full_run.sales_totals_from_sources(spark, folder).collect())
    write, steps = logs.write_once, []

    def write_and_stop(df, base_dir, *rest):
        if write(df, base_dir, *rest):
            steps.append(base_dir)
            raise InterruptedError("made-up failure after a step")
        return False

    monkeypatch.setattr(logs, "write_once", write_and_stop)
    for _ in range(30):
        try:
            found = full_run.sales_totals_from_sources(spark, folder, out)
            break
        except InterruptedError:
            continue
    assert normalized(found.collect()) == want
    assert len(steps) == len(set(steps)) + 1 == 12  # the customer table takes two batches
    pending = tables.read_table(spark, folder, "sale_outbox").where("NOT processed").count()
    assert spark.read.parquet(f"{out}/sales/log").count() == spark.read.parquet(f"{out}/sales/acknowledged").distinct().count() == pending
    enriched = spark.read.parquet(f"{out}/enriched")
    assert enriched.count() == tables.read_table(spark, folder, "sale_outbox").count() and enriched.where("NOT accepted").count() > 0
