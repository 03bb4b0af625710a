"""Side effects of the jobs: published logs, archived files, released dead letters."""

from __future__ import annotations

import json
import os
import tempfile

from ledgerflow import tables
from ledgerflow.operators.reports import publish_enriched
from ledgerflow.plans import sales as sj
from ledgerflow.plans.context import SalesData
from ledgerflow.sources import documents as docs
from ledgerflow.streaming.landing import start_landing_ingest
from ledgerflow.plans.ingest import drain_sale_backlog, publish_pending_sales
from tests.conftest import data_root


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_landing_stream_publishes_archives_and_records_rejects(spark):
    root = tempfile.mkdtemp(prefix="ledgerflow-landing-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    # Made-up customer uploads; the second one is truncated on purpose.
    first = [{"customerId": "C1", "name": "Ann", "email": None, "segment": "Consumer", "region": "Alps",
              "createdAt": "2024-01-01T00:00:00Z"},
             {"customerId": "C1", "name": "Ann B", "email": None, "segment": "Consumer", "region": "Alps",
              "createdAt": "2024-01-01T00:00:00Z"}]
    _write(landing, "customers_1.json", json.dumps(first), 1_700_000_000)
    _write(landing, "customers_2.json", '[{"customerId": "C2"', 1_700_000_100)
    _write(landing, "sales_export_1.json", "[]", 1_700_000_200)
    q = start_landing_ingest(
        spark, landing, f"{root}/archive", f"{root}/customer_log", f"{root}/rejects", f"{root}/customers",
        f"{root}/ckpt",
    )
    q.awaitTermination()
    log = spark.read.parquet(f"{root}/customer_log").collect()
    assert sorted(json.loads(r.value)["name"] for r in log) == ["Ann", "Ann B"] and {r.key for r in log} == {"C1"}
    assert {json.loads(r.value)["dataSource"] for r in log} == {"FILE_SYSTEM"}
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert [r.file_name for r in rejects] == ["customers_2.json"]
    table = docs.read_customers(spark, f"{root}/customers").collect()
    assert [(r.customer_id, r.name) for r in table] == [("C1", "Ann B")]
    assert os.path.exists(os.path.join(landing, "sales_export_1.json"))


def test_roster_records_are_republished_on_every_poll(spark):
    folder = os.path.join(data_root(), "sf0.001")
    polls = tables.read_table(spark, folder, "salesperson_polls")
    log_dir = tempfile.mkdtemp(prefix="ledgerflow-roster-log-") + "/log"
    landed = docs.publish_roster(polls, log_dir, "00000001")
    again = docs.publish_roster(polls, log_dir, "00000001")
    expected = docs.poll_records(polls).count()
    assert landed.count() == again.count() == expected == spark.read.parquet(log_dir).count()


def test_exported_log_holds_every_accepted_sale_once(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    accepted = SalesData(spark, folder).accepted()
    out = publish_enriched(accepted, str(tmp_path / "enriched_log"), "00000000")
    publish_enriched(accepted, str(tmp_path / "enriched_log"), "00000000")
    log = spark.read.parquet(str(tmp_path / "enriched_log"))
    assert log.count() == out.count() == accepted.count()


def test_pending_sales_are_published_and_acknowledged_once(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = os.path.join(scratch_dir, "two-polls")
    polls = [{r.sale_id for r in publish_pending_sales(spark, data_dir, 20, folder).collect()} for _ in range(2)]
    assert [len(p) for p in polls] == [20, 20] and not polls[0] & polls[1]
    published = [r.key for r in spark.read.parquet(f"{folder}/log").select("key").collect()]
    acknowledged = [r.sale_id for r in spark.read.parquet(f"{folder}/acknowledged").collect()]
    assert sorted(published) == sorted(acknowledged) == sorted(polls[0] | polls[1])


def test_drained_sales_are_published_and_acknowledged_once(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    folder = os.path.join(scratch_dir, "drain")
    report = drain_sale_backlog(spark, data_dir, out_dir=folder)
    pending = sorted(r.sale_id for r in tables.read_table(spark, data_dir, "sale_outbox").where("NOT processed").collect())
    assert sorted(r.key for r in spark.read.parquet(f"{folder}/log").select("key").collect()) == pending
    assert sorted(r.sale_id for r in spark.read.parquet(f"{folder}/acknowledged").collect()) == pending
    assert sum(r.rows for r in report.collect()) == len(pending)


def test_window_totals_are_exported_to_three_logs(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "odd")
    folder = os.path.join(scratch_dir, "window-logs")
    records = sj.export_window_totals(spark, data_dir, folder).collect()
    totals = {"sales-aggregation": sj.window_sales_by_dimension, "city-aggregation": sj.window_sales_by_city, "salesperson-aggregation": sj.window_sales_by_salesperson}
    for log, job in totals.items():
        rows, values = job(spark, data_dir).collect(), [json.loads(r.value) for r in records if r.log == log]
        assert len(values) == len(rows) == spark.read.parquet(f"{folder}/{log}").count()
        assert sum(v["totalQuantity"] for v in values) == sum(r.total_quantity for r in rows)
    city = next(r for r in records if r.log == "city-aggregation")
    value = json.loads(city.value)
    assert city.key == f"{value['city']}|{value['country']}" and set(value) == {"city", "country", "salesCount", "totalRevenue", "totalQuantity"}
