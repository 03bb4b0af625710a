"""Ingest sources: outbox polls and drains, landing-folder files, upserts and the roster service."""

from __future__ import annotations

import json
import os
import tempfile
import time
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.codec import json_array_of_objects_sql
from ledgerflow.sources import documents as docs
from ledgerflow.sources import logs
from ledgerflow.sources import outbox as ob
from ledgerflow.sources import roster_http

PRODUCT_OUTBOX = (
    "product_id string, name string, category string, price decimal(19,4), manufacturer string, "
    "created_at timestamp, updated_at timestamp, processed boolean"
)


def products(spark, pending: int, processed: int = 5):
    t0 = datetime(2025, 1, 1)
    rows = [
        (f"PRD{i:05d}", f"Item {i} ", "audio", Decimal("1.5000"), None, t0 + timedelta(seconds=i // 3), None, False)
        for i in range(pending)
    ] + [
        (f"OLD{i:05d}", "Old", "Books", Decimal("2.0000"), "M", t0, None, True) for i in range(processed)
    ]
    return spark.createDataFrame(rows, PRODUCT_OUTBOX)


def test_polls_drain_150_rows_as_100_50_0_and_retries_publish_once(spark):
    root = tempfile.mkdtemp(prefix="ledgerflow-poll-")
    log_dir, ack_dir = f"{root}/product_log", f"{root}/acks"
    outbox = products(spark, 150)
    assert ob.poll_once(spark, outbox, "product_id", log_dir, ack_dir) == 100
    first = {r.key for r in spark.read.parquet(log_dir).collect()}
    assert first == {f"PRD{i:05d}" for i in range(100)}
    assert ob.poll_once(spark, outbox, "product_id", log_dir, ack_dir) == 50
    assert ob.poll_once(spark, outbox, "product_id", log_dir, ack_dir) == 0
    log = spark.read.parquet(log_dir)
    assert log.count() == 150 and log.select("key").distinct().count() == 150
    acks = spark.read.parquet(ack_dir)
    assert acks.count() == 150
    (status,) = ob.backlog_counts({"products": outbox}, {"products": (acks, "product_id")}).collect()
    assert (status.total_rows, status.pending_rows) == (155, 0)
    value = json.loads(log.where(F.col("key") == "PRD00000").first().value)
    assert value["name"] == "Item 0 " and value["category"] == "audio" and value["dataSource"] == "DATABASE"
    assert value["price"] == 1.5 and value["manufacturer"] is None


def test_poll_retry_after_lost_acknowledgement(spark):
    root = tempfile.mkdtemp(prefix="ledgerflow-poll-")
    log_dir, ack_dir = f"{root}/product_log", f"{root}/acks"
    outbox = products(spark, 30)
    keyed = ob.keyed_products(ob.as_products(ob.next_poll(outbox, "product_id", 20)))
    logs.publish_once(keyed, log_dir, "00000000")  # published, then the job died
    assert ob.poll_once(spark, outbox, "product_id", log_dir, ack_dir, batch_size=20) == 20
    assert ob.poll_once(spark, outbox, "product_id", log_dir, ack_dir, batch_size=20) == 10
    assert spark.read.parquet(log_dir).count() == 30


def test_one_pass_drain_equals_repeated_polls(spark):
    root = tempfile.mkdtemp(prefix="ledgerflow-drain-")
    outbox = products(spark, 250)
    report = ob.drain_to_log(spark, outbox, "product_id", f"{root}/log", f"{root}/acks")
    rows = sorted((r.poll_number, r.rows, r.first_product_id, r.last_product_id) for r in report.collect())
    assert rows == [(1, 100, "PRD00000", "PRD00099"), (2, 100, "PRD00100", "PRD00199"), (3, 50, "PRD00200", "PRD00249")]
    assert {r.key for r in spark.read.parquet(f"{root}/log").collect()} == {f"PRD{i:05d}" for i in range(250)}
    assert ob.next_poll(outbox, "product_id", 100, spark.read.parquet(f"{root}/acks")).count() == 0


def test_backlog_counts_empty_table_gives_zeros(spark):
    empty = spark.createDataFrame([], PRODUCT_OUTBOX)
    rows = {r.entity: (r.total_rows, r.pending_rows) for r in ob.backlog_counts({"products": empty, "sales": products(spark, 3)}).collect()}
    assert rows == {"products": (0, 0), "sales": (8, 3)}


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_landing_folder_reads_customer_files_only_and_isolates_bad_ones(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-landing-")
    # Made-up customer uploads; one is truncated on purpose.
    good = [{"customerId": "C1", "name": " Ann ", "email": None, "segment": "Consumer", "region": "alps",
             "createdAt": "2024-01-01T00:00:00Z"}]
    _write(folder, "customers_1.json", "\ufeff" + json.dumps(good), 1_700_000_000)
    _write(folder, "CUSTOMER_2.JSON", json.dumps([{"customerId": "C2", "createdAt": 1700000000.5}]), 1_700_000_100)
    _write(folder, "customer-bad.json", '[{"customerId": "C3"', 1_700_000_200)
    _write(folder, "sales_export_1.json", "[]", 1_700_000_300)
    _write(folder, "customer_3.json.tmp", "[]", 1_700_000_400)
    files = docs.read_landing_folder(spark, folder)
    assert sorted(r.file_name for r in files.collect()) == ["CUSTOMER_2.JSON", "customer-bad.json", "customers_1.json"]
    outcomes = {r.file_name: (r.status, r.records) for r in docs.customer_file_outcomes(files).collect()}
    assert outcomes == {
        "customers_1.json": ("ingested", 1),
        "CUSTOMER_2.JSON": ("ingested", 1),
        "customer-bad.json": ("rejected", 0),
    }
    records = {r.customer_id: r for r in docs.customer_file_records(files).collect()}
    assert records["C1"].name == " Ann " and records["C1"].region == "alps"
    assert records["C2"].created_at == datetime(2023, 11, 14, 22, 13, 20, 500000)
    assert {r.data_source for r in records.values()} == {"FILE_SYSTEM"}


def test_upserts_add_only_the_customers_that_they_bring(spark):
    table = tempfile.mkdtemp(prefix="ledgerflow-upsert-") + "/customers"
    t, day = datetime(2026, 3, 1), timedelta(days=1)

    def versions(rows):
        """Made-up log versions: key, name, time, deleted."""
        logged = spark.createDataFrame(rows, "key string, name string, record_ts timestamp, is_deleted boolean")
        return docs.logged_customers(logged.selectExpr("*", "'' AS email", "'' AS segment", "'' AS region", "record_ts AS created_at", "0 AS partition", "0L AS offset"))

    docs.upsert_customers(versions([(f"C{i}", f"n{i}", t, False) for i in range(50)]), table, "1")
    before = set(spark.read.parquet(table).inputFiles())
    second = versions([("C1", "renamed", t + day, False), ("C2", "stale", t - day, False), ("C3", None, t + day, True), ("C99", "new", t, False), (None, "no id", t, False)])
    for _ in range(2):
        docs.upsert_customers(second, table, "2")
        rows = {r.customer_id: r.name for r in docs.read_customers(spark, table).collect()}
        assert rows["C1"] == "renamed" and rows["C2"] == "n2" and "C3" not in rows and rows["C99"] == "new"
        assert len(rows) == 50
    assert before < set(spark.read.parquet(table).inputFiles())
    assert spark.read.parquet(f"{table}/batch=2").count() == 4


def test_long_documents_are_read_like_short_ones(spark):
    # Made-up texts; some are broken on purpose.
    good = ["[]", "[{}]", ' [ {"a":"x}y{\\"q"} ,\n{"a":1.50,"b":null}]', '[{"a":{"b":"}"}},{"c":[1,{"d":2}]}]', '[{"a":"é😀\\u00e9"},{"a":"\\\\"},{"a":3},{"a":4}]']
    bad = ['[{"a":1}{"a":2}]', '[{"a":1},]', '[@,{"a":1}]', '[{"a":1}]x', '{"a":1}', '[{"a":1},{"a":1,"a":2}]', "", "   ", None, '[{"a":1},{"a":2}']
    texts = spark.createDataFrame([(t,) for t in good + bad], "t string")
    for size in (0, 20):
        rows = texts.selectExpr("t", f"{json_array_of_objects_sql('t')} AS whole", f"{json_array_of_objects_sql('t', size)} AS cut").collect()
        assert [r.whole for r in rows] == [r.cut for r in rows]
        assert [r.whole is None for r in rows] == [False] * len(good) + [True] * len(bad)


def test_a_customer_file_of_200_mb_gives_all_its_records(spark):
    name = "x" * 150
    one = F.concat(F.lit('{"customerId":"C'), F.col("id"), F.lit(f'","name":"{name}","createdAt":"2026-01-02T03:04:05Z"}}'))
    text = F.concat(F.lit("["), F.array_join(F.collect_list(one), ","), F.lit("]"))
    file = spark.range(1_000_000).coalesce(1).agg(text.alias("content")).selectExpr("'customers.json' AS file_name", "current_timestamp() AS modified_at", "content")
    assert file.selectExpr("octet_length(content) > 200000000").first()[0]
    assert docs.customer_file_outcomes(file).select("status", "records").collect() == [("ingested", 1_000_000)]
    assert docs.customer_file_records(file).agg(F.count_distinct("customer_id"), F.max("position")).first() == (1_000_000, 999_999)


def test_roster_service_polls_land_once(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-roster-")
    # A made-up roster response served from a file.
    roster = [{"salespersonId": "SP1", "name": "A", "email": None, "city": "Paris", "country": "France",
               "createdAt": "2024-01-01T00:00:00Z"}]
    _write(folder, "roster.json", json.dumps(roster), 1_700_000_000)
    ok = roster_http.land_poll(spark, f"file://{folder}/roster.json", f"{folder}/landing", poll_id=1)
    missing = roster_http.land_poll(spark, f"file://{folder}/missing.json", f"{folder}/landing", poll_id=2)
    again = roster_http.land_poll(spark, f"file://{folder}/missing.json", f"{folder}/landing", poll_id=1)
    assert again.first().status_code == 200
    polls = ok.unionByName(missing)
    outcomes = {r.poll_id: (r.outcome, r.records) for r in docs.poll_outcomes(polls).collect()}
    assert outcomes == {1: ("ok", 1), 2: ("timeout", 0)}
    (rec,) = docs.poll_records(polls).collect()
    assert (rec.salesperson_id, rec.city, rec.data_source) == ("SP1", "Paris", "WEB_SERVICE")


def test_polling_goes_on_after_a_restart_and_lands_each_response_once(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-polling-")
    _write(folder, "roster.json", "[]", 1_700_000_000)  # a made-up response served from a file
    landed = 0
    for _ in range(2):
        query = roster_http.start_polling(spark, f"file://{folder}/roster.json", f"{folder}/landing", f"{folder}/progress", every="1 second")
        deadline = time.monotonic() + 90
        while len(logs.batch_names(spark, f"{folder}/landing")) < landed + 2 and time.monotonic() < deadline:
            assert query.exception() is None
            time.sleep(0.2)
        query.stop()
        before, landed = landed, len(logs.batch_names(spark, f"{folder}/landing"))
        assert landed >= before + 2
    polls = spark.read.parquet(f"{folder}/landing")
    assert sorted(r.poll_id for r in polls.collect()) == list(range(landed))
    assert {r.outcome for r in docs.poll_outcomes(polls).collect()} == {"ok"}
