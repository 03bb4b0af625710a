"""Inputs that sample data rarely holds: text behind a value, odd dates, lagging partitions, ties. All values are made up for the tests."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from ledgerflow.operators.records import validation_summary, with_decoded
from ledgerflow.records import SALE
from ledgerflow.sources.documents import customer_file_outcomes
from ledgerflow.sources.documents import filed_customers, read_customers, upsert_customers

VALUE = '{"saleId":"s","customerId":"c","productId":"p","quantity":1,"unitPrice":1.5,"totalAmount":1.5,"saleDate":%s,"channel":"WEB","dataSource":"DATABASE"}'
LOG = "partition int, offset bigint, key string, value string, record_ts timestamp"


def _log(spark, values):
    return spark.createDataFrame([(0, i, "k", v, datetime(2026, 3, 1)) for i, v in enumerate(values)], LOG)


def test_text_behind_a_value_is_refused(spark):
    one = VALUE % "1"
    rows = with_decoded(_log(spark, [one, f" {one} ", f"{one} junk", one + one, f"{one},{one}", "", "[]"]), SALE).orderBy("offset").collect()
    assert [r.is_valid for r in rows] == [True, True, False, False, False, False, False]


def test_dates_are_iso_or_epoch(spark):
    given = {
        '"2026-03-01T00:00Z"': "2026-03-01 00:00:00",
        '"2026-03-01T02:00:01.1234567+02:00"': "2026-03-01 00:00:01.123456",
        "1772323200.123456789": "2026-03-01 00:00:00.123456",
        '"12:30:00"': None,
        '" 2026-03-01T00:00:00Z"': None,
        '"2026-03-01T00:00:00 Europe/Paris"': None,
    }
    rows = with_decoded(_log(spark, [VALUE % d for d in given]), SALE).orderBy("offset").select(F.col("sale_date").cast("string").alias("d"), "is_valid").collect()
    assert [r.d for r in rows] == list(given.values())
    assert [r.is_valid for r in rows] == [d is not None for d in given.values()]


def test_empty_log_has_a_summary_row(spark):
    rows = validation_summary({"sale": (_log(spark, []), SALE)}).collect()
    assert [tuple(r) for r in rows] == [("sale", 0, 0, 0, 0, 0)]


def test_second_array_rejects_a_file(spark):
    array = '[{"customerId":"c","name":"n","email":"e","segment":"Consumer","region":"Alps","createdAt":"2026-01-01T00:00:00Z"}]'
    files = [("customer_1.json", array), ("customer_2.json", "﻿" + array), ("customer_3.json", array + array), ("customer_4.json", array + " x")]
    table = spark.createDataFrame(files, "file_name string, content string").withColumn("modified_at", F.lit(datetime(2026, 3, 1)))
    found = {r.file_name: (r.status, r.records) for r in customer_file_outcomes(table).collect()}
    assert list(map(found.get, sorted(found))) == [("ingested", 1)] * 2 + [("rejected", 0)] * 2


def test_last_position_wins_among_equal_times(spark, scratch_dir):
    rows = [(f"k{k}", str(p), datetime(2026, 3, 1), "f", p) for k in range(50) for p in (2, 10, 9)]
    table = os.path.join(scratch_dir, "ties")
    schema = "customer_id string, name string, modified_at timestamp, file_name string, position int"
    records = spark.createDataFrame(rows, schema).repartition(5).selectExpr("*", "'' AS email", "'' AS segment", "'' AS region", "modified_at AS created_at")
    upsert_customers(filed_customers(records), table, "a")
    assert [r.name for r in read_customers(spark, table).collect()] == ["10"] * 50
