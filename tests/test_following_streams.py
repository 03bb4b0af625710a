"""Streams that follow the enrichment or the salesperson service. All names and ids are made up."""

from __future__ import annotations

import json

import pytest

from ledgerflow.streaming import alerts, rosters
from tests.builders import LOG_SCHEMA, at, log_rows, salesperson

HOUR = 60


@pytest.fixture
def logs(spark, tmp_path):
    def add(name, entries, start=0):
        spark.createDataFrame(log_rows(entries, start_offset=start), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    return str(tmp_path), add


def test_assignments_follow_hires_moves_and_returns(spark, tmp_path):
    def poll(i, *people, status=200):
        body = json.dumps([{"salespersonId": p, "name": "N", "city": c, "country": "F"} for p, c in people])
        return i, at(i), "http://service", status, body

    polls = [
        poll(1, ("A", "Paris"), ("B", None)),
        poll(2, ("A", "Paris"), ("B", None), ("C", "Lyon"), ("C", "Nice")),
        poll(3),
        poll(4, ("A", "Lyon"), ("C", "Nice"), status=500),
        poll(5, ("A", "Lyon"), ("C", "Nice")),
        poll(6, ("A", "Paris"), ("B", None)),
    ]
    for part in (polls[3:], polls[:3]):  # in any order
        spark.createDataFrame(part, rosters.POLL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/polls")
        rosters.start_rosters(spark, f"{tmp_path}/polls", f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    found = rosters.assignments(spark.read.parquet(f"{tmp_path}/out/{rosters.ROSTERS}")).collect()
    assert sorted((r.salesperson_id, r.first_poll_id, r.city, r.last_seen, r.polls, r.began, r.ended) for r in found) == [
        ("A", 1, "Paris", at(2), 2, "initial", "moved"),
        ("A", 5, "Lyon", at(5), 1, "moved", "moved"),
        ("A", 6, "Paris", at(6), 1, "moved", "open"),
        ("B", 1, None, at(2), 2, "initial", "left"),
        ("B", 6, None, at(6), 1, "returned", "open"),
        ("C", 2, "Nice", at(5), 2, "hired", "left"),
    ]
    assert [r.poll_id for r in spark.read.parquet(f"{tmp_path}/out/{rosters.FAILED}").collect()] == [4]


def test_alerts_compare_with_the_hours_before(spark):
    counts = [("north", h, 10 + h % 2) for h in range(8)] + [("north", 8, 12), ("north", 8, 1), ("south", 0, 5), ("south", 3, 5)]
    found = alerts.rate_alerts(spark.createDataFrame(counts, "region string, hour bigint, sales bigint"), hours=4).collect()
    assert sorted((r.region, int(r.hour.timestamp()) // 3600, r.sales_count, r.expected_sales, r.deviation, r.kind) for r in found) == [("north", 8, 13, 10.5, 0.5, "high")]
    steady = [("north", h, 7) for h in range(5)] + [("north", 6, 7)]
    found = alerts.rate_alerts(spark.createDataFrame(steady, "region string, hour bigint, sales bigint"), hours=4).collect()
    assert [(int(r.hour.timestamp()) // 3600, r.kind, r.deviation) for r in found] == [(5, "low", 0.0)]
