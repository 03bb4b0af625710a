"""Small hand-built input tables, written as a data folder the jobs can read.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.windows import with_partition_clock

LOG_SCHEMA = "partition int, offset bigint, key string, value string, record_ts timestamp"
T0 = datetime(2024, 1, 1)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def customer(cid, name="Cust", segment="Premium", region="North"):
    return cid, {"customerId": cid, "name": name, "email": None, "segment": segment, "region": region,
                 "createdAt": "2023-01-01T00:00:00Z", "dataSource": "FILE_SYSTEM"}


def product(pid, name="Prod", category="Electronics", price=10.0):
    return pid, {"productId": pid, "name": name, "category": category, "price": price, "manufacturer": "M",
                 "createdAt": "2023-01-01T00:00:00Z", "dataSource": "DATABASE"}


def salesperson(sid, name="Rep", city="Paris", country="France"):
    return sid, {"salespersonId": sid, "name": name, "email": None, "city": city, "country": country,
                 "createdAt": "2023-01-01T00:00:00Z", "dataSource": "WEB_SERVICE"}


def sale(sale_id, customer_id, product_id, salesperson_id, quantity=1, total="10.0000", channel="Online",
         unit="10.0000"):
    return sale_id, {"saleId": sale_id, "customerId": customer_id, "productId": product_id,
                     "salespersonId": salesperson_id, "quantity": quantity, "unitPrice": float(unit),
                     "totalAmount": float(total), "saleDate": "2024-01-01T00:00:00Z", "channel": channel,
                     "dataSource": "DATABASE"}


def log_rows(entries, partition=0, start_offset=0):
    """(minutes, (key, value dict or None or raw str)) pairs to log rows in offset order."""
    rows = []
    for i, (minutes, (key, value)) in enumerate(entries):
        text = value if value is None or isinstance(value, str) else json.dumps(value)
        rows.append((partition, start_offset + i, key, text, at(minutes)))
    return rows


class DataFolder:
    """Writes tables into a fresh folder; missing logs are written empty."""

    def __init__(self, spark):
        self.spark = spark
        self.path = tempfile.mkdtemp(prefix="ledgerflow-case-")
        self.written = set()

    def log(self, name, rows):
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(self.path, f"{name}.parquet"))
        self.written.add(name)
        return self

    def table(self, name, rows, schema):
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(self.path, f"{name}.parquet"))
        self.written.add(name)
        return self

    def done(self):
        for name in ("sale_log", "customer_log", "product_log", "salesperson_log"):
            if name not in self.written:
                self.log(name, [])
        return self.path


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def stage_segments(log: DataFrame, dest: str, segments: int) -> list[str]:
    """Write ``log`` in order of arrival under ``dest/segment=<i>`` one segment after another; returns the folders."""
    if segments < 1:
        raise ValueError("segments must be positive")
    lo, hi = log.agg(F.min("record_ts"), F.max("record_ts")).first()
    if lo is None:
        return []
    span = max((hi - lo).total_seconds(), 1e-6)
    clocked = with_partition_clock(log).withColumn("_t", F.greatest("clock_ts", "record_ts"))
    elapsed = F.unix_micros("_t") - F.unix_micros(F.lit(lo))
    seg = F.least(F.floor(elapsed / F.lit(span * 1e6) * F.lit(segments)), F.lit(segments - 1)).cast("int")
    tagged = clocked.withColumn("_segment", seg).drop("_t", "clock_ts")
    folders = []
    for i in range(segments):
        folder = f"{dest}/segment={i:05d}"
        tagged.where(F.col("_segment") == i).drop("_segment").coalesce(1).write.mode("errorifexists").parquet(folder)
        folders.append(folder)
    return folders
