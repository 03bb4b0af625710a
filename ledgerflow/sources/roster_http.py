"""Polling the salesperson service over HTTP with a Python data source.

``spark.read.format("salesperson_roster").option("urls", ...)`` issues one
GET per URL, one URL per partition, and returns the raw response: url,
polled_at, status_code (null on timeout or connection failure) and body
(null when nothing was read). Responses are landed once with
:func:`land_poll` and parsed from the landed copy, because a service can
answer differently when asked twice.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition, SimpleDataSourceStreamReader
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.logs import write_once

RESPONSE_SCHEMA = "url string, polled_at timestamp, status_code int, body string"


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class _RosterReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = [u.strip() for u in options.get("urls", "").split(",") if u.strip()]
        self.timeout = float(options.get("timeout", "5"))

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition):
        polled_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            with urllib.request.urlopen(partition.url, timeout=self.timeout) as resp:
                status = getattr(resp, "status", None) or 200
                try:
                    raw = resp.read()
                except http.client.IncompleteRead as cut:  # lands as it came, and is no valid roster
                    raw = cut.partial
                body = raw.decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            status, body = None, None
        yield (partition.url, polled_at, status, body)


class _RosterStream(SimpleDataSourceStreamReader):
    """Asks every URL once per micro-batch. The offset counts the polls."""

    def __init__(self, options: dict[str, str]):
        self.reader = _RosterReader(options)

    def initialOffset(self):
        return {"polls": 0}

    def read(self, start):
        end = {"polls": start["polls"] + 1}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        # A poll that has to be repeated has not landed, so the service's answer of today will do.
        return iter([row for part in self.reader.partitions() for row in self.reader.read(part)])


class RosterDataSource(DataSource):
    """Batch and streaming source of raw salesperson-service responses."""

    @classmethod
    def name(cls) -> str:
        return "salesperson_roster"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return _RosterReader(self.options)

    def simpleStreamReader(self, schema):
        return _RosterStream(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(RosterDataSource)


def land_poll(spark: SparkSession, url: str, landing_dir: str, poll_id: int, timeout: float = 5.0) -> DataFrame:
    """Poll the service once and land the raw response as poll ``poll_id``; returns the landed row.

    A poll id that is already landed is not polled again. The landed rows
    have the layout of a polls table: poll_id, polled_at, url, status_code, body.
    """
    register(spark)
    responses = (
        spark.read.format("salesperson_roster")
        .option("urls", url)
        .option("timeout", str(timeout))
        .load()
        .select(F.lit(poll_id).cast("bigint").alias("poll_id"), "polled_at", "url", "status_code", "body")
    )
    write_once(responses, landing_dir, str(poll_id))
    return spark.read.parquet(f"{landing_dir}/batch={poll_id}").drop("batch")


def start_polling(spark: SparkSession, url: str, landing_dir: str, checkpoint_dir: str, every: str = "10 seconds", timeout: float = 5.0) -> StreamingQuery:
    """Poll the service again and again and land each response once, as the polls table's rows.

    A restart goes on with the next poll. One that stopped before its response had
    landed is asked again; one that has landed is not.
    """
    register(spark)

    def land(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.select(F.lit(batch_id).cast("bigint").alias("poll_id"), "polled_at", "url", "status_code", "body"), landing_dir, str(batch_id))

    stream = spark.readStream.format("salesperson_roster").option("urls", url).option("timeout", str(timeout)).load()
    return stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir).trigger(processingTime=every).start()
