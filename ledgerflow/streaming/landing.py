"""Streaming ingest of the customer landing folder.

A ``binaryFile`` stream picks up ``customer*.json`` files (any case, not
recursive) oldest first. Each micro-batch parses its files, publishes every
record of a valid file to the customer log keyed by customer_id, records
every rejected file (a bad file never blocks the others), and upserts the
records into the customer table (read it with
:func:`ledgerflow.sources.documents.read_customers`). Spark archives each processed file into
``archive_dir`` (``cleanSource=archive``); rejected files are archived too
and listed in the rejects table, so nothing is retried silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.codec import encode_json_object
from ledgerflow.records import CUSTOMER
from ledgerflow.sources import documents as docs
from ledgerflow.sources import logs


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _files(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.decode("content", "UTF-8").alias("content"),
    )


def keyed_customers(records: DataFrame) -> DataFrame:
    """Customer records as keyed log records (tagged FILE_SYSTEM)."""
    pairs = [(j, F.col(c)) for j, c, _ in CUSTOMER.fields]
    return records.select(F.col("customer_id").alias("key"), encode_json_object(pairs).alias("value"))


def ingest_files(files: DataFrame, name: str, customer_log_dir: str, rejects_dir: str, table_dir: str) -> None:
    """Publish the records of customer files, record the rejected files and upsert the customer table, as batch ``name``."""
    files = files.persist()
    try:
        records = docs.customer_file_records(files, keep=("file_name", "modified_at"))
        logs.publish_once(keyed_customers(records), customer_log_dir, name)
        logs.write_once(docs.customer_file_outcomes(files).where("status = 'rejected'"), rejects_dir, name)
        docs.upsert_customers(docs.filed_customers(records), table_dir, name)
    finally:
        files.unpersist()


def start_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    archive_dir: str,
    customer_log_dir: str,
    rejects_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", docs.CUSTOMER_FILE_GLOB)
        .option("cleanSource", "archive")
        .option("sourceArchiveDir", archive_dir)
        .load(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: ingest_files(_files(df), f"{bid:08d}", customer_log_dir, rejects_dir, table_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    return writer.start()
