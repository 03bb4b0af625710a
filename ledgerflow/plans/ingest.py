"""Named batch jobs over the ingest sources: database outboxes, customer files, salesperson polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import dimensions as dims
from ledgerflow.plans.context import SalesData
from ledgerflow.session import fresh_folder, land
from ledgerflow.sources import documents as docs
from ledgerflow.sources import outbox as ob
from ledgerflow.sources.logs import path_exists
from ledgerflow.streaming.landing import ingest_files


def backlog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return ob.backlog_counts({"products": d.table("product_outbox"), "sales": d.table("sale_outbox")})


def _publish_poll(spark: SparkSession, outbox: DataFrame, id_col: str, batch_size: int, out_dir: str | None) -> DataFrame:
    """Publish and acknowledge one poll below ``out_dir`` (a new folder by default); returns the rows that it takes."""
    folder = out_dir or fresh_folder(spark, "poll")
    earlier = f"{folder}/acknowledged"
    acknowledged = spark.read.parquet(earlier) if path_exists(spark, earlier) else None
    taken = ob.next_poll(outbox, id_col, batch_size, acknowledged)
    ob.poll_once(spark, outbox, id_col, f"{folder}/log", earlier, batch_size)
    return taken


def publish_pending_products(
    spark: SparkSession, data_dir: str, batch_size: int = ob.BATCH_SIZE, out_dir: str | None = None
) -> DataFrame:
    """Publish the oldest pending products to a keyed log, acknowledge them, and return them."""
    outbox = SalesData(spark, data_dir).table("product_outbox")
    return ob.as_products(_publish_poll(spark, outbox, "product_id", batch_size, out_dir))


def publish_pending_sales(
    spark: SparkSession, data_dir: str, batch_size: int = ob.BATCH_SIZE, out_dir: str | None = None
) -> DataFrame:
    """Publish the oldest pending sales to a keyed log, acknowledge them, and return them."""
    outbox = SalesData(spark, data_dir).table("sale_outbox")
    return ob.as_sales(_publish_poll(spark, outbox, "sale_id", batch_size, out_dir))


def drain_product_backlog(
    spark: SparkSession, data_dir: str, batch_size: int = ob.BATCH_SIZE, out_dir: str | None = None
) -> DataFrame:
    """Publish and acknowledge every pending product below ``out_dir`` (a new folder by default); one row per poll."""
    outbox, folder = SalesData(spark, data_dir).table("product_outbox"), out_dir or fresh_folder(spark, "product-drain")
    return ob.drain_to_log(spark, outbox, "product_id", f"{folder}/log", f"{folder}/acknowledged", batch_size)


def drain_sale_backlog(
    spark: SparkSession, data_dir: str, batch_size: int = ob.BATCH_SIZE, out_dir: str | None = None
) -> DataFrame:
    """Publish and acknowledge every pending sale below ``out_dir`` (a new folder by default); one row per poll."""
    outbox, folder = SalesData(spark, data_dir).table("sale_outbox"), out_dir or fresh_folder(spark, "sale-drain")
    return ob.drain_to_log(spark, outbox, "sale_id", f"{folder}/log", f"{folder}/acknowledged", batch_size)


def ingest_customer_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the customer files: a keyed log, the rejected files and the customer table below ``out_dir``.

    The folder is a new one by default. Returns the records.
    """
    files, folder = SalesData(spark, data_dir).table("customer_files"), out_dir or fresh_folder(spark, "customer-files")
    ingest_files(files, "00000000", f"{folder}/log", f"{folder}/rejected", f"{folder}/customers")
    return docs.customer_file_records(files)


def customer_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.customer_file_outcomes(SalesData(spark, data_dir).table("customer_files"))


def customer_dimension_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the customers of the landing files into a table of those in the log, below ``out_dir`` (a new folder by default); returns the table."""
    d, folder = SalesData(spark, data_dir), out_dir or fresh_folder(spark, "customers")
    docs.upsert_customers(docs.logged_customers(d.versions("customer")), folder, "log")
    records = docs.customer_file_records(d.table("customer_files"), keep=("file_name", "modified_at"))
    docs.upsert_customers(docs.filed_customers(records), folder, "files")
    return docs.read_customers(spark, folder)


def ingest_salesperson_polls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the service's responses, publish every roster to a keyed log at ``out_dir`` (a new folder by default), return the records."""
    polls = land(SalesData(spark, data_dir).table("salesperson_polls"), "salesperson-responses")
    docs.publish_roster(polls, out_dir or fresh_folder(spark, "salesperson-log"), "00000000")
    return docs.poll_records(polls)


def salesperson_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.poll_outcomes(SalesData(spark, data_dir).table("salesperson_polls"))


def salesperson_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = SalesData(spark, data_dir).table("salesperson_polls")
    ok = docs.poll_outcomes(polls).where("outcome = 'ok'")
    return docs.roster_changes(docs.poll_records(polls), ok)


def stale_dimension_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, customers and salespeople whose published state no longer agrees with their source.

    Products still to be published are left out. Salespeople are compared with
    the last successful poll, and not at all if there is none.
    """
    d = SalesData(spark, data_dir)
    outbox = d.table("product_outbox")
    waiting = outbox.where("NOT processed").select("product_id")
    published = d.current("product").join(waiting, "product_id", "left_anti")
    products = dims.source_differences(
        "product", outbox.where("processed"), published, "product_id", ["name", "category", "price", "manufacturer"]
    )
    records = docs.customer_file_records(d.table("customer_files"), keep=("file_name", "modified_at"))
    merged = docs.live_customers(docs.logged_customers(d.versions("customer")).union(docs.filed_customers(records)))
    customers = dims.source_differences(
        "customer", merged, d.current("customer"), "customer_id", ["name", "email", "segment", "region"]
    )
    polls = d.table("salesperson_polls")
    last = docs.poll_outcomes(polls).where("outcome = 'ok'").agg(F.max_by("poll_id", F.struct("polled_at", "poll_id"))).scalar()
    fields = ["name", "email", "city", "country"]
    roster = docs.poll_records(polls).where(F.col("poll_id") == last).groupBy("salesperson_id")
    roster = roster.agg(F.max_by(F.struct(*fields), "position").alias("_r")).select("salesperson_id", "_r.*")
    salespeople = dims.source_differences(
        "salesperson", roster, d.current("salesperson").where(last.isNotNull()), "salesperson_id", fields
    )
    return products.unionByName(customers).unionByName(salespeople)
