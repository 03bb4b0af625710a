"""The whole job as one run: four sources in, window totals out.

Each step lands its output once below the run's folder. A run that stopped
between or within steps is started again with the same folder and name: it finds
what has landed and does only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import enrich as en
from ledgerflow.operators.windows import totals_by_all_groupings
from ledgerflow.plans.context import SalesData
from ledgerflow.session import fresh_folder
from ledgerflow.sources import documents as docs
from ledgerflow.sources import logs
from ledgerflow.sources import outbox as ob
from ledgerflow.streaming.landing import ingest_files


def _publish_pending(outbox: DataFrame, id_col: str, folder: str, run: str) -> None:
    """Publish every pending row of an outbox and acknowledge exactly what landed."""
    spark, acknowledged = outbox.sparkSession, f"{folder}/acknowledged"
    earlier = spark.read.parquet(acknowledged) if logs.path_exists(spark, acknowledged) else None
    rows = ob.pending(outbox, id_col, earlier)
    keyed = ob.keyed_products(ob.as_products(rows)) if id_col == "product_id" else ob.keyed_sales(ob.as_sales(rows))
    ob.publish_polls(spark, keyed, id_col, f"{folder}/log", acknowledged, run)


def _roster(polls: DataFrame) -> DataFrame:
    """The salespeople of the last successful poll; of an id listed twice, the last entry."""
    last = docs.poll_outcomes(polls).where("outcome = 'ok'").agg(F.max_by("poll_id", F.struct("polled_at", "poll_id"))).scalar()
    people = docs.poll_records(polls).where(F.col("poll_id") == last).groupBy("salesperson_id")
    return people.agg(F.max_by(F.struct("name", "city", "country"), "position").alias("_r")).select("salesperson_id", "_r.*")


def sales_totals_from_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None, run: str = "1") -> DataFrame:
    """Take in the outboxes, customer files and salesperson polls, enrich every sale of the outbox and total the accepted ones.

    Returns 5-minute totals on ``sale_date`` by region, segment, category, channel,
    salesperson and city. ``out_dir`` (a new folder by default) then holds the published
    logs, acknowledgements, rejected files, failed polls, the customer table, the
    enriched sales (``accepted=true``) with the dead letters (``accepted=false``), and the totals.
    """
    d, out = SalesData(spark, data_dir), out_dir or fresh_folder(spark, "full-run")
    products, sales, polls = d.table("product_outbox"), d.table("sale_outbox"), d.table("salesperson_polls")
    _publish_pending(products, "product_id", f"{out}/products", run)
    _publish_pending(sales, "sale_id", f"{out}/sales", run)
    docs.upsert_customers(docs.logged_customers(d.versions("customer")), f"{out}/customers/table", f"{run}-log")
    ingest_files(d.table("customer_files"), run, f"{out}/customers/log", f"{out}/customers/rejected_files", f"{out}/customers/table")
    docs.publish_roster(polls, f"{out}/salespeople/log", run)
    logs.write_once(docs.poll_outcomes(polls).where("outcome <> 'ok'"), f"{out}/salespeople/failed_polls", run)
    customers = docs.read_customers(spark, f"{out}/customers/table")
    enriched = en.enrich_snapshot(sales.drop("processed"), customers, products, _roster(polls), d.join_plan)
    logs.write_once(enriched, f"{out}/enriched", run, ("accepted",))
    landed = spark.read.schema(enriched.schema).parquet(f"{out}/enriched/batch={run}")
    logs.write_once(totals_by_all_groupings(landed.where("accepted")), f"{out}/totals", run)
    return spark.read.parquet(f"{out}/totals/batch={run}")
