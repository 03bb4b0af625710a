"""Customers' buying sessions, streamed in any order.

A session is a run of a customer's purchases with less than the gap between
neighbours. Two purchases in one slot of that length always belong together, so
each micro-batch only adds up its sales per customer, slot and product. The
slots are joined into sessions when these are read. A late sale can fill the gap
between two sessions, and the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.money import TOTAL_TYPE
from ledgerflow.sources import logs
from ledgerflow.streaming.enrichment import RELEASE, start_on_enriched

GAP_SECONDS = 1800


def session_slots(sales: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sums of sales per customer, slot and product."""
    slot = F.floor(F.unix_micros("sale_date") / F.lit(gap_seconds * 1_000_000)).alias("slot")
    return sales.groupBy("customer_id", slot, "product_id").agg(
        F.min("sale_date").alias("first"),
        F.max("sale_date").alias("last"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def buying_sessions(slots: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per customer and session.

    A customer has at most one row per slot when sessions are told apart, so even
    one with a large share of all sales is ordered in little memory.
    """
    held = slots.groupBy("customer_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = W.partitionBy("customer_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(pause.isNull() | (pause >= gap_seconds * 1_000_000), F.col("first"))
    session = F.last(starts, ignorenulls=True).over(in_order.rowsBetween(W.unboundedPreceding, W.currentRow))
    return (
        slots.join(held.select("customer_id", "slot", session.alias("session_start")), ["customer_id", "slot"])
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("sales").cast("bigint").alias("sales_count"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count_distinct("product_id").alias("distinct_products"),
        )
    )


def start_sessions(spark: SparkSession, enrichment_dir: str, slots_dir: str, checkpoint_dir: str, gap_seconds: int = GAP_SECONDS, max_files_per_trigger: int = 200) -> StreamingQuery:
    """Stream the accepted sales of an enrichment into session slots and stop when all are in. A later start goes on from there."""

    def add(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.col("accepted") & ~F.col("batch").startswith(RELEASE))
        logs.write_once(session_slots(accepted, gap_seconds), slots_dir, str(batch_id))

    return start_on_enriched(spark, enrichment_dir, checkpoint_dir, add, max_files_per_trigger)
