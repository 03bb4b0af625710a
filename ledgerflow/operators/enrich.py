"""Sale enrichment: as-of lookups of the three dimensions and accept/reject routing.

A sale is accepted when both its customer name and product name are known
at its arrival; a matched customer or product with a null name is still
rejected, and an unknown salesperson does not reject a sale. Rejected sales
form the dead-letter output with the same schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.frames import select_columns
from ledgerflow.operators.asof import as_of_lookup, snapshot_lookup
from ledgerflow.operators.dimensions import with_validity

CUSTOMER_ATTRS = {
    "name": "customer_name",
    "segment": "customer_segment",
    "region": "customer_region",
    "data_source": "customer_data_source",
}
PRODUCT_ATTRS = {
    "name": "product_name",
    "category": "product_category",
    "data_source": "product_data_source",
    "price": "product_price",
}
SALESPERSON_ATTRS = {
    "name": "salesperson_name",
    "city": "salesperson_city",
    "country": "salesperson_country",
    "data_source": "salesperson_data_source",
}

ENRICHED_COLUMNS = [
    "partition",
    "offset",
    "record_ts",
    "sale_id",
    "customer_id",
    "product_id",
    "salesperson_id",
    "quantity",
    "unit_price",
    "total_amount",
    "sale_date",
    "channel",
    "sale_data_source",
    "customer_name",
    "customer_segment",
    "customer_region",
    "customer_data_source",
    "product_name",
    "product_category",
    "product_data_source",
    "salesperson_name",
    "salesperson_city",
    "salesperson_country",
    "salesperson_data_source",
    "accepted",
]

# Lookup outcome columns kept next to the enriched record for diagnostics.
MATCH_COLUMNS = ["customer_matched", "product_matched", "salesperson_matched", "product_price"]


@dataclass(frozen=True)
class JoinPlan:
    """Per-dimension join choices; see :mod:`ledgerflow.operators.asof`."""

    broadcast_customers: bool = False
    broadcast_products: bool = True
    broadcast_salespeople: bool = True
    hot_customers: DataFrame | None = None


def accepted_flag():
    return F.col("customer_name").isNotNull() & F.col("product_name").isNotNull()


def enrich_as_of(
    sales: DataFrame,
    customer_versions: DataFrame,
    product_versions: DataFrame,
    salesperson_versions: DataFrame,
    plan: JoinPlan = JoinPlan(),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Enriched sales (``ENRICHED_COLUMNS``, ``MATCH_COLUMNS`` and ``keep``), one row per decoded sale.

    Each sale sees, per dimension, the version with the greatest
    (record_ts, partition, offset) at or before its own record_ts; later
    versions never revise it.
    """
    s = with_products(sales.withColumnRenamed("data_source", "sale_data_source"), product_versions, plan)
    s = as_of_lookup(
        s,
        "salesperson_id",
        with_validity(salesperson_versions, sliced=not plan.broadcast_salespeople),
        SALESPERSON_ATTRS,
        "salesperson_matched",
        broadcast=plan.broadcast_salespeople,
    )
    s = as_of_lookup(
        s,
        "customer_id",
        with_validity(customer_versions, sliced=not plan.broadcast_customers),
        CUSTOMER_ATTRS,
        "customer_matched",
        broadcast=plan.broadcast_customers,
        hot_keys=plan.hot_customers,
    )
    return select_columns(s.withColumn("accepted", accepted_flag()), *ENRICHED_COLUMNS, *MATCH_COLUMNS, *keep)


OUTBOX_ENRICHED_COLUMNS = [
    "sale_id",
    "customer_id",
    "product_id",
    "salesperson_id",
    "quantity",
    "unit_price",
    "total_amount",
    "sale_date",
    "channel",
    "created_at",
    "customer_name",
    "customer_segment",
    "customer_region",
    "product_name",
    "product_category",
    "salesperson_name",
    "salesperson_city",
    "salesperson_country",
    "accepted",
]


def enrich_snapshot(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    salespeople: DataFrame,
    plan: JoinPlan = JoinPlan(),
) -> DataFrame:
    """Backfill enrichment of outbox sales against current dimension tables (no time)."""
    s = snapshot_lookup(
        sales,
        "product_id",
        products,
        "product_id",
        {"name": "product_name", "category": "product_category"},
        broadcast=plan.broadcast_products,
    )
    s = snapshot_lookup(
        s,
        "salesperson_id",
        salespeople,
        "salesperson_id",
        {"name": "salesperson_name", "city": "salesperson_city", "country": "salesperson_country"},
        broadcast=plan.broadcast_salespeople,
    )
    s = snapshot_lookup(
        s,
        "customer_id",
        customers,
        "customer_id",
        {"name": "customer_name", "segment": "customer_segment", "region": "customer_region"},
        broadcast=plan.broadcast_customers,
        hot_keys=plan.hot_customers,
    )
    return s.withColumn("accepted", accepted_flag()).select(*OUTBOX_ENRICHED_COLUMNS)


def dead_letter_causes(rejected: DataFrame) -> DataFrame:
    """Counts of dead letters by missing customer name, product name or both."""
    cause = (
        F.when(F.col("customer_name").isNull() & F.col("product_name").isNull(), "both")
        .when(F.col("customer_name").isNull(), "customer")
        .otherwise("product")
    )
    return (
        rejected.withColumn("cause", cause)
        .groupBy("cause")
        .agg(F.count(F.lit(1)).alias("sales_count"), F.count_distinct("sale_id").alias("distinct_sales"))
    )


RETRIED_COLUMNS = [
    "partition",
    "offset",
    "sale_id",
    "customer_name",
    "customer_segment",
    "customer_region",
    "product_name",
    "product_category",
    "salesperson_name",
    "salesperson_city",
    "salesperson_country",
]


def retry_dead_letters(
    rejected: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    salespeople: DataFrame,
    plan: JoinPlan = JoinPlan(),
) -> DataFrame:
    """Dead letters that resolve against the final dimension tables, with their new attributes."""
    base = rejected.select("partition", "offset", "sale_id", "customer_id", "product_id", "salesperson_id")
    s = snapshot_lookup(
        base,
        "product_id",
        products,
        "product_id",
        {"name": "product_name", "category": "product_category"},
        broadcast=plan.broadcast_products,
    )
    s = snapshot_lookup(
        s,
        "salesperson_id",
        salespeople,
        "salesperson_id",
        {"name": "salesperson_name", "city": "salesperson_city", "country": "salesperson_country"},
        broadcast=plan.broadcast_salespeople,
    )
    s = snapshot_lookup(
        s,
        "customer_id",
        customers,
        "customer_id",
        {"name": "customer_name", "segment": "customer_segment", "region": "customer_region"},
        broadcast=plan.broadcast_customers,
        hot_keys=plan.hot_customers,
    )
    return s.where(accepted_flag()).select(*RETRIED_COLUMNS)


def unmatched_keys(enriched: DataFrame) -> DataFrame:
    """Per dimension, non-null ids that found no live version on arrival, with counts."""
    per_dim = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("dimension"),
                    F.col(f"{d}_id").alias("key"),
                    F.col(f"{d}_matched").alias("matched"),
                )
                for d in ("customer", "product", "salesperson")
            ]
        )
    )
    return (
        enriched.select(per_dim.alias("_u"), "record_ts")
        .select("_u.*", "record_ts")
        .where(F.col("key").isNotNull() & ~F.col("matched"))
        .groupBy("dimension", "key")
        .agg(F.count(F.lit(1)).alias("sales_count"), F.min("record_ts").alias("first_record_ts"))
    )


def with_products(sales: DataFrame, product_versions: DataFrame, plan: JoinPlan) -> DataFrame:
    """Sales with the attributes of the product version current at their arrival."""
    return as_of_lookup(
        sales,
        "product_id",
        with_validity(product_versions, sliced=not plan.broadcast_products),
        PRODUCT_ATTRS,
        "product_matched",
        broadcast=plan.broadcast_products,
    )


def price_mismatches(enriched: DataFrame) -> DataFrame:
    """Sales whose unit price differs from the catalogue price visible at their arrival."""
    return enriched.where(
        F.col("product_price").isNotNull()
        & F.col("unit_price").isNotNull()
        & (F.col("unit_price") != F.col("product_price"))
    ).select(
        "partition",
        "offset",
        "sale_id",
        "product_id",
        "unit_price",
        F.col("product_price").alias("catalogue_price"),
        (F.col("unit_price") - F.col("product_price")).cast("decimal(19,4)").alias("difference"),
    )


def without_location(enriched: DataFrame) -> DataFrame:
    """Accepted sales left out of city totals, with the reason."""
    reason = (
        F.when(F.col("salesperson_id").isNull(), "no_salesperson")
        .when(~F.col("salesperson_matched"), "unknown_salesperson")
        .otherwise("no_location")
    )
    return enriched.where(
        F.col("accepted") & (F.col("salesperson_city").isNull() | F.col("salesperson_country").isNull())
    ).select("partition", "offset", "sale_id", "salesperson_id", reason.alias("reason"))
