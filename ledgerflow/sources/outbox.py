"""Database outbox polling: pending rows, one poll, a full drain, and backlog counts.

An outbox table has a ``processed`` flag and a ``created_at`` insert time.
A poll takes the ``batch_size`` oldest pending rows by (created_at, id),
publishes them to a keyed log and acknowledges exactly those ids. The
source table is never modified: acknowledgements live in their own table,
and a row is pending when it is unprocessed and not acknowledged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import encode_json_object
from ledgerflow.operators.ordered import position_in_order
from ledgerflow.records import DATABASE, PRODUCT, SALE
from ledgerflow.sources import logs

BATCH_SIZE = 100

PRODUCT_COLUMNS = ["product_id", "name", "category", "price", "manufacturer", "created_at"]
SALE_COLUMNS = [
    "sale_id",
    "customer_id",
    "product_id",
    "salesperson_id",
    "quantity",
    "unit_price",
    "total_amount",
    "sale_date",
    "channel",
]


def read_jdbc_outbox(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read an outbox table over JDBC; with a numeric partition column the scan runs in parallel.

    Filters applied afterwards (``processed = false``) are pushed into the
    database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def pending(outbox: DataFrame, id_col: str, acknowledged: DataFrame | None = None) -> DataFrame:
    """Rows not processed in the source and not yet acknowledged by an earlier poll."""
    rows = outbox.where(~F.col("processed"))
    if acknowledged is not None:
        rows = rows.join(acknowledged.select(F.col(id_col)).distinct(), id_col, "left_anti")
    return rows


def next_poll(
    outbox: DataFrame, id_col: str, batch_size: int = BATCH_SIZE, acknowledged: DataFrame | None = None
) -> DataFrame:
    """The ``batch_size`` oldest pending rows by (created_at, id); a top-k, not a full sort."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    return pending(outbox, id_col, acknowledged).orderBy("created_at", id_col).limit(batch_size)


def as_products(rows: DataFrame) -> DataFrame:
    """Published product records: the catalogue columns unchanged, tagged DATABASE."""
    return rows.select(*PRODUCT_COLUMNS, F.lit(DATABASE).alias("data_source"))


def as_sales(rows: DataFrame) -> DataFrame:
    """Published sale records: the sale columns unchanged (total not recomputed), tagged DATABASE."""
    return rows.select(*SALE_COLUMNS, F.lit(DATABASE).alias("data_source"))


def numbered_polls(
    outbox: DataFrame, id_col: str, batch_size: int = BATCH_SIZE, acknowledged: DataFrame | None = None
) -> DataFrame:
    """Every pending row with the poll that takes it when polls repeat until empty.

    Repeated polls of ``batch_size`` oldest rows partition the pending rows
    by position in (created_at, id) order, so the whole drain is computed in
    one pass: poll = position // size.
    """
    rows = pending(outbox, id_col, acknowledged)
    numbered = position_in_order(rows, ["created_at", id_col], "_pos")
    poll = (F.floor((F.col("_pos") - 1) / F.lit(batch_size)) + 1).cast("bigint")
    return numbered.withColumn("poll_number", poll).drop("_pos")


def drain_report(numbered: DataFrame, id_col: str) -> DataFrame:
    """One row per poll of :func:`numbered_polls`: size, first and last id, time range."""
    prefix = id_col.removesuffix("_id")
    order = F.struct("created_at", id_col)
    return (
        numbered.groupBy("poll_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min_by(id_col, order).alias(f"first_{prefix}_id"),
            F.max_by(id_col, order).alias(f"last_{prefix}_id"),
            F.min("created_at").alias("oldest_created_at"),
            F.max("created_at").alias("newest_created_at"),
        )
    )


def backlog_counts(
    outboxes: dict[str, DataFrame], acknowledged: dict[str, tuple[DataFrame, str]] | None = None
) -> DataFrame:
    """Total and pending rows per outbox; an empty table gives zeros, never a missing row.

    With ``acknowledged`` ({entity: (acknowledgements, id column)}) a row
    acknowledged by an earlier poll no longer counts as pending.
    """
    parts = []
    for name, df in outboxes.items():
        flagged = df.withColumn("_pending", ~F.col("processed"))
        if acknowledged and name in acknowledged:
            acks, id_col = acknowledged[name]
            done = acks.select(F.col(id_col).alias("_acked")).distinct().withColumn("_ack", F.lit(True))
            flagged = flagged.join(done, flagged[id_col] == done["_acked"], "left").withColumn(
                "_pending", F.col("_pending") & F.col("_ack").isNull()
            )
        parts.append(
            flagged.agg(
                F.lit(name).alias("entity"),
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if("_pending").alias("pending_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyed_products(products: DataFrame) -> DataFrame:
    """Products as keyed log records (key product_id, camelCase JSON value)."""
    pairs = [(j, F.col(c)) for j, c, _ in PRODUCT.fields]
    return products.select(F.col("product_id").alias("key"), encode_json_object(pairs).alias("value"))


def keyed_sales(sales: DataFrame) -> DataFrame:
    """Sales as keyed log records (key sale_id, camelCase JSON value)."""
    pairs = [(j, F.col(c)) for j, c, _ in SALE.fields]
    return sales.select(F.col("sale_id").alias("key"), encode_json_object(pairs).alias("value"))


def publish_polls(
    spark: SparkSession,
    keyed: DataFrame,
    id_col: str,
    log_dir: str,
    ack_dir: str,
    batch_name: str,
) -> DataFrame:
    """Land keyed records once under ``batch_name``, then acknowledge from the landed copy.

    A retried call finds the landed batch and only re-derives the
    acknowledgements from it, so a crash between publish and acknowledge
    never publishes a row twice.
    """
    landed = logs.publish_once(keyed, log_dir, batch_name)
    logs.write_once(landed.select(F.col("key").alias(id_col)), ack_dir, batch_name)
    return spark.read.parquet(f"{ack_dir}/batch={batch_name}")


def poll_once(
    spark: SparkSession,
    outbox: DataFrame,
    id_col: str,
    log_dir: str,
    ack_dir: str,
    batch_size: int = BATCH_SIZE,
) -> int:
    """One database poll: publish the oldest pending rows, acknowledge them; returns the row count.

    ``id_col`` is 'product_id' or 'sale_id'. Polls are numbered by the
    acknowledgement batches already written; a poll retried after a failure
    reuses its number, finds its landed records and only acknowledges them.
    An empty poll writes nothing.
    """
    project, encode = (as_products, keyed_products) if id_col == "product_id" else (as_sales, keyed_sales)
    acknowledged = spark.read.parquet(ack_dir) if logs.path_exists(spark, ack_dir) else None
    done = len(logs.batch_names(spark, ack_dir))
    batch_name = f"{done:08d}"
    keyed = encode(project(next_poll(outbox, id_col, batch_size, acknowledged)))
    if not logs.path_exists(spark, f"{log_dir}/batch={batch_name}") and keyed.isEmpty():
        return 0
    return publish_polls(spark, keyed, id_col, log_dir, ack_dir, batch_name).count()


def drain_to_log(
    spark: SparkSession,
    outbox: DataFrame,
    id_col: str,
    log_dir: str,
    ack_dir: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Publish every pending row in one job, as the sequence of polls would; returns the drain report.

    The drain lands once as a single batch and is acknowledged from the landed copy.
    """
    project, encode = (as_products, keyed_products) if id_col == "product_id" else (as_sales, keyed_sales)
    acknowledged = spark.read.parquet(ack_dir) if logs.path_exists(spark, ack_dir) else None
    numbered = numbered_polls(outbox, id_col, batch_size, acknowledged)
    keyed = encode(project(numbered))
    batch_name = f"{len(logs.batch_names(spark, ack_dir)):08d}"
    if logs.path_exists(spark, f"{log_dir}/batch={batch_name}") or not keyed.isEmpty():
        publish_polls(spark, keyed, id_col, log_dir, ack_dir, batch_name)
    return drain_report(numbered, id_col)
