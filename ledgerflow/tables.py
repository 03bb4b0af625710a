"""Access to the input tables of a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_LOG = "sale_log"
CUSTOMER_LOG = "customer_log"
PRODUCT_LOG = "product_log"
SALESPERSON_LOG = "salesperson_log"
SALE_OUTBOX = "sale_outbox"
PRODUCT_OUTBOX = "product_outbox"
CUSTOMER_FILES = "customer_files"
SALESPERSON_POLLS = "salesperson_polls"
SALE_ARCHIVE = "sale_archive"
SALESPERSON_POLL_HISTORY = "salesperson_poll_history"

DIMENSION_LOGS = {"customer": CUSTOMER_LOG, "product": PRODUCT_LOG, "salesperson": SALESPERSON_LOG}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# The keyed logs share one layout; reading them with it skips schema inference.
LOG_SCHEMA = "partition int, offset bigint, key string, value string, record_ts timestamp"
LOGS = {SALE_LOG, CUSTOMER_LOG, PRODUCT_LOG, SALESPERSON_LOG}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(LOG_SCHEMA) if name in LOGS else spark.read
    return reader.parquet(table_path(data_dir, name))


# Largest log, in bytes of its files, that is dealt anew to use all cores.
SPREAD_MAX_BYTES = 256 * 1024 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small scan that yields fewer partitions than the cluster has cores.

    A log stored as a few large row groups would otherwise decode on a few
    cores. A larger log is never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size <= SPREAD_MAX_BYTES and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
