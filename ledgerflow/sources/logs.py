"""Keyed logs, and batches of Parquet files that are written once.

A batch lands in its own ``batch=<name>`` folder. One that is there is never
written again, so a job that stopped midway can simply run anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.records import LOG_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_once(df: DataFrame, base_dir: str, batch_name: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as ``base_dir/batch=<batch_name>`` unless it exists; True when written.

    The data is written to a fresh staging folder first and renamed into
    place, so readers never see a half-written batch and no existing file is
    ever overwritten. A staging folder left by a failed attempt is ignored.
    """
    spark = df.sparkSession
    final = f"{base_dir}/batch={batch_name}"
    if path_exists(spark, final):
        return False
    staging = f"{base_dir}/_staging/batch={batch_name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise RuntimeError(f"could not move {staging} into place")
    return True


def batch_names(spark: SparkSession, base_dir: str) -> list[str]:
    """Names of the ``batch=<name>`` folders directly under ``base_dir`` (file-system listing)."""
    if not path_exists(spark, base_dir):
        return []
    fs, p = _fs(spark, base_dir)
    names = []
    for status in fs.listStatus(p):
        leaf = status.getPath().getName()
        if status.isDirectory() and leaf.startswith("batch="):
            names.append(leaf[len("batch="):])
    return names


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All records of a Parquet log."""
    return spark.read.parquet(log_dir).select("partition", "offset", "key", "value", "record_ts")


def publish_once(keyed: DataFrame, log_dir: str, batch_name: str) -> DataFrame:
    """Write ``key`` and ``value`` records, stamped with the time, unless the batch is there; returns the landed records.

    Where a broker carries the logs, it gives partitions and offsets to the records that its connector reads here.
    """
    write_once(keyed.select("key", "value", F.current_timestamp().alias("record_ts")), log_dir, batch_name)
    return keyed.sparkSession.read.parquet(f"{log_dir}/batch={batch_name}")


def log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None, schema: str = LOG_SCHEMA) -> DataFrame:
    """A Parquet log or table, a folder or a single file, as a stream from its beginning."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = _fs(spark, log_dir)
    # A stream takes a single file only by a pattern.
    return reader.parquet(f"{log_dir[:-1]}[{log_dir[-1]}]" if fs.exists(path) and fs.getFileStatus(path).isFile() else log_dir)


def kafka_log_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """A Kafka topic as a streaming keyed log, from the earliest offset by default.

    Needs Spark's Kafka connector on the classpath. The broker's record
    timestamp becomes ``record_ts``.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.selectExpr(
        "CAST(partition AS INT) AS partition",
        "offset",
        "CAST(key AS STRING) AS key",
        "CAST(value AS STRING) AS value",
        "timestamp AS record_ts",
    )
