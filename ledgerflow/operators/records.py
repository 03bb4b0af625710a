"""Keyed-log records: strict decoding, quarantine, validation counts and resend handling.

A keyed log has ``partition int, offset bigint, key string, value string,
record_ts timestamp``. ``(partition, offset)`` identifies a record; arrival
order is ``(record_ts, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.frames import quoted, select_columns, select_sql
from ledgerflow.functions.codec import RecordSpec, json_object_fields_sql, typed_struct_sql, validity_sql
from ledgerflow.records import SALE

LOG_COLUMNS = ["partition", "offset", "key", "value", "record_ts"]
LOG_SCHEMA = "partition int, offset bigint, key string, value string, record_ts timestamp"
ARRIVAL = ["record_ts", "partition", "offset"]


def arrival_order():
    """Struct that orders records by arrival: (record_ts, partition, offset)."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def with_decoded(log: DataFrame, spec: RecordSpec) -> DataFrame:
    """Every record with ``is_tombstone``, ``is_valid`` and the typed fields of ``spec``.

    Tombstones (null value) are neither valid nor invalid.
    """
    # Each value is parsed once into a field map and typed as one struct. Its
    # columns then come out of a one-row generator: a later filter on them cannot
    # be pushed beneath it, which would otherwise inline the parse into every
    # predicate. Typing inside the generator would take several times as long.
    parsed = select_sql(log, LOG_COLUMNS, f"{json_object_fields_sql('value')} AS _fields")
    typed = select_sql(parsed, LOG_COLUMNS, f"{typed_struct_sql('_fields', spec)} AS _typed")
    generated = select_sql(typed, LOG_COLUMNS, "inline(array(_typed))")
    return select_sql(
        generated,
        LOG_COLUMNS,
        "value IS NULL AS is_tombstone",
        f"value IS NOT NULL AND {validity_sql(spec)} AS is_valid",
        *[quoted(c) for c in spec.columns],
    )


SALE_COLUMNS = ["partition", "offset", "record_ts"] + SALE.columns


def decode_sales(sale_log: DataFrame) -> DataFrame:
    """One typed row per strictly valid sale record, resent copies included."""
    return select_columns(with_decoded(sale_log, SALE).where("is_valid"), *SALE_COLUMNS)


def quarantined_records(log: DataFrame, spec: RecordSpec) -> DataFrame:
    """Records that are neither tombstones nor strictly valid, with their raw value."""
    return (
        with_decoded(log, spec)
        .where(~F.col("is_tombstone") & ~F.col("is_valid"))
        .select("partition", "offset", "record_ts", "key", "value")
    )


def validation_summary(logs: dict[str, tuple[DataFrame, RecordSpec]]) -> DataFrame:
    """Per log: records, tombstones, valid, invalid and distinct keys.

    All logs are unioned and aggregated in one pass; the distinct key count is
    planned as a two-stage aggregate, so a hot key is pre-merged map-side.
    """
    parts = [
        with_decoded(df, spec).select(F.lit(name).alias("log"), "key", "is_tombstone", "is_valid")
        for name, (df, spec) in logs.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = (
        union.groupBy("log")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if("is_tombstone").alias("tombstones"),
            F.count_if("is_valid").alias("valid"),
            F.count_distinct("key").alias("distinct_keys"),
        )
        .select(
            "log",
            "records",
            "tombstones",
            "valid",
            (F.col("records") - F.col("tombstones") - F.col("valid")).alias("invalid"),
            "distinct_keys",
        )
    )
    names = union.sparkSession.createDataFrame([(name,) for name in logs], "log string")
    return names.join(counts, "log", "left").fillna(0)  # an empty log has its row too


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Sale ids decoded more than once, whether the copies agree, and their arrival span.

    ``identical`` compares the smallest and greatest decoded payload per id;
    struct equality treats two nulls as equal. Only mergeable aggregates are
    used, so a sale id with a huge number of copies is reduced map-side.
    """
    payload = F.struct(*[F.col(c) for c in SALE.columns if c != "sale_id"])
    return (
        sales.groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(payload).alias("_lo"),
            F.max(payload).alias("_hi"),
            F.min("record_ts").alias("first_record_ts"),
            F.max("record_ts").alias("last_record_ts"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "sale_id",
            "copies",
            F.coalesce(F.col("_lo") == F.col("_hi"), F.lit(False)).alias("identical"),
            "first_record_ts",
            "last_record_ts",
        )
    )


def first_arrivals(sales: DataFrame) -> DataFrame:
    """Exactly-once view: per sale id, the copy with the smallest (record_ts, partition, offset)."""
    first = F.min_by(F.struct(*[F.col(c) for c in SALE_COLUMNS]), arrival_order())
    return sales.groupBy("sale_id").agg(first.alias("_r")).select(*[F.col("_r")[c].alias(c) for c in SALE_COLUMNS])


def amount_mismatches(sales: DataFrame) -> DataFrame:
    """Sales whose total is not quantity x unit price (discounts and the like), exact decimals."""
    expected = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return (
        sales.where(F.col("unit_price").isNotNull())
        .withColumn("expected_amount", expected)
        .where(F.col("total_amount") != F.col("expected_amount"))
        .select(
            "partition",
            "offset",
            "sale_id",
            "quantity",
            "unit_price",
            "total_amount",
            "expected_amount",
            (F.col("total_amount") - F.col("expected_amount")).alias("difference"),
        )
    )
