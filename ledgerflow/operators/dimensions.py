"""Dimension changelogs: versions, validity intervals, latest state and change histories.

A dimension log holds versions of customers, products or salespeople keyed
by id. A null value deletes the key; a value that is not a strictly valid
object of the documented fields is not a version at all and is ignored.
The last version in arrival order wins whole: fields are never filled in
from older versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.frames import quoted, select_sql
from ledgerflow.functions.codec import RecordSpec
from ledgerflow.functions.text import equals_ignore_case
from ledgerflow.operators.ordered import running_max_before
from ledgerflow.operators.records import arrival_order, with_decoded

VERSION_KEYS = ["key", "partition", "offset", "record_ts", "is_deleted"]


def attribute_columns(spec: RecordSpec) -> list[str]:
    """The entity columns except the id, which is the log key."""
    return spec.columns[1:]


def versions(log: DataFrame, spec: RecordSpec) -> DataFrame:
    """Every version of every key: deletions and valid records, with typed attributes."""
    records = with_decoded(log, spec).where("is_tombstone OR is_valid")
    return select_sql(
        records,
        ["key", "partition", "offset", "record_ts"],
        "is_tombstone AS is_deleted",
        *[quoted(c) for c in attribute_columns(spec)],
    )


def with_validity(dim_versions: DataFrame, sliced: bool = True) -> DataFrame:
    """Adds ``valid_from`` (own record_ts) and ``valid_to`` (next version's record_ts, or null).

    Intervals are half-open, so a lookup at time t sees the version with the
    greatest (record_ts, partition, offset) among those at or before t, and
    versions of one key neither overlap nor leave gaps.

    The next version's record_ts is the least record_ts among later
    versions, that is, a running maximum of the negated time in reverse
    arrival order. It is computed in one-second slices, so a key with a
    huge number of versions is not sorted by a single task. A table known
    to be small (``sliced=False``) uses a plain ``lead`` per key.
    """
    if not sliced:
        order = Window.partitionBy("key").orderBy("record_ts", "partition", "offset")
        return dim_versions.withColumn("valid_from", F.col("record_ts")).withColumn(
            "valid_to", F.lead("record_ts").over(order)
        )
    micros = F.unix_micros("record_ts")
    reverse = F.struct((-micros).alias("t"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"))
    tagged = dim_versions.withColumn("_rev", reverse).withColumn("_neg", -micros)
    slice_expr = -F.floor(micros / F.lit(1_000_000))
    out = running_max_before(tagged, ["key"], "_rev", "_neg", slice_expr, "_next")
    return (
        out.withColumn("valid_from", F.col("record_ts"))
        .withColumn("valid_to", F.timestamp_micros(-F.col("_next")))
        .drop("_rev", "_neg", "_next")
    )


def latest_by_key(dim_versions: DataFrame, spec: RecordSpec) -> DataFrame:
    """Current table: the last version per key, dropped when it is a deletion.

    ``max_by`` is a mergeable aggregate, so the fold is partial map-side and
    a key with many versions does not land whole in one task.
    """
    attrs = attribute_columns(spec)
    latest = F.max_by(F.struct("is_deleted", *attrs), arrival_order())
    id_col = spec.columns[0]
    return (
        dim_versions.groupBy("key")
        .agg(latest.alias("_v"))
        .where(~F.col("_v.is_deleted"))
        .select(F.col("key").alias(id_col), *[F.col("_v")[a].alias(a) for a in attrs])
    )


def source_differences(dimension: str, source: DataFrame, published: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Keys whose ``fields`` differ between a source and what was published from it.

    ``status`` is 'missing' (only in the source), 'gone' (only published) or
    'changed', with the names of the differing fields in alphabetical order.
    Two nulls are equal; rows without a key are left out.
    """
    sides = [
        df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.struct(*fields).alias(name))
        for df, name in ((source, "_source"), (published, "_published"))
    ]
    differs = [F.when(~F.col(f"_source.{f}").eqNullSafe(F.col(f"_published.{f}")), F.lit(f)) for f in sorted(fields)]
    changed = F.array_compact(F.array(*differs))
    status = (
        F.when(F.col("_published").isNull(), "missing")
        .when(F.col("_source").isNull(), "gone")
        .when(F.size(changed) > 0, "changed")
    )
    return (
        sides[0]
        .join(sides[1], "key", "full")
        .select(F.lit(dimension).alias("dimension"), "key", status.alias("status"), changed.alias("_changed"))
        .where(F.col("status").isNotNull())
        .select("dimension", "key", "status", F.when(F.col("status") == "changed", F.col("_changed")).otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    )


def version_intervals(named_versions: dict[str, DataFrame]) -> DataFrame:
    """Validity intervals of every version of every dimension, in one table."""
    parts = [
        with_validity(v).select(
            F.lit(name).alias("dimension"),
            "partition",
            "offset",
            "key",
            "is_deleted",
            "valid_from",
            "valid_to",
        )
        for name, v in named_versions.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _previous_live(dim_versions: DataFrame, cols: list[str]) -> DataFrame:
    """Live versions with the previous live version's ``cols`` as ``prev_<col>`` and a first flag."""
    order = Window.partitionBy("key").orderBy("record_ts", "partition", "offset")
    live = dim_versions.where(~F.col("is_deleted"))
    out = live.withColumn("_n", F.row_number().over(order))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(order))
    return out


def price_changes(product_versions: DataFrame) -> DataFrame:
    """Live product versions whose price differs from the previous live version's."""
    v = _previous_live(product_versions, ["price"])
    changed = ~F.col("price").eqNullSafe(F.col("prev_price"))
    return v.where((F.col("_n") > 1) & changed).select(
        F.col("key").alias("product_id"),
        "partition",
        "offset",
        F.col("record_ts").alias("changed_at"),
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


def city_changes(salesperson_versions: DataFrame) -> DataFrame:
    """Live salesperson versions whose (city, country) differs exactly from the previous live one."""
    v = _previous_live(salesperson_versions, ["city", "country"])
    changed = ~(F.col("city").eqNullSafe(F.col("prev_city")) & F.col("country").eqNullSafe(F.col("prev_country")))
    return v.where((F.col("_n") > 1) & changed).select(
        F.col("key").alias("salesperson_id"),
        "partition",
        "offset",
        F.col("record_ts").alias("changed_at"),
        F.col("prev_city").alias("old_city"),
        F.col("prev_country").alias("old_country"),
        F.col("city").alias("new_city"),
        F.col("country").alias("new_country"),
    )


# Directory lookups over the current salesperson table. Top-n uses
# TakeOrderedAndProject: each task keeps n rows, so nothing large moves.


def first_by_id(directory: DataFrame, id_col: str, limit: int) -> DataFrame:
    if limit < 0:
        raise ValueError("limit must not be negative")
    return directory.orderBy(id_col).limit(limit)


def in_city(directory: DataFrame, city: str, limit: int = 10) -> DataFrame:
    return first_by_id(directory.where(equals_ignore_case(F.col("city"), city)), "salesperson_id", limit)


def in_country(directory: DataFrame, country: str, limit: int = 10) -> DataFrame:
    return first_by_id(directory.where(equals_ignore_case(F.col("country"), country)), "salesperson_id", limit)


def by_id(directory: DataFrame, id_col: str, value: str) -> DataFrame:
    return directory.where(F.col(id_col) == F.lit(value))


def roster_summary(directory: DataFrame, id_col: str) -> DataFrame:
    """Row count and first/last id in code-point order; 'N/A' ids when empty."""
    return directory.agg(
        F.count(F.lit(1)).alias(f"{id_col.removesuffix('_id')}_count"),
        F.coalesce(F.min(id_col), F.lit("N/A")).alias("first_id"),
        F.coalesce(F.max(id_col), F.lit("N/A")).alias("last_id"),
    )
