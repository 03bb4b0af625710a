"""Order-dependent computations that stay distributed when a group is huge.

A running total or running maximum over an ordered group is normally a
window partitioned by the group, which sorts the whole group in one task.
When one group can hold a large share of all rows (one log partition, one
busy channel window, a whole backlog), the work is split in two levels:

1. cut each group into *slices* that follow the order (an offset range, a
   second of event time), aggregate each slice (partial, map-side);
2. a prefix over the small slice table gives each slice the total of all
   earlier slices;
3. join that back and finish with a window partitioned by (group, slice),
   so no task sorts more than one slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import land


def running_max_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    slice_expr: Column,
    out_col: str,
    summary_source: DataFrame | None = None,
) -> DataFrame:
    """Adds ``out_col`` = max of ``value_col`` over earlier rows of the same group (null if none).

    ``slice_expr`` must be non-decreasing in ``order_col`` within a group,
    and ``order_col`` unique within a group. ``summary_source`` may supply
    the same rows in a cheaper form (only the group, order and value
    columns) for the per-slice maxima.
    """
    sliced = df.withColumn("_slice", slice_expr)
    source = sliced if summary_source is None else summary_source.withColumn("_slice", slice_expr)
    per_slice = source.groupBy(*group_cols, "_slice").agg(F.max(value_col).alias("_slice_max"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_slice.select(*group_cols, "_slice", F.max("_slice_max").over(before).alias("_prior"))
    within = (
        Window.partitionBy(*group_cols, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.join(prior, [*group_cols, "_slice"], "left")
        .withColumn(out_col, F.greatest(F.col("_prior"), F.max(value_col).over(within)))
        .drop("_slice", "_prior")
    )


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    slice_expr: Column,
    sums: dict[str, str],
    count_col: str,
) -> DataFrame:
    """Adds inclusive running ``count_col`` and running sums (``{out: column}``) per group.

    Rows are ordered by ``order_cols`` (unique within a group); ``slice_expr``
    must be non-decreasing in that order.
    """
    sliced = df.withColumn("_slice", slice_expr)
    per_slice = sliced.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{o}") for o, c in sums.items()]
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_slice.select(
        *group_cols,
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_p_n"),
        *[F.sum(f"_s_{o}").over(before).alias(f"_p_{o}") for o in sums],
    )
    within = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = sliced.join(prior, [*group_cols, "_slice"], "left").withColumn(
        count_col, (F.col("_p_n") + F.count(F.lit(1)).over(within)).cast("bigint")
    )
    for o, c in sums.items():
        running = F.sum(c).over(within)
        out = out.withColumn(o, F.coalesce(F.col(f"_p_{o}"), F.lit(0)) + running)
    return out.drop("_slice", "_p_n", *[f"_p_{o}" for o in sums])


def position_in_order(df: DataFrame, order_cols: list[str], out_col: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``out_col`` = 1-based position of each row in the order ``order_cols``, within its group if any.

    The rows are sorted into range partitions and written once, each with its
    place. Only one row per partition and group is summed up, so neither a
    large group nor many rows of one time are sorted by a single task.
    Group columns must not be null.
    """
    keys = [*group_cols, *order_cols]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper bits of the id are the partition, the lower 33 the place in it.
    landed = land(ordered.withColumn("_place", F.monotonically_increasing_id()), "ordered")
    landed = landed.withColumn("_part", F.shiftright("_place", 33))
    parts = landed.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1
    return (
        landed.join(parts.select(*group_cols, "_part", shift.alias("_shift")), [*group_cols, "_part"])
        .withColumn(out_col, F.col("_place") + F.col("_shift"))
        .drop("_place", "_part", "_shift")
    )


def second_slice(ts_col: str) -> Column:
    """Slice by whole second of a timestamp (non-decreasing in time)."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(1_000_000))


def offset_slice(offset_col: str, width: int) -> Column:
    """Slice by offset range of ``width`` records."""
    return F.floor(F.col(offset_col) / F.lit(width))
