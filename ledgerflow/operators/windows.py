"""Tumbling-window totals, zero-grace lateness and the window update replay.

Windows are aligned to the epoch in UTC, start inclusive and end exclusive.
Lateness follows the per-partition rule of a keyed log: each log partition
has its own clock, the greatest record_ts of any earlier record (by offset)
in that partition, and a sale is late when that clock has reached its
window's end (plus an optional grace).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import TOTAL_TYPE, average_order_value
from ledgerflow.operators.ordered import offset_slice, running_max_before, running_sums, second_slice
from ledgerflow.operators.records import arrival_order
from ledgerflow.session import land

WINDOW = "5 minutes"
OFFSET_SLICE = 65_536

# The four dimension groupings that share one output, told apart by label.
DIMENSION_KEYS = {
    "region": "customer_region",
    "segment": "customer_segment",
    "category": "product_category",
    "channel": "channel",
}


def with_window(df: DataFrame, time_col: str = "record_ts", duration: str = WINDOW) -> DataFrame:
    w = F.window(F.col(time_col), duration)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def with_partition_clock(
    log_rows: DataFrame, slice_width: int = OFFSET_SLICE, raw_log: DataFrame | None = None
) -> DataFrame:
    """Adds ``clock_ts``: greatest record_ts at a smaller offset of the same log partition.

    Every record counts, valid or not. Computed in offset slices so one
    busy log partition never sorts in a single task. When ``log_rows`` are
    decoded records, pass the undecoded log as ``raw_log``: the per-slice
    maxima then read three columns of it instead of decoding it again.
    """
    summary = None if raw_log is None else raw_log.select("partition", "offset", "record_ts")
    return running_max_before(
        log_rows, ["partition"], "offset", "record_ts", offset_slice("offset", slice_width), "clock_ts", summary
    )


def late_flag(grace_seconds: int = 0) -> Column:
    """True when the partition clock reached the window end plus grace when the sale arrived."""
    close = F.col("window_end") + F.make_dt_interval(secs=F.lit(grace_seconds))
    return F.coalesce(F.col("clock_ts") >= close, F.lit(False))


def lateness_by_partition_hour(sales_with_clock: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Per log partition and arrival hour: decoded sales, late sales, and how far behind the latest arrived.

    ``max_behind_seconds`` is the greatest gap between a late sale's
    partition clock and its own record_ts (null when nothing was late).
    """
    late = late_flag(grace_seconds)
    behind = (F.unix_micros("clock_ts") - F.unix_micros("record_ts")) / F.lit(1_000_000.0)
    return (
        sales_with_clock.groupBy("partition", F.window("record_ts", "1 hour").alias("_h"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_if(late).alias("late_sales"),
            F.max(F.when(late, behind)).alias("max_behind_seconds"),
        )
        .select("partition", F.col("_h.start").alias("hour_start"), "sales", "late_sales", "max_behind_seconds")
    )


def measures():
    return [
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    ]


def dimension_totals(
    sales: DataFrame,
    time_col: str = "record_ts",
    duration: str = WINDOW,
    dimensions: dict[str, str] | None = None,
) -> DataFrame:
    """Totals per (dimension, key, window) for several groupings in one aggregate.

    The sale is unpivoted to one (dimension, key) row per grouping before
    the partial aggregate, so all groupings share a single scan and a single
    shuffle; a null key drops the sale from that grouping only.
    """
    dims = dimensions or DIMENSION_KEYS
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("key")) for d, c in dims.items()])
    )
    w = F.window(F.col(time_col), duration)
    return (
        sales.select(pairs.alias("_d"), w.alias("_w"), "total_amount", "quantity")
        .where(F.col("_d.key").isNotNull())
        .groupBy(F.col("_d.dimension").alias("dimension"), F.col("_d.key").alias("key"), F.col("_w"))
        .agg(*measures())
        .select(
            "dimension",
            "key",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "total_sales",
            "total_revenue",
            "total_quantity",
            average_order_value(F.col("total_revenue"), F.col("total_sales")).alias("average_order_value"),
        )
    )


def totals_by_all_groupings(sales: DataFrame, time_col: str = "sale_date", duration: str = WINDOW) -> DataFrame:
    """Totals by region, segment, category, channel, salesperson and city in one aggregate.

    ``country`` is filled for cities only and tells cities of one name apart.
    """
    keys = [(d, F.col(c), F.lit(None).cast("string")) for d, c in {**DIMENSION_KEYS, "salesperson": "salesperson_id"}.items()]
    located = F.when(F.col("salesperson_country").isNotNull(), F.col("salesperson_city"))
    keys.append(("city", located, F.col("salesperson_country")))
    groupings = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), k.alias("key"), c.alias("country")) for d, k, c in keys]))
    rows = sales.select(groupings, F.window(time_col, duration).alias("_w"), "total_amount", "quantity").where(F.col("key").isNotNull())
    totals = rows.groupBy("dimension", "key", "country", "_w").agg(*measures())
    bounds = [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]
    average = average_order_value(F.col("total_revenue"), F.col("total_sales")).alias("average_order_value")
    return totals.select("dimension", "key", "country", *bounds, "total_sales", "total_revenue", "total_quantity", average)


def city_totals(sales: DataFrame, time_col: str = "record_ts", duration: str = WINDOW) -> DataFrame:
    """Totals per salesperson (city, country, window); sales without a full location are left out."""
    w = F.window(F.col(time_col), duration)
    return (
        sales.where(F.col("salesperson_city").isNotNull() & F.col("salesperson_country").isNotNull())
        .groupBy(F.col("salesperson_city").alias("city"), F.col("salesperson_country").alias("country"), w.alias("_w"))
        .agg(*measures())
        .select(
            "city",
            "country",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            F.col("total_sales").alias("sales_count"),
            "total_revenue",
            "total_quantity",
        )
    )


def salesperson_totals(sales: DataFrame, time_col: str = "record_ts", duration: str = WINDOW) -> DataFrame:
    """Totals per (salesperson_id, window) with name and place from the window's last sale.

    Attributes come from the last sale in arrival order, nulls included,
    through ``max_by`` (mergeable, so a busy salesperson is reduced map-side).
    """
    w = F.window(F.col(time_col), duration)
    last = F.max_by(F.struct("salesperson_name", "salesperson_city", "salesperson_country"), arrival_order())
    return (
        sales.where(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id", w.alias("_w"))
        .agg(*measures(), last.alias("_last"))
        .select(
            "salesperson_id",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            F.col("_last.salesperson_name").alias("salesperson_name"),
            F.col("_last.salesperson_city").alias("city"),
            F.col("_last.salesperson_country").alias("country"),
            F.col("total_sales").alias("sales_count"),
            "total_revenue",
            "total_quantity",
        )
    )


def rollup_dimension_totals(five_minute: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Coarser windows from finer dimension totals: sums of counts, revenue and quantity."""
    w = F.window(F.col("window_start"), duration)
    return (
        five_minute.groupBy("dimension", "key", w.alias("_w"))
        .agg(
            F.sum("total_sales").cast("bigint").alias("total_sales"),
            F.sum("total_revenue").cast(TOTAL_TYPE).alias("total_revenue"),
            F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        )
        .select(
            "dimension",
            "key",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "total_sales",
            "total_revenue",
            "total_quantity",
            average_order_value(F.col("total_revenue"), F.col("total_sales")).alias("average_order_value"),
        )
    )


def channel_update_replay(sales: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Running totals of each sale's (channel, window) right after that sale is counted.

    Ordered by (record_ts, partition, offset); computed in one-second slices
    so a burst inside one window is not sorted by a single task.
    """
    slim = sales.where(F.col("channel").isNotNull()).select("partition", "offset", "record_ts", "channel", "total_amount", "quantity")
    # Both passes of the running sums read the landed rows, so the sales are enriched once.
    s = with_window(land(slim, "counted-sales"), "record_ts", duration)
    out = running_sums(
        s,
        ["channel", "window_start"],
        ["record_ts", "partition", "offset"],
        second_slice("record_ts"),
        {"running_revenue": "total_amount", "running_quantity": "quantity"},
        "running_sales",
    )
    return out.select(
        "partition",
        "offset",
        "channel",
        "window_start",
        "running_sales",
        F.col("running_revenue").cast(TOTAL_TYPE).alias("running_revenue"),
        F.col("running_quantity").cast("bigint").alias("running_quantity"),
    )


def newest_totals(updates: DataFrame, key_cols: list[str], version_col: str = "batch_id") -> DataFrame:
    """Latest emitted totals per (key, window) from an update table; updates are never summed."""
    value_cols = [c for c in updates.columns if c not in (*key_cols, "window_start", version_col)]
    latest = F.max_by(F.struct(*value_cols), F.col(version_col))
    return (
        updates.groupBy(*key_cols, "window_start")
        .agg(latest.alias("_v"))
        .select(*key_cols, "window_start", *[F.col("_v")[c].alias(c) for c in value_cols])
    )
