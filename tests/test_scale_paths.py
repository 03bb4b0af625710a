"""The code paths taken at scale give the same answers as the direct ones.

At the sample sizes every dimension is broadcast and every slice is a whole
group; these tests force the shuffled, salted and finely sliced paths.
"""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import offset_slice, position_in_order, running_max_before, running_sums, second_slice
from ledgerflow.operators.windows import with_partition_clock
from ledgerflow.plans.context import SalesData
from tests.conftest import data_root, normalized


def test_salted_shuffled_customer_join_equals_broadcast_join(spark):
    folder = os.path.join(data_root(), "sf0.01")
    direct = SalesData(spark, folder)
    salted = SalesData(spark, folder, broadcast_max_bytes=1, hot_key_rows=50, hot_key_sample=0.5)
    plan = salted.join_plan
    assert not plan.broadcast_customers and plan.hot_customers.count() > 0
    assert normalized(salted.enriched().collect()) == normalized(direct.enriched().collect())


def test_partition_clock_with_tiny_slices_equals_a_plain_window(spark):
    log = spark.read.parquet(os.path.join(data_root(), "odd", "sale_log.parquet"))
    before = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    plain = log.select("partition", "offset", F.max("record_ts").over(before).alias("clock_ts"))
    sliced = with_partition_clock(log, slice_width=7).select("partition", "offset", "clock_ts")
    assert normalized(sliced.collect()) == normalized(plain.collect())
    coarse = running_max_before(log, ["partition"], "offset", "record_ts", offset_slice("offset", 1 << 40), "c")
    assert normalized(coarse.select("partition", "offset", "c").collect()) == normalized(plain.collect())


def test_sliced_running_sums_equal_a_plain_window(spark):
    s = SalesData(spark, os.path.join(data_root(), "sf0.001")).sales().where(F.col("channel").isNotNull())
    s = s.withColumn("day", F.to_date("record_ts"))
    order = ["record_ts", "partition", "offset"]
    w = Window.partitionBy("channel", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = s.select(
        "partition", "offset", F.count(F.lit(1)).over(w).alias("n"), F.sum("total_amount").over(w).cast("decimal(29,4)").alias("r")
    )
    sliced = running_sums(s, ["channel", "day"], order, second_slice("record_ts"), {"r": "total_amount"}, "n")
    got = sliced.select("partition", "offset", "n", F.col("r").cast("decimal(29,4)").alias("r"))
    assert normalized(got.collect()) == normalized(plain.collect())


def test_positions_equal_row_number(spark):
    outbox = spark.read.parquet(os.path.join(data_root(), "sf0.01", "sale_outbox.parquet")).select("sale_id", "channel", "created_at").fillna("none")
    one_time = outbox.withColumn("created_at", F.lit("2026-03-01").cast("timestamp"))
    for rows in (outbox, one_time):
        for groups in ((), ("channel",)):
            plain = rows.select("sale_id", F.row_number().over(Window.partitionBy(*groups).orderBy("created_at", "sale_id")).cast("bigint").alias("pos"))
            placed = position_in_order(rows, ["created_at", "sale_id"], "pos", groups)
            assert normalized(placed.select("sale_id", "pos").collect()) == normalized(plain.collect())


def test_stored_enriched_table_gives_the_same_reports(spark, tmp_path):
    from ledgerflow.operators import leaderboard as lb
    from ledgerflow.operators import windows as win
    from ledgerflow.plans import sales as sj
    from ledgerflow.plans.context import write_enriched

    folder = os.path.join(data_root(), "odd")
    stored = str(tmp_path / "enriched")
    write_enriched(spark, folder, stored)
    direct = SalesData(spark, folder)
    from_table = SalesData(spark, folder, enriched_dir=stored)
    assert normalized(from_table.enriched().collect()) == normalized(direct.enriched().collect())
    for grace in (0, 600):
        a = win.dimension_totals(from_table.counted_sales(grace))
        b = win.dimension_totals(direct.counted_sales(grace))
        assert normalized(a.collect()) == normalized(b.collect())
    board = lb.top_cities(sj._city_windows(spark, folder, sj.REPORT_AS_OF, from_table), sj.REPORT_AS_OF, 1000)
    assert normalized(board.collect()) == normalized(sj.top_cities(spark, folder, limit=1000).collect())
