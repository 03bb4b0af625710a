"""Hours in which a region sells far more or far less than in the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources import logs
from ledgerflow.streaming.enrichment import RELEASE, start_on_enriched

# Hours that an hour is compared with, and how many standard deviations it may be off.
HOURS, DEVIATIONS = 168, 3


def hourly_counts(sales: DataFrame) -> DataFrame:
    """Sales by region, whatever its case and outer spaces, and hour (since 1970, UTC)."""
    hour = F.floor(F.unix_micros("record_ts") / F.lit(3_600_000_000)).alias("hour")
    named = sales.where(F.col("customer_region").isNotNull())
    return named.groupBy(F.lower(F.trim("customer_region")).alias("region"), hour).agg(F.count(F.lit(1)).alias("sales"))


def rate_alerts(counts: DataFrame, hours: int = HOURS, deviations: int = DEVIATIONS) -> DataFrame:
    """Hours whose sales lie more than ``deviations`` standard deviations off the mean of the ``hours`` before.

    ``counts`` may hold several rows for a region and hour, which add up. All regions are
    judged from the first to the last hour with any sale; hours without one count 0. The
    comparison is made in whole numbers: n off by d of a mean is off by ``hours`` * d of the sum.
    """
    known = counts.groupBy("region", "hour").agg(F.sum("sales").alias("sales"))
    ends = known.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    every_hour = F.explode(F.sequence(ends.select("first").scalar(), ends.select("last").scalar())).alias("hour")
    grid = known.select("region").distinct().select("region", every_hour).join(known, ["region", "hour"], "left")
    whole = "decimal(19,0)"
    rows = grid.withColumn("n", F.coalesce("sales", F.lit(0)).cast(whole))
    before = W.partitionBy("region").orderBy("hour").rowsBetween(-hours, -1)
    rows = rows.select("region", "hour", "n", F.count("n").over(before).alias("seen"), F.sum("n").over(before).cast(whole).alias("s"), F.sum(F.col("n") * F.col("n")).over(before).alias("ss"))
    off = (F.col("n") * hours - F.col("s")).cast(whole)
    spread = F.col("ss") * hours - F.col("s") * F.col("s")
    alerts = rows.where((F.col("seen") == hours) & (off * off > spread * deviations**2))
    return alerts.select(
        "region",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.col("n").cast("bigint").alias("sales_count"),
        (F.col("s").cast("double") / hours).alias("expected_sales"),
        (F.sqrt(spread.cast("double")) / hours).alias("deviation"),
        F.when(off > 0, "high").otherwise("low").alias("kind"),
    )


def start_counting(spark: SparkSession, enrichment_dir: str, counts_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Stream the accepted sales of an enrichment into hourly counts and stop when all are in."""

    def add(batch: DataFrame, batch_id: int) -> None:
        logs.write_once(hourly_counts(batch.where(F.col("accepted") & ~F.col("batch").startswith(RELEASE))), counts_dir, str(batch_id))

    return start_on_enriched(spark, enrichment_dir, checkpoint_dir, add)
