"""Named batch jobs over the sales log and the dimension logs of one data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; parameters
are keyword arguments whose defaults are the standard report settings.
Leaderboards default to the close of March 2026 (``REPORT_AS_OF``), the
month the sample logs cover.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.operators import enrich as en
from ledgerflow.operators import leaderboard as lb
from ledgerflow.operators import records as rec
from ledgerflow.operators import reports as rp
from ledgerflow.operators import windows as win
from ledgerflow.plans.context import SalesData
from ledgerflow.session import fresh_folder, land
from ledgerflow.sources.logs import publish_once

REPORT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# Decoding and log hygiene


def decode_sale_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sale rows of every strictly valid sale-log record."""
    return SalesData(spark, data_dir).sales()


def quarantined_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-log records that cannot be read strictly, with their raw value."""
    return rec.quarantined_records(SalesData(spark, data_dir).sale_log, rec.SALE)


def duplicate_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.duplicate_sales(SalesData(spark, data_dir).sales())


def distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.first_arrivals(SalesData(spark, data_dir).sales())


def amount_check_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.amount_mismatches(SalesData(spark, data_dir).sales())


def late_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales a zero-grace 5-minute window drops: their partition clock had passed the window end."""
    s = SalesData(spark, data_dir).sales_with_clock()
    return s.where(win.late_flag(0)).select(
        "partition", "offset", "sale_id", "record_ts", "window_start", "window_end", "clock_ts"
    )


def late_sales_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition and hour, how many sales the zero-grace rule drops and how late they were."""
    return win.lateness_by_partition_hour(SalesData(spark, data_dir).sales_with_clock())


# Enrichment and its diagnostics


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded sale with the dimension versions current at its arrival, accepted or not."""
    return SalesData(spark, data_dir).enriched()


def enrich_outbox_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: every outbox sale joined to the final dimension tables."""
    d = SalesData(spark, data_dir)
    outbox = d.table("sale_outbox").drop("processed")
    return en.enrich_snapshot(outbox, d.current("customer"), d.current("product"), d.current("salesperson"), d.join_plan)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.unmatched_keys(SalesData(spark, data_dir).enriched_full())


def price_mismatch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose price differs from the catalogue's at their arrival; only products are looked up."""
    d = SalesData(spark, data_dir)
    return en.price_mismatches(en.with_products(d.sales(), d.versions("product"), en.JoinPlan(broadcast_products=d.fits("product"))))


def sales_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.without_location(SalesData(spark, data_dir).enriched_full())


def dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.dead_letter_causes(SalesData(spark, data_dir).rejected())


def reprocess_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return en.retry_dead_letters(
        d.rejected(), d.current("customer"), d.current("product"), d.current("salesperson"), d.join_plan
    )


def export_enriched_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the accepted sales to a keyed JSON log at ``out_dir`` (a new folder by default).

    Returns the records with the place of each sale in the sales log.
    """
    records = land(rp.encode_enriched(SalesData(spark, data_dir).accepted()), "enriched-records")
    publish_once(records, out_dir or fresh_folder(spark, "enriched-log"), "00000000")
    return records


def export_window_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the window totals to three keyed JSON logs below ``out_dir`` (a new folder by default); returns the records."""
    columns = ["partition", "offset", "record_ts", "total_amount", "quantity", "channel", "customer_region", "customer_segment",
               "product_category", "salesperson_id", "salesperson_name", "salesperson_city", "salesperson_country"]
    counted = land(SalesData(spark, data_dir).counted_sales().select(*columns), "counted-sales")
    totals = {
        "sales-aggregation": win.dimension_totals(counted),
        "city-aggregation": win.city_totals(counted),
        "salesperson-aggregation": win.salesperson_totals(counted),
    }
    folder = out_dir or fresh_folder(spark, "window-logs")
    records = land(reduce(DataFrame.unionByName, [rp.encode_window_totals(df, log) for log, df in totals.items()]), "window-records")
    for log in totals:
        publish_once(records.where(F.col("log") == log), f"{folder}/{log}", "00000000")
    return records


def rejected_sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rejected_share_by_hour(SalesData(spark, data_dir).enriched())


# Window totals (the final state a streaming run converges to)


def window_sales_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.dimension_totals(SalesData(spark, data_dir).counted_sales())


def window_sales_with_grace(spark: SparkSession, data_dir: str, grace_seconds: int = 600) -> DataFrame:
    return win.dimension_totals(SalesData(spark, data_dir).counted_sales(grace_seconds))


def window_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.city_totals(SalesData(spark, data_dir).counted_sales())


def window_sales_by_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.salesperson_totals(SalesData(spark, data_dir).counted_sales())


def window_update_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.channel_update_replay(SalesData(spark, data_dir).counted_sales())


def hourly_sales_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.rollup_dimension_totals(window_sales_by_dimension(spark, data_dir))


def _business_time_totals(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    accepted = SalesData(spark, data_dir).accepted()
    return win.dimension_totals(
        accepted, time_col="sale_date", dimensions={dimension: win.DIMENSION_KEYS[dimension]}
    )


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _business_time_totals(spark, data_dir, "region")


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _business_time_totals(spark, data_dir, "segment")


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _business_time_totals(spark, data_dir, "category")


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _business_time_totals(spark, data_dir, "channel")


# Leaderboards


def _recent_counted(spark: SparkSession, data_dir: str, as_of: dt.datetime, data: SalesData | None = None) -> DataFrame:
    """Counted sales that can fall in a window starting within the look-back of ``as_of``.

    Applied after lateness, which needs every earlier record; the exact
    window-start test follows on the totals. With a stored enriched table
    the range prunes its day partitions.
    """
    lo = as_of - dt.timedelta(days=lb.LOOKBACK_DAYS, minutes=5)
    hi = as_of + dt.timedelta(minutes=5)
    counted = (data or SalesData(spark, data_dir)).counted_sales()
    return counted.where(F.col("record_ts").between(F.lit(lo), F.lit(hi)))


def _city_windows(spark: SparkSession, data_dir: str, as_of: dt.datetime, data: SalesData | None = None) -> DataFrame:
    return win.city_totals(_recent_counted(spark, data_dir, as_of, data))


def _salesperson_windows(spark: SparkSession, data_dir: str, as_of: dt.datetime, data: SalesData | None = None) -> DataFrame:
    return win.salesperson_totals(_recent_counted(spark, data_dir, as_of, data))


def top_cities(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF, limit: int = 10) -> DataFrame:
    return lb.top_cities(_city_windows(spark, data_dir, as_of), as_of, limit)


def top_cities_in_country(
    spark: SparkSession, data_dir: str, country: str = "france", limit: int = 10, as_of: dt.datetime = REPORT_AS_OF
) -> DataFrame:
    return lb.top_cities_in_country(_city_windows(spark, data_dir, as_of), as_of, country, limit)


def city_stats(
    spark: SparkSession, data_dir: str, city: str = "Lyon", country: str = "FRANCE", as_of: dt.datetime = REPORT_AS_OF
) -> DataFrame:
    return lb.city_stats(_city_windows(spark, data_dir, as_of), as_of, city, country)


def top_salespeople(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF, limit: int = 10
) -> DataFrame:
    return lb.top_salespeople(_salesperson_windows(spark, data_dir, as_of), as_of, limit)


def top_salespeople_in_country(
    spark: SparkSession, data_dir: str, country: str = "TÜRKIYE", limit: int = 10, as_of: dt.datetime = REPORT_AS_OF
) -> DataFrame:
    return lb.top_salespeople_in(_salesperson_windows(spark, data_dir, as_of), as_of, country, None, limit)


def top_salespeople_in_city(
    spark: SparkSession,
    data_dir: str,
    city: str = "zürich",
    country: str = "SWITZERLAND",
    limit: int = 10,
    as_of: dt.datetime = REPORT_AS_OF,
) -> DataFrame:
    return lb.top_salespeople_in(_salesperson_windows(spark, data_dir, as_of), as_of, country, city, limit)


def salesperson_stats(
    spark: SparkSession, data_dir: str, salesperson_id: str = "SP00003", as_of: dt.datetime = REPORT_AS_OF
) -> DataFrame:
    return lb.salesperson_stats(_salesperson_windows(spark, data_dir, as_of), as_of, salesperson_id)


def salesperson_leaderboard_history(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Daily top salespeople by their busiest 5-minute window of each day, to see ranks move."""
    return lb.daily_salesperson_boards(window_sales_by_salesperson(spark, data_dir), limit)


# Whole-log reports


def top_customers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return rp.top_customers(SalesData(spark, data_dir).accepted(), limit)


def top_products(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return rp.top_products(SalesData(spark, data_dir).accepted(), limit)


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.customer_purchases(SalesData(spark, data_dir).accepted())


def customer_churn_signal(spark: SparkSession, data_dir: str, steady_weeks: int = 2) -> DataFrame:
    """Customers whose weekly accepted purchases stopped after at least two steady weeks."""
    return rp.churn_signals(SalesData(spark, data_dir).accepted(), steady_weeks)


def customer_reactivation(spark: SparkSession, data_dir: str, steady_weeks: int = 2) -> DataFrame:
    """Customers who buy again after a week without purchases that ended at least two steady weeks."""
    return rp.reactivations(SalesData(spark, data_dir).accepted(), steady_weeks)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer buys, scored from 1 to 5 against all others."""
    return rp.rfm_scores(customer_purchase_summary(spark, data_dir))


def sales_by_region_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.region_segment_cube(SalesData(spark, data_dir).accepted())


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of regions, segments, categories, channels, cities and countries that are spelled in several ways and so split the totals."""
    return rp.spelling_variants(SalesData(spark, data_dir).accepted())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well new customers stay, month by month, over last year's archive and the accepted sales."""
    d, columns = SalesData(spark, data_dir), ["customer_id", "sale_date", "total_amount"]
    return rp.cohort_retention(d.table(tables.SALE_ARCHIVE).select(*columns).union(d.accepted().select(*columns)))
