"""Leaderboards over window totals: each key's busiest window, ranked.

A key's score is its peak window in the look-back range (greatest count,
earliest window on ties; revenue does not break that tie). Peaks are then
sorted by count and revenue, both descending, and the key ascending.
Windows are never summed. Filtered leaderboards search the global top
``search_depth`` and keep global ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.days import utc_day
from ledgerflow.functions.text import equals_ignore_case

SEARCH_DEPTH = 1000
LOOKBACK_DAYS = 30


def recent_windows(windows: DataFrame, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Windows whose start lies in [as_of - lookback, as_of], both ends inclusive."""
    start = as_of - dt.timedelta(days=lookback_days)
    return windows.where(F.col("window_start").between(F.lit(start), F.lit(as_of)))


def peak_windows(windows: DataFrame, key_cols: list[str], count_col: str, carry: list[str]) -> DataFrame:
    """Per key, the window with the greatest count; the earliest window wins a tie.

    ``max_by`` with an ordering struct is a mergeable aggregate, so a key
    with many windows is reduced map-side before the shuffle.
    """
    order = F.struct(F.col(count_col), (F.lit(0) - F.unix_micros("window_start")).alias("_earlier"))
    best = F.max_by(F.struct(count_col, *carry), order)
    return windows.groupBy(*key_cols).agg(best.alias("_p")).select(
        *key_cols, F.col("_p")[count_col].alias(count_col), *[F.col("_p")[c].alias(c) for c in carry]
    )


def ranked_top(peaks: DataFrame, order_cols: list, limit: int) -> DataFrame:
    """First ``limit`` rows in order, numbered 1..n; ties get distinct ranks.

    The sort is a top-k (each task keeps ``limit`` rows) and the numbering
    window runs over at most ``limit`` rows.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    top = peaks.orderBy(*order_cols).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("bigint"))


def top_cities(
    city_windows: DataFrame,
    as_of: dt.datetime,
    limit: int = 10,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    peaks = peak_windows(
        recent_windows(city_windows, as_of, lookback_days), ["city", "country"], "sales_count", ["total_revenue"]
    )
    ranked = ranked_top(
        peaks, [F.desc("sales_count"), F.desc("total_revenue"), F.asc("city"), F.asc("country")], limit
    )
    return ranked.select(
        "rank", "city", "country", F.col("sales_count").alias("total_sales"), "total_revenue"
    )


def top_salespeople(
    salesperson_windows: DataFrame,
    as_of: dt.datetime,
    limit: int = 10,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    peaks = peak_windows(
        recent_windows(salesperson_windows, as_of, lookback_days),
        ["salesperson_id"],
        "sales_count",
        ["total_revenue", "salesperson_name", "city", "country"],
    )
    ranked = ranked_top(peaks, [F.desc("sales_count"), F.desc("total_revenue"), F.asc("salesperson_id")], limit)
    return ranked.select(
        "rank",
        "salesperson_id",
        "salesperson_name",
        "city",
        "country",
        F.col("sales_count").alias("total_sales"),
        "total_revenue",
    )


def filter_ranked(
    board: DataFrame,
    limit: int,
    country: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Rows of a global leaderboard matching country (and city), ignoring case; global ranks kept."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    cond = F.lit(True)
    if country is not None:
        cond = cond & equals_ignore_case(F.col("country"), country)
    if city is not None:
        cond = cond & equals_ignore_case(F.col("city"), city)
    return board.where(cond).orderBy("rank").limit(limit)


def top_cities_in_country(
    city_windows: DataFrame, as_of: dt.datetime, country: str, limit: int = 10, search_depth: int = SEARCH_DEPTH
) -> DataFrame:
    return filter_ranked(top_cities(city_windows, as_of, search_depth), limit, country=country)


def top_salespeople_in(
    salesperson_windows: DataFrame,
    as_of: dt.datetime,
    country: str,
    city: str | None = None,
    limit: int = 10,
    search_depth: int = SEARCH_DEPTH,
) -> DataFrame:
    """Salesperson leaderboard in a country, or in a city of it; a city without a country is not asked."""
    return filter_ranked(top_salespeople(salesperson_windows, as_of, search_depth), limit, country=country, city=city)


def city_stats(
    city_windows: DataFrame, as_of: dt.datetime, city: str, country: str, search_depth: int = SEARCH_DEPTH
) -> DataFrame:
    """The best-ranked leaderboard row of one city and country: zero or one row."""
    return filter_ranked(top_cities(city_windows, as_of, search_depth), 1, country=country, city=city)


def salesperson_stats(
    salesperson_windows: DataFrame, as_of: dt.datetime, salesperson_id: str, search_depth: int = SEARCH_DEPTH
) -> DataFrame:
    """The leaderboard row of one salesperson id (case-sensitive): zero or one row."""
    board = top_salespeople(salesperson_windows, as_of, search_depth)
    return board.where(F.col("salesperson_id") == F.lit(salesperson_id))


def daily_salesperson_boards(salesperson_windows: DataFrame, limit: int = 10) -> DataFrame:
    """Per UTC day, the top salespeople by their busiest window of that day, ranked 1..limit.

    Peaks per (day, salesperson) are a mergeable aggregate; the per-day
    ranking is a window partitioned by day with a row-number limit, which
    Spark applies per group before and after the shuffle.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    by_day = salesperson_windows.withColumn("day", utc_day("window_start"))
    peaks = peak_windows(by_day, ["day", "salesperson_id"], "sales_count", ["total_revenue"])
    order = Window.partitionBy("day").orderBy(F.desc("sales_count"), F.desc("total_revenue"), F.asc("salesperson_id"))
    ranked = peaks.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= limit)
    return ranked.select(
        "day", "rank", "salesperson_id", F.col("sales_count").alias("total_sales"), "total_revenue"
    )
