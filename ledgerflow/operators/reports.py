"""Whole-log reports over enriched sales: customers, products, roll-ups and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.days import utc_day
from ledgerflow.functions.codec import encode_json_object
from ledgerflow.functions.money import TOTAL_TYPE
from ledgerflow.operators.leaderboard import ranked_top
from ledgerflow.operators.ordered import position_in_order
from ledgerflow.operators.records import arrival_order
from ledgerflow.session import land
from ledgerflow.sources.logs import publish_once


def top_customers(accepted: DataFrame, limit: int = 10) -> DataFrame:
    """Customers by accepted revenue, then sales, then id; name from the customer's last sale."""
    per_customer = accepted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"),
        F.max_by("customer_name", arrival_order()).alias("customer_name"),
    )
    ranked = ranked_top(per_customer, [F.desc("total_revenue"), F.desc("total_sales"), F.asc("customer_id")], limit)
    return ranked.select("rank", "customer_id", "customer_name", "total_sales", "total_revenue")


def top_products(accepted: DataFrame, limit: int = 10) -> DataFrame:
    """Products by number of accepted sales, then revenue, then id."""
    per_product = accepted.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"),
    )
    ranked = ranked_top(per_product, [F.desc("total_sales"), F.desc("total_revenue"), F.asc("product_id")], limit)
    return ranked.select("rank", "product_id", "total_sales", "total_quantity", "total_revenue")


def customer_purchases(accepted: DataFrame) -> DataFrame:
    """Lifetime accepted purchases per customer.

    The distinct product count is planned as a two-stage aggregate on
    (customer, product) first, so the walk-in account's many sales collapse
    to at most one row per product before the final shuffle.
    """
    return accepted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def region_segment_cube(accepted: DataFrame) -> DataFrame:
    """Revenue by region and segment with both subtotals and a grand total (a CUBE).

    ``grouping_id`` tells a subtotal's null apart from a null data value.
    """
    level = (
        F.when(F.col("_g") == 0, "region_segment")
        .when(F.col("_g") == 1, "region")
        .when(F.col("_g") == 2, "segment")
        .otherwise("all")
    )
    return (
        accepted.cube("customer_region", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("sales_count"),
            F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.grouping_id().alias("_g"),
        )
        .select(level.alias("level"), "customer_region", "customer_segment", "sales_count", "total_revenue", "total_quantity")
    )


def rejected_share_by_hour(enriched: DataFrame) -> DataFrame:
    """Per arrival hour: sales, rejected sales and their share."""
    w = F.window("record_ts", "1 hour")
    return (
        enriched.groupBy(w.alias("_w"))
        .agg(F.count(F.lit(1)).alias("sales"), F.count_if(~F.col("accepted")).alias("rejected"))
        .select(
            F.col("_w.start").alias("hour_start"),
            "sales",
            "rejected",
            (F.col("rejected").cast("double") / F.col("sales").cast("double")).alias("rejected_share"),
        )
    )


ENRICHED_WIRE_FIELDS = [
    ("saleId", "sale_id"),
    ("customerId", "customer_id"),
    ("customerName", "customer_name"),
    ("customerSegment", "customer_segment"),
    ("customerRegion", "customer_region"),
    ("productId", "product_id"),
    ("productName", "product_name"),
    ("productCategory", "product_category"),
    ("salespersonId", "salesperson_id"),
    ("salespersonName", "salesperson_name"),
    ("salespersonCity", "salesperson_city"),
    ("salespersonCountry", "salesperson_country"),
    ("quantity", "quantity"),
    ("unitPrice", "unit_price"),
    ("totalAmount", "total_amount"),
    ("saleDate", "sale_date"),
    ("channel", "channel"),
    ("saleDataSource", "sale_data_source"),
    ("customerDataSource", "customer_data_source"),
    ("productDataSource", "product_data_source"),
    ("salespersonDataSource", "salesperson_data_source"),
]


def encode_enriched(accepted: DataFrame) -> DataFrame:
    """Accepted enriched sales as keyed JSON records (key = sale_id)."""
    value = encode_json_object([(wire, F.col(col)) for wire, col in ENRICHED_WIRE_FIELDS])
    return accepted.select("partition", "offset", F.col("sale_id").alias("key"), value.alias("value"))


def publish_enriched(accepted: DataFrame, log_dir: str, batch_name: str) -> DataFrame:
    """Write accepted enriched sales to a keyed output log as one write-once batch."""
    return publish_once(encode_enriched(accepted), log_dir, batch_name)


def purchase_runs(accepted: DataFrame, time_col: str) -> DataFrame:
    """One row per customer and unbroken run of weeks (from Monday, UTC) with purchases."""
    week = F.trunc(utc_day(time_col), "week").alias("week")
    weekly = accepted.groupBy("customer_id", week).agg(
        F.count(F.lit(1)).alias("purchases"), F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")
    )
    # Weeks in a row lie as many weeks behind this date as they have predecessors.
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("week"))
    return (
        weekly.withColumn("_run", F.date_sub("week", number * 7))
        .groupBy("customer_id", "_run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count(F.lit(1)).alias("run_weeks"),
            F.sum("purchases").alias("run_purchases"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .drop("_run")
    )


def churn_signals(accepted: DataFrame, steady_weeks: int = 2) -> DataFrame:
    """Customers whose weekly accepted purchases fell to zero after a steady run.

    Weeks go by arrival. The week holding the log's last arrival is still open
    and is not judged. The churn week is the first complete week without a
    purchase that follows at least ``steady_weeks`` weeks in a row with
    purchases. One row per flagged customer: churn_week, the length of that
    run, its purchases, and the last purchase before it.
    """
    runs = land(purchase_runs(accepted, "record_ts"), "purchase-runs")
    open_week = runs.agg(F.max("last_week")).scalar()
    churned = runs.withColumn("churn_week", F.date_add("last_week", 7)).where(
        (F.col("run_weeks") >= steady_weeks) & (F.col("churn_week") < open_week)
    )
    columns = ["churn_week", "run_weeks", "run_purchases", F.col("last_ts").alias("last_purchase")]
    return churned.groupBy("customer_id").agg(F.min_by(F.struct(*columns), "churn_week").alias("_f")).select("customer_id", "_f.*")


def reactivations(accepted: DataFrame, steady_weeks: int = 2) -> DataFrame:
    """Each return of a customer after a churn week, with the last purchase before and the first after it.

    Weeks go by ``sale_date``. A churn week follows at least ``steady_weeks``
    weeks in a row with purchases and has none itself.
    """
    following = Window.partitionBy("customer_id").orderBy("last_week")
    runs = purchase_runs(accepted, "sale_date").withColumn("_next", F.lead(F.struct("first_week", "first_ts")).over(following))
    return runs.where((F.col("run_weeks") >= steady_weeks) & F.col("_next").isNotNull()).select(
        "customer_id",
        F.date_add("last_week", 7).alias("churn_week"),
        F.col("last_ts").alias("last_purchase"),
        F.col("_next.first_ts").alias("reactivated_at"),
        (F.datediff("_next.first_week", "last_week") / 7 - 1).cast("bigint").alias("weeks_away"),
    )


def rfm_scores(purchases: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and revenue of each row of :func:`customer_purchases`.

    A score is 1 plus the fifths of all customers whose value is smaller, so
    equal values score alike. It follows from four bounds per measure: the
    values at the ends of the first four fifths, in order of size. Only these
    twelve values reach the driver.
    """
    customers = land(purchases.select("customer_id", "last_purchase", "sales_count", "total_revenue"), "purchases")
    measures = {"recency": F.unix_micros("last_purchase"), "frequency": F.col("sales_count"), "monetary": F.col("total_revenue")}
    pairs = [F.struct(F.lit(m).alias("measure"), v.cast("decimal(29,4)").alias("value")) for m, v in measures.items()]
    values = customers.select("customer_id", F.inline(F.array(*pairs)))
    n = customers.count()
    ends = [-(-k * n // 5) for k in range(1, 5)]
    placed = position_in_order(values, ["value", "customer_id"], "place", ("measure",))
    bounds = {(r.measure, r.place): r.value for r in placed.where(F.col("place").isin(ends)).collect()}
    scores = []
    for m, v in measures.items():
        score = F.lit(1)
        for end in ends if n else []:
            score = score + (v.cast("decimal(29,4)") > F.lit(bounds[m, end])).cast("int")
        scores.append(score.alias(f"{m}_score"))
    return customers.select("*", *scores)


# Output logs of the window totals: the record key and the fields of each record.
WINDOW_LOGS = {
    "sales-aggregation": (
        "key",
        {"key": "key", "totalSales": "total_sales", "totalRevenue": "total_revenue", "totalQuantity": "total_quantity",
         "averageOrderValue": "average_order_value", "dimension": "dimension"},
    ),
    "city-aggregation": (
        "concat_ws('|', city, country)",
        {"city": "city", "country": "country", "salesCount": "sales_count", "totalRevenue": "total_revenue",
         "totalQuantity": "total_quantity"},
    ),
    "salesperson-aggregation": (
        "salesperson_id",
        {"salespersonId": "salesperson_id", "salespersonName": "salesperson_name", "city": "city", "country": "country",
         "salesCount": "sales_count", "totalRevenue": "total_revenue", "totalQuantity": "total_quantity"},
    ),
}


def encode_window_totals(totals: DataFrame, log: str) -> DataFrame:
    """Window totals as keyed JSON records of one of the :data:`WINDOW_LOGS`."""
    key, fields = WINDOW_LOGS[log]
    value = encode_json_object([(name, F.col(column)) for name, column in fields.items()])
    return totals.select(F.lit(log).alias("log"), F.expr(key).alias("key"), "window_start", "window_end", value.alias("value"))


NAMED_FIELDS = {
    "region": "customer_region",
    "segment": "customer_segment",
    "category": "product_category",
    "channel": "channel",
    "city": "salesperson_city",
    "country": "salesperson_country",
}


def spelling_variants(accepted: DataFrame) -> DataFrame:
    """Values that differ only in case or surrounding blanks from another of their field, with the name's commonest spelling (``preferred``)."""
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in NAMED_FIELDS.items()]))
    spellings = accepted.select(values, "total_amount").where(F.col("value").isNotNull()).groupBy("field", "value")
    spellings = spellings.agg(F.count(F.lit(1)).alias("sales_count"), F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"))
    name = Window.partitionBy("field", F.lower(F.trim("value")))
    preferred = F.first("value").over(name.orderBy(F.desc("sales_count"), "value"))
    found = spellings.select("field", "value", preferred.alias("preferred"), "sales_count", "total_revenue", F.count(F.lit(1)).over(name).alias("_n"))
    return found.where(F.col("_n") > 1).drop("_n")


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each month's newcomers bought in every later month, and for how much.

    A customer belongs to the month of their first purchase. Months in which nobody of a cohort bought have a row too.
    """
    month = F.trunc(utc_day("sale_date"), "month").cast("date").alias("month")
    monthly = land(purchases.groupBy("customer_id", month).agg(F.sum("total_amount").cast(TOTAL_TYPE).alias("revenue")), "customer-months")
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = monthly.join(cohorts, "customer_id").groupBy("cohort_month", "month")
    active = active.agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers")).withColumn("_last", monthly.agg(F.max("month")).scalar())
    grid = sizes.select("cohort_month", "cohort_customers", F.explode(F.sequence("cohort_month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_customers",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        F.coalesce("revenue", F.lit(0).cast(TOTAL_TYPE)).alias("revenue"),
    )
