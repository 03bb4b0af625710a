"""Learned estimates: customer segment from buying history, next-day revenue per region.

Both train and score with Spark (MLlib and SQL aggregates); features are
built with aggregates over the whole sales log, so nothing is collected.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.days import utc_day
from ledgerflow.functions.money import TOTAL_TYPE
from ledgerflow.session import land

CHANNELS = ["WEB", "STORE", "PHONE", "PARTNER"]
# Groups of customers whose segments are predicted by a model of all the others.
FOLDS = 5


def _habits() -> dict[str, Column]:
    """How a customer buys: how often, how much at once, through which channel, at what hour, weekday and month."""
    # Channels count whatever their case and surrounding blanks.
    channel, hour, month = F.upper(F.trim("channel")), F.hour("sale_date"), F.month("sale_date")
    discounted = F.col("total_amount") != F.col("quantity") * F.col("unit_price")
    shares = {f"in_{c.lower()}": channel == c for c in CHANNELS}
    shares |= {f"from_{h}_h": F.floor(hour / 3) * 3 == h for h in range(0, 24, 3)}
    shares |= {f"in_month_{m}": month == m for m in range(1, 13)}
    shares |= {"at_weekends": F.dayofweek("sale_date").isin(1, 7), "discounted": discounted}
    measures = {
        "sales": F.log1p(F.count(F.lit(1))),
        "revenue": F.log1p(F.greatest(F.sum("total_amount").cast("double"), F.lit(0.0))),
        "amount": F.log1p(F.greatest(F.avg("total_amount").cast("double"), F.lit(0.0))),
        "quantity": F.avg(F.log1p("quantity")),
        "price": F.avg(F.log1p(F.greatest(F.coalesce("unit_price", F.lit(0)).cast("double"), F.lit(0.0)))),
        "most": F.log1p(F.max("quantity")),
    }
    return measures | {name: F.avg(F.coalesce(share, F.lit(False)).cast("double")) for name, share in shares.items()}


def customer_features(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per customer: ``segment`` and ``features``, all zero without purchases."""
    habits = _habits()
    purchases = land(purchases, "purchases")
    history = purchases.groupBy("customer_id").agg(*[h.alias(name) for name, h in habits.items()], F.count(F.lit(1)).alias("_n"))
    # Products are counted apart. Beside the other habits, each of these would be kept per customer and product first.
    products = purchases.select("customer_id", "product_id").distinct().groupBy("customer_id").agg(F.count("product_id").alias("_products"))
    history = history.join(products, "customer_id").withColumn("variety", F.col("_products") / F.col("_n"))
    names = [*list(habits)[:6], "variety", *list(habits)[6:]]
    rows = customers.select("customer_id", "segment").join(history, "customer_id", "left").fillna(0.0, names)
    return VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(rows).select("customer_id", "segment", "features")


def predict_segments(features: DataFrame, seed: int = 7, folds: int = FOLDS) -> DataFrame:
    """Every customer's segment as the customers of the other folds suggest it.

    Returns ``customer_id``, ``known_segment`` and ``predicted_segment``. A fold
    whose others know fewer than two segments gets the commonest segment of all.
    """
    rows = features.withColumn("fold", F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(folds)))
    known = rows.where(F.col("segment").isNotNull())
    counts = known.groupBy("fold", "segment").count().collect()  # a handful of segments in each fold
    total = Counter()
    for _, segment, n in counts:
        total[segment] += n
    commonest = max(sorted(total), key=total.get, default=None)
    parts = []
    for fold in range(folds):
        mine = rows.where(F.col("fold") == fold)
        if len({segment for f, segment, _ in counts if f != fold}) < 2:
            parts.append(mine.select("customer_id", F.col("segment").alias("known_segment"), F.lit(commonest).cast("string").alias("predicted_segment")))
            continue
        forest = RandomForestClassifier(labelCol="label", numTrees=80, maxDepth=7, maxBins=16, maxMemoryInMB=1024, seed=seed)
        label = StringIndexer(inputCol="segment", outputCol="label").fit(known.where(F.col("fold") != fold))
        model = forest.fit(label.transform(known.where(F.col("fold") != fold)))
        named = IndexToString(inputCol="prediction", outputCol="predicted_segment", labels=label.labels).transform(model.transform(mine))
        parts.append(named.select("customer_id", F.col("segment").alias("known_segment"), "predicted_segment"))
    return reduce(DataFrame.union, parts)


def daily_region_revenue(dimension_windows: DataFrame) -> DataFrame:
    """Accepted revenue per region and UTC day, summed from 5-minute region windows."""
    return (
        dimension_windows.where(F.col("dimension") == "region")
        .groupBy(F.col("key").alias("customer_region"), utc_day("window_start").alias("day"))
        .agg(F.sum("total_revenue").cast(TOTAL_TYPE).alias("revenue"))
    )


def forecast_next_day(daily: DataFrame) -> DataFrame:
    """Least-squares linear trend of each region's whole history, one day past the last day of any region.

    From a region's first sale on, days without sales count as zero revenue.
    ``regr_slope`` and ``regr_intercept`` are mergeable aggregates, so the
    fit is a single grouped aggregate.
    """
    daily = land(daily, "region-days")
    firsts = daily.groupBy("customer_region").agg(F.min("day").alias("_first"))
    spans = firsts.withColumn("_last", daily.agg(F.max("day")).scalar())
    calendar = spans.select("customer_region", "_last", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = calendar.join(daily, ["customer_region", "day"], "left").withColumn(
        "y", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    )
    x = F.datediff("day", "_last").cast("double")
    fit = filled.groupBy("customer_region", "_last").agg(
        F.count(F.lit(1)).alias("days_used"),
        F.regr_slope("y", x).alias("slope"),
        F.regr_intercept("y", x).alias("intercept"),
        F.avg("y").alias("mean"),
    )
    trend = F.coalesce(F.col("intercept") + F.col("slope"), F.col("mean"))
    return fit.select(
        "customer_region",
        F.date_add("_last", 1).alias("forecast_day"),
        F.greatest(trend, F.lit(0.0)).cast("decimal(29,4)").alias("forecast_revenue"),
        F.col("days_used").cast("bigint").alias("days_used"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("daily_trend"),
    )
