"""Sales that wait for their customer or product before they count as dead letters.

The enrichment stream decides on arrival. This stream takes its dead letters and
looks, within a day of each, for the first moment at which customer and product
both have a name. A sale that has found one, or has waited in vain, is settled and
forgotten. The others are carried into the next micro-batch, so the state holds a day's unmatched sales.

How far time has come is read from the sales before the dimension logs are read to
their ends. So all versions up to that time are known when a wait is given up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.dimensions import with_validity
from ledgerflow.operators.enrich import ENRICHED_COLUMNS, JoinPlan, enrich_as_of
from ledgerflow.sources import logs
from ledgerflow.streaming import enrichment as es

WAIT_HOURS = 24
# What a sale brings along, before any lookup.
_SALE = ENRICHED_COLUMNS[: ENRICHED_COLUMNS.index("customer_name")]
_PLACE = ["partition", "offset", "record_ts", "customer_id", "product_id"]


def _named(versions: DataFrame, key: str, sliced: bool) -> DataFrame:
    """The times during which each key has a name."""
    named = with_validity(versions, sliced).where("NOT is_deleted AND name IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)")
    return named.select(F.col("key").alias(key), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))


def first_known(sales: DataFrame, customers: DataFrame, products: DataFrame, plan: JoinPlan, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Where a sale's customer and product both get a name in time: its place in the log and that moment (``resolved_at``).

    Times with a name don't overlap within a key, so a sale meets at most as many pairs of them as its two keys have versions in the wait.
    """
    found = sales.select(*_PLACE, F.col("record_ts").alias("_start"), F.lit(None).cast("timestamp").alias("_end")).distinct()
    deadline = F.col("record_ts") + F.make_dt_interval(hours=F.lit(wait_hours))
    for key, versions, small in (("product_id", products, plan.broadcast_products), ("customer_id", customers, plan.broadcast_customers)):
        named = _named(versions, key, not small)
        start, end = F.greatest("_start", "_from"), F.least("_end", "_to")
        found = found.join(F.broadcast(named) if small else named, key).where((start <= deadline) & (end.isNull() | (start < end)))
        found = found.select(*_PLACE, start.alias("_start"), end.alias("_end"))
    return found.groupBy(*_PLACE).agg(F.min("_start").alias("resolved_at"))


def enrich_when_known(sales: DataFrame, versions: dict[str, DataFrame], plan: JoinPlan, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Sales with the names of the moment at which they were resolved, else of the end of their wait."""
    known = first_known(sales, versions["customer"], versions["product"], plan, wait_hours)
    shown_at = F.coalesce("resolved_at", F.col("record_ts") + F.make_dt_interval(hours=F.lit(wait_hours)))
    rows = sales.join(known, _PLACE, "left").withColumns({"_arrived": F.col("record_ts"), "record_ts": shown_at})
    rows = enrich_as_of(rows.withColumnRenamed("sale_data_source", "data_source"), versions["customer"], versions["product"], versions["salesperson"], plan, keep=("_arrived", "resolved_at"))
    return rows.withColumn("record_ts", F.col("_arrived")).select(*ENRICHED_COLUMNS, "resolved_at")


def settle_batch(spark: SparkSession, batch: DataFrame, batch_id: int, dimension_logs: dict[str, str], out_dir: str, wait_hours: int = WAIT_HOURS) -> None:
    """Settle what can be settled of a batch's dead letters and of those that wait; all land in one step, by ``state``."""
    sales = batch.where(~F.col("accepted") & ~F.col("batch").startswith(es.RELEASE)).select(*_SALE)
    if batch_id:
        sales = sales.union(_settled(spark, out_dir, f"/batch={batch_id - 1}").where("state = 'waiting'").select(*_SALE))
    now = batch.agg(F.max("record_ts")).first()[0]
    es.read_new_versions(spark, dimension_logs, out_dir)
    versions = {d: es.known_versions(spark, out_dir, d) for d in dimension_logs}
    rows = enrich_when_known(sales, versions, es.join_plan(versions, es.DEFAULT_BROADCAST_MAX_BYTES), wait_hours)
    over = F.col("record_ts") + F.make_dt_interval(hours=F.lit(wait_hours)) < F.lit(now)
    state = F.when(F.col("accepted"), "accepted").when(over, "rejected").otherwise("waiting")
    logs.write_once(rows.withColumn("state", state), f"{out_dir}/settled", str(batch_id), ("state",))


def _settled(spark: SparkSession, out_dir: str, batch: str = "") -> DataFrame:
    schema = spark.createDataFrame([], es.enriched_schema()).select(*ENRICHED_COLUMNS).schema
    schema = schema.add("resolved_at", "timestamp").add("state", "string").add("batch", "string")
    reader = spark.read.schema(schema)
    return reader.option("basePath", f"{out_dir}/settled").parquet(f"{out_dir}/settled{batch}")


def start_waiting(spark: SparkSession, enrichment_dir: str, dimension_logs: dict[str, str], out_dir: str, checkpoint_dir: str, wait_hours: int = WAIT_HOURS, max_files_per_trigger: int = 200) -> StreamingQuery:
    """Let the dead letters of an enrichment wait, and stop when all are in. A later start goes on with those that still wait."""

    def settle(batch: DataFrame, batch_id: int) -> None:
        settle_batch(spark, batch, batch_id, dimension_logs, out_dir, wait_hours)

    return es.start_on_enriched(spark, enrichment_dir, checkpoint_dir, settle, max_files_per_trigger)


def settled_sales(spark: SparkSession, enrichment_dir: str, out_dir: str) -> DataFrame:
    """Every sale once, with ``resolved_at``. Those that still wait when the log ends are not accepted."""
    at_once = es.read_enriched(spark, enrichment_dir).where(~F.col("batch").startswith(es.RELEASE))
    at_once = at_once.select(*ENRICHED_COLUMNS, F.col("record_ts").alias("resolved_at"))
    last = str(max(map(int, logs.batch_names(spark, f"{out_dir}/settled")), default=-1))
    waited = _settled(spark, out_dir).where((F.col("state") != "waiting") | (F.col("batch") == last))
    return at_once.union(waited.select(*ENRICHED_COLUMNS, "resolved_at"))
