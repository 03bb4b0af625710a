"""One data folder's tables and the frames derived from them, built lazily.

Jobs share the same derivations (decoded sales, dimension versions,
enriched sales, lateness), so they are defined once here. Nothing is cached
implicitly: each job's plan reads only the columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.days import utc_day
from ledgerflow import tables
from ledgerflow.frames import select_columns
from ledgerflow.operators import dimensions as dims
from ledgerflow.operators.asof import DEFAULT_BROADCAST_MAX_BYTES, broadcast_allowed, hot_keys_from_sample
from ledgerflow.operators.enrich import ENRICHED_COLUMNS, MATCH_COLUMNS, JoinPlan, enrich_as_of
from ledgerflow.operators.records import SALE_COLUMNS, with_decoded
from ledgerflow.operators.windows import late_flag, with_partition_clock, with_window
from ledgerflow.records import CUSTOMER, DIMENSIONS, PRODUCT, SALE, SALESPERSON


LATENESS_COLUMNS = ("clock_ts", "window_start", "window_end")

# A key with this many sales is split over several tasks in shuffled joins;
# hot keys are estimated from this fraction of the sale log.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_SAMPLE = 0.01


class SalesData:
    """Tables of one data folder (``<data_dir>/<table>.parquet``) and shared derivations."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
        hot_key_rows: int = HOT_KEY_ROWS,
        hot_key_sample: float = HOT_KEY_SAMPLE,
        enriched_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.broadcast_max_bytes = broadcast_max_bytes
        self.hot_key_rows = hot_key_rows
        self.hot_key_sample = hot_key_sample
        self._tables: dict[str, DataFrame] = {}
        # A table written by :func:`write_enriched`; when set, enrichment and
        # lateness are read from it instead of being recomputed from the logs.
        self.enriched_dir = enriched_dir

    def table(self, name: str) -> DataFrame:
        """A table of the folder, opened once per instance (listing and footers are read once)."""
        if name not in self._tables:
            self._tables[name] = tables.read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    # Logs and their decoded forms

    @cached_property
    def sale_log(self) -> DataFrame:
        return tables.spread(self.table(tables.SALE_LOG))

    def dimension_log(self, dimension: str) -> DataFrame:
        return self.table(tables.DIMENSION_LOGS[dimension])

    def sale_records(self) -> DataFrame:
        """Every sale-log record with validity flags and typed fields."""
        return with_decoded(self.sale_log, SALE)

    def sales(self) -> DataFrame:
        """Decoded sales: one row per strictly valid sale record."""
        return select_columns(self.sale_records().where("is_valid"), *SALE_COLUMNS)

    def sales_with_clock(self) -> DataFrame:
        """Decoded sales with their log partition's clock and 5-minute window."""
        raw = self.table(tables.SALE_LOG)
        clocked = with_partition_clock(self.sale_records(), raw_log=raw)
        return with_window(select_columns(clocked.where("is_valid"), *SALE_COLUMNS, "clock_ts"))

    def versions(self, dimension: str) -> DataFrame:
        return dims.versions(self.dimension_log(dimension), DIMENSIONS[dimension])

    def current(self, dimension: str) -> DataFrame:
        return dims.latest_by_key(self.versions(dimension), DIMENSIONS[dimension])

    # Enrichment

    def fits(self, dimension: str) -> bool:
        return broadcast_allowed(self.dimension_log(dimension), self.broadcast_max_bytes)

    @cached_property
    def join_plan(self) -> JoinPlan:
        """Broadcast each dimension only within the size bound; salt hot customers otherwise."""
        customers_fit = self.fits("customer")
        hot = None
        if not customers_fit:
            sample = with_decoded(self.sale_log.sample(fraction=self.hot_key_sample, seed=17), SALE)
            hot = hot_keys_from_sample(
                sample.where("is_valid"), "customer_id", self.hot_key_sample, self.hot_key_rows
            )
        return JoinPlan(
            broadcast_customers=customers_fit,
            broadcast_products=self.fits("product"),
            broadcast_salespeople=self.fits("salesperson"),
            hot_customers=hot,
        )

    def _enrich(self, sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        return enrich_as_of(
            sales,
            dims.versions(self.dimension_log("customer"), CUSTOMER),
            dims.versions(self.dimension_log("product"), PRODUCT),
            dims.versions(self.dimension_log("salesperson"), SALESPERSON),
            self.join_plan,
            keep=keep,
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(self.enriched_dir)

    def enriched_full(self) -> DataFrame:
        """Enriched sales with lookup outcome columns (customer/product/salesperson matched)."""
        if self.enriched_dir is not None:
            return select_columns(self._stored(), *ENRICHED_COLUMNS, *MATCH_COLUMNS)
        return self._enrich(self.sales())

    def enriched(self) -> DataFrame:
        """Enriched sales in the published layout, accepted and rejected."""
        return select_columns(self.enriched_full(), *ENRICHED_COLUMNS)

    def accepted(self) -> DataFrame:
        return self.enriched().where("accepted")

    def rejected(self) -> DataFrame:
        return self.enriched().where(~F.col("accepted"))

    def enriched_with_lateness(self, grace_seconds: int = 0) -> DataFrame:
        """Enriched sales with window bounds, partition clock and ``late`` flag."""
        if self.enriched_dir is not None:
            out = select_columns(self._stored(), *ENRICHED_COLUMNS, *MATCH_COLUMNS, *LATENESS_COLUMNS)
        else:
            out = self._enrich(self.sales_with_clock(), keep=LATENESS_COLUMNS)
        return out.withColumn("late", late_flag(grace_seconds))

    def counted_sales(self, grace_seconds: int = 0) -> DataFrame:
        """Accepted sales that a window with this grace counts (late ones dropped)."""
        return self.enriched_with_lateness(grace_seconds).where(F.col("accepted") & ~F.col("late"))


def write_enriched(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every decoded sale, enriched and with its lateness inputs, partitioned by arrival day.

    Reports over large logs then start from this table (``SalesData(...,
    enriched_dir=out_dir)``): decoding, the as-of lookups and the partition
    clocks run once, and time-bounded reports prune day partitions.
    """
    data = SalesData(spark, data_dir)
    rows = data._enrich(data.sales_with_clock(), keep=LATENESS_COLUMNS)
    rows.withColumn("day", utc_day("record_ts")).write.mode("errorifexists").partitionBy("day").parquet(out_dir)
