"""Named batch jobs over the dimension change logs of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import dimensions as dims
from ledgerflow.operators import records as rec
from ledgerflow.plans.context import SalesData
from ledgerflow.records import CUSTOMER, PRODUCT, SALE, SALESPERSON


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir).current("customer")


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir).current("product")


def current_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir).current("salesperson")


def dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return dims.version_intervals({name: d.versions(name) for name in ("customer", "product", "salesperson")})


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.price_changes(SalesData(spark, data_dir).versions("product"))


def salesperson_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.city_changes(SalesData(spark, data_dir).versions("salesperson"))


def log_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return rec.validation_summary(
        {
            "sale_log": (d.sale_log, SALE),
            "customer_log": (d.dimension_log("customer"), CUSTOMER),
            "product_log": (d.dimension_log("product"), PRODUCT),
            "salesperson_log": (d.dimension_log("salesperson"), SALESPERSON),
        }
    )


# Salesperson directory lookups


def salespeople_by_city(spark: SparkSession, data_dir: str, city: str = "paris", limit: int = 10) -> DataFrame:
    return dims.in_city(current_salespeople(spark, data_dir), city, limit)


def salespeople_by_country(
    spark: SparkSession, data_dir: str, country: str = "portugal", limit: int = 10
) -> DataFrame:
    return dims.in_country(current_salespeople(spark, data_dir), country, limit)


def salesperson_by_id(spark: SparkSession, data_dir: str, salesperson_id: str = "SP00007") -> DataFrame:
    return dims.by_id(current_salespeople(spark, data_dir), "salesperson_id", salesperson_id)


def list_salespeople(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return dims.first_by_id(current_salespeople(spark, data_dir), "salesperson_id", limit)


def salesperson_roster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.roster_summary(current_salespeople(spark, data_dir), "salesperson_id")
