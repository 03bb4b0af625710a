"""Corpus tables, intermediate tables and text helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import fresh_folder, land

__all__ = ["documents", "fresh_folder", "land", "lower_ascii", "text_key"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_key(text: str = "text"):
    """16 bytes that stand for a text; null counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("binary"), F.lit(b""))))


def lower_ascii(text):
    """A text with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
