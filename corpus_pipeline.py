"""From raw documents to token files: quality rules, near duplicates, benchmark passages, source mix, token ids.

Each stage takes ``(spark, docs, sf_dir)``. ``run`` writes each stage's result
and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.decontamination import drop_contaminated
from ledgerflow.llm.mixing import mixed_documents
from ledgerflow.llm.near_duplicates import drop_near_duplicates
from ledgerflow.llm.quality import keep_good
from ledgerflow.llm.storage import documents, fresh_folder, land
from ledgerflow.llm.token_files import read_token_files, token_directory, write_token_files


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark items don't contaminate."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions that the sources' weights ask for."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix; returns where each document lies in them."""
    folder = fresh_folder(spark, "corpus-token-ids")
    write_token_files(docs, folder)
    return token_directory(read_token_files(spark, folder))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", unique_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mix", mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
