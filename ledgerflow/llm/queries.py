"""Ready-made jobs over the tables in a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.decontamination import contamination
from ledgerflow.llm.lexical_search import search
from ledgerflow.llm.main_text import main_texts
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.quality import measure_quality
from ledgerflow.llm.repeated_text import remove_repeats
from ledgerflow.llm.secret_scan import scan_secrets
from ledgerflow.llm.storage import documents, fresh_folder
from ledgerflow.llm.target_sampling import resample
from ledgerflow.llm.token_counts import token_counts
from ledgerflow.llm.token_files import read_token_files, token_directory, write_token_files
from ledgerflow.llm.url_filter import judge_urls
from ledgerflow.llm.vector_search import best_matches


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that recur are removed."""
    return remove_repeats(documents(spark, data_dir), keep_text=False).drop("kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the character models."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1,024."""
    return token_counts(documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids to ORC files and list what the files hold."""
    folder = fresh_folder(spark, "token-ids")
    write_token_files(documents(spark, data_dir), folder)
    return token_directory(read_token_files(spark, folder))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items."""
    return contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document."""
    return mix_sources(documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of each document."""
    return measure_quality(documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return scan_secrets(documents(spark, data_dir))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weighted draw of the documents whose words resemble the benchmark's."""
    return resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 closest of all vectors for every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return best_matches(vectors, vectors.where("vec_id % 50 = 0"))
