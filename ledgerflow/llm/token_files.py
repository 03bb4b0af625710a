"""Token ids of a corpus in ORC files, ordered by document id.

ORC stores integer columns run-length encoded, in stripes that are read in
parallel. Its row indexes (smallest and largest id of each 10,000 rows) and
Bloom filters let a reader skip most of a file when it looks for some documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import tokenizer_file, word_store

#: Bytes of text behind each output file, about.
TEXT_PER_FILE = 64 << 20
_SCHEMA = "doc_id long, shard int, place long, n_tokens long, ids array<int>"


def encoded(texts: pa.StringArray, path: str, end_id: int) -> pa.ListArray:
    """Each text's ids as 32-bit integers, ``end_id`` last.

    For tokenizers that drop white space: a blank or line end always parts two
    tokens, so each different word is encoded once and its ids are copied.
    """
    split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    ids = word_store(path).ids_of(split.flatten())
    ends = ids.offsets.to_numpy()[split.offsets.to_numpy()]
    values = np.insert(ids.flatten().to_numpy(), ends[1:], end_id)
    return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(values))


def write_token_files(docs: DataFrame, folder: str, path: str | None = None, text: str = "text", doc_id: str = "doc_id", end_id: int = 1) -> None:
    """Write the ids of every text to ORC files under ``folder``, in ascending order of document id.

    Null ids come first. Rows with one id follow the order of a hash of their
    text, so an id that many rows share is still spread over files. A null
    text is empty and has the end id only. An empty table writes no rows.
    """
    path = path or tokenizer_file("word_bpe_49k.json")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(max(1, -(-size // TEXT_PER_FILE), docs.sparkSession.sparkContext.defaultParallelism), "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    schema = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 3400):
                part = batch.slice(i, 3400)
                ids = encoded(part["text"].cast(pa.string()), path, end_id)
                yield pa.record_batch([part["doc_id"], part["shard"], ids.value_lengths().cast(pa.int64()), ids], schema=schema)

    made = ordered.select("doc_id", F.spark_partition_id().alias("shard"), "text").mapInArrow(encode, "doc_id long, shard int, n_tokens long, ids array<int>")
    made = made.withColumn("place", F.monotonically_increasing_id()).select("doc_id", "shard", "place", "n_tokens", "ids")
    made.write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").option("compression", "zstd").orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``shard`` and ``place`` (their order), ``n_tokens`` and ``ids``. Filters on ``doc_id`` skip stripes."""
    return spark.read.schema(_SCHEMA).orc(folder)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        names = [c for c in batch.schema.names if c != "ids"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(sums, pa.int64())], [*names, "ids_crc32"])


def token_directory(stored: DataFrame) -> DataFrame:
    """Where each stored document begins in the token stream, its length and a checksum of its ids.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. Running
    sums are taken within a file's rows; only one row per file meets in one task.
    """
    rows = stored.mapInArrow(_checksums, "doc_id long, shard int, place long, n_tokens long, ids_crc32 long")
    files = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = files.select("shard", (F.sum("size").over(W.orderBy("shard")) - F.col("size")).alias("before"))
    inside = F.sum("n_tokens").over(W.partitionBy("shard").orderBy("place")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(before, "shard").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
