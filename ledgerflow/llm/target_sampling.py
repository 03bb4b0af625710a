"""Draws the documents that most resemble a target text collection.

Word n-grams are counted in hashed buckets. A bucket gains by how much more often
the target uses it than the corpus does, a document weighs the sum of its
gains, and random noise added to that weight makes the highest scores a weighted
draw without replacement.

A document is scanned once for the running CRC-32 at each word's end. Any n-gram's
CRC follows from the two at its borders: the CRC before it, moved on by the
n-gram's length, cancels out (CRCs are linear over GF(2)). So longer n-grams cost
no further look at the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import land
from ledgerflow.llm.words import pieces, words
from ledgerflow.operators.ordered import position_in_order

#: The CRC-32 polynomial, lowest bit first.
POLYNOMIAL = 0xEDB88320


def _apply(step: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return step[0][crcs & 255] ^ step[1][crcs >> 8 & 255] ^ step[2][crcs >> 16 & 255] ^ step[3][crcs >> 24]


@lru_cache(64)
def _moved_on(i: int) -> np.ndarray:
    """What 2**i zero bytes make of a CRC, as one table for each of its four bytes."""
    if i:
        return np.stack([_apply(_moved_on(i - 1), part) for part in _moved_on(i - 1)])
    crcs = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).astype(np.uint32)
    for _ in range(8):
        crcs = np.where(crcs & 1, crcs >> 1 ^ np.uint32(POLYNOMIAL), crcs >> 1)
    return crcs


def moved_on(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that each CRC has in the CRC of its bytes followed by ``lengths`` more."""
    crcs = crcs.copy()
    for i in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths & 1 << i)
        crcs[longer] = _apply(_moved_on(i), crcs[longer])
    return crcs


def gram_crcs(texts: list[str | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words joined by blanks, in order of their texts; each text's runs; and its words."""
    after: list[int] = []
    sizes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found, crc = words(text), 0
        after += [crc := crc32(w, crc32(b" ", crc)) for w in found]
        sizes += map(len, found)
        counts[i] = len(found)
    of_text = np.repeat(np.arange(len(texts)), counts)
    ends, size = np.array(after, np.uint32), np.array(sizes, np.int64)
    places = np.cumsum(size + 1)
    begins = np.append(np.uint32(0), ends[:-1])
    begins[np.flatnonzero(np.diff(of_text, prepend=-1))] = 0  # each text starts anew
    # One blank more: all bits of a CRC are held inverted.
    begins = ~(_moved_on(0)[0][(~begins ^ 32) & 255] ^ (~begins >> 8))
    crcs, owners = [], []
    for n in range(1, longest + 1):
        first = np.arange(max(0, len(ends) - n + 1))
        first = first[of_text[first] == of_text[first + n - 1]]
        last = first + n - 1
        crcs.append(ends[last] ^ moved_on(begins[first], places[last] - places[first] + size[first]))
        owners.append(of_text[first])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
    return np.concatenate(crcs)[order], np.bincount(owner, minlength=len(texts)), counts


def features(texts: DataFrame, text: str, keep: list[str], longest: int, buckets: int) -> DataFrame:
    """Adds ``n_words`` and ``buckets``, one bucket for each n-gram of the text, to the ``keep`` columns."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            crcs, runs, n_words = gram_crcs(part["_text"].to_pylist(), longest)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(runs)), pa.int32()), pa.array((crcs % np.uint32(buckets)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(n_words), lists], [*keep, "n_words", "buckets"])

    rows = texts.select(*keep, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInArrow(hashed, ", ".join([*fields, "n_words long", "buckets array<int>"]))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """What an n-gram of each bucket adds to a document's weight, in thousandths. Only one row per bucket comes to the driver."""
    counts = np.zeros((2, buckets), object)
    for i, side in enumerate((corpus, target)):
        for bucket, n in side.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
            counts[i, bucket] = n
    in_corpus, in_target = (int(c.sum()) for c in counts)
    return np.array([math.floor(1000 * math.log((t + 1) * (in_corpus + buckets) / ((s + 1) * (in_target + buckets)))) for s, t in counts.T], np.int64)


def _weighed(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["buckets"]
            ends = lists.offsets.to_numpy()
            sums = np.append(0, np.cumsum(gains[lists.values.to_numpy()[ends[0] : ends[-1]]]))
            yield pa.record_batch(
                [batch["doc_id"], batch["n_words"], pa.array(np.diff(ends).astype(np.int64)), pa.array(np.diff(sums[ends - ends[0]]))], ["doc_id", "n_words", "n_features", "weight"]
            )

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document against the ``target`` texts and draw ``percent`` of those with ``least_words`` words.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    counts the drawn documents from 1 and is null for the others. Equal scores
    rank by ascending id. The noise depends on ``seed`` and the id alone, so
    reruns agree. A null text has no words and weighs 0; a null id counts as
    an empty one. Repeated rows are scored and drawn each. Without a target every
    document is still scored. An empty table gives no rows.
    """
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    hashed = land(features(ids, "text", ["doc_id"], longest, buckets), "text-features")
    gains = bucket_gains(hashed, features(target, text, [], longest, buckets), buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = hashed.mapInArrow(_weighed(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = land(scored.withColumn("score", F.col("weight") + noise), "text-scores")
    enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(enough).count() // 100
    ranked = position_in_order(scored.where(enough).withColumn("below", -F.col("score")), ["below", "doc_id", "n_features", "weight"], "place")
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("place") <= drawn, F.col("place").cast("long"))
    return ranked.select(*columns, rank.alias("rank")).union(scored.where(~enough).select(*columns, F.lit(None).cast("long")))
