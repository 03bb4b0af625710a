"""Exact search for the vectors with the largest inner products, over bit-sliced columns.

Vectors become integers. A block of rows stores each component as bitmaps over
its rows, one per binary digit, of which only the leading ones are kept. A
query adds the bitmaps of all components at once, weighted by its own digits.
The sum is known up to what the dropped digits can add, so reading it from its
highest slice downward tells which rows can be among the best. Only those are
multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.storage import land

#: Rows of a block of the index, and vectors that are looked up together.
ROWS, QUERIES = 16_384, 512
#: Leading binary digits of each component that have bitmaps.
SLICES = 6
#: Largest component, so that scores fit 64 bits.
LARGEST = 1 << 26


def integers(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``vec_id`` and ``whole``, the vector's components times ``scale``, rounded down. Vectors that miss a finite component are left out."""
    whole = F.transform(F.col(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("whole"))


def sliced(whole: np.ndarray, keep: int = SLICES) -> tuple[np.ndarray, int]:
    """Bitmaps of each column's ``keep`` leading digits above its least value, with their complements, and how many digits are dropped.

    The bitmaps' axes are: plain or complement, column, digit, row / 64.
    """
    above = whole - whole.min(axis=0)
    drop = max(0, int(above.max(initial=0)).bit_length() - keep)
    padded = np.zeros((whole.shape[1], -(-len(whole) // 64) * 64), np.int64)
    padded[:, : len(whole)] = (above >> drop).T
    digits = (padded[:, None] >> np.arange(keep)[None, :, None]) & 1
    bitmaps = np.packbits(digits.astype(np.uint8), axis=2, bitorder="little").view("<u8")
    return np.stack([bitmaps, ~bitmaps]), drop


def add_bitmaps(weighted: list[np.ndarray]) -> list[np.ndarray]:
    """Row by row, the sum of bitmaps of which those in ``weighted[p]`` count 2**p. Returns the sum's own bitmaps, the lowest digit first."""
    total: list[np.ndarray] = []
    carried: list[np.ndarray] = []
    while len(total) < len(weighted) or carried:
        here = np.concatenate([*weighted[len(total) : len(total) + 1], *carried])
        carried = []
        while len(here) > 2:  # three bitmaps make one of the same weight and one of twice the weight
            third = len(here) // 3
            a, b, c = here[:third], here[third : 2 * third], here[2 * third : 3 * third]
            odd = a ^ b
            carried.append((a & b) | (odd & c))
            here = np.concatenate([odd ^ c, here[3 * third :]])
        if len(here) == 2:
            carried.append(here[:1] & here[1:])
            here = here[:1] ^ here[1:]
        total.append(here[0] if len(here) else np.zeros(weighted[0].shape[1], np.uint64))
    return total


def can_be_best(total: list[np.ndarray], rows: np.ndarray, k: int, slack: int) -> np.ndarray:
    """Bitmap of the ``rows`` whose sum is at most ``slack`` below the ``k``-th largest."""
    level, found, least = rows, 0, 0
    for p in reversed(range(len(total))):
        ones = level & total[p]
        n = int(np.bitwise_count(ones).sum())
        if found + n >= k:
            level, least = ones, least | 1 << p
        else:
            found, level = found + n, level & ~total[p]
    least = max(0, least - slack)
    more, equal = np.zeros_like(rows), rows
    for p in reversed(range(len(total))):
        if least >> p & 1:
            equal = equal & total[p]
        else:
            more, equal = more | (equal & total[p]), equal & ~total[p]
    return more | equal


def best_rows(query: np.ndarray, whole: np.ndarray, ids: np.ndarray, own: int, index: tuple[np.ndarray, int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of a block, without those that carry the id ``own``. ``index`` holds the block's bitmaps, their complements, and how many digits are dropped."""
    both, drop = index
    size, keep = np.abs(query), both.shape[2]
    # Digits 1, 0 and -1: fewer of them differ from 0 than of plain binary ones.
    half, sum3 = size >> 1, size + (size >> 1)
    ones, minus_ones = sum3 & (half ^ sum3), half & (half ^ sum3)
    digits = np.where(query < 0, [minus_ones, ones], [ones, minus_ones])
    weighted: list[list[np.ndarray]] = [[both[0, 0, :0]] for _ in range(int(digits.max(initial=0)).bit_length() + keep)]
    for i in range(len(weighted) - keep):
        part = both[digits >> i & 1 == 1]
        for j in range(keep):
            weighted[i + j].append(part[:, j])
    rows = np.zeros(both.shape[3] * 64, np.uint8)
    rows[: len(ids)] = ids != own
    slack = (((1 << drop) - 1) * int(size.sum())) >> drop
    kept = can_be_best(add_bitmaps([np.concatenate(w) for w in weighted]), np.packbits(rows, bitorder="little").view("<u8"), k, slack)
    at = np.flatnonzero(np.unpackbits(kept.view(np.uint8), bitorder="little"))
    scores = whole[at] @ query
    first = np.lexsort((ids[at], -scores))[:k]
    return ids[at][first], scores[first]


def _packed(rows_each: int):
    """Packs vectors of equal length into blocks of up to ``rows_each`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, whole = (np.concatenate(x) for x in zip(*waiting.pop(width), strict=True))
            if np.abs(whole).max(initial=0) > LARGEST:
                raise ValueError("a vector's component is too large for 64-bit scores")
            return pa.record_batch([pa.array([width], pa.int32()), pa.array([ids.astype("<i8").tobytes()]), pa.array([whole.astype("<i4").tobytes()])], ["width", "ids", "whole"])

        for batch in batches:
            lists = batch["whole"]
            lengths = np.diff(lists.offsets.to_numpy())
            values, starts, ids = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1], batch["vec_id"].to_numpy()
            for width in np.unique(lengths).tolist():
                mine = np.flatnonzero(lengths == width)
                for i in range(0, len(mine), rows_each):
                    part = mine[i : i + rows_each]
                    if sum(len(x[0]) for x in waiting.get(width, ())) + len(part) > rows_each:
                        yield block(width)
                    waiting.setdefault(width, []).append((ids[part], values[starts[part, None] + np.arange(width)]))
        for width in list(waiting):
            yield block(width)

    return pack


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index, whole, ids = None, None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                if width != row["q_width"]:
                    continue
                if last != (row["ids"], width):  # the rows of one block mostly follow each other
                    last = (row["ids"], width)
                    ids = np.frombuffer(row["ids"], "<i8")
                    whole = np.frombuffer(row["whole"], "<i4").reshape(len(ids), width).astype(np.int64)
                    index = sliced(whole)
                own = np.frombuffer(row["q_ids"], "<i8")
                asked = np.frombuffer(row["q_whole"], "<i4").reshape(len(own), width).astype(np.int64)
                found = [best_rows(q, whole, ids, o, index, k) for q, o in zip(asked, own.tolist(), strict=True)]
                each = [len(f[0]) for f in found]
                places = np.repeat(np.arange(len(own)) + row["block"] * QUERIES, each)
                yield pa.record_batch(
                    [pa.array(places), pa.array(np.repeat(own, each)), pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    ["place", "query_id", "vec_id", "score"],
                )

    return search


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query, the ``k`` vectors with the largest inner products, compared as integers (components times ``scale``, rounded down).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores rank by ascending id. A query never finds rows with its own id, nor
    vectors of another length. Vectors or ids that are null, and vectors with no,
    null or non-finite components, take no part. Repeated queries are answered
    each, and repeated vectors found each. An empty table gives no rows.

    Every block of queries meets every block of vectors, which is the work that
    an exact search over all rows asks for; only ``k`` rows a query leave it.
    """
    packed = "width int, ids binary, whole binary"
    index = land(integers(vectors, vec_id, vector, scale).mapInArrow(_packed(ROWS), packed), "vector-index")
    asked = integers(queries, vec_id, vector, scale).mapInArrow(_packed(QUERIES), packed).withColumn("block", F.monotonically_increasing_id())
    asked = land(asked.select("block", *[F.col(c).alias(f"q_{c}") for c in ("width", "ids", "whole")]), "vector-queries")
    found = index.crossJoin(asked).mapInArrow(_search(k), "place long, query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
