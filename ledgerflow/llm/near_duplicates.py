"""Groups of near-duplicate texts by SimHash fingerprints.

Two fingerprints within ``distance`` bits must be close in at least one part of
their bits, if the parts' thresholds plus one add up to more than ``distance``
(the generalised pigeonhole principle). Bits that tend to agree go into one
part, since together they tell texts apart less. The thresholds are chosen by
dynamic programming on the number of candidates that each would give, estimated
from bit statistics of all fingerprints. Every candidate pair is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.storage import land, text_key

BITS = 64
#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE, DISTANCE = 4, 4
#: Fingerprints with one value in one part above which the part is refined by the other bits.
LARGEST_BUCKET = 20_000
#: What it costs to move one more row, in comparisons.
ROW_COST = 20


def fingerprint(text: str, shingle: int = SHINGLE, seed: int = 42) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], seed) for a, b in zip(starts, starts[shingle:], strict=False)] or [digest(joined, seed)]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = np.array(hashes[i : i + (1 << 15)], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle: int = SHINGLE) -> DataFrame:
    """The ``keep`` columns and ``fingerprint`` (long) of each row; null texts count as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([fingerprint(t or "", shingle) for t in batch["_text"].to_pylist()], pa.int64())
            names = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), made], [*names, "fingerprint"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(rows, f"{fields}fingerprint long")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are both set, summed over a task's fingerprints."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        raw = batch["fingerprint"].to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
        for i in range(0, len(raw), 1 << 16):
            bits = np.unpackbits(raw[i : i + (1 << 16)], axis=1).astype(np.float32)
            total += bits.T @ bits
    yield pa.record_batch([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])


def partition_bits(together: np.ndarray, n: int, count: int) -> list[list[int]]:
    """Split the bits into ``count`` parts of about equal size, correlated ones side by side."""
    p = np.diag(together) / n
    spread = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    tie = np.abs(together / n - np.outer(p, p)) / spread
    left, parts = set(range(BITS)), []
    for k in range(count):
        part = [max(left, key=lambda b: (tie[b, sorted(left)].sum(), b))]
        left.discard(part[0])
        while len(part) < (BITS - sum(map(len, parts))) // (count - k):
            part.append(max(left, key=lambda b: (tie[b, part].sum(), b)))
            left.discard(part[-1])
        parts.append(sorted(part))
    return parts


def choose_parts(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits and their thresholds, with the fewest candidates to expect.

    Returns (bits, threshold) of each part that is searched; bit 0 is the highest.
    """
    p = np.diag(together) / n
    differ = 2 * p * (1 - p)
    best: tuple[float, list] = (float("inf"), [])
    for count in range(1, distance + 2):
        parts = partition_bits(together, n, count)
        plans = {0: (0.0, [])}  # thresholds plus one so far: cost and choice
        for part in parts:
            odds = np.zeros(len(part) + 1)
            odds[0] = 1
            for b in part:
                odds[1:] = odds[1:] * (1 - differ[b]) + odds[:-1] * differ[b]
                odds[0] *= 1 - differ[b]
            new: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, min(2, len(part), distance - used) + 1):
                    rows = sum(comb(len(part), r) for r in range(t + 1))
                    price = cost + (n * odds[: t + 1].sum() + ROW_COST * rows if t >= 0 else 0)
                    if price < new.get(used + t + 1, (float("inf"),))[0]:
                        new[used + t + 1] = (price, [*chosen, (part, t)] if t >= 0 else chosen)
            plans = new
        if distance + 1 in plans:
            best = min(best, plans[distance + 1], key=lambda x: x[0])
    return best[1]


def _mask(bits: list[int]) -> int:
    return int.from_bytes(sum(1 << (BITS - 1 - b) for b in bits).to_bytes(8, "big"), "big", signed=True)


def _keys(parts: list[tuple[list[int], int]], value: Column) -> Column:
    """One struct for each part and each flip of up to its threshold of bits."""

    def of(i: int, kept: Column, flip: int) -> Column:
        return F.struct(F.lit(i).alias("part"), kept.bitwiseXOR(F.lit(flip)).alias("value"), F.lit(flip == 0).alias("own"))

    return F.array(*[of(i, value.bitwiseAND(F.lit(_mask(bits))), _mask(list(x))) for i, (bits, t) in enumerate(parts) for r in range(t + 1) for x in combinations(bits, r)])


def _linked(distance: int):
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def links(prints: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, int]]:
        """A tree for each set of members that links hold together: a member leaves the search when it is reached."""
        left, left_own = prints, own
        while len(left) > 1:
            reached, left, left_own = [(left[0], left_own[0])], left[1:], left_own[1:]
            while reached and len(left):
                at, exact = reached.pop()
                near = (np.bitwise_count(left ^ at) <= distance) & (left_own | exact)
                if near.any():
                    for x, o in zip(left[near], left_own[near], strict=True):
                        yield int(at), int(x)
                        reached.append((x, o))
                    left, left_own = left[~near], left_own[~near]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = np.rec.fromarrays([batch[c].to_numpy(zero_copy_only=False) for c in ("key", "fingerprint", "own")], names="key,fp,own")
            table = table if rest is None else np.concatenate([rest, table])
            cuts = np.flatnonzero(table["key"][1:] != table["key"][:-1]) + 1
            last = cuts[-1] if len(cuts) else 0
            yield _made(table, np.append(0, cuts))
            rest = table[last:]
        if rest is not None and len(rest):
            yield _made(rest, np.array([0, len(rest)]))

    def _made(table: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        found = [x for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1 for x in links(table["fp"][a:b].view(np.uint64), table["own"][a:b])]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch([pa.array(np.ascontiguousarray(pairs[:, 0])), pa.array(np.ascontiguousarray(pairs[:, 1]))], schema=schema)

    return rows


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """Links ``u``, ``v`` that connect all distinct fingerprints within ``distance`` bits, directly or over others.

    ``prints`` has one row for each distinct ``fingerprint``. A part whose
    value too many fingerprints share is searched again by the rest of the bits.
    """
    n = prints.count()
    if n < 2:
        return prints.selectExpr("fingerprint AS u", "fingerprint AS v").limit(0)
    cells = prints.mapInArrow(_together, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()  # BITS x BITS numbers
    together = np.zeros(BITS * BITS)
    together[[c["cell"] for c in cells]] = [c["n"] for c in cells]
    parts = choose_parts(together.reshape(BITS, BITS), n, distance)
    value = F.col("fingerprint")
    rows = prints.select("fingerprint", F.explode(_keys(parts, value)).alias("k")).select("fingerprint", "k.*")
    large = rows.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > largest_bucket).drop("n")
    others = [F.when(F.col("part") == i, F.array(*[F.struct(F.lit(j + 1).alias("finer"), value.bitwiseAND(F.lit(_mask(rest[j :: distance + 1]))).alias("more")) for j in range(distance + 1)])) for i, (bits, _) in enumerate(parts) for rest in [[b for b in range(BITS) if b not in bits]]]
    finer = rows.join(large, ["part", "value"], "left_semi").withColumn("k", F.explode(F.coalesce(*others))).select("fingerprint", "own", F.xxhash64("part", "value", "k.finer", "k.more").alias("key"))
    plain = rows.join(large, ["part", "value"], "left_anti").select("fingerprint", "own", F.xxhash64("part", "value").alias("key"))
    return plain.unionByName(finer).repartition("key").sortWithinPartitions("key").mapInArrow(_linked(distance), "u long, v long")


def _grouped(docs: DataFrame, text: str, doc_id: str, keep: tuple[str, ...], shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``keep``, ``fingerprint``, ``root`` (one fingerprint for the whole group) and ``component_id``."""
    prints = land(fingerprints(docs.withColumn("doc_id", F.col(doc_id)), text, ("doc_id", *keep), shingle), "fingerprints")
    distinct = land(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    roots = components(link_fingerprints(distinct.select("fingerprint"), distance))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(placed.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked within ``distance`` bits, over any number of steps.

    Returns, for each row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id in its group. A document without a
    partner is its own group. Null texts count as empty; texts without words
    have fingerprint zero and are linked like others. Null ids count only if a
    group has no other. Empty tables give no rows.
    """
    return _grouped(docs, text, doc_id, (), shingle, distance).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each near-duplicate group, with its columns: that of the smallest id, then of the smallest text key. Equal rows count as one."""
    keyed = docs.withColumn("_key", text_key(text)).withColumn("_id", F.col(doc_id))
    groups = _grouped(keyed, text, "_id", ("_key",), shingle, distance)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("null"), "doc_id", "_key")).alias("x"))
    chosen = first.select(F.col("x.doc_id").alias("_first"), F.col("x._key").alias("_first_key"))
    stays = (F.col("_key") == F.col("_first_key")) & F.col("_id").eqNullSafe(F.col("_first"))
    return keyed.join(chosen, stays, "left_semi").dropDuplicates(["_key", "_id"]).select(*docs.columns)
