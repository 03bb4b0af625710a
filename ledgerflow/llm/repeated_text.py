"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``width`` bytes is assigned to its anchor: the gram inside it
with the smallest hash. Equal windows have equal anchors, so only stretches of
text with one anchor need to be compared. Stretches with equal bytes are
counted and settled by an aggregate; one of each goes on. What is left are the
different surroundings of repeated text. They are grouped by anchor and sorted
as suffixes, and neighbours in that order with a common prefix of ``width``
bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import land, text_key
from ledgerflow.llm.suffixes import repeated_windows

#: Bytes that must recur for a repeat to be found, and the length of the grams that anchor them.
WIDTH, GRAM = 400, 128
#: Different stretches that one task compares by sorting. An anchor with more has its windows counted by their digests.
LARGEST_GROUP = 4000
#: Bytes that are hashed, or sorted, at a time.
PIECE, BATCH = 1 << 20, 4 << 20

_ODD = 0x9E3779B97F4A7C15
_LOW = np.uint64(1023)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p)


def stretches(parts: list[bytes], width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut the window starts of each part into runs with one anchor.

    Returns, per run: the part, the first and last start, the anchor's hash and
    the hash of all bytes that the run's windows cover.
    """
    lengths = np.array([len(p) for p in parts])
    x = np.frombuffer(b"".join(parts), np.uint8)
    n, span = len(x), width - gram + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[x] * _powers(pow(_ODD, -1, 2**64), n), out=sums[1:])
    up = _powers(_ODD, n)
    h = _mixed((sums[gram:] - sums[:-gram]) * up[: n - gram + 1])
    # Smallest hash of each window, the leftmost of equal ones: from the minima up to and from the edges of blocks.
    keys = np.full((len(h) // span + 2) * span, 2**64 - 1, np.uint64)
    keys[: len(h)] = (h & ~_LOW) | (np.arange(len(h)) % span).astype(np.uint64)
    blocks = keys.reshape(-1, span)
    head = np.minimum.accumulate(blocks, 1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    ends = np.cumsum(lengths)
    part = np.repeat(np.arange(len(parts)), lengths)
    first = np.flatnonzero(np.arange(n) + width <= ends[part])
    last = first + span - 1
    left, right = tail[first], head[last]
    in_left = (left & ~_LOW) <= (right & ~_LOW)
    anchor = np.where(in_left, first // span * span + (left & _LOW).astype(np.int64), last // span * span + (right & _LOW).astype(np.int64))
    owner = part[first]
    new = np.ones(len(first), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    close = np.append(begin[1:], len(first)) - 1
    s, e = first[begin], first[close]
    covered = _mixed((sums[e + width] - sums[s]) * up[s]) ^ (e - s).astype(np.uint64)
    offset = (ends - lengths)[owner[begin]]
    return owner[begin], s - offset, e - offset, h[anchor[begin]], covered


def _stretch_rows(width: int, gram: int):
    schema = pa.schema([("key", pa.binary()), ("first", pa.int64()), ("last", pa.int64()), ("anchor", pa.int64()), ("bytes", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts, offsets, size = [], [], [], 0

            def flush():
                who, s, e, anchor, covered = stretches(parts, width, gram)
                at = np.array(offsets)[who]
                return pa.record_batch([pa.array(keys, pa.binary()).take(pa.array(who)), pa.array(s + at), pa.array(e + at), pa.array(anchor.view(np.int64)), pa.array(covered.view(np.int64))], schema=schema)

            for key, text in zip(batch["key"], batch["text"], strict=True):
                raw = text.as_buffer()
                for i in range(0, len(raw) - width + 1, PIECE):  # a long text in pieces, each window in one of them
                    keys.append(key.as_py())
                    parts.append(raw[i : i + PIECE + width - 1].to_pybytes())
                    offsets.append(i)
                    size += len(parts[-1])
                    if size >= PIECE:
                        yield flush()
                        keys, parts, offsets, size = [], [], [], 0
            if parts:
                yield flush()

    return rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are listed beside each text."""
    for batch in batches:
        out, size = [], 0
        for text, listed in zip(batch["text"], batch["wanted"], strict=True):
            raw = text.as_buffer()
            for x in listed.as_py():
                out.append(x | {"text": raw[x["first"] : x["stop"]].to_pybytes()})
                size += len(out[-1]["text"])
            if size > BATCH:
                yield pa.RecordBatch.from_pylist(out, _CUT)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, _CUT)


_CUT = pa.schema([("anchor", pa.int64()), ("bytes", pa.int64()), ("text", pa.binary())])


def _sort_rows(width: int):
    schema = pa.schema([("bytes", pa.int64()), ("from", pa.int64()), ("to", pa.int64())])

    def found(ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
        cols: list[list[int]] = [[], [], []]
        for i, hits in zip(ids, repeated_windows(parts, width), strict=True):
            if len(hits):
                gap = np.flatnonzero(np.diff(hits) > 1)
                begin, close = hits[np.append(0, gap + 1)], hits[np.append(gap, len(hits) - 1)]
                cols[0] += [i] * len(begin)
                cols[1] += begin.tolist()
                cols[2] += close.tolist()
        return pa.record_batch([pa.array(c, pa.int64()) for c in cols], schema=schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, ids, parts, size = None, [], [], 0
        for batch in batches:
            for a, i, t in zip(batch["anchor"].to_pylist(), batch["bytes"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if a != anchor and size >= BATCH:  # only between anchors, so that each group stays whole
                    yield found(ids, parts)
                    ids, parts, size = [], [], 0
                anchor = a
                ids.append(i)
                parts.append(t)
                size += len(t)
        if parts:
            yield found(ids, parts)

    return rows


def repeated_spans(docs: DataFrame, text: str = "text", width: int = WIDTH, gram: int = GRAM, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Starts of windows of ``width`` bytes that occur at two places or more, as runs.

    Returns ``key`` (:func:`text_key` of the text), ``first`` and ``last``
    start. Copies of a text share their rows. Null and short texts have none.
    """
    texts = docs.select(text_key(text).alias("key"), F.col(text).cast("binary").alias("text")).where(F.octet_length(text) >= width)
    runs = land(texts.mapInArrow(_stretch_rows(width, gram), "key binary, first long, last long, anchor long, bytes long").withColumn("id", F.monotonically_increasing_id()), "stretches")
    distinct = land(runs.groupBy("bytes").agg(F.count("*").alias("n"), F.min("anchor").alias("anchor"), F.min("id").alias("id")), "distinct-stretches")
    groups = distinct.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    wanted = runs.join(distinct.join(groups, "anchor").select("id"), "id").select("key", F.struct("anchor", "bytes", "first", (F.col("last") + width).alias("stop")).alias("x"))
    wanted = wanted.groupBy("key").agg(F.collect_list("x").alias("wanted"))
    parts = land(texts.dropDuplicates(["key"]).join(wanted, "key").select("text", "wanted").mapInArrow(_cut, "anchor long, bytes long, text binary"), "surroundings")
    sizes = parts.groupBy("anchor").agg(F.count("*").alias("size"))
    large = sizes.where(F.col("size") > largest_group)
    sortable = parts.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    by_order = sortable.mapInArrow(_sort_rows(width), "bytes long, `from` long, `to` long")
    windows = parts.join(large, "anchor", "left_semi").selectExpr("bytes", f"posexplode(transform(sequence(1, octet_length(text) - {width - 1}), i -> unhex(md5(substring(text, i, {width}))))) AS (`from`, window)")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    by_digest = windows.join(again, "window", "left_semi").select("bytes", F.col("from").cast("long"), F.col("from").cast("long").alias("to"))
    inside = runs.join(by_order.unionByName(by_digest), "bytes").selectExpr("key", "first + `from` AS first", "first + `to` AS last")
    whole = runs.join(distinct.where("n > 1"), "bytes", "left_semi").select("key", "first", "last")
    return whole.unionByName(inside).groupBy("key", "first").agg(F.max("last").alias("last"))


def _without(width: int, keep_text: bool):
    schema = pa.schema([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["_text"], batch["_spans"], strict=True):
                raw, at, kept, removed, n = text.as_buffer().to_pybytes(), 0, [], 0, 0
                stop = -1
                for s in sorted((x["first"], x["last"] + width) for x in spans.as_py() or ()):
                    if s[0] > stop:
                        n += 1
                        kept.append(raw[at : s[0]])
                        stop = s[0]
                    removed += max(0, s[1] - stop)
                    at = stop = max(stop, s[1])
                rest = b"".join([*kept, raw[at:]])
                out.append((len(raw), removed, n, hashlib.sha256(rest).hexdigest(), rest if keep_text else None))
            made = [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True) if out else [[]] * 5, schema, strict=True)]
            names = [c for c in batch.schema.names if c not in ("_text", "_spans")]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *made], [*names, *schema.names])

    return rows


def remove_repeats(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), width: int = WIDTH, keep_text: bool = True, **more) -> DataFrame:
    """Take out every byte that lies in a repeated string of ``width`` bytes.

    Returns one row per document: the ``keep`` columns, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept``, the bytes left (null with ``keep_text=False``). A null text
    counts as empty. A document that occurs twice loses all its bytes in both
    places if it has ``width`` or more. An empty table gives no rows. Other
    columns, whatever their names, are ignored.
    """
    spans = repeated_spans(docs, text, width, **more).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"), text_key(text).alias("_key"))
    joined = rows.join(spans, rows["_key"] == spans["key"], "left").select(*keep, "_text", "_spans")
    made = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return joined.mapInArrow(_without(width, keep_text), f"{kept}, {made}")
