"""Ranked full-text search over bit-sliced Bloom signatures.

Documents of similar length share a block. Each has a signature with a few bits
per word, and further bits for words that it holds twice, three times and so
on. The block stores the signatures as bitmaps over its documents, one per bit
position. A query combines the bitmaps of its words. Some of the bits that it
finds are false, but none is missing, so the words' weights summed over them are
an upper bound of each document's score. Every document whose bound reaches
the score of the best ones known is scored from its text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.storage import land
from ledgerflow.llm.words import pieces, words

#: Occurrences from which a word has further bits in a signature.
LEVELS = (1, 2, 3, 4, 6, 9, 14, 22)
#: Bits per word and level, and how many bits a signature has for each one set.
PROBES, ROOM = 3, 5
#: Documents of a block, and the bits of their signatures, at most (a single document may need more).
ROWS, BITS = 2048, 1 << 26
#: Distinct words of documents that a task gathers before it cuts blocks.
GATHERED = 4_000_000
#: Words of the queries that travel to the tasks together, and that are looked up together, about.
QUERY_WORDS, LOOKED_UP = 200_000, 20_000

_INDEX = "shortest long, longest long, n_docs long, n_words long, width long, ids array<long>, bits binary, terms array<long>, holders array<long>"


class _Hashes(dict):
    """64-bit hashes of words, kept once worked out."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = found = xxh3_64_intdigest(word)
        return found


def _bits(hashes: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """Signature bits of words that occur ``LEVELS[level]`` times or more (one row per word)."""
    mixed = (hashes ^ np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    start, step = mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return ((start[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(width)).astype(np.int64)


def _block(ids: pa.Array, sizes: np.ndarray, hashes: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
    """One row of the index for documents with these ids, numbers of words, and distinct words with their occurrences."""
    doc = np.repeat(np.arange(len(sizes)), [len(h) for h in hashes])
    term, often = np.concatenate(hashes), np.concatenate(times)
    parts = [(doc[often >= least], term[often >= least], level) for level, least in enumerate(LEVELS)]
    width = max(64, PROBES * ROOM * int(sum(np.bincount(d, minlength=len(sizes)) for d, _, _ in parts).max()))
    signatures = np.zeros((width, len(sizes)), bool)
    for d, t, level in parts:
        signatures[_bits(t, level, width), d[:, None]] = True
    terms, holders = np.unique(term, return_counts=True)
    figures = [sizes.min(), sizes.max(), len(sizes), sizes.sum(), width]
    columns = [*(pa.array([int(x)]) for x in figures), pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([np.packbits(signatures, axis=1).tobytes()])]
    columns += [pa.ListArray.from_arrays([0, len(terms)], pa.array(x.view(np.int64))) for x in (terms, holders)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _INDEX.split(", ")])


def _blocks(ids: list[int | None], sizes: list[int], hashes: list[np.ndarray], times: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sorts documents by length and cuts them where lengths begin to change the scores."""
    size = np.array(sizes)
    order = np.argsort(size, kind="stable")
    base, first, held = 3 * size.mean(), 0, 0
    for i, at in enumerate([*order.tolist(), None]):
        needs = 2 * PROBES * ROOM * len(hashes[at]) if at is not None else 0
        if i > first and (at is None or i - first == ROWS or (i - first + 1) * max(held, needs) > BITS or base + size[at] > 1.1 * (base + size[order[first]])):
            part = order[first:i].tolist()
            yield _block(pa.array([ids[k] for k in part], pa.int64()), size[part], [hashes[k] for k in part], [times[k] for k in part])
            first, held = i, 0
        held = max(held, needs)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all texts with at least one word: one row per block of documents."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        gathered: tuple[list, list, list, list] = ([], [], [], [])
        total = 0
        for part in pieces(batches):
            for key, content in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                counts = Counter(words(content))
                if not counts:
                    continue
                found = np.fromiter(map(known.__getitem__, counts), np.uint64, len(counts)), np.fromiter(counts.values(), np.int32, len(counts))
                for column, value in zip(gathered, (key, counts.total(), *found), strict=True):
                    column.append(value)
                total += len(counts)
                if total > GATHERED:
                    yield from _blocks(*gathered)
                    gathered, total = ([], [], [], []), 0
        if total:
            yield from _blocks(*gathered)

    return land(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(build, _INDEX), "signatures")


def share(times, shortness):
    """What a word that a document holds ``times`` times adds to its score, for a weight of 1."""
    return 1_000_000_000 * times // (1000 * times + 12 * shortness)


@dataclass
class _Queries:
    """A block of items with their words' weights, and the statistics of all documents."""

    n_docs: int
    n_words: int
    words: dict[int, list[tuple[bytes, int]]]
    least: dict[int, int]

    def parts(self) -> Iterator[list[int]]:
        """The items in groups of about ``LOOKED_UP`` words."""
        part, size = [], 0
        for item, found in self.words.items():
            part.append(item)
            size += len(found)
            if size >= LOOKED_UP:
                yield part
                part, size = [], 0
        if part:
            yield part

    def shortness(self, length: int) -> int:
        return 75 + 25 * length * self.n_docs // self.n_words

    def bounds(self, block: dict) -> Iterator[tuple[int, np.ndarray]]:
        """For each item, an upper bound of every document's score in a block of the index."""
        bitmaps = np.frombuffer(block["bits"], np.uint8).reshape(block["width"], -1)
        shortness = self.shortness(block["shortest"])
        most = [min(later - 1, block["longest"]) for later in LEVELS[1:]] + [block["longest"]]
        reach = np.array([0.0, *(share(max(m, 1), shortness) for m in most)])
        for part in self.parts():
            place: dict[bytes, int] = {}
            at = [[place.setdefault(w, len(place)) for w, _ in self.words[item]] for item in part]
            terms = np.fromiter(map(xxh3_64_intdigest, place), np.uint64, len(place))
            levels = np.zeros((len(terms), block["n_docs"]), np.uint8)
            alive, held = np.arange(len(terms)), np.uint8(255)
            for level in range(len(LEVELS)):
                held = np.bitwise_and.reduce(bitmaps[_bits(terms[alive], level, block["width"])], axis=1) & held
                some = held.any(axis=1)
                alive, held = alive[some], held[some]
                levels[alive] += np.unpackbits(held, axis=1, count=block["n_docs"])
            for item, rows in zip(part, at, strict=True):
                # Sums stay below 2**53, so they are exact.
                yield item, np.array([w for _, w in self.words[item]], float) @ reach[levels[rows]]

    def likely(self, k: int):
        """Finds the ``k`` documents with the highest bounds among those that a task sees, for each item."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for block in _rows(batches):
                ids = np.array([-1 if x is None else x for x in block["ids"]])
                for item, bound in self.bounds(block):
                    old = best.get(item, (np.zeros(0), np.zeros(0, np.int64)))
                    some = np.flatnonzero(bound > (old[0].min() if len(old[0]) == k else 0))
                    if len(some):
                        bounds, found = np.append(old[0], bound[some]), np.append(old[1], ids[some])
                        first = np.argsort(-bounds, kind="stable")[:k]
                        best[item] = bounds[first], found[first]
            for item, (bounds, found) in best.items():
                yield pa.record_batch([pa.array([item] * len(found), pa.int64()), pa.array(found), pa.array(bounds)], ["item", "doc_id", "bound"])

        return find

    def possible(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finds every document whose bound reaches the least score of interest of some ``items``."""
        for block in _rows(batches):
            found: dict[int | None, list[int]] = {}
            for item, bound in self.bounds(block):
                for j in np.flatnonzero(bound >= self.least.get(item, 1)).tolist():
                    found.setdefault(block["ids"][j], []).append(item)
            yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], ["doc_id", "items"])

    def best(self, k: int):
        """Scores documents from their texts for the items that they came up for. A task returns the ``k`` best of each item."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[int, list[tuple[int, int]]] = {}
            for part in pieces(batches, 100):
                for doc_id, text, items in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "items")), strict=True):
                    counts = Counter(words(text))
                    shortness = self.shortness(counts.total())
                    parts = {w: share(n, shortness) for w, n in counts.items()}
                    for item in items:
                        found = best.setdefault(item, [])
                        found.append((-sum(weight * parts[w] for w, weight in self.words[item] if w in parts), doc_id))
                        if len(found) > 4 * k:
                            best[item] = sorted(found)[:k]
            rows = [(item, doc_id, -score) for item, found in best.items() for score, doc_id in sorted(found)[:k]]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

        return score


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        rows = [(item, word, times) for item, text in zip(part["item"].to_pylist(), part["text"].to_pylist(), strict=True) for word, times in Counter(words(text)).items()]
        items, found, times = zip(*rows, strict=True) if rows else ((), (), ())
        hashes = np.array([xxh3_64_intdigest(w) for w in found], np.uint64).view(np.int64)
        yield pa.record_batch([pa.array(items, pa.int64()), pa.array(found, pa.binary()), pa.array(hashes), pa.array(times, pa.int64())], ["item", "word", "term", "times"])


def _best(found: DataFrame, k: int, order: str = "score") -> DataFrame:
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.desc(order), "doc_id"))
    return found.where(F.col(order) > 0).withColumn("rank", rank).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, by the words that they share.

    A word weighs more the fewer documents hold it. Its part in a score grows
    with its occurrences in the document, ever more slowly, and shrinks with
    the document's length. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``;
    equal scores rank by ascending id.

    Null and empty texts have no words: such documents are never found, and such
    items find nothing. Documents without an id count in the statistics but
    can't be named, so they are left out. Documents that share an id, and
    repeated rows of both tables, are ranked each. An empty table gives no rows.

    Items are answered in blocks of about ``QUERY_WORDS`` words (more only if a
    single item has more), which go to the tasks by way of the driver.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    index = build_index(texts)
    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    named = land(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), "search-items")
    asked = land(named.select("item", "text").mapInArrow(_query_words, "item long, word binary, term long, times long"), "search-words")
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select("t.terms", "t.holders")
    held = held.join(asked.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi").groupBy(F.col("terms").alias("term")).agg(F.sum("holders").alias("holders"))
    rarity = F.floor(1000 * F.log((2.0 * (n_docs or 0) + 2) / (2.0 * F.col("holders") + 1)))
    # A word that no document holds can't add to a score.
    weighted = asked.join(held, "term").select("item", "word", (rarity * F.col("times")).alias("weight"))
    groups = max(1, -(-asked.count() // QUERY_WORDS))
    weighted = land(weighted.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(groups))), "search-weights")
    signatures = index.drop("n_words", "terms", "holders")
    pair = "item long, doc_id long"

    def scores(queries: _Queries, wanted: DataFrame) -> DataFrame:
        """The best scores of documents with the ``items`` that each is scored for."""
        once = wanted.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
        return texts.join(once, "doc_id").select("doc_id", "text", "items").mapInArrow(queries.best(k), f"{pair}, score long")

    results = spark.createDataFrame([], f"{pair}, score long, rank int")
    for group in range(groups if n_docs else 0):
        queries = _Queries(n_docs, n_words, {}, {})
        for item, word, weight in weighted.where(F.col("part") == group).select("item", "word", "weight").collect():
            queries.words.setdefault(item, []).append((bytes(word), weight))
        likely = _best(signatures.mapInArrow(queries.likely(k), f"{pair}, bound double"), k, "bound")
        queries.least = dict(map(tuple, _best(scores(queries, likely.select("doc_id", F.array("item").alias("items"))), k).where(F.col("rank") == k).select("item", "score").collect()))
        possible = land(signatures.mapInArrow(queries.possible, "doc_id long, items array<long>"), "search-possible")
        results = results.union(_best(scores(queries, possible), k))
    return results.join(named, "item").select("item_id", "rank", "doc_id", "score")
