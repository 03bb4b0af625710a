"""Search and target sampling against plain computations on small rows that the tests make up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from ledgerflow.llm import lexical_search
from ledgerflow.llm.lexical_search import search
from ledgerflow.llm.target_sampling import gram_crcs, resample
from ledgerflow.llm.vector_search import add_bitmaps, best_matches

# The columns after the text clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, item long, rank string, score string, word string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


@pytest.fixture(scope="module")
def rows():
    """Common and rare words, copies, repeated rows, nulls, texts without words and a long text."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeé7") for _ in range(r.randrange(1, 6))) for _ in range(150)]
    texts = [" ".join(vocabulary[min(int(r.expovariate(0.04)), 149)] for _ in range(r.randrange(1, 120))) for _ in range(150)]
    texts += [texts[0], texts[0], texts[1].upper(), "", None, "-- !?\n", "Z" * 5000, " ".join(r.choice(vocabulary) for _ in range(30_000)), "Ünï,cödé ünï"]
    made = [(i, t, 1, "x", None, "y") for i, t in enumerate(texts)]
    return [*made, made[3], made[3]]


@pytest.fixture(scope="module")
def items(rows):
    r = random.Random(6)
    made = [(i, " ".join(r.choices(words(rows[r.randrange(150)][1]), k=12))) for i in range(25)]
    return [*made, made[0], (30, None), (31, "?"), (32, "ünï unheard"), (None, "a b"), (33, rows[0][1])]


def ranked(rows, items, k):
    texts = [(r[0], Counter(words(r[1]))) for r in rows]
    n = sum(1 for _, c in texts if c)
    length = sum(c.total() for _, c in texts)
    held = Counter(t for _, c in texts for t in c)
    want = Counter()
    for item_id, text in items:
        scores = []
        for doc_id, c in texts:
            m = 75 + 25 * c.total() * n // length
            parts = (math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text) if c[t])
            scores.append((-sum(parts), doc_id))
        want += Counter((item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k]))
    return want


@pytest.mark.parametrize(("rows_each", "query_words", "k"), [(2048, 20_000, 20), (7, 90, 3)])
def test_search_equals_scoring_every_document(spark, rows, items, monkeypatch, rows_each, query_words, k):
    monkeypatch.setattr(lexical_search, "QUERY_WORDS", query_words)
    monkeypatch.setattr(lexical_search, "LOOKED_UP", query_words // 2)
    monkeypatch.setattr(lexical_search, "ROWS", rows_each)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, search(docs, asked, k).collect())) == ranked(rows, items, k)


def test_search_without_documents_or_items(spark, rows, items):
    docs, asked = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert search(docs.limit(0), asked).count() == 0
    assert search(docs, asked.limit(0)).count() == 0
    assert search(docs, asked).columns == search(docs.limit(0), asked).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("longest", [1, 3])
def test_crcs_of_word_runs_follow_from_running_ones(longest):
    r = random.Random(1)
    for _ in range(200):
        texts = [r.choice([None, "", "A b,C", " Ünï x1 " + "z" * r.randrange(300) + " q", "a b c d e f g"]) for _ in range(r.randrange(5))]
        found = [words(t) for t in texts]
        want = [crc32(" ".join(w[i : i + n]).encode()) for w in found for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        crcs, runs, counts = gram_crcs(texts, longest)
        assert crcs.tolist() == want
        assert counts.tolist() == [len(w) for w in found]
        assert runs.sum() == len(want)


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (2, 50)])
def test_resampling_scores_and_draws(spark, rows, items, longest, buckets):
    def counted(text):
        w = words(text)
        return [crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    corpus, target = Counter(b for r in rows for b in counted(r[1])), Counter(b for _, t in items for b in counted(t))
    gain = [math.floor(1000 * math.log((target[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (target.total() + buckets)))) for b in range(buckets)]
    want = []
    for r in rows:
        h = int(hashlib.sha256(f"2024:{r[0]}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in counted(r[1]))
        want.append([r[0], len(counted(r[1])), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words(r[1]))])
    able = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0]))
    for i, w in enumerate(able[: 30 * len(able) // 100]):
        w[4] = i + 1
    docs, texts = spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    found = resample(docs, texts, percent=30, longest=longest, buckets=buckets)
    assert Counter(map(tuple, found.collect())) == Counter(tuple(w[:5]) for w in want)
    assert resample(docs.limit(0), texts).count() == 0
    assert resample(docs, texts.limit(0)).count() == len(rows)


def test_bitmaps_add_up():
    r = np.random.default_rng(4)
    for _ in range(50):
        weighted = [r.integers(0, 2**64, (r.integers(0, 9), 2), np.uint64) for _ in range(r.integers(1, 6))]
        one = [np.unpackbits(w.view(np.uint8), axis=1, bitorder="little").astype(int).sum(axis=0) for w in weighted]
        total = [np.unpackbits(t.view(np.uint8), bitorder="little").astype(int) for t in add_bitmaps(weighted)]
        assert (sum(x << p for p, x in enumerate(one)) == sum(x << p for p, x in enumerate(total))).all()


def test_best_matches_equal_all_products(spark):
    r = random.Random(8)
    vectors = [(i, [r.choice([r.gauss(0, 0.2), 0.25, -0.001, 40.0 if i % 97 == 0 else 0.1]) for _ in range(12)], i) for i in range(600)]
    vectors += [(1000 + i, vectors[50][1], 0) for i in range(40)]  # many ties
    odd = [(2000, None, 0), (2050, [0.1] * 11 + [None], 0), (2100, [0.1] * 11 + [math.inf], 0), (2101, [math.nan] * 12, 0), (2150, [0.5, -0.5], 0), (2151, [0.5], 0), (2200, [], 0), (None, [0.1] * 12, 0)]
    repeated = [vectors[50], vectors[51], vectors[51]]
    table = [*vectors, *odd, *repeated]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in table if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = Counter()
    for own, q in whole:
        if own % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v in whole if len(v) == len(q) and i != own)
            want += Counter((own, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5]))
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, score int").repartition(3)
    assert Counter(map(tuple, best_matches(df, df.where("vec_id % 50 = 0")).collect())) == want
    assert best_matches(df.limit(0), df.limit(0)).count() == 0
    with pytest.raises(Exception, match="too large"):
        best_matches(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>"), df).count()
