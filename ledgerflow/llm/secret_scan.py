"""Search for credentials in texts: known shapes, and strings that look random.

Known shapes are assignments to names like ``password``, cloud access keys and
long hexadecimal strings. Further strings are tested against the ordinary words
of the corpus: how often each character follows another there says how likely an
ordinary string is, and its encoding says how likely a random one is. Ordinary
strings are R times likelier as random ones in at most one of R cases, whatever
their length. The false-discovery rate of these tests is controlled over each
document. A find must also pass for random in the spread of its characters, in
its runs and in the correlation of neighbours.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import erfc, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: Shortest value of an assignment, access key and hexadecimal string that count.
SHORTEST = {"assign": 8, "access": 16, "hex": 32}
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
#: Alphabets in which random bytes are written, the narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Share of false finds allowed among a document's finds, and the level at which spread, runs or neighbours speak against randomness.
FALSE_SHARE, REJECT = 0.001, 0.001
#: Characters that the background tells apart. All others separate words and share number 0.
SYMBOLS = ENCODINGS["base62"]
_NUMBER = np.zeros(256, np.int64)
_NUMBER[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(1, len(SYMBOLS) + 1)
#: How often a word ends after a character, and goes on with the same kind of character (digit, capital, small letter), where no corpus tells.
ENDS, STAYS = 0.1, 0.8
#: Pairs that this assumption counts for beside those of the corpus, and share of ordinary strings that follow it instead of the corpus.
ASSUMED, FOREIGN = 50.0, 0.1


def count_pairs(texts: list[str]) -> np.ndarray:
    """How often each symbol follows each other one in ordinary words, those too short to be tested."""
    x = _NUMBER[np.frombuffer("\n".join(["", *(_CANDIDATE.sub(" ", t) for t in texts), ""]).encode("utf-8", "replace"), np.uint8)]
    n = len(SYMBOLS) + 1
    return np.bincount(x[:-1] * n + x[1:], minlength=n * n)


def background(pairs: np.ndarray | None = None) -> np.ndarray:
    """Log chance of each symbol after each other one in ordinary strings, from the counts of a corpus if there are any."""
    n = len(SYMBOLS) + 1
    kind = np.repeat([0, 1, 2, 3], [1, 10, 26, 26])
    same = kind[:, None] == kind
    assumed = np.where(same, STAYS / same.sum(1, keepdims=True), (1 - ENDS - STAYS) / (n - 1 - same.sum(1, keepdims=True)))
    assumed[:, 0] = ENDS
    assumed[0] = 1 / n
    counts = np.zeros((n, n)) if pairs is None else pairs.reshape(n, n)
    known = (counts + ASSUMED * assumed) / (counts.sum(1, keepdims=True) + ASSUMED)
    return np.log((1 - FOREIGN) * known + FOREIGN * assumed)


def ordinary(value: str, alphabet: str, usual: np.ndarray) -> float:
    """Highest chance that an ordinary string looks as random as this one."""
    x = _NUMBER[np.frombuffer(value.encode(), np.uint8)]
    rest = max(1, len(alphabet) - len(SYMBOLS))
    random = np.where(x == 0, rest, 1) / len(alphabet)
    return exp(min(0.0, float((usual[np.append(0, x[:-1]), x] - np.log(random)).sum())))


def evenness(value: str, alphabet: str) -> float:
    """Chance that random characters are spread as unevenly, by the chi-squared statistic."""
    n, k = len(value), len(alphabet)
    chi = sum(c * c for c in Counter(value).values()) * k / n - n
    return 0.5 * erfc((chi - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n) / sqrt(2))


def order_tests(value: str, alphabet: str) -> tuple[float, float]:
    """Chances that random characters give so odd a number of runs, and so strong a correlation of neighbours."""
    x = np.array([alphabet.index(c) for c in value], float)
    high = x > (len(alphabet) - 1) / 2
    a, b, n = int(high.sum()), int((~high).sum()), len(x)
    if not a or not b or x.std() == 0:
        return 0.0, 0.0
    mean = 2 * a * b / n + 1
    deviation = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 1 + int((high[1:] != high[:-1]).sum())
    serial = float(((x[1:] - x.mean()) * (x[:-1] - x.mean())).sum() / ((x - x.mean()) ** 2).sum()) + 1 / n
    return erfc(abs(runs - mean) / deviation / sqrt(2)), erfc(abs(serial) * sqrt(n) / sqrt(2))


def random_strings(text: str, taken: list[tuple[int, int]], usual: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Spans of strings that pass the tests and overlap none of the ``taken`` spans; ``usual`` is the :func:`background`."""
    usual = background() if usual is None else usual
    tested = []
    for m in _CANDIDATE.finditer(text):
        value = m[0]
        if not (re.search(r"[0-9]", value) and re.search(r"[A-Za-z]", value)) or any(a < m.end() and m.start() < b for a, b in taken):
            continue
        alphabet = next((a for a in ENCODINGS.values() if set(value) <= set(a)), None)
        if alphabet:
            tested.append((ordinary(value, alphabet, usual), m.span(), min(evenness(value, alphabet), *order_tests(value, alphabet))))
    tested.sort()
    found = max((i for i, x in enumerate(tested, 1) if x[0] <= FALSE_SHARE * i / len(tested)), default=0)
    return [span for _, span, odd in tested[:found] if odd >= REJECT]


def secret_spans(text: str, usual: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every find, in code points, sorted; kinds as numbered in ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= SHORTEST["assign"]]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= SHORTEST["access"]]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(a, 3, b) for a, b in random_strings(text, [(a, b) for a, _, b in found], usual)]
    return sorted(found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum((count_pairs([t for t in b["_text"].to_pylist() if t]) for b in batches), np.zeros((len(SYMBOLS) + 1) ** 2, np.int64))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])


def corpus_background(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The :func:`background` of all texts of a table."""
    rows = docs.select(F.col(text).alias("_text")).mapInArrow(_pair_rows, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    pairs = np.zeros((len(SYMBOLS) + 1) ** 2)
    for r in rows:  # at most one for each pair of symbols
        pairs[r["pair"]] = r["n"]
    return background(pairs)


def scan_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Find credentials in every text. The texts are read twice, first for the background.

    Returns the ``keep`` columns, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (of the known shapes' spans) and ``spans`` (all finds as
    kind:start:end, joined by commas; empty if none). Null texts count as
    empty; an empty table gives no rows; other columns are ignored.
    """
    names = ("n_assign", "n_access", "n_hex", "base_sha256", "spans")
    usual = corpus_background(docs, text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols: list[list] = [[] for _ in names]
            for t in batch["_text"].to_pylist():
                spans = secret_spans(t or "", usual)
                base = [s for s in spans if s[1] < 3]
                for col, x in zip(cols, (*(sum(s[1] == k for s in base) for k in range(3)), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)), strict=True):
                    col.append(x)
            kept = [c for c in batch.schema.names if c != "_text"]
            made = [pa.array(c, pa.int64() if i < 3 else pa.string()) for i, c in enumerate(cols)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *made], [*kept, *names])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(rows, f"{fields}n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
