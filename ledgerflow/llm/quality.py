"""Quality rules for documents, ordered so that cheap and strict ones come first.

A document is kept if no rule rejects it. The order of the rules never changes
the verdict, only how much work a rejected document takes: each rule's cost and
the share of documents that it rejects are measured on a sample, and the rules
run in the order of rejections per cost until one rejects.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import land

#: Rows on which the rules are timed; they decide on the order only.
SAMPLE = 1000
_SPACE = r"\\x20\\x09-\\x0D"
#: Words of a text, from its column ``_t``.
WORDS = f"filter(split(_t, '[{_SPACE}]+'), w -> w != '')"

_WINDOWS = "transform(sequence(0, size(_w) - 5), i -> xxhash64(_w[i], _w[i + 1], _w[i + 2], _w[i + 3], _w[i + 4]))"
# Equal windows stand side by side once sorted. Their places, in order, cover up to five words each.
_REPEATED = """aggregate(
    array_sort(array_compact(transform(array(array_sort(transform(h, (x, i) -> struct(x AS x, i AS i)))), s ->
        transform(s, (a, k) -> if(a.x <=> get(s, k - 1).x OR a.x <=> get(s, k + 1).x, a.i, NULL)))[0])),
    struct(0L AS n, -5 AS at), (a, i) -> struct(a.n + least(5, i - a.at) AS n, i AS at), a -> a.n)"""

#: Figures of a text ``_t`` with words ``_w``, as SQL.
MEASURES = {
    "n_words": "cast(size(_w) AS long)",
    "word_chars": "cast(char_length(array_join(_w, '')) AS long)",
    "n_symbols": "cast(regexp_count(_t, '[#*$%&|<>]') AS long)",
    "n_dup_lines": f"transform(array(filter(split(_t, '\\n'), l -> l rlike '[^{_SPACE}]')), l -> cast(size(l) - size(array_distinct(l)) AS long))[0]",
    "n_repeat_words": f"CASE WHEN size(_w) < 6 THEN 0L ELSE transform(array({_WINDOWS}), h -> CASE WHEN size(array_distinct(h)) = size(h) THEN 0L ELSE {_REPEATED} END)[0] END",
    "n_lines": f"cast(size(filter(split(_t, '\\n'), l -> l rlike '[^{_SPACE}]')) AS long)",
    "n_capitals": "cast(regexp_count(_t, '[A-Z]') AS long)",
}
#: Figures that every document gets, whatever the rules say.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``rejects``: SQL over the names of ``MEASURES``, true for a document to drop."""

    name: str
    rejects: str


#: Without these a document is not text to learn from.
BASE = (Rule("too short", "n_words < 10"), Rule("repeats itself", "100 * n_repeat_words > 20 * n_words"))
RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule("repeated lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "2 * n_capitals > word_chars"),
)


def _inline(rejects: str, known: tuple[str, ...] = ()) -> str:
    """A rule with its figures written out, but those ``known``, so that they are worked out only if the rule is reached."""
    for name, sql in MEASURES.items():
        rejects = rejects.replace(name, f"({sql})") if name in rejects and name not in known else rejects
    return rejects


def _cascade(rules: list[Rule], known: tuple[str, ...] = ()) -> str:
    """True if no rule rejects a document; the first that does ends the work on it."""
    return "CASE " + " ".join(f"WHEN {_inline(r.rejects, known)} THEN false" for r in rules) + " ELSE true END"


def _prepared(docs: DataFrame, text: str) -> DataFrame:
    """Adds ``_t`` and ``_w``. The generator keeps the words from being split again for each use."""
    return docs.withColumn("_t", F.coalesce(F.col(text), F.lit(""))).selectExpr("*", f"explode(array({WORDS})) AS _w")


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", sample: int = SAMPLE) -> list[Rule]:
    """The rules by rejections per second, the highest first, as measured on ``sample`` rows."""
    rows = land(_prepared(docs.select(text).limit(sample), text).select("_t", "_w"), "rule-sample")
    rows.selectExpr("count_if(size(_w) > 0)").first()

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = rows.selectExpr(f"count_if({_inline(rule.rejects)})").first()[0]
        return rejected / (time.perf_counter() - began)

    return [rule for _, rule in sorted(((-worth(r), r) for r in rules), key=lambda x: x[0])]


def measure_quality(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's figures and verdict.

    Returns the ``keep`` columns, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. A null
    text has no words and fails. An empty table gives no rows. Repeated rows
    are judged each; other columns are ignored. What only rules need is worked
    out for documents that no earlier rule rejects.
    """
    cascade = _cascade([*BASE, *order_rules(docs, rules, text)], REPORTED)
    figures = ", ".join(f"{MEASURES[name]} AS {name}" for name in REPORTED)
    rows = _prepared(docs.select(*keep, F.col(text).alias("_text")), "_text").selectExpr(*keep, "_t", f"inline(array(struct({figures})))")
    failed = " OR ".join(f"({r.rejects})" for r in BASE)
    return rows.selectExpr(*keep, *REPORTED, f"{failed} AS base_failed", f"{cascade} AS kept")


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns. A document leaves the cascade at the first rule against it."""
    cascade = _cascade(order_rules(docs, (*BASE, *rules), text))
    judged = _prepared(docs, text).selectExpr(*[f"`{c}`" for c in docs.columns], f"explode(array({cascade})) AS _kept")
    return judged.where("_kept").select(*docs.columns)
