"""Decisions on urls by rules and, where none fits, by two character models.

The urls that rules decide train a model of accepted and one of rejected urls:
variable-order Markov models that fall back from long contexts to shorter ones.
The models read only what no rule can refer to, so that they don't repeat the
rules: the host without the labels at its end that rules name, and the path behind
its first folder.
A url is blocked if it fits the rejected ones better, per character, than all
but a small share of accepted urls that the models have not seen.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import land, lower_ascii

#: Host suffix and start of the path, and what becomes of such urls.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Characters that a prediction looks at, its own included; weight of the shorter context; characters that a model reckons with.
ORDER, SMOOTHING, ALPHABET = 5, 4.0, 100.0
#: One host name in so many is held out, so that the models are tested on names that they don't know; share of its accepted urls that may be blocked.
HELD_OUT, FALSE_BLOCKS = 5, 0.01


def split_url(url: str = "url"):
    """Host in lower case and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(F.col(url), F.lit(""))
    return lower_ascii(F.regexp_extract(known, pattern, 1)), F.regexp_extract(known, pattern, 2)


def _windows(urls: DataFrame, *columns: str) -> DataFrame:
    """One row for each character of ``rest``, with those before it."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), "rest", F.lit("\x03"))
    places = F.sequence(F.lit(1), F.char_length("rest") + 1)
    return urls.select(*columns, F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER)))).alias("window"))


def character_model(labelled: DataFrame) -> DataFrame:
    """Counts of every character string up to ``ORDER`` long, by label.

    ``labelled`` has ``rest`` and ``blocked``. Returns ``gram``, ``allow`` and
    ``block``; strings that end in a zero byte count how often a context occurs.
    """
    seen = _windows(labelled, "blocked").groupBy("window").agg(F.count_if(~F.col("blocked")).alias("allow"), F.count_if("blocked").alias("block"))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(ORDER)), lambda k: F.array(F.substring("window", ORDER + 1 - k, k), F.concat(F.substring("window", ORDER + 1 - k, k - 1), F.lit("\x00")))))
    return seen.select(F.explode(grams).alias("gram"), "allow", "block").groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))


def window_scores(windows: DataFrame, model: DataFrame) -> DataFrame:
    """For each distinct window, how much likelier its last character is under the rejected urls (``score``, a log ratio)."""
    orders = windows.select("window").distinct().withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(ORDER))))
    orders = orders.select("window", "k", F.substring("window", ORDER + 1 - F.col("k"), F.col("k")).alias("gram"), F.concat(F.substring("window", ORDER + 1 - F.col("k"), F.col("k") - 1), F.lit("\x00")).alias("context"))
    full = orders.join(model.hint("merge"), "gram", "left").withColumnsRenamed({"allow": "a", "block": "b"})
    full = full.join(model.withColumnRenamed("gram", "context").hint("merge"), "context", "left").fillna(0, ["a", "b", "allow", "block"])
    steps = F.array_sort(F.collect_list(F.struct("k", "a", "b", "allow", "block")))
    start = F.struct(F.lit(1 / ALPHABET).alias("p"), F.lit(1 / ALPHABET).alias("q"))

    def longer(odds, s):
        return F.struct(((s["a"] + SMOOTHING * odds["p"]) / (s["allow"] + SMOOTHING)).alias("p"), ((s["b"] + SMOOTHING * odds["q"]) / (s["block"] + SMOOTHING)).alias("q"))

    return full.groupBy("window").agg(F.aggregate(steps, start, longer, lambda o: F.log(o["q"] / o["p"])).alias("score"))


def url_scores(asked: DataFrame, model: DataFrame) -> DataFrame:
    """Mean score of each distinct ``rest`` over its characters.

    The joins are sorted ones: characters are many more rows than Spark expects
    of so small a table of urls, and as a broadcast they would fill its driver.
    """
    windows = _windows(asked, "rest")
    scored = land(window_scores(windows, model), "window-scores")
    return windows.join(scored.hint("merge"), "window").groupBy("rest").agg(F.avg("score").alias("score"))


def judge_urls(pages: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",), rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Decide on every url.

    Returns the ``keep`` columns, ``host``, ``path``, ``rule`` (the longest
    that fits, else null), ``verdict`` (``allow`` or ``block``) and ``score``,
    the models' mean log ratio where they were asked. A null url, or one
    without ``://``, has an empty host and path, and is allowed. If the rules don't give urls
    of both kinds, there is nothing to learn and the rest is allowed. Repeated
    rows are judged each; an empty table gives no rows.
    """
    host, path = split_url(url)
    found = pages.select(*keep, F.col(url).alias("_url"), host.alias("host"), path.alias("path"))
    fits = [
        F.when(((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p), F.struct(F.lit(len(h + p)).alias("n"), F.lit(h + p).alias("rule"), F.lit(v).alias("by_rule")))
        for h, p, v in rules
    ]
    labels, folders = "|".join(sorted({re.escape(x) for h, _, _ in rules for x in h.split(".")})), max(p.strip("/").count("/") + 1 for _, p, _ in rules)
    below = F.regexp_replace("host", rf"(^|\.)(({labels})(\.|$))+$", "")
    behind = F.regexp_replace(F.regexp_replace(F.coalesce("_url", F.lit("")), r"(?s)^.*?://[^/?#]*", ""), rf"^(/[^/?#]*){{0,{folders}}}", "")
    judged = found.withColumn("best", F.array_max(F.array_compact(F.array(*fits)))).withColumn("name", below).withColumn("rest", F.when(F.col("host") != "", F.concat("name", F.lit("|"), behind)))
    judged = land(judged.select(*keep, "host", "path", F.col("best.rule").alias("rule"), "best.by_rule", "name", "rest"), "split-urls")
    held_out = F.pmod(F.xxhash64("name"), F.lit(HELD_OUT)) == 0
    labelled = judged.where(F.col("by_rule").isNotNull())
    model = land(character_model(labelled.where(~held_out).select("rest", (F.col("by_rule") == "block").alias("blocked"))), "url-model")
    asked = judged.where("rest IS NOT NULL").where(F.col("by_rule").isNull() | held_out).select("rest").distinct()
    scores = land(url_scores(asked, model), "url-scores")
    both = model.where(F.col("gram") == "\x00").select("allow", "block").first()
    limit = labelled.where(held_out & (F.col("by_rule") == "allow")).join(scores.hint("merge"), "rest").agg(F.percentile_approx("score", 1 - FALSE_BLOCKS)).first()[0] if both and both["allow"] and both["block"] else None
    blocked = F.lit(False) if limit is None else F.coalesce(F.col("score") > max(limit, 0.0), F.lit(False))
    verdict = F.coalesce("by_rule", F.when(blocked, "block").otherwise("allow"))
    return judged.join(scores.hint("merge"), "rest", "left").select(*keep, "host", "path", "rule", verdict.alias("verdict"), F.when(F.col("by_rule").isNull(), F.col("score")).alias("score"))
