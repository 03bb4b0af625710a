"""Search of a training corpus for benchmark passages, over a positional index.

The index stores where the benchmark's terms stand in the training texts. A
passage is looked up from its rarest term: the places of that term, moved back
by the term's place in the passage, are where the passage may begin. The lists
of the other terms, moved back in the same way, then confirm or refute each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.storage import land, lower_ascii, text_key

#: Words in a passage; hit words for each word of a document, above which it is contaminated.
WINDOW, SHARE = 13, 0.05
#: Bytes of terms that are sent to every executor at a time; a larger vocabulary is taken in blocks.
BROADCAST = 32 << 20
#: Every ASCII character but digits and lower-case letters parts words.
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Lower-case words of a text; null has none."""
    return F.filter(F.split(lower_ascii(F.coalesce(F.col(text), F.lit(""))), _BREAK), lambda w: w != "")


@dataclass(frozen=True)
class Index:
    """``postings``: row, at, term (a number). ``texts``: row, key of the text, n_words. ``terms``: term, word, how often it occurs."""

    postings: DataFrame
    texts: DataFrame
    terms: DataFrame


def build_index(docs: DataFrame, vocabulary: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> Index:
    """Index the places of the ``vocabulary``'s words in all texts.

    Each task writes the postings of its own documents, so nothing is shuffled.
    A last posting per document, of term -1, holds its length and ``keep`` columns.
    """
    terms = land(vocabulary.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    size = terms.agg(F.sum(F.octet_length("word") + 24)).first()[0] or 0
    blocks = int(-(-size // BROADCAST)) or 1
    rows = docs.select(F.monotonically_increasing_id().alias("row"), text_key(text).alias("key"), *keep, words(text).alias("w"))
    parts = []
    for b in range(blocks):
        some = terms.where(F.pmod("term", F.lit(blocks)) == b)
        marked = some.unionByName(some.sparkSession.range(1).selectExpr("'' AS word", "-1L AS term")) if b == 0 else some
        placed = rows.select("row", "key", *keep, F.posexplode(F.concat("w", F.array(F.lit(""))) if b == 0 else F.col("w")).alias("at", "word"))
        last = F.col("term") == -1
        # The vocabulary's size was checked above.
        parts.append(placed.join(F.broadcast(marked), "word").select("row", "at", "term", *[F.when(last, F.col(c)).alias(c) for c in ("key", *keep)]))
    stored = parts[0]
    for part in parts[1:]:
        stored = stored.unionByName(part)
    stored = land(stored, "postings")
    postings = stored.where("term >= 0").select("row", "at", "term")
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    texts = stored.where("term = -1").select("row", "key", F.col("at").cast("long").alias("n_words"), *keep)
    return Index(postings, texts, terms.join(counts, "term", "left").fillna(0, ["n"]))


def find_phrases(index: Index, phrases: DataFrame) -> DataFrame:
    """Every place where a phrase occurs word for word.

    ``phrases`` has ``phrase`` (an id) and ``words``. Returns ``row``,
    ``phrase``, ``start`` and ``length``. Phrases without words never occur.
    """
    listed = phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    ranked = listed.join(index.terms, "word").withColumn("rank", F.row_number().over(W.partitionBy("phrase").orderBy("n", "offset")))
    ranked = land(ranked.select("phrase", "length", "offset", "term", "rank"), "phrase-terms")
    found = index.postings.join(ranked.where("rank = 1"), "term").select("row", (F.col("at") - F.col("offset")).alias("start"), "phrase", "length").where("start >= 0")
    # The next two rarest terms leave few false starts; then all others are asked for at once.
    for ranks in ("rank = 2", "rank > 2"):
        asked = found.join(ranked.where(ranks), ["phrase", "length"]).select("row", "start", "phrase", "length", "term", (F.col("start") + F.col("offset")).alias("at"))
        met = asked.join(index.postings, ["row", "at", "term"]).groupBy("row", "start", "phrase", "length").agg(F.count("*").alias("met"))
        needed = F.least(F.lit(1), F.col("length") - 1) if ranks == "rank = 2" else F.greatest(F.lit(0), F.col("length") - 2)
        whole = found.where(needed == 0)
        found = land(met.where(F.col("met") == needed).drop("met").unionByName(whole), "phrase-starts")
    return found


def find_near(index: Index, phrases: DataFrame, slop: int) -> DataFrame:
    """Places where all distinct words of a phrase stand within ``slop`` words of its rarest one, in any order.

    Returns ``row``, ``phrase`` and ``at``, the place of the rarest word.
    """
    listed = phrases.select("phrase", F.explode(F.array_distinct("words")).alias("word")).join(index.terms, "word")
    same = W.partitionBy("phrase")
    ranked = listed.withColumn("rank", F.row_number().over(same.orderBy("n", "word"))).withColumn("others", F.count("*").over(same) - 1)
    complete = phrases.select("phrase", F.size(F.array_distinct("words")).alias("distinct"))
    ranked = ranked.join(complete, "phrase").where("distinct = others + 1").select("phrase", "term", "rank", "others")
    rarest = index.postings.join(ranked.where("rank = 1"), "term").select("row", "at", "phrase", "others")
    asked = rarest.join(ranked.where("rank > 1").select("phrase", "term"), "phrase").withColumn("near", F.explode(F.sequence(F.col("at") - slop, F.col("at") + slop)))
    there = index.postings.select("row", F.col("at").alias("near"), "term")
    met = asked.join(there, ["row", "near", "term"]).groupBy("row", "phrase", "at", "others").agg(F.count_distinct("term").alias("met")).where("met = others")
    return met.select("row", "phrase", "at").unionByName(rarest.where("others = 0").select("row", "phrase", "at"))


def passages(items: DataFrame, text: str = "text", item_id: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Distinct passages of the items: ``phrase``, ``words`` and ``items``, the ids that hold it. A shorter item is one passage."""
    rows = items.select(F.col(item_id).cast("string").alias("item"), words(text).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1))
    cut = rows.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("phrase", F.monotonically_increasing_id())


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """How much of each document stands in a benchmark item.

    Returns the ``keep`` columns, ``key`` (:func:`text_key`), ``n_words``,
    ``n_hit`` (words inside a passage of ``window`` words that an item has
    too), ``n_items``, ``items_sha256`` and ``contaminated`` (at least
    ``share`` of the words hit). Null texts have no words; without items no
    document is hit; an empty corpus gives no rows. Repeated rows are judged
    each; other columns are ignored.
    """
    phrases = land(passages(items, item_id="item_id", window=window), "passages")
    index = build_index(docs, phrases.select(F.explode("words").alias("word")), text, keep)
    found = find_phrases(index, phrases.select("phrase", "words"))
    hit = found.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    held = found.select("row", "phrase").distinct().join(phrases.select("phrase", F.explode("items").alias("item")), "phrase")
    held = held.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("held"))
    rows = index.texts.join(hit, "row", "left").join(held, "row", "left").fillna(0, ["n_hit"])
    ids = F.coalesce("held", F.array().cast("array<string>"))
    rows = rows.withColumn("n_items", F.size(ids).cast("long")).withColumn("items_sha256", F.sha2(F.array_join(ids, ","), 256))
    return rows.select(*keep, "key", "n_words", "n_hit", "n_items", "items_sha256", ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * share)).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **how) -> DataFrame:
    """The documents, with their columns, that benchmark items do not contaminate."""
    bad = contamination(docs, items, text, (), **how).where("contaminated").select(F.col("key").alias("_key")).distinct()
    return docs.withColumn("_key", text_key(text)).join(bad, "_key", "left_anti").select(*docs.columns)
