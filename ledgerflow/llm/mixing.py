"""Mixing of sources to target weights, in equal blocks of words.

Each source's share is turned into whole blocks by the Sainte-Laguë method: the
next block goes to the highest quotient of votes and twice the blocks so far
plus one. A source's blocks are dealt to its shards in the same way. Each shard
then takes its first blocks in a seeded order of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Weights of the sources in the order of their names, repeating; words to take for each word there is; most copies of a text.
WEIGHTS, RATIO, REPEATS = (5, 2, 1), 1.5, 2
#: Words in a block; words that a shard holds at least; shards in all, at most about.
BLOCK, SHARD, SHARDS = 16, 250_000, 20_000


def n_words(text: str) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, ratio: float = RATIO, repeats: int = REPEATS) -> DataFrame:
    """Share ``ratio`` times all words among the sources by weight, each up to ``repeats`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``; the result
    adds ``target``. What a full source can't take is shared again by weight,
    which comes to one level: each target is the smaller of limit and weight
    times level. Sources fill up in the order of limit to weight.
    """
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * float(repeats)).withColumn("full_at", F.col("most") / F.col("weight"))
    filling = W.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * ratio - before) / open_weight)
    # Later levels take sources for full that are not, so they come out lower.
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return rows.withColumn("target", F.least("most", F.coalesce(F.col("weight") * level, "most"))).select("source", "source_size", "target")


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Give each group's ``seats`` to its parties by the highest quotients votes / (2 k + 1); adds ``quota``.

    A party surely has the seats that a slightly too large divisor gives, so
    only the few quotients up to a slightly too small one are ranked.
    """
    same = W.partitionBy(*group)
    rows = parties.withColumn("_all", F.sum(votes).over(same)).withColumn("_n", F.count("*").over(same))
    least = F.greatest(F.lit(0), F.floor(F.col(votes) * (F.col(seats) - F.col("_n") / 2) / F.col("_all") + 0.5))
    most = F.floor(F.col(votes) * (F.col(seats) + F.col("_n") / 2) / F.col("_all") + 0.5) + 1
    rows = rows.withColumn("_sure", F.when(F.col("_all") > 0, least).otherwise(0).cast("long"))
    rows = rows.withColumn("_open", F.col(seats) - F.sum("_sure").over(same))
    next_seats = F.explode_outer(F.when(F.col("_all") > 0, F.sequence("_sure", F.greatest("_sure", most).cast("long"))))
    ranked = rows.withColumn("_k", next_seats).withColumn("_rank", F.row_number().over(same.orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc(), party)))
    won = F.count_if((F.col("_rank") <= F.col("_open")) & F.col("_k").isNotNull())
    return ranked.groupBy(*group, party).agg((F.first("_sure") + won).alias("quota"))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id", keep: tuple[str, ...] = (), seed: int = 0, block: int = BLOCK, shard: int = SHARD, **targets) -> DataFrame:
    """Choose how many words of each document go into the mix.

    Returns, for each document: ``doc_id``, the ``keep`` columns, ``size``
    (words), ``source_size``, ``target`` (words wanted from its source) and
    ``taken``, up to twice its size by default. Null sources form one source,
    the last in order. Null texts have no words. The order of documents
    depends on their ids, texts and the seed alone, so reruns agree; rows that
    are equal in both take turns. An empty table gives no rows.
    """
    rows = docs.select(*[F.col(c) for c in keep], F.col(doc_id).alias("doc_id"), F.coalesce(F.col(source), F.lit("")).alias("_s"), F.col(source).isNull().alias("_null"), n_words(text).alias("size"), F.xxhash64(F.lit(seed), doc_id, text).alias("_order"))
    sizes = rows.groupBy("_s", "_null").agg(F.sum("size").alias("source_size")).select(F.when(~F.col("_null"), F.col("_s")).alias("source"), "source_size")
    wanted = source_targets(sizes, **targets)
    all_sources = wanted.withColumn("_one", F.lit(1)).withColumn("_blocks", F.round(F.sum("target").over(W.partitionBy("_one")) / block).cast("long"))
    quotas = apportion(all_sources.withColumn("_key", F.struct(F.col("source").isNull(), "source")), ["_one", "_blocks"], "_key", "target", "_blocks").select("_key.source", F.col("quota").alias("_quota"))
    per_shard = F.greatest(F.lit(float(shard)), F.sum("source_size").over(W.partitionBy("_one")) / SHARDS)
    plan = all_sources.withColumn("_shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / per_shard))).join(quotas.withColumnRenamed("source", "_q"), F.col("source").eqNullSafe(F.col("_q")))
    plan = plan.select(F.coalesce("source", F.lit("")).alias("_s"), F.col("source").isNull().alias("_null"), "source_size", "target", "_shards", "_quota")
    placed = rows.join(plan, ["_s", "_null"]).withColumn("_shard", F.pmod(F.xxhash64("_order"), F.col("_shards")))
    placed = placed.repartition("_s", "_null", "_shard")  # else a large source's shards would stay together after the join
    shards = placed.groupBy("_s", "_null", "_quota", "_shard").agg(F.sum("size").alias("_shard_size"))
    dealt = apportion(shards, ["_s", "_null", "_quota"], "_shard", "_shard_size", "_quota").withColumnRenamed("quota", "_own").drop("_quota")
    inside = W.partitionBy("_s", "_null", "_shard")
    before = F.sum("size").over(inside.orderBy("_order", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    done = placed.withColumn("_before", before).withColumn("_shard_size", F.sum("size").over(inside)).join(dealt, ["_s", "_null", "_shard"])
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), F.col("_own") * block - F.col("_before") - k * F.col("_shard_size"))) for k in range(targets.get("repeats", REPEATS))), F.lit(0))
    return done.select("doc_id", *keep, "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id", **how) -> DataFrame:
    """The mix itself: each document as often as its words are taken, with its columns. Texts stay whole, so a share is rounded."""
    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col(doc_id).alias("_id"), F.col(source).alias("_source"), F.col(text).alias("_text"))
    chosen = mix_sources(packed, "_source", "_text", "_id", ("_row",), **how)
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return chosen.where(copies > 0).select("_row", F.explode(F.array_repeat(F.lit(0), copies))).select("_row.*")
