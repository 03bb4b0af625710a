"""As-of lookup: attach to each fact the dimension version current at its arrival.

For a fact at time t and key k, the visible version is the one whose
half-open validity interval ``[valid_from, valid_to)`` contains t. This is an
equi-join on the key plus a range predicate, so Spark plans it as a hash or
sort-merge join; no fact is ever compared with another key's versions.

Join strategy:

* a dimension whose raw log is within a size bound (the catalogue logs do
  not grow with sales) is broadcast; the raw log bounds its versions;
* a larger dimension is shuffled on the key. A hot key (the walk-in
  account) would land in one reduce partition, so keys estimated hot from
  a sample (:func:`hot_keys_from_sample`, a list bounded by construction)
  are salted: their facts spread over ``salts`` sub-keys and their few
  versions are replicated to each. Adaptive execution's skew-join split
  remains on as a second line for keys the sample missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.frames import quoted

DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024
DEFAULT_SALTS = 32
# Text is taken to be at most so many times as large as its files.
MAX_COMPRESSION = 50


def plan_size_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a DataFrame's optimized plan (file sizes for a file scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_allowed(raw_log: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES, row_bytes: str = "octet_length(value)") -> bool:
    """Whether a dimension log is small enough to broadcast its versions.

    The raw log bounds its versions: there is at most one version per record
    and a decoded version is smaller than its JSON text. Files are compressed,
    so their size only rules a log out. Unless they are tiny, the text itself
    is then summed up (``row_bytes``). A source that Spark cannot size is not broadcast.
    """
    files = plan_size_bytes(raw_log)
    if not 0 < max_bytes or files > max_bytes:
        return False
    return files * MAX_COMPRESSION <= max_bytes or (raw_log.agg(F.sum(F.expr(row_bytes))).first()[0] or 0) <= max_bytes


def hot_keys_from_sample(sample: DataFrame, key: str, fraction: float, min_rows: int) -> DataFrame:
    """Keys whose estimated row count (sample count / fraction) reaches ``min_rows``.

    At most ``sample rows / (min_rows * fraction)`` keys qualify, so the list
    is small enough to broadcast by construction.
    """
    threshold = max(1, int(min_rows * fraction))
    return (
        sample.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .select("key")
    )


def _salted(facts: DataFrame, fact_key: str, right: DataFrame, right_key: str, hot_keys: DataFrame, salts: int) -> tuple[DataFrame, DataFrame]:
    """Spreads the facts of hot keys over ``salts`` sub-keys (``_salt``) and copies the keys' few rows on the right to each (``_rsalt``)."""
    hot = F.broadcast(hot_keys.select(F.col("key").alias("_hk")).distinct())
    # Null keys match nothing, so they may go anywhere.
    spread = F.when(F.col("_hk").isNotNull() | F.col(fact_key).isNull(), F.pmod(F.xxhash64(*facts.columns), F.lit(salts))).otherwise(0)
    copies = F.when(F.col("_hk").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return (
        facts.join(hot, facts[fact_key] == hot["_hk"], "left").withColumn("_salt", spread).drop("_hk"),
        right.join(hot, right[right_key] == hot["_hk"], "left").withColumn("_rsalt", F.explode(copies)).drop("_hk"),
    )


def as_of_lookup(
    facts: DataFrame,
    fact_key: str,
    dim_versions: DataFrame,
    attributes: dict[str, str],
    matched_col: str,
    *,
    fact_time: str = "record_ts",
    broadcast: bool = False,
    hot_keys: DataFrame | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Left-join ``facts`` to the version of ``fact_key`` visible at ``fact_time``.

    ``dim_versions`` carries ``key, is_deleted, valid_from, valid_to`` and the
    attribute columns; ``attributes`` maps attribute to output column name.
    A deletion or a missing version gives null attributes and
    ``matched_col = false``. Exactly one output row per fact.

    ``hot_keys`` (a small DataFrame with a ``key`` column, bounded by the
    caller) switches on explicit salting: facts of those keys are spread over
    ``salts`` sub-keys and their versions are replicated to each.
    """
    live = dim_versions.where("NOT is_deleted").selectExpr(
        "key AS _vk",
        "valid_from AS _vfrom",
        "valid_to AS _vto",
        *[f"{quoted(a)} AS {quoted(out)}" for a, out in attributes.items()],
        f"true AS {quoted(matched_col)}",
    )
    f = facts
    if hot_keys is not None:
        f, live = _salted(facts, fact_key, live, "_vk", hot_keys, salts)
    right = F.broadcast(live) if broadcast else live
    cond = (
        (f[fact_key] == right["_vk"])
        & (right["_vfrom"] <= f[fact_time])
        & (right["_vto"].isNull() | (f[fact_time] < right["_vto"]))
    )
    if hot_keys is not None:
        cond = cond & (f["_salt"] == right["_rsalt"])
    joined = f.join(right, cond, "left")
    drop = ["_vk", "_vfrom", "_vto"] + (["_salt", "_rsalt"] if hot_keys is not None else [])
    return joined.drop(*drop).withColumn(matched_col, F.coalesce(F.col(matched_col), F.lit(False)))


def snapshot_lookup(
    facts: DataFrame,
    fact_key: str,
    current: DataFrame,
    current_key: str,
    attributes: dict[str, str],
    *,
    broadcast: bool = False,
    hot_keys: DataFrame | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Left-join ``facts`` to a current-state table on an exact key (no time). ``hot_keys`` are salted as in :func:`as_of_lookup`."""
    right = current.select(F.col(current_key).alias("_ck"), *[F.col(a).alias(o) for a, o in attributes.items()])
    if hot_keys is None:
        right = F.broadcast(right) if broadcast else right
        return facts.join(right, facts[fact_key] == right["_ck"], "left").drop("_ck")
    f, right = _salted(facts, fact_key, right, "_ck", hot_keys, salts)
    return f.join(right, (f[fact_key] == right["_ck"]) & (f["_salt"] == right["_rsalt"]), "left").drop("_ck", "_salt", "_rsalt")
