"""Who worked where and when, followed poll by poll of the salesperson service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources import documents as docs
from ledgerflow.sources import logs

POLL_SCHEMA = "poll_id bigint, polled_at timestamp, url string, status_code int, body string"
ROSTERS, FAILED = "rosters", "failed_polls"


def start_rosters(spark: SparkSession, polls: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 200) -> StreamingQuery:
    """Stream landed responses (a folder or file) into places of work, failed ones into a table of their own; stop when all are in."""

    def add(batch: DataFrame, batch_id: int) -> None:
        listed = docs.poll_records(batch).groupBy("poll_id", "polled_at", "salesperson_id")
        places = listed.agg(F.max_by(F.struct("city", "country"), "position").alias("_p")).select("poll_id", "polled_at", "salesperson_id", "_p.*")
        logs.write_once(places, f"{out_dir}/{ROSTERS}", str(batch_id))
        logs.write_once(docs.poll_outcomes(batch).where("outcome <> 'ok'"), f"{out_dir}/{FAILED}", str(batch_id))

    writer = logs.log_stream(spark, polls, max_files_per_trigger, POLL_SCHEMA).writeStream.foreachBatch(add)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def assignments(rosters: DataFrame) -> DataFrame:
    """Each longest run of polls that list a salesperson in one place, with how it began and ended.

    ``rosters`` has a row per poll and salesperson, in any order, and counts every
    poll that lists anybody, even without an id. Only the polls themselves, one row each, are numbered in one task.
    """
    in_order = F.row_number().over(W.orderBy("polled_at", "poll_id"))
    polls = rosters.select("poll_id", "polled_at").distinct().withColumn("n", in_order)
    last_poll = polls.agg(F.max("n")).scalar()
    place = ["salesperson_id", "city", "country"]
    listed = rosters.where(F.col("salesperson_id").isNotNull()).select("poll_id", *place).join(polls, "poll_id")
    # In an unbroken run, polls and entries are counted alike.
    run = F.col("n") - F.row_number().over(W.partitionBy(*place).orderBy("n"))
    runs = listed.withColumn("_run", run).groupBy(*place, "_run").agg(
        F.min_by("poll_id", "n").alias("first_poll_id"), F.min_by("polled_at", "n").alias("first_seen"), F.max_by("polled_at", "n").alias("last_seen"),
        F.count(F.lit(1)).alias("polls"), F.min("n").alias("_first"), F.max("n").alias("_last"),
    )
    person = W.partitionBy("salesperson_id").orderBy("_first")
    left, back = F.lag("_last").over(person), F.lead("_first").over(person)
    began = F.when(F.col("_first") == 1, "initial").when(left == F.col("_first") - 1, "moved").when(left.isNotNull(), "returned").otherwise("hired")
    ended = F.when(F.col("_last") == last_poll, "open").when(back == F.col("_last") + 1, "moved").otherwise("left")
    return runs.select("salesperson_id", "first_poll_id", "city", "country", "first_seen", "last_seen", "polls", began.alias("began"), ended.alias("ended"))
