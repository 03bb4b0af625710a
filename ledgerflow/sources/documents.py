"""JSON-array documents: customer files in a landing folder and salesperson service responses.

A document is valid when its text (after an optional byte-order mark) is
one JSON array whose every element is a strictly valid object of the
record layout. An invalid document yields no rows and never blocks the
others. Validity is decided inside the row with higher-order functions, so
no document is regrouped after its elements are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codec import RecordSpec, encode_json_object, fields_ok_sql, json_array_of_objects_sql, typed_columns
from ledgerflow.records import CUSTOMER_FILE, FILE_SYSTEM, SALESPERSON, SALESPERSON_POLL, WEB_SERVICE
from ledgerflow.sources import logs

# Landing-folder file names that hold customers: customer*.json in any case.
CUSTOMER_FILE_NAME = r"(?i)^customer.*\.json$"
CUSTOMER_FILE_GLOB = "[cC][uU][sS][tT][oO][mM][eE][rR]*.[jJ][sS][oO][nN]"


def parsed_documents(docs: DataFrame, text_col: str, spec: RecordSpec) -> DataFrame:
    """Adds ``_elements`` (array of field maps or null) and ``valid`` to each document row."""
    with_elements = docs.withColumn("_elements", F.expr(json_array_of_objects_sql(f"regexp_replace({text_col}, '^\ufeff', '')")))
    # A one-row generator keeps later filters on ``valid`` from being
    # pushed beneath it, where they would re-parse the document per use.
    valid = F.expr(f"coalesce(forall(_elements, m -> {fields_ok_sql('m', spec)}), false)")
    cols = [c for c in with_elements.columns if c != "_elements"]
    return with_elements.select(
        *cols, F.inline(F.array(F.struct(F.col("_elements").alias("_elements"), valid.alias("valid"))))
    )


def document_records(parsed: DataFrame, keep: list[str], spec: RecordSpec, source_tag: str) -> DataFrame:
    """One row per element of each valid document: ``keep`` columns, position and typed fields."""
    exploded = parsed.where("valid").select(*keep, F.posexplode("_elements").alias("position", "_m"))
    typed = exploded.select(*keep, "position", typed_columns("_m", spec).alias("_t"))
    return typed.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        *[F.col("_t")[c].alias(c) for c in spec.columns],
        F.lit(source_tag).alias("data_source"),
    )


# Customer files


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Customer files of a landing folder (non-recursive) as file_name, modified_at, size_bytes, content."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", CUSTOMER_FILE_GLOB).load(folder)
    return raw.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.decode("content", "UTF-8").alias("content"),
    )


def customer_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("file_name").rlike(CUSTOMER_FILE_NAME))


def customer_file_records(files: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    parsed = parsed_documents(customer_files(files), "content", CUSTOMER_FILE)
    return document_records(parsed, list(keep), CUSTOMER_FILE, FILE_SYSTEM)


def customer_file_outcomes(files: DataFrame) -> DataFrame:
    parsed = parsed_documents(customer_files(files), "content", CUSTOMER_FILE)
    return parsed.select(
        "file_name",
        "modified_at",
        F.when(F.col("valid"), "ingested").otherwise("rejected").alias("status"),
        F.when(F.col("valid"), F.size("_elements")).otherwise(0).cast("bigint").alias("records"),
    )


CUSTOMER_ATTRIBUTES = ["name", "email", "segment", "region", "created_at"]


def _customer_version(time: str, is_deleted, **place: str) -> list:
    """Columns of a customer's version; ``version`` orders it among all others by time, then log before file, then place."""
    parts = {"partition": "int", "offset": "bigint", "file_name": "string", "position": "int"}
    order = F.struct(
        F.col(time).alias("updated_at"),
        F.lit("file_name" in place).alias("from_file"),
        *[(F.col(place[c]) if c in place else F.lit(None)).cast(t).alias(c) for c, t in parts.items()],
    )
    return [*CUSTOMER_ATTRIBUTES, is_deleted.alias("is_deleted"), order.alias("version")]


def logged_customers(log_versions: DataFrame) -> DataFrame:
    """Customer versions of the log, deletions included."""
    return log_versions.select(F.col("key").alias("customer_id"), *_customer_version("record_ts", F.col("is_deleted"), partition="partition", offset="offset"))


def filed_customers(file_records: DataFrame) -> DataFrame:
    """Customer versions of the landing folder's files."""
    return file_records.select("customer_id", *_customer_version("modified_at", F.lit(False), file_name="file_name", position="position"))


def last_versions(versions: DataFrame) -> DataFrame:
    """The last version of each customer, which may be a deletion. Customers without an id are left out."""
    columns = [*CUSTOMER_ATTRIBUTES, "is_deleted", "version"]
    last = versions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max_by(F.struct(*columns), "version").alias("_v"))
    return last.select("customer_id", "_v.*")


def live_customers(versions: DataFrame) -> DataFrame:
    """The customer table: every customer whose last version is no deletion."""
    live = last_versions(versions).where(~F.col("is_deleted"))
    return live.select("customer_id", *CUSTOMER_ATTRIBUTES, F.lit(FILE_SYSTEM).alias("data_source"), F.col("version.updated_at").alias("updated_at"))


def upsert_customers(versions: DataFrame, table_dir: str, batch_name: str) -> None:
    """Add customers' versions to a stored table. Only the customers of this batch are written; nothing is rewritten."""
    logs.write_once(last_versions(versions), table_dir, batch_name)


def read_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live customers of a stored table."""
    return live_customers(spark.read.parquet(table_dir))


# Salesperson service polls


def poll_outcomes(polls: DataFrame) -> DataFrame:
    parsed = parsed_documents(polls, "body", SALESPERSON_POLL)
    ok = (F.col("status_code") == 200) & F.col("valid")
    outcome = (
        F.when(F.col("status_code").isNull(), "timeout")
        .when(F.col("status_code") != 200, "http_error")
        .when(~F.col("valid"), "bad_body")
        .otherwise("ok")
    )
    return parsed.select(
        "poll_id",
        "polled_at",
        outcome.alias("outcome"),
        F.when(ok, F.size("_elements")).otherwise(0).cast("bigint").alias("records"),
    )


def poll_records(polls: DataFrame) -> DataFrame:
    """Every element of every successful poll, tagged WEB_SERVICE: the full roster each time."""
    ok = polls.where((F.col("status_code") == 200) & F.col("body").isNotNull())
    parsed = parsed_documents(ok, "body", SALESPERSON_POLL)
    return document_records(parsed, ["poll_id", "polled_at"], SALESPERSON_POLL, WEB_SERVICE)


def roster_changes(records: DataFrame, ok_polls: DataFrame) -> DataFrame:
    """Who was added, removed or changed between consecutive successful polls.

    ``ok_polls`` lists the successful polls (poll_id, polled_at), including
    any with an empty roster. Each roster is keyed by (poll, id), keeping an
    id's last occurrence; the older roster is relabelled with the next
    poll's id and full-outer joined, so no roster meets any but its neighbour.
    """
    fields = ["name", "email", "city", "country", "created_at"]
    roster = records.groupBy("poll_id", "salesperson_id").agg(F.max_by(F.struct(*fields), "position").alias("_r"))
    # One row per successful poll: a small table, ordered in one task.
    polls = ok_polls.select("poll_id", "polled_at")
    nxt = polls.select(
        "poll_id", F.lead("poll_id").over(Window.orderBy("polled_at", "poll_id")).alias("next_poll_id")
    )
    older = (
        roster.join(nxt, "poll_id")
        .where(F.col("next_poll_id").isNotNull())
        .select(F.col("next_poll_id").alias("poll_id"), "salesperson_id", F.col("_r").alias("_old"))
    )
    first_poll = polls.orderBy("polled_at", "poll_id").limit(1).select(F.col("poll_id").alias("_first"))
    newer = roster.join(F.broadcast(first_poll), roster["poll_id"] == first_poll["_first"], "left_anti").select(
        "poll_id", "salesperson_id", F.col("_r").alias("_new")
    )
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    return (
        newer.join(older, ["poll_id", "salesperson_id"], "full")
        .select("poll_id", "salesperson_id", change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def publish_roster(polls: DataFrame, log_dir: str, batch_name: str) -> DataFrame:
    """Publish every record of the successful polls to the salesperson log, keyed by salesperson_id.

    The full roster is republished on every poll. Polls should come from the
    landed copy, so a retry publishes the same records; a landed batch is
    never written twice.
    """
    records = poll_records(polls)
    pairs = [(j, F.col(c)) for j, c, _ in SALESPERSON.fields]
    keyed = records.select(
        F.col("salesperson_id").alias("key"), encode_json_object(pairs).alias("value")
    )
    return logs.publish_once(keyed, log_dir, batch_name)
