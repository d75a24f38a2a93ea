"""Jobs that write tables: backfills, ingestion, merges and summaries.

Each job takes its inputs and an output folder, writes its tables there and
returns the main table read back from storage, so reading the result never
re-runs the job (or calls a model again). Reruns are safe: outputs are
either replaced partition by partition or extended with only the keys not
yet written.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import utc_day, utc_day_of_ms
from tidings.functions.wire import ACCEPTED, NULL_FLAG, NULL_TEXT, encode_record
from tidings.operators import dedup, digest, ingest, model_calls, reports, summarize, watermark
from tidings.plans.slices import save_in_slices
from tidings.schemas import DIGESTS, LANDED_RECORDS
from tidings.sources.buckets import merge_buckets, read_buckets, write_buckets
from tidings.sources.files import exists, latest_snapshot, next_snapshot, remove_own_folder, snapshots
from tidings.streaming.common import run_available
from tidings.streaming.queue_streams import record_writer

DIGEST_ORDER_ON_WIRE = ("timestamp", "partition", "offset")
RECORD_KEY = ["topic", "partition", "offset"]
DAY_MS = 86_400_000
# Ids count up, so new digests and corrections of recent ones touch few buckets.
DIGESTS_PER_BUCKET = 1_000_000


# --- digests from the message log -------------------------------------------------------

def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Message-log rows that are not messages, with the reason: null flag, else null text."""
    reason = F.when(F.col("is_hebrew").isNull(), F.lit(NULL_FLAG)).when(F.col("text").isNull(), F.lit(NULL_TEXT))
    return messages.select("*", reason.alias("reason")).filter(F.col("reason").isNotNull())


def digest_backfill(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Write one digest per arrival window and route, and quarantine the non-messages.

    Each run writes a new snapshot of both tables, partitioned by UTC day;
    the table is its last committed snapshot. A rerun replaces the table
    rather than adding to it, so re-running over the same input leaves it
    unchanged, and a failed run leaves the previous snapshot in place.
    """
    digests = digest.window_digest(messages)
    quarantine_path = next_snapshot(spark, os.path.join(out, "quarantine"))
    (quarantined_messages(messages).withColumn("day", utc_day(F.col("arrival_ts")))
     .write.mode("errorifexists").partitionBy("day").parquet(quarantine_path))
    digests_path = next_snapshot(spark, os.path.join(out, "digests"))
    (digests.withColumn("day", utc_day_of_ms(F.col("window_start_ms")))
     .write.mode("errorifexists").partitionBy("day").parquet(digests_path))
    return spark.read.parquet(digests_path).select(*digest.DIGEST_COLUMNS)


def backfill_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine table of the last committed backfill."""
    return spark.read.parquet(latest_snapshot(spark, os.path.join(out, "quarantine")))


def correct_late_digests(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Replace the event-time digests that lost late messages by complete ones; return those.

    In the digest table under ``out`` (:func:`corrected_digests`) only the days of
    affected windows are written again. A first run starts from the digests
    that the event-time job makes of the same messages. Which windows lost messages
    is found out once and written down, so that all steps share it.
    """
    found = next_snapshot(spark, os.path.join(out, "late_windows"))
    watermark.late_windows(messages).write.mode("errorifexists").parquet(found)
    late = spark.read.parquet(found)
    table, corrections = os.path.join(out, "digests"), next_snapshot(spark, os.path.join(out, "corrections"))
    watermark.late_corrections(messages, late).write.mode("errorifexists").parquet(corrections)
    corrected = spark.read.parquet(corrections)
    complete = corrected.drop("late_count")
    if not snapshots(spark, table):
        write_buckets(spark, watermark.event_time_digest(messages, late=late), table, "window_start_ms", DAY_MS)
    merge_buckets(spark, complete, table, complete.schema, "window_start_ms", DAY_MS, lambda stored: stored.join(
        complete, ["window_start_ms", "is_hebrew"], "left_anti").unionByName(complete))
    remove_own_folder(spark, found)
    return corrected


def corrected_digests(spark: SparkSession, out: str) -> DataFrame:
    """The digest table that :func:`correct_late_digests` keeps."""
    schema = spark.read.parquet(latest_snapshot(spark, os.path.join(out, "corrections"))).drop("late_count").schema
    return read_buckets(spark, os.path.join(out, "digests"), schema)


# --- queue records to typed messages ----------------------------------------------------

LANDED = "landed"


def offset_ranges(records: DataFrame) -> list:
    """Smallest and largest offset of each queue partition in ``records``: one row for each partition."""
    return records.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()


def in_ranges(ranges: list) -> Column:
    """Whether a record lies in one of the :func:`offset_ranges`, in a form that scans can skip files by."""
    within = [(F.col("topic") == r.topic) & (F.col("partition") == r.partition) & F.col("offset").between(r.lo, r.hi) for r in ranges]
    return reduce(or_, within, F.lit(False))


def message_ingest(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Land each distinct record once: typed message, or quarantine with its reason.

    Both outcomes are written by one job into one landed table partitioned by
    outcome, topic and queue partition, so each payload is parsed once and
    each record lands atomically in exactly one place. The message table and
    the quarantine table (:func:`landed_messages`, :func:`landed_quarantine`)
    are partition-pruned reads of it.

    Records already landed are skipped, so a rerun or a restart after a
    failed run adds nothing twice and loses nothing. Only landed keys in the
    offset range of the input, per queue partition, are compared; the ranges
    are one row per queue partition, so collecting them is bounded by the
    queue's partition count.
    """
    path = os.path.join(out, LANDED)
    fresh = records
    if exists(spark, path):
        # The table is partitioned by topic and queue partition, so only offsets that could collide are read.
        landed = spark.read.schema(LANDED_RECORDS).parquet(path).filter(in_ranges(offset_ranges(fresh)))
        fresh = fresh.join(landed.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    # Ranges of the key hold few queue partitions each, so a task writes few files.
    classified = ingest.classify_records(dedup.distinct_records(fresh.repartitionByRange(*RECORD_KEY)))
    rejected = F.col("reason").isNotNull()
    (classified.select(*[c for c in ingest.DECODED_COLUMNS],
                       F.when(rejected, F.col("value")).alias("value"),
                       ingest.record_outcome(classified).alias("outcome"))
     .write.mode("append").partitionBy("outcome", "topic", "partition").parquet(path))
    return landed_messages(spark, out)


def landed_messages(spark: SparkSession, out: str) -> DataFrame:
    """The typed message table of :func:`message_ingest`."""
    landed = spark.read.schema(LANDED_RECORDS).parquet(os.path.join(out, LANDED))
    return landed.filter(F.col("outcome") == ACCEPTED).select(*ingest.DECODED_COLUMNS)


def landed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine table of :func:`message_ingest`: rejected records and their reasons."""
    landed = spark.read.schema(LANDED_RECORDS).parquet(os.path.join(out, LANDED))
    return (landed.filter(F.col("outcome") != ACCEPTED)
            .select("topic", "partition", "offset", "timestamp", "value", F.col("outcome").alias("reason")))


# --- the digest log merged into a keyed table -------------------------------------------

def digest_upsert(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Merge digest versions into a table keyed by digest_id; the highest batch_id wins.

    Only buckets of neighbouring ids that ``updates`` touch are written again,
    next to the copies being read. A failed merge leaves the table as it was,
    and applying the same batches again leaves its rows unchanged.
    """
    merge_buckets(spark, updates, target, DIGESTS, "digest_id", DIGESTS_PER_BUCKET,
                  lambda stored: dedup.latest_digests(stored.unionByName(updates)))
    return current_digests(spark, target)


def current_digests(spark: SparkSession, target: str) -> DataFrame:
    """The merged digest table as the last committed merge left it."""
    return read_buckets(spark, target, DIGESTS)


# --- summaries --------------------------------------------------------------------------

SUMMARY_TABLE_COLUMNS = ["digest_id", "window_start_ms", "is_hebrew", "text", "date", "chat_id",
                         "message_count", "status", "attempts"]


def _latest(table: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The rows of ``table`` that hold the highest ``version`` of their keys."""
    return table.join(table.groupBy(*keys).agg(F.max(version).alias(version)), [*keys, version], "left_semi")


def summarize_digests_job(spark: SparkSession, digests: DataFrame, replies: DataFrame, out: str,
                          model_factory: Callable[[], model_calls.ChatModel] = model_calls.RecordedModel,
                          max_in_flight: int = model_calls.MAX_IN_FLIGHT, on_error: str = "passthrough",
                          reset_count: bool = False, skip_empty: bool = False,
                          publish: Callable[[DataFrame], None] | None = None, deadline_s: float = model_calls.DEADLINE_SECONDS,
                          slice_rows: int | None = None) -> DataFrame:
    """Summarise the latest version of every digest not yet summarised, and publish it.

    The summary table is keyed by digest_id. The JSON record of each result is
    appended to ``out/records``, or handed to ``publish``. Versions already in the
    table are skipped before any call is made, so a rerun or a restart never
    calls the model again for a finished one, while a digest that a later batch
    has rewritten is summarised anew and replaces its result. By default the recorded replies
    answer as the model; any :class:`~tidings.operators.model_calls.ChatModel`
    factory can take their place.

    ``on_error="drop"`` publishes no record for a failed digest (its result
    is still written, so it is not retried); the default publishes the
    digest text unsummarised. ``reset_count=True`` publishes a successful
    summary with a count of 1, for consumers that count a summary as one
    message; by default the true count is kept. ``skip_empty=True`` sends no request for an empty digest.
    Results are saved every ``slice_rows`` digests, by default every few minutes, and a digest fails once its calls have taken ``deadline_s``.
    """
    if on_error not in ("passthrough", "drop"):
        raise ValueError("on_error must be 'passthrough' or 'drop'")
    table = os.path.join(out, "summaries")
    todo = dedup.latest_digests(digests).join(model_calls.recorded_replies(replies), "digest_id", "left")
    if exists(spark, os.path.join(table, "_SUCCESS")):
        todo = todo.join(spark.read.parquet(table).select("digest_id", "batch_id"), ["digest_id", "batch_id"], "left_anti")

    def answer(part: DataFrame) -> DataFrame:
        done = model_calls.summarize_with_model(part, model_factory, context_cols=("replies",), max_in_flight=max_in_flight,
                                                skip_empty=skip_empty, deadline_s=deadline_s)
        text = F.coalesce(F.col("summary"), F.col("text"))
        succeeded = F.col("status").isin("ok", "truncated")
        count = F.when(succeeded & F.lit(reset_count), F.lit(1).cast("long")).otherwise(F.col("message_count"))
        record = encode_record(text, F.col("date"), F.col("chat_id"), F.col("is_hebrew"), count)
        if on_error == "drop":
            record = F.when(F.col("status") != "failed", record)
        return done.select("digest_id", "batch_id", "window_start_ms", "is_hebrew", text.alias("text"), "date", "chat_id",
                           "message_count", "status", "attempts", record.alias("value"), "last_outcome")

    save_in_slices(spark, todo, table, answer, slice_rows)
    run_available(record_writer(spark, table, out, publish))
    return _latest(spark.read.parquet(table), ["digest_id"], "batch_id").select(*SUMMARY_TABLE_COLUMNS)


def given_up_summaries(spark: SparkSession, digests: DataFrame, replies: DataFrame, out: str,
                       deadline_s: float = model_calls.DEADLINE_SECONDS, slice_rows: int | None = None,
                       model_factory: Callable[[], model_calls.ChatModel] = partial(model_calls.RecordedModel, timeouts_hang=True)) -> DataFrame:
    """Summarise digests with a model that may never answer, and tell whose last call was given up.

    By default the recorded timeouts are calls that hang. The digest's time
    limit ends them, it fails, and the job goes on with the others.
    """
    summarize_digests_job(spark, digests, replies, out, model_factory, deadline_s=deadline_s, slice_rows=slice_rows)
    written = _latest(spark.read.parquet(os.path.join(out, SUMMARIES)), ["digest_id"], "batch_id")
    return written.select("digest_id", "status", "attempts", "text", (F.col("last_outcome") == model_calls.GAVE_UP).alias("gave_up"))


def published_records(spark: SparkSession, out: str) -> DataFrame:
    """The JSON records that a summary job appended to its output folder, as a ``value`` column."""
    return spark.read.text(os.path.join(out, "records"))


def republish_summaries(spark: SparkSession, digests: DataFrame, replies: DataFrame, receipts: DataFrame, out: str,
                        model_factory: Callable[[], model_calls.ChatModel] = model_calls.RecordedModel,
                        publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Publish the record of every digest whose newest version has no receipt.

    Only those digests go to the model, and a rerun sends and publishes
    nothing again. Records go to ``out/records`` or to ``publish``.
    """
    version = ["digest_id", "batch_id"]
    due = dedup.latest_digests(digests).join(receipts.select(*version), version, "left_anti")
    summarize_digests_job(spark, due, replies, out, model_factory, publish=publish)
    written = spark.read.parquet(os.path.join(out, SUMMARIES))
    return written.join(due.select(*version), version, "left_semi").select(*version, "status", "value")


BRIEF_KEYS = ["hour_start_ms", "is_hebrew"]


def hourly_briefs(spark: SparkSession, digests: DataFrame, replies: DataFrame, out: str,
                  model_factory: Callable[[], model_calls.ChatModel] = model_calls.ExtractiveModel,
                  max_in_flight: int = model_calls.MAX_IN_FLIGHT) -> DataFrame:
    """Summarise each hour's window summaries once more into one brief per route.

    The model's answers are kept with a hash of the text they were made from,
    so a rerun calls it only for hours whose summaries have changed. The brief
    table is written as a new snapshot. A source that the model fails on is its own brief.
    """
    sources = reports.hourly_sources(summarize.summarize_rows(digests, replies))
    sources = sources.withColumn("source_hash", F.sha2("source", 256))
    answers, keys = os.path.join(out, "answers"), [*BRIEF_KEYS, "source_hash"]
    todo = sources.select(*keys, "source")
    if exists(spark, os.path.join(answers, "_SUCCESS")):
        todo = todo.join(spark.read.parquet(answers), keys, "left_anti")
    save_in_slices(spark, todo, answers, lambda part: model_calls.summarize_with_model(
        part, model_factory, key="hour_start_ms", text="source", max_in_flight=max_in_flight).select(
            *keys, F.coalesce("summary", "source").alias("brief")))
    path = next_snapshot(spark, os.path.join(out, "briefs"))
    briefs = spark.read.parquet(answers).dropDuplicates(keys)
    sources.join(briefs, keys).drop("source_hash").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


DIGEST_JOB_COLUMNS = ["window_start_ms", "is_hebrew", "digest", "text", "date", "chat_id",
                      "message_count", "status"]


def wire_digests(messages: DataFrame, max_digest_chars: int | None = None) -> DataFrame:
    """Digests of decoded queue messages: windows of the record timestamp, record order.

    With ``max_digest_chars`` each window and route is packed into shards of
    bounded text (column ``shard``), see :func:`tidings.operators.digest.packed_digests`.
    """
    if max_digest_chars is None:
        return digest.window_digests(messages, time_col="timestamp", order=DIGEST_ORDER_ON_WIRE)
    return digest.packed_digests(messages, max_digest_chars, time_col="timestamp", order=DIGEST_ORDER_ON_WIRE)


SUMMARIES = "summaries"
WINDOW_SUMMARY_TYPES = {"is_hebrew": "boolean", "shard": "int", "batch_id": "int", "digest": "string", "text": "string",
                        "status": "string"}


def window_keys(max_digest_chars: int | None = None) -> list[str]:
    """Key columns of window digests, whole or in bounded shards."""
    return ["window_start_ms", "is_hebrew"] + (["shard"] if max_digest_chars is not None else [])


def summarize_windows(spark: SparkSession, digests: DataFrame, out: str, keys: list[str],
                      model_factory: Callable[[], model_calls.ChatModel], max_in_flight: int, since: int | None = None) -> None:
    """Summarise the digests that are new, or have changed since they were summarised.

    Results and their JSON records are appended to the summary table of
    ``out``; the newest result of a key is current. No window of ``digests``
    may start before ``since``, so only later ones are compared.
    """
    table = os.path.join(out, SUMMARIES)
    digests = digests.withColumnRenamed("text", "digest")
    if exists(spark, os.path.join(table, "_SUCCESS")):
        content = F.xxhash64("digest", "date", "chat_id", "message_count").alias("_content")
        written = spark.read.parquet(table)
        if since is not None:
            written = written.filter(F.col("window_start_ms") >= since)
        known = _latest(written, keys, "summarized_at").select(*keys, content)
        digests = digests.select("*", content).join(known, [*keys, "_content"], "left_anti").drop("_content")

    def answer(part: DataFrame) -> DataFrame:
        done = model_calls.summarize_with_model(part, model_factory, key="window_start_ms", text="digest", max_in_flight=max_in_flight)
        text = F.coalesce(F.col("summary"), F.col("digest"))
        record = encode_record(text, F.col("date"), F.col("chat_id"), F.col("is_hebrew"), F.col("message_count"))
        return done.select(*keys, "digest", text.alias("text"), *DIGEST_JOB_COLUMNS[4:], record.alias("value"),
                           F.current_timestamp().alias("summarized_at"))

    save_in_slices(spark, digests, table, answer)


def window_summaries(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current result of every window that :func:`summarize_windows` has summarised."""
    columns, table = keys + DIGEST_JOB_COLUMNS[2:], os.path.join(out, SUMMARIES)
    if not exists(spark, os.path.join(table, "_SUCCESS")):
        return spark.createDataFrame([], ", ".join(f"{c} {WINDOW_SUMMARY_TYPES.get(c, 'long')}" for c in columns))
    return _latest(spark.read.parquet(table), keys, "summarized_at").select(*columns)


def digest_job(spark: SparkSession, records: DataFrame, out: str,
               model_factory: Callable[[], model_calls.ChatModel] = model_calls.ExtractiveModel,
               max_in_flight: int = model_calls.MAX_IN_FLIGHT,
               max_digest_chars: int | None = None, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The whole batch job: records to messages, digests, model summaries and JSON records.

    Ingestion lands typed messages and quarantined records first; digests are
    built from the landed messages; each digest that is new, or has changed since
    it was summarised, is sent to the model. Its JSON record is appended to
    ``out/records``, or handed to ``publish``. By default a digest is a whole window and route. At scale, a
    window can hold more text than a row or a model's context: set
    ``max_digest_chars`` to digest and summarise each window in bounded,
    consecutive shards (the result then has a ``shard`` column).
    """
    messages = message_ingest(spark, records, os.path.join(out, "ingest"))
    keys = window_keys(max_digest_chars)
    summarize_windows(spark, wire_digests(messages, max_digest_chars), out, keys, model_factory, max_in_flight)
    run_available(record_writer(spark, os.path.join(out, SUMMARIES), out, publish))
    return window_summaries(spark, out, keys)


# --- queue offsets ----------------------------------------------------------------------

def store_resume_offsets(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Write, per topic and partition, the offset a restarted reader resumes from.

    Two outputs: the offsets table, and per topic the ``startingOffsets``
    JSON a Kafka reader takes. Each run writes new snapshots of both; the
    last committed ones are current.
    """
    offsets = reports.resume_offsets(records)
    path = next_snapshot(spark, os.path.join(out, "offsets"))
    offsets.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    starting = next_snapshot(spark, os.path.join(out, "starting_offsets"))
    reports.starting_offsets_json(stored).write.mode("errorifexists").json(starting)
    return stored
